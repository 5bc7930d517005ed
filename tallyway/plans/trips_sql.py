"""DuckDB SQL equivalents of the trip jobs."""

from tallyway.plans.shared_sql import (
    DELIVERED_TRIPS_CTE,
    ZONES_CTE,
    haversine_km_sql,
    stations_cte,
    point_in_polygon_ctes,
)

_STATIONS_CTE = stations_cte("trips")

_ZONE_FLOWS_CTES = f"""{point_in_polygon_ctes("stations")},
    totals AS (
        SELECT zone_id, sum(start_count)::BIGINT AS start_count, sum(end_count)::BIGINT AS end_count,
               sum(total)::BIGINT AS total
        FROM stations JOIN held USING (lat, lon) GROUP BY ALL),
    flows AS (
        SELECT feature_no, zone_id, zone_name, borough, coalesce(start_count, 0) AS start_count,
               coalesce(end_count, 0) AS end_count, coalesce(total, 0) AS total
        FROM zones LEFT JOIN totals USING (zone_id)),
    classes AS (
        SELECT *, CASE WHEN lo = hi THEN 1 ELSE least(7, 1 + 7 * (total - lo) // (hi - lo)) END::INTEGER AS bin
        FROM flows, (SELECT min(total) AS lo, max(total) AS hi FROM flows)),
    zone_ids AS (SELECT DISTINCT lat, lon, zone_id FROM held)"""

_RANKED_ZONES_SELECT = """
SELECT row_number() OVER (ORDER BY total DESC, zone_id, feature_no)::INTEGER AS rank, * FROM flows WHERE total > 0
"""

_ROUTES_CTE = """
    routes AS MATERIALIZED (
        SELECT start_name, start_lat, start_lon, end_name, end_lat, end_lon, count(*) AS trips FROM trips
        WHERE start_name IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
          AND end_name IS NOT NULL AND isfinite(end_lat) AND isfinite(end_lon)
        GROUP BY ALL)"""

TYPED_ZONES = f"WITH {ZONES_CTE} SELECT * FROM zones"

STATION_DEPARTURES = """
SELECT start_name AS station_name, start_lat AS lat, start_lon AS lon, count(*) AS start_count FROM trips GROUP BY ALL
"""

STATION_ARRIVALS = """
SELECT end_name AS station_name, end_lat AS lat, end_lon AS lon, count(*) AS end_count FROM trips GROUP BY ALL
"""

STATION_FLOWS = f"WITH {_STATIONS_CTE} SELECT * FROM stations"

BUSIEST_STATIONS = f"""
WITH {_STATIONS_CTE}
SELECT row_number() OVER (
           ORDER BY total DESC, station_name NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, start_count DESC
       )::INTEGER AS rank, *
FROM stations QUALIFY rank <= 10
"""

STATION_LAYER = f"""
WITH {_STATIONS_CTE}
SELECT *, concat_ws(' | ', station_name, printf('starts: %d, ends: %d, total: %d', start_count, end_count, total))
           AS label
FROM stations WHERE isfinite(lat) AND isfinite(lon)
"""

STATIONS_IN_ZONES = f"""
WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES}
SELECT stations.*, feature_no, zone_id, zone_name, borough
FROM stations LEFT JOIN (held JOIN zones USING (feature_no, zone_id)) USING (lat, lon)
"""

ZONE_TOTALS = f"WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES} SELECT * FROM totals"

ZONE_FLOWS = f"WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES} SELECT * FROM flows"

RANKED_ZONES = f"WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES} {_RANKED_ZONES_SELECT}"

RANKED_ZONES_OF_FILES = f"WITH {DELIVERED_TRIPS_CTE}, {stations_cte('delivered')}, {_ZONE_FLOWS_CTES} {_RANKED_ZONES_SELECT}"

ZONE_CLASSES = f"""
WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES}
SELECT feature_no, zone_id, total, bin,
       lo + (bin - 1) * (hi - lo) / 7 AS lower_bound, lo + bin * (hi - lo) / 7 AS upper_bound
FROM classes
"""

ZONE_LAYER = f"""
WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES}
SELECT feature_no, zones.zone_id, zones.zone_name, start_count, end_count, total, bin, polygons
FROM classes JOIN zones USING (feature_no)
"""

TRIP_SUMMARY = f"""
WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES}
SELECT (SELECT count(*) FROM flows WHERE total > 0) AS active_zones, (SELECT count(*) FROM stations) AS stations,
       (SELECT count(*) FROM trips) AS trips
"""

ZONE_TO_ZONE_FLOWS = f"""
WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES}
SELECT a.zone_id AS start_zone_id, b.zone_id AS end_zone_id, count(*) AS trips FROM trips
JOIN zone_ids a ON a.lat = start_lat AND a.lon = start_lon
JOIN zone_ids b ON b.lat = end_lat AND b.lon = end_lon
GROUP BY ALL
"""

ZONE_HOURLY_FLOWS = f"""
WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES},
    trip_ends AS (
        SELECT start_lat AS lat, start_lon AS lon, start_time AS moment, true AS starts FROM trips
        UNION ALL SELECT end_lat, end_lon, stop_time, false FROM trips)
SELECT zone_id, floor(epoch(moment) / 3600)::BIGINT * 3600 AS hour_start, count(*) FILTER (starts) AS start_count,
       count(*) FILTER (NOT starts) AS end_count, end_count - start_count AS net_gain
FROM trip_ends JOIN zone_ids USING (lat, lon) WHERE moment IS NOT NULL GROUP BY zone_id, hour_start
"""

ROUTE_DISTANCES = f"""
WITH {_ROUTES_CTE}
SELECT *, {haversine_km_sql("start_lat", "start_lon", "end_lat", "end_lon")} AS distance_km, trips * distance_km AS total_km
FROM routes
"""

TRIP_LENGTHS_BY_ZONE = f"""
WITH {_STATIONS_CTE}, {_ZONE_FLOWS_CTES}
SELECT zone_id, list({haversine_km_sql("lat", "lon", "end_lat", "end_lon")}) AS km
FROM trips JOIN zone_ids ON lat = start_lat AND lon = start_lon
WHERE isfinite(end_lat) AND isfinite(end_lon) GROUP BY zone_id
"""

STATION_DAILY_NEEDS = """
WITH moves AS (
        SELECT start_name AS station_name, start_lat AS lat, start_lon AS lon, start_time AS moment, -1 AS gain
        FROM trips
        UNION ALL SELECT end_name, end_lat, end_lon, stop_time, 1 FROM trips),
    balances AS (
        SELECT *, floor(epoch(moment) / 86400)::BIGINT * 86400 AS day_start,
               sum(gain) OVER (PARTITION BY station_name, lat, lon, day_start ORDER BY moment) AS balance
        FROM moves WHERE station_name IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND moment IS NOT NULL)
SELECT station_name, lat, lon, day_start, count(*) FILTER (gain < 0) AS start_count,
       count(*) FILTER (gain > 0) AS end_count,
       greatest(-min(balance), 0)::BIGINT AS bikes_needed, greatest(max(balance), 0)::BIGINT AS docks_needed
FROM balances GROUP BY station_name, lat, lon, day_start
"""

BIKE_RELOCATIONS = """
SELECT from_station_id, start_station_id AS to_station_id, count(*) AS relocations FROM (
    SELECT *, lag(end_station_id) OVER (
                  PARTITION BY bike_id
                  ORDER BY start_time, stop_time NULLS FIRST, start_station_id NULLS FIRST, end_station_id NULLS FIRST
              ) AS from_station_id
    FROM (SELECT DISTINCT bike_id, start_time, stop_time, start_station_id, end_station_id FROM fleet_trips)
    WHERE bike_id IS NOT NULL AND start_time IS NOT NULL)
WHERE from_station_id != start_station_id GROUP BY ALL
"""

_PAGERANK_ITERATION_TEMPLATE = """
    scores_{after} AS MATERIALIZED (
        SELECT station, 0.15e0 / n + 0.85e0 * (coalesce(received, 0) + stranded / n) AS score
        FROM nodes
        LEFT JOIN (SELECT target AS station, sum(score * share) AS received
                   FROM links JOIN scores_{before} USING (station) GROUP BY target) USING (station),
        (SELECT coalesce(sum(score), 0) AS stranded FROM scores_{before} ANTI JOIN links USING (station)))"""

STATION_IMPORTANCE = f"""
WITH {_ROUTES_CTE},
    links AS MATERIALIZED (
        SELECT {{'station_name': start_name, 'lat': start_lat, 'lon': start_lon}} AS station,
               {{'station_name': end_name, 'lat': end_lat, 'lon': end_lon}} AS target,
               trips / sum(trips) OVER (PARTITION BY start_name, start_lat, start_lon) AS share
        FROM routes),
    nodes AS MATERIALIZED (
        SELECT station, count(*) OVER () AS n FROM (SELECT station FROM links UNION SELECT target FROM links)),
    scores_0 AS (SELECT station, 1 / n AS score FROM nodes),
    {",".join(_PAGERANK_ITERATION_TEMPLATE.format(before=step, after=step + 1) for step in range(20))}
SELECT station.*, score FROM scores_20
"""
