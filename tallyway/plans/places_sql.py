"""DuckDB reference queries for the place jobs, using brute-force pairwise comparison."""

from tallyway.plans.shared_sql import (
    CSV_FIELDS,
    parse_double_sql,
    haversine_km_sql,
    stations_cte,
    point_in_polygon_ctes,
)

_DISTANCE_KM = haversine_km_sql("a.lat", "a.lon", "b.lat", "b.lon")

_PLACES_CTES = f"""
    judged AS (
        SELECT line_no, raw_line, len(f) AS fields, f[1] AS place_id, f[2] AS name,
               {parse_double_sql("f[14]")} AS lat, {parse_double_sql("f[13]")} AS lon
        FROM (SELECT *, {CSV_FIELDS} AS f FROM place_lines)),
    places AS MATERIALIZED (
        SELECT line_no, place_id, name, lat, lon FROM judged WHERE lat IS NOT NULL AND lon IS NOT NULL),
    from_point AS (
        SELECT line_no, place_id, name, {haversine_km_sql("55.751244e0", "37.618423e0", "lat", "lon")} AS distance_km
        FROM places),
    pairs AS NOT MATERIALIZED (
        SELECT a.line_no AS line_no_1, b.line_no AS line_no_2, a.place_id AS id_1, a.name AS name_1,
               b.place_id AS id_2, b.name AS name_2, {_DISTANCE_KM} AS distance_km,
               a.lat = b.lat AND a.lon = b.lon AS same_spot
        FROM places a JOIN places b ON a.place_id < b.place_id)"""

_PAIR_COLUMNS = "id_1, name_1, id_2, name_2, distance_km"


def _top_ten_sql(columns: str, from_clause: str, order_by: str) -> str:
    top_rows_sql = f"SELECT * FROM {from_clause} ORDER BY {order_by} LIMIT 10"
    return f"SELECT row_number() OVER (ORDER BY {order_by})::INTEGER AS rank, {columns} FROM ({top_rows_sql})"


_CLOSEST = _top_ten_sql(
    _PAIR_COLUMNS, "pairs", "distance_km, id_1, id_2, name_1, name_2"
)
_FARTHEST = _top_ten_sql(
    _PAIR_COLUMNS, "pairs", "distance_km DESC, id_1, id_2, name_1, name_2"
)

VALID_PLACES = f"WITH {_PLACES_CTES} SELECT * FROM places"

REJECTED_PLACE_LINES = f"""
WITH {_PLACES_CTES}
SELECT line_no, CASE WHEN fields < 14 THEN 'too_few_fields' ELSE 'bad_coordinates' END AS reason, raw_line
FROM judged WHERE lat IS NULL OR lon IS NULL
"""

DISTANCE_FROM_POINT = f"WITH {_PLACES_CTES} SELECT * FROM from_point"

NEAREST_PLACES_TO_POINT = (
    f"WITH {_PLACES_CTES} {_top_ten_sql('*', 'from_point', 'distance_km, line_no')}"
)

PAIRWISE_DISTANCES = f"WITH {_PLACES_CTES} SELECT * EXCLUDE (same_spot) FROM pairs"

PAIRS_WITHIN_RADIUS = f"{PAIRWISE_DISTANCES} WHERE distance_km <= 0.1"

CLOSEST_PAIRS = f"WITH {_PLACES_CTES} {_CLOSEST}"

FARTHEST_PAIRS = f"WITH {_PLACES_CTES} {_FARTHEST}"

CLOSEST_SEPARATE_PAIRS = f"""
WITH {_PLACES_CTES}
{_top_ten_sql("* EXCLUDE (same_spot)", "pairs WHERE NOT same_spot", "distance_km, line_no_1, line_no_2")}
"""

DISTANCE_REPORT = f"""
WITH {_PLACES_CTES}
SELECT * REPLACE (round_even(distance_km * 1000, 0) / 1000 AS distance_km) FROM (
    SELECT 'closest' AS section, * FROM ({_CLOSEST})
    UNION ALL SELECT 'farthest', * FROM ({_FARTHEST})
    UNION ALL SELECT 'first_pairs', * FROM ({_top_ten_sql(_PAIR_COLUMNS, "pairs", "line_no_1, line_no_2")})
    UNION ALL SELECT 'from_point', *
              FROM ({_top_ten_sql("place_id, name, NULL, NULL, distance_km", "from_point", "line_no")}))
"""

NEAREST_OTHER_PLACE = f"""
WITH {_PLACES_CTES},
    best AS (
        SELECT a.line_no, min({{'km': {_DISTANCE_KM}, 'line': b.line_no, 'id': b.place_id}}) AS nearest
        FROM places a JOIN places b ON a.place_id != b.place_id GROUP BY ALL)
SELECT line_no, place_id, nearest.line AS nearest_line_no, nearest.id AS nearest_id, nearest.km AS distance_km
FROM places LEFT JOIN best USING (line_no)
"""

NEAREST_STATION_TO_PLACE = f"""
WITH {_PLACES_CTES}, {stations_cte("trips")},
    best AS (
        SELECT a.line_no, b.station_name, b.lat AS station_lat, b.lon AS station_lon, {_DISTANCE_KM} AS distance_km
        FROM places a, (FROM stations WHERE station_name IS NOT NULL AND isfinite(lat) AND isfinite(lon)) b
        WHERE distance_km <= 1
        QUALIFY row_number() OVER (PARTITION BY a.line_no ORDER BY distance_km, b.station_name, b.lat, b.lon) = 1)
SELECT line_no, place_id, station_name, station_lat, station_lon, distance_km
FROM places LEFT JOIN best USING (line_no)
"""

PLACE_CLUSTERS = f"""
WITH RECURSIVE {_PLACES_CTES},
    links AS MATERIALIZED (
        SELECT a.line_no, b.line_no AS linked FROM places a, places b WHERE {_DISTANCE_KM} <= 0.1),
    reached(origin, line_no) AS (
        SELECT line_no, line_no FROM links GROUP BY line_no HAVING line_no = min(linked)
        UNION SELECT origin, linked FROM reached JOIN links USING (line_no) WHERE linked > origin),
    labels AS (SELECT line_no, min(origin) AS cluster_id FROM reached GROUP BY ALL)
SELECT line_no, place_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM places JOIN labels USING (line_no)
"""

PLACES_PER_ZONE = f"""
WITH {_PLACES_CTES}, {point_in_polygon_ctes("places")}
SELECT feature_no, zone_id, zone_name, borough, count(line_no) AS place_count
FROM zones LEFT JOIN (held JOIN places USING (lat, lon)) USING (feature_no, zone_id) GROUP BY ALL
"""
