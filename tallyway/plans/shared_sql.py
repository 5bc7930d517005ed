"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

CSV_FIELDS = """
list_transform(
    regexp_extract_all(',' || raw_line, ',((?:"(?:[^"]|"")*)?[^,]*)', 1),
    lambda field: CASE
        WHEN starts_with(field, '"')
        THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
             || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
        ELSE field END)
"""


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS {sql_type}) END"


def parse_double_sql(expr: str) -> str:
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_timestamp_sql(expr: str) -> str:
    pattern = " *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}) AS TIMESTAMP) END"


def haversine_km_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build a SQL expression for the haversine distance in km.

    Latitudes outside [-90, 90] use an equivalent formula to avoid floating-point cancellation in the standard one.
    """
    half_dlat = f"(radians({lat2}) - radians({lat1})) / 2"
    half_dlon = f"(radians({lon2}) - radians({lon1})) / 2"
    haversine = f"""least(1, CASE WHEN greatest(abs({lat1}), abs({lat2})) <= 90
        THEN pow(sin({half_dlat}), 2) + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin({half_dlon}), 2)
        ELSE pow(sin({half_dlat}) * cos({half_dlon}), 2) + pow(cos((radians({lat1}) + radians({lat2})) / 2) * sin({half_dlon}), 2)
        END)"""
    return f"2 * 6371 * atan2(sqrt({haversine}), sqrt(1 - {haversine}))"


def stations_cte(trips_table: str) -> str:
    """Build a CTE of trip counts per station. The full outer join is not null-safe, so null keys never match."""
    return f"""
    stations AS MATERIALIZED (
        SELECT station_name, lat, lon, coalesce(starts, 0) AS start_count, coalesce(ends, 0) AS end_count,
               start_count + end_count AS total
        FROM (SELECT start_name AS station_name, start_lat AS lat, start_lon AS lon, count(*) AS starts
              FROM {trips_table} GROUP BY ALL)
        FULL JOIN (SELECT end_name AS station_name, end_lat AS lat, end_lon AS lon, count(*) AS ends
                   FROM {trips_table} GROUP BY ALL) USING (station_name, lat, lon))"""


ZONES_CTE = f"""
    zones AS MATERIALIZED (
        SELECT feature_no, {parse_integer_sql("feature ->> '$.properties.objectid'")} AS zone_id,
               feature ->> '$.properties.zone' AS zone_name, feature ->> '$.properties.borough' AS borough,
               CASE feature ->> '$.geometry.type'
                   WHEN 'MultiPolygon' THEN CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
                   WHEN 'Polygon' THEN [CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
               END AS polygons
        FROM (SELECT feature_no, TRY_CAST(feature AS JSON) AS feature FROM zone_features)
        WHERE zone_id IS NOT NULL)"""


def point_in_polygon_ctes(points_table: str) -> str:
    """Build ray-casting CTEs, where ``held`` maps each distinct point in ``points_table`` to its containing zones."""
    return f"""{ZONES_CTE},
    rings AS (
        SELECT feature_no, zone_id, part, generate_subscripts(polygon, 1) AS ring, unnest(polygon) AS v
        FROM (SELECT *, generate_subscripts(polygons, 1) AS part, unnest(polygons) AS polygon FROM zones)),
    edges AS MATERIALIZED (
        SELECT feature_no, zone_id, part, ring, p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2
        FROM (SELECT * EXCLUDE (v), unnest(v[:-2]) AS p, unnest(v[2:]) AS q FROM rings)),
    ring_tests AS (
        SELECT lat, lon, feature_no, zone_id, part, ring,
               count(*) FILTER ((y1 > lat) != (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
                   AS inside,
               bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                       AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches
        FROM (SELECT DISTINCT lat, lon FROM {points_table} WHERE isfinite(lat) AND isfinite(lon))
        JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY ALL),
    held AS MATERIALIZED (
        SELECT DISTINCT lat, lon, feature_no, zone_id FROM ring_tests
        GROUP BY lat, lon, feature_no, zone_id, part
        HAVING bool_or(ring = 1 AND inside) AND NOT bool_or(touches OR (ring > 1 AND inside)))"""


DELIVERED_TRIPS_CTE = f"""
    delivered AS MATERIALIZED (
        SELECT * EXCLUDE (f) FROM (
            SELECT line_no, file_name, f, {parse_integer_sql("f[1]", "INTEGER")} AS trip_seconds,
                   {parse_timestamp_sql("f[2]")} AS start_time, {parse_timestamp_sql("f[3]")} AS stop_time,
                   {parse_integer_sql("f[4]")} AS start_station_id, nullif(f[5], '') AS start_name,
                   {parse_double_sql("f[6]")} AS start_lat, {parse_double_sql("f[7]")} AS start_lon,
                   {parse_integer_sql("f[8]")} AS end_station_id, nullif(f[9], '') AS end_name,
                   {parse_double_sql("f[10]")} AS end_lat, {parse_double_sql("f[11]")} AS end_lon,
                   {parse_integer_sql("f[12]")} AS bike_id, nullif(f[13], '') AS user_type
            FROM (SELECT *, {CSV_FIELDS} AS f FROM trip_lines))
        WHERE list_transform(f, lambda field: field = '') = [
            trip_seconds IS NULL, start_time IS NULL, stop_time IS NULL,
            start_station_id IS NULL, start_name IS NULL, start_lat IS NULL, start_lon IS NULL,
            end_station_id IS NULL, end_name IS NULL, end_lat IS NULL, end_lon IS NULL,
            bike_id IS NULL, user_type IS NULL])"""

TRAIN_TEST_SPLIT_CTES = """
    split AS (
        SELECT user_id, movie_id, rating,
               ((7919 * u + 104729 * m + u * m) % 10007 + 10007) % 10007 % 5 = 0 AS is_test
        FROM (SELECT *, user_id::HUGEINT AS u, movie_id::HUGEINT AS m FROM ratings WHERE rating IS NOT NULL)),
    train AS MATERIALIZED (SELECT user_id, movie_id, rating FROM split WHERE NOT is_test),
    test AS MATERIALIZED (SELECT user_id, movie_id, rating FROM split WHERE is_test),
    overall AS (SELECT avg(rating) AS mean FROM train)"""
