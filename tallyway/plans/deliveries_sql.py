"""DuckDB reference queries for the ingestion jobs."""

from tallyway.plans.shared_sql import (
    CSV_FIELDS,
    DELIVERED_TRIPS_CTE,
    parse_double_sql,
    parse_integer_sql,
    stations_cte,
    parse_timestamp_sql,
)

_DELIVERED_RATINGS_CTE = f"""
    delivered AS (
        SELECT line_no, file_name, {parse_integer_sql("f[1]")} AS user_id, {parse_integer_sql("f[2]")} AS movie_id,
               {parse_double_sql("f[3]")} AS rating, {parse_integer_sql("f[4]")} AS rated_at
        FROM (SELECT *, {CSV_FIELDS} AS f FROM rating_lines)
        WHERE len(f) = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
          AND (f[3] = '' OR rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)))"""

_TYPE_INFERENCE_CTES = f"""
    lines AS (
        SELECT source, file_name, line_no, {CSV_FIELDS} AS f FROM (
            SELECT 'trip_lines' AS source, * FROM trip_lines
            UNION ALL SELECT 'movie_lines', * FROM movie_lines
            UNION ALL SELECT 'rating_lines', * FROM rating_lines)),
    headers AS (SELECT source, file_name, min(line_no) AS header_no, arg_min(f, line_no) AS titles
                FROM lines GROUP BY ALL),
    cells AS (
        SELECT source, file_name, generate_subscripts(f, 1)::INTEGER - 1 AS position, unnest(titles) AS column_name,
               unnest(f) AS cell, line_no, line_no != header_no AS is_data
        FROM lines JOIN headers USING (source, file_name) WHERE len(f) = len(titles)),
    types AS (
        SELECT source, file_name, position, column_name,
               CASE WHEN bool_and({parse_integer_sql("cell")} IS NOT NULL) FILTER (is_data AND cell != '') THEN 'integer'
                    WHEN bool_and({parse_double_sql("cell")} IS NOT NULL) FILTER (is_data AND cell != '') THEN 'double'
                    WHEN bool_and({parse_timestamp_sql("cell")} IS NOT NULL) FILTER (is_data AND cell != '') THEN 'timestamp'
                    ELSE 'string' END AS inferred_type,
               count(*) FILTER (is_data AND cell != '') AS filled
        FROM cells GROUP BY source, file_name, position, column_name)"""

COLUMN_TYPES = f"WITH {_TYPE_INFERENCE_CTES} FROM types"

TYPED_CELLS = f"""
WITH {_TYPE_INFERENCE_CTES}
SELECT source, file_name, line_no, position, column_name,
       CASE WHEN inferred_type = 'integer' THEN {parse_integer_sql("cell")} END AS integer_value,
       CASE WHEN inferred_type = 'double' THEN {parse_double_sql("cell")} END AS double_value,
       CASE WHEN inferred_type = 'timestamp' THEN {parse_timestamp_sql("cell")} END AS timestamp_value,
       CASE WHEN inferred_type = 'string' THEN nullif(cell, '') END AS string_value
FROM cells JOIN types USING (source, file_name, position, column_name) WHERE is_data
"""

LOADED_TRIPS = f"WITH {DELIVERED_TRIPS_CTE} SELECT * FROM delivered"

LOADED_RATINGS = f"WITH {_DELIVERED_RATINGS_CTE} SELECT * FROM delivered"

UPSERTED_MOVIES = f"""
WITH latest AS (
    SELECT {parse_integer_sql("f[1]")} AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
    FROM (SELECT *, {CSV_FIELDS} AS f FROM movie_lines) WHERE len(f) = 3 AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)
SELECT *, CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'replaced' ELSE 'inserted' END AS status FROM latest
UNION ALL SELECT *, 'kept' FROM movies ANTI JOIN latest USING (movie_id)
"""

MERGED_RATINGS = f"""
WITH {_DELIVERED_RATINGS_CTE}
SELECT * FROM (SELECT user_id, movie_id, rating, rated_at, 'stored' AS origin FROM ratings
               UNION ALL SELECT user_id, movie_id, rating, rated_at, 'file' FROM delivered)
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, origin, rating DESC) = 1
"""

REFRESHED_STATION_FLOWS = f"""
WITH {DELIVERED_TRIPS_CTE}, all_trips AS (FROM trips UNION ALL BY NAME FROM delivered), {stations_cte("all_trips")}
SELECT * FROM stations
"""
