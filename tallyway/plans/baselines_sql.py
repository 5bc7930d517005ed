"""DuckDB SQL equivalents of the baseline predictor jobs."""

from tallyway.plans.shared_sql import TRAIN_TEST_SPLIT_CTES

_MEANS_CTES = f"""{TRAIN_TEST_SPLIT_CTES},
    by_user AS (SELECT user_id, count(*) AS n, avg(rating) AS user_mean FROM train GROUP BY ALL),
    by_movie AS (SELECT movie_id, count(*) AS n, avg(rating) AS item_mean FROM train GROUP BY ALL),
    asked AS (
        SELECT user_id, movie_id, rating, user_mean, item_mean, mean
        FROM test LEFT JOIN by_user USING (user_id) LEFT JOIN by_movie USING (movie_id), overall)"""

GLOBAL_MEAN = f"WITH {TRAIN_TEST_SPLIT_CTES} SELECT mean FROM overall"

USER_MEANS = f"WITH {_MEANS_CTES} SELECT * FROM by_user"

ITEM_MEANS = f"WITH {_MEANS_CTES} SELECT * FROM by_movie"

BASELINE_PREDICTIONS = (
    f"WITH {TRAIN_TEST_SPLIT_CTES} SELECT test.*, mean AS pred FROM test, overall"
)

MEAN_PREDICTOR_ERRORS = f"""
WITH {_MEANS_CTES}
SELECT 'global_mean' AS model, sqrt(avg(pow(mean - rating, 2))) AS rmse, count(*) AS n, 0 AS fallbacks FROM asked
UNION ALL
SELECT 'user_mean', sqrt(avg(pow(coalesce(user_mean, mean) - rating, 2))), count(*), count(*) - count(user_mean)
FROM asked
UNION ALL
SELECT 'item_mean', sqrt(avg(pow(coalesce(item_mean, mean) - rating, 2))), count(*), count(*) - count(item_mean)
FROM asked
"""

COLD_STARTS = f"""
WITH {_MEANS_CTES}
SELECT status, count(user_id) AS test_rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM (VALUES ('known', false, false), ('new_user', true, false), ('new_movie', false, true), ('both_new', true, true))
     causes(status, new_user, new_movie)
LEFT JOIN asked ON new_user = (user_mean IS NULL) AND new_movie = (item_mean IS NULL)
GROUP BY status
"""

_BIAS_ITERATION_TEMPLATE = """
    movies_{after} AS MATERIALIZED (
        SELECT movie_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 10) AS bias
        FROM train JOIN users_{before} USING (user_id), overall GROUP BY movie_id),
    users_{after} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 10) AS bias
        FROM train JOIN movies_{after} USING (movie_id), overall GROUP BY user_id)"""

RATING_BIASES = f"""
WITH {TRAIN_TEST_SPLIT_CTES},
    users_0 AS (SELECT DISTINCT user_id, 0e0 AS bias FROM train),
    {",".join(_BIAS_ITERATION_TEMPLATE.format(before=step, after=step + 1) for step in range(10))}
SELECT 'user' AS side, user_id AS id, n, bias FROM users_10 UNION ALL SELECT 'movie', * FROM movies_10
"""
