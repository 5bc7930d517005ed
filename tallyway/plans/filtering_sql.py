"""DuckDB reference queries for collaborative filtering, using a self-join over all ratings of each movie."""

from tallyway.plans.shared_sql import TRAIN_TEST_SPLIT_CTES


def _similarity_cte(cte_name: str, entity_col: str, join_key: str) -> str:
    return f"""
    {cte_name} AS (
        SELECT *, row_number() OVER (PARTITION BY u1 ORDER BY round(sim, 9) DESC, u2)::INTEGER AS rank FROM (
            SELECT x.{entity_col} AS u1, y.{entity_col} AS u2, count(*) AS n,
                   sum(x.rating * y.rating) / (sqrt(sum(x.rating * x.rating)) * sqrt(sum(y.rating * y.rating)))
                       * (n / (n + 10)) AS sim
            FROM train x JOIN train y ON x.{join_key} = y.{join_key} AND x.{entity_col} != y.{entity_col}
            GROUP BY u1, u2 HAVING n >= 2))"""


_NEIGHBORS_CTES = f"""{TRAIN_TEST_SPLIT_CTES}, {_similarity_cte("alike", "user_id", "movie_id")},
    neighbors AS (SELECT u1, u2, sim, rank FROM alike WHERE rank <= 50),
    sizes(k) AS (VALUES (10), (25), (50), (100)),
    predictions AS (
        SELECT k, asked.user_id, asked.movie_id, asked.rating, sum(sim * train.rating) / sum(sim) AS pred
        FROM (SELECT DISTINCT * FROM test) asked
        JOIN alike ON u1 = asked.user_id AND rank <= 100
        JOIN train ON train.user_id = u2 AND train.movie_id = asked.movie_id
        JOIN sizes ON rank <= k
        GROUP BY ALL)"""

CO_RATINGS = f"""
WITH {TRAIN_TEST_SPLIT_CTES}
SELECT movie_id, x.user_id AS u1, y.user_id AS u2, x.rating AS u1_rating, y.rating AS u2_rating
FROM train x JOIN train y USING (movie_id) WHERE x.user_id < y.user_id
"""

USER_SIMILARITY = (
    f"WITH {_NEIGHBORS_CTES} SELECT u1, u2, n, sim FROM alike WHERE u1 < u2"
)

TOP_NEIGHBORS = f"WITH {_NEIGHBORS_CTES} SELECT * FROM neighbors"

SIMILAR_MOVIES = f"""
WITH {TRAIN_TEST_SPLIT_CTES}, {_similarity_cte("alike", "movie_id", "user_id")}
SELECT u1 AS movie_id, u2 AS similar_movie_id, n, sim, rank FROM alike WHERE rank <= 10
"""

NEIGHBOR_RATINGS = f"""
WITH {_NEIGHBORS_CTES}
SELECT test.user_id, test.movie_id, test.rating AS actual_rating, u2 AS neighbor_id, sim,
       train.rating AS neighbor_rating
FROM test LEFT JOIN neighbors ON u1 = test.user_id
LEFT JOIN train ON train.user_id = u2 AND train.movie_id = test.movie_id
"""

NEIGHBOR_PREDICTIONS = f"""
WITH {_NEIGHBORS_CTES} SELECT user_id, movie_id, rating AS actual_rating, pred FROM predictions WHERE k = 50
"""

SIMILAR_MOVIE_PREDICTIONS = f"""
WITH {TRAIN_TEST_SPLIT_CTES}, {_similarity_cte("alike", "movie_id", "user_id")}
SELECT asked.user_id, asked.movie_id, asked.rating AS actual_rating, sum(sim * train.rating) / sum(sim) AS pred
FROM (SELECT DISTINCT * FROM test) asked
JOIN alike ON u1 = asked.movie_id AND rank <= 50
JOIN train ON train.movie_id = u2 AND train.user_id = asked.user_id
GROUP BY ALL
"""

NEIGHBOR_ERROR = f"""
WITH {_NEIGHBORS_CTES}
SELECT *, 100 * (baseline_rmse - cf_rmse) / nullif(baseline_rmse, 0) AS improvement_pct
FROM (SELECT sqrt(avg(pow(mean - rating, 2))) AS baseline_rmse, count(*) AS baseline_n FROM test, overall),
     (SELECT sqrt(avg(pow(pred - rating, 2))) AS cf_rmse, count(*) AS cf_n FROM predictions WHERE k = 50)
"""

ERROR_BY_NEIGHBOR_COUNT = f"""
WITH {_NEIGHBORS_CTES}
SELECT k, count(pred) AS predicted, count(rating) - count(pred) AS dropped, sqrt(avg(pow(pred - rating, 2))) AS rmse,
       sqrt(avg(pow(coalesce(pred, mean) - rating, 2))) AS rmse_filled
FROM sizes LEFT JOIN (SELECT DISTINCT * FROM test) ON true
LEFT JOIN predictions USING (k, user_id, movie_id, rating), overall
GROUP BY k
"""

NEIGHBOR_RECOMMENDATIONS = f"""
WITH {_NEIGHBORS_CTES},
    candidates AS (
        SELECT u1 AS user_id, movie_id, sum(sim * rating) / sum(sim) AS score, count(*) AS support
        FROM neighbors JOIN train ON train.user_id = u2 GROUP BY u1, movie_id)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, support DESC, movie_id)::INTEGER AS rank,
       movie_id, score, support
FROM candidates ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 10
"""
