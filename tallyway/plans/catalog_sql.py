"""DuckDB reference queries for the catalog jobs."""

_STATS_CTE = """
    stats AS (
        SELECT movie_id, title, string_split(genres, '|') AS genres_arr, count(*) AS rating_cnt, avg(rating) AS mean,
               (sum(2000 * rating)::BIGINT + count(rating)) // (2 * count(rating)) / 1000 AS shown_mean
        FROM movies JOIN ratings USING (movie_id) GROUP BY ALL)"""


def _leaderboard_sql(order_by: str, count_threshold: int) -> str:
    return f"""
WITH {_STATS_CTE}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY {order_by}, title NULLS FIRST, movie_id)::INTEGER AS rank,
       movie_id, title, rating_cnt, genres_arr, shown_mean AS avg_rating
FROM stats, (VALUES ('Thriller'), ('Sci-Fi'), ('Adventure')) featured(genre)
WHERE list_contains(genres_arr, genre) AND rating_cnt > {count_threshold} QUALIFY rank <= 10
"""


MOVIE_GENRES = """
SELECT * FROM (SELECT movie_id, title, unnest(tokens) AS genre, len(tokens)::INTEGER AS genre_count
               FROM (SELECT *, string_split(genres, '|') AS tokens FROM movies))
WHERE genre != '(no genres listed)'
"""

GENRE_ITEM_COUNTS = f"SELECT genre, count(DISTINCT movie_id) AS movie_count FROM ({MOVIE_GENRES}) GROUP BY ALL"

EXACT_GENRE_SUMMARY = f"""
SELECT genre, count(*) AS rating_cnt, avg(rating) AS avg_rating, count(DISTINCT user_id) AS raters
FROM (SELECT DISTINCT movie_id, genre FROM ({MOVIE_GENRES})) JOIN ratings USING (movie_id) GROUP BY genre
"""

ITEM_RATING_STATS = "SELECT movie_id, count(*) AS rating_cnt, avg(rating) AS avg_rating FROM ratings GROUP BY ALL"

ITEM_STATS_WITH_TITLES = f"WITH {_STATS_CTE} SELECT movie_id, title, genres_arr, rating_cnt, mean AS avg_rating FROM stats"

MOST_RATED = _leaderboard_sql("rating_cnt DESC, mean DESC NULLS LAST", 0)

LEAST_RATED = _leaderboard_sql("rating_cnt, shown_mean DESC NULLS LAST", 10)

BEST_RATED = _leaderboard_sql("shown_mean DESC NULLS LAST", 10)

WORST_RATED = _leaderboard_sql("shown_mean NULLS FIRST", 10)

GENRE_LEADERBOARDS = f"""
SELECT genre, board, * EXCLUDE (genre, board) FROM (
    SELECT 'most_rated' AS board, * FROM ({MOST_RATED})
    UNION ALL SELECT 'least_rated', * FROM ({LEAST_RATED})
    UNION ALL SELECT 'best_rated', * FROM ({BEST_RATED})
    UNION ALL SELECT 'worst_rated', * FROM ({WORST_RATED}))
"""

RATINGS_QUALITY = """
SELECT 'null_rating' AS rule, count(*) AS checked, count(*) - count(rating) AS violations FROM ratings
UNION ALL SELECT 'unknown_movie', count(*), count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) FROM ratings
UNION ALL SELECT 'unrated_movie', count(*), count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM ratings)) FROM movies
UNION ALL SELECT 'repeated_pair', count(*), count(*) FILTER (n > 1)
          FROM (SELECT count(*) AS n FROM ratings GROUP BY user_id, movie_id)
UNION ALL SELECT 'light_user', count(*), count(*) FILTER (n < 20)
          FROM (SELECT count(DISTINCT movie_id) AS n FROM ratings GROUP BY user_id)
"""
