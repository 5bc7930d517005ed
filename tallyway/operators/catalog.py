"""Genres, rating statistics and leaderboards for the movie catalog.

Movies have a unique ``movie_id``, a ``title`` and ``genres``. Genres are matched exactly, without
normalization, so that a misspelt genre shows up in the reports instead of being merged silently.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_estimate,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tallyway.functions.numbers import round_measures
from tallyway.functions.ratings import split_genres
from tallyway.functions.sketches import distinct_sketch
from tallyway.operators.joins import lookup_join
from tallyway.operators.ranking import top_k_per_group
from tallyway.workspace import materialize

# The placeholder for a movie without genres, and the default genres for leaderboards.
NO_GENRE = "(no genres listed)"
FEATURED_GENRES = ("Thriller", "Sci-Fi", "Adventure")

_LEADERBOARD_COLUMNS = (
    "genre",
    "rank",
    "movie_id",
    "title",
    "rating_cnt",
    "genres_arr",
)


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per listed genre, keeping duplicates. ``genre_count`` counts all tokens, including ``NO_GENRE``."""
    tokens = split_genres("genres")
    exploded = movies.select(
        "movie_id",
        "title",
        explode(tokens).alias("genre"),
        size(tokens).alias("genre_count"),
    )
    return exploded.filter(col("genre") != NO_GENRE)


def genre_item_counts(movies: DataFrame) -> DataFrame:
    """Count the movies in each genre. Genres are deduplicated within each row to avoid an extra shuffle."""
    exploded = movies.select(explode(_distinct_genres()).alias("genre"))
    return (
        exploded.groupBy("genre").agg(count("*").alias("movie_count")).orderBy("genre")
    )


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute each movie's row count (including null ratings) and mean rating. Supports streaming input."""
    return ratings.groupBy("movie_id").agg(*_rating_count_and_mean())


def item_stats_with_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the rating statistics, title and genre array of each rated movie in the catalog."""
    titles = movies.select(
        "movie_id", "title", split_genres("genres").alias("genres_arr")
    )
    return titles.join(item_rating_stats(ratings), "movie_id")


def filter_by_genre(
    stats: DataFrame, genres: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return one row per movie and matching genre in ``genres``, adding a ``genre`` column."""
    selected_genres = lit(list(genres)).cast("array<string>")
    return stats.select(
        explode(array_intersect("genres_arr", selected_genres)).alias("genre"), "*"
    )


def filter_min_support(stats: DataFrame, count_threshold: int = 10) -> DataFrame:
    """Keep movies with more than ``count_threshold`` ratings, so that their mean is reliable."""
    return stats.filter(col("rating_cnt") > count_threshold)


def most_rated(genre_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most-rated movies per genre, breaking ties by the higher unrounded mean."""
    return _build_leaderboard(genre_stats, [desc("rating_cnt"), desc("avg_rating")], k)


def least_rated(
    genre_stats: DataFrame, k: int = 10, count_threshold: int = 10
) -> DataFrame:
    """Return the ``k`` least-rated movies per genre above ``count_threshold``, breaking ties by higher rounded mean."""
    return _build_leaderboard(
        filter_min_support(genre_stats, count_threshold),
        [asc("rating_cnt"), _rounded_avg_rating().desc()],
        k,
    )


def best_rated(
    genre_stats: DataFrame, k: int = 10, count_threshold: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per genre by rounded mean, among those with over ``count_threshold`` ratings."""
    return _build_leaderboard(
        filter_min_support(genre_stats, count_threshold),
        [_rounded_avg_rating().desc()],
        k,
    )


def worst_rated(
    genre_stats: DataFrame, k: int = 10, count_threshold: int = 10
) -> DataFrame:
    """Return the bottom ``k`` movies per genre by rounded mean, among those with over ``count_threshold`` ratings."""
    return _build_leaderboard(
        filter_min_support(genre_stats, count_threshold),
        [_rounded_avg_rating().asc()],
        k,
    )


def genre_leaderboards(
    movies: DataFrame,
    ratings: DataFrame,
    genres: Sequence[str] = FEATURED_GENRES,
    k: int = 10,
    count_threshold: int = 10,
) -> DataFrame:
    """Build all four leaderboards for each of ``genres`` in a single pass over the ratings."""
    genre_stats = materialize(
        filter_by_genre(item_stats_with_titles(movies, ratings), genres)
    )
    leaderboards = {
        "most_rated": most_rated(genre_stats, k),
        "least_rated": least_rated(genre_stats, k, count_threshold),
        "best_rated": best_rated(genre_stats, k, count_threshold),
        "worst_rated": worst_rated(genre_stats, k, count_threshold),
    }
    combined = reduce(
        DataFrame.union,
        (df.withColumn("board", lit(name)) for name, df in leaderboards.items()),
    )
    return combined.select("genre", "board", *_LEADERBOARD_COLUMNS[1:], "avg_rating")


def genre_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's exact rating count and mean, and its approximate distinct count of ``raters``."""
    joined = lookup_join(
        ratings,
        movies.select("movie_id", _distinct_genres().alias("genres")),
        ["movie_id"],
    )
    raters = hll_sketch_estimate(distinct_sketch("user_id")).alias("raters")
    return (
        joined.withColumn("genre", explode("genres"))
        .groupBy("genre")
        .agg(*_rating_count_and_mean(), raters)
    )


def ratings_quality_report(
    movies: DataFrame, ratings: DataFrame, min_movies: int = 20
) -> DataFrame:
    """Report the number of items checked and violations found for each training data quality rule.

    Ratings should be non-null and reference a known movie, users should rate each movie at most once and
    rate at least ``min_movies`` movies, and every movie should be rated.
    """
    user_counts = (
        ratings.groupBy("user_id", "movie_id")
        .count()
        .groupBy("user_id")
        .agg(count("*").alias("pairs"), count_if(col("count") > 1).alias("repeated"))
    )
    movie_counts = (
        ratings.selectExpr(
            "movie_id", "1 AS rows", "int(rating IS NULL) AS nulls", "0 AS listed"
        )
        .union(movies.selectExpr("movie_id", "0", "0", "1"))
        .groupBy("movie_id")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "nulls", "listed")))
    )
    user_rules = {
        "repeated_pair": (F.sum("pairs"), F.sum("repeated")),
        "light_user": (count("*"), count_if(col("pairs") < min_movies)),
    }
    movie_rules = {
        "null_rating": (F.sum("rows"), F.sum("nulls")),
        "unknown_movie": (F.sum("rows"), F.sum(when(col("listed") == 0, col("rows")))),
        "unrated_movie": (
            F.sum("listed"),
            F.sum(when(col("rows") == 0, col("listed"))),
        ),
    }
    return _count_violations(user_counts, user_rules).union(
        _count_violations(movie_counts, movie_rules)
    )


def _count_violations(
    df: DataFrame, rules: dict[str, tuple[Column, Column]]
) -> DataFrame:
    rule_results = (
        struct(
            lit(rule).alias("rule"),
            zeroifnull(checked).alias("checked"),
            zeroifnull(violations).alias("violations"),
        )
        for rule, (checked, violations) in rules.items()
    )
    return df.agg(array(*rule_results).alias("outcomes")).select(inline("outcomes"))


def _build_leaderboard(
    genre_stats: DataFrame, order_by: Sequence[Column], k: int
) -> DataFrame:
    ranked = top_k_per_group(
        genre_stats, ["genre"], [*order_by, "title", "movie_id"], k
    )
    return ranked.select(
        *_LEADERBOARD_COLUMNS, _rounded_avg_rating().alias("avg_rating")
    )


def _rounded_avg_rating() -> Column:
    return round_measures("avg_rating", "half_up")


def _distinct_genres() -> Column:
    return array_except(split_genres("genres"), lit([NO_GENRE]))


def _rating_count_and_mean() -> tuple[Column, Column]:
    return count("*").alias("rating_cnt"), avg("rating").alias("avg_rating")
