"""Jobs that report on the movie catalog and its ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators import catalog
from tallyway.operators.catalog import FEATURED_GENRES
from tallyway.sources.folder import DataFolder
from tallyway.sources.store import Store
from tallyway.streaming import ratings as rating_streams


def genre_leaderboards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    genres: Sequence[str] = FEATURED_GENRES,
    k: int = 10,
    more_than: int = 10,
) -> DataFrame:
    """Write the most, least, best and worst rated movies in ``genres``, and the movie count of every genre."""
    data = DataFolder(spark, data_dir)
    store = Store(spark, out_dir)
    with store.commit():
        store.replace("genre_item_counts", catalog.genre_item_counts(data.movies()))
        store.replace(
            "leaderboards",
            catalog.genre_leaderboards(
                data.movies(), data.ratings(), genres, k, more_than
            ),
        )
    return store.read("leaderboards")


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and genre, with the movie's genre count."""
    return catalog.explode_genres(DataFolder(spark, data_dir).movies())


def genre_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in each genre."""
    return catalog.genre_item_counts(DataFolder(spark, data_dir).movies())


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean for every rated movie id, including ids missing from the catalog."""
    return catalog.item_rating_stats(DataFolder(spark, data_dir).ratings())


def item_stats_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean for every rated movie in the catalog, with its title and genres."""
    data = DataFolder(spark, data_dir)
    return catalog.item_stats_with_titles(data.movies(), data.ratings())


def most_rated(
    spark: SparkSession, data_dir: str, *, genres: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return the ten movies with the most ratings in each of ``genres``."""
    return catalog.most_rated(_item_stats_for_genres(spark, data_dir, genres))


def least_rated(
    spark: SparkSession, data_dir: str, *, genres: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return the ten movies with the fewest ratings in each of ``genres``, among those with more than ten ratings."""
    return catalog.least_rated(_item_stats_for_genres(spark, data_dir, genres))


def best_rated(
    spark: SparkSession, data_dir: str, *, genres: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return the ten highest-rated movies with more than ten ratings in each of ``genres``."""
    return catalog.best_rated(_item_stats_for_genres(spark, data_dir, genres))


def worst_rated(
    spark: SparkSession, data_dir: str, *, genres: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return the ten lowest-rated movies with more than ten ratings in each of ``genres``."""
    return catalog.worst_rated(_item_stats_for_genres(spark, data_dir, genres))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean rating and approximate distinct user count per genre."""
    data = DataFolder(spark, data_dir)
    return catalog.genre_rating_summary(data.movies(), data.ratings())


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five data quality checks on the ratings and the catalog before training."""
    data = DataFolder(spark, data_dir)
    return catalog.ratings_quality_report(data.movies(), data.ratings())


def stream_item_rating_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count and mean from the ratings stream."""
    return rating_streams.item_stats(
        DataFolder(spark, data_dir).stream("ratings"), out_dir
    ).catch_up()


def _item_stats_for_genres(
    spark: SparkSession, data_dir: str, genres: Sequence[str]
) -> DataFrame:
    return catalog.filter_by_genre(item_stats_with_titles(spark, data_dir), genres)
