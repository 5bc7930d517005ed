"""Jobs that profile and ingest incoming CSV files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyway.sources import loads, typed_files
from tallyway.sources.csv_files import infer_column_types
from tallyway.sources.folder import DataFolder

DELIVERIES = ("trip_lines", "movie_lines", "rating_lines")


def read_csv_inferred(
    spark: SparkSession, data_dir: str, *, sources: Sequence[str] = DELIVERIES
) -> DataFrame:
    """Infer each input file's column types from all of its values to detect schema drift."""
    return infer_column_types(
        _read_source_lines(spark, data_dir, sources), typed_files.FILE_KEY
    )


def load_csv_typed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sources: Sequence[str] = DELIVERIES
) -> DataFrame:
    """Load arbitrary CSV files into tables with inferred schemas and return one row per cell.

    Each source is a table of raw lines, or a file or directory ``NAME.csv``. Lines that do not match their header
    are quarantined.
    """
    return typed_files.load_typed_files(
        _read_source_lines(spark, data_dir, sources), out_dir
    )


def load_trip_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load monthly trip files into a typed table, and quarantine malformed lines."""
    return loads.load_trip_files(
        DataFolder(spark, data_dir).lines("trip_lines"), out_dir
    )


def load_rating_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load rating files into a typed table, validating IDs, timestamps and the half-star rating scale."""
    return loads.load_rating_files(
        DataFolder(spark, data_dir).lines("rating_lines"), out_dir
    )


def load_movie_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert catalog files into a stored copy of the movie catalog."""
    data = DataFolder(spark, data_dir)
    from_raw_files = not data.has_table("movie_lines")
    return loads.load_movie_files(
        data.movies(), data.lines("movie_lines"), out_dir, by_file_name=from_raw_files
    )


def merge_new_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert rating files into the stored ratings, keeping each user's latest rating of each movie."""
    data = DataFolder(spark, data_dir)
    return loads.merge_new_ratings(data.ratings(), data.lines("rating_lines"), out_dir)


def refresh_station_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update stored station counts from monthly trip files without reprocessing history."""
    data = DataFolder(spark, data_dir)
    return loads.refresh_station_flows(data.trips(), data.lines("trip_lines"), out_dir)


def _read_source_lines(
    spark: SparkSession, data_dir: str, sources: Sequence[str]
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return reduce(
        DataFrame.union,
        (data.lines(name).withColumn("source", lit(name)) for name in sources),
    )
