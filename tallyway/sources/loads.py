"""Incrementally load source files into stored tables.

Each load commits the valid rows, rejected lines and file names atomically. This makes loads idempotent:
previously loaded files are skipped, and an interrupted load can be safely retried.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tallyway.operators import flows
from tallyway.operators.joins import lookup_join
from tallyway.sources.csv_files import (
    Field,
    get_valid_rows,
    validate_lines,
    get_rejected_lines,
)
from tallyway.sources.layouts import MOVIE_FIELDS, RATING_FIELDS, TRIP_FIELDS
from tallyway.sources.store import Merge, Store

_STATION_COUNTS_MERGE = Merge(
    [*flows.STATION_COLUMNS, "side"], summed=flows.COUNT_COLUMNS
)
_LATEST_MOVIE_MERGE = Merge(
    ["movie_id"], latest_by=["delivered", "file_order", "line_no"], summed=["known"]
)
_LATEST_RATING_MERGE = Merge(
    ["user_id", "movie_id"], latest_by=["rated_at", "from_file", "rating"]
)


def load_trip_files(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Append trips from new files to the ``trips`` table under ``path``, and return the table."""
    store = Store(lines.sparkSession, path)
    with _ingest_new_files(store, lines, TRIP_FIELDS) as trips:
        store.append("trips", trips)
    return store.read("trips")


def load_rating_files(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Append ratings from new files to the ``ratings`` table under ``path``, and return the table."""
    store = Store(lines.sparkSession, path)
    with _ingest_new_files(store, lines, RATING_FIELDS) as ratings:
        store.append("ratings", ratings)
    return store.read("ratings")


def refresh_station_flows(
    initial_trips: DataFrame, lines: DataFrame, path: str | None = None
) -> DataFrame:
    """Add trips from new files to the stored station counts. ``initial_trips`` is only read to seed a new table."""
    store = Store(lines.sparkSession, path)

    def upsert_counts(trips: DataFrame) -> None:
        store.upsert(
            "stations",
            flows.station_flows(trips).withColumn("side", flows.station_side()),
            _STATION_COUNTS_MERGE,
        )

    if "stations" not in store:
        with store.commit():
            upsert_counts(initial_trips)
    with _ingest_new_files(store, lines, TRIP_FIELDS) as new_trips:
        upsert_counts(new_trips)
    return store.read("stations").drop("side")


def load_movie_files(
    movies: DataFrame,
    lines: DataFrame,
    path: str | None = None,
    by_file_name: bool = False,
) -> DataFrame:
    """Upsert new catalog files into a stored copy of ``movies``.

    An update overwrites both title and genres, even with null. The highest ``line_no`` takes precedence across loads.
    If line numbers are reassigned on every read, set ``by_file_name`` to order by file name first.
    ``status`` indicates whether a movie was ``inserted``, ``replaced`` or ``kept`` since the table was initialized.
    """
    store = Store(lines.sparkSession, path)
    if "movies" not in store:
        with store.commit():
            metadata = (
                "false AS delivered",
                "'' AS file_order",
                "0L AS line_no",
                "1L AS known",
            )
            store.replace("movies", movies.selectExpr("*", *metadata))
    with _ingest_new_files(store, lines, MOVIE_FIELDS) as updates:
        file_order = "file_name" if by_file_name else "''"
        metadata = (
            "true AS delivered",
            f"{file_order} AS file_order",
            "line_no",
            "0L AS known",
        )
        store.upsert(
            "movies",
            _LATEST_MOVIE_MERGE(updates.selectExpr(*movies.columns, *metadata)),
            _LATEST_MOVIE_MERGE,
        )
    status = (
        when(~col("delivered"), "kept")
        .when(col("known") > 0, "replaced")
        .otherwise("inserted")
    )
    return store.read("movies").select(*movies.columns, status.alias("status"))


def merge_new_ratings(
    ratings: DataFrame, lines: DataFrame, path: str | None = None
) -> DataFrame:
    """Upsert new rating files into a stored copy of ``ratings``, deduplicating by user and movie.

    The row with the latest ``rated_at`` is kept. Ties prefer file rows over initial rows, then the higher rating.
    """
    store = Store(lines.sparkSession, path)

    def upsert_ratings(updates: DataFrame, from_file: bool) -> None:
        rated = updates.filter("rating IS NOT NULL").select(
            *ratings.columns, lit(from_file).alias("from_file")
        )
        store.upsert("ratings", _LATEST_RATING_MERGE(rated), _LATEST_RATING_MERGE)

    if "ratings" not in store:
        with store.commit():
            upsert_ratings(ratings, from_file=False)
    with _ingest_new_files(store, lines, RATING_FIELDS) as new_ratings:
        upsert_ratings(new_ratings, from_file=True)
    return store.read("ratings").selectExpr(
        *ratings.columns, "if(from_file, 'file', 'stored') AS origin"
    )


@contextmanager
def _ingest_new_files(
    store: Store, lines: DataFrame, layout: Sequence[Field]
) -> Iterator[DataFrame]:
    """Yield valid rows from new files, quarantine rejected lines and record the file names, all in one commit."""
    if "loaded_files" in store:
        lines = lookup_join(
            lines, store.read("loaded_files"), ["file_name"], "left_anti"
        ).select(lines.columns)
    validated = validate_lines(lines, layout).withColumn(
        "raw_line", when(isnotnull("reason"), col("raw_line"))
    )
    validated.persist()
    try:
        with store.commit():
            yield get_valid_rows(validated)
            store.append("quarantine", get_rejected_lines(validated))
            store.append("loaded_files", validated.select("file_name").distinct())
    finally:
        validated.unpersist()
