"""Read job inputs from a folder of Parquet tables or their raw source files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tallyway.files import File
from tallyway.sources import geojson
from tallyway.sources.csv_files import (
    get_valid_rows,
    read_by_header,
    read_lines,
    get_rejected_lines,
)
from tallyway.sources.layouts import (
    HEADER_ALIASES,
    MOVIE_FIELDS,
    RATING_FIELDS,
    TRIP_FIELDS,
)
from tallyway.sources.places import valid_places
from tallyway.sources.topics import RECORD_SCHEMA, FolderTopic, stream_files
from tallyway.workspace import materialize, new_scratch_path

_FILE_LINES_SCHEMA = "line_no long, file_name string, raw_line string"
_TRIPS_SCHEMA = """
    trip_seconds int, start_time timestamp, stop_time timestamp,
    start_station_id long, start_name string, start_lat double, start_lon double,
    end_station_id long, end_name string, end_lat double, end_lon double, bike_id long, user_type string
"""

# Layouts for the tables that can also be read from CSV files with a header.
LAYOUTS = {
    "trips": TRIP_FIELDS,
    "fleet_trips": TRIP_FIELDS,
    "movies": MOVIE_FIELDS,
    "ratings": RATING_FIELDS,
}

SCHEMAS = {
    "place_lines": "line_no long, raw_line string",
    "trip_lines": _FILE_LINES_SCHEMA,
    "movie_lines": _FILE_LINES_SCHEMA,
    "rating_lines": _FILE_LINES_SCHEMA,
    "trips": _TRIPS_SCHEMA,
    "fleet_trips": _TRIPS_SCHEMA,
    "zone_features": "feature_no long, feature string",
    "subscribed_channels": "channel_id long, title string",
    "chat_events": """
        event_no long, channel_id long, message_id long, sender_id long, sender_username string,
        sender_first_name string, text string, sent_at timestamp, received_at timestamp
    """,
    "topic_records": RECORD_SCHEMA,
    "movies": "movie_id long, title string, genres string",
    "ratings": "user_id long, movie_id long, rating double, rated_at long",
}

_log = logging.getLogger(__name__)


class DataFolder:
    """Reads each input from ``NAME.parquet``, falling back to raw files. Either may be a file or a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def has_table(self, name: str) -> bool:
        return self._has(f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            self._at(f"{name}.parquet")
        )

    def stream(self, name: str) -> DataFrame:
        return stream_files(self._spark, self._at(f"{name}.parquet"), SCHEMAS[name])

    def topic(self) -> FolderTopic:
        return FolderTopic(self._spark, self._at("topic_records.parquet"))

    def lines(self, name: str) -> DataFrame:
        """Read a ``*_lines`` table, falling back to the raw lines of ``NAME.csv``."""
        return (
            self.table(name)
            if self.has_table(name)
            else read_lines(self._spark, self._at(f"{name}.csv"))
        )

    def places(self) -> DataFrame:
        return valid_places(self.lines("place_lines"))

    def zones(self) -> DataFrame:
        """From the table, a FeatureCollection ``zone_features.geojson``, or lines in ``zone_features.geojsonl``."""
        if self._has("zone_features.parquet"):
            features = self.table("zone_features")
        elif self._has("zone_features.geojsonl"):
            features = geojson.read_feature_lines(
                self._spark, self._at("zone_features.geojsonl")
            )
        else:
            features = geojson.read_feature_collection(
                self._spark, self._at("zone_features.geojson")
            )
        return geojson.parse_zones(features)

    def trips(self) -> DataFrame:
        return self._table_or_csv("trips")

    def fleet_trips(self) -> DataFrame:
        return self._table_or_csv("fleet_trips")

    def movies(self) -> DataFrame:
        return self._table_or_csv("movies")

    def ratings(self) -> DataFrame:
        return self._table_or_csv("ratings")

    def rejected_lines(self, name: str) -> DataFrame:
        """Return the data lines of ``NAME.csv`` that fail validation, with their rejection reasons."""
        return get_rejected_lines(self._checked_csv(name))

    def _table_or_csv(self, name: str) -> DataFrame:
        """Read a Parquet table, falling back to the valid rows of ``NAME.csv``.

        CSV files are parsed once. Rejected lines are quarantined in the shared scratch directory,
        and the location is logged as a warning.
        """
        if self.has_table(name):
            return self.table(name)
        rejected_raw_line = when(isnotnull("reason"), col("raw_line"))
        validated = materialize(
            self._checked_csv(name).withColumn("raw_line", rejected_raw_line)
        )
        if num_rejected := get_rejected_lines(validated).count():
            quarantine_path = f"{new_scratch_path(self._spark)}/quarantine"
            get_rejected_lines(validated).write.parquet(quarantine_path)
            _log.warning(
                "%d lines of %s.csv cannot be read and were set aside in %s",
                num_rejected,
                name,
                quarantine_path,
            )
        return get_valid_rows(validated).drop("line_no", "file_name")

    def _checked_csv(self, name: str) -> DataFrame:
        return read_by_header(
            self._spark, self._at(f"{name}.csv"), LAYOUTS[name], HEADER_ALIASES
        )

    def _has(self, file_name: str) -> bool:
        return File(self._spark, self._at(file_name)).exists()

    def _at(self, file_name: str) -> str:
        return f"{self._path}/{file_name}"
