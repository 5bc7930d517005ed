"""Field definitions for the trip, movie and rating CSV files, in column order."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tallyway.functions.ratings import on_star_scale
from tallyway.sources.csv_files import Field

TRIP_FIELDS = (
    Field("trip_seconds", IntegerType()),
    Field("start_time", TimestampType()),
    Field("stop_time", TimestampType()),
    Field("start_station_id", LongType()),
    Field("start_name", StringType()),
    Field("start_lat", DoubleType()),
    Field("start_lon", DoubleType()),
    Field("end_station_id", LongType()),
    Field("end_name", StringType()),
    Field("end_lat", DoubleType()),
    Field("end_lon", DoubleType()),
    Field("bike_id", LongType()),
    Field("user_type", StringType()),
)

MOVIE_FIELDS = (
    Field("movie_id", LongType(), required=True),
    Field("title", StringType()),
    Field("genres", StringType()),
)

RATING_FIELDS = (
    Field("user_id", LongType(), required=True),
    Field("movie_id", LongType(), required=True),
    Field("rating", DoubleType(), accepts=on_star_scale),
    Field("rated_at", LongType(), required=True),
)

# Maps field names to CSV header names. A file read by header must contain each of its layout's fields listed here.
HEADER_ALIASES = {
    "start_name": "start station name",
    "start_lat": "start station latitude",
    "start_lon": "start station longitude",
    "end_name": "end station name",
    "end_lat": "end station latitude",
    "end_lon": "end station longitude",
    "movie_id": "movieId",
    "title": "title",
    "genres": "genres",
    "user_id": "userId",
    "rating": "rating",
    "rated_at": "timestamp",
}
