"""Incrementally compute per-zone counts from a stream of trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyway.operators import routes
from tallyway.operators.polygons import ZoneIndex
from tallyway.sources.store import Merge, Store
from tallyway.streaming.jobs import StreamJob, stream_to_store

_HOURLY_COUNTS_MERGE = Merge(
    ["zone_id", "hour_start"], summed=["start_count", "end_count"]
)


def zone_hourly_flows(
    trips: DataFrame, zones: DataFrame, path: str | None = None
) -> StreamJob:
    """Maintain departures, arrivals and the ``net_gain`` of bikes per zone and hour.

    Each batch adds its counts to the table, so the query is stateless and accepts arbitrarily late trips.
    """
    zone_index = ZoneIndex(zones)
    store = Store(trips.sparkSession, path)

    def process_batch(batch: DataFrame) -> None:
        store.upsert(
            "hourly", routes.zone_hourly_counts(batch, zone_index), _HOURLY_COUNTS_MERGE
        )

    def finish() -> DataFrame:
        hourly_counts = store.read(
            "hourly", "zone_id long, hour_start long, start_count long, end_count long"
        )
        return hourly_counts.withColumn(
            "net_gain", col("end_count") - col("start_count")
        )

    return stream_to_store(trips, store, process_batch, finish)
