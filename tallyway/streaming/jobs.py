"""Write streams to tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyway.functions.columns import ColumnOrName
from tallyway.sources.store import Merge, Store
from tallyway.sources.topics import stream_checkpoint
from tallyway.workspace import new_scratch_path, short_lived_tables


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to run. A job recreated with the same path resumes from its checkpoint.

    ``finish`` runs any finalization after the stream stops and returns the result.
    """

    writer: DataStreamWriter
    finish: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.finish()

    def start(self, trigger_interval: str = "5 seconds") -> StreamingQuery:
        return self.writer.trigger(processingTime=trigger_interval).start()

    def follow(
        self, should_stop: Callable[[], bool], trigger_interval: str = "5 seconds"
    ) -> DataFrame:
        """Process incoming data until ``should_stop`` returns true."""
        query = self.start(trigger_interval)
        try:
            while not (should_stop() or query.awaitTermination(0.2)):
                pass
        finally:
            query.stop()
        return self.finish()


def stream_to_parquet(df: DataFrame, path: str | None, table: str) -> StreamJob:
    """Append a stream to the plain Parquet directory ``table`` under ``path``."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    writer = df.writeStream.format("parquet").option("path", f"{path}/{table}")
    writer = writer.option("checkpointLocation", stream_checkpoint(path))
    return StreamJob(
        writer, lambda: spark.read.schema(df.schema).parquet(f"{path}/{table}")
    )


def stream_to_store(
    df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], None],
    finish: Callable[[], DataFrame],
    output_mode: str = "update",
) -> StreamJob:
    """Call ``process_batch`` on each micro-batch within a commit that also records the batch ID.

    Spark replays the last batch after a crash. If that batch was already committed, it is recomputed, as
    Spark's state store requires, but not applied again.
    """
    # Stopping the query does not wait for a batch callback that is still running in Python.
    batch_lock = threading.Lock()

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch", -1):
            batch.write.format("noop").mode("append").save()
            return
        with batch_lock, short_lived_tables(), store.commit():
            process_batch(batch)
            store.notes["batch"] = batch_id

    def finish_with_lock() -> DataFrame:
        with batch_lock:
            return finish()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return StreamJob(
        writer.option("checkpointLocation", stream_checkpoint(store.path)),
        finish_with_lock,
    )


def stream_to_table(
    df: DataFrame, path: str | None, table: str, merge: Merge | None = None
) -> StreamJob:
    """Append each micro-batch to a store table under ``path``, or upsert it if ``merge`` is given."""
    store = Store(df.sparkSession, path)
    write_batch = (
        partial(store.upsert, table, merge=merge)
        if merge
        else partial(store.append, table)
    )
    return stream_to_store(
        df, store, write_batch, partial(store.read, table, df.schema)
    )


def is_backlog_processed(store: Store, batch: DataFrame, backlog_size: int) -> bool:
    """Add the batch to ``rows_seen`` and return whether all ``backlog_size`` initial rows have been read.

    Call within the batch's commit. Files do not guarantee row order, so earlier arrivals may appear until then.
    """
    store.notes["rows_seen"] = store.notes.get("rows_seen", 0) + batch.count()
    return store.notes["rows_seen"] >= backlog_size


def running_totals(
    df: DataFrame, keys: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream, adding an ``is_new`` flag for groups first seen in the current batch.

    In a streaming query, ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        *aggregates, (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    )
