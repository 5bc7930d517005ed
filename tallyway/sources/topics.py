"""Message topics backed by Kafka or by a directory that emulates it. Both use ``RECORD_SCHEMA``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyway.files import File
from tallyway.sources.store import Store

RECORD_SCHEMA = "record_id long, arrived_at timestamp, payload string"
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
BATCH_RECORDS_PER_CORE = 2_000_000

# A Kafka record ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Stream all records in micro-batches of bounded size."""

    def read_newest(self, progress_store: Store) -> DataFrame:
        """Stream only records that arrive after the job that owns ``progress_store`` first starts."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of records to the topic."""

    def stored(self) -> DataFrame:
        """Return all records currently in the topic as a batch DataFrame."""


def stream_checkpoint(path: str) -> str:
    """Return the checkpoint location for the stream that writes under ``path``."""
    return f"{path}/_stream"


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table as a stream of its files, in batches of up to ``BATCH_BYTES_PER_CORE``."""
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file source only accepts directories and globs, so pass a single file as a glob.
    parent, separator, name = path.rpartition("/")
    return reader.parquet(
        f"{parent}{separator}{{{name}}}" if File(spark, path).is_file() else path
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Spark's file sink guarantees exactly-once output, even after a crash."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        self._create()
        return stream_files(self.spark, self.path, RECORD_SCHEMA)

    def read_newest(self, progress_store: Store) -> DataFrame:
        """Stream only new records. On first start, existing files are checkpointed without being read."""
        if "skipped_backlog" not in progress_store.notes:
            noop_writer = (
                self.read()
                .writeStream.foreachBatch(lambda batch, batch_id: None)
                .trigger(availableNow=True)
            )
            noop_writer.option(
                "checkpointLocation", stream_checkpoint(progress_store.path)
            ).start().awaitTermination()
            with progress_store.commit():
                progress_store.notes["skipped_backlog"] = True
        return self.read()

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.format("parquet").option("path", self.path)

    def stored(self) -> DataFrame:
        self._create()
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def _create(self) -> None:
        """Create the topic directory if missing, so a consumer can start before anything is published."""
        folder = File(self.spark, self.path)
        if not folder.exists():
            folder.make_folder()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of unkeyed UTF-8 values, using the Kafka record timestamp as the arrival time.

    Requires Spark's Kafka connector. Delivery is at-least-once: a producer may republish its last batch after a crash.
    """

    spark: SparkSession
    servers: str
    name: str

    def read(self) -> DataFrame:
        return self._load(self._stream_reader(), "earliest")

    def read_newest(self, progress_store: Store) -> DataFrame:
        return self._load(self._stream_reader(), "latest")

    def writer(self, records: DataFrame) -> DataStreamWriter:
        writer = records.select(col("payload").alias("value")).writeStream.format(
            "kafka"
        )
        return writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        )

    def stored(self) -> DataFrame:
        return self._load(self.spark.read, "earliest")

    def _stream_reader(self) -> DataStreamReader:
        max_batch_records = (
            BATCH_RECORDS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self.spark.readStream.option("maxOffsetsPerTrigger", max_batch_records)

    def _load(self, reader, starting_offsets: str) -> DataFrame:
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
        return from_kafka(
            reader.option("subscribe", self.name)
            .option("startingOffsets", starting_offsets)
            .load()
        )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``RECORD_SCHEMA``."""
    return df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("record_id"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )
