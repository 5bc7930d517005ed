"""Publish chat events to a topic and ingest the topic's messages into tables."""

from pyspark.sql import DataFrame

from tallyway.sources import messages
from tallyway.sources.store import Merge, Store
from tallyway.sources.topics import Topic, stream_checkpoint
from tallyway.streaming.jobs import StreamJob, stream_to_parquet, stream_to_store


def write_message_stream(messages_df: DataFrame, topic: Topic, path: str) -> StreamJob:
    """Publish a stream of messages as JSON, checkpointing under ``path``. The job's result is the decoded topic."""
    writer = topic.writer(messages.encode(messages_df)).option(
        "checkpointLocation", stream_checkpoint(path)
    )
    return StreamJob(
        writer,
        lambda: messages.decode(topic.stored(), messages.OPTIONAL_FIELDS).select(
            *messages.FIELD_PARSERS
        ),
    )


def publish(
    events: DataFrame, channels: DataFrame, topic: Topic, path: str
) -> StreamJob:
    """Publish one message for each chat event in the followed ``channels``."""
    return write_message_stream(
        messages.normalize_messages(messages.filter_channels(events, channels)),
        topic,
        path,
    )


def store_messages(records: DataFrame, path: str | None = None) -> StreamJob:
    """Append the topic's messages to the typed ``messages`` table, skipping invalid records."""
    decoded = messages.decode(records, messages.OPTIONAL_FIELDS)
    return stream_to_parquet(
        decoded.select("record_id", *messages.FIELD_PARSERS), path, "messages"
    )


def quarantine_records(records: DataFrame, path: str | None = None) -> StreamJob:
    """Append invalid records to the ``quarantine`` table with their rejection reason."""
    return stream_to_parquet(
        messages.rejected_records(messages.validate_records(records)),
        path,
        "quarantine",
    )


def deduplicate_messages(records: DataFrame, path: str | None = None) -> StreamJob:
    """Deduplicate by channel and message ID, keeping the earliest delivery however late duplicates arrive.

    Uses an upsert because ``dropDuplicates`` would keep an arbitrary delivery within a batch, shuffle every copy of
    a message to one task, and retain every key in state indefinitely. The table is the only state, and batches may
    arrive out of order. Messages with a null channel cannot be uniquely identified, so all of them are kept.
    """
    columns = ["record_id", "username", "channel_id", "message_id", "timestamp"]
    # Bitwise NOT reverses the sort order, so the earliest arrival ranks highest, with ties broken by lowest ID.
    precedence = (
        "struct(~unix_micros(arrived_at) AS time, ~record_id AS id) AS precedence"
    )
    deliveries = messages.decode(records, ["channel_id"])
    deliveries = deliveries.selectExpr(
        *columns, "if(channel_id IS NULL, record_id, NULL) AS apart", precedence
    )
    keep_earliest = Merge(
        ["channel_id", "message_id", "apart"], latest_by=["precedence"]
    )
    store = Store(records.sparkSession, path)

    def process_batch(batch: DataFrame) -> None:
        store.upsert("messages", keep_earliest(batch), keep_earliest)

    return stream_to_store(
        deliveries,
        store,
        process_batch,
        lambda: store.read("messages", deliveries.schema).select(columns),
    )
