"""Batch and streaming jobs for chat events and the message topic."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators import activity
from tallyway.sources import messages
from tallyway.sources.folder import DataFolder
from tallyway.sources.topics import FolderTopic, Topic
from tallyway.streaming import delivery, sessions, windows
from tallyway.streaming.jobs import StreamJob
from tallyway.streaming.monitor import SenderMonitor
from tallyway.workspace import new_scratch_path

RELAY_MODES = ("producer", "consumer")


def relay(
    mode: str,
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    topic: Topic | None = None,
) -> StreamJob:
    """Build the producer or consumer job. They share only the topic, so each can stop and resume independently.

    The ``producer`` publishes chat events from subscribed channels. The ``consumer`` counts the topic's
    messages and outputs a final sender ranking. ``topic`` defaults to a file-backed topic under ``out_dir``.
    """
    topic = topic or FolderTopic(spark, f"{out_dir}/topic")
    match mode.lower():
        case "producer":
            data = DataFolder(spark, data_dir)
            events = data.stream("chat_events")
            channels = data.table("subscribed_channels")
            return delivery.publish(events, channels, topic, f"{out_dir}/producer")
        case "consumer":
            return SenderMonitor(spark, f"{out_dir}/consumer").closing_ranking(
                topic.read()
            )
    raise ValueError(f"The mode must be one of {RELAY_MODES}, not {mode!r}")


def publish_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish chat events from subscribed channels as JSON messages and return the topic's contents."""
    return relay(
        "producer", spark, data_dir, out_dir or new_scratch_path(spark)
    ).catch_up()


def relay_and_count_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the producer and then the consumer, and return the sender ranking."""
    out_dir = out_dir or new_scratch_path(spark)
    relay("producer", spark, data_dir, out_dir).catch_up()
    return relay("consumer", spark, data_dir, out_dir).catch_up()


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a batch preview of the normalized messages that the producer would publish."""
    data = DataFolder(spark, data_dir)
    subscribed_events = messages.filter_channels(
        data.table("chat_events"), data.table("subscribed_channels")
    )
    return messages.normalize_messages(subscribed_events).drop("arrived_at")


def read_message_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the topic into a typed table of messages."""
    return delivery.store_messages(
        _read_record_stream(spark, data_dir), out_dir
    ).catch_up()


def rejected_topic_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid topic records with a rejection reason."""
    return delivery.quarantine_records(
        _read_record_stream(spark, data_dir), out_dir
    ).catch_up()


def first_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages so that redeliveries do not inflate downstream counts."""
    return delivery.deduplicate_messages(
        _read_record_stream(spark, data_dir), out_dir
    ).catch_up()


def monitor_sender_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank senders over trailing 1- and 10-minute windows, every 30 seconds of arrival time and at end of input."""
    monitor = SenderMonitor(spark, out_dir)
    return monitor.reports_by_arrival(
        _read_record_stream(spark, data_dir), _count_backlog_records(spark, data_dir)
    ).catch_up()


def live_sender_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    stopped: Callable[[], bool] = lambda: False,
    wall_clock: Callable[[], float] = time.time,
    *,
    poll: str = "5 seconds",
) -> DataFrame:
    """Consume the topic from the latest offset and rank senders by wall-clock time until stopped."""
    topic = topic or DataFolder(spark, data_dir).topic()
    return (
        SenderMonitor(spark, out_dir)
        .live_reports(topic, wall_clock)
        .follow(stopped, poll)
    )


def sender_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of active senders with their 1- and 10-minute message counts."""
    return (
        SenderMonitor(spark, out_dir)
        .current_table(_read_record_stream(spark, data_dir))
        .catch_up()
    )


def sliding_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count messages per sender in 1- and 10-minute windows that slide every 30 seconds."""
    return windows.sliding_counts(
        _read_record_stream(spark, data_dir), out_dir
    ).catch_up()


def sender_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_seconds: int = sessions.SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize messages by sender, closing a session once inactivity exceeds ``gap_seconds`` (default 10 minutes)."""
    records = _read_record_stream(spark, data_dir)
    backlog_count = _count_backlog_records(spark, data_dir)
    return sessions.sender_sessions(
        records, out_dir, gap_seconds, backlog_count
    ).catch_up()


def active_senders_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an approximate distinct count of senders per sliding 10-minute window."""
    return windows.active_senders(
        _read_record_stream(spark, data_dir), out_dir
    ).catch_up()


def heavy_senders_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track approximate heavy hitters: senders who account for at least 0.5% of all messages."""
    return windows.heavy_senders(
        _read_record_stream(spark, data_dir), out_dir
    ).catch_up()


def channel_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain per-minute message and distinct sender counts for each subscribed channel."""
    data = DataFolder(spark, data_dir)
    return windows.channel_activity(
        data.stream("chat_events"), data.table("subscribed_channels"), out_dir
    ).catch_up()


def trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank senders over the last 1 and 10 minutes of the stored topic in batch mode."""
    records = DataFolder(spark, data_dir).table("topic_records")
    return activity.trailing_counts(
        messages.decode(records), messages.get_latest_arrival_time(records)
    )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per minute that arrived too late for the windows or had future timestamps."""
    return activity.message_lateness(
        messages.decode(DataFolder(spark, data_dir).table("topic_records"))
    )


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).stream("topic_records")


def _count_backlog_records(spark: SparkSession, data_dir: str) -> int:
    return DataFolder(spark, data_dir).table("topic_records").count()
