"""Serialize chat events to JSON topic records and deserialize them. All transformations also support streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tallyway.functions.columns import evaluate_once
from tallyway.functions.json_fields import (
    as_integer,
    as_string,
    is_missing,
    parse_object,
)
from tallyway.functions.numbers import epoch_seconds
from tallyway.functions.senders import sender_name
from tallyway.operators.joins import lookup_join
from tallyway.workspace import repartition_small_table

# The parser for each message field, in serialization order.
FIELD_PARSERS = {
    "username": as_string,
    "channel_id": as_integer,
    "message_id": as_integer,
    "text": as_string,
    "timestamp": as_integer,
}
REQUIRED_FIELDS = ("username", "message_id", "timestamp")
OPTIONAL_FIELDS = ("channel_id", "text")

# Messages that arrive more than this long after their event time are excluded from sliding windows and sessions.
ALLOWED_LATENESS_SECONDS = 600


def filter_channels(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Filter events to the channels listed in the stored ``channels`` table."""
    return lookup_join(
        events, channels.select("channel_id"), ["channel_id"], "left_semi"
    ).select(events.columns)


def normalize_messages(events: DataFrame) -> DataFrame:
    """Map chat events to the message fields in ``FIELD_PARSERS``, plus the record ID and arrival time."""
    return events.select(
        col("event_no").alias("record_id"),
        col("received_at").alias("arrived_at"),
        sender_name("sender_id", "sender_username", "sender_first_name").alias(
            "username"
        ),
        "channel_id",
        "message_id",
        coalesce("text", lit("")).alias("text"),
        epoch_seconds("sent_at").alias("timestamp"),
    )


def encode(messages: DataFrame) -> DataFrame:
    return messages.select(
        "record_id", "arrived_at", to_json(struct(*FIELD_PARSERS)).alias("payload")
    )


def validate_records(
    records: DataFrame, optional_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse each record's payload and add ``clock`` (arrival time in epoch seconds) and a rejection ``reason``.

    The reason is ``not_an_object``, ``missing_field``, ``wrong_type``, or null for a valid message.
    ``OPTIONAL_FIELDS`` are parsed only if requested in ``optional_fields``, and are null if they have the wrong type.
    """
    field_names = [
        name
        for name in FIELD_PARSERS
        if name in REQUIRED_FIELDS or name in optional_fields
    ]
    schema = ", ".join(f"{name} variant" for name in field_names)
    typed_fields = struct(
        *(FIELD_PARSERS[name](col("_json")[name]).alias(name) for name in field_names)
    )
    parsed = repartition_small_table(records).withColumn(
        "_json", evaluate_once(parse_object("payload", schema))
    )
    parsed = parsed.withColumn("_typed", evaluate_once(typed_fields))
    reason = (
        when(isnull("_json"), "not_an_object")
        .when(
            greatest(*(is_missing(f"_json.{name}") for name in REQUIRED_FIELDS)),
            "missing_field",
        )
        .when(
            greatest(*(isnull(f"_typed.{name}") for name in REQUIRED_FIELDS)),
            "wrong_type",
        )
    )
    arrival_time = epoch_seconds("arrived_at")
    return parsed.select(
        *records.columns,
        "_typed.*",
        arrival_time.alias("clock"),
        reason.alias("reason"),
    )


def decode(records: DataFrame, optional_fields: Sequence[str] = ()) -> DataFrame:
    """Deserialize records into messages, dropping those that fail ``validate_records``."""
    return (
        validate_records(records, optional_fields)
        .filter("reason IS NULL")
        .drop("payload", "reason")
    )


def get_on_time_messages(records: DataFrame) -> DataFrame:
    """Return messages within the allowed lateness, based on each one's own arrival time rather than a watermark."""
    return decode(records).filter(
        col("timestamp") >= col("clock") - ALLOWED_LATENESS_SECONDS
    )


def get_latest_arrival_time(records: DataFrame) -> int | None:
    """Return the latest arrival time of a valid message in epoch seconds, or None if there are no valid messages.

    Older records are decoded only if the last minute of data has no valid message.
    """
    in_last_minute = (
        col("arrived_at")
        >= records.agg(F.max("arrived_at") - expr("INTERVAL 1 MINUTE")).scalar()
    )
    max_times = (
        decode(df).agg(F.max("clock")).first()[0]
        for df in (records.filter(in_last_minute), records)
    )
    return next((max_time for max_time in max_times if max_time is not None), None)


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed ``validate_records``, with their raw payload and rejection reason."""
    return validated.filter("reason IS NOT NULL").select(
        "record_id", "reason", "payload"
    )
