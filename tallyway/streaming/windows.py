"""Event-time message counts, upserted into tables per micro-batch. Batches may arrive out of order."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    try_add,
    when,
)

from tallyway.functions.numbers import epoch_seconds, floor_to
from tallyway.functions.sketches import distinct_sketch, approx_top_k
from tallyway.operators.activity import WINDOW_MINUTES
from tallyway.operators.joins import lookup_join
from tallyway.sources import messages
from tallyway.sources.store import Merge, Store
from tallyway.streaming.jobs import StreamJob, stream_to_store, running_totals
from tallyway.workspace import materialize

SLIDE_SECONDS = 30


def sliding_counts(
    records: DataFrame,
    path: str | None = None,
    minutes: Sequence[int] = WINDOW_MINUTES,
    slide: int = SLIDE_SECONDS,
) -> StreamJob:
    """Maintain per-sender message counts for each window length in ``minutes``, sliding every ``slide`` seconds.

    Each batch is pre-aggregated by sender and pane before its counts are added to the overlapping windows. The
    query is stateless, so windows that no longer change exist only in the table.
    """
    pane_seconds = math.gcd(slide, *(60 * length for length in minutes))
    merge = Merge(["window_minutes", "window_end", "username"], summed=["n"])
    store = Store(records.sparkSession, path)

    def process_batch(batch: DataFrame) -> None:
        panes = messages.get_on_time_messages(batch).groupBy(
            "username", floor_to("timestamp", pane_seconds).alias("pane")
        )
        windowed = (
            panes.agg(count("*").alias("n"))
            .withColumn("window_minutes", explode(lit(list(minutes))))
            .withColumn(
                "window_end",
                _explode_window_ends(col("pane"), 60 * col("window_minutes"), slide),
            )
        )
        store.upsert("counts", merge(windowed.select(*merge.key, "n")), merge)

    schema = "window_minutes int, window_end long, username string, n long"
    return stream_to_store(
        records, store, process_batch, partial(store.read, "counts", schema)
    )


def active_senders(
    records: DataFrame,
    path: str | None = None,
    minutes: int = 10,
    slide: int = SLIDE_SECONDS,
) -> StreamJob:
    """Maintain the exact message count and approximate distinct sender count for each sliding window.

    Each message updates only the sketch for its pane of ``slide`` seconds. Windows covering an updated pane
    are then recomputed by merging their panes, so window overlap adds no per-message cost.
    """
    window_seconds = 60 * minutes
    if window_seconds % slide:
        raise ValueError("The window must be a whole number of slides")
    store = Store(records.sparkSession, path)

    def process_batch(batch: DataFrame) -> None:
        on_time_df = messages.get_on_time_messages(batch).withColumn(
            "pane_end", _explode_window_ends(col("timestamp"), lit(slide), slide)
        )
        aggs = count("*").alias("messages"), distinct_sketch("username").alias("sketch")
        batch_panes = materialize(on_time_df.groupBy("pane_end").agg(*aggs))
        min_end, max_end = batch_panes.agg(F.min("pane_end"), F.max("pane_end")).first()
        if min_end is None:
            return
        store.append("panes", batch_panes)
        windows = (
            store.read("panes")
            .filter(
                (col("pane_end") > min_end - window_seconds)
                & (col("pane_end") - window_seconds < max_end)
            )
            .withColumn(
                "window_end",
                _explode_window_ends(col("pane_end") - 1, lit(window_seconds), slide),
            )
            .filter(
                (col("window_end") >= min_end)
                & (col("window_end") - window_seconds < max_end)
            )
            .groupBy("window_end")
            .agg(
                F.sum("messages").alias("messages"),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("senders"),
            )
        )
        store.upsert("windows", windows, Merge(["window_end"], latest_by=["messages"]))

    def finish() -> DataFrame:
        return store.read("windows", "window_end long, messages long, senders long")

    return stream_to_store(records, store, process_batch, finish)


def heavy_senders(
    records: DataFrame,
    path: str | None = None,
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> StreamJob:
    """Track heavy hitters (senders with at least ``min_share`` of all messages) using fixed-size state.

    Count error is less than ``max_error`` times the total, and no sender below ``min_share - max_error`` is included.
    """
    top_senders = approx_top_k(
        "username", int(1 / (min_share - max_error)) + 1, max_error / 2
    )
    heavy_hitters = (
        messages.decode(records)
        .agg(top_senders.alias("frequent"), count("*").alias("total"))
        .select(inline("frequent").alias("username", "n"), "total")
        .filter(col("n") >= (min_share - max_error / 2) * col("total"))
    )
    store = Store(records.sparkSession, path)
    process_batch = partial(store.replace, "senders")
    finish = partial(store.read, "senders", heavy_hitters.schema)
    return stream_to_store(heavy_hitters, store, process_batch, finish, "complete")


def channel_activity(
    events: DataFrame, channels: DataFrame, path: str | None = None
) -> StreamJob:
    """Maintain exact message and distinct sender counts per followed channel and minute, including all late events.

    State holds one entry per channel and minute with its running count, plus one per sender in that minute. Each
    batch emits the running count and the number of new senders, so the full sender list is never collected.
    """
    keys = ["channel_id", "minute_start"]
    keyed_events = (
        messages.filter_channels(events, channels)
        .withColumn("minute_start", floor_to(epoch_seconds("sent_at"), 60))
        .withColumn("sender", explode(array_distinct(array("sender_id", lit(None)))))
    )
    counts = running_totals(
        keyed_events, [*keys, "sender"], count("*").alias("messages")
    )
    counts = counts.selectExpr(
        *keys, "messages", "bigint(is_new AND sender IS NOT NULL) AS senders"
    )
    merge = Merge(keys, latest_by=["messages"], summed=["senders"])
    store = Store(events.sparkSession, path)

    def finish() -> DataFrame:
        enriched_df = lookup_join(
            store.read("minutes", counts.schema), channels, ["channel_id"], "left"
        )
        return enriched_df.select(
            "channel_id", "title", "minute_start", "messages", "senders"
        )

    return stream_to_store(
        counts,
        store,
        lambda batch: store.upsert("minutes", merge(batch), merge),
        finish,
    )


def _explode_window_ends(
    timestamp: Column, window_seconds: Column, slide: int
) -> Column:
    """Generate one row with the end time of each window that contains ``timestamp``."""
    first_end = try_add(floor_to(timestamp, slide), lit(slide))
    last_end = try_add(timestamp, window_seconds)
    return explode(
        when(first_end <= last_end, sequence(first_end, last_end, lit(slide)))
    )
