"""Chat message aggregations by sender and time window.

Messages have a ``username``, an event time ``timestamp`` and an arrival time ``clock``, both in epoch
seconds. Trailing windows have no upper bound, so a future-dated message is counted as soon as it arrives.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_subtract,
    when,
)

from tallyway.functions.numbers import floor_to
from tallyway.operators.joins import lookup_join
from tallyway.operators.ranking import rank_all

# Window durations in minutes, and the minimum interval between reports in seconds.
WINDOW_MINUTES = (1, 10)
REPORT_SECONDS = 30

MINUTES_PER_SLICE = 1440

REPORT_SCHEMA = "as_of long, window_minutes int, rank int, username string, n long"

_SECONDS_PER_DAY = 86_400


def count_arrivals(messages: DataFrame) -> DataFrame:
    """Sum ``n`` by sender, event time and arrival time, so even high-volume senders have few rows per second."""
    return messages.groupBy("username", "timestamp", "clock").agg(F.sum("n").alias("n"))


def trailing_counts(
    messages: DataFrame,
    as_of: int | None,
    window_minutes: Sequence[int] = WINDOW_MINUTES,
) -> DataFrame:
    """Rank senders by message count for each trailing window at ``as_of``."""
    return ranking_at(messages.withColumn("n", lit(1)), as_of, window_minutes)


def ranking_at(
    counts: DataFrame, as_of: int | None, window_minutes: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """Build one report from rows of ``username``, ``timestamp`` and ``n``. It is empty if ``as_of`` is None."""
    report_time = lit(as_of).cast("long")
    recent_counts = counts.filter(
        col("timestamp") >= report_time - 60 * max(window_minutes)
    ).withColumn("as_of", report_time)
    return build_activity_report(
        _explode_windows(recent_counts, window_minutes).filter(
            "timestamp >= as_of - 60 * window_minutes"
        )
    )


def rankings_at(
    arrivals: DataFrame,
    report_times: Sequence[int],
    window_minutes: Sequence[int] = WINDOW_MINUTES,
    bucket_seconds: int = REPORT_SECONDS,
) -> DataFrame:
    """Build a report for each of the ascending ``report_times``, from the messages that had arrived by then.

    A message counts from its arrival until its window expires. That interval is exploded into buckets of
    ``bucket_seconds``, which turns the range join with the reports into an equi-join. Messages dated far in the
    future would span too many buckets, so they use one-day buckets instead.
    """
    reports = arrivals.sparkSession.createDataFrame(pa.table({"as_of": report_times}))
    window_seconds = 60 * col("window_minutes")
    valid_from = greatest("clock", lit(report_times[0]))
    valid_to = (
        least("timestamp", report_times[-1] - window_seconds.cast("long"))
        + window_seconds
    )
    bucketed = (
        _explode_windows(arrivals, window_minutes)
        .filter(valid_from <= valid_to)
        .withColumn(
            "width",
            when(valid_to - valid_from > _SECONDS_PER_DAY, _SECONDS_PER_DAY).otherwise(
                bucket_seconds
            ),
        )
        .withColumn(
            "slot",
            explode(sequence(floor_to(valid_from, col("width")), valid_to, "width")),
        )
    )
    reports = reports.withColumn(
        "width", explode(lit(sorted({bucket_seconds, _SECONDS_PER_DAY})))
    )
    joined = lookup_join(
        bucketed,
        reports.withColumn("slot", floor_to("as_of", col("width"))),
        ["width", "slot"],
    )
    return build_activity_report(
        joined.filter(col("as_of").between(valid_from, valid_to))
    )


def build_activity_report(counts: DataFrame) -> DataFrame:
    """Sum ``n`` per sender in each report and window, and rank the senders by descending count."""
    report_keys = ["as_of", "window_minutes"]
    totals = counts.groupBy(*report_keys, "username").agg(F.sum("n").alias("n"))
    return rank_all(totals, report_keys, [desc("n"), "username"]).select(
        *report_keys, "rank", "username", "n"
    )


def pivot_sender_counts(
    counts: DataFrame, as_of: int | None, window_minutes: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """Return one row per sender active at ``as_of``, with a count column such as ``n_10min`` for each window."""
    report_time = lit(as_of).cast("long")
    window_filters = {
        minutes: col("timestamp") >= report_time - 60 * minutes
        for minutes in window_minutes
    }
    agg_exprs = (
        F.sum(when(in_window, col("n")).otherwise(0)).alias(f"n_{minutes}min")
        for minutes, in_window in window_filters.items()
    )
    return (
        counts.filter(window_filters[max(window_minutes)])
        .groupBy(report_time.alias("as_of"), "username")
        .agg(*agg_exprs)
    )


def iter_active_seconds(messages: DataFrame) -> Iterator[list[int]]:
    """Yield the distinct arrival times in ascending order, in batches of up to ``MINUTES_PER_SLICE`` non-empty minutes.

    They are collected as one bitmask per minute, so batches stay small regardless of message volume.
    """
    mask_expr = expr("bit_or(shiftleft(1L, int(pmod(clock, 60))))")
    remaining = messages
    while (
        minute_rows := remaining.groupBy(floor_to("clock", 60).alias("start"))
        .agg(mask_expr)
        .sort("start")
        .take(MINUTES_PER_SLICE)
    ):
        yield [
            start + second
            for start, mask in minute_rows
            for second in range(60)
            if mask >> second & 1
        ]
        if len(minute_rows) < MINUTES_PER_SLICE:
            return
        remaining = messages.filter(col("clock") >= minute_rows[-1].start + 60)


@dataclass
class ReportTimer:
    """Schedules a report at the first arrival time at least ``spacing`` seconds after the last report or the start."""

    spacing: int = REPORT_SECONDS
    now: int | None = None
    reported: int | None = None

    def advance(self, arrival_times: Iterable[int]) -> list[int]:
        """Consume ascending ``arrival_times`` and return the report times that are due.

        A second is only returned once a later arrival confirms that it is complete.
        """
        due_times = []
        for arrival_time in arrival_times:
            if self.now is None:
                self.now = self.reported = arrival_time
            elif arrival_time > self.now:
                if self.now >= self.reported + self.spacing:
                    self.reported = self.now
                    due_times.append(self.now)
                self.now = arrival_time
        return due_times


def message_lateness(
    messages: DataFrame, window_minutes: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """Count, per arrival minute, the messages that were future-dated or arrived too late for each window."""
    lag = coalesce(
        try_subtract("clock", "timestamp"),
        when(col("timestamp") < 0, 2**63 - 1),
        lit(-(2**63)),
    )
    return messages.groupBy(floor_to("clock", 60).alias("minute_start")).agg(
        count("*").alias("messages"),
        count_if(lag < 0).alias("ahead"),
        *(
            count_if(lag > 60 * minutes).alias(f"late_{minutes}min")
            for minutes in window_minutes
        ),
        F.max(lag).alias("max_lag"),
    )


def build_partial_sessions(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each sender's messages into buckets of ``gap_seconds``, which can never span two sessions.

    Even high-volume senders are reduced to few rows of ``first_timestamp``, ``last_timestamp`` and ``messages``.
    """
    partial_sessions = messages.groupBy(
        "username", floor_to("timestamp", gap_seconds).alias("stretch")
    ).agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        count("*").alias("messages"),
        F.max("clock").alias("clock"),
    )
    return partial_sessions.drop("stretch")


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each sender's partial or complete sessions that overlap or are at most ``gap_seconds`` apart."""
    sender_window = Window.partitionBy("username").orderBy("first_timestamp")
    max_previous_end = F.max("last_timestamp").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", col("first_timestamp") - gap_seconds > max_previous_end
        )
        .withColumn("session", count_if("opens").over(sender_window))
        .groupBy("username", "session")
        .agg(
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )


def _explode_windows(df: DataFrame, window_minutes: Sequence[int]) -> DataFrame:
    return df.withColumn("window_minutes", explode(lit(list(window_minutes))))
