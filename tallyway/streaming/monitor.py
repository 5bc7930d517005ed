"""Consumers that rank senders by message count over trailing time windows.

All counts are relative to one shared clock, including those of inactive senders, and ranking needs all
senders at once. History is therefore stored in the ``recent`` table rather than in keyed state. The table
holds message counts per sender and second, and each batch rewrites it to evict expired rows.
"""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tallyway.operators import activity
from tallyway.operators.activity import REPORT_SCHEMA, REPORT_SECONDS, WINDOW_MINUTES
from tallyway.sources import messages
from tallyway.sources.store import Store
from tallyway.sources.topics import Topic
from tallyway.streaming.jobs import StreamJob, stream_to_store, is_backlog_processed
from tallyway.workspace import materialize, short_lived_tables


class SenderMonitor:
    """Manages one consumer's tables under ``path``. Each public method builds a different type of consumer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        window_minutes: Sequence[int] = WINDOW_MINUTES,
        report_interval: int = REPORT_SECONDS,
    ):
        self.store = Store(spark, path)
        self._minutes = window_minutes
        self._spacing = report_interval

    def current_table(self, records: DataFrame) -> StreamJob:
        """Maintain the ``senders`` table, with one row per sender active as of the latest arrival."""

        def get_senders() -> DataFrame:
            return activity.pivot_sender_counts(
                self._recent(), self._now, self._minutes
            )

        def process_batch(batch: DataFrame) -> None:
            self._advance(batch)
            self.store.replace("senders", get_senders())

        return stream_to_store(
            records,
            self.store,
            process_batch,
            lambda: self.store.read("senders", get_senders().schema),
        )

    def closing_ranking(self, records: DataFrame) -> StreamJob:
        """Consume the topic without periodic reports, then write a final ranking as of the latest arrival."""
        return stream_to_store(
            records, self.store, self._advance, lambda: self._close(self._now)
        )

    def reports_by_arrival(
        self, records: DataFrame, backlog_size: int = 0
    ) -> StreamJob:
        """Write a ranking at the first arrival at least one report interval after the last ranking, and on shutdown.

        Reports are driven by arrival time, so a replay reproduces the live run. The first ``backlog_size`` records
        may be out of order, so their counts are buffered in the ``pending`` table until all have been read.
        """

        def process_batch(batch: DataFrame) -> None:
            arrivals = self._sort_out(batch)
            if not is_backlog_processed(self.store, batch, backlog_size):
                self.store.append(
                    "pending",
                    activity.count_arrivals(arrivals).sortWithinPartitions("clock"),
                )
                self.store.notes["has_pending"] = True
            elif self.store.notes.pop("has_pending", False):
                self._report_on(arrivals.union(self.store.read("pending")))
                self.store.replace("pending", arrivals.limit(0))
            else:
                self._report_on(arrivals)

        return stream_to_store(
            records,
            self.store,
            process_batch,
            lambda: self._reports().union(self._close(self._now)),
        )

    def live_reports(
        self, topic: Topic, wall_clock: Callable[[], float] = time.time
    ) -> StreamJob:
        """Skip the topic's backlog and rank by wall-clock time, in batches where a report is due and on shutdown.

        The ``rows_seen`` metadata entry counts consumed records. Each batch updates it before reading the clock.
        """

        def process_batch(batch: DataFrame) -> None:
            self.store.notes["rows_seen"] = (
                self.store.notes.get("rows_seen", 0) + batch.count()
            )
            now = int(wall_clock())
            self._remember(self._sort_out(batch), now)
            if now >= self.store.notes.setdefault("reported", now) + self._spacing:
                self.store.append(
                    "reports", activity.ranking_at(self._recent(), now, self._minutes)
                )
                self.store.notes["reported"] = now

        def finish() -> DataFrame:
            now = int(wall_clock())
            return self._reports().filter(col("as_of") != now).union(self._close(now))

        return stream_to_store(
            topic.read_newest(self.store), self.store, process_batch, finish
        )

    @property
    def _now(self) -> int | None:
        return self.store.notes.get("now")

    def _recent(self) -> DataFrame:
        return self.store.read("recent", "username string, timestamp long, n long")

    def _reports(self) -> DataFrame:
        return self.store.read("reports", REPORT_SCHEMA)

    def _sort_out(self, batch: DataFrame) -> DataFrame:
        """Quarantine a batch's invalid records and return its valid messages, decoding each record once."""
        validated = messages.validate_records(batch).withColumn(
            "payload", when(isnotnull("reason"), col("payload"))
        )
        validated = materialize(validated.drop("arrived_at", "message_id"))
        self.store.append("quarantine", messages.rejected_records(validated))
        return validated.filter("reason IS NULL").selectExpr(
            "username", "timestamp", "clock", "1L AS n"
        )

    def _report_on(self, arrivals: DataFrame) -> None:
        """Process arrival counts in time-ordered chunks, advancing the clock and writing any reports that are due."""
        timer = activity.ReportTimer(
            self._spacing, self._now, self.store.notes.get("reported")
        )
        for arrival_times in activity.iter_active_seconds(arrivals):
            chunk = arrivals.filter(
                col("clock").between(arrival_times[0], arrival_times[-1])
            )
            if report_times := timer.advance(arrival_times):
                history = self._recent().withColumn("clock", lit(report_times[0]))
                counts = activity.count_arrivals(chunk).unionByName(history)
                self.store.append(
                    "reports",
                    activity.rankings_at(
                        counts, report_times, self._minutes, self._spacing
                    ),
                )
            self._remember(chunk, timer.now)
        self.store.notes["reported"] = timer.reported

    def _advance(self, batch: DataFrame) -> None:
        arrival_times = [
            ts
            for ts in (self._now, messages.get_latest_arrival_time(batch))
            if ts is not None
        ]
        self._remember(
            messages.decode(batch).withColumn("n", lit(1)),
            max(arrival_times, default=None),
        )

    def _remember(self, arrivals: DataFrame, now: int | None) -> None:
        """Add message counts to the history and evict rows older than the longest window as of ``now``."""
        history = self._recent().union(arrivals.select("username", "timestamp", "n"))
        unexpired = history.filter(
            col("timestamp") >= lit(now).cast("long") - 60 * max(self._minutes)
        )
        self.store.replace(
            "recent",
            unexpired.groupBy("username", "timestamp").agg(F.sum("n").alias("n")),
        )
        self.store.notes["now"] = now

    def _close(self, now: int | None) -> DataFrame:
        """Write the final report to a separate table, so stopping the job does not affect the periodic reports."""
        with short_lived_tables(), self.store.commit():
            self.store.replace(
                "closing_report",
                activity.ranking_at(self._recent(), now, self._minutes),
            )
        return self.store.read("closing_report")
