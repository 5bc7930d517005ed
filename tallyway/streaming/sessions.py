"""Sessionize a stream of messages by sender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyway.operators import activity
from tallyway.sources import messages
from tallyway.sources.store import Store
from tallyway.streaming.jobs import StreamJob, stream_to_store, is_backlog_processed
from tallyway.workspace import materialize

SESSION_GAP_SECONDS = 600

_SESSIONS_SCHEMA = (
    "username string, first_timestamp long, last_timestamp long, messages long"
)


def sender_sessions(
    records: DataFrame,
    path: str | None = None,
    gap: int = SESSION_GAP_SECONDS,
    backlog_size: int = 0,
) -> StreamJob:
    """Maintain the ``open`` and ``closed`` session tables. Sessions end after more than ``gap`` seconds of inactivity.

    Each batch normally updates only open sessions. A session closes once any message that could extend it would
    exceed the allowed lateness, but not until the first ``backlog_size`` records are read, as they may be out of order.
    If a later batch still has older data, e.g. from a lagging partition, the sessions it could affect are reopened.
    """
    store = Store(records.sparkSession, path)
    session_end = col("last_timestamp")

    def process_batch(batch: DataFrame) -> None:
        partial_sessions = materialize(
            activity.build_partial_sessions(messages.get_on_time_messages(batch), gap)
        )
        reopen_cutoff, latest_arrival = partial_sessions.agg(
            F.min("first_timestamp") - gap, F.max("clock")
        ).first()
        partial_sessions = partial_sessions.drop("clock")
        if latest_arrival is not None:
            store.notes["now"] = max(
                latest_arrival, store.notes.get("now", latest_arrival)
            )
            if reopen_cutoff < store.notes.get("closed_before", reopen_cutoff):
                closed_sessions = store.read("closed")
                partial_sessions = partial_sessions.union(
                    closed_sessions.filter(session_end >= reopen_cutoff)
                )
                store.replace(
                    "closed", closed_sessions.filter(session_end < reopen_cutoff)
                )
                store.notes["closed_before"] = reopen_cutoff
        if is_backlog_processed(store, batch, backlog_size) and "now" in store.notes:
            sessions = materialize(
                activity.merge_sessions(
                    partial_sessions.union(store.read("open", _SESSIONS_SCHEMA)), gap
                )
            )
            store.notes["closed_before"] = (
                store.notes["now"] - messages.ALLOWED_LATENESS_SECONDS - gap
            )
            store.append(
                "closed", sessions.filter(session_end < store.notes["closed_before"])
            )
            store.replace(
                "open", sessions.filter(session_end >= store.notes["closed_before"])
            )
        else:
            store.append("open", partial_sessions)

    def finish() -> DataFrame:
        return store.read("closed", _SESSIONS_SCHEMA).union(
            store.read("open", _SESSIONS_SCHEMA)
        )

    return stream_to_store(records, store, process_batch, finish)
