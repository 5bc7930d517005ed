"""Tests for streaming jobs across micro-batches, clean stops, crashes and restarts. All messages are synthetic."""

import random
import time
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyway.plans import catalog, catalog_sql, chat, chat_sql, trips, trips_sql
from tallyway.sources import messages
from tallyway.sources.folder import DataFolder
from tallyway.sources.store import Store
from tallyway.sources.topics import BATCH_RECORDS_PER_CORE, KafkaTopic, from_kafka
from tallyway.streaming import windows
from tallyway.streaming.monitor import SenderMonitor
from tests.odd_tables import (
    ROWS,
    T0,
    utc_datetime,
    append_file,
    with_row_ids,
    make_payload,
    write_tables,
)
from tests.support import assert_same_table, sorted_rows, run_sql

STREAM_CASES = {
    chat.publish_messages: ("chat_events", chat_sql.PUBLISHED_MESSAGES),
    chat.relay_and_count_messages: ("chat_events", chat_sql.RELAYED_RANKING),
    chat.channel_activity: ("chat_events", chat_sql.CHANNEL_ACTIVITY),
    chat.read_message_stream: ("topic_records", chat_sql.DECODED_MESSAGES),
    chat.rejected_topic_records: ("topic_records", chat_sql.REJECTED_RECORDS),
    chat.first_deliveries: ("topic_records", chat_sql.FIRST_DELIVERIES),
    chat.monitor_sender_activity: ("topic_records", chat_sql.ACTIVITY_REPORTS),
    chat.sender_activity: ("topic_records", chat_sql.SENDER_ACTIVITY),
    chat.sliding_counts: ("topic_records", chat_sql.SLIDING_COUNTS),
    chat.sender_sessions: ("topic_records", chat_sql.SENDER_SESSIONS),
    trips.stream_zone_hourly_flows: ("trips", trips_sql.ZONE_HOURLY_FLOWS),
    catalog.stream_item_rating_stats: ("ratings", catalog_sql.ITEM_RATING_STATS),
}


def simulate_crash_before_commit(out_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in out_dir.rglob("_stream/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restarts(spark, job, tmp_path: Path, table_name: str, rows: list[tuple]):
    """Run the job on the rows in three batches, restarting once after a clean stop and once after a crash."""
    write_tables(
        tmp_path,
        {
            static_table: ROWS[static_table]
            for static_table in ("subscribed_channels", "zone_features")
        },
    )
    if table_name == "topic_records":
        rows = sorted(rows, key=lambda record: (record[1], -record[0]))
    for i in range(3):
        append_file(
            tmp_path, table_name, rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3]
        )
        if i == 2:
            simulate_crash_before_commit(tmp_path / "out")
            job(spark, str(tmp_path), str(tmp_path / "out"))
        result_df = job(spark, str(tmp_path), str(tmp_path / "out"))
    return result_df


def records(*arrivals: tuple[int, str, int]) -> list[tuple]:
    """Build topic records from (arrival time, sender, event time) tuples, with times in seconds since ``T0``."""
    return with_row_ids(
        [
            (utc_datetime(T0 + arrived_at), make_payload(sender, T0 + sent_at))
            for arrived_at, sender, sent_at in arrivals
        ]
    )


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_results_match_reference_sql_across_batches_restarts_and_crashes(
    spark, odd_dir, tmp_path, job
):
    table_name, sql = STREAM_CASES[job]
    assert_same_table(
        run_with_restarts(spark, job, tmp_path, table_name, ROWS[table_name]),
        run_sql(odd_dir, sql),
    )


@pytest.mark.parametrize(
    "job",
    [
        chat.first_deliveries,
        chat.monitor_sender_activity,
        chat.sender_activity,
        chat.sliding_counts,
        chat.sender_sessions,
    ],
    ids=lambda job: job.__name__,
)
def test_backlog_order_does_not_affect_results(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("tallyway.sources.topics.BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr("tallyway.operators.activity.MINUTES_PER_SLICE", 10)
    newest_first = sorted(
        ROWS["topic_records"], key=lambda record: record[1], reverse=True
    )
    for file_rows in (newest_first[:60], newest_first[60:]):
        append_file(tmp_path, "topic_records", file_rows)
    assert_same_table(
        job(spark, str(tmp_path), str(tmp_path / "out")),
        run_sql(odd_dir, STREAM_CASES[job][1]),
    )
    assert Store(spark, str(tmp_path / "out")).notes["batch"] >= 1


def test_deduplication_breaks_arrival_time_ties_by_lowest_id_across_batches(
    spark, tmp_path
):
    for record_id, arrived_at, expected_id in ((9, 0, 9), (2, 0, 2), (1, 5, 2)):
        append_file(
            tmp_path,
            "topic_records",
            [
                (
                    record_id,
                    utc_datetime(T0 + arrived_at),
                    make_payload(f"copy {record_id}", T0),
                )
            ],
        )
        deduplicated_df = chat.first_deliveries(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert sorted_rows(deduplicated_df) == [
            (expected_id, f"copy {expected_id}", 7, 1, T0)
        ]


def test_late_messages_merge_sessions_and_only_open_sessions_stay_in_state(
    spark, tmp_path
):
    def process_batch(*arrivals: tuple) -> list[list[tuple]]:
        append_file(tmp_path, "topic_records", records(*arrivals))
        chat.sender_sessions(spark, str(tmp_path), str(tmp_path / "out"))
        session_dfs = (
            Store(spark, str(tmp_path / "out")).read(name)
            for name in ("closed", "open")
        )
        time_exprs = f"first_timestamp - {T0}", f"last_timestamp - {T0}"
        return [
            sorted_rows(df.selectExpr("username", *time_exprs, "messages"))
            for df in session_dfs
        ]

    actual = process_batch((0, "a", 0), (1200, "a", 1200), (1200, "too late", 599))
    assert actual == [[], [("a", 0, 0, 1), ("a", 1200, 1200, 1)]]
    actual = process_batch((1200, "a", 600), (1801, "a", 1801), (2401, "b", 2401))
    assert actual == [[("a", 0, 1200, 3)], [("a", 1801, 1801, 1), ("b", 2401, 2401, 1)]]
    lagging_partition_record = 1500, "a", 1500
    assert process_batch(lagging_partition_record) == [
        [],
        [("a", 0, 1801, 5), ("b", 2401, 2401, 1)],
    ]


def test_report_includes_same_second_records_from_later_batches(spark, tmp_path):
    malformed_batch = [(9, utc_datetime(T0 + 99), "{")]
    for batch in (
        records((0, "a", 0), (30, "a", 30)),
        records((30, "b", 30)),
        malformed_batch,
        records((45, "c", 45)),
    ):
        append_file(tmp_path, "topic_records", batch)
        reports_df = chat.monitor_sender_activity(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    actual = sorted_rows(
        reports_df.filter("window_minutes = 1").selectExpr(
            f"as_of - {T0}", "rank", "username", "n"
        )
    )
    assert actual == [
        (30, 1, "a", 2),
        (30, 2, "b", 1),
        (45, 1, "a", 2),
        (45, 2, "b", 1),
        (45, 3, "c", 1),
    ]
    assert sorted_rows(Store(spark, str(tmp_path / "out")).read("quarantine")) == [
        (9, "not_an_object", "{")
    ]


def test_idle_senders_expire_and_are_evicted_from_state(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    sender_a_arrivals = [(500, "a", sent_at) for sent_at in (399, 400, 939, 940, 1005)]
    append_file(tmp_path, "topic_records", records((100, "c", 100), *sender_a_arrivals))
    assert sorted_rows(
        chat.sender_activity(spark, str(tmp_path), out_dir).drop("as_of")
    ) == [("a", 3, 5), ("c", 0, 1)]
    append_file(tmp_path, "topic_records", records((990, "b", 990), (1000, "b", 990)))
    assert sorted_rows(
        chat.sender_activity(spark, str(tmp_path), out_dir).drop("as_of")
    ) == [("a", 2, 4), ("b", 2, 2)]
    state_df = (
        Store(spark, out_dir)
        .read("recent")
        .selectExpr("username", f"timestamp - {T0}", "n")
    )
    assert sorted_rows(state_df) == [
        ("a", 400, 1),
        ("a", 939, 1),
        ("a", 940, 1),
        ("a", 1005, 1),
        ("b", 990, 2),
    ]


def test_windows_include_lagging_partition_without_stateful_operators(spark, tmp_path):
    for batch in (records((1000, "prompt", 1000)), records((600, "lagging", 10))):
        append_file(tmp_path, "topic_records", batch)
        job = windows.sliding_counts(
            DataFolder(spark, tmp_path).stream("topic_records"),
            str(tmp_path / "counts"),
        )
        query = job.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        active_senders_df = chat.active_senders_approx(
            spark, str(tmp_path), str(tmp_path / "active")
        )
    assert not query.lastProgress.stateOperators
    assert sorted_rows(job.finish().groupBy("username").sum("n")) == [
        ("lagging", 22),
        ("prompt", 22),
    ]
    assert sorted_rows(active_senders_df.groupBy("messages", "senders").count()) == [
        (1, 1, 40)
    ]


def test_jobs_handle_extreme_timestamps(spark, tmp_path):
    sent_by_arrival = {T0: 2**63 - 1, T0 + 40: -(2**63), T0 + 80: T0}
    rows = with_row_ids(
        [
            (utc_datetime(arrived_at), make_payload("x", sent_at))
            for arrived_at, sent_at in sent_by_arrival.items()
        ]
    )
    data_dir = write_tables(tmp_path, {"topic_records": rows})
    assert chat.sliding_counts(spark, data_dir).count() == 22
    assert chat.active_senders_approx(spark, data_dir).count() == 20
    assert sorted_rows(chat.sender_sessions(spark, data_dir), "last_timestamp") == [
        (T0,),
        (2**63 - 1,),
    ]
    assert sorted_rows(chat.monitor_sender_activity(spark, data_dir), "n") == [
        (1,),
        (1,),
        (1,),
        (2,),
    ]
    assert max(sorted_rows(chat.message_lateness(spark, data_dir), "max_lag")) == (
        2**63 - 1,
    )


def test_message_with_event_time_decades_after_arrival_counts_in_every_report(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        {"topic_records": records((-T0, "unset clock", 5), (0, "a", 0), (70, "a", 70))},
    )
    assert_same_table(
        chat.monitor_sender_activity(spark, data_dir),
        run_sql(data_dir, chat_sql.ACTIVITY_REPORTS),
    )


def test_live_monitor_starts_at_latest_record_and_uses_wall_clock_time(spark, tmp_path):
    append_file(
        tmp_path,
        "topic_records",
        records((10, "same instant as the next", 10), (99_999, "dated ahead", 0)),
    )
    topic, now = DataFolder(spark, tmp_path).topic(), T0
    for arrivals in ([(10, "a"), (39, "b")], [(40, "a"), (75, "b")]):
        job = SenderMonitor(spark, str(tmp_path / "out")).live_reports(
            topic, lambda: now
        )
        query = job.start("0 seconds")
        for second, sender in arrivals:
            now = T0 + second
            append_file(tmp_path, "topic_records", records((second, sender, second)))
            query.processAllAvailable()
        query.stop()
    now = T0 + 660
    actual = sorted_rows(
        job.finish().selectExpr(
            f"as_of - {T0}", "window_minutes", "rank", "username || n"
        )
    )
    assert actual == [
        *(
            (40, minutes, *rank_entry)
            for minutes in (1, 10)
            for rank_entry in ((1, "a2"), (2, "b1"))
        ),
        *((75, 1, 1, "b2"), (75, 1, 2, "a1"), (75, 10, 1, "a2"), (75, 10, 2, "b2")),
        (660, 10, 1, "b1"),
    ]


def test_live_monitor_runs_until_stopped(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    deadline = time.time() + 50

    def should_stop() -> bool:
        if not list(tmp_path.glob("topic_records.parquet/part-*")):
            append_file(
                tmp_path,
                "topic_records",
                [(1, utc_datetime(time.time()), make_payload("now", int(time.time())))],
            )
        return "recent" in Store(spark, out_dir) or time.time() > deadline

    final_report_df = chat.live_sender_monitor(
        spark, str(tmp_path), out_dir, stopped=should_stop
    )
    assert sorted_rows(final_report_df.drop("as_of")) == [
        (1, 1, "now", 1),
        (10, 1, "now", 1),
    ]
    assert not spark.streams.active


def test_consumer_can_start_before_producer(spark, odd_dir, tmp_path):
    assert chat.relay("consumer", spark, odd_dir, str(tmp_path)).catch_up().isEmpty()
    chat.relay("Producer", spark, odd_dir, str(tmp_path)).catch_up()
    ranking_df = chat.relay("consumer", spark, odd_dir, str(tmp_path)).catch_up()
    assert_same_table(ranking_df, run_sql(odd_dir, chat_sql.RELAYED_RANKING))
    with pytest.raises(ValueError, match="mode"):
        chat.relay("broker", spark, odd_dir, str(tmp_path))


def test_from_kafka_assigns_unique_record_ids(spark):
    rows = [
        (partition, offset, utc_datetime(T0), make_payload("é", T0).encode())
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    kafka_df = spark.createDataFrame(
        rows, "partition int, offset long, timestamp timestamp, value binary"
    )
    decoded = sorted_rows(
        messages.decode(from_kafka(kafka_df)), "record_id", "username", "clock"
    )
    assert decoded == [(record_id, "é", T0) for record_id in (0, 1, 65536, 65537)]


def test_kafka_reader_sets_starting_offsets_and_limits_batch_size(monkeypatch):
    options = {}
    reader = SimpleNamespace(
        load=options.copy,
        option=lambda name, value: options.update({name: value}) or reader,
    )
    reader.format = partial(reader.option, "format")
    session = SimpleNamespace(
        readStream=reader, sparkContext=SimpleNamespace(defaultParallelism=3)
    )
    monkeypatch.setattr("tallyway.sources.topics.from_kafka", lambda x: x)
    topic = KafkaTopic(session, "broker.invalid:9092", "chat")
    assert topic.read()["startingOffsets"] == "earliest"
    assert topic.read_newest(None) == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "chat",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 3 * BATCH_RECORDS_PER_CORE,
    }


def test_active_senders_are_estimated_within_five_percent(spark, tmp_path):
    rng = random.Random(5)
    lags = [0, 600, 601, -70] * 5
    arrivals = [
        (second, f"u{rng.randrange(9000)}", second - lag)
        for second in range(1200)
        for lag in lags
    ]
    arrivals.append((9000, "", 9000))
    expected = defaultdict(list)
    for arrived_at, sender, sent_at in arrivals:
        for slide in range(1, 21) if sent_at >= arrived_at - 600 else ():
            expected[((T0 + sent_at) // 30 + slide) * 30].append(sender)
    result_df = run_with_restarts(
        spark, chat.active_senders_approx, tmp_path, "topic_records", records(*arrivals)
    )
    assert sorted_rows(result_df, "window_end", "messages") == sorted(
        (end, len(senders)) for end, senders in expected.items()
    )
    for end, _, estimated_senders in result_df.collect():
        assert estimated_senders == pytest.approx(len(set(expected[end])), rel=0.05)


def test_heavy_hitters_are_detected_when_sender_count_exceeds_sketch_capacity(
    spark, tmp_path
):
    senders = [
        *["flood"] * 20_000,
        *[""] * 301,
        *["just"] * 300,
        *["short"] * 239,
        *map(str, range(39_160)),
    ]
    random.Random(6).shuffle(senders)
    rows = records(*((0, sender, -9999) for sender in senders))
    actual = sorted_rows(
        run_with_restarts(
            spark, chat.heavy_senders_approx, tmp_path, "topic_records", rows
        )
    )
    counts = Counter(senders)
    assert actual == [
        (sender, pytest.approx(counts[sender], abs=60), 60_000)
        for sender in ("", "flood", "just")
    ]
