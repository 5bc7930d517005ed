"""Stored tables, scratch space, file loads and raw inputs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.csv
import pytest
from pyspark.sql.functions import unix_micros

from tallyway import workspace
from tallyway.plans import catalog, catalog_sql, deliveries, deliveries_sql, trips
from tallyway.sources.csv_files import read_lines
from tallyway.sources.folder import DataFolder
from tallyway.sources.store import Merge, Store
from tallyway.sources.typed_files import read_typed_file
from tests.odd_tables import ROWS, table, write_tables
from tests.support import assert_same_table, get_executed_plan, sorted_rows, run_sql

LOAD_CASES = {
    deliveries.load_trip_files: ("trip_lines", deliveries_sql.LOADED_TRIPS, 9),
    deliveries.refresh_station_flows: (
        "trip_lines",
        deliveries_sql.REFRESHED_STATION_FLOWS,
        9,
    ),
    deliveries.load_rating_files: ("rating_lines", deliveries_sql.LOADED_RATINGS, 8),
    deliveries.merge_new_ratings: ("rating_lines", deliveries_sql.MERGED_RATINGS, 8),
    deliveries.load_movie_files: ("movie_lines", deliveries_sql.UPSERTED_MOVIES, 7),
}


@pytest.mark.parametrize("first", [0, -1], ids=["in order", "reversed"])
@pytest.mark.parametrize("job", LOAD_CASES, ids=lambda job: job.__name__)
def test_loads_survive_a_crash_and_files_that_are_offered_again(
    spark, odd_dir, tmp_path, monkeypatch, job, first
):
    lines, sql, bad_lines = LOAD_CASES[job]
    out_dir = str(tmp_path / "out")
    first_file = [row for row in ROWS[lines] if row[1] == ROWS[lines][first][1]]
    job(spark, write_tables(tmp_path, {**ROWS, lines: first_file}), out_dir)
    version = Store(spark, out_dir).version

    def fail(*_):
        raise OSError("made-up crash just before the commit")

    # Later loads must not need the history again.
    data_dir = write_tables(
        tmp_path, {**ROWS, "trips": [], "movies": [], "ratings": []}
    )
    with monkeypatch.context() as crash, pytest.raises(OSError):
        crash.setattr("tallyway.files.File.publish_text", fail)
        job(spark, data_dir, out_dir)
    assert Store(spark, out_dir).version == version

    for _ in range(2):
        assert_same_table(job(spark, data_dir, out_dir), run_sql(odd_dir, sql))
        assert Store(spark, out_dir).version == version + 1
    assert Store(spark, out_dir).read("quarantine").count() == bad_lines


def test_a_failed_commit_changes_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit():
        store.replace("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.commit():
        store.append("numbers", spark.range(5))
        store.notes["ratio"] = 1 / 0
    assert (
        store.read("numbers").count()
        == Store(spark, str(tmp_path)).read("numbers").count()
        == 2
    )


def test_the_second_of_two_writers_is_refused(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    with first.commit():
        first.notes["writer"] = 1
    with pytest.raises(FileExistsError), second.commit():
        second.notes["writer"] = 2
    assert Store(spark, str(tmp_path)).notes == {"writer": 1}


def test_parts_are_folded_and_only_own_files_are_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyway.sources.store.FOLD", 3)
    earlier = Store(spark, str(tmp_path))
    with earlier.commit():
        earlier.append("counts", spark.range(9).selectExpr("id", "0 AS n"))
    store = Store(spark, str(tmp_path))
    for n in range(1, 10):
        with store.commit():
            store.upsert(
                "counts",
                spark.range(n - 1, 9).selectExpr("id", f"{n} AS n"),
                Merge(["id"], latest_by=["n"]),
            )
    assert sorted_rows(Store(spark, str(tmp_path)).read("counts")) == [
        (key, key + 1) for key in range(9)
    ]
    assert len(store.folders("counts")) == 2
    assert set(map(str, (tmp_path / "counts").iterdir())) == {
        *store.folders("counts"),
        *earlier.folders("counts"),
    }


def test_a_small_change_to_a_large_table_is_merged_without_shuffling_the_rest(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "20000")
    store = Store(spark, str(tmp_path))
    adding = Merge(["key"], summed=["n"])
    for size in (50_000, 3):
        with store.commit():
            store.upsert(
                "counts",
                spark.range(size).selectExpr("nullif(id, 0) AS key", "1L AS n"),
                adding,
            )
    merged = store.read("counts")
    assert (
        sorted_rows(merged.filter("n > 1")) == [(None, 2), (1, 2), (2, 2)]
        and merged.count() == 50_000
    )
    assert "LeftAnti" in get_executed_plan(merged)


def test_intermediate_tables_live_in_the_shared_folder(spark):
    with workspace.short_lived_tables():
        file = Path(
            urlparse(workspace.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert (
            file.is_relative_to(spark.conf.get(workspace.CHECKPOINT_DIR_CONF_KEY))
            and file.exists()
        )
    assert not file.exists()


def test_only_own_tables_are_released(spark, odd_dir):
    def exists(stored) -> bool:
        return Path(urlparse(stored.inputFiles()[0]).path).exists()

    given = DataFolder(spark, odd_dir).movies()
    steps = []
    result = workspace.materialize_result(
        lambda rows: steps.append(workspace.materialize(rows)) or steps[0], given
    )
    assert result.count() == given.count() and not exists(steps[0])
    workspace.release(given)
    workspace.release(result)
    assert exists(given) and not exists(result)


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_CONF_KEY):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    texts = {
        name: [f"{name} {999 - index}" for index in range(100)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines))
    in_order = [(name, line) for name, lines in texts.items() for line in lines]
    assert sorted_rows(read_lines(spark, str(tmp_path))) == [
        (number, *row) for number, row in enumerate(in_order, 1)
    ]


def test_movies_and_ratings_are_read_from_csv_files_with_a_header(
    spark, odd_dir, tmp_path
):
    headers = {
        "movies": ["movieId", "title", "genres"],
        "ratings": ["userId", "movieId", "rating", "timestamp"],
    }
    for name, header in headers.items():
        pyarrow.csv.write_csv(
            table(name, ROWS[name]).rename_columns(header), tmp_path / f"{name}.csv"
        )
    assert_same_table(
        DataFolder(spark, tmp_path).ratings(), table("ratings", ROWS["ratings"])
    )
    boards = catalog.genre_leaderboards(spark, str(tmp_path))
    assert_same_table(boards, run_sql(odd_dir, catalog_sql.GENRE_LEADERBOARDS))


def test_every_line_of_a_csv_input_is_accepted_or_quarantined(spark, tmp_path, caplog):
    reasons = {
        "1,1,4,": "bad_rated_at",
        "guest,1,4,7": "bad_user_id",
        "3,1,abc,7": "bad_rating",
        "4,1,99,7": "bad_rating",
        "5,1,4,5,7": "wrong_field_count",
    }
    (tmp_path / "ratings.csv").mkdir()
    (tmp_path / "ratings.csv/a.csv").write_text(
        "\n".join(["userId,movieId,rating,timestamp", *reasons, "6,1,,7"])
    )
    (tmp_path / "ratings.csv/b.csv").write_text(
        "timestamp,note,rating,movieId,userId\n7,fine,4.5,2,8"
    )
    (tmp_path / "movies.csv").write_text(
        "movieId,title,genres\n1,Good, Bad (1966),Thriller"
    )
    data = DataFolder(spark, tmp_path)
    assert sorted_rows(data.ratings()) == [(6, 1, None, 7), (8, 2, 4.5, 7)]
    quarantine = spark.read.parquet(caplog.records[-1].args[-1])
    assert dict(sorted_rows(quarantine, "raw_line", "reason")) == reasons
    assert data.movies().isEmpty() and data.rejected_lines("movies").count() == 1


@pytest.mark.parametrize("raw", [False, True], ids=["table", "raw files"])
def test_the_last_catalog_line_wins_even_if_it_was_loaded_first(spark, tmp_path, raw):
    for line_no, file_name, line in (
        (50, "b.csv", "1,Late,Drama"),
        (5, "a.csv", "1,Early,Drama"),
    ):
        (folder := tmp_path / str(line_no)).mkdir()
        if raw:
            (folder / "movie_lines.csv").mkdir()
            (folder / "movie_lines.csv" / file_name).write_text(
                "\n" * (50 - line_no) + line
            )
        data_dir = write_tables(
            folder,
            {"movies": []}
            | ({} if raw else {"movie_lines": [(line_no, file_name, line)]}),
        )
        found = deliveries.load_movie_files(spark, data_dir, str(tmp_path / "out"))
    assert sorted_rows(found) == [(1, "Late", "Drama", "inserted")]


def test_any_csv_file_becomes_a_typed_table(spark, tmp_path):
    lines = [
        'id,"a.b, `c`",ID,,seen',
        " 1 ,2.5,n/a,,2024-02-29 10:00:00.1234567",
        "short",
        '"2",3,7,"",',
        ",,,,,",
    ]
    (tmp_path / "any.csv").write_text("\n".join(lines))
    cells = deliveries.load_csv_typed(
        spark, str(tmp_path), str(tmp_path / "out"), sources=["any"]
    )
    store = Store(spark, str(tmp_path / "out"))
    typed = read_typed_file(store, "any", "any.csv")
    assert (
        typed.columns == ["id", "a.b, `c`", "ID_2", "_3", "seen", "_line_no"]
        and cells.count() == 10
    )
    assert [kind for _, kind in typed.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "timestamp",
        "bigint",
    ]
    expected = [
        (1, 2.5, "n/a", None, 1_709_200_800_123_456, 2),
        (2, 3.0, "7", None, None, 4),
    ]
    assert sorted_rows(typed.withColumn("seen", unix_micros("seen"))) == expected
    assert sorted_rows(store.read("quarantine"), "line_no", "reason") == [
        (3, "too_few_fields"),
        (5, "too_many_fields"),
    ]


def test_trip_columns_are_found_by_their_titles(spark, tmp_path):
    titles = [
        f"{end} Station {field}"
        for end in ("End", "start")
        for field in ("name", "latitude", "longitude")
    ]
    (tmp_path / "trips.csv").write_text(
        ",".join([*titles, "birth year"]) + '\n"B, b",3,4,A,1,2,1990\n'
    )
    assert sorted_rows(trips.station_flows(spark, str(tmp_path))) == [
        ("A", 1, 2, 1, 0, 1),
        ("B, b", 3, 4, 0, 1, 1),
    ]
    (tmp_path / "trips.csv").write_text(",".join(titles[1:]))
    with pytest.raises(ValueError, match="end_name"):
        trips.station_flows(spark, str(tmp_path))
