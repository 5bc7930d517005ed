import pytest

from tallyway import cli
from tallyway.plans import chat_sql
from tests.odd_tables import write_tables
from tests.support import assert_same_table, run_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)


def test_job_prints_result(odd_dir, capsys):
    cli.main(["busiest_stations", odd_dir, "--show", "1"])
    assert "Hub" in capsys.readouterr().out


def test_relay_runs_as_producer_and_consumer_commands(spark, odd_dir, tmp_path):
    common_args = [odd_dir, "--out-dir", str(tmp_path / "relay")]
    cli.main(["relay", "producer", *common_args])
    cli.main(["relay", "CONSUMER", *common_args, "--save", str(tmp_path / "ranking")])
    assert_same_table(
        spark.read.parquet(str(tmp_path / "ranking")),
        run_sql(odd_dir, chat_sql.RELAYED_RANKING),
    )


def test_lists_saved_tables(odd_dir, tmp_path, capsys):
    cli.main(["genre_leaderboards", odd_dir, "--out-dir", str(tmp_path)])
    cli.main(["tables", str(tmp_path)])
    assert f"{tmp_path}/genre_item_counts/" in capsys.readouterr().out


@pytest.mark.parametrize(
    "words, measure, expected",
    [
        ("nearest_places_to_point --k 3", "count(*)", 3),
        (
            "genre_leaderboards --genres Drama --k 2 --more-than 0",
            "max(genre) || max(rank)",
            "Drama2",
        ),
        (
            "top_neighbors --neighbor-count 3 --shrink 0 --approximate",
            "max(rank) + round(max(sim))",
            4,
        ),
        ("tune_als --factors 2 3 --regs 0.5", "sum(factors * reg)", 2.5),
        ("train_test_split --test-share 1", "max(subset)", "test"),
        ("load_csv_typed --sources movie_lines", "max(source)", "movie_lines"),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_options_are_passed_to_job(
    spark, small_dir, tmp_path, words, measure, expected
):
    job, *options = words.split()
    cli.main([job, small_dir, *options, "--save", str(tmp_path / "result")])
    assert (
        spark.read.parquet(str(tmp_path / "result")).selectExpr(measure).first()[0]
        == expected
    )


def test_lists_rejected_csv_lines(tmp_path, capsys):
    (tmp_path / "movies.csv").write_text("movieId,title,genres\nx,Title,Drama")
    cli.main(["rejected", str(tmp_path), "movies"])
    assert "bad_movie_id" in capsys.readouterr().out


@pytest.mark.parametrize(
    "words",
    ["relay broker data --out-dir out", "relay producer data", "no_such_job data", ""],
)
def test_invalid_commands_exit_with_usage_error(words):
    with pytest.raises(SystemExit, match="2"):
        cli.main(words.split())


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert (
        all(name in help_text for name in cli.JOBS) and "standard_split" not in cli.JOBS
    )
