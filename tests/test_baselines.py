import math

import pytest

from tallyway.operators import evaluation
from tallyway.plans import baselines, catalog, catalog_sql
from tallyway.sources.folder import DataFolder
from tallyway.sources.store import Store
from tests.support import assert_same_table, sorted_rows, run_sql


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_random_split_preserves_rows_and_is_deterministic(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    ratings = DataFolder(spark, data_dir).ratings()
    split = baselines.train_test_split(spark, data_dir, str(tmp_path))
    assert_same_table(split.drop("subset"), ratings)
    assert abs(
        split.filter("subset = 'test'").count() - 0.2 * ratings.count()
    ) <= 2 * math.sqrt(ratings.count())
    assert_same_table(
        Store(spark, str(tmp_path)).read("split"),
        evaluation.train_test_split(ratings.repartition(5)),
    )


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates_df = spark.range(10_000).selectExpr(
        "1 AS user_id", "1 AS movie_id", "4D AS rating"
    )
    split = evaluation.train_test_split(duplicates_df)
    train, test = evaluation.hold_out(split, split.subset == "test")
    assert abs(test.count() - 2000) <= 200 and train.count() + test.count() == 10_000


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_genre_summary_is_exact_except_for_approximate_rater_count(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, catalog_sql.EXACT_GENRE_SUMMARY)
    actual = catalog.genre_rating_summary(spark, data_dir)
    assert_same_table(actual.drop("raters"), expected.drop_columns("raters"))
    rater_counts = {row["genre"]: row["raters"] for row in expected.to_pylist()}
    assert dict(sorted_rows(actual, "genre", "raters")) == pytest.approx(
        rater_counts, rel=0.05
    )
