from tallyway.llm.rows import bounded_sample
from tests.support import sorted_rows


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "lpad(id, 10, '0') AS text", "if(id < 3, 'rare', 'common') AS label"
    )
    sample_df = bounded_sample(df.union(df.limit(2)), max_rows=50, max_chars=10_000)
    assert sorted_rows(sample_df.groupBy("label").count()) == [
        ("common", 50),
        ("rare", 3),
    ]
    assert sorted_rows(bounded_sample(df.repartition(3), 50, 10_000)) == sorted_rows(
        sample_df
    )
    assert bounded_sample(df, 50, 200).count() == 20 + 3
