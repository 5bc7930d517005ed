"""Tests for the skew-handling operators, which must redistribute rows without changing results."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id
from tallyway.operators.joins import lookup_join, tiled_join
from tallyway.operators.ranking import top_k_per_group, number_rows
from tallyway.workspace import materialize
from tests.support import get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and some have a null key."""
    return spark.range(4000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 301, 7)) AS key", "id"
    )


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_broadcasts_small_table(spark, skewed):
    lookup_df = materialize(
        spark.range(200).selectExpr("id AS key", "string(id) AS name")
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup_df, ["key"])
    )


def test_cross_join_of_small_inputs_is_balanced_across_partitions(skewed):
    joined_df = tiled_join(
        skewed.selectExpr("id AS a"), skewed.selectExpr("id AS b"), []
    )
    assert joined_df.count() == 4000**2
    assert largest_partition_share(joined_df) < 0.3


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    assert (
        "Partial"
        in get_executed_plan(top_k_per_group(skewed, ["key"], ["id"], 3)).split(
            "Exchange"
        )[1]
    )
