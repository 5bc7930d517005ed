from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyway.llm import queries
from tallyway.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import make_documents, write_tables
from tests.support import sorted_rows

NUM_KEYS = 40_000


def count_shard_moves(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> dict[tuple[int, int], int]:
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key(col("id"), old_tree), shard_for_key(col("id"), new_tree))
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def test_distributes_rows_in_proportion_to_shard_weights(spark):
    tree = [shard._replace(weight=shard.number) for shard in build_uniform_tree(7)]
    fractions = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, tree, tree[::-1]).items()
    }
    assert fractions == pytest.approx(
        {shard: shard / 21 for shard in range(1, 7)}, abs=0.01
    )


def test_adding_a_shard_moves_only_its_share_of_rows(spark):
    assignment_counts = count_shard_moves(
        spark, build_uniform_tree(8), build_uniform_tree(9)
    )
    moved_counts = {
        (old, new): count
        for (old, new), count in assignment_counts.items()
        if old != new
    }
    assert {new for _, new in moved_counts} == {8}
    assert sum(moved_counts.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_reweighting_within_a_rack_moves_rows_only_within_that_rack(spark):
    reweighted_tree = [
        shard._replace(weight={4: 0.5, 5: 1.5}.get(shard.number, 1))
        for shard in build_uniform_tree(8)
    ]
    assert {
        (old, new)
        for old, new in count_shard_moves(spark, build_uniform_tree(8), reweighted_tree)
        if old != new
    } == {(4, 5)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, monkeypatch):
    docs_df = make_documents(
        spark,
        [(doc_id, None) for doc_id in [*range(-300, 300), 7, 7, None, None, 2**63 - 1]],
    )
    sharded_df = assign_shards(docs_df, build_uniform_tree(3))
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert sum(map(len, slots_by_shard.values())) == 605 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        sorted(sharded_df.columns) == sorted(docs_df.columns)
        and sharded_df.first().draw == "mine"
    )

    expected = sorted_rows(sharded_df)
    monkeypatch.setattr("tallyway.llm.sharding.SLOT_BITS", 2)
    assert (
        sorted_rows(assign_shards(docs_df.repartition(5), build_uniform_tree(3)))
        == expected
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(100).toDF("doc_id"), build_uniform_tree(2))
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=20)
    for shard, row_count in Counter(row.shard for row in sharded_df.collect()).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(row_count))


def test_manifest_reports_sizes_in_bytes(spark, tmp_path):
    manifest_df = queries.shard_assignments(
        spark, write_tables(tmp_path, documents=[(1, "é"), (2, ""), (3, None)])
    )
    assert sorted_rows(manifest_df, "doc_id", "size", "text_crc32") == [
        (1, 3, 235179326),
        (2, 1, 0),
        (3, 1, 0),
    ]


@pytest.mark.parametrize(
    "tree",
    [[], [Shard("a", "b", 0, 0)], [Shard("a", "b", 0, -1)], build_uniform_tree(1) * 2],
)
def test_rejects_invalid_shard_trees(spark, tree):
    with pytest.raises(ValueError, match="weight"):
        shard_for_key(lit(1), tree)
