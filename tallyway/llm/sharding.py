"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and its name, with its
weight as the rate, and the lowest score is selected. Selection probability is thus proportional to weight, and
changing weights moves rows only into or out of the subtrees whose weight changed (Weil et al., "CRUSH", 2006).
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    floor,
    from_json,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallyway.operators.ranking import number_rows
from tallyway.workspace import materialize, target_partition_count

# A shard's rows are numbered in 2 ** SLOT_BITS chunks of the hash range. A chunk is split if its row count exceeds
# both the average per task and MIN_HOT_CHUNK_ROWS. Neither setting affects the assigned slots.
SLOT_BITS = 12
MIN_HOT_CHUNK_ROWS = 1000

_CHUNK_KEYS = ["shard", "stretch"]
_LEVEL_SCHEMA = "array<struct<name: string, weight: double, below: {}>>"
_TREE_SCHEMA = _LEVEL_SCHEMA.format(_LEVEL_SCHEMA.format(_LEVEL_SCHEMA.format("int")))


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region also raises that
    region's weight, so some rows move to its other shards as well.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for ``key``. Shards with weight 0 get no rows, and null is a valid key."""
    if len({shard.number for shard in tree}) < len(tree) or any(
        shard.weight < 0 for shard in tree
    ):
        raise ValueError("Shards need distinct numbers and weights of 0 or more.")
    if not (active_shards := [shard for shard in tree if shard.weight > 0]):
        raise ValueError("At least one shard needs a positive weight.")

    def select_child(children: Column, level: int) -> Column:
        def score_child(child: Column) -> Column:
            hash_bits = shiftrightunsigned(
                xxhash64(lit(seed), lit(level), child["name"], key), 12
            )
            score = -log((hash_bits + 0.5) / 2.0**52) / child["weight"]
            return struct(score.alias("wait"), child["below"].alias("below"))

        return array_min(transform(children, score_child))["below"]

    regions = from_json(
        lit(json.dumps(_build_subtrees(active_shards, 0))), _TREE_SCHEMA
    )
    return select_child(select_child(select_child(regions, 0), 1), 2)


def _build_subtrees(shards: Sequence[Shard], level: int) -> list[dict]:
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[shard[level]].append(shard)
    return [
        {
            "name": str(name),
            "weight": float(sum(shard.weight for shard in node_shards)),
            "below": name if level == 2 else _build_subtrees(node_shards, level + 1),
        }
        for name, node_shards in shards_by_node.items()
    ]


def assign_shards(docs: DataFrame, tree: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add to each row of ``docs`` the ``shard`` for its ``doc_id`` and its zero-based ``slot`` within that shard.

    Slots are ordered by a hash of the id, so a shard is read in pseudorandom order. No task sorts a whole shard: each
    chunk of the hash range is numbered independently, then offset by the row count of the preceding chunks. A chunk
    skewed by a hot id is numbered across several tasks.

    Rows with the same id, including null, get adjacent slots in one shard. Texts do not affect the assignment.
    Existing ``shard`` or ``slot`` columns are replaced, and empty input returns an empty result.
    """
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.drop("shard", "slot").columns
    ]
    slot_hash = xxhash64(lit(seed), lit("slot"), "doc_id")
    sharded = docs.select(
        struct(passthrough_cols).alias("row"),
        shard_for_key(col("doc_id"), tree, seed).alias("shard"),
        shiftright(slot_hash, 64 - SLOT_BITS).alias("stretch"),
        slot_hash.alias("draw"),
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - col("count")
    offsets = materialize(
        sharded.groupBy(_CHUNK_KEYS).count().withColumn("start", preceding_rows)
    )
    total_rows, max_chunk_rows = offsets.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    if max_chunk_rows <= (
        threshold := max(
            total_rows / target_partition_count(docs.sparkSession), MIN_HOT_CHUNK_ROWS
        )
    ):
        return _assign_slots_by_chunk(sharded, offsets)
    # There are fewer hot chunks than tasks, which bounds the broadcast size.
    hot_chunks = offsets.filter(col("count") > threshold)
    regular_rows, hot_rows = (
        sharded.join(broadcast(hot_chunks), _CHUNK_KEYS, how)
        for how in ("anti", "semi")
    )
    return _assign_slots_by_chunk(regular_rows, offsets).union(
        _assign_slots_by_range(hot_rows, hot_chunks)
    )


def _assign_slots_by_chunk(sharded: DataFrame, offsets: DataFrame) -> DataFrame:
    chunk_row_number = row_number().over(
        Window.partitionBy(_CHUNK_KEYS).orderBy("draw", "row.doc_id")
    )
    numbered = sharded.withColumn("within", chunk_row_number).join(
        offsets, _CHUNK_KEYS, "left"
    )
    return numbered.select(
        "row.*", "shard", (col("start") + col("within") - 1).alias("slot")
    )


def _assign_slots_by_range(sharded: DataFrame, offsets: DataFrame) -> DataFrame:
    """Number the rows of hot chunks in one range sort. A materialized tiebreaker lets equal rows span partitions."""
    with_tiebreaker = materialize(
        sharded.withColumn("serial", monotonically_increasing_id())
    )
    numbered, _ = number_rows(
        with_tiebreaker, [*_CHUNK_KEYS, "draw", "row.doc_id", "serial"]
    )
    preceding_rows = F.sum("count").over(Window.orderBy(_CHUNK_KEYS)) - col("count")
    numbered = numbered.join(
        broadcast(offsets.withColumn("shift", col("start") - preceding_rows)),
        _CHUNK_KEYS,
    )
    return numbered.select(
        "row.*", "shard", (col("shift") + col("position")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to the new directory ``path``, partitioned as ``shard=S/part=P`` in slot order.

    ``part`` is the zero-based file index within a shard and replaces any existing column of that name.
    """
    parts = sharded.withColumn("part", floor(col("slot") / rows_per_file)).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
