"""Joins that handle skewed keys by broadcasting, salting or tiling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyway.workspace import materialize, estimate_size_bytes, target_partition_count

ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 10_000
STREAM_SALTS = 64
TILE_SIDE = 512
TILE_COLUMNS = ["_tile_row", "_tile_column"]

# Expected number of sampled rows per salt bucket when detecting hot keys.
_SAMPLED_PER_SALT = 100


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within the session's broadcast threshold, based on its file size."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with few rows per key.

    ``lookup`` is broadcast if its files are small enough; otherwise the hot keys are salted. It must come
    from ``materialize`` or a file read, because size estimates for computed DataFrames are unreliable.
    ``how`` must be an inner, left, semi or anti join. Detecting hot keys takes a pass over ``df``; when chaining
    lookups, pass the chain's input as ``same_keys`` to avoid recomputing the earlier joins.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    # Hash the row values to spread a key confined to one input partition, and the partition id to spread duplicates.
    hashable_cols = [
        df[f"`{name}`"]
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = xxhash64(spark_partition_id(), *hashable_cols)
    if df.isStreaming:
        # A stream's hot keys are not known in advance, so salt every key.
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
        )
        return (
            df.withColumn("_salt", pmod(row_hash, STREAM_SALTS))
            .join(replicated, [*on, "_salt"], how)
            .drop("_salt")
        )
    salt_plan = SaltPlan.measure(df if same_keys is None else same_keys, on)
    return (
        salt_plan.scatter(df, row_hash)
        .join(salt_plan.replicate(lookup), salt_plan.keys, how)
        .drop("_salt")
    )


@dataclass(frozen=True)
class SaltPlan:
    """The number of salt buckets for each hot key. This affects a join's load balance, never its result.

    ``hot`` has at most ``MAX_SALTED_KEYS`` rows, so it can be broadcast. Keys beyond that limit are joined
    unsalted; each accounts for less than ``1 / MAX_SALTED_KEYS`` of the rows.
    """

    on: Sequence[str]
    hot: DataFrame | None = None

    @classmethod
    def measure(cls, df: DataFrame, on: Sequence[str]) -> Self:
        fraction = min(_SAMPLED_PER_SALT / ROWS_PER_SALT, 1.0)
        num_salts = ceil(count("*") / (fraction * ROWS_PER_SALT)).cast("int")
        salt_counts = (
            df.select(*on)
            .sample(fraction, seed=0)
            .groupBy(*on)
            .agg(num_salts.alias("_ways"))
        )
        hot_keys = materialize(
            salt_counts.filter("_ways > 1")
            .orderBy(desc("_ways"))
            .limit(MAX_SALTED_KEYS)
        )
        return cls(on, None if hot_keys.isEmpty() else hot_keys)

    @property
    def keys(self) -> list[str]:
        return list(self.on) if self.hot is None else [*self.on, "_salt"]

    def scatter(self, df: DataFrame, salt_by: Column) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing ``salt_by``."""
        return self._salted(df, pmod(F.hash(salt_by), _at_least_one("_ways")))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._salted(df, _explode_range("_ways"))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.hot is None:
            return df
        return (
            df.join(broadcast(self.hot), list(self.on), "left")
            .withColumn("_salt", salt)
            .drop("_ways")
        )


def assign_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_size: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to both tables so that each left/right row pair with the same key shares exactly one tile.

    Besides the join keys, ``left`` must have a row identifier column ``a`` and ``right`` one named ``b``.
    A tile holds at most roughly ``tile_size`` rows from each table, and tiles are distributed across all tasks.
    """
    tile_size = tile_size or TILE_SIDE
    tile_row, tile_column = TILE_COLUMNS
    combined_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    grid_shapes = combined_keys.groupBy(*on).agg(
        ceil(count_if("_left") / tile_size).cast("int").alias(tile_row),
        ceil(count_if(~col("_left")) / tile_size).cast("int").alias(tile_column),
    )
    grid_shapes = materialize(grid_shapes.filter(greatest(tile_row, tile_column) > 1))

    def partition_by_tile(
        df: DataFrame, id_col: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        if on:
            df = lookup_join(df, grid_shapes, on, "left")
        else:
            df = df.withColumns(
                {name: grid_shapes.select(name).scalar() for name in TILE_COLUMNS}
            )
        return (
            df.withColumn(hashed_axis, pmod(F.hash(id_col), _at_least_one(hashed_axis)))
            .withColumn(replicated_axis, _explode_range(replicated_axis))
            .repartition(target_partition_count(df.sparkSession), *on, *TILE_COLUMNS)
        )

    return partition_by_tile(left, "a", tile_row, tile_column), partition_by_tile(
        right, "b", tile_column, tile_row
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_size: int = 0
) -> DataFrame:
    """Run a tiled inner join for keys with many rows on both sides, when all matching pairs are needed.

    Each record is replicated across its tile row or column, so a ``tile_size`` above ``TILE_SIDE`` reduces replication.
    """
    left, right = assign_tiles(left, right, on, max(tile_size, TILE_SIDE))
    return left.join(right.hint("merge"), [*on, *TILE_COLUMNS]).drop(*TILE_COLUMNS)


def _at_least_one(count_col: str) -> Column:
    return greatest(count_col, lit(1))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), _at_least_one(count_col) - 1))
