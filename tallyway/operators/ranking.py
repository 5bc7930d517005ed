"""Top-k, row numbering and lag operators that never shuffle an unbounded group to a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_json,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallyway.functions.columns import ColumnOrName
from tallyway.functions.numbers import int_div
from tallyway.workspace import materialize

ROWS_PER_CHUNK = 10_000


def top_k(rows: DataFrame, order: Sequence[ColumnOrName], k: int = 10) -> DataFrame:
    """Return the first ``k`` rows in ``order``, with a 1-based ``rank`` as the first column."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def top_k_per_group(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows of a skewed group.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def kth_value(rows: DataFrame, column: str, k: int, descending: bool = False) -> Column:
    """Return the ``k``-th sorted value of a column as a scalar subquery, or null if there are fewer than ``k`` rows."""
    first_k = rows.select(column).orderBy(column, ascending=not descending).limit(k)
    last_value = F.min(column) if descending else F.max(column)
    return first_k.agg(when(count("*") == k, last_value)).scalar()


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Return the rows with their 0-based ``position`` in ``order``, and the total row count.

    Only the row count of each sorted partition is collected to the driver.
    """
    sorted_rows = _range_sort_and_materialize(rows, order)
    sizes = dict(sorted_rows.groupBy("_run").count().collect())
    offsets = [
        0,
        *accumulate(
            sizes.get(partition_id, 0)
            for partition_id in range(max(sizes, default=0) + 1)
        ),
    ]
    # A JSON literal needs a single JVM call, whereas a list literal would need one per partition.
    partition_start = from_json(lit(json.dumps(offsets)), "array<long>")[col("_run")]
    return (
        sorted_rows.select(
            *rows.columns, (partition_start + col("_offset")).alias("position")
        ),
        offsets[-1],
    )


def rank_all(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, for groups of any size.

    A group may span many sorted partitions; each segment is offset by the group's row count in earlier partitions.
    """
    sorted_rows = _range_sort_and_materialize(rows, [*group_keys, *order]).withColumn(
        "_piece", struct("_run", *group_keys)
    )
    segments = sorted_rows.groupBy("_piece", *group_keys).agg(
        count("*").alias("_size"), F.min("_offset").alias("_first")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*group_keys).orderBy("_piece._run")
    ) - col("_size")
    rank_offsets = segments.select(
        "_piece", (preceding_count - col("_first") + 1).alias("_shift")
    )
    rank = (col("_offset") + col("_shift")).cast("int")
    return sorted_rows.join(rank_offsets, "_piece").select(
        *rows.columns, rank.alias("rank")
    )


def with_previous_row(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a ``previous`` struct column containing the preceding row in ``order``.

    This is a scalable alternative to ``lag`` over one large window. The sorted rows are split into chunks, and the
    last row of each chunk is replicated into the next.
    """
    numbered, _ = number_rows(rows, order)
    chunk_id, next_row_chunk_id = (
        int_div(col("position") + offset, ROWS_PER_CHUNK) for offset in (0, 1)
    )
    chunked = numbered.withColumn(
        "_stretch", explode(sequence(chunk_id, next_row_chunk_id))
    )
    previous = lag(struct(rows.columns)).over(
        Window.partitionBy("_stretch").orderBy("position")
    )
    return (
        chunked.withColumn("previous", previous)
        .filter(col("_stretch") == chunk_id)
        .select(*rows.columns, "previous")
    )


def _range_sort_and_materialize(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-sort and materialize the rows so that each row's partition id and offset are stable."""
    offset = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return materialize(
        rows.orderBy(*order).withColumns(
            {"_run": spark_partition_id(), "_offset": offset}
        )
    )
