"""Join and sampling helpers shared by the text operators. All use native DataFrame operations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    length,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from tallyway.functions.columns import ColumnOrName, as_column
from tallyway.functions.sketches import approx_top_k
from tallyway.operators import joins
from tallyway.workspace import materialize, target_partition_count

MAX_BROADCAST_IDS = 500_000
MIN_HOT_KEY_ROWS = 256

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def version_id() -> Column:
    """Return an id that distinguishes texts with the same or a null ``doc_id``. It sorts by ``doc_id``, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("version")
    )


def filter_by_ids(
    df: DataFrame, lookup_df: DataFrame, how: str, id_col: ColumnOrName = "doc_id"
) -> DataFrame:
    """Filter ``df`` by a null-safe ``semi`` or ``anti`` join of ``id_col`` to ``doc_id`` in a materialized table.

    The ids are counted first. Small sets are broadcast to avoid shuffling the texts; larger ones use a shuffle join.
    """
    ids = lookup_df.select(col("doc_id").alias("listed_id"))
    join_condition = as_column(id_col).eqNullSafe(ids["listed_id"])
    return df.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, join_condition, how
    )


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: ColumnOrName = "doc_id"
) -> DataFrame:
    """Drop rows of ``docs`` whose ``id_col`` matches the ``doc_id`` of a decision where ``kept`` is false.

    If several decisions keep an id, one row with its maximum ``text`` value is kept. Rows without a decision are kept.
    """
    duplicate_ids = materialize(
        decisions.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = filter_by_ids(docs, duplicate_ids, "anti", id_col)
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids, "semi", id_col)
        .groupBy(id_col)
        .agg(max_text_row)
        .select("row.*")
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Map the hash of each ``key`` value with more rows than an average task to the number of tasks it would fill.

    Uses a single pass with a frequent-items sketch. There cannot be more hot keys than tasks.
    """
    num_tasks = min(target_partition_count(df.sparkSession), joins.MAX_SALTED_KEYS)
    top_keys, total_rows = df.agg(
        approx_top_k(xxhash64(key), num_tasks, 0.25 / num_tasks), F.count("*")
    ).first()
    rows_per_task = max(total_rows / num_tasks, MIN_HOT_KEY_ROWS)
    return {
        key_hash: math.ceil(count / rows_per_task)
        for key_hash, count in top_keys
        if count > rows_per_task
    }


def with_group_totals(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Add ``group_size`` and the group aggregates ``aggs`` to each row, handling skewed groups.

    Regular groups use a window. Groups whose first key is hot are pre-aggregated and joined back without shuffling
    their rows. The input is scanned several times, so it should come directly from a materialized table.
    """
    aggs = {"group_size": F.count("*"), **aggs}
    window_aggs = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggs.items()
    }
    if not (hot_keys := find_hot_keys(df, keys[0])):
        return df.withColumns(window_aggs)
    is_hot = xxhash64(keys[0]).isin(list(hot_keys))
    hot_rows = df.filter(is_hot)
    hot_totals = materialize(
        hot_rows.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))
    )
    return (
        df.filter(~is_hot)
        .withColumns(window_aggs)
        .unionByName(joins.lookup_join(hot_rows, hot_totals, keys))
    )


def bounded_sample(df: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Deterministically sample distinct training rows for each ``label`` by a hash of their ``text``.

    Each label gets at most ``max_rows`` untruncated texts, stopping once they total ``max_chars`` characters.
    Texts longer than a quarter of that budget are selected last. Rows without a label or text are excluded.
    """
    df = df.filter(col("label").isNotNull() & (col("text") != ""))
    text_hash = xxhash64("text")
    text_length = length("text")
    # Prefilter to about twice the required rows so that only those are shuffled and ranked.
    fractions = materialize(
        df.groupBy("label").agg((2 * max_rows / F.count("*")).alias("_share"))
    )
    sampled = joins.lookup_join(df, fractions, ["label"]).filter(
        text_hash / 2.0**64 + 0.5 <= col("_share")
    )
    window = Window.partitionBy("label").orderBy(
        text_length > max_chars // 4, text_hash, *df.columns
    )
    preceding_chars = (
        F.sum(text_length).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - text_length
    )
    within_limits = (row_number().over(window) <= max_rows) & (
        preceding_chars < max_chars
    )
    return (
        sampled.select(df.columns)
        .distinct()
        .withColumn("_fits", within_limits)
        .filter("_fits")
        .drop("_fits")
    )
