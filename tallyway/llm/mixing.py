"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each source is repeated in full as many times as fits its target. The remainder is sampled from documents whose hash
is below a threshold, found from histograms of word counts per hash bucket. All budgets use the same hash, so mixes
are nested: a smaller budget selects a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyway.llm.rows import WHITESPACE_CHARS, text_or_empty
from tallyway.operators.joins import lookup_join
from tallyway.workspace import materialize, repartition_small_table

HASH_BITS = 60
BUCKET_BITS = 12

# Maps the ``source`` column to a weight. Evaluated on a table with one row per source.
WeightFunction = Callable[[Column], Column]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    def get_weight(source: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(float(others)))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def get_weight(source: Column) -> Column:
        position = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(value) for value in cycle])[position % len(cycle)]

    return get_weight


class SourceMix:
    """Build mixes of ``docs`` (``doc_id``, ``source``, ``text``) for any budget, counting words only once.

    A budget is a ``share`` of the total word count, allocated to sources by weight. Each source is capped at
    ``max_repeats`` times its own word count, and the excess is redistributed. Documents are never split, so a source
    misses its target by at most half a document.

    Null is a valid source, and null texts have no words. Sources without words or without a positive weight
    contribute nothing. Rows with the same source and id are sampled together, and rows with a null id are hashed by
    text. Other columns do not affect sampling, and empty input returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightFunction,
        max_repeats: float = 1.0,
        seed: int = 0,
    ):
        self._docs = docs
        self._weights = weights
        self._max_repeats = max_repeats
        # Encode the source as a non-null join key.
        self._key = coalesce(concat(lit("="), "source"), lit("")).alias("key")
        doc_hash = xxhash64(
            lit(seed), lit("mix"), "doc_id", when(isnull("doc_id"), col("text"))
        )
        self._draw = shiftrightunsigned(doc_hash, 64 - HASH_BITS).alias("draw")
        word_count = (
            regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+"))
            .cast("long")
            .alias("size")
        )
        texts = repartition_small_table(docs.select("doc_id", "source", "text"))
        self._sizes = materialize(
            texts.select("doc_id", "source", self._key, self._draw, word_count)
        )

    def decisions(self, share: float) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``copies``, ``source``."""
        joined = lookup_join(self._sizes, self._plan(share), ["key"]).withColumn(
            "copies", _num_copies()
        )
        sampled_words = (col("copies") * col("size")).alias("taken")
        return joined.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def rows(self, share: float) -> DataFrame:
        """Return the mixed dataset: each row of ``docs``, unchanged, repeated as many times as it is sampled."""
        keyed = self._docs.select(struct("*").alias("row"), self._key, self._draw)
        joined = lookup_join(keyed, self._plan(share), ["key"])
        return joined.select(
            "row", explode(array_repeat(lit(0), _num_copies()))
        ).select("row.*")

    def _plan(self, share: float) -> DataFrame:
        targets = materialize(self._targets(share))
        return materialize(
            targets.join(self._thresholds(targets), "key", "left").fillna(
                {"threshold": 0}
            )
        )

    def _targets(self, share: float) -> DataFrame:
        """Return each source's ``target``, split into full ``passes`` and the remaining word count, ``wanted``."""
        sources = self._sizes.groupBy("key", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = sources.withColumn(
            "weight", greatest(self._weights(col("source")), lit(0.0))
        )
        size = col("source_size")
        weight = col("weight")
        target = col("target")
        cap = size * float(self._max_repeats)
        global_window = Window.partitionBy()
        # Water-filling: sources reach their caps in this order. Each row assumes all earlier ones are capped and splits
        # the remaining budget among the rest. A wrong assumption can only lower words per unit weight, so take the max.
        cap_window = Window.orderBy(try_divide(cap, weight), "key")
        capped_words = F.sum(when(weight > 0, cap)).over(
            cap_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        remaining = F.sum(size).over(global_window) * float(share) - coalesce(
            capped_words, lit(0.0)
        )
        level = try_divide(
            remaining,
            F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight,
        )
        fair_share = coalesce(weight * F.max("level").over(global_window), lit(0.0))
        passes = coalesce(floor(try_divide(target, size)), lit(0))
        sources = sources.withColumn("level", level).withColumn(
            "target", least(cap, fair_share)
        )
        return sources.select(
            "key",
            size,
            target,
            passes.alias("passes"),
            (target - passes * size).alias("wanted"),
        )

    def _thresholds(self, targets: DataFrame) -> DataFrame:
        """Find each source's threshold by refining the bucket where its target is reached down to a single hash."""
        remaining = col("wanted")
        word_count = col("words")
        doc_hash = col("draw")
        boundaries = targets.filter(remaining > 0).select(
            "key", remaining, lit(0).alias("bucket")
        )
        doc_sizes = self._sizes.select("key", "draw", "size")
        thresholds = []
        for shift in range(HASH_BITS, 0, -BUCKET_BITS):
            bucket_docs = lookup_join(doc_sizes, boundaries, ["key"]).filter(
                shiftright(doc_hash, shift) == col("bucket")
            )
            sub_bucket = shiftright(doc_hash, max(shift - BUCKET_BITS, 0)).alias(
                "bucket"
            )
            histogram = bucket_docs.groupBy("key", remaining, sub_bucket).agg(
                F.sum("size").alias("words"),
                F.min(doc_hash).alias("low"),
                F.max(doc_hash).alias("high"),
            )
            preceding_words = (
                F.sum(word_count).over(Window.partitionBy("key").orderBy("bucket"))
                - word_count
            )
            cutoffs = materialize(
                histogram.withColumn("wanted", remaining - preceding_words).filter(
                    (remaining > 0) & (remaining <= word_count)
                )
            )
            round_up = (2 * remaining >= word_count).cast("long")
            thresholds.append(
                cutoffs.filter("low = high").select(
                    "key", (col("low") + round_up).alias("threshold")
                )
            )
            boundaries = cutoffs.filter("low < high").select("key", remaining, "bucket")
            if boundaries.isEmpty():
                break
        return reduce(DataFrame.union, thresholds)


def _num_copies() -> Column:
    return (col("passes") + (col("draw") < col("threshold")).cast("int")).cast("int")
