"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets 24 half keys of three minhashes each, and every pair of half keys is the key of one hash table. So
72 minhashes fill 276 tables, which would take 1,656 with independent bands (Andoni and Indyk, 2006). The false
negative rate is about one in a million at similarity 0.8, and far lower for more similar documents.

Buckets are never expanded into all pairs. Members are compared with the bucket's representative, and where that does
not connect them all, ``crowds`` finds the remaining edges exactly.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    size,
    struct,
    xxhash64,
)

from tallyway.llm import crowds
from tallyway.llm.rows import apply_dedup_decisions, filter_by_ids, with_group_totals
from tallyway.llm.shingles import JaccardThreshold, shingle_set, minhash_signature
from tallyway.operators.components import connected_components
from tallyway.workspace import materialize, repartition_small_table


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    similarity: float = 0.8,
    num_half_keys: int = 24,
    hashes_per_half: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than ``shingle_size`` is one
    shingle. Documents are linked if the Jaccard similarity of their full shingle sets is at least ``similarity``.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Rows with a null id, a null text or no words are never linked and are kept. Rows that share an id are treated as
    one document, which can be linked through any of their texts. Other columns are ignored, and empty input returns
    an empty result.
    """
    if (
        not 0 < similarity <= 1
        or num_half_keys < 2
        or min(shingle_size, hashes_per_half) < 1
    ):
        raise ValueError(
            "The similarity must lie in (0, 1], with two half keys or more and positive sizes."
        )
    docs = repartition_small_table(docs.select("doc_id", "text"))
    threshold = JaccardThreshold(Fraction(similarity).limit_denominator(10**6))
    signatures = docs.select(
        "doc_id",
        minhash_signature(shingle_size, num_half_keys, hashes_per_half).alias("signed"),
    )
    signatures = materialize(signatures.select("doc_id", "signed.*"))

    # Link identical shingle sets directly, and pass only the smallest id of each group on to LSH.
    linkable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    grouped = materialize(
        with_group_totals(linkable, ["digest"], partner=F.min("doc_id")).drop("digest")
    )
    edges = grouped.filter("doc_id != partner").select("doc_id", "partner")

    candidates = materialize(
        _filter_shared_half_keys(grouped.filter("doc_id = partner"))
    )
    shingle_sets = filter_by_ids(docs, candidates, "semi").select(
        "doc_id", shingle_set(shingle_size).alias("set")
    )
    shingle_sets = shingle_sets.select(
        "doc_id", size("set.shingles").cast("long").alias("size"), "set.*"
    )
    shingle_sets = materialize(shingle_sets.filter("size > 0"))
    compared_pairs = threshold.confirm(
        materialize(_pair_with_bucket_representatives(candidates)), shingle_sets
    )

    for pairs in [
        compared_pairs,
        *crowds.compare_remaining_pairs(compared_pairs, shingle_sets, threshold),
    ]:
        edges = edges.union(pairs.filter("linked").select("doc_id", "partner"))
    components = connected_components(edges.select("partner", "doc_id").toDF("a", "b"))
    assignments = signatures.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    assignments = assignments.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )
    return assignments.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share an id are deduplicated to one row with the maximum ``text`` value.
    """
    return apply_dedup_decisions(
        docs,
        find_near_duplicates(docs, shingle_size, similarity).filter(
            "doc_id IS NOT NULL"
        ),
    )


def _filter_shared_half_keys(signatures: DataFrame) -> DataFrame:
    """Return documents with at least two shared half keys (``halves``), and the total frequency of those (``met``).

    A bucket key can only collide if both its halves do, so most documents need no bucket keys at all.
    """
    half_keys = signatures.select(
        "doc_id", col("group_size").alias("copies"), explode("halves").alias("half")
    )
    shared = (
        with_group_totals(half_keys, ["half"])
        .filter("group_size > 1")
        .groupBy("doc_id", "copies")
    )
    return shared.agg(
        collect_set("half").alias("halves"), F.sum("group_size").alias("met")
    ).filter("size(halves) > 1")


def _pair_with_bucket_representatives(candidates: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the representative (``partner``) of every bucket it belongs to."""
    bucket_keys = (
        candidates.withColumn("left", explode("halves"))
        .withColumn(
            "right",
            explode(F.filter("halves", lambda half_key: half_key > col("left"))),
        )
        .select("doc_id", "met", "copies", xxhash64("left", "right").alias("key"))
    )
    members = with_group_totals(
        bucket_keys, ["key"], typical=F.max(struct("met", "copies", "doc_id"))
    )
    return (
        members.selectExpr("doc_id", "typical.doc_id AS partner")
        .filter("doc_id != partner")
        .distinct()
    )
