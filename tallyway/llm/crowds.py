"""Find the remaining near-duplicate links in MinHash buckets where not every member matches the representative.

Such a bucket may hold a large set of edited copies, or unrelated documents that share a passage. Documents that are
already connected form a cluster (the ``clan`` column), and only cross-cluster links matter. Prefix filtering avoids
an all-pairs comparison: with shingles sorted rarest first, two similar sets must share a shingle in their prefixes
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). No filter here has false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tallyway.llm.rows import with_group_totals
from tallyway.llm.shingles import PARITY_WORDS, JaccardThreshold
from tallyway.operators.joins import tiled_join
from tallyway.workspace import materialize


def compare_remaining_pairs(
    compared: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> list[DataFrame]:
    """Return the additional comparisons needed to resolve every bucket.

    Like ``compared``, each returned DataFrame has ``doc_id``, ``partner`` and ``linked`` columns.
    """
    members = materialize(
        shingle_sets.hint("merge").join(_assign_clusters(compared), "doc_id")
    )
    prefixes = materialize(_get_cross_cluster_prefixes(members, threshold))
    minority_prefixes = prefixes.filter("clan != home.clan")
    if minority_prefixes.isEmpty():
        return []

    # A document that matches many members of another cluster nearly always matches its representative (``home``).
    # Compare against that first, and reassign the document to the cluster if they match.
    candidates = minority_prefixes.filter(
        _passes_positional_filter(col("own"), col("home.own"), threshold)
    )
    candidates = candidates.select(
        "doc_id", col("home.doc_id").alias("partner"), col("home.clan").alias("joined")
    )
    comparisons = threshold.confirm(materialize(candidates.distinct()), members)
    reassignments = (
        comparisons.filter("linked")
        .groupBy("doc_id")
        .agg(F.max("joined").alias("joined"))
    )
    prefixes = prefixes.join(reassignments, "doc_id", "left").withColumn(
        "clan", coalesce("joined", "clan")
    )
    prefixes = materialize(
        prefixes.selectExpr(
            "shingle", "doc_id", "clan", "own", "clan = home.clan AS at_home"
        )
    )

    left = (
        prefixes.filter("NOT at_home")
        .drop("at_home")
        .toDF("shingle", "a", "a_clan", "a_own")
    )
    right = prefixes.toDF("shingle", "b", "b_clan", "b_own", "at_home")
    pairs = tiled_join(left, right, ["shingle"]).filter(
        "a_clan != b_clan AND (at_home OR a < b)"
    )
    pairs = (
        pairs.filter(_passes_positional_filter(col("a_own"), col("b_own"), threshold))
        .select("a", "b")
        .distinct()
    )
    pairs = materialize(pairs.toDF("doc_id", "partner"))
    return (
        [comparisons]
        if pairs.isEmpty()
        else [comparisons, threshold.confirm(pairs, members)]
    )


def _assign_clusters(compared: DataFrame) -> DataFrame:
    """Assign each document in an unresolved bucket to a cluster (``clan``): its most-linked partner, or itself."""
    edges = with_group_totals(compared, ["partner"], links=count_if("linked"))
    partner_cluster = struct("links", col("partner").alias("head"))
    singleton_cluster = struct(
        lit(0).cast("long").alias("links"), col("doc_id").alias("head")
    )
    endpoints = array(
        struct(
            "doc_id",
            when(col("linked"), partner_cluster)
            .otherwise(singleton_cluster)
            .alias("clan"),
        ),
        struct(col("partner").alias("doc_id"), partner_cluster.alias("clan")),
    )
    is_unresolved = expr("group_size > 1 AND links < group_size").alias("unsettled")
    members = edges.select(inline(endpoints), is_unresolved).groupBy("doc_id")
    return (
        members.agg(F.max("clan").alias("clan"), bool_or("unsettled").alias("open"))
        .filter("open")
        .drop("open")
    )


def _get_cross_cluster_prefixes(
    members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return each document's prefix (rarest) shingles that also appear in a prefix from another cluster.

    ``own.rest`` counts the shingle and all more frequent ones in its document. This is an upper bound on the overlap
    with any set for which it is the rarest shared shingle. ``home`` is the representative of the largest cluster with
    that shingle: the member with the highest ``rest / size`` ratio (``plainness``).
    """
    size, suffix_size = col("size"), col("rest")
    shingles = members.select("doc_id", size, explode("shingles").alias("shingle"))
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("group_size"), "shingle"
    )
    prefixes = (
        with_group_totals(shingles, ["shingle"])
        .filter("group_size > 1")
        .select(
            "doc_id",
            "shingle",
            size,
            row_number().over(frequency_window).cast("long").alias("rest"),
        )
        .filter(threshold.reached(suffix_size, size))
        .join(members.select("doc_id", "clan", "parity"), "doc_id")
    )
    prefixes = materialize(
        prefixes.select(
            "shingle",
            "doc_id",
            "clan",
            struct(size, suffix_size, "parity").alias("own"),
        )
    )

    size = col("own.size")
    suffix_size = col("own.rest")
    representative = F.max(
        struct("clan", (suffix_size / size).alias("plainness"), "doc_id", "own")
    )
    shared = with_group_totals(
        prefixes,
        ["shingle"],
        home=representative,
        other=F.min("clan"),
        smallest=F.min(size),
    )
    shared = shared.filter("other != home.clan")
    return shared.filter(
        threshold.reached(suffix_size, size + col("smallest") - suffix_size)
    ).select(*prefixes.columns, "home")


def _passes_positional_filter(
    left: Column, right: Column, threshold: JaccardThreshold
) -> Column:
    """Check whether two sets can reach the threshold, assuming they were joined on their rarest shared shingle."""
    total_size = left["size"] + right["size"]
    hamming = sum(
        bit_count(left["parity"][word].bitwiseXOR(right["parity"][word]))
        for word in range(PARITY_WORDS)
    )
    max_overlap = least(left["rest"], right["rest"])
    return threshold.reached(max_overlap, total_size - max_overlap) & threshold.reached(
        total_size - hamming, total_size + hamming
    )
