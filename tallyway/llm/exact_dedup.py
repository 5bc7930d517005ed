"""Exact deduplication: group by a 128-bit content hash, then compare the bytes inside each group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, regexp_replace, sha2, struct, unhex

from tallyway.functions.columns import evaluate_once
from tallyway.llm.rows import (
    WHITESPACE_CHARS,
    apply_dedup_decisions,
    filter_by_ids,
    text_or_empty,
    version_id,
    with_group_totals,
)
from tallyway.workspace import materialize, repartition_small_table

TextTransform = Callable[[Column], Column]


def without_blanks(text: Column) -> Column:
    """Remove ASCII whitespace so that texts differing only in whitespace compare equal."""
    return regexp_replace(text, f"[{WHITESPACE_CHARS}]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: TextTransform | None = None,
    prefer: TextTransform | None = None,
    content_hash: TextTransform = md5,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Rows are duplicates if their texts are byte-identical after ``normalize``; ``text_sha256`` hashes those bytes.
    Each group keeps the row whose original text has the highest ``prefer`` score, breaking ties by smallest ``doc_id``.
    Only rows that share a ``content_hash`` are compared, so a hash collision costs time but never causes a false match.

    Null text is treated as empty. Identical input rows are each counted and get the same result. Null ids sort
    last. Other columns are ignored, and empty input produces an empty result.
    """
    docs = repartition_small_table(docs.select("doc_id", "text"))
    text, doc_id = text_or_empty(), col("doc_id")
    content = (normalize(text) if normalize else text).cast("binary")
    sort_key = struct(
        (-prefer(text) if prefer else lit(0)).alias("merit"),
        doc_id.isNull().alias("unnamed"),
        doc_id,
    )

    def compute_hashes(df: DataFrame) -> DataFrame:
        df = df.select(
            doc_id, sort_key.alias("rank"), evaluate_once(content).alias("content")
        )
        df = df.withColumn("hash", unhex(content_hash(col("content"))))
        return df.withColumn("text_sha256", sha2("content", 256))

    digests = materialize(compute_hashes(docs).select("doc_id", "hash", "text_sha256"))
    candidate_ids = materialize(
        with_group_totals(digests, ["hash"]).filter("group_size > 1").select("doc_id")
    )
    candidates = materialize(compute_hashes(filter_by_ids(docs, candidate_ids, "semi")))
    verified_docs = with_group_totals(
        candidates, ["hash", "content"], best=F.min("rank")
    )
    verified_docs = verified_docs.withColumn("keep_id", col("best.doc_id"))
    unique_docs = filter_by_ids(digests, candidate_ids, "anti").withColumns(
        {"keep_id": doc_id, "group_size": lit(1).cast("long")}
    )
    output_cols = [
        "doc_id",
        "keep_id",
        "group_size",
        doc_id.eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
    ]
    return unique_docs.select(output_cols).union(verified_docs.select(output_cols))


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: TextTransform | None = None,
    prefer: TextTransform | None = None,
) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps from each group, preserving all columns.

    Identical input rows are kept once. Rows with a shared or null id are each evaluated on their own text.
    """
    versions = docs.select(version_id().alias("doc_id"), "text")
    return apply_dedup_decisions(
        docs, find_exact_duplicates(versions, normalize, prefer), version_id()
    )
