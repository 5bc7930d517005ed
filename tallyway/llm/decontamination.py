"""Detect benchmark contamination in a corpus using a prefix-filtered set containment join.

Each window of a benchmark item is represented as a set of word shingles with their offsets. If a document span must
contain ``needed`` of the ``n`` shingles, it contains at least one of any ``n - needed + 1``. Shingles are therefore
sorted by ascending corpus frequency, and only that prefix is joined (a single shingle when all are required). Each
candidate is then verified by using the offset to align the window with the document and comparing their words.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    arrays_zip,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    transform,
    translate,
    when,
)

from tallyway.functions.columns import evaluate_once
from tallyway.llm.rows import filter_by_ids, version_id
from tallyway.llm.words import (
    Words,
    decode_texts,
    batch_texts,
    map_texts,
    split_words,
    to_struct_array,
)
from tallyway.operators.joins import lookup_join
from tallyway.operators.ranking import top_k_per_group
from tallyway.session import register_module_by_value
from tallyway.workspace import materialize, repartition_small_table

register_module_by_value(__name__)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Cap the Bloom filter sent to tasks at 2 ** 22 cells of 8 bytes, regardless of benchmark size.
MAX_BLOOM_FILTER_BITS = 22

_PROBE_SHIFTS = (0, 6, 12)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    shingle_size: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``spans`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if it is shorter. A window
    matches where a document has at least the ``containment`` fraction of its shingles at the same relative offsets;
    1 requires a word-for-word match. ``n_hit`` counts the words covered by matches, ``spans`` holds their ranges
    (0-based ``start``, exclusive ``end``), and ``items`` holds the matched item ids as sorted strings.

    Null text has no words. Items without words produce no windows, and a null item id is reported as "". Each row is
    evaluated independently, including duplicates. Other columns are ignored, and either input may be empty.
    """
    if not 0 < containment <= 1 or min(window, shingle_size) < 1:
        raise ValueError(
            "The containment must lie in (0, 1], and the sizes must be positive."
        )
    docs = repartition_small_table(docs.select("doc_id", "text"))
    window_shingles = materialize(
        _build_window_shingles(benchmark, window, shingle_size, containment)
    )
    prefixes = materialize(
        _select_prefix_shingles(
            window_shingles,
            _count_corpus_shingles(docs, ShingleBloomFilter.of(window_shingles)),
        )
    )
    scanned_docs = docs.select(
        "doc_id", _prefix_hits(ShingleBloomFilter.of(prefixes), window).alias("scan")
    )
    scanned_docs = materialize(
        scanned_docs.select(
            monotonically_increasing_id().alias("row"), "doc_id", "scan.*"
        )
    )

    covered = array_sort(array_distinct(flatten(collect_set("covered")))).alias(
        "covered"
    )
    items = sort_array(collect_set("item")).alias("items")
    matches = (
        _find_window_matches(scanned_docs, prefixes).groupBy("row").agg(covered, items)
    )
    covered = coalesce("covered", array())
    next_positions = transform(covered, lambda position: position + 1)
    starts = array_except(covered, next_positions).alias("start")
    ends = array_except(next_positions, covered).alias("end")
    return scanned_docs.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size(covered).cast("long").alias("n_hit"),
        coalesce("items", array()).alias("items"),
        arrays_zip(starts, ends).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, containment: float = 1.0
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark window, preserving all columns.

    A clean row is kept even if it shares its id with a contaminated row or both ids are null.
    """
    contamination = find_contamination(
        docs.select(version_id().alias("doc_id"), "text"),
        benchmark,
        window,
        containment,
    )
    return filter_by_ids(
        docs,
        materialize(contamination.filter("n_hit > 0").select("doc_id")),
        "anti",
        version_id(),
    )


@dataclass(frozen=True)
class ShingleBloomFilter:
    """Bloom filter that drops non-matching shingles before the shuffle. Saturation only adds false positives."""

    cells: np.ndarray
    shift: int
    sizes: Sequence[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> Self:
        count, sizes = shingles.agg(F.count("*"), collect_set("size")).first()
        index_bits = min((4 * count + 1).bit_length(), MAX_BLOOM_FILTER_BITS)
        shingle = col("shingle")
        probe_masks = [
            expr(f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))")
            for shift in _PROBE_SHIFTS
        ]
        cell_masks = shingles.groupBy(shiftrightunsigned(shingle, 64 - index_bits))
        cell_masks = cell_masks.agg(
            bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), probe_masks))
        ).toArrow()
        cells = np.zeros(2**index_bits, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells.view(np.uint64), 64 - index_bits, sorted(sizes))

    def sift(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word positions and hashes of the shingles that pass the filter, sorted by position."""
        positions = [np.empty(0, np.intp)]
        hashes = [np.empty(0, np.uint64)]
        for size in self.sizes:
            shingles, is_complete = words.shingles(size)
            cells = self.cells[(shingles >> np.uint64(self.shift)).view(np.int64)]
            candidates = np.flatnonzero(is_complete & (cells != 0))
            for shift in _PROBE_SHIFTS:
                candidates = candidates[
                    (
                        cells[candidates]
                        >> (shingles[candidates] >> np.uint64(shift) & np.uint64(63))
                    )
                    & 1
                    == 1
                ]
            positions.append(candidates)
            hashes.append(shingles[candidates])
        order = np.argsort(positions := np.concatenate(positions), kind="stable")
        return positions[order], np.concatenate(hashes)[order].view(np.int64)


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD),
        0,
    )


def _normalize_char(character: str) -> str:
    return (
        character
        if not character.isascii()
        else character.lower() if character.isalnum() else ""
    )


def _build_window_shingles(
    benchmark: DataFrame, window: int, shingle_size: int, containment: float
) -> DataFrame:
    """Return one row per ``shingle`` of ``size`` words, with its ``item``, window (``words``) and ``offset`` in it."""

    def hash_shingles(texts: list[str]) -> pa.Array:
        words = split_words(texts, _normalize_char)
        return pa.LargeListArray.from_arrays(
            words.bounds, words.shingles(shingle_size)[0].view(np.int64)
        )

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item")
    items = repartition_small_table(benchmark.select(item_id, "text")).select(
        "item", evaluate_once(_words("text")).alias("words")
    )
    num_words = F.size("words")
    starts = sequence(lit(1), greatest(num_words - window + 1, lit(1)))
    slices = array_distinct(
        transform(starts, lambda start: F.slice("words", start, window))
    )
    effective_shingle_size = least(num_words, lit(shingle_size))
    num_shingles = num_words - effective_shingle_size + 1
    windows = (
        items.filter(num_words > 0)
        .select("item", explode(slices).alias("words"))
        .distinct()
    )
    windows = windows.withColumn(
        "hashes", map_texts(hash_shingles, "array<long>", array_join("words", " "))
    )
    return windows.select(
        "item",
        "words",
        effective_shingle_size.alias("size"),
        num_shingles.alias("count"),
        greatest(ceil(F.round(num_shingles * containment, 9)), lit(1)).alias("needed"),
        posexplode(F.slice("hashes", 1, num_shingles)).alias("offset", "shingle"),
    )


def _count_corpus_shingles(
    docs: DataFrame, bloom_filter: ShingleBloomFilter
) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch_texts(decode_texts(batch["text"])):
                shingles, counts = np.unique(
                    bloom_filter.sift(split_words(texts, _normalize_char))[1],
                    return_counts=True,
                )
                yield pa.record_batch({"shingle": shingles, "seen": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle long, seen long"
    )
    return materialize(
        partial_counts.groupBy("shingle").agg(F.sum("seen").alias("seen"))
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, corpus_counts: DataFrame
) -> DataFrame:
    """Select each window's prefix. Shingles absent from the corpus count toward it, but are dropped as unmatchable."""
    shingles_with_counts = lookup_join(
        window_shingles, corpus_counts, ["shingle"], "left"
    )
    max_mismatches = col("count") - col("needed")
    prefixes = top_k_per_group(
        shingles_with_counts,
        ["item", "words"],
        [asc_nulls_first("seen"), "offset"],
        max_mismatches + 1,
    )
    return prefixes.filter("seen IS NOT NULL").drop("seen", "rank")


def _prefix_hits(bloom_filter: ShingleBloomFilter, window: int) -> Column:
    """Return ``n_words`` and the candidate prefix shingles of ``text``, with enough ``context`` to verify a window."""

    def scan_texts(texts: list[str]) -> pa.Array:
        words = split_words(texts, _normalize_char)
        positions, shingles = bloom_filter.sift(words)
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        doc_starts = words.bounds[doc_indices]
        first_words = np.maximum(positions - window + 1, doc_starts)
        last_words = np.minimum(positions + window, words.bounds[doc_indices + 1]) - 1
        context_spans = zip(
            doc_indices.tolist(),
            words.starts[first_words].tolist(),
            words.ends[last_words].tolist(),
        )
        contexts = pa.array(
            [texts[doc_index][start:end] for doc_index, start, end in context_spans],
            pa.string(),
        )
        hits = words.lists(
            positions,
            shingle=shingles,
            position=positions - doc_starts,
            first=first_words - doc_starts,
            context=contexts,
        )
        return to_struct_array(n_words=words.counts, hits=hits)

    hit_schema = "struct<shingle: long, position: long, first: long, context: string>"
    return map_texts(scan_texts, f"n_words long, hits array<{hit_schema}>")


def _find_window_matches(scanned_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the document ``row``, benchmark ``item`` and ``covered`` word positions of each verified window match."""
    hits = scanned_docs.select("row", "n_words", inline("hits")).withColumn(
        "context", evaluate_once(_words("context"))
    )
    window_start = col("position") - col("offset")
    window_length = F.size("words")
    in_bounds = (window_start >= 0) & (window_start + window_length <= col("n_words"))

    def shingle_matches_at(position: Column) -> Column:
        doc_shingle = F.slice(
            "context", (window_start - col("first") + position).cast("int"), col("size")
        )
        return doc_shingle == F.slice("words", position, col("size"))

    meets_containment = F.size(
        F.filter(sequence(lit(1), "count"), shingle_matches_at)
    ) >= col("needed")
    matches = lookup_join(hits, prefixes, ["shingle"]).filter(
        when(in_bounds, meets_containment)
    )
    return matches.select(
        "row",
        "item",
        sequence(window_start, window_start + window_length - 1).alias("covered"),
    )
