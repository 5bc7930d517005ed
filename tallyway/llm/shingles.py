"""Word shingle sets, MinHash signatures, and exact Jaccard similarity verification."""

import json
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallyway.llm.rows import find_hot_keys
from tallyway.llm.words import (
    counts_to_offsets,
    map_texts,
    splitmix64,
    split_words,
    to_struct_array,
)
from tallyway.session import register_module_by_value
from tallyway.workspace import materialize

register_module_by_value(__name__)

PARITY_WORDS = 8


@dataclass(frozen=True)
class JaccardThreshold:
    """An inclusive minimum Jaccard similarity, compared with integer arithmetic to avoid rounding errors."""

    least: Fraction

    def reached(self, intersection_size: Column, union_size: Column) -> Column:
        return (
            intersection_size * self.least.denominator
            >= union_size * self.least.numerator
        )

    def confirm(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Materialize the (``doc_id``, ``partner``) pairs, flagged ``linked`` if their full sets meet the threshold."""
        hot_keys = from_json(
            lit(json.dumps(find_hot_keys(pairs, "partner"))), "map<string, int>"
        )
        num_salts = coalesce(hot_keys[xxhash64("partner").cast("string")], lit(1))
        partner_sets = shingle_sets.select(
            col("doc_id").alias("partner"), col("shingles").alias("theirs")
        )
        partner_sets = partner_sets.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        # Force sort-merge joins: near-duplicate sets compress so well that file size understates the broadcast cost.
        joined = pairs.withColumn("salt", pmod(F.hash("doc_id"), num_salts)).join(
            partner_sets.hint("merge"), ["partner", "salt"]
        )
        joined = joined.join(
            shingle_sets.select("doc_id", "shingles").hint("merge"), "doc_id"
        )
        intersection_size = size(array_intersect("shingles", "theirs")).cast("long")
        is_similar = self.reached(
            intersection_size, size("shingles") + size("theirs") - intersection_size
        )
        return materialize(joined.select(*pairs.columns, is_similar.alias("linked")))


def minhash_signature(
    shingle_size: int, num_half_keys: int, hashes_per_half: int
) -> Column:
    """Compute the MinHash signature of the ``text`` column.

    The struct holds ``n_shingles``, a 128-bit ``digest`` of the shingle set, and the half keys ``halves``, each a hash
    of several MinHash values.
    """
    multipliers = (
        splitmix64(np.arange(num_half_keys * hashes_per_half)).astype(np.uint32) | 1
    ).reshape(num_half_keys, -1)

    def compute_signatures(texts: list[str]) -> pa.Array:
        offsets, shingles = _compute_shingle_sets(texts, shingle_size)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        shingles32 = shingles.astype(np.uint32)
        half_keys = np.tile(splitmix64(np.arange(num_half_keys)), (len(texts), 1))
        for key_idx, key_multipliers in enumerate(multipliers):
            for multiplier in key_multipliers:
                half_keys[non_empty, key_idx] = splitmix64(
                    half_keys[non_empty, key_idx]
                    ^ np.minimum.reduceat(shingles32 * multiplier, starts)
                )
        digests = np.zeros((len(texts), 2), np.uint64)
        digests[non_empty] = np.stack(
            [
                np.add.reduceat(values, starts)
                for values in (shingles, splitmix64(shingles))
            ],
            1,
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=[row.tobytes() for row in digests],
            halves=_matrix_to_list_array(half_keys),
        )

    return map_texts(
        compute_signatures, "n_shingles long, digest binary, halves array<long>"
    )


def shingle_set(shingle_size: int) -> Column:
    """Compute the distinct ``shingles`` of the ``text`` column as 64-bit hashes, and their ``parity`` bitmap.

    Each shingle flips one parity bit, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference.
    """

    def compute_shingles_and_parity(texts: list[str]) -> pa.Array:
        offsets, shingles = _compute_shingle_sets(texts, shingle_size)
        parity = np.zeros((len(texts), PARITY_WORDS), np.uint64)
        word_idx, bit_idx = np.divmod(
            shingles % np.uint64(64 * PARITY_WORDS), np.uint64(64)
        )
        np.bitwise_xor.at(
            parity,
            (np.repeat(np.arange(len(texts)), np.diff(offsets)), word_idx),
            np.uint64(1) << bit_idx,
        )
        return to_struct_array(
            shingles=pa.LargeListArray.from_arrays(offsets, shingles.view(np.int64)),
            parity=_matrix_to_list_array(parity),
        )

    return map_texts(
        compute_shingles_and_parity, "shingles array<long>, parity array<long>"
    )


def _normalize_char(character: str) -> str:
    return (
        ""
        if character in " \t\n\v\f\r"
        else character.lower() if character.isascii() else character
    )


def _compute_shingle_sets(
    texts: list[str], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a flat array of each text's distinct shingle hashes."""
    words = split_words(texts, _normalize_char)
    shingles, is_valid = words.shingles(shingle_size)
    is_valid[words.bounds[:-1][words.counts > 0]] = True
    shingles = shingles[is_valid]
    text_indices = words.owners[is_valid]
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1))
    ):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        counts_to_offsets(np.bincount(text_indices[is_first], minlength=len(texts))),
        shingles[is_first],
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.view(np.int64).ravel()
    )
