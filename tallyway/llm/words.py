"""The words of many texts at once, as NumPy arrays, and the way such work is run on a column of texts."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyway.functions.columns import ColumnOrName
from tallyway.session import limit_arrow_batches, register_module_by_value

register_module_by_value(__name__)

# A task works on whole texts of about this many characters at a time, so only the longest text can raise its memory.
CHARS_PER_BATCH = 500_000

# What a character counts as inside a word, or "" if it separates words. A space must separate.
CharNormalizer = Callable[[str], str]

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def letters(character: str) -> str:
    """Words are runs of letters of any script with their accents, whatever their case."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else ""


def splitmix64(values: np.ndarray) -> np.ndarray:
    """SplitMix64: a one-to-one map of 64-bit values in which every bit affects all others."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several runs begins, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on, starting again with every run."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


@dataclass(frozen=True)
class Words:
    """The words of several texts in a row. Those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray  # in code points from the start of the word's own text
    lengths: np.ndarray
    hashes: np.ndarray
    characters: np.ndarray  # a hash of each character of each word, without gaps

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def ends(self) -> np.ndarray:
        return self.starts + self.lengths

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of one value per word."""
        return np.bincount(self.owners, values, len(self.bounds) - 1)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the ``size`` words from each word on, or of the rest of its text, and whether it had so many."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))
        combined = self.hashes.copy()
        for step, factor in enumerate(splitmix64(np.arange(1, size)) | np.uint64(1), 1):
            combined[:-step] += self.hashes[step:] * factor * (left[:-step] > step)
        return splitmix64(combined), left >= size

    def runs(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last word of every stretch of equal labels within a text."""
        firsts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(self.owners, prepend=-1)
        )
        return firsts, np.append(firsts, len(labels))[1:] - 1

    def spans(self, firsts: np.ndarray, lasts: np.ndarray) -> dict[str, np.ndarray]:
        """The ``start`` and ``end`` in code points of stretches of words."""
        return {
            "start": self.starts[firsts],
            "end": self.starts[lasts] + self.lengths[lasts],
        }

    def lists(self, chosen: np.ndarray, **fields) -> pa.Array:
        """For each text, a list of structs: one for each of its words in the ascending positions ``chosen``."""
        return pa.LargeListArray.from_arrays(
            np.searchsorted(chosen, self.bounds), to_struct_array(**fields)
        )


def split_words(texts: Sequence[str], fold: CharNormalizer) -> Words:
    points = np.frombuffer(
        f" {' '.join(texts)} ".encode("utf-32-le", "replace"), np.uint32
    ).astype(np.intp)
    present = np.flatnonzero(np.bincount(points))
    folded = np.array(
        [ord(kept) + 1 if (kept := fold(chr(point))) else 0 for point in present]
    )
    in_word = np.zeros(present[-1] + 1, bool)
    hash_of = np.zeros(present[-1] + 1, np.uint64)
    in_word[present], hash_of[present] = folded > 0, splitmix64(folded << 32)

    inside = in_word[points]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    characters = hash_of[points[inside]]
    factors = splitmix64(~np.arange(lengths.max(initial=0))) | np.uint64(1)
    hashes = splitmix64(
        np.add.reduceat(
            characters * factors[positions_in_runs(lengths)],
            counts_to_offsets(lengths)[:-1],
        )
    )

    text_starts = counts_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        bounds,
        starts - np.repeat(text_starts[:-1], np.diff(bounds)),
        lengths,
        hashes,
        characters,
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def decode_texts(column: pa.Array, order: Iterable[int] | None = None) -> Iterator[str]:
    """The texts of a column, one at a time. Null is the empty text, and bytes that are no UTF-8 become U+FFFD."""
    values = column.cast(pa.large_binary())
    for row in range(len(column)) if order is None else order:
        yield (values[row].as_py() or b"").decode(errors="replace")


def batch_texts(
    texts: Iterable[str], chars: int = CHARS_PER_BATCH
) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) + 1
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def map_texts(
    function: Callable[[list[str]], pa.Array | list],
    returns: str,
    text: ColumnOrName = "text",
) -> Column:
    """A column of type ``returns``, from a function that takes a list of texts and gives a value for each.

    Texts of similar length are handed over together, and a null text as an empty one. Unless the session limits
    the bytes of an Arrow batch itself, it is given ``BATCH_BYTES``.
    """
    limit_arrow_batches(SparkSession.active())
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(column: pa.Array) -> pa.Array:
        order = pc.sort_indices(pc.binary_length(column))
        parts = [
            pa.array(function(texts), arrow_kind)
            for texts in batch_texts(decode_texts(column, order.to_pylist()))
        ]
        return (
            pa.chunked_array(parts, arrow_kind)
            .combine_chunks()
            .take(pc.sort_indices(order))
        )

    # The function is deterministic. Saying otherwise keeps Catalyst from running it again for every filter.
    return arrow_udf(apply, kind).asNondeterministic()(text)
