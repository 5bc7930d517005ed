"""Licence detection by word-level patience alignment of documents against licence templates."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    lit,
    struct,
    transform,
)

from tallyway.llm.license_texts import CATEGORIES, TEMPLATES, Template
from tallyway.llm.words import map_texts, split_words
from tallyway.session import register_module_by_value
from tallyway.workspace import repartition_small_table

register_module_by_value(__name__)

Pair = tuple[int, int]

_MATCHES_SCHEMA = "array<struct<license: string, category: string, coverage: double, start: long, end: long>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``category``, ``coverage`` and all ``matches`` for each row of ``docs``.

    Words are case-insensitive runs of letters and digits. Alignment is triggered by a template's first required word
    or, if it has none, by any of its rare words, which outnumber the words a match may omit. The template is aligned
    with a surrounding window of about 1.5 times its length. It matches if all required words and at least the fraction
    ``min_coverage`` of its words are aligned. Overlapping matches are resolved by most aligned words, then highest
    coverage, then template order, then shortest span. ``matches`` are in text order, with zero-based code point
    offsets and an exclusive ``end``. The other columns describe the most restrictive match, the earliest on ties.

    Unmatched or null texts get a null licence and category and coverage 0. Rows are scanned independently. Other
    columns are ignored, and empty input returns an empty result.
    """
    scanned = repartition_small_table(docs.select("doc_id", "text")).select(
        "doc_id", _match_templates(templates, min_coverage).alias("matches")
    )

    def with_sort_key(match: Column) -> Column:
        # Unknown categories rank as the most restrictive.
        leniency = array_position(lit(list(reversed(CATEGORIES))), match["category"])
        return struct(
            leniency.alias("leniency"),
            match["start"].alias("start"),
            match.alias("match"),
        )

    strictest_match = array_min(transform("matches", with_sort_key))["match"]
    return scanned.select(
        "doc_id",
        strictest_match["license"].alias("license"),
        strictest_match["category"].alias("category"),
        coalesce(strictest_match["coverage"], lit(0.0)).alias("coverage"),
        "matches",
    )


def align(text: Sequence, template: Sequence) -> list[Pair]:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest order-preserving subsequence is kept.
    The gaps between anchors are aligned the same way, since more words are unique within a gap. A gap without anchors
    falls back to matching the common prefix and suffix.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, template_lo, template_hi = gaps.pop()
        if text_lo >= text_hi or template_lo >= template_hi:
            continue
        template_positions = _get_unique_word_positions(
            template, template_lo, template_hi
        )
        candidates = [
            (pos, template_positions[word])
            for word, pos in _get_unique_word_positions(text, text_lo, text_hi).items()
            if word in template_positions
        ]
        anchors = _longest_increasing_subsequence(
            candidates
        ) or _match_prefix_and_suffix(
            text, template, text_lo, text_hi, template_lo, template_hi
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_lo - 1, template_lo - 1),
                *anchors,
                (text_hi, template_hi),
            ]
            gaps += [
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def _get_unique_word_positions(words: Sequence, start: int, end: int) -> dict:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def _longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second positions, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [
            (pair, chains[pile - 1] if pile else None)
        ]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _match_prefix_and_suffix(
    text: Sequence,
    template: Sequence,
    text_lo: int,
    text_hi: int,
    template_lo: int,
    template_hi: int,
) -> list[Pair]:
    max_len = min(text_hi - text_lo, template_hi - template_lo)
    prefix_len = next(
        (i for i in range(max_len) if text[text_lo + i] != template[template_lo + i]),
        max_len,
    )
    max_len -= prefix_len
    suffix_len = next(
        (
            i
            for i in range(max_len)
            if text[text_hi - 1 - i] != template[template_hi - 1 - i]
        ),
        max_len,
    )
    return [
        *zip(range(text_lo, text_lo + prefix_len), count(template_lo)),
        *zip(range(text_hi - suffix_len, text_hi), count(template_hi - suffix_len)),
    ]


def _normalize_char(character: str) -> str:
    return character.lower()[0] if character.isalnum() else ""


def _hash_words(text: str) -> list[int]:
    return split_words([text], _normalize_char).hashes.tolist()


def _select_trigger_words(template: Template, min_coverage: float) -> set[int]:
    """Select enough rare template words that every match aligns at least one. Word length is a proxy for rarity."""
    if required := _hash_words(template.required):
        return {required[0]}
    words = split_words([template.text], _normalize_char)
    longest_first = [
        word
        for _, word in sorted(
            zip(words.lengths.tolist(), words.hashes.tolist()), reverse=True
        )
    ]
    return set(longest_first[: math.ceil((1 - min_coverage) * len(longest_first)) + 1])


def _match_templates(templates: Sequence[Template], min_coverage: float) -> Column:
    trigger_index = defaultdict(list)
    compiled_templates = []
    for template_idx, template in enumerate(templates):
        template_words, required = _hash_words(template.text), set(
            _hash_words(template.required)
        )
        if not template_words or not required <= set(template_words):
            raise ValueError(
                f"The text of {template.license} must have words, and the required ones among them."
            )
        compiled_templates.append(
            (
                template.license,
                template.category,
                template_words,
                Counter(template_words),
                required,
            )
        )
        trigger_words = _select_trigger_words(template, min_coverage)
        for offset, word in enumerate(template_words):
            if word in trigger_words:
                trigger_index[word].append((template_idx, offset))
    trigger_hashes = np.array(list(trigger_index), np.uint64)

    def scan_batch(texts: list[str]) -> list[list[tuple]]:
        words = split_words(texts, _normalize_char)
        matches_by_doc = [[] for _ in texts]
        exact_match_ends = {}
        positions = np.flatnonzero(_fast_isin(words.hashes, trigger_hashes))
        for pos, doc_idx in zip(
            positions.tolist(),
            (np.searchsorted(words.bounds, positions, "right") - 1).tolist(),
        ):
            for template_idx, offset in trigger_index[int(words.hashes[pos])]:
                # Skip the remaining triggers inside an exact match, since they cannot improve on it.
                if pos <= exact_match_ends.get(template_idx, -1):
                    continue
                name, category, template_words, word_counts, required = (
                    compiled_templates[template_idx]
                )
                window_start = max(pos - offset * 3 // 2 - 3, words.bounds[doc_idx])
                remaining = len(template_words) - offset
                window = words.hashes[
                    window_start : min(
                        pos + remaining * 3 // 2 + 3, words.bounds[doc_idx + 1]
                    )
                ].tolist()
                if not required.issubset(window):
                    continue
                max_coverage = (word_counts & Counter(window)).total() / len(
                    template_words
                )
                pairs = (
                    align(window, template_words)
                    if max_coverage >= min_coverage
                    else []
                )
                coverage = len(pairs) / len(template_words)
                if (
                    pairs
                    and coverage >= min_coverage
                    and required <= {template_words[i] for _, i in pairs}
                ):
                    first = window_start + pairs[0][0]
                    last = window_start + pairs[-1][0]
                    span = int(words.starts[first]), int(
                        words.starts[last] + words.lengths[last]
                    )
                    sort_key = -len(pairs), -coverage, template_idx, last - first
                    matches_by_doc[doc_idx].append(
                        (sort_key, (name, category, coverage, *span))
                    )
                    if len(pairs) == len(template_words) == last - first + 1:
                        exact_match_ends[template_idx] = last
        return [
            _remove_overlaps([match for _, match in sorted(doc_matches)])
            for doc_matches in matches_by_doc
        ]

    return map_texts(scan_batch, _MATCHES_SCHEMA)


def _fast_isin(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute ``np.isin`` for a small ``targets`` array, prefiltering with a lookup table on the low 16 bits."""
    lookup = np.zeros(2**16, bool)
    lookup[targets.astype(np.uint16)] = True
    mask = lookup[hashes.astype(np.uint16)]
    mask[mask] = np.isin(hashes[mask], targets)
    return mask


def _remove_overlaps(ranked_matches: list[tuple]) -> list[tuple]:
    selected = []
    for match in ranked_matches:
        *_, start, end = match
        insert_idx = bisect_left(selected, end, key=lambda other: other[-2])
        if insert_idx == 0 or selected[insert_idx - 1][-1] <= start:
            selected.insert(insert_idx, match)
    return selected
