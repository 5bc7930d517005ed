"""Word-level language identification that supports code-switching anywhere in a text."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyway.functions.columns import ColumnOrName
from tallyway.llm.crf import Batch, LinearChainCRF, WordFeatures
from tallyway.llm.rows import bounded_sample
from tallyway.llm.words import letters, map_texts, split_words, to_struct_array
from tallyway.session import register_module_by_value
from tallyway.workspace import repartition_small_table

register_module_by_value(__name__)

UNDETERMINED = "und"

LEXICON_WORDS = 200
WORDS_PER_SWITCH = 24
WORDS_PER_SEQUENCE = 96
CHARS_PER_BATCH = 60_000

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageTagger:
    languages: Sequence[str]
    chain: LinearChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_docs: int = 400,
        max_chars: int = 400_000,
        steps: int = 80,
    ) -> Self:
        """Train on sampled (``text``, ``lang``) rows, capped at ``max_docs`` and roughly ``max_chars`` per language.

        Labels are document-level, so transitions are learned from synthetic code-switched examples built by splicing
        runs of words. Rows with a null in either column are ignored; if no rows remain, the model tags every text
        as undetermined.
        """
        sample = bounded_sample(
            docs.select("text", col("lang").cast("string").alias("label")),
            max_docs,
            max_chars,
        )
        sample = sorted(sample.collect())
        languages = sorted({row.label for row in sample})
        lines_by_lang = [
            [
                line
                for row in sample
                if row.label == lang
                for line in row.text.split("\n")
            ]
            for lang in languages
        ]
        # Deduplicate lines: one repeated across many documents is weak evidence of their language.
        lines_by_lang = [
            random.Random(0).sample(
                unique_lines := sorted(set(lines)), len(unique_lines)
            )
            for lines in lines_by_lang
        ]
        features = WordFeatures(
            (1, 2, 3, 4),
            (1, 2, 3, 4),
            (1, 2, 3),
            [_get_top_word_hashes(lines) for lines in lines_by_lang],
        )
        num_batches = (
            sum(len(line) for lines in lines_by_lang for line in lines)
            // CHARS_PER_BATCH
            + 1
        )
        batches = [
            _build_mixed_language_batch(
                [" ".join(lines[i::num_batches]) for lines in lines_by_lang],
                features,
                i,
            )
            for i in range(num_batches)
        ]
        return cls(
            languages,
            LinearChainCRF.fit(
                features, batches, max(len(languages), 1), steps, rate=0.3, damping=10.0
            ),
        )

    def tag(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``spans`` for the whole text.

        ``lang_pred`` is the language with the highest expected fraction of words, and ``score`` is that fraction.
        ``spans`` are runs of words with the same most likely language, as 0-based code point offsets with exclusive
        ``end``. Text that is null or has no letters is undetermined, with score 0. Ties go to the first language by name.
        """
        return map_texts(self._tag, _RESULT_SCHEMA, text)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``tag`` fields for each row, including duplicates. Other columns are ignored."""
        return (
            repartition_small_table(docs.select("doc_id", "text"))
            .select("doc_id", self.tag().alias("tag"))
            .select("doc_id", "tag.*")
        )

    def _tag(self, texts: list[str]) -> pa.Array:
        words = split_words(texts, letters)
        marginals = self.chain.marginals(words)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        is_identifiable = np.array(
            [bool(self.languages) and any(map(str.isalpha, text)) for text in texts]
        )
        lang_fractions = np.stack(
            [words.totals(lang_probs) for lang_probs in marginals.T]
        ) / np.maximum(words.counts, 1)
        labels = marginals.argmax(axis=1)
        first_words, last_words = words.runs(labels)
        return to_struct_array(
            lang_pred=lang_names.take(
                np.where(
                    is_identifiable, lang_fractions.argmax(axis=0), len(self.languages)
                )
            ),
            score=np.where(is_identifiable, lang_fractions.max(axis=0).clip(0, 1), 0.0),
            spans=words.lists(
                first_words,
                lang=lang_names.take(labels[first_words]),
                **words.spans(first_words, last_words),
            ),
        )


def _get_top_word_hashes(texts: list[str]) -> np.ndarray:
    hashes, counts = np.unique(split_words(texts, letters).hashes, return_counts=True)
    return hashes[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]]


def _build_mixed_language_batch(
    texts_by_lang: list[str], features: WordFeatures, seed: int
) -> Batch:
    """Split the texts into random-length runs of words, shuffle the runs, and chunk the result into sequences."""
    words = split_words(texts_by_lang, letters)
    rng = np.random.default_rng(seed)
    labels = words.owners
    run_ids = np.cumsum(rng.random(len(labels)) < 1 / WORDS_PER_SWITCH) + labels
    order = np.argsort(
        rng.permutation(run_ids.max(initial=0) + 1)[run_ids], kind="stable"
    )
    sequence_offsets = np.append(
        np.arange(0, len(order), WORDS_PER_SEQUENCE), len(order)
    )
    return Batch(features.design(words, order), labels[order], sequence_offsets)
