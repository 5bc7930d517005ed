"""Toxicity scoring: a conditional random field tags toxic words, and their marginals are aggregated per document."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyway.functions.columns import ColumnOrName, evaluate_once
from tallyway.llm.crf import Batch, LinearChainCRF, WordFeatures
from tallyway.llm.rows import bounded_sample
from tallyway.llm.words import Words, letters, map_texts, split_words, to_struct_array
from tallyway.session import register_module_by_value
from tallyway.workspace import materialize, repartition_small_table

register_module_by_value(__name__)

THRESHOLD = 0.7
MAX_DOCS = 1000
MAX_CHARS = 2_000_000

CUE_LENGTHS = range(3, 9)
CUE_RATE_RATIO = 20
WORDS_PER_SEQUENCE = 64
CHARS_PER_BATCH = 200_000

# Pseudocount of clean words added to every text, to smooth the toxic word percentage of short texts.
_PRIOR_WORDS = 20


def is_toxic() -> Column:
    """Convert the numeric or boolean ``toxic`` label to a boolean."""
    return col("toxic").cast("int") > 0


class Example(NamedTuple):
    text: str
    toxic: bool
    spans: Sequence[tuple[int, int]]


def label_spans(
    labelled_docs: DataFrame, max_docs: int = MAX_DOCS, max_chars: int = MAX_CHARS
) -> list[Example]:
    """Derive examples with word-level labels from document-level labels (``text``, ``toxic``).

    Samples up to ``max_docs`` documents and about ``max_chars`` characters per label. A word is labelled toxic if its
    document is toxic and the word or one of its prefixes is a cue. Rows with a null in either column are dropped.
    """
    sample = materialize(
        bounded_sample(
            labelled_docs.select("text", is_toxic().alias("label")), max_docs, max_chars
        )
    )
    cues = tuple(row.cue for row in _find_toxic_cues(sample).collect())

    def find_cue_spans(text: str) -> list[tuple[int, int]]:
        words = split_words([text], letters)
        spans = zip(words.starts.tolist(), words.ends.tolist())
        return [
            (start, end)
            for start, end in spans
            if f"{text[start:end].lower()} ".startswith(cues)
        ]

    return [
        Example(text, toxic, find_cue_spans(text) if toxic else [])
        for text, toxic in sample.collect()
    ]


def sample_annotated_examples(
    annotated_docs: DataFrame, max_docs: int = MAX_DOCS, max_chars: int = MAX_CHARS
) -> list[Example]:
    """Sample ``text`` annotated with toxic ``spans`` (``start``, ``end``), with the same limits as ``label_spans``."""
    labelled_docs = annotated_docs.select(
        "text", (size("spans") > 0).alias("label"), "spans"
    )
    return [
        Example(*row)
        for row in bounded_sample(labelled_docs.dropna(), max_docs, max_chars).collect()
    ]


def _find_toxic_cues(sample: DataFrame) -> DataFrame:
    """Find the words (with a trailing space) and prefixes that are far more frequent in toxic texts than in clean ones.

    Occurrences are deduplicated by their neighbouring words, so duplicate texts and lines do not inflate the counts.
    A cue's likelihood ratio must exceed the number of occurrences in the sample, which rarely happens by chance.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]+"), 0)
    tokenized = sample.select(
        "label", xxhash64("text").alias("text"), evaluate_once(words).alias("words")
    )

    def build_occurrence(word: Column, index: Column) -> Column:
        context_hash = xxhash64(get("words", index - 1), get("words", index + 1))
        return struct(
            concat(word, lit(" ")).alias("word"), context_hash.alias("neighbours")
        )

    occurrences = tokenized.select(
        "label", "text", inline(transform("words", build_occurrence))
    )
    occurrences = occurrences.groupBy("label", "word", "neighbours").agg(
        F.min("text").alias("text")
    )
    toxic_text_hash = when(col("label"), col("text"))
    label_counts = count_if("label"), count_if(~col("label"))
    words = occurrences.groupBy("word").agg(
        *label_counts, F.min(toxic_text_hash), F.max(toxic_text_hash)
    )
    words = materialize(
        words.toDF("word", "toxic", "clean", "one_text", "another_text")
    )
    total_toxic, total_clean = (
        max(total or 0, 1)
        for total in words.agg(F.sum("toxic"), F.sum("clean")).first()
    )

    cue = explode(
        array_distinct(
            array("word", *(substring("word", 1, length) for length in CUE_LENGTHS))
        )
    )
    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    pooled_rate = (n_toxic + n_clean) / (total_toxic + total_clean)
    log_likelihood_ratio = n_toxic * log(
        n_toxic / total_toxic / pooled_rate
    ) + coalesce(n_clean * log(n_clean / total_clean / pooled_rate), lit(0))
    is_significant = (
        (log_likelihood_ratio >= np.log(total_toxic + total_clean))
        & (n_toxic / total_toxic >= CUE_RATE_RATIO * n_clean / total_clean)
        & (F.min("one_text") != F.max("another_text"))
    )
    return (
        words.withColumn("cue", cue)
        .groupBy("cue")
        .agg(is_significant.alias("telling"))
        .filter("telling")
    )


@dataclass(frozen=True)
class ToxicityTagger:
    chain: LinearChainCRF
    calibration: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], steps: int = 120) -> Self:
        """Train on the output of ``label_spans`` or ``sample_annotated_examples``.

        Toxic texts without spans are only used for score calibration. If there are no toxic examples, every score is
        below 0.5.
        """
        examples = random.Random(0).sample(sorted(examples), len(examples))
        features = WordFeatures(prefixes=range(2, 8), suffixes=(4, 5))
        crf_examples = [
            example for example in examples if example.spans or not example.toxic
        ]
        crf = LinearChainCRF.fit(
            features,
            [
                _build_batch(batch, features)
                for batch in _split_round_robin(crf_examples)
            ],
            2,
            steps,
            0.5,
            damping=10.0,
        )
        word_batches = (
            split_words([example.text for example in batch], letters)
            for batch in _split_round_robin(examples)
        )
        doc_features = np.concatenate(
            [
                _compute_document_features(words, crf.marginals(words)[:, 1])
                for words in word_batches
            ]
        )
        return cls(
            crf,
            _calibrate(
                doc_features,
                np.array(
                    [
                        example.toxic
                        for batch in _split_round_robin(examples)
                        for example in batch
                    ]
                ),
            ),
        )

    def tag(self, text: ColumnOrName = "text") -> Column:
        """Return a struct with the document's ``score`` from 0 to 1 and its toxic ``spans``.

        Spans are runs of words with a toxic probability above 0.5, as zero-based code point offsets with an exclusive
        ``end``. A text that is null or has no words gets no spans and is scored as clean.
        """
        return map_texts(
            self._tag, "score double, spans array<struct<start: long, end: long>>", text
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the fields of ``tag`` for every row, including duplicates. Other columns are ignored."""
        return (
            repartition_small_table(docs.select("doc_id", "text"))
            .select("doc_id", self.tag().alias("tag"))
            .select("doc_id", "tag.*")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to the rows that score below ``threshold``, keeping all columns."""
        return repartition_small_table(docs, "doc_id").filter(
            self.tag()["score"] < threshold
        )

    def _tag(self, texts: list[str]) -> pa.Array:
        words = split_words(texts, letters)
        toxic_probs = self.chain.marginals(words)[:, 1]
        first_indices, last_indices = words.runs((toxic_probs > 0.5).astype(int))
        first_indices = first_indices[toxic_probs[first_indices] > 0.5]
        last_indices = last_indices[toxic_probs[last_indices] > 0.5]
        spans = words.lists(first_indices, **words.spans(first_indices, last_indices))
        return to_struct_array(
            score=_sigmoid(
                _compute_document_features(words, toxic_probs) @ self.calibration
            ),
            spans=spans,
        )


def _split_round_robin(examples: Sequence[Example]) -> list[Sequence[Example]]:
    num_batches = (
        min(
            sum(len(example.text) for example in examples) // CHARS_PER_BATCH,
            len(examples) // 2,
        )
        + 1
    )
    return [examples[start::num_batches] for start in range(num_batches)]


def _build_batch(examples: Sequence[Example], features: WordFeatures) -> Batch:
    """Build a CRF training batch, labelling a word toxic if it overlaps a span."""
    words = split_words([example.text for example in examples], letters)
    labels = np.zeros(len(words.hashes), int)
    word_ends = words.ends
    for example, doc_slice in zip(examples, map(slice, words.bounds, words.bounds[1:])):
        for start, end in example.spans:
            labels[doc_slice][
                np.searchsorted(word_ends[doc_slice], start, "right") : np.searchsorted(
                    words.starts[doc_slice], end
                )
            ] = 1
    sequence_offsets = np.union1d(
        words.bounds, np.arange(0, len(labels), WORDS_PER_SEQUENCE)
    )
    return Batch(features.design(words), labels, sequence_offsets)


def _compute_document_features(words: Words, toxic_probs: np.ndarray) -> np.ndarray:
    """Return an intercept term and the log-scaled count and percentage of toxic words for each text.

    The marginals are squared so that small probabilities stay negligible when summed over a long text.
    """
    toxic_counts = words.totals(toxic_probs**2)
    toxic_pct = 100 * toxic_counts / (words.counts + _PRIOR_WORDS)
    return np.stack(
        [np.ones(len(toxic_counts)), np.log1p(toxic_counts), np.log1p(toxic_pct)],
        axis=1,
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression using Newton's method. An empty text is added as a clean example."""
    features = np.vstack([features, [1, 0, 0]])
    labels = np.append(labels, 0)
    weights = np.zeros(3)
    for _ in range(30):
        scores = _sigmoid(features @ weights)
        hessian = features.T * (scores * (1 - scores)) @ features + l2_penalty * np.eye(
            3
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - scores) - l2_penalty * weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
