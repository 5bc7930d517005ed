"""A linear-chain conditional random field over words, with hashed features (Lafferty et al., 2001)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import Self

import numpy as np

from tallyway.llm.words import (
    GOLDEN_GAMMA,
    Words,
    counts_to_offsets,
    positions_in_runs,
    splitmix64,
)
from tallyway.session import register_module_by_value

register_module_by_value(__name__)

FEATURE_BITS = 18


@dataclass(frozen=True)
class DesignMatrix:
    """Sparse feature matrix for a word sequence. Features are computed once per distinct word (``form``)."""

    form_of_word: np.ndarray
    forms: int
    rows: np.ndarray
    columns: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission scores (summed feature weights), with shape ``(n_words, n_labels)``."""
        form_scores = [
            np.bincount(self.rows, label_weights[self.columns], self.forms)
            for label_weights in weights
        ]
        return np.stack(form_scores, axis=1, dtype=float)[self.form_of_word]

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        form_errors = (
            np.bincount(self.form_of_word, label_errors, self.forms)
            for label_errors in errors.T
        )
        return np.stack(
            [
                np.bincount(self.columns, sums[self.rows], 2**FEATURE_BITS)
                for sums in form_errors
            ]
        )


@dataclass(frozen=True)
class WordFeatures:
    """Feature templates: bias, word identity, lexicon membership, and affixes and character n-grams of given lengths."""

    prefixes: Sequence[int] = ()
    suffixes: Sequence[int] = ()
    ngrams: Sequence[int] = ()
    lexicons: Sequence[np.ndarray] = ()

    def design(
        self, words: Words, order: np.ndarray | slice = slice(None)
    ) -> DesignMatrix:
        """Build the design matrix for ``words``, indexed by ``order``."""
        hashes, first_indices, form_of_word = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        lengths = words.lengths[first_indices]
        characters = words.characters[
            np.repeat(counts_to_offsets(words.lengths)[first_indices], lengths)
            + positions_in_runs(lengths)
        ]
        rows, values = zip(*self._templates(hashes, lengths, characters))
        salts = splitmix64(np.arange(len(values)))
        columns = [
            (value ^ salt) * GOLDEN_GAMMA >> np.uint64(64 - FEATURE_BITS)
            for value, salt in zip(values, salts)
        ]
        return DesignMatrix(
            form_of_word[order],
            len(hashes),
            np.concatenate(rows),
            np.concatenate(columns).view(np.int64),
        )

    def _templates(
        self, hashes: np.ndarray, lengths: np.ndarray, characters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching form indices and their hashed feature values for each feature template."""
        forms = np.arange(len(hashes))
        offsets = counts_to_offsets(lengths)
        yield forms, np.zeros_like(hashes)
        yield forms, hashes
        for lexicon in self.lexicons:
            lexicon_forms = forms[np.isin(hashes, lexicon)]
            yield lexicon_forms, np.zeros(len(lexicon_forms), np.uint64)

        form_of_char = np.repeat(forms, lengths)
        positions = positions_in_runs(lengths)
        ngram_hashes = np.zeros_like(characters)
        for size in range(
            1, max((*self.prefixes, *self.suffixes, *self.ngrams), default=0) + 1
        ):
            ngram_hashes = np.roll(ngram_hashes, 1) * GOLDEN_GAMMA + characters
            eligible_forms = forms[lengths >= size]
            if size in self.prefixes:
                yield eligible_forms, ngram_hashes[offsets[eligible_forms] + size - 1]
            if size in self.suffixes:
                yield eligible_forms, ngram_hashes[offsets[eligible_forms + 1] - 1]
            if size in self.ngrams:
                is_full_ngram = positions >= size - 1
                yield form_of_char[is_full_ngram], ngram_hashes[is_full_ngram]


@dataclass(frozen=True)
class Batch:
    """A batch of labelled word sequences. Sequence ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    design: DesignMatrix
    labels: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    features: WordFeatures
    weights: np.ndarray  # Indexed by [label, feature]
    transitions: np.ndarray  # Indexed by [label, next label]

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its full text."""
        return forward_backward(
            self.features.design(words).scores(self.weights),
            words.bounds,
            self.transitions,
        )[0]

    @classmethod
    def fit(
        cls,
        features: WordFeatures,
        batches: Sequence[Batch],
        n_labels: int,
        n_steps: int,
        rate: float,
        damping: float,
    ) -> Self:
        """Maximize the conditional likelihood with AdaGrad, using one batch per step.

        ``damping`` is the initial value of the squared-gradient accumulators. It slows updates to rare features, so
        that features shared by many words are learned before individual words are memorized.
        """
        weights = np.zeros((n_labels, 2**FEATURE_BITS), np.float32)
        transitions = np.zeros((n_labels, n_labels), np.float32)
        accumulators = [
            np.full_like(weights, damping),
            np.full_like(transitions, damping),
        ]
        for batch in islice(cycle(batches), n_steps):
            marginals, forward = forward_backward(
                batch.design.scores(weights), batch.bounds, transitions
            )
            one_hot = np.eye(n_labels)[batch.labels]
            next_idx = np.flatnonzero(positions_in_runs(np.diff(batch.bounds)))
            exp_transitions = np.exp(transitions.astype(float))
            prev_forward = forward[next_idx - 1]
            expected_counts = exp_transitions * (
                prev_forward.T
                @ (marginals[next_idx] / (prev_forward @ exp_transitions))
            )
            gradients = (
                batch.design.gradient(one_hot - marginals),
                one_hot[next_idx - 1].T @ one_hot[next_idx] - expected_counts,
            )
            for params, accumulator, gradient in zip(
                (weights, transitions), accumulators, gradients
            ):
                gradient = gradient.astype(np.float32)
                accumulator += gradient**2
                params += rate * gradient / np.sqrt(accumulator)
        return cls(features, weights, transitions)


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal (full-sequence) and forward (prefix-only) label probabilities.

    The computation is vectorized across sequences. Words are packed in time-major order, longest sequence first,
    so that the active sequences at each step are always a leading slice.
    """
    lengths = np.diff(bounds)
    steps = positions_in_runs(lengths)
    step_starts = counts_to_offsets(np.bincount(steps))
    packed_indices = step_starts[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    emissions = np.empty_like(scores)
    # Clip scores to keep every emission positive, so that a very long word cannot underflow a distribution to zero.
    emissions[packed_indices] = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -60)
    )
    exp_transitions = np.exp(transitions.astype(float))
    ones = np.ones((scores.shape[1], 1))
    offsets = step_starts.tolist()

    forward = emissions / (emissions @ ones)
    backward = np.ones_like(emissions)
    for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:]):
        current = forward[start:end]
        current *= forward[prev_start : prev_start + end - start].dot(exp_transitions)
        current /= current.dot(ones)
    for end, start, prev_start in zip(offsets[::-1], offsets[-2::-1], offsets[-3::-1]):
        next_probs = emissions[start:end] * backward[start:end]
        next_probs /= next_probs.dot(ones)
        next_probs.dot(
            exp_transitions.T, out=backward[prev_start : prev_start + end - start]
        )
    backward *= forward
    return (backward / (backward @ ones))[packed_indices], forward[packed_indices]
