import random
from collections import Counter

import pytest

from tallyway.llm import queries
from tallyway.llm.mixing import SourceMix, named_weights
from tests.llm.corpora import make_documents
from tests.support import sorted_rows

SCHEMA = "doc_id long, source string, text string"


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, cap each source at ``max_repeats`` times its size, and redistribute the excess."""
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    sources = rng.choices(["Z", "a", "b", "é", "", None], [1, 20, 6, 9, 3, 4], k=3000)
    return [
        (doc_id, source, "word\t" * rng.randrange(60) or None)
        for doc_id, source in enumerate(sources)
    ]


def test_targets_are_redistributed_and_met_within_half_a_document(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr("tallyway.llm.mixing.BUCKET_BITS", 5)
    decisions = (
        queries.build_corpus_mix(make_documents(spark, corpus, SCHEMA))
        .decisions(1.5)
        .collect()
    )
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in corpus:
        sizes[source] += len((text or "").split())
    targets = reference_allocation(
        sizes,
        dict(zip(["", "Z", "a", "b", "é", None], [5, 2, 1] * 2)),
        1.5 * sizes.total(),
        2,
    )
    assert sorted(row.doc_id for row in decisions) == list(range(3000))
    for row in decisions:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=30)


def test_smaller_mix_is_subset_of_larger_mix_and_rows_match_decisions(spark, corpus):
    docs_df = make_documents(spark, corpus, SCHEMA)
    mix = SourceMix(
        docs_df, named_weights({"a": 3, None: 1, "b": 0}, others=0.5), max_repeats=3
    )
    small_counts, large_counts = (
        Counter(dict(sorted_rows(mix.decisions(ratio), "doc_id", "copies")))
        for ratio in (0.3, 1.2)
    )
    assert small_counts < large_counts and not any(
        large_counts[doc_id] for doc_id, source, _ in corpus if source == "b"
    )
    mixed_df = mix.rows(1.2)
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == large_counts
    )


def test_handles_empty_sources_large_texts_and_duplicate_rows(spark):
    rows = [
        (1, "empty", None),
        (2, "empty", " "),
        (3, "huge", "a " * 500_000),
        *[(None, "same", "a b")] * 3,
    ]
    mix = SourceMix(
        make_documents(spark, rows, SCHEMA), named_weights({}, others=1), max_repeats=2
    )
    expected = [
        *[(None, 2, 12.0, 4)] * 3,
        (1, 0, 0.0, 0),
        (2, 0, 0.0, 0),
        (3, 500_000, 499_994.0, 500_000),
    ]
    assert (
        sorted_rows(mix.decisions(1), "doc_id", "size", "target", "taken") == expected
    )


def test_source_with_null_ids_reaches_target(spark):
    rows = [(None, "web", f"text {i}") for i in range(400)]
    mix = SourceMix(make_documents(spark, rows, SCHEMA), named_weights({"web": 1}))
    assert mix.rows(0.25).count() == 100
