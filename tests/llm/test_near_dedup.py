import random
from itertools import combinations

import pytest

from tallyway.llm import queries, queries_sql
from tallyway.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyway.llm.shingles import JaccardThreshold
from tests.llm.corpora import make_documents, numbered_words, make_text
from tests.support import assert_same_table, sorted_rows, run_sql


def brute_force_near_duplicates(texts: list[str], shingle_size: int) -> list[tuple]:
    shingle_sets = [
        set(zip(*(text.split()[start:] for start in range(shingle_size))))
        for text in texts
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["the", "of", f"new{rng.random()}"]
        )
    return " ".join(words)


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each exact comparison of full shingle sets."""
    pair_counts = []
    original_confirm = JaccardThreshold.confirm

    def confirm_spy(self, pairs, sets):
        pair_counts.append(pairs.count())
        return original_confirm(self, pairs, sets)

    monkeypatch.setattr(JaccardThreshold, "confirm", confirm_spy)
    return pair_counts


def test_near_duplicates_match_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_table(queries.near_duplicates(spark, medium_dir), expected)


def test_handles_threshold_boundary_short_texts_and_edge_cases(spark):
    long_text = numbered_words(1000, 200_000)
    cases = [
        (1, numbered_words(0, 13), 10, 1),
        (2, numbered_words(0, 11), 8, 1),
        (3, numbered_words(100, 103), 100, 3),
        (4, numbered_words(100, 82), 79, 4),
        (5, "One\ttwo ", 1, 5),
        (6, "oNE two", 1, 5),
        (6, "oNE two", 1, 5),
        (7, "two one", 1, 7),
        (8, "É", 1, 8),
        (9, "é", 1, 9),
        (10, None, 0, 10),
        (11, "", 0, 11),
        (12, " \n", 0, 12),
        (13, "a " * 50, 1, 13),
        (14, "a a a a", 1, 13),
        (15, "a a a", 1, 15),
        (2**63 - 1, long_text, 199_997, -(2**63)),
        (-(2**63), long_text + " more", 199_998, -(2**63)),
        (None, "one two", 1, None),
    ]
    result_df = find_near_duplicates(
        make_documents(spark, [case[:2] for case in cases]), shingle_size=4
    )
    expected = [
        (doc_id, num_shingles, component, doc_id == component)
        for doc_id, _, num_shingles, component in cases
    ]
    assert sorted(sorted_rows(result_df), key=str) == sorted(expected, key=str)


def test_large_duplicate_cluster_needs_few_comparisons_per_document(spark, comparisons):
    rng = random.Random(6)
    original = make_text(0, 150)
    edit_counts = [rng.choice([1, 1, 2, 12]) for _ in range(3000)]
    result_df = find_near_duplicates(
        make_documents(
            spark,
            enumerate(
                apply_random_edits(rng, original, count) for count in edit_counts
            ),
        )
    )
    similar_ids = [doc_id for doc_id, count in enumerate(edit_counts) if count < 12]
    assert sorted_rows(result_df.filter("NOT kept"), "doc_id", "component_id") == [
        (doc_id, similar_ids[0]) for doc_id in similar_ids[1:]
    ]
    assert sum(comparisons) < 30 * len(edit_counts)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    docs_df = make_documents(
        spark,
        [
            (1, make_text(1, 99)),
            (1, make_text(1, 99)),
            (2, make_text(1, 100)),
            (3, None),
            (4, ""),
            (5, "x"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted_rows(
        deduped_df, "doc_id", "row"
    ) == [(doc_id, "mine") for doc_id in (1, 3, 4, 5)]
