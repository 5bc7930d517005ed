import random

import pytest

from tallyway.llm import queries, queries_sql
from tallyway.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import make_documents, numbered_words, write_tables
from tests.support import assert_same_table, sorted_rows, run_sql

ITEMS_SCHEMA = "item_id long, text string"


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        queries.benchmark_overlap(spark, medium_dir),
        run_sql(medium_dir, queries_sql.BENCHMARK_OVERLAP),
    )


def test_finds_ngram_overlap_including_short_items_and_edge_cases(spark):
    items = [
        (9, numbered_words(0, 14)),
        (10, numbered_words(4, 10)),
        (None, "Été, x"),
        (2, "?!"),
        (3, None),
    ]
    cases = [
        (1, numbered_words(0, 9), 9, 0, [], []),
        (
            2,
            "a " + numbered_words(0, 10).upper().replace(" ", "_\n"),
            11,
            10,
            ["9"],
            [(1, 11)],
        ),
        (
            3,
            f"{numbered_words(2, 12)} a {numbered_words(0, 10)}",
            23,
            22,
            ["10", "9"],
            [(0, 12), (13, 23)],
        ),
        (4, "Été x été x Été", 5, 2, [""], [(0, 2)]),
        (4, "x", 1, 0, [], []),
        (5, None, 0, 0, [], []),
        (6, "", 0, 0, [], []),
        (
            None,
            "a " * 400_000 + numbered_words(4, 10),
            400_010,
            10,
            ["10", "9"],
            [(400_000, 400_010)],
        ),
    ]
    docs_df = make_documents(spark, [case[:2] for case in cases])
    benchmark_df = make_documents(spark, items * 2, ITEMS_SCHEMA)
    results = find_contamination(docs_df, benchmark_df).collect()
    assert len(results) == len(cases) and all(
        (doc_id, *expected) in results for doc_id, _, *expected in cases
    )


def test_lower_containment_threshold_detects_passages_with_one_changed_word(spark):
    item = numbered_words(0, 10)
    texts = [
        item,
        *(item.replace(f"w{i}", "x") for i in range(10)),
        item.replace("w3", "x").replace("w7", "x"),
    ]
    docs_df = make_documents(spark, enumerate(texts))
    clean_df = drop_contaminated(
        docs_df, make_documents(spark, [(1, item)], ITEMS_SCHEMA), containment=0.6
    )
    assert clean_df.columns == docs_df.columns and sorted_rows(clean_df, "doc_id") == [
        (11,)
    ]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_keeps_clean_rows_sharing_an_id_with_a_contaminated_row(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("tallyway.llm.rows.MAX_BROADCAST_IDS", broadcast_ids)
    item = numbered_words(0, 10)
    clean_rows = [(None, None), (None, "fine"), (1, "fine"), (1, "fine")]
    docs_df = make_documents(spark, [*clean_rows, (None, item), (1, item)])
    assert (
        sorted_rows(
            drop_contaminated(
                docs_df, make_documents(spark, [(1, item)], ITEMS_SCHEMA)
            ),
            "doc_id",
            "text",
        )
        == clean_rows
    )
