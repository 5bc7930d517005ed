import hashlib

from pyspark.sql.functions import length

from tallyway.llm import queries, queries_sql
from tallyway.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    without_blanks,
)
from tests.llm.corpora import make_documents
from tests.support import assert_same_table, sorted_rows, run_sql


def test_exact_duplicates_match_reference_sql(spark, medium_dir):
    assert_same_table(
        queries.exact_copies(spark, medium_dir),
        run_sql(medium_dir, queries_sql.EXACT_COPIES),
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    long_text = "x" * 2_000_000
    texts = {
        1: "ab",
        2: "a b",
        3: "a\vb",
        4: "a b",
        5: "AB",
        6: None,
        7: "",
        8: " \r\n",
        9: long_text,
        -9: long_text,
    }
    result_df = find_exact_duplicates(
        make_documents(spark, texts.items()), without_blanks, length
    )
    group_by_doc = {
        1: (2, 3),
        2: (2, 3),
        3: (2, 3),
        4: (4, 1),
        5: (5, 1),
        6: (8, 3),
        7: (8, 3),
        8: (8, 3),
        9: (-9, 2),
    }
    expected = [
        (-9, -9, 2, True),
        *(
            (doc_id, keep_id, size, doc_id == keep_id)
            for doc_id, (keep_id, size) in group_by_doc.items()
        ),
    ]
    assert sorted_rows(result_df.drop("text_sha256")) == expected
    assert (
        result_df.filter("doc_id = 3").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c")]
    expected = [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 1, True),
        (1, 1, 3, True),
        (1, 1, 3, True),
    ]
    assert (
        sorted_rows(
            find_exact_duplicates(make_documents(spark, rows)).drop("text_sha256")
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_text_with_all_columns(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b "),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df, without_blanks, length)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (2, "b "),
        (3, None),
    ]
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
