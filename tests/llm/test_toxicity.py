"""Tests for toxicity tagging. The insults in the test data are made-up words."""

import zlib

import pytest

from tallyway.llm import queries
from tallyway.llm.toxicity import ToxicityTagger, sample_annotated_examples, label_spans
from tests.llm.corpora import (
    INSULTS,
    make_documents,
    make_toxic_text,
    make_text,
    write_tables,
)
from tests.support import sorted_rows

LABELLED_DOCS = [
    (make_toxic_text(doc_id, 80), 1) if doc_id % 5 == 0 else (make_text(doc_id, 80), 0)
    for doc_id in range(200)
]


@pytest.fixture(scope="module")
def examples(spark):
    boilerplate_docs = [
        (f"{'harmless banner line ' * 9}{make_toxic_text(-doc_id, 80)}", 1)
        for doc_id in (1, 2)
    ]
    rows = [
        *LABELLED_DOCS,
        *boilerplate_docs * 20,
        (None, 1),
        ("", 0),
        ("zorgak", None),
    ]
    return label_spans(make_documents(spark, rows, "text string, toxic int"))


@pytest.fixture(scope="module")
def tagger(examples):
    return ToxicityTagger.fit(examples)


def test_classifies_held_out_sample_documents(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).collect()
    labels = dict(
        sorted_rows(queries.read_table(spark, medium_dir, "labels"), "doc_id", "toxic")
    )
    assert len(scores) == 1000 and all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in scores
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    outcomes = [
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    ]
    assert outcomes.count((1, 1)) >= 4 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )


def test_label_spans_marks_insults_and_ignores_boilerplate(examples):
    assert {
        text[start:end] for text, _, spans in examples for start, end in spans
    } == set(INSULTS)


def test_annotated_spans_are_preserved(spark):
    rows = [("ka zorgak", [(3, 9)]), ("ta", []), ("mo", None), (None, [])]
    actual = sample_annotated_examples(
        spark.createDataFrame(
            rows, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    assert sorted(actual) == [("ka zorgak", True, [(3, 9)]), ("ta", False, [])]


def test_spans_cover_toxic_words_including_unseen_variants(spark, tagger):
    text = f"😀 {make_text(900, 30)}, ZORGAK bluxel! {make_text(901, 30)} zorgestan {make_text(902, 9)}"
    [result] = tagger.score(make_documents(spark, [(1, text)])).collect()
    assert [text[span.start : span.end] for span in result.spans] == [
        "ZORGAK bluxel",
        "zorgestan",
    ] and result.score > 0.7


def test_drop_toxic_keeps_edge_case_rows_and_scans_to_end_of_long_text(spark, tagger):
    long_text = make_text(903, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, long_text),
        (5, f"{long_text} {make_toxic_text(904, 400)}"),
        *[(None, "ka")] * 2,
    ]
    docs = make_documents(spark, rows)
    clean_df = tagger.drop_toxic(docs)
    assert clean_df.columns == docs.columns and sorted_rows(clean_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        (doc_id, toxic)
        for doc_id, (_, toxic) in enumerate(LABELLED_DOCS)
        if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(LABELLED_DOCS)]
    scores_df = queries.toxicity_scores(
        spark, write_tables(tmp_path, documents=docs, labels=labels)
    )
    assert sorted_rows(scores_df.groupBy("predicted").count()) == [
        (0, len(LABELLED_DOCS))
    ]
