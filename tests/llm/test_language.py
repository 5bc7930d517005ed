import zlib

import pytest
from pyspark.sql.functions import col

from tallyway.llm import queries
from tallyway.llm.language import LanguageTagger
from tests.llm.corpora import SYLLABLES, make_documents, make_text, write_tables
from tests.support import sorted_rows

LABELLED_DOCS = [
    (3 * seed + i, make_text(seed, 80, lang), lang)
    for seed in range(20)
    for i, lang in enumerate(SYLLABLES)
]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        *LABELLED_DOCS,
        (None, None, "aa"),
        (1, "ka ta", None),
        (2, "123", "bb"),
        LABELLED_DOCS[0],
    ]
    return LanguageTagger.fit(
        make_documents(spark, rows, "doc_id long, text string, lang string")
    )


def test_identifies_language_of_held_out_sample_documents(spark, medium_dir):
    result_df = queries.languages(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = result_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == 1000 and sum(is_correct) >= 0.98 * len(is_correct)


def test_detects_language_switches_and_resolves_ambiguous_word_from_context(
    spark, tagger
):
    segments = [
        f"{make_text(100, 10, 'bb')} q {make_text(101, 9, 'bb')}",
        make_text(102, 50, "cc"),
        make_text(103, 30, "aa"),
    ]
    text = "😀 " + ". ".join(segments)
    [result] = tagger.identify(make_documents(spark, [(1, text)])).collect()
    assert [(span.lang, text[span.start : span.end]) for span in result.spans] == list(
        zip(["bb", "cc", "aa"], segments)
    )
    assert (result.lang_pred, result.score) == ("cc", pytest.approx(0.5, abs=0.03))


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, tagger):
    long_text = f"{make_text(1, 30_000, 'aa')} {make_text(1, 40_000, 'bb')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, long_text),
        (5, "ka" * 50_000),
        (None, "приово"),
        (None, "приово"),
    ]
    result_df = tagger.identify(make_documents(spark, rows)).withColumn(
        "sure", col("score") > 0.5
    )
    expected = [
        *[(None, "cc", True)] * 2,
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
    ]
    expected += [(4, "bb", True), (5, "aa", True)]
    assert sorted_rows(result_df, "doc_id", "lang_pred", "sure") == expected


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, lang if zlib.crc32(b"%d" % doc_id) % 4 == 2 else None)
        for doc_id, text, lang in LABELLED_DOCS
    ]
    result_df = queries.languages(spark, write_tables(tmp_path, documents=rows))
    assert sorted_rows(result_df.groupBy("lang_pred", "score").count()) == [
        ("und", 0.0, len(LABELLED_DOCS))
    ]
