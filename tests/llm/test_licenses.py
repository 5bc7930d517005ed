import pytest

from tallyway.llm import queries
from tallyway.llm.license_texts import TEMPLATES, Template
from tallyway.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents, make_text
from tests.support import sorted_rows

NOTICES = {
    "under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}


def scan_texts(spark, texts) -> list:
    return sorted(scan_licenses(make_documents(spark, enumerate(texts))).collect())


def whole_text(name: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    ).strip()


def test_detects_license_notices_in_sample_documents(spark, medium_dir):
    texts = dict(
        sorted_rows(
            queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
        )
    )
    results = queries.license_findings(spark, medium_dir).collect()
    expected = {
        doc_id: {name for notice, name in NOTICES.items() if notice in text}
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: {match.license for match in row.matches} for row in results
    } == expected


def test_distinguishes_each_template_from_similar_licenses(spark):
    results = scan_texts(
        spark,
        [
            f"{make_text(1, 40)}\n{template.text}\n{make_text(2, 40)}"
            for template in TEMPLATES
        ],
    )
    assert [[match[:3] for match in row.matches] for row in results] == [
        [(*template[:2], 1.0)] for template in TEMPLATES
    ]


def test_reports_coverage_for_edited_text_and_ignores_shuffled_text(spark):
    words = whole_text("MIT").split()
    edited_text = " ".join(
        "changed twice" if i % 10 == 5 else word for i, word in enumerate(words)
    )
    negatives = [
        " ".join(sorted(words)),
        "She studied at MIT under the old license.",
        "Released under the Foo License",
    ]
    edited_row, *negative_rows = scan_texts(
        spark,
        [
            edited_text.upper(),
            *negatives,
            "Das Haus mit der Tür",
            "Seats are reserved for all.",
        ],
    )
    assert (edited_row.license, edited_row.coverage) == (
        "MIT",
        pytest.approx(0.9, abs=0.02),
    )
    assert not any(row.matches for row in negative_rows)


def test_detects_license_despite_single_word_edits(spark):
    # These modified license texts are synthetic test data.
    mit_text = whole_text("MIT")
    texts = [
        mit_text.replace("sublicense", spelling)
        for spelling in ("sub-license", "sub license", "sublicence")
    ]
    texts += [
        " ".join(mit_text.split()[:i] + mit_text.split()[i + 1 :])
        for i in range(len(mit_text.split()))
    ]
    bsd_text = whole_text("BSD-2-Clause").replace("Redistribution ", "Re-distribution ")
    results = scan_texts(
        spark,
        [
            *texts,
            bsd_text,
            whole_text("Unlicense").replace("unencumbered", "un-encumbered"),
        ],
    )
    assert [row.license for row in results] == ["MIT"] * len(texts) + [
        "BSD-2-Clause",
        "Unlicense",
    ]
    assert all(len(row.matches) == 1 and 0.98 < row.coverage < 1 for row in results)


def test_matches_span_full_text_of_concatenated_licenses(spark):
    endings = {
        "MIT": "DEALINGS IN THE SOFTWARE",
        "BSD-2-Clause": "SUCH DAMAGE",
        "BSD-3-Clause": "SUCH DAMAGE",
        "Unlicense": "unlicense.org",
    }
    names = [
        name for first in endings for second in endings for name in (first, second)
    ]
    text = "\n".join(map(whole_text, names))
    [result] = scan_texts(spark, [text])
    assert [(match.license, match.coverage) for match in result.matches] == [
        (name, 1.0) for name in names
    ]
    for match in result.matches:
        span = text[match.start : match.end]
        assert whole_text(match.license).startswith(span) and span.endswith(
            endings[match.license]
        )


def test_most_restrictive_license_takes_precedence(spark):
    notices = [
        "Released under the MIT License",
        "Licensed under CC BY-NC 4.0",
        "Released under the MIT License",
    ]
    text = "😀 " + make_text(3, 200_000) + " " + ". ".join(notices)
    [result] = scan_texts(spark, [text])
    assert [text[match.start : match.end] for match in result.matches] == notices
    assert (result.license, result.category) == ("CC-BY-NC-4.0", "non-commercial")


def test_handles_edge_cases_and_custom_templates(spark):
    docs_df = make_documents(
        spark, [(1, None), (2, ""), (None, "For staff only"), (None, "For staff only")]
    )
    result_df = scan_licenses(
        docs_df, [Template("Staff", "internal", "staff", "for staff only")]
    )
    assert sorted_rows(result_df, "doc_id", "license", "coverage") == [
        *[(None, "Staff", 1)] * 2,
        (1, None, 0),
        (2, None, 0),
    ]
    with pytest.raises(ValueError, match="required"):
        scan_licenses(
            docs_df, [Template("Staff", "internal", "secret", "for staff only")]
        )
