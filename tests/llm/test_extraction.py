"""Tests for HTML text extraction. The hand-written pages are synthetic, with layouts not seen in training."""

import html
import re

import pytest

from tallyway.llm import queries
from tallyway.llm.extraction import Extractor, label_by_markup
from tests.llm.corpora import make_documents, make_text
from tests.support import sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"

ONE = make_text(1, 60)
TWO = make_text(2, 45)
OTHER = make_text(3, 50)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in make_text(4, 6).split()
)
ARTICLE = f"<h1>A title</h1><p>{ONE}</p><h2>More</h2><p>{TWO}</p>"
EXPECTED_TEXT = f"A title\n{ONE}\nMore\n{TWO}"

LAYOUTS = {
    "semantic": f"""
        <header><h1>The Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE}
        <aside><p>{OTHER}</p></aside><footer>Filed under news</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{OTHER}</p></article></section></main>
        <form><p>Get our letter</p><input></form><footer><p>{OTHER}</p></footer>""",
    "class names": f"""
        <div id="cookieBanner"><p>{OTHER}</p></div><div class="wrap with-sidebar"><div class="top-nav">{LINKS}</div>
        <div class="post-body">{ARTICLE}<div class="ad-slot">Buy this now</div></div>
        <div class="sidebar"><p>{OTHER}</p></div>
        <div class="comment-list"><div class="text"><p>{OTHER * 9}</p></div></div>
        </div><div id="footer">Copyright</div>""",
    "no hints": f"""
        <div><ul>{LINKS}</ul></div><div>{ARTICLE}</div><div><h3>See</h3><ul>{LINKS}</ul></div><div>2020 Site</div>""",
    "unmarked neighbours": f"""
        <main><article><span class="ad">Buy this now</span>{ARTICLE}<div><ul>{LINKS}</ul></div></article>
        <section><h2>Readers say</h2><div><p>{OTHER}</p></div><div><p>{OTHER}</p></div></section></main>""",
    "one big form": f"<form><nav>{LINKS}</nav><article>{ARTICLE}</article><footer>Site</footer></form>",
    "only an article": ARTICLE,
}

MARKUP_CASES = {
    "<p>a &amp;lt; b&#33; &eacute;&#x1F600; &nope; 1 < 2": "a &lt; b! é😀 &nope; 1 < 2",
    "<P>  one\n\t two<BR/>th<b>r</b>ee </P><p> </p>": "one two three",
    '<p title="a > b">x<!-- <p>no</p> -->y<script>var p = "</p>";</script><style>p {}</style>z': "xyz",
    "<ul><li>one<li>two</ul>loose<blockquote>quoted</blockquote></span></div>": "one\ntwo\nloose\nquoted",
    '<p hidden>no</p><div style="display: none"><p>no</div><button>no</button><noscript>no</noscript><p>yes': "yes",
}


@pytest.fixture(scope="module")
def extractor(spark, medium_dir):
    return Extractor.fit(
        label_by_markup(queries.read_table(spark, medium_dir, "pages"))
    )


def extract_texts(spark, extractor, pages) -> list[str]:
    pages_df = make_documents(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [text for _, _, text in sorted_rows(extractor.extract(pages_df))]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in sorted_rows(
        queries.read_table(spark, medium_dir, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_rows(queries.page_texts(spark, medium_dir)) == expected


def test_generalizes_to_unseen_layouts(spark, extractor):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, extractor, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, EXPECTED_TEXT)


def test_handles_html_entities_whitespace_and_malformed_markup(spark, extractor):
    pages = [
        f"<nav>{LINKS}</nav><article>{ARTICLE}{markup}</article>"
        for markup in MARKUP_CASES
    ]
    assert extract_texts(spark, extractor, pages) == [
        f"{EXPECTED_TEXT}\n{text}" for text in MARKUP_CASES.values()
    ]


def test_handles_empty_large_and_malformed_pages(spark, extractor):
    paragraphs = [make_text(i, 1 + i % 40) for i in range(20_000)]
    large_page = f"<article><p>{'<p>'.join(paragraphs)}"
    nested_page = f"{'<div>' * 5000}<article>{ARTICLE}"
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "<a " * 100_000,
        "<!--" * 100_000,
        large_page,
        nested_page,
    ]
    assert extract_texts(spark, extractor, pages) == [
        "",
        "",
        "",
        "",
        "",
        "\n".join(paragraphs),
        EXPECTED_TEXT,
    ]


def test_handles_duplicate_rows_and_null_ids(spark, extractor):
    pages_df = make_documents(
        spark, [(None, None, LAYOUTS["semantic"])] * 2, PAGES_SCHEMA
    )
    assert sorted_rows(extractor.extract(pages_df)) == [(None, None, EXPECTED_TEXT)] * 2
