"""Extract the main text of web pages: score each DOM node with boosted trees, then decode each page jointly."""

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyway.functions.columns import ColumnOrName
from tallyway.llm import dom, page_layouts
from tallyway.llm.boosting import BoostedTrees
from tallyway.llm.rows import bounded_sample
from tallyway.llm.words import map_texts
from tallyway.session import register_module_by_value
from tallyway.workspace import materialize, repartition_small_table

register_module_by_value(__name__)

NUM_SYNTHETIC_ARTICLES = 500


def label_by_markup(
    pages: DataFrame, max_pages: int = 200, max_chars: int = 2_000_000
) -> DataFrame:
    """Build training data (``html``, ``main_text``) from sampled unlabelled pages with exactly one ``<article>``.

    The sample is capped at ``max_pages`` and roughly ``max_chars``. The label is the article text without boilerplate.
    """

    def extract_article_texts(htmls: list[str]) -> list[str]:
        forest = dom.Forest(htmls)
        is_article = forest.kinds == dom.ARTICLE
        in_article = forest.above(is_article) > 0
        boilerplate_flags = (
            (forest.marks | forest.hints) & (1 << dom.FURNITURE | 1 << dom.FORM)
        ) * (in_article & ~is_article)
        texts = forest.join(in_article & (forest.above(boilerplate_flags) == 0))
        return [
            text if num_articles == 1 else ""
            for text, num_articles in zip(texts, forest.below(is_article)[forest.roots])
        ]

    sample = bounded_sample(
        pages.selectExpr("html AS text", "'page' AS label"), max_pages, max_chars
    )
    labelled_pages = sample.select(
        col("text").alias("html"),
        map_texts(extract_article_texts, "string").alias("main_text"),
    )
    return materialize(labelled_pages.filter("main_text != ''"))


@dataclass(frozen=True)
class Extractor:
    trees: BoostedTrees

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, max_pages: int = 200, max_chars: int = 2_000_000
    ) -> Self:
        """Train on a sample of (``html``, ``main_text``) rows, capped at ``max_pages`` and roughly ``max_chars``.

        The sample is augmented by rendering each article in a generated layout and adding synthetic articles, which
        yield a usable model even without labelled pages. Rows with a null in either column are dropped.
        """
        labelled_pages = labelled_pages.dropna(subset="main_text").selectExpr(
            "html AS text", "main_text", "'page' AS label"
        )
        examples = sorted(
            row[:2]
            for row in bounded_sample(labelled_pages, max_pages, max_chars).collect()
        )
        articles = [
            main_text for _, main_text in examples
        ] + _generate_synthetic_articles()
        htmls, main_texts = zip(
            *examples,
            *((page_layouts.generate_page(article), article) for article in articles),
        )
        forest = dom.Forest(htmls)
        has_text = forest.below(forest.chars) > 0
        return cls(
            BoostedTrees.fit(
                forest.features()[:, has_text],
                _contains_main_text(forest, main_texts)[has_text],
            )
        )

    def main_text(self, html: ColumnOrName = "html") -> Column:
        """Extract the article text from a full page, one block per line in document order.

        Character references are decoded, and whitespace within a block, including ``<br>``, is collapsed to a single
        space. Null pages and pages without an article return an empty string.
        """
        return map_texts(self._extract, "string", html)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``text`` for each row, including duplicates. Other columns are ignored."""
        return repartition_small_table(pages.select("page_id", "url", "html")).select(
            "page_id", "url", self.main_text().alias("text")
        )

    def _extract(self, htmls: list[str]) -> list[str]:
        forest = dom.Forest(htmls)
        # Weight each node's log-odds by the number of characters in its subtree.
        return forest.join(
            decode(
                forest,
                self.trees.log_odds(forest.features()) * forest.below(forest.chars),
            )
        )


def decode(forest: dom.Forest, gains: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total gain, where a node can be selected only if its parent is."""
    best_gains = gains.tolist()
    parents = forest.parents.tolist()
    for node in reversed(range(len(best_gains))):
        if best_gains[node] > 0 and parents[node] != node:
            best_gains[parents[node]] += best_gains[node]
    return forest.above(np.array(best_gains) <= 0) == 0


def _contains_main_text(forest: dom.Forest, main_texts: Sequence[str]) -> np.ndarray:
    is_main_text = np.zeros(len(forest.texts), int)
    for root, main_text in zip(forest.roots, main_texts):
        blocks = root + np.flatnonzero(
            forest.kinds[root : forest.ends[root]] == dom.TEXT
        )
        matcher = SequenceMatcher(
            None, [forest.texts[block] for block in blocks], main_text.split("\n")
        )
        for start, _, size in matcher.get_matching_blocks():
            is_main_text[blocks[start : start + size]] = 1
    return forest.below(is_main_text) > 0


def _generate_synthetic_articles() -> list[str]:
    """Generate articles with varied block counts and lengths. Features ignore wording, so one filler word suffices."""
    rng = np.random.default_rng(0)
    word_counts_by_article = (
        rng.lognormal(3, 1.2, num_blocks)
        for num_blocks in rng.geometric(0.12, NUM_SYNTHETIC_ARTICLES)
    )
    return [
        "\n".join("word " * int(num_words) + "end." for num_words in word_counts)
        for word_counts in word_counts_by_article
    ]
