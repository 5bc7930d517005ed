"""Generate synthetic training pages for the extractor by embedding a known article in a random layout.

Pages with semantic article markup provide free labels, but do not generalize to pages without it. Their articles are
therefore also rendered in layouts that use only class names, or no hints at all, surrounded by typical boilerplate.
"""

import random
from html import escape

from tallyway.llm.dom import HINTS

# Sampling weights for the nested tags that wrap each article block.
_BLOCK_WEIGHTS = {
    "p": 20,
    "h2": 2,
    "div": 2,
    "ul li": 2,
    "blockquote p": 1,
    "table tr td": 1,
}


def generate_page(main_text: str) -> str:
    """Generate an HTML page whose main text is exactly ``main_text``. The layout is deterministic for a given text."""
    return _LayoutGenerator(main_text).page()


class _LayoutGenerator:
    def __init__(self, main_text: str):
        self._blocks = main_text.split("\n")
        self._words = main_text.split() or ["page"]
        self._random = random.Random(main_text)
        self._style = self._random.choice(["tags", "names", "bare"])
        self._clutter = self._random.choice([0.1, 0.4, 0.6, 0.8])
        self._unmarked = 0.0

    def page(self) -> str:
        article = self._article()
        # The surrounding boilerplate may lack semantic markup even when the article has it.
        self._unmarked = self._random.choice([0.0, 0.5])
        top = self._some(self._notice, self._masthead, self._menu, self._advert)
        columns = [
            article + self._some(self._comments, self._teasers),
            self._some(self._sidebar),
        ]
        bottom = self._some(self._advert, self._form, self._footer, self._notice)
        self._random.shuffle(columns)
        if self._chance(0.12):
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}{self._small_print()}</table>"
        else:
            body = (
                top
                + (
                    self._box("main", "content", *columns)
                    if self._chance(0.4)
                    else "".join(columns)
                )
                + bottom
            )
        for _ in range(self._random.randrange(3)):
            body = (
                self._box("form", "page sidebar-left", body)
                if self._chance(0.15)
                else f"<div>{body}</div>"
            )
        return f"<html><body>{body}</body></html>"

    def _article(self) -> str:
        title, *blocks = map(escape, self._blocks)
        title = f"<h1>{title}</h1>" if self._chance(0.8) else f"<p>{title}</p>"
        body = "".join(
            self._block(block) + (self._inset() if self._chance(0.08) else "")
            for block in blocks
        )
        title = (
            self._box("header", "entry-header", title) if self._chance(0.2) else title
        )
        body = self._box("section", "entry-body", body) if self._chance(0.3) else body
        footer = (
            self._some(self._footer, self._comments)
            if self._style != "bare" and self._chance(0.3)
            else ""
        )
        if self._chance(0.15):
            return title + body if self._chance(0.5) else f"<div>{title}{body}</div>"
        return self._box(
            "article" if self._chance(0.7) else "main",
            self._hint("content"),
            title,
            body,
            footer,
        )

    def _block(self, text: str) -> str:
        words = text.split(" ")
        if self._chance(0.25):
            start = self._random.randrange(len(words))
            words[start : start + 3] = [
                f"<a href=#>{' '.join(words[start : start + 3])}</a>"
            ]
        [tags] = map(
            str.split,
            self._random.choices(list(_BLOCK_WEIGHTS), _BLOCK_WEIGHTS.values()),
        )
        return "".join(
            [
                *(f"<{tag}>" for tag in tags),
                " ".join(words),
                *(f"</{tag}>" for tag in reversed(tags)),
            ]
        )

    def _inset(self) -> str:
        marked_up_builders = (
            [] if self._style == "bare" else [self._advert, self._sidebar]
        )
        return self._random.choice(
            [
                *marked_up_builders,
                self._form,
                lambda: f"<div>{self._links(fewest=3)}</div>",
            ]
        )()

    def _masthead(self) -> str:
        tag = self._random.choice(["h1", "p", "div"])
        return self._box(
            "header",
            self._hint("header"),
            f"<{tag}>{self._filler(12)}</{tag}>",
            self._some(self._menu),
        )

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links(2))

    def _sidebar(self) -> str:
        return self._box(
            "aside",
            "sidebar",
            f"<h3>{self._filler(3)}</h3>",
            self._some(self._paragraph, self._links),
        )

    def _footer(self) -> str:
        return self._box(
            "footer", "footer", self._small_print(), self._some(self._links)
        )

    def _small_print(self) -> str:
        return self._filler(
            25
        ) + f" <a href=#>{self._filler(3)}</a>" * self._random.randrange(4)

    def _notice(self) -> str:
        return self._box("div", "cookie-notice", f"<p>{self._filler(30)}</p>")

    def _advert(self) -> str:
        return self._box("div", self._hint("furniture"), self._filler(25))

    def _form(self) -> str:
        return f"<form><p>{self._filler(20)}</p><input name=address></form>"

    def _teasers(self) -> str:
        teasers = (
            f"<h3><a href=#>{self._filler(9)}</a></h3><p>{self._filler(20)}</p>"
            for _ in range(3)
        )
        return self._box(
            "section",
            "related",
            *(self._box("article", "post", teaser) for teaser in teasers),
        )

    def _comments(self) -> str:
        tag, css_class = self._random.choice(
            [("article", "comment"), ("div", "comment-body"), ("div", "item")]
        )
        authors = (
            f"<div><a href=#>{self._filler(2)}</a></div>"
            for _ in range(self._random.randint(1, 5))
        )
        posts = (
            self._box(tag, css_class, author, self._paragraph()) for author in authors
        )
        return self._box("section", "comments", f"<h3>{self._filler(2)}</h3>", *posts)

    def _links(self, max_words: int = 8, fewest: int = 1) -> str:
        links = [
            f"<a href=#>{self._filler(max_words)}</a>"
            for _ in range(self._random.randint(fewest, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _paragraph(self) -> str:
        return f"<p>{self._filler(90)}</p>"

    def _box(self, tag: str, css_class: str, *children: str) -> str:
        is_bare = self._style == "bare" or self._chance(self._unmarked)
        tag = tag if self._style == "tags" and not is_bare else "div"
        use_class = not is_bare and (tag in ("div", "section") or self._chance(0.3))
        return f'<{tag} class="{css_class if use_class else "box"}">{"".join(children)}</{tag}>'

    def _filler(self, max_words: int) -> str:
        return (
            escape(
                " ".join(
                    self._random.choices(
                        self._words, k=self._random.randint(1, max_words)
                    )
                )
            )
            + "!"
        )

    def _hint(self, kind: str) -> str:
        return self._random.choice(HINTS[kind].split())

    def _some(self, *builders) -> str:
        return "".join(build() for build in builders if self._chance(self._clutter))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
