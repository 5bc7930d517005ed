"""Parse HTML into block-level DOM trees and compute node features that separate main content from boilerplate."""

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape

import numpy as np

from tallyway.llm.words import counts_to_offsets
from tallyway.session import register_module_by_value

register_module_by_value(__name__)

# Elements that create a node, grouped by their role in the page. All but the "unseen" group start a new text block.
ELEMENTS = {
    "paragraph": "p pre blockquote hr",
    "heading": "h1 h2 h3 h4 h5 h6",
    "item": "ul ol dl li dt dd table caption thead tbody tfoot tr figure figcaption",
    "box": "div section center details summary hgroup td th #inset",
    "article": "article",
    "content": "main",
    "header": "header",
    "furniture": "nav menu aside footer address dialog",
    "form": "form fieldset",
    "unseen": "button label select noscript template iframe object svg canvas audio video #hidden",
}

# Keywords in an element's id, class or role attribute that hint at its kind.
HINTS = {
    "content": "article body content entry main post story text",
    "header": "head header masthead",
    "furniture": """
        ad ads adsbygoogle advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary
        consent contentinfo cookie cookies copyright discussion foot footer gdpr login menu modal nav navbar navigation
        newsletter notice pagination popup promo recommended related replies reply respond search share side sidebar
        signup social sponsor sponsored subscribe toolbar topbar widget
    """,
}

KINDS = (*ELEMENTS, "page", "text")
(
    PARAGRAPH,
    HEADING,
    ITEM,
    BOX,
    ARTICLE,
    CONTENT,
    HEADER,
    FURNITURE,
    FORM,
    UNSEEN,
    PAGE,
    TEXT,
) = range(len(KINDS))

_KIND_OF_TAG = {
    tag: KINDS.index(kind) for kind, tags in ELEMENTS.items() for tag in tags.split()
}
_HINT_OF_WORD = {
    word: 1 << KINDS.index(kind)
    for kind, words in HINTS.items()
    for word in words.split()
}
# Inline elements whose attributes can hide them or, between paragraphs, mark them as a boilerplate block.
_HINTED_INLINE_TAGS = frozenset({"span", "ins", "small"})
_CLOSED_BY_ANY_BLOCK = frozenset({"p", "hr", *ELEMENTS["heading"].split()})
_IMPLICITLY_CLOSED_BY = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "tr td th",
}
_IMPLICITLY_CLOSED_BY = {
    tag: _CLOSED_BY_ANY_BLOCK.union(closed_tags.split())
    for tag, closed_tags in _IMPLICITLY_CLOSED_BY.items()
}

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
        | !-- (?:-?> | .*?(?:-->|\Z))
        | [!?/][^>]*+ (?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names such as ``has-sidebar`` describe a state or a topic, not the element's role.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Forest:
    """DOM nodes for a batch of pages in document order: page roots, block elements, and text blocks as leaves.

    The subtree of node ``i`` is the slice ``i:ends[i]``. ``marks`` is a bitmask of the node's kind, and ``hints`` is a
    bitmask of the kinds suggested by its attributes.
    """

    def __init__(self, pages: Sequence[str]):
        nodes, subtree_ends = [], {}
        for html in pages:
            _parse(html, nodes, subtree_ends)
        self.texts = [node[0] for node in nodes]
        numeric_fields = np.array([node[1:] for node in nodes], np.int64).reshape(-1, 7)
        (
            self.parents,
            self.depths,
            self.kinds,
            self.hints,
            self.chars,
            self.linked,
            self.inline,
        ) = numeric_fields.T
        self.marks = 1 << self.kinds
        self.ends = np.arange(len(nodes)) + 1
        self.ends[list(subtree_ends)] = list(subtree_ends.values())
        self.roots = np.flatnonzero(self.kinds == PAGE)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes on the path from the root to each node, inclusive."""
        flags = flags != 0
        return np.cumsum(
            flags - np.bincount(self.ends[flags], minlength=len(flags) + 1)[:-1]
        )

    def join(self, keep_mask: np.ndarray) -> list[str]:
        """Join the selected text blocks of each page with newlines."""
        blocks = np.flatnonzero(keep_mask & (self.kinds == TEXT))
        blocks_by_page = np.split(blocks, np.searchsorted(blocks, self.roots[1:]))
        return [
            "\n".join(self.texts[block] for block in page_blocks.tolist())
            for page_blocks in blocks_by_page
        ]

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        page = np.repeat(self.roots, self.ends[self.roots] - self.roots)
        parent = self.parents
        kind_bits = self.marks | self.hints
        nodes = np.arange(len(parent))
        char_counts = self.below(self.chars)
        block_counts = self.below(self.kinds == TEXT)
        link_density = self.below(self.linked) / (char_counts + 1)
        heading_counts = self.below(self.kinds == HEADING)

        # Treat an element that encloses all marked content as a wrapper, regardless of its own tag or hints.
        is_content = kind_bits & (1 << ARTICLE | 1 << CONTENT) > 0
        in_article = self.above(self.kinds == ARTICLE) > 0
        content_chars = self.below(self.chars * (self.above(is_content) > 0))
        is_wrapper = (
            (self.below(is_content) > is_content)
            & (content_chars >= content_chars[page])
            & ~in_article
        )
        boilerplate_depth = self.above(
            (kind_bits & (1 << FURNITURE | 1 << FORM)) * ~is_wrapper
        )
        article_chars = self.below(self.chars * (in_article & (boilerplate_depth == 0)))

        # Group blocks by their nearest multi-block container, and scale each one's prose length by the page maximum.
        container = self._nearest(
            (self.kinds == PAGE) | (self.kinds >= BOX) & (block_counts > 1)
        )
        prose_chars = np.bincount(
            container, (self.chars - self.linked) * (boilerplate_depth == 0), len(nodes)
        )
        prose_ratio = prose_chars / np.maximum(
            _max_by_group(prose_chars, page)[page], 1
        )
        feature_arrays = [
            self.kinds,
            self.kinds[parent],
            self.depths,
            char_counts,
            block_counts,
            char_counts / self.below(self.inline + 1),
            char_counts / (char_counts[page] + 1),
            (np.cumsum(self.chars) - self.chars - np.cumsum(self.chars)[page])
            / (char_counts[page] + 1),
            link_density,
            np.bincount(parent, minlength=len(nodes))[parent],
            char_counts
            / (_max_by_group(char_counts * (self.kinds != PAGE), parent)[parent] + 1),
            *(
                values[container]
                for values in (prose_ratio, link_density, heading_counts, block_counts)
            ),
            link_density[container[parent[container]]],
            self.above(prose_ratio == 1),
            self.below(prose_ratio == 1),
            in_article,
            in_article & (boilerplate_depth == 0),
            (article_chars[page] > 0) & (article_chars == 0),
            self.above(self.kinds == CONTENT),
            boilerplate_depth,
            is_wrapper,
            content_chars / (char_counts + 1),
            content_chars[page] > 0,
            *(self.hints >> kind & 1 for kind in (CONTENT, HEADER, FURNITURE)),
            *(
                self.above((kind_bits >> kind & 1) * ~is_wrapper)
                for kind in (CONTENT, HEADER)
            ),
        ]
        return np.array(feature_arrays, np.float32)

    def _nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest flagged ancestor, or its own index if it is flagged."""
        nearest = np.where(flags, np.arange(len(flags)), self.parents)
        while (nearest[nearest] != nearest).any():
            nearest = nearest[nearest]
        return nearest


def _max_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    group_max = np.zeros_like(values)
    np.maximum.at(group_max, group_ids, values)
    return group_max


def _extract_hints(attributes: str) -> int:
    hints = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("id", "class", "role", "itemprop"):
            for word in _NAME_PART.findall(_MODIFIER.sub("", value)):
                hints |= _HINT_OF_WORD.get(word.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "").lower()
        ):
            hints |= 1 << UNSEEN
    return hints


def _inset(attributes: str, parent_tag: str) -> str | None:
    """Return the pseudo-tag for an element in ``_HINTED_INLINE_TAGS``, or None if it is plain inline markup."""
    hints = _extract_hints(attributes)
    if hints >> UNSEEN:
        return "#hidden"
    return (
        "#inset"
        if hints >> FURNITURE and parent_tag not in _CLOSED_BY_ANY_BLOCK
        else None
    )


def _parse(html: str, nodes: list[tuple], subtree_ends: dict[int, int]) -> None:
    """Parse a page and append its nodes. Optional end tags are inferred, and unmatched end tags are ignored.

    Text that a browser would not render as prose, such as scripts, hidden elements and controls, produces no node.
    An icon or control does not split the enclosing text block.
    """
    node_stack, tag_stack, open_counts, inline_stack = [len(nodes)], [""], Counter(), []
    nodes.append(("", len(nodes), 0, PAGE, 0, 0, 0, 0))
    text_parts, link_chars, inline_tag_count, in_link, hidden_depth = [], 0, 0, False, 0

    def flush_block() -> None:
        nonlocal text_parts, link_chars, inline_tag_count
        if not hidden_depth:
            if text_parts and (block := " ".join("".join(text_parts).split())):
                nodes.append(
                    (
                        block,
                        node_stack[-1],
                        len(node_stack),
                        TEXT,
                        0,
                        len(block),
                        min(link_chars, len(block)),
                        inline_tag_count,
                    )
                )
            text_parts, link_chars, inline_tag_count = [], 0, 0

    def close_element() -> str:
        nonlocal hidden_depth
        flush_block()
        hidden_depth = 0 if hidden_depth == len(node_stack) else hidden_depth
        subtree_ends[node_stack.pop()] = len(nodes)
        open_counts[tag_stack[-1]] -= 1
        return tag_stack.pop()

    # For each markup match, the split yields its four capture groups and then the text that follows it.
    parts = [None, None, None, None, *_MARKUP.split(html)]
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        tag = tag and tag.lower()
        if tag in _HINTED_INLINE_TAGS:
            if not closing:
                inline_stack.append(
                    _inset(attributes, tag_stack[-1]) if attributes else None
                )
            if inline_stack:
                tag = (inline_stack.pop() if closing else inline_stack[-1]) or tag
        if (kind := _KIND_OF_TAG.get(tag)) is not None:
            if kind != UNSEEN:
                flush_block()
            if closing:
                in_link = in_link and (kind == UNSEEN or tag in _CLOSED_BY_ANY_BLOCK)
                while open_counts[tag] and close_element() != tag:
                    pass
            elif tag != "svg" or not attributes.endswith("/"):
                while kind != UNSEEN and tag_stack[-1] in _IMPLICITLY_CLOSED_BY.get(
                    tag, _CLOSED_BY_ANY_BLOCK
                ):
                    close_element()
                hints = _extract_hints(attributes) if attributes else 0
                nodes.append(
                    ("", node_stack[-1], len(node_stack), kind, hints, 0, 0, 0)
                )
                node_stack.append(len(nodes) - 1)
                tag_stack.append(tag)
                open_counts[tag] += 1
                if not hidden_depth and (kind == UNSEEN or hints >> UNSEEN):
                    hidden_depth = len(node_stack)
        elif tag:
            inline_tag_count += 1
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                text_parts.append(" ")
        if text and not hidden_depth:
            text_parts.append(unescape(text))
            link_chars += in_link * len(text)
    while node_stack:
        close_element()
