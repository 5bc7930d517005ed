"""The array code that runs inside tasks, against plain Python."""

import re
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm.boosting import BoostedTrees
from tallyway.llm.crf import forward_backward
from tallyway.llm.dom import Forest
from tallyway.llm.extraction import decode
from tallyway.llm.licenses import align
from tallyway.llm.words import letters, split_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.text("aAbé𝒜 1.\n\0", max_size=12), max_size=5))
def test_words_and_shingles_are_equal_exactly_if_their_hashes_are(texts):
    words = split_words(texts, letters)
    found = [list(re.finditer("[aAbé𝒜]+", text)) for text in texts]
    assert words.counts.tolist() == list(map(len, found))
    assert list(zip(words.starts, words.ends)) == [
        word.span() for own in found for word in own
    ]
    for size in (1, 3):
        spelled = [
            tuple(word[0].lower() for word in own[at : at + size])
            for own in found
            for at in range(len(own))
        ]
        hashes, whole = words.shingles(size)
        assert len(set(spelled)) == len(set(hashes)) == len(set(zip(spelled, hashes)))
        assert whole.tolist() == [len(shingle) == size for shingle in spelled]


def test_marginals_equal_the_sum_over_all_labellings():
    draw = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8, 12])
    scores = draw.normal(0, 2, (12, 3))
    transitions = draw.normal(0, 2, (3, 3))
    expected = np.zeros_like(scores)
    for start, end in pairwise(bounds):
        for path in product(range(3), repeat=end - start):
            cells = np.arange(start, end), np.array(path, int)
            expected[cells] += np.exp(
                scores[cells].sum() + sum(transitions[move] for move in pairwise(path))
            )
    np.testing.assert_allclose(
        forward_backward(scores, bounds, transitions)[0],
        expected / expected.sum(1)[:, None],
    )


@deterministic_settings
@given(st.permutations(range(8)))
def test_distinct_words_align_along_their_longest_rising_subsequence(text):
    longest = max(
        size
        for size in range(9)
        for part in combinations(text, size)
        if list(part) == sorted(part)
    )
    assert len(align(text, list(range(8)))) == longest


@deterministic_settings
@given(st.text("abcd", max_size=15), st.text("abcd", max_size=15))
def test_alignments_pair_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[own] == template[theirs] for own, theirs in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_words_that_repeat_are_aligned_within_the_gaps():
    assert align("x the y A z the w".split(), "the A the".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
    ]


def test_boosted_trees_learn_an_interaction():
    columns = np.random.default_rng(1).normal(size=(4, 6000)).astype(np.float32)
    labels = (columns[0] > 0.5) ^ (columns[2] > -0.5)
    trees = BoostedTrees.fit(columns[:, :4000], labels[:4000])
    assert np.mean((trees.log_odds(columns[:, 4000:]) > 0) == labels[4000:]) > 0.95


def test_decoding_finds_the_best_choice_in_which_no_node_lacks_its_parent():
    forest = Forest(["<div><p>a<p>b</div><ul><li>c</ul>", "d"])
    draw = np.random.default_rng(2)
    choices = np.array(list(product([False, True], repeat=len(forest.parents))))
    choices = choices[(choices <= choices[:, forest.parents]).all(axis=1)]
    for gains in draw.normal(size=(50, len(forest.parents))):
        assert (
            decode(forest, gains).tolist()
            == choices[(choices @ gains).argmax()].tolist()
        )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>one <svg><text>icon</text></svg> two <svg/> three</p>", "one two three"),
        ("<h1>one<button><div>copy</div></button> two</h1>three", "one two\nthree"),
        (
            "<p>one <span hidden>no <span>no</span> no</span><span class=ad>two</span>",
            "one two",
        ),
        (
            "<li>one <small style='display: none'>no</small> two<li hidden>no<li>three",
            "one two\nthree",
        ),
        ("<p>one<button>never closed</p><p>two<select>never closed", "one\ntwo"),
    ],
)
def test_icons_controls_and_hidden_spans_leave_their_block_whole(html, blocks):
    forest = Forest([html])
    assert forest.join(np.ones(len(forest.texts), bool)) == [blocks]


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(
            "a|<p>|</p>|<div>|</div>|<li>|<svg>|</svg>|<span hidden>|</span>".split("|")
        )
    )
)
def test_any_markup_gives_nested_subtrees(pieces):
    forest = Forest(["".join(pieces), "next page"])
    assert (forest.parents <= np.arange(len(forest.ends))).all() and (
        forest.ends <= forest.ends[forest.parents]
    ).all()
    assert forest.join(np.ones(len(forest.texts), bool))[1] == "next page"
