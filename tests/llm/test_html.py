"""Test HTML parsing, tree decoding and content extraction. Pages and comments are synthetic."""

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.html.boosting import fit_trees
from millrace.llm.html.dom import parse
from millrace.llm.html.extraction import decode, fit_extractor
from tests.compare import assert_rows_equal
from tests.llm.texts import generate_text

PAGE_SCHEMA = "page_id bigint, html string, text string"

FIRST, SECOND, THIRD, COMMENT, BLURB = (
    f"{generate_text(Random(n), 45)}." for n in range(5)
)
NAV_LINKS_HTML = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "World", "About us")
)
ARTICLE_HTML = (
    f"<h1>A headline</h1><p>{FIRST}<p>Yes.<h2>Part two</h2><p>{SECOND}<p>{THIRD}"
)
LAYOUTS = {
    "semantic": f"<header><h1><a href=/>Site</a></h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main>"
    f"<article>{ARTICLE_HTML}<div class='ad-slot'>Buy it now.</div><footer>Tags: a, b</footer></article>"
    f"<section id=comments><article><p>{COMMENT}</article></section></main>"
    f"<aside><p>{BLURB}</aside><footer>All rights reserved.</footer>",
    "named divs": f"<div class=cookieBar>We use cookies.</div><div id=menu><ul>{NAV_LINKS_HTML}</ul></div>"
    f"<div class='page with-sidebar'><div class=entry-content>{ARTICLE_HTML}</div><div id=sidebar>"
    f"<p>{BLURB}</div><div class=comment-list><div class=comment-body>"
    f"<p>{COMMENT}</div></div></div>",
    "unnamed divs": f"<div class=x1><ul>{NAV_LINKS_HTML}</ul></div><div class=x2><div>{ARTICLE_HTML}</div>"
    f"<div><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div></div><div class=x3>&copy; Someone 2024</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
    "in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{BLURB}</footer></form>",
}


@pytest.fixture(scope="module")
def general_extractor(spark):
    return fit_extractor(spark.createDataFrame([], PAGE_SCHEMA))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d<P>e &amp;lt; &#x41;&eacute;", ["ab c d", "e &lt; Aé"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<div title='>'>a<p>b</p>c</div>1 < 2", ["a", "b", "c", "1 < 2"]),
        (
            "<p>a<span hidden><span>b</span>c</span>d<button>e</p><p style='display:none'>f",
            ["ad"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></div>d<hr>e<a href='",
            ["a", "b", "c", "d", "e"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
    ],
    ids=range(6),
)
def test_parse_extracts_text_blocks(html, blocks):
    assert [text for text in parse(html).texts if text] == blocks


@given(
    st.lists(
        st.sampled_from("<p> </p> <li> <td> <h1> </h2> <svg> <!-- < > ' = x &".split())
    )
)
def test_parse_returns_preorder_tree_for_any_markup(fragments):
    path = [0]
    for node, parent in enumerate(parse("".join(fragments)).parents[1:], 1):
        path = [*path[: path.index(parent) + 1], node]


@given(st.lists(st.integers(-9, 9), min_size=7, max_size=7))
def test_decode_selects_highest_scoring_rooted_subtree(scores):
    parents, scores = np.array([0, 0, 1, 1, 0, 4, 5]), np.array(scores)
    masks = map(np.array, product([False, True], repeat=7))
    best_score = max(
        scores[mask].sum() for mask in masks if (mask <= mask[parents]).all()
    )
    mask = decode(parents, scores)
    assert (mask <= mask[parents]).all() and scores[mask].sum() == best_score


def test_boosting_learns_feature_interactions():
    features = np.random.default_rng(0).random((3, 4000))
    labels = (features[0] > 0.3) != (features[1] > 0.6)
    trees = fit_trees(features[:, :3000], labels[:3000], trees=20, depth=3)
    assert ((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(general_extractor, layout):
    expected = ["A headline", FIRST, "Yes.", "Part two", SECOND, THIRD]
    assert general_extractor.extract([LAYOUTS[layout]])[0].split("\n\n") == expected


def test_handles_edge_case_pages(spark):
    paragraphs = [f"{FIRST} {n}" for n in range(5000)]
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        *[(3, f"<article><p>{FIRST}", FIRST)] * 2,
        (4, f"<article><p>{'<p>'.join(paragraphs)}", "\n\n".join(paragraphs)),
        (None, f"{'<div>' * 5000}<article><p>{FIRST}", FIRST),
    ]
    pages = spark.createDataFrame(cases, PAGE_SCHEMA)
    assert_rows_equal(pages.withColumn("text", fit_extractor(pages).main_text()), cases)


def test_query_returns_article_text_for_each_page(spark, larger_tables):
    expected = []
    for page_id, url, html in spark.read.parquet(
        f"{larger_tables}/pages.parquet"
    ).collect():
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, larger_tables), expected)
