"""Tests for HTML content extraction. All pages are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spokehouse.llm.html.boosting import BoostedTrees
from spokehouse.llm.html.dom import parse_page
from spokehouse.llm.html.extraction import (
    fit_extractor,
    select_content_texts,
    stock_extractor,
)
from spokehouse.llm.html.features import node_features
from spokehouse.llm.html.layouts import example_page
from spokehouse.sources.frames import create_small_df
from tests.building import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

MARKUP = "<p> </p> <div> </div> <li> <td> <br> <hr> <a> </a> <b> </b> <script> </script> <button> <!-- <![ < &am <x-y>"
HTML_STRATEGY = st.lists(
    st.sampled_from([*MARKUP.split(), "<p hidden>", "text", "text", " "]), max_size=25
).map("".join)

TITLE = "Why the quay needs more docks"
LINES = [prose(1, 45), "It does.", prose(2, 70), prose(3, 25)]
PARTS = {
    "title": TITLE,
    "paragraphs": "".join(f"<p>{line}</p>" for line in LINES),
    "broken_lines": "<br><br>".join(LINES),
    "first_half": "".join(f"<p>{line}" for line in LINES[:2]),
    "second_half": "".join(f"<p>{line}" for line in LINES[2:]),
    "links": "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(6)),
    "comments": "".join(
        f"<div><b>Reader {n}</b><p>{prose(n + 10, 60)}</p></div>" for n in range(5)
    ),
    "blurb": prose(20, 30),
}
LAYOUTS = {
    "tags": """<header><h1><a>The Daily Spoke</a></h1><nav><ul>{links}</ul></nav></header><main><article><header>
        <h1>{title}</h1></header>{paragraphs}<footer>Filed under docks</footer></article></main>
        <aside><h3>About</h3><p>{blurb}</p></aside><footer><p>{blurb}</p></footer>""",
    "names": """<div id="cookieBanner"><p>{blurb}</p><button>Accept</button></div><ul class="top-menu">{links}</ul>
        <div class="page has-sidebar"><div class="post"><h1>{title}</h1><div class="entry_content">{paragraphs}</div>
        </div><div id="comments"><h3>5 comments</h3>{comments}</div><div class="sidebar"><p>{blurb}</p></div></div>""",
    "no hints": """<div class="x1"><ul>{links}</ul></div><div class="x2"><div><h1>{title}</h1>{paragraphs}</div>
        <div><h4>More</h4><ul>{links}</ul></div></div><div class="x3">All rights reserved</div>""",
    "table": """<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{broken_lines}<tr><td><a>Contact</a></table>""",
    "intruders": """<nav><ul>{links}</ul></nav><article><h1>{title}</h1>{first_half}<div class="ad-slot">{blurb}</div>
        <aside><p>{blurb}</p></aside>{second_half}<form><p>{blurb}</p><label>Email <input></label></form>
        <section class="comments">{comments}</section></article>""",
    "one form": """<form id="page"><div class="nav"><ul>{links}</ul></div><div id="content"><h1>{title}</h1>
        {paragraphs}</div><div class="footer">{blurb}</div></form>""",
    "bare": "<h1>{title}</h1>{paragraphs}",
    "flat": """<nav><ul>{links}</ul></nav><div class="advert">{blurb}</div><h1>{title}</h1>{paragraphs}
        <footer>{blurb}</footer>""",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return stock_extractor(spark)


def extract_text_nodes(html: str) -> list[str]:
    return [node.text for node in parse_page(html) if node.text]


def test_text_nodes_contain_only_visible_text():
    html = """<head><title>no</title><style>p{}</style><script>x = "</p>no"</script><body><!-- no -->
        <p> A&amp;B &lt;i&gt;\n\t&#233;&nbsp;<b>bo</b>ld<br>next<p hidden>no
        <p>last <span style="display: none">no</span>
        <ul><li>one<li>two <button>no</button></ul>tail</body></html> end</p>after"""
    assert extract_text_nodes(html) == [
        "A&B <i> é bold",
        "next",
        "last",
        "one",
        "two",
        "tail end",
        "after",
    ]


@pytest.mark.parametrize(
    "fragment",
    ["<a x='", "<!--", "<![", "<script>", "<", "</b>", "<b>", "&#1111", "<p "],
)
def test_repeated_malformed_markup_does_not_crash_or_hang(fragment):
    assert (
        extract_text_nodes("<p>first</p>&#" + "1" * 5000 + fragment * 100_000)[0]
        == "first"
    )


@given(HTML_STRATEGY)
def test_arbitrary_markup_parses_to_tree_with_text_only_in_leaves(html):
    nodes = parse_page(html)
    for index, node in enumerate(nodes[1:], 1):
        assert (
            node.parent < index < node.end <= nodes[node.parent].end
            and not nodes[node.parent].text
        )
    assert np.isfinite(node_features([nodes])).all()


def test_page_features_are_independent_of_batch():
    pages = [
        parse_page(html)
        for html in ("", example_page(1)[0], "text", example_page(2)[0], "")
    ]
    assert np.array_equal(
        node_features(pages), np.hstack([node_features([page]) for page in pages])
    )


@pytest.mark.parametrize("seed", range(30))
def test_decoding_finds_optimal_consistent_selection(seed):
    nodes = parse_page(
        "<div><div><p>a<p>b</div>c<div></div></div><ul><li><p>d<li>e</ul>"
    )
    log_odds = np.random.default_rng(seed).normal(size=len(nodes))

    def is_consistent(mask: tuple[bool, ...]) -> bool:
        parents = {
            node.parent
            for node, is_selected in zip(nodes, mask, strict=True)
            if is_selected
        }
        return parents == {
            index for index, node in enumerate(nodes) if mask[index] and not node.text
        }

    best_mask = max(
        filter(is_consistent, product([True], *[[False, True]] * (len(nodes) - 1))),
        key=log_odds.dot,
    )
    expected = [
        node.text
        for node, is_selected in zip(nodes, best_mask, strict=True)
        if is_selected and node.text
    ]
    assert list(select_content_texts(nodes, log_odds.tolist())) == expected


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((5, 20_000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = BoostedTrees.fit(features[:, :15_000], labels[:15_000], rounds=60, depth=3)
    assert ((trees.log_odds(features[:, 15_000:]) > 0) == labels[15_000:]).mean() > 0.95


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(extractor, layout):
    assert extractor.extract([LAYOUTS[layout].format(**PARTS)])[0].split("\n") == [
        TITLE,
        *LINES,
    ]


def test_accuracy_on_held_out_layouts(extractor):
    pages, expected = zip(*map(example_page, range(100_000, 100_400)), strict=True)
    word_counts = [
        (Counter(a.split()), Counter(b.split()))
        for a, b in zip(extractor.extract(pages), expected, strict=True)
    ]
    assert (
        np.mean(
            [
                (2 * (a & b).total() + 1) / (a.total() + b.total() + 1)
                for a, b in word_counts
            ]
        )
        > 0.95
    )


def test_handles_edge_case_pages(spark, extractor):
    lines = [prose(seed, 40) for seed in range(5000)]
    cases = {
        None: "",
        "": "",
        "<script>only()</script>": "",
        "<article><p>" + "<p>".join(lines): "\n".join(lines),
        "<div>" * 5000 + f"<article>{PARTS['paragraphs']}": "\n".join(LINES),
    }
    pages_df = with_conflicting_columns(
        make_documents_df(spark, enumerate([*cases, *cases, *EDGE_CASE_TEXTS]))
    )
    actual = [
        text
        for _, text in collect_sorted(
            pages_df.select("doc_id", extractor.main_text(col("text")))
        )
    ]
    assert actual[: 2 * len(cases)] == [*cases.values()] * 2 and None not in actual
    assert pages_df.limit(0).select(extractor.main_text(col("text"))).collect() == []


def test_extractor_learns_from_custom_labels(spark):
    def make_page(seed: int) -> tuple[str, str]:
        return (
            f"<article><p>{prose(seed, 50)}</article><aside>{prose(seed, 9)}</aside>",
            prose(seed, 9),
        )

    labelled_df = create_small_df(
        spark,
        [*map(make_page, range(300)), (None, "a"), ("a", None)],
        "html string, text string",
    )
    assert fit_extractor(labelled_df, sample_pages=100, rounds=20).extract(
        [make_page(999)[0]]
    ) == [make_page(999)[1]]
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(labelled_df.limit(0))
