from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm.dom import DomForest
from meterflow.llm.dom_features import compute_node_features
from meterflow.llm.extraction import (
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from meterflow.llm.page_examples import example_page, generate_labelled_pages
from meterflow.llm.tree_model import sum_product
from tests.llm.support import prose

ARTICLE_BLOCKS = [prose(1, 6), prose(2, 70) + ".", "Yes.", prose(3, 30) + "."]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_BLOCKS[1:]
)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Home</a>" * 5 + "</ul>"
UNRELATED_HTML = f"<p>{prose(4, 40)}.</p>"
COMMENTS_HTML = f"<div><span>reader</span><p>{prose(5, 120)}.</p></div>" * 3


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_labelled_pages(spark))


def test_sum_product_marginals_match_brute_force():
    forest = DomForest(["<div>a<p>b</p></div>c", ""])
    rng = np.random.default_rng(1)
    nodes = np.arange(7)
    children = np.flatnonzero(forest.parent >= 0)
    unary = rng.normal(size=(7, 3))
    pairwise = rng.normal(size=(7, 3, 3))
    node_weights = np.zeros_like(unary)
    edge_weights = np.zeros_like(pairwise)
    for states in map(np.array, product(range(3), repeat=7)):
        edges = (children, states[forest.parent[children]], states[children])
        weight = np.exp(unary[nodes, states].sum() + pairwise[edges].sum())
        node_weights[nodes, states] += weight
        edge_weights[edges] += weight
    marginals = sum_product(forest, unary, pairwise)
    assert marginals[0] == pytest.approx(node_weights / node_weights[0].sum())
    assert marginals[1] == pytest.approx(edge_weights / node_weights[0].sum())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n e<p>f &amp; &#233;&lt;", ["a bc d e", "f & é<"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->a", ["a"]),
        (
            "<div>a<div hidden><p>b</div>c<span style='display: none'>d</span></div>",
            ["a", "c"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d</b></div>", ["a", "b", "c", "d"]),
        ("<![odd]>a<![CDATA[b]]><p>AT&T", ["a", "AT&T"]),
        ("<div>a<br> <br>b<br>c<hr>d</div>", ["a", "b c", "d"]),
        ("<b><p>a</b> b</p><span class='ad'>c</span>d", ["a b", "c", "d"]),
        ("<p>a<a href='cut", ["a"]),
        pytest.param(
            f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"], id="huge_reference"
        ),
        pytest.param("<div>" * 5000 + "deep", ["deep"], id="deep"),
    ],
)
def test_parses_malformed_html_into_text_blocks(html, blocks):
    assert list(filter(None, DomForest([html]).texts)) == blocks


TAGS = "p div b a li td tr h1 article script title svg br body ad-box".split()
TAG_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{} hidden>", "<{} id=ad>")
]
TAG_FRAGMENTS += ["<", "<!", "<![", "<?", "&#", "-->"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TAG_FRAGMENTS) | st.text(max_size=3)))
def test_arbitrary_markup_produces_valid_tree(fragments):
    forest = DomForest(["".join(fragments)] * 2)
    children = np.flatnonzero(forest.parent >= 0)
    parents = forest.parent[children]
    assert np.all((parents < children) & (forest.end[children] <= forest.end[parents]))
    assert np.all(np.abs(compute_node_features(forest) - 0.5) <= 0.5)


LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'>{COMMENTS_HTML}</section></main>"
    f"<aside>{UNRELATED_HTML}</aside><footer>{UNRELATED_HTML}</footer>",
    "named": f"<div id='cookie-bar'>{UNRELATED_HTML}</div><div class='wrap'><div class='post'>{ARTICLE_HTML}"
    f"<div class='ad'>{UNRELATED_HTML}</div></div><div class='sidebar'>{UNRELATED_HTML}</div></div>",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></div>"
    "<div>&copy; us</div>",
    "inner_comments": f"<article>{ARTICLE_HTML}<div class='comments'>{COMMENTS_HTML}</div>"
    "<form><p>Tell us what you think.</p><input></form></article>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td>&copy; us</td></tr></table>",
    "alone": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == ["\n\n".join(ARTICLE_BLOCKS)]


def test_block_precision_and_recall_on_held_out_pages(model):
    pages, expected_texts = zip(*map(example_page, range(5000, 5400)))
    predicted, expected = (
        {
            (page, block)
            for page, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (predict_main_texts(pages, model), expected_texts)
    )
    assert len(predicted & expected) > 0.98 * max(len(predicted), len(expected))


def test_handles_edge_cases_and_empty_input(model, awkward, empty):
    def to_pages(docs):
        return docs.selectExpr("*", "text AS body", "'<article><p>' || text AS html")

    rows = extract_main_text(to_pages(awkward), model).collect()
    assert len(rows) == awkward.count()
    assert all(
        r.text == (r.body or "").strip() and r.n_chars == len(r.text) for r in rows
    )
    assert extract_main_text(to_pages(empty), model).isEmpty()
