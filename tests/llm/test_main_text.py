"""Tests for main text extraction. All HTML pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.llm import main_text
from hustings.llm.main_text import (
    extract_main_text,
    self_labelled_pages,
    train_extractor,
)
from hustings.llm.page_layouts import generate_example_pages
from hustings.llm.page_trees import PageTrees
from hustings.llm.random_fields import RandomField
from tests.support import assert_rows, make_df, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST_PARAGRAPH = "The council voted on Tuesday to rebuild the old bridge, which has been shut since spring."
SECOND_PARAGRAPH = (
    "Work will begin in March and is expected to take a little over two years."
)
ARTICLE = f"<h1>Bridge to reopen</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Bridge to reopen\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
NAV_LINKS = '<a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a>'
READER_COMMENT = (
    "I have lived here for forty years and I will believe it when I see it. " * 6
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE}
        </article><aside><p>{READER_COMMENT}</p></aside></main>
        <footer><p>All rights reserved.</p></footer>""",
    "named": f"""<div id="topbar">{NAV_LINKS}</div>
        <div class="cookieBanner"><p>We use cookies.</p></div>
        <div class="layout has-sidebar"><div class="post">{ARTICLE}</div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div><div id="footer">The Gazette</div>""",
    "nameless": f"""<div class="c1">{NAV_LINKS}</div><div class="c2"><div class="c3">{ARTICLE}</div>
        <div class="c4"><h3>Comments</h3><div><div>ann</div><p>{READER_COMMENT}</p></div>
        <div><div>bob</div><p>Good news.</p></div></div></div><div class="c5">The Gazette</div>""",
    "the site's name is the only h1": f"""<div><h1>The Gazette</h1></div><div>{NAV_LINKS}</div>
        <div>{ARTICLE.replace("h1", "h2")}</div><div><p>The Gazette</p></div>""",
    "table": f"""<table><tr><td>{NAV_LINKS}<td>{ARTICLE}<td><ul><li>{NAV_LINKS}</ul></table>
        <center>The Gazette</center>""",
    "furniture inside the article": f"""<article><header><h1>Bridge to reopen</h1></header>
        <p>{FIRST_PARAGRAPH}</p><div class="ad">Buy a boat today.</div><span class="sponsored">Boats</span>
        <p hidden>Old draft.</p><p>{SECOND_PARAGRAPH}</p><form><p>Sign up here.</p><input></form>
        <section id="comments"><article><p>{READER_COMMENT}</p></article></section></article>""",
    "wrapped in a form": f"""<form><div class="menu">{NAV_LINKS}</div><div id="content">{ARTICLE}</div>
        <div class="footer">The Gazette</div></form>""",
    "line breaks": f"""<div>{NAV_LINKS}</div><div><h1>Bridge to reopen</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div>
        <div><p>The Gazette</p></div>""",
    "paragraphs as divs": f"""<nav>{NAV_LINKS}</nav><div><h1>Bridge to reopen</h1><div>{FIRST_PARAGRAPH}</div>
        <div>{SECOND_PARAGRAPH}</div></div><footer>The Gazette</footer>""",
    "no container": f"<nav>{NAV_LINKS}</nav>{ARTICLE}<footer>The Gazette</footer>",
}


@pytest.fixture(scope="module")
def field():
    return train_extractor(generate_example_pages())


def collect_main_texts(spark, model, htmls: list[str]) -> list[str]:
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(n, None, html) for n, html in enumerate(htmls)]
    )
    return [
        text
        for _, text in sorted(
            collect_tuples(extract_main_text(pages_df, model)["page_id", "text"])
        )
    ]


def test_extracts_article_from_every_layout(spark, field):
    htmls = [
        f"<html><head><title>Gazette</title></head><body>{body}"
        for body in LAYOUTS.values()
    ]
    assert dict(zip(LAYOUTS, collect_main_texts(spark, field, htmls))) == dict.fromkeys(
        LAYOUTS, MAIN_TEXT
    )


def test_precision_and_recall_on_held_out_pages(spark, field):
    htmls, expected_texts = zip(*generate_example_pages(300, seed=1))
    predicted, expected = (
        {(n, line) for n, text in enumerate(texts) for line in text.splitlines()}
        for texts in (collect_main_texts(spark, field, htmls), expected_texts)
    )
    assert len(predicted & expected) / len(predicted) > 0.95
    assert len(predicted & expected) / len(expected) > 0.95


def test_edge_case_pages(spark, field):
    long_html = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    nested_html = "<article>" + "<div>" * 3_000 + ARTICLE
    cases = [
        (1, "a", None, ""),
        (2, None, "", ""),
        (None, "b", f"<nav>{NAV_LINKS}</nav>", ""),
        (3, "c", "<article><h1>Café 😀</h1></article>", "Café 😀"),
        (3, "c", "<article><h1>Café 😀</h1></article>", "Café 😀"),
        (4, "d", long_html, "\n".join([FIRST_PARAGRAPH] * 20_000)),
        (5, "e", nested_html, MAIN_TEXT),
        (6, "f", FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, cases).withColumns(
        {"text": F.lit(1), "n_chars": F.lit("own")}
    )
    result_df = extract_main_text(pages_df, field).drop("html")
    assert_rows(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_empty_input(spark, field):
    pages_df = make_df(spark, PAGE_SCHEMA, [])
    assert self_labelled_pages(pages_df) == []
    assert_rows(extract_main_text(pages_df, field), [])


def test_large_page_is_eligible_for_training(spark):
    large_html = f"<article>{ARTICLE}</article><!--{'x' * 1_000_000}-->"
    assert self_labelled_pages(
        make_df(spark, PAGE_SCHEMA, [(1, None, large_html)])
    ) == [(large_html, MAIN_TEXT)]


def test_self_labelling_requires_exactly_one_article_element(spark):
    htmls = [
        LAYOUTS["semantic"],
        LAYOUTS["named"],
        LAYOUTS["furniture inside the article"],
        None,
    ]
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(n, None, html) for n, html in enumerate(htmls)]
    )
    assert self_labelled_pages(pages_df) == [(LAYOUTS["semantic"], MAIN_TEXT)]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a&amp;b &#233;&eacute; &amp;lt;", ["a&b éé &lt;"]),
        ("<p> a \n\t<b>b</b>c&nbsp; <i>d</i> <p><b>e<br><p>f", ["a bc d", "e", "f"]),
        (
            '<script>x = "</p><p>no"</script><style>p {}</style><!-- <p>no --><p>a',
            ["a"],
        ),
        ("<ul><li>a<li>b</ul></div></span>c<![odd]>d", ["a", "b", "cd"]),
        ("<div><button>no</div><p>a<button>no</button></p></button>", ["a"]),
        ("<p>a<SVG><path/> b<video/><select><option>no<p>c", ["a b", "c"]),
        ("<p>a<svg><svg></svg><text>no</text></svg><button>no</button>b", ["ab"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for text in PageTrees([html]).texts if text] == blocks


def brute_force_main_text(html: str, model: RandomField) -> str:
    """Enumerate all labellings and keep blocks whose marginal content probability exceeds 0.5."""
    trees = PageTrees([html])
    unary_scores = model.weights[main_text._build_feature_forest(trees).features].sum(
        axis=1
    )
    states = np.array(list(product(range(3), repeat=len(unary_scores))))
    scores = unary_scores[np.arange(len(unary_scores)), states].sum(axis=1)
    for child in np.flatnonzero(trees.depths):
        scores += model.links[states[:, trees.parents[child]], states[:, child]]
    weights = np.exp(scores - scores.max())
    marginals = np.average(states == main_text._CONTENT, axis=0, weights=weights)
    return "\n".join(
        text
        for text, marginal in zip(trees.texts, marginals)
        if text and marginal > 0.5
    )


def test_batched_extraction_matches_per_page_brute_force(spark, field):
    htmls = [
        f"<nav>{NAV_LINKS}</nav>{ARTICLE}",
        f"<article>{ARTICLE}</article><footer>The Gazette</footer>",
        f"<div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><aside>{READER_COMMENT}</aside>",
        f"{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<ul><li>{NAV_LINKS}<li>More</ul>",
    ]
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(n, None, html) for n, html in enumerate(htmls)]
    ).coalesce(1)
    rng = np.random.default_rng(0)
    shape = field.weights.shape
    random_models = [
        RandomField(rng.normal(0, 0.3, shape), rng.normal(size=(3, 3)))
        for _ in range(4)
    ]
    for model in field, *random_models:
        expected = [
            (n, brute_force_main_text(html, model)) for n, html in enumerate(htmls)
        ]
        assert_rows(
            extract_main_text(pages_df, model).select("page_id", "text"), expected
        )
