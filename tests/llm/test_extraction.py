"""Test message passing against exhaustive enumeration, and extraction on unseen synthetic pages."""

import html
import itertools
import re

import numpy as np
import pytest

from tests.llm.support import get_physical_plan, generate_text
from tests.support import table
from visitplan.llm.dom import parse_html
from visitplan.llm.extraction import PRIOR_MODEL, extract_main_text, train_extractor
from visitplan.llm.tables import load
from visitplan.llm.tree_model import Forest, Tree, TreeModel, infer_marginals

PAGE_SCHEMA = "page_id bigint, html string, main_text string"
FIRST, SECOND, OTHER = (f"{generate_text(60, seed)}." for seed in range(3))
ARTICLE_HTML = (
    f"<h1>Head line</h1><p>{FIRST}<h2>Part two</h2><ul><li>one<li>two</ul>"
    f"<p>See <a href=/x>this page</a>. {SECOND}</p><p>End.</p>"
)
EXPECTED_TEXT = f"Head line {FIRST} Part two one two See this page. {SECOND} End."
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
COMMENT_HTML = f"<div><b>reader</b><p>{OTHER}</p></div>"
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <footer>Filed under</footer></article><section id=comments>{COMMENT_HTML * 40}</section></main>
        <aside><p>{OTHER}</p></aside><footer>© Site</footer>""",
    "class names": f"""<div class="page has-sidebar"><div id=header>Site</div>
        <div class=cookieBanner>We value your privacy.</div><div class=post-content>{ARTICLE_HTML}
        <div class=share>Share this</div></div><div class=sidebar><p>{OTHER}</p></div>
        <div class=comment-list>{COMMENT_HTML * 3}</div><div class=site-footer>Imprint</div></div>""",
    "no hints": f"""<div>{NAV_LINKS_HTML}</div><div>This site uses cookies.</div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3>{NAV_LINKS_HTML}</div><div>© 2024 Site. All rights reserved.</div>""",
    "nameless comments": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 5}</div>",
    "an article in two parts": f"""<div class=a1>{NAV_LINKS_HTML}</div><div class=a2>
        {ARTICLE_HTML.replace("<p>See", f"<p>{SECOND}</div><div class=a2><p>See")}</div>""",
    "tables": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>© Site</table>",
    "a form around it all": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "furniture inside": f"""<article><div class=ad>{OTHER}</div>{ARTICLE_HTML}<p hidden>Unseen</p>
        <form><label>Your name</label><button>Send</button></form><script>x="</p>"</script>
        <div class=comments><article>{COMMENT_HTML}</article></div></article>""",
    "a teaser": f"<article>{ARTICLE_HTML}</article><article><h2>Next</h2><p>Read on.</article>",
    "comments under a heading": f"<div>{ARTICLE_HTML}<div><h3>Reader comments</h3>{COMMENT_HTML * 3}</div>",
    "comments inside": f"<article>{ARTICLE_HTML}<h2>3 Responses</h2>{COMMENT_HTML}<h3>Ann</h3>{OTHER}",
    "comments as articles": f"""<article>{ARTICLE_HTML}</article><section><h3>Kommentare (2)</h3>
        <article><p>{OTHER}</article><article><p>{OTHER}</article></section>""",
    "joined names": f"""<div class=content>{ARTICLE_HTML}<div class=commentlist>{COMMENT_HTML * 2}</div>
        <div class=adbox>{OTHER}</div><div id=cookiebar>{OTHER}</div></div>""",
    "inline adverts": f"""<article>{ARTICLE_HTML}<ins class=adsbygoogle>Buy <ins>it</ins> now.</ins>
        <p><span class=ad>{OTHER}</span></article>""",
    "custom elements": f"<app-root>{ARTICLE_HTML}<app-sidebar><p>{OTHER}</p></app-sidebar></app-root>",
}
# Articles with content that could be mistaken for boilerplate, mapped to their expected main text.
EDGE_CASE_ARTICLES = {
    f"<article><h1>Hi</h1><p>Short.</article><div><p>{OTHER}</div>": "Hi Short.",
    f"<main><article><h1>Hi</h1><p>Short.</article><div>{COMMENT_HTML * 9}</div></main>": "Hi Short.",
    f"<article><header><h2>Hi</h2></header><p>{FIRST}</article>": f"Hi {FIRST}",
    f"<div><h1>Site</h1>{NAV_LINKS_HTML}</div><div><h2>Hi</h2><p>{FIRST}<p>{SECOND}</div><div><p>{OTHER}": (
        f"Hi {FIRST} {SECOND}"
    ),
    f"<article><p>{FIRST}<h2 id=comments>Comments</h2><p>{SECOND}": f"{FIRST} Comments {SECOND}",
    f"<article><p>{FIRST}<section id=social-cost><h2>Social cost</h2><p>{SECOND}": (
        f"{FIRST} Social cost {SECOND}"
    ),
    f"<article><p>{FIRST}<table><tr class=header><th>k<th>v<tr><td>1<td>2": f"{FIRST} k v 1 2",
    f"<article><p>{FIRST} un<x-term>bro</x-term>k<picture><img></picture>en": f"{FIRST} unbroken",
}


def run_extraction(spark, html_pages, model):
    result_df = extract_main_text(
        table(spark, PAGE_SCHEMA, enumerate(html_pages)), model
    )
    assert "Exchange" not in get_physical_plan(result_df)
    return [row.text for row in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train_extractor(load(spark, medium_dir, "pages"))


def test_message_passing_computes_exact_marginals():
    rng = np.random.default_rng(0)
    parents, depths = np.array([[-1, 0, 1, 1, 0, 4], [0, 1, 2, 2, 1, 2]])
    tree = Tree(parents, depths, rng.normal(size=(6, 4)))
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    node_marginals = np.zeros((6, 3))
    edge_marginals = np.zeros((3, 3))
    for states in map(np.array, itertools.product(range(3), repeat=6)):
        node_idx = (np.arange(6), states)
        edge_idx = (states[tree.parents[1:]], states[1:])
        weight = np.exp(
            (tree.features @ model.weights)[node_idx].sum()
            + model.coupling[edge_idx].sum()
        )
        node_marginals[node_idx] += weight
        np.add.at(edge_marginals, edge_idx, weight)
    normalizer = node_marginals[0].sum()
    actual = infer_marginals(model, Forest([tree, tree]))
    assert actual[0] == pytest.approx(
        np.vstack([node_marginals, node_marginals]) / normalizer
    )
    assert actual[1] == pytest.approx(2 * edge_marginals / normalizer)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>un<b>bro</i>ken\n\t word<br>s &amp;lt; &#233;&copy",
            ["unbroken word s &lt; é©"],
        ),
        ("<title>t</title>a<div>b<!-- c --></div>d</span></div>", ["a", "b", "d"]),
        (
            "a<span style='display: none'><span>b</span>c</span>d<![if x]>e<![bad[f]]>",
            ["ade"],
        ),
        (f"1 < 2 &#{'9' * 5_000};", ["1 < 2 \ufffd"]),
    ],
)
def test_parses_malformed_html_into_blocks(markup, blocks):
    assert [node.text for node in parse_html(markup) if node.text] == blocks


def test_removes_boilerplate_from_unseen_layouts(spark, model):
    texts = run_extraction(spark, LAYOUTS.values(), model)
    expected_overrides = {
        "an article in two parts": EXPECTED_TEXT.replace("See", f"{SECOND} See")
    }
    assert (
        dict(zip(LAYOUTS, texts))
        == dict.fromkeys(LAYOUTS, EXPECTED_TEXT) | expected_overrides
    )


def test_preserves_short_articles_and_boilerplate_like_content(spark, model):
    assert run_extraction(spark, EDGE_CASE_ARTICLES, model) == list(
        EDGE_CASE_ARTICLES.values()
    )


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        f"<p>{FIRST}" * 5_000,
        "<div>" * 3_000 + ARTICLE_HTML,
    ]
    assert run_extraction(spark, pages, model) == [
        "",
        "",
        "",
        " ".join([FIRST] * 5_000),
        EXPECTED_TEXT,
    ]


def test_extracts_held_out_pages_with_and_without_semantic_tags(
    spark, small_dir, model
):
    pages = [row.html for row in load(spark, small_dir, "pages").collect()]
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    )
    expected = [
        " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        for article in articles
    ]
    assert run_extraction(spark, pages, model) == expected
    plain_div_pages = [
        re.sub(r'(</?)(article|nav|footer|div class="ad")>', r"\1div>", page)
        for page in pages
    ]
    assert (
        np.mean(np.array(run_extraction(spark, plain_div_pages, model)) == expected)
        >= 0.9
    )


def test_supervised_training_corrects_prior_model_errors(spark):
    def make_labelled_page(seed):
        entries = [generate_text(30, f"{seed}.{i}") for i in range(3)]
        links = "".join(f"<div><a href=/>{entry}</a></div>" for entry in entries)
        return seed, f"<div>{links}</div><div>Home</div>", " ".join(entries)

    _, held_out_html, main_text = make_labelled_page(-1)
    labelled_df = table(
        spark,
        PAGE_SCHEMA,
        [*map(make_labelled_page, range(20)), (20, "<p>a", "b"), (21, "<p>a", None)],
    )
    assert run_extraction(spark, [held_out_html], PRIOR_MODEL) != [main_text]
    assert run_extraction(
        spark, [held_out_html], train_extractor(labelled_df, "main_text")
    ) == [main_text]
