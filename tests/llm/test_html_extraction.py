"""Tests for main text extraction from HTML. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from viewmill.llm.dom import ARTICLE, ParsedPage
from viewmill.llm.html_extraction import extract_main_text, fit_extractor
from viewmill.llm.tree_model import FRAME, Trees

LABELLED_PAGES_SCHEMA = "html string, text string"


def labelled_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def generate_block() -> str:
        return generate_text(rng.getrandbits(32), rng.choice((2, 8, 40)))

    blocks = [generate_block() for _ in range(rng.choice((2, 4, 9, 120)))]
    article_parts = [f"<p>{block}</p>" for block in blocks[1:]]
    article_parts.insert(
        rng.randint(0, len(article_parts)),
        rng.choice(("", f'<div class="ad-slot"><p>{generate_block()}</p></div>')),
    )
    start_tag, end_tag = rng.choice(
        (
            ("<article>", "</article>"),
            ('<div class="post">', "</div>"),
            ("<div>", "</div>"),
        )
    )
    boilerplate = [
        f'<nav><ul><li><a href="/">{generate_block()}</a><li><a href="/">{generate_block()}</a></ul></nav>',
        f"<aside><p>{generate_block()}</p></aside>",
        f'<div id="comments"><div><p>{generate_block()}</p></div><div><p>{generate_block()}</p></div></div>',
        f"<footer>{generate_block()}</footer>",
    ]
    body = [
        *rng.sample(boilerplate, rng.randint(1, 4)),
        f"{start_tag}<h1>{blocks[0]}</h1>{''.join(article_parts)}{end_tag}",
    ]
    rng.shuffle(body)
    return f"<html><body>{''.join(body)}</body></html>", "\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark) -> np.ndarray:
    return fit_extractor(
        table(
            spark,
            LABELLED_PAGES_SCHEMA,
            [*map(labelled_page, range(150)), (None, "x"), ("<p>x", None)],
        )
    )


def test_sum_product_marginals_match_brute_force():
    parent = np.array([-1, 0, 0, 2, 2, -1, 5])
    depth = np.array([0, 1, 1, 2, 2, 0, 1])
    scores = np.random.default_rng(0).normal(size=(7, 3, 3))
    expected = np.zeros(scores.shape)
    for states in map(np.array, product(range(3), repeat=7)):
        indices = np.arange(7), np.where(parent < 0, FRAME, states[parent]), states
        expected[indices] += np.exp(scores[indices].sum())
    assert Trees(parent, depth).edge_marginals(scores) == pytest.approx(
        expected / expected[0].sum()
    )


def test_held_out_pages_are_extracted_exactly(spark, model):
    pages_df = table(
        spark, "html string, wanted string", map(labelled_page, range(1000, 1100))
    )
    assert (
        extract_main_text(pages_df, model)
        .filter("text = wanted AND n_chars = length(wanted)")
        .count()
        >= 97
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\tb <b>c</b><i> d</i>e </p>", ["a b c de"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F3AC; &copy 1 < 2",
            ["<b> &amp; é🎬 © 1 < 2"],
        ),
        pytest.param(
            f"<p>a&#{'9' * 5000};b&#{'0' * 5000}233;&#000000000;",
            ["a\ufffdbé\ufffd"],
            id="long references",
        ),
        ("<p><b>one<br><p>two</b> too</p></p>three", ["one", "two too", "three"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c</p> -->seen',
            ["seen"],
        ),
        (
            '<p>a<span hidden>b</span>c</p><div style="display: none"><p>d</div><button>e</button>',
            ["ac"],
        ),
        (
            '<table><tr><td>a<td title="x>y">b<tr><td>c</table><![if x]>d',
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_html_parsing_matches_browser_behaviour(html, blocks):
    assert list(ParsedPage(html).texts.values()) == blocks


def test_boilerplate_like_classes_and_ids_do_not_drop_text(spark, model):
    blocks = [generate_text(n, n_words) for n, n_words in enumerate((5, 40, 40, 3, 40))]
    template = "<div {}><article {}><h1>%s</h1><p>%s<p>%s<section {}><h2 {}>%s</h2><p>%s</section></article></div>"
    attributes = [
        (0, "class='page comments-open'"),
        (1, "class='post has-comments tag-menu'"),
        (3, "id=shareholders"),
    ]
    attributes += [
        (2, f"id={topic}") for topic in ("research", "naval-history", "discussion")
    ]
    baseline, *variants = (
        template.format(*(attribute * (i == position) for i in range(4)))
        % tuple(blocks)
        for position, attribute in [(0, ""), *attributes]
    )
    assert all(
        node[3] in (0, ARTICLE) for html in variants for node in ParsedPage(html).nodes
    )
    actual = extract_main_text(
        table(spark, "html string", zip([baseline, *variants])), model
    ).collect()
    assert [row.text for row in actual] == ["\n".join(blocks)] * 7


def test_handles_edge_case_pages(spark, model):
    paragraphs = [generate_text(n, 8) for n in range(3000)]
    template = "<footer>end</footer><article><h1>Title 🎬</h1><p>{}"
    html_pages = [
        None,
        "",
        "<",
        "<nav><a href=x>Home</a></nav>",
        template.format("<p>".join(paragraphs)),
        "<div>" * 5000,
    ]
    html_pages += [template.format("cut off <a")] * 2
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, html string", enumerate(html_pages)),
        "TEXT",
        "n_chars",
    )
    actual = extract_main_text(pages_df, model).orderBy("page_id").collect()
    assert [actual[n].text for n in (0, 1, 3, 4, 5)] == [
        "",
        "",
        "",
        "\n".join(["Title 🎬", *paragraphs]),
        "",
    ]
    assert actual[6].text == actual[7].text and actual[6].text.startswith(
        "Title 🎬\ncut off"
    )
    assert all(row.n_chars == len(row.text) and row["a.b"] == "mine" for row in actual)


def test_empty_input_extracts_no_rows_and_raises_on_fit(spark, model):
    assert (
        extract_main_text(table(spark, LABELLED_PAGES_SCHEMA, []), model).collect()
        == []
    )
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(table(spark, LABELLED_PAGES_SCHEMA, []))
