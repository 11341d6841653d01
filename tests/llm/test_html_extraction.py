"""Tests for HTML main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import numpy as np
import pytest

from tallyweir.llm import queries
from tallyweir.llm.decision_tree import Split, fit_decision_tree
from tallyweir.llm.html_blocks import split_blocks
from tallyweir.llm.html_extraction import extract_main_text, train_block_classifier
from tallyweir.llm.labelled_pages import generate_labelled_pages
from tallyweir.llm.tables import PAGES
from tests.llm import layouts
from tests.llm.corpus import collect_as_dict, generate_text

PARAGRAPHS = [
    " ".join(generate_text(n_words, seed=n_words).split())
    for n_words in (60, 3, 45, 90, 38)
]
ARTICLE = "<h1>A &amp; B</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS
)
MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)
BOILERPLATE = f"<p>{generate_text(30, seed=7)}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<section class=comments><article>{BOILERPLATE}</article></section></main>"
    f"<aside>{BOILERPLATE}</aside>",
    "classes": f"<div class=topNav>{MENU}</div><div class='page has-sidebar'><div class=entry>"
    f"{ARTICLE}<div class=ad-slot>{BOILERPLATE}</div></div><div id=sidebar>{BOILERPLATE}</div></div>",
    "unmarked": f"<div>{MENU}</div><div>We use cookies.</div><div>{ARTICLE}</div>"
    f"<div>{BOILERPLATE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{BOILERPLATE}{MENU}</table><div>© 2025</div>",
    "in a form": f"<form><div>{MENU}</div><div id=content>{ARTICLE}</div><p>Send it</p></form>",
    "named wrapper": f"<div class='layout sidebar-right'><div>{MENU}</div>"
    f"<div>{ARTICLE}</div></div>",
    "wrapped paragraphs": f"<div>{MENU}</div><div>"
    f"{ARTICLE.replace('<p>', '<div><p>').replace('</p>', '</p></div>')}</div><div>{MENU}</div>",
    "sections": f"<div>{MENU}</div><div><h1>A &amp; B</h1><section><p>{'<p>'.join(PARAGRAPHS[:2])}"
    f"</section><section><p>{'<p>'.join(PARAGRAPHS[2:])}</section></div><div>{BOILERPLATE}</div>",
    "unclosed": f"<title>T</title><script>x='<p>no</p>'</script><!-- <p>no --><article>{ARTICLE}"
    "<p hidden>no<div style='display: none'>no</div><![odd]><button>Like</button>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(generate_labelled_pages(spark))


def test_extracts_articles_from_unseen_layouts(table, tree):
    extracted = extract_main_text(
        table("name string, html string", list(LAYOUTS.items())), tree
    )
    assert collect_as_dict(extracted, "name", "text") == dict.fromkeys(
        LAYOUTS, "\n".join(["A & B", *PARAGRAPHS])
    )


@pytest.mark.parametrize("names", ["kept", "stripped", "misleading"])
def test_extraction_is_independent_of_css_class_names(table, tree, names):
    pages = [
        (layout, *layouts.render_page(layout, seed, names))
        for layout in layouts.LAYOUTS
        for seed in range(10)
    ]
    extracted = extract_main_text(
        table("layout string, html string, article string", pages), tree
    )
    assert [row.layout for row in extracted.collect() if row.text != row.article] == []


def test_root_and_most_splits_use_word_and_link_features(tree):
    def collect_features(node) -> list[str]:
        is_leaf = isinstance(node, bool)
        return (
            []
            if is_leaf
            else [
                node.feature,
                *collect_features(node.low),
                *collect_features(node.high),
            ]
        )

    uses_markup = [
        bool(re.search("heading|levels|doubts", name))
        for name in collect_features(tree)
    ]
    assert not uses_markup[0] and sum(uses_markup) < len(uses_markup) / 2


def test_detects_short_article_by_headline(table, tree):
    short_article = "<h1>Road closed</h1><p>It opens again on Monday.</p>"
    teaser = f"<article><h3><a href=/t>Read on</a></h3>{BOILERPLATE}</article>"
    pages = [
        (
            f"<div>{MENU}</div><div>{short_article}</div><div>{MENU}</div><div>Made by us since 2001</div>",
        ),
        (f"<main><article>{short_article}</article></main><div>{teaser * 3}</div>",),
    ]
    extracted = extract_main_text(table("html string", pages), tree)
    assert [row.text for row in extracted.collect()] == [
        "Road closed\nIt opens again on Monday."
    ] * 2


def test_exact_match_rate_on_held_out_pages(spark, tree):
    extracted = extract_main_text(generate_labelled_pages(spark, seed=99), tree)
    assert extracted.selectExpr("avg(int(text = main_text))").first()[0] >= 0.95


def test_query_returns_article_of_each_sample_page(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_as_dict(PAGES.load(spark, sample_dir), "page_id", "html")
    expected = {
        page_id: (extract_article(page), len(extract_article(page)))
        for page_id, page in pages.items()
    }
    assert (
        collect_as_dict(
            queries.main_texts(spark, sample_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_split_blocks_merges_inline_text_and_computes_link_density():
    blocks = split_blocks(
        "<p> a<b>b</b>\n c&#233;&nbsp;<a href=x>link</a><br>z<div>next</div>"
    )
    assert [block[:3] for block in blocks] == [
        ("ab cé link z", 4, 4 / 9),
        ("next", 1, 0.0),
    ]


def test_edge_case_pages(table, tree):
    long_page = "<article>" + f"<p>{PARAGRAPHS[0]}" * 5000
    nested_page = "<div>" * 20_000 + "deep 😀"
    pages = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "<"),
        (3, long_page),
        (4, nested_page),
        (5, "<p></p>"),
    ]
    schema = "page_id bigint, html string, text int, blocks int"
    extracted = extract_main_text(
        table(schema, [(*page, 0, 7) for page in pages]), tree
    )
    assert extracted.count() == len(pages)
    assert collect_as_dict(
        extracted.where("page_id IS NOT NULL"), "page_id", "n_chars", "blocks"
    ) == {
        1: (0, 7),
        2: (0, 7),
        3: (5000 * (len(PARAGRAPHS[0]) + 1) - 1, 7),
        4: (6, 7),
        5: (0, 7),
    }
    assert extract_main_text(table(schema, []), tree).count() == 0


def test_tree_splits_at_label_boundary_and_keeps_all_blocks_without_training_data(
    table,
):
    values = np.arange(20.0)
    assert fit_decision_tree({"x": values, "noise": values % 2}, values > 7) == Split(
        "x", 7.5, False, True
    )
    assert (
        train_block_classifier(table("html string, main_text string", [("<p>a", None)]))
        is True
    )
