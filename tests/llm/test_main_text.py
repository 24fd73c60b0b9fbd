"""Tests for main-text extraction. The HTML pages defined here are synthetic."""

import html
import random
import re
from itertools import combinations, product

import pytest

from tests.llm.support import PAGE_SCHEMA, prose, with_clashing_columns
from tests.support import assert_rows_equal, create_df
from topicmill.llm import queries
from topicmill.llm.main_text import Extractor
from topicmill.llm.min_cut import find_source_side

FIRST, SECOND, OTHER = (prose(seed, 30) for seed in range(3))
BODY = f"<p>{FIRST}</p><h2>Part</h2><p>Yes.<ul><li>one<li>two</ul><p>{SECOND} <a href=x>More</a> here.</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
EXPECTED_TEXT = f"Title {FIRST} Part Yes. one two {SECOND} More here."
LINKS = "".join(f"<li><a href='/{n}'>Link {n}</a></li>" for n in range(6))
COMMENTS = f"<article><p>{OTHER}</p></article>" * 9

TEMPLATES = {
    "semantic": f"<header><h1>Site</h1><p>{OTHER}</header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE}"
    f"<footer>Posted in News.</footer></article><section id=comments>{COMMENTS}</section></main>"
    f"<aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>",
    "classes": f"<div class='page has-sidebar'><div id=cookieBanner><p>{OTHER}</div><div class=site-header>Site</div>"
    f"<div class='entry-content tag-social'>{ARTICLE}<div class=share_bar>Share this.</div></div>"
    f"<div class=sidebar2><p>{OTHER}</p></div><div class=comment-list><p>{OTHER}</p></div></div>",
    "nameless": f"<div class=x1><ul>{LINKS}</ul></div><div class=x2><div class=x3>{ARTICLE}</div>"
    f"<div class=x4><div><b>Ann</b><p>{OTHER}</p></div></div></div><div class=x5>All rights reserved.</div>",
    "nameless sections": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><section>"
    + BODY.replace("<h2>", "</section><section><h2>")
    + f"</section></div><div>{f'<div><p>{OTHER}</p></div>' * 8}</div>",
    "loose text": f"<div>{LINKS}</div><div><h1>Title</h1>{FIRST}<h2>Part</h2>Yes.<br>one<br>two<br>{SECOND} More here."
    "</div><div>All rights reserved.</div>",
    "misleading class": f"<article class='post comments-open'>{ARTICLE}</article><div id=comments>{COMMENTS}</div>",
    "titled parts": f"<div><h1 class=entry-title>Title</h1><div class=entry-content>{BODY}</div></div><p>{OTHER}",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td colspan=2>All rights reserved.</table>",
    "wrapping form": f"<form><div class='layout sidebar-left'><nav>{LINKS}</nav>"
    f"<article>{ARTICLE}</article></div></form>",
    "own header": f"<article><header><h1><a href=/>Title</a></h1></header><div class=post-body>{BODY}</div></article>",
    "title outside": f"<main><h1>Title</h1><article>{BODY}</article><div><p>{OTHER}</p></div></main>",
    "teasers": f"<article>{ARTICLE}<ul>{LINKS}</ul></article><div><article><h2>Next</h2><p>{OTHER}</p></article></div>",
    "interrupted": "<article>"
    + ARTICLE.replace(
        "<h2>",
        f"<div class=ad>{OTHER}</div><form><p>Join!<input></form><script>a='</p>'</script><h2>",
    )
    + f"<p hidden>{OTHER}</p><div style='display: none'>{OTHER}</div><!-- {OTHER} --><button>Like</button></article>",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def extractor(request, spark, sample):
    pages_df = spark.read.parquet(f"{sample.path}/pages.parquet")
    return Extractor() if request.param == "prior" else Extractor.fit(pages_df)


def test_min_cut_matches_brute_force_labelling():
    rng = random.Random(0)
    for _ in range(300):
        terminals = [rng.randint(-6, 6) for _ in range(rng.randrange(8))]
        edges = [
            (*pair, rng.randint(0, 5))
            for pair in combinations(range(len(terminals)), 2)
            if rng.random() < 0.5
        ]

        def compute_cost(labels):
            cut_capacity = sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            )
            return cut_capacity - sum(
                terminal for terminal, label in zip(terminals, labels) if label
            ), sum(labels)

        assert tuple(find_source_side(terminals, edges)) == min(
            product((False, True), repeat=len(terminals)), key=compute_cost
        )


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_article_from_each_template(extractor, name):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{TEMPLATES[name]}"
    assert extractor.main_text(page.encode()) == EXPECTED_TEXT


def test_handles_html_entities_whitespace_and_inline_markup(extractor):
    page = "<article><p> a&amp;lt;b\n\t&#233;&nbsp;&#x1F600; un<b>bro</b>ken<br>next &nope; 1 < 2</p>tail<p>é</article>"
    assert (
        extractor.main_text(page.encode())
        == "a&lt;b é 😀 unbroken next &nope; 1 < 2 tail é"
    )


def test_extracts_articles_from_sample_data(spark, sample):
    def extract_article(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in sample.rows("pages")
    ]
    assert_rows_equal(queries.main_texts(spark, sample.path), expected)


def test_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        "</p></div><![if x]><![bad <a <": "",
        f"<nav>{LINKS}</nav><div class=cookie-notice><p>{OTHER}</p></div><footer>{OTHER}</footer>": "",
        FIRST: FIRST,
        f"<p>{FIRST}<a hre": FIRST,
        f"<p>{FIRST}<!-- <p>{OTHER}": FIRST,
        "<div>" * 30_000 + f"<p>{FIRST}": FIRST,
        "<article>" + "<p><b>Line 😀." * 30_000: " ".join(["Line 😀."] * 30_000),
    }
    all_rows = [
        (None if n % 2 else n, None if n % 3 else "u", page)
        for n, page in enumerate(expected_by_html)
    ] * 2
    for rows in (all_rows, []):
        pages_df = with_clashing_columns(
            create_df(spark, rows, PAGE_SCHEMA)
        ).withColumnRenamed("score", "text")
        expected = [
            (*row[:2], expected_by_html[row[2]], len(expected_by_html[row[2]]))
            for row in rows
        ]
        assert_rows_equal(Extractor.fit(pages_df).extract(pages_df), expected)
