"""Tests for main text extraction from synthetic HTML layouts and the sample pages."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    main_text,
)
from riskloom.sources.tables import read_table
from tests.llm import support

RNG = random.Random(0)
BLOCKS = [
    "A title",
    support.random_text(RNG, 60),
    "Short.",
    support.random_text(RNG, 80),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = TITLE + BODY
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
BOILERPLATE_TEXT = support.random_text(RNG, 25)
LONG_COMMENT_TEXT = support.random_text(RNG, 300)
COMMENTS_HTML = (
    f'<div><a href="/u">reader</a><span>today</span><div><p>{BOILERPLATE_TEXT}</p></div></div>'
    * 4
)

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f"</main><aside><p>{BOILERPLATE_TEXT * 9}</p></aside><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f'<div id="cookieNotice">{BOILERPLATE_TEXT * 9}</div><div class="page has-sidebar"><div>{ARTICLE_HTML}'
    f'<div class="ad-slot">{BOILERPLATE_TEXT}</div><section id="comments">{COMMENTS_HTML * 5}</section></div>',
    "unnamed": f'<div class="a">{LINKS}</div><div class="b">We use cookies.</div><div class="c">'
    f'{ARTICLE_HTML}</div><div class="d">{COMMENTS_HTML}</div><div class="e">{LINKS}{BOILERPLATE_TEXT}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "divided": f'<div>{LINKS}</div><h1>{BLOCKS[0]}</h1><div class="part"><p>{BLOCKS[1]}'
    f'<p>{BLOCKS[2]}</div><div>{LINKS}</div><div class="part">{BLOCKS[3]}<br>{BLOCKS[4]}</div>',
    "furnished article": f"<form><article><header><h1>{BLOCKS[0]}</h1>by someone</header>"
    f"{ARTICLE_HTML.partition('</h1>')[2]}{LINKS}<form><label>Mail</label></form><p hidden>{BOILERPLATE_TEXT}</p>"
    '<script>document.write("</p><p>no")</script><style>p{}</style><!-- no --></article></form>',
    "wrapped": f'<nav>{LINKS}</nav><form><div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{BOILERPLATE_TEXT * 20}</p></div></div></form>',
    "bare": f"<title>Other words</title>{ARTICLE_HTML}",
    "state of the article": f'<nav>{LINKS}</nav><article class="comments-open">{ARTICLE_HTML}</article>',
    "state of the page": f'<div class="menu-closed cookie-accepted"><nav>{LINKS}</nav><div>{ARTICLE_HTML}'
    f"</div><footer>{BOILERPLATE_TEXT}</footer></div>",
    "site name as a headline": f"<form><header><h1>Site</h1></header><div>{ARTICLE_HTML}</div></form>",
    "advert with a headline": f'<div class="promo"><h1>Sale</h1>{BOILERPLATE_TEXT}</div>'
    f"<article><h2>{BLOCKS[0]}</h2>{BODY}</article>",
    "comments as nested articles": f"<article>{ARTICLE_HTML}<section><h2>What readers say</h2>"
    f"<article><p>{LONG_COMMENT_TEXT}</p><article><p>{BOILERPLATE_TEXT}</p></article></article></section></article>",
    "comment as a later article": f"<main><article>{ARTICLE_HTML}</article><article><p>{LONG_COMMENT_TEXT}</article>",
    "teaser as the only article": f'<div class="x">{ARTICLE_HTML}</div><div class="y"><article>'
    f'<h3><a href="/x">Other</a></h3><p>{BOILERPLATE_TEXT}</p></article></div>',
    "long unnamed comment": f'<div class="a">{ARTICLE_HTML}</div><div class="b"><div><p>{LONG_COMMENT_TEXT}</p></div>',
    "long unnamed notice": f'<div class="a"><p>{LONG_COMMENT_TEXT}</p></div><div class="b">{ARTICLE_HTML}</div>',
    "header of a post": f'<div><div class="post-header">{TITLE}by me</div><div>{BODY}</div></div>',
    "header in main": f"<nav>{LINKS}</nav><main><header>{TITLE}</header>{BODY}</main>",
    "links under the title": f'<div>{TITLE}<div class="share">{LINKS}</div><div>{BODY}</div></div>',
    "paragraphs as divs": f"<div>{LINKS}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Imprint",
    "sections": f'<main>{TITLE}<section class="a"><p>{BLOCKS[1]}</section><section class="b"><p>'
    f"{BLOCKS[2]}</section><section><p>{BLOCKS[3]}<p>{BLOCKS[4]}</section></main><div>{BOILERPLATE_TEXT}",
    "ids made from titles": f'<article>{TITLE}<p>{BLOCKS[1]}<section id="social-history">'
    f'<h2 id="related-work">{BLOCKS[2]}</h2><p>{BLOCKS[3]}</section><p>{BLOCKS[4]}'
    f'<section id="related-posts">{BOILERPLATE_TEXT}</section></article>',
    "furniture by role": f'<article>{ARTICLE_HTML}<div aria-hidden="true">{BOILERPLATE_TEXT}</div>'
    f'<div role="search">{BOILERPLATE_TEXT}</div><div role="alertdialog">{BOILERPLATE_TEXT}</div></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_layout(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n") == BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;\n\tb&#233; &lt;i&gt; <b>c</b>d </p>", "a & bé <i> cd"),
        ("<p><b>one<br><p>two", "one\ntwo"),
        (
            '<p>Read <a href="/x">this</a> first.<p><a href="/y">More</a>',
            "Read this first.\nMore",
        ),
        (
            f'<div class="x">{BOILERPLATE_TEXT}</div><article><h1>Of all.</h1></article>',
            "Of all.",
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav>", ""),
    ],
)
def test_splits_blocks_and_normalizes_text(page, text):
    assert main_text(page) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <td> <![ <!-- < & <a href <li> x".split()
HTML_FRAGMENTS += "<h1> </h1> <h2> <article> </article> <section> <main> <form> <header> </header>".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = main_text(" ".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), 1) == pytest.approx([2, 2, 2])
    smoothed = gaussian_smooth(np.array([0, 0, 4, 0, 0, 0, 5, 5, 1, 5, 5.0]), 1)
    assert (smoothed >= cluster_threshold(smoothed)).tolist() == [False] * 6 + [
        True
    ] * 5


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 5000 + "<p>語 &amp; 😀</p>" * 20_000
    rows = [(1, None), (None, ""), (2, ARTICLE_HTML), (2, ARTICLE_HTML), (3, long_page)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string")
    actual = extract_main_text(
        support.with_conflicting_columns(pages_df, "text")
    ).collect()
    expected_texts = ["", "", *2 * ["\n".join(BLOCKS)], "\n".join(["語 & 😀"] * 20_000)]
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected_texts
    ]
    support.assert_conflicting_columns_preserved(actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_on_sample_data(spark, data_dir):
    expected = {}
    for page in read_table(spark, data_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = re.split(r"</?(?:h1|p|br)>", article.replace("<b>", ""))
        blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page.page_id] = "\n".join(filter(None, blocks))
    assert {
        r.page_id: r.text for r in queries.page_texts(spark, data_dir).collect()
    } == expected
