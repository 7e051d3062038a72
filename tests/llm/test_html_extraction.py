"""Tests for HTML main-text extraction. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest

from repotide.llm import queries
from repotide.llm.corpus import read_corpus
from repotide.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.support import PAGES_SCHEMA, make_df, generate_text
from tests.support.compare import collect_sorted_rows

LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
COMMENTS_HTML = "".join(
    f'<div><a href="/u">ann</a><p>{generate_text(n, 90)}</p></div>' for n in range(6)
)
NOTE = generate_text(50, 14)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOTE}</header><nav><ul>{LINKS}</ul></nav><main><article>
        <header>HEAD</header>BODY<aside>{NOTE}</aside></article>
        <section id="comments">{COMMENTS_HTML}</section></main><footer>{NOTE}</footer>""",
    "classes": f"""<div class="cookieBanner"><p>{NOTE}</div><div class="page with-sidebar">
        <div class="post">HEAD<div class="text has-ads">BODY<div class="ad">{NOTE}</div></div></div>
        <div class="sidebar"><p>{NOTE}</div></div><div class="comment-list">{COMMENTS_HTML}</div>""",
    "nameless": f"""<div><ul>{LINKS}</ul></div><div>{NOTE}</div><div><div>HEADBODY
        <ul>{LINKS}</ul></div><div><ul>{LINKS}</ul>{NOTE}</div></div><div>{NOTE}</div>""",
    "nameless chatter": f"""<div><ul>{LINKS}</ul></div><div>HEADBODY</div><div>{COMMENTS_HTML}</div>""",
    "table in a form": f"""<form><table><tr><td><ul>{LINKS}</ul><td>HEADBODY
        <tr><td>{NOTE} <a href="/">home</a></table><input><button>Go</button></form>""",
    "headline apart": f"""<header><h1>Site</h1></header><main><header>HEAD</header>
        <section>BODY</section></main><footer>{NOTE}</footer>""",
    "bare": "HEADBODY",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("lengths", [[60], [40, 2, 300, 1, 25], [2000, 3]], ids=str)
def test_extracts_article_without_boilerplate(layout, lengths):
    title = "The headline"
    paragraphs = [generate_text(100 + n, n_words) for n, n_words in enumerate(lengths)]
    body = "".join(f"<p>{text}</p>\n" for text in paragraphs)
    page = LAYOUTS[layout].replace("HEAD", f"<h1>{title}</h1>").replace("BODY", body)
    assert extract_page_text(page).split("\n") == [title, *paragraphs]


@pytest.mark.parametrize("paragraphs", [1, 5])
def test_merges_article_sections_that_meet_threshold(paragraphs):
    first = [generate_text(1, 200)] * paragraphs
    second = [generate_text(2, 120)] * paragraphs
    sections = first, [f"<ul>{LINKS}</ul>"], ['<a href="#">Back</a> to top'], second
    page = "".join(
        f'<div class="part"><p>{"<p>".join(section)}</div>' for section in sections
    )
    assert extract_page_text(page).split("\n") == first + second


@pytest.mark.parametrize(
    "layout",
    [
        "<div>ONE</div><div>TWO</div>",
        '<div class="lead">ONE</div><div class="rest">TWO</div>',
        "<div><div>ONE</div></div><section><div>TWO</div></section>",
        "<article>ONE</article><div>TWO</div>",
        "<article>ONE</article><article>TWO</article>",
    ],
)
@pytest.mark.parametrize("paragraphs", [1, 5])
def test_merges_sections_regardless_of_tag_or_class(layout, paragraphs):
    first = [generate_text(1, 200)] * 5
    second = [generate_text(2, 120)] * paragraphs
    sections = layout.replace("ONE", "<p>" + "<p>".join(first)).replace(
        "TWO", "<p>" + "<p>".join(second)
    )
    page = f"<ul>{LINKS}</ul>{sections}<div>{COMMENTS_HTML}</div><div>{NOTE}</div>"
    assert extract_page_text(page).split("\n") == first + second


def test_keeps_headline_after_leading_section():
    lead = generate_text(1, 120)
    body = [generate_text(2, 200)] * 5
    page = f"""<ul>{LINKS}</ul><div><p>{lead}</div><main><header><h1>The headline</h1></header>
        <section><p>{"<p>".join(body)}</section></main>"""
    assert extract_page_text(page).split("\n") == [lead, "The headline", *body]


def test_converts_article_markup_to_plain_text():
    page = """<title>no</title><script>"</p>no"</script><style>p{}</style><![odd]><article>
        <h2 id="related-work">A &amp; B&#33;</h2><!-- no --><p><b>un</b>broken \n\t <i>words<br>
        next&nbsp;line<p>see <a href="/">this</a>, &lt;b&gt;<span hidden>no</span><p> </p>
        <ul><li>one<li>two</ul>loose<form><p>no</form><blockquote>said</blockquote></article>"""
    expected = [
        "A & B!",
        "unbroken words",
        "next line",
        "see this, <b>",
        "one",
        "two",
        "loose",
    ]
    assert extract_page_text(page).split("\n") == [*expected, "said"]


def test_parses_random_malformed_html():
    rng = random.Random(0)
    tags = "<p> </p> <div> </div> <a/href> </a> <li> <td> <h1> <nav> <form> <main> <br> <svg/>"
    fragments = [
        *tags.split(),
        "<!--",
        "<![",
        "<",
        "&#xD800;",
        "&#" + "9" * 5000,
        "text",
        " ",
    ]
    for _ in range(1000):
        lines = (
            extract_page_text("".join(rng.choices(fragments, k=25)))
            .encode()
            .decode()
            .splitlines()
        )
        assert all(line and line == " ".join(line.split()) for line in lines)


def test_edge_case_rows(spark):
    lines = [generate_text(n, 20) for n in range(10_000)]
    rows = [
        (None, "u", "plain 😀"),
        (1, None, None),
        (2, "u", ""),
        *[(3, "u", f"<ul>{LINKS}</ul>")] * 2,
        (4, "u", "<div>" * 20_000 + "deep"),
        (5, "u", "<p>" + "<p>".join(lines)),
    ]
    texts = ["plain 😀", "", "", "", "", "deep", "\n".join(lines)]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    assert (
        collect_sorted_rows(extract_main_text(make_df(spark, rows, PAGES_SCHEMA)))
        == expected
    )
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).count() == 0


def test_query_extracts_articles_from_sample_pages(spark, sample_tables):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    pages = collect_sorted_rows(
        read_corpus(spark, sample_tables, "pages"), "page_id", "html"
    )
    result = collect_sorted_rows(
        queries.html_extraction(spark, sample_tables), "page_id", "text"
    )
    assert result == [(page_id, extract_article_text(page)) for page_id, page in pages]
