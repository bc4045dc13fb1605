"""Test article extraction and boilerplate removal on semantic, generic and malformed HTML.

All pages in this module are synthetic.
"""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexloom.llm import main_text, queries, tables
from tests.llm.support import (
    collect_by_id,
    make_pages_df,
    generate_prose,
    with_conflicting_columns,
)

PARAGRAPHS = [
    generate_prose(60, 1),
    "Ok.",
    generate_prose(90, 2),
    generate_prose(40, 3),
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = " ".join(["Title", *PARAGRAPHS])
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
UNRELATED_TEXT = generate_prose(30, 9)
COMMENTS = f"<div><a href='/u'>someone</a><p>{UNRELATED_TEXT}</p></div>" * 12
DATED_COMMENTS = (
    f"<li class='x7'><b>someone</b> <time>2 May</time><p>{UNRELATED_TEXT}</p></li>" * 40
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header><h1>Title</h1></header>{BODY}<aside>{UNRELATED_TEXT}</aside><footer>{UNRELATED_TEXT}</footer>
        </article><section id="comments">{COMMENTS}</section><form><p>{UNRELATED_TEXT}</p></form></main>""",
    "named": f"""<div class="cookie-notice">{UNRELATED_TEXT}</div><div class="page has-sidebar">
        <div class="post"><h1>Title</h1><div class="adSlot">{UNRELATED_TEXT}</div>{BODY}</div>
        <div id="sidebar"><p>{UNRELATED_TEXT}</p></div><div class="comment-list">{COMMENTS}</div></div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div>{UNRELATED_TEXT}</div>
        <div><h1>Title</h1>{BODY}<ul>{LINKS}</ul></div><div>{UNRELATED_TEXT} <a href="/">Terms</a></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><b>Title</b><br>{"<br><br>".join(PARAGRAPHS)}
        <tr><td><a href="/">Home</a> | <a href="/a">About</a></table>""",
    "split": f"""<ul>{LINKS}</ul><div><h1>Title</h1><div class="text"><p>{PARAGRAPHS[0]}<p>Ok.</div>
        <ul>{LINKS}</ul><div class="text"><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div>""",
    "wrapped": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div><button>Go</button></form>",
    "outweighed": f"<ul>{LINKS}</ul><article><h1>Title</h1>{BODY}</article><div>{COMMENTS * 9}",
    "bare": f"<h1>Title</h1>{BODY}",
    "long thread": f"<div><h1>Title</h1>{BODY}</div><div><h2>Your say</h2>{COMMENTS * 9}</div>",
    "dated thread": f"<div><h1>Title</h1>{BODY}<h3>40 thoughts</h3><ol>{DATED_COMMENTS}</ol></div>",
    "thread inside": f"<article><h1>Title</h1>{BODY}<section><h2>Your say</h2>{COMMENTS}</article>",
    "nested articles": f"<article><h1>Title</h1>{BODY}"
    + f"<article><p>{UNRELATED_TEXT}</article>" * 3,
    "site name": f"<div><h1>Site</h1><ul>{LINKS}</ul></div><div><h2>Title</h2>{BODY}</div>",
    "two headlines": f"<div><h1>Site</h1><div><h1>Title</h1>{BODY}</div><div>{UNRELATED_TEXT}</div></div>",
    "entry header": f"""<div class="site-header"><h1>Site</h1></div><div class="post">
        <div class="entry-header"><h1>Title</h1></div><div class="entry">{BODY}</div></div>""",
    "main header": f"<nav>{LINKS}</nav><main><header><h1>Title</h1></header><div>{BODY}</div>",
    "halves": f"""<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{PARAGRAPHS[0]}<p>Ok.</div>
        <ul>{LINKS}</ul><div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div>""",
    "short section": f"""<ul>{LINKS}</ul><main><h1>Title</h1><section><p>{PARAGRAPHS[0]}</section>
        <section><p>Ok.</section><section><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</section></main>""",
    "long notice": f"<div>{f'<p>{UNRELATED_TEXT}' * 12}</div><ul>{LINKS}</ul><div><h1>Title</h1>{BODY}",
    "state in class": f"<nav>{LINKS}</nav><article class='post comments-open'><h2>Title</h2>{BODY}",
}
TEASER = f"<h1>Elsewhere</h1><p>{UNRELATED_TEXT}</p>"
COMPETING_CONTENT_LAYOUTS = {
    "headline only": f"<article><h1>Title</h1></article><div class=body>{BODY}</div>",
    "hero": f"<article class=hero><h1>Title</h1></article><article>{BODY}</article>",
    "lead apart": f"""<article><h1>Title</h1><p>{PARAGRAPHS[0]}</article>
        <div class=body><p>Ok.<p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div>""",
    "teaser": f"<article>{TEASER}</article><article><h1>Title</h1>{BODY}</article>",
    "named teaser": f"<article class=teaser>{TEASER}</article><div><h1>Title</h1>{BODY}</div>",
    "teaser over h2": f"<article>{TEASER}</article><article><h2>Title</h2>{BODY}</article>",
    "linked teaser": f"""<article><h1><a href=/b>Elsewhere</a></h1><p>{UNRELATED_TEXT}</article>
        <div><h2>Title</h2>{BODY}</div>""",
    "teaser after": f"<div><h2>Title</h2>{BODY}</div><article>{TEASER}</article>",
}
TAGS = re.findall("<[^>]*>", "".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        "<head><title>Tab</title><style>p{}</style><script>x('</p><p>')</script></head>"
    )
    assert (
        main_text.extract_main_text(
            f"<html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("menu", ["", f"<nav>{LINKS}</nav>"], ids=["no links", "menu"])
@pytest.mark.parametrize("layout", COMPETING_CONTENT_LAYOUTS)
def test_selects_densest_block_regardless_of_first_headline_position(layout, menu):
    assert (
        main_text.extract_main_text(menu + COMPETING_CONTENT_LAYOUTS[layout]) == ARTICLE
    )
    assert (
        main_text.extract_main_text(
            f"{menu}<main>{COMPETING_CONTENT_LAYOUTS[layout]}</main>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("holder", ["article", "div"])
@pytest.mark.parametrize("order", [1, -1])
def test_keeps_both_denser_block_and_substantial_article_with_headline(holder, order):
    denser_block = (
        f"<{holder} class=x><h2>More</h2>{f'<p>{UNRELATED_TEXT}</p>' * 9}</{holder}>"
    )
    content = "".join(
        [f"<article><h1>Title</h1>{BODY}</article>", denser_block][::order]
    )
    expected = " ".join(re.sub("<[^>]*>", " ", content).split())
    assert main_text.extract_main_text(f"<nav>{LINKS}</nav>{content}") == expected


def test_prefers_short_article_over_long_link_list():
    page = f"<ul>{LINKS * 50}</ul><article><h1>Title</h1><p>Short.</p></article>"
    assert main_text.extract_main_text(page) == "Title Short."


@pytest.mark.parametrize("holder", ["article", "div"])
@pytest.mark.parametrize(
    "part",
    [
        f"<blockquote>{BODY}</blockquote>",
        f"<ul><li>Outer<ul>{f'<li>{UNRELATED_TEXT}' * 5}</ul></ul>",
        f"<ul>{f'<li><a href=/>Source</a><p>{UNRELATED_TEXT}</p>' * 5}</ul>",
        f"<table><tbody>{f'<tr><td><time>2 May</time><td>{UNRELATED_TEXT}' * 9}</tbody></table>",
        f"<section><h2><a href=#>Step</a></h2>{BODY}</section>" * 3,
        f"<h2 id=related-work>Related work</h2>{BODY}",
    ],
    ids=[
        "quotation",
        "nested list",
        "list of sources",
        "timetable",
        "sections",
        "heading id",
    ],
)
def test_keeps_short_blocks_next_to_larger_sibling(holder, part):
    content = f"<h1>Title</h1><p>Ok.</p>{part}<h2>End</h2><p>Bye.</p>"
    page = f"<ul>{LINKS}</ul><{holder}>{content}</{holder}><div>Ours. <a href=/>Terms</a></div>"
    assert main_text.extract_main_text(page) == " ".join(
        re.sub("<[^>]*>", " ", content).split()
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a&amp;b &lt;i&gt; &#x1F600;&eacute; &amp;amp;</p>", "a&b <i> 😀é &amp;"),
        (
            "<p> un<b>broken</b>\n\t word<br>next<!-- no --></p><p>block",
            "unbroken word next block",
        ),
        ("<p>see <a href='/x?a>b'>this</a> for more</p>", "see this for more"),
        (
            "<p>one <span class=ad><span>x</span>y</span>two<i hidden>z</i></p>",
            "one two",
        ),
        ("<![weird]><p>cut off</p><a hre", "cut off"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><footer>Only furniture</footer>", ""),
        (
            f"<nav>{LINKS}</nav><p>Short.</p><footer>Much more furniture</footer>",
            "Short.",
        ),
    ],
)
def test_text_is_decoded_and_normalised(page, text):
    assert main_text.extract_main_text(page) == text


def test_density_matches_published_formula():
    body, div, first_paragraph, *_ = nodes = main_text.compute_node_densities(
        f"<div><p>{'x' * 90}<a href=/>{'y' * 10}</a></p><p>{'z' * 100}</p></div>"
    )
    log_base = math.log(200 / 190 * 10 + 10 / 200 * 200 + math.e)
    assert div.density == pytest.approx(200 / 4 * math.log(200 / 10 * 4 / 1, log_base))
    assert div.density_sum == pytest.approx(first_paragraph.density + nodes[4].density)
    assert body.density_sum == div.density


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TAGS) | st.text("<>/!&; a")))
def test_normalises_whitespace_for_arbitrary_markup(parts):
    text = main_text.extract_main_text("".join(parts))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(300_000, 0)
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<div>" * 30_000 + "deep")]
    rows += [
        (4, "u", f"<p>{long_text.replace('. ', '.<p>')}"),
        *[(None, "u", "<p>😀")] * 2,
    ]
    pages_df = with_conflicting_columns(make_pages_df(spark, rows)).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    expected_texts = ["", "", "deep", long_text, "😀", "😀"]
    result = (
        main_text.with_main_text(pages_df).select("text", "n_chars", "score").collect()
    )
    assert result == [(text, len(text), "given") for text in expected_texts]
    assert main_text.with_main_text(make_pages_df(spark, [])).collect() == []


def test_extracts_article_element_from_sample_pages(spark, sample_dir):
    expected = {}
    for page_id, url, page in tables.read(spark, sample_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected[page_id] = (page_id, url, text, len(text))
    assert collect_by_id(queries.page_texts(spark, sample_dir)) == expected
