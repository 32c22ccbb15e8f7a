"""Tests for main text extraction. The HTML pages are synthetic, and some are intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, check_and_collect, normalize_rows
from tidemere.llm.main_text import extract_main_text, main_text

FIRST_PARAGRAPH = "The harbour froze in January, and the ferries stayed in. Not even the pilots could recall such a winter."
SECOND_PARAGRAPH = "By March, the ice had gone. Traffic resumed slowly, one crossing a day, and the town went back to work."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Thaw</h2><p>{SECOND_PARAGRAPH}</p><ul><li>One<li>Two</ul><blockquote><p>Cold</blockquote><p>End</p>"
EXPECTED_ARTICLE = "\n\n".join(
    ["Title", FIRST_PARAGRAPH, "Thaw", SECOND_PARAGRAPH, "One", "Two", "Cold", "End"]
)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}, more.</a></li>'
        for number in range(20)
    )
    + "</ul>"
)
COMMENT_PARAGRAPHS = (
    "<p>Well, I was there, and it was colder than that. Much colder, in fact; ask anyone. Honestly!</p>"
    * 8
)
COMMENT_THREAD = (
    "<div><h3>Readers</h3>"
    + f'<div class="r"><b>A reader</b><p>{FIRST_PARAGRAPH}</p></div>' * 30
    + "</div>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article><h1>Title</h1>{BODY}</article></main>"
    f"<aside>{COMMENT_PARAGRAPHS}</aside><footer>{COMMENT_PARAGRAPHS}</footer>",
    "named": f'<div id="menu">{LINKS}</div><div class="cookie-notice">{COMMENT_PARAGRAPHS}</div><div class="post"><h1>Title</h1>'
    f'<div class="text">{BODY}</div></div><div id="comments">{COMMENT_PARAGRAPHS}</div>',
    "nameless": f'<div class="k">{LINKS}</div><div class="m"><p>Open daily.</p></div>'
    f'<div class="x"><h1>Title</h1>{BODY}</div>'
    f'<div class="q"><h3>More</h3>{LINKS}</div><div class="z"><p>All rights reserved.</p></div>',
    "flat": f"<div>{LINKS}</div><h1>Title</h1>{BODY}<div>All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td class=main><h1>Title</h1>{BODY}<td>Weather: fine</table>",
    "wrapped in a form": f'<form><div class="with-sidebar"><div><h1>Title</h1>{BODY}</div>'
    '<div class="sidebar">Hi.</div></div></form>',
    "clutter inside": '<article><header><h1><a href="/">Title</a></h1><p>By someone</p></header>'
    f'<div class="ad">{COMMENT_PARAGRAPHS}</div>{BODY}{LINKS}<form><p>Write to us.</p></form><p hidden>No</p>'
    f'<section class="comments"><article>{COMMENT_PARAGRAPHS}</article></section></article>',
    "nameless comments": f"<article><h1>Title</h1>{BODY}</article><div><div>{COMMENT_PARAGRAPHS}</div></div>",
    "nameless story and comments": f'<div class="x"><h1>Title</h1>{BODY}</div>{COMMENT_THREAD}',
    "comments within main": f'<main><div class="x"><h1>Title</h1><div>{BODY}</div></div>{COMMENT_THREAD}</main>',
    "names in camel case": f'<div class="cookieBar">{COMMENT_PARAGRAPHS}</div><div><h1>Title</h1>{BODY}'
    f'<div id="UserComments">{COMMENT_PARAGRAPHS}</div></div><div class="sideBar">{COMMENT_PARAGRAPHS}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head>'
    assert (
        main_text(
            f"<!DOCTYPE html><html>{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}</body></html>"
        )
        == EXPECTED_ARTICLE
    )


def test_similar_article_sections_are_not_treated_as_comment_thread():
    sections = f'<div class="part"><h3>Thaw</h3><p>{SECOND_PARAGRAPH}</p></div>' * 3
    page = f'<main><div class="start"><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div>{sections}</main>'
    assert main_text(page) == "\n\n".join(
        ["Title", FIRST_PARAGRAPH, FIRST_PARAGRAPH, *["Thaw", SECOND_PARAGRAPH] * 3]
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x41;&nbsp;&amp;amp; &bogus;</p>",
            "a&b <p> éA &amp; &bogus;",
        ),
        (
            "<p> one\n\t two<br>three <b>f</b>our <a href='/a>b'>five</a> 1 < 2 </p>",
            "one two three four five 1 < 2",
        ),
        (
            "<article><p><b>Unclosed.<br><P>Next.</div></article><footer>No",
            "Unclosed.\n\nNext.",
        ),
        (
            f'<div class="ad">{FIRST_PARAGRAPH}</div><article><h1>A</h1><p>b</p></article><div>{SECOND_PARAGRAPH}</div>',
            "A\n\nb",
        ),
        (f"<nav>{LINKS}</nav><footer>{FIRST_PARAGRAPH}</footer>", ""),
        ("Just text.", "Just text."),
        ("<p>Cut off <a href='x", "Cut off"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\N{REPLACEMENT CHARACTER}"),
        (
            '<p>a <span hidden><span>b</span> c</span> d <a class="textAd" href="/">e</a>f</p>',
            "a d f",
        ),
        (
            '<body hidden><p>a <img class="ad">b <i style="display: none">c<p>d <b class="lead">e',
            "a b\n\nd e",
        ),
    ],
    ids=range(10),
)
def test_handles_html_entities_whitespace_and_malformed_markup(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize(
    "part",
    [
        "<div>x.",
        "<a ",
        "</p>x",
        "<li><div>",
        "<!--",
        "<x y='",
        "<script>",
        "<h1>x",
        "<",
    ],
)
def test_runs_in_linear_time_on_pathological_input(part):
    start_time = time.process_time()
    main_text(part * 30_000)
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &x.",
                "<a href>",
                *"<p> <h1> <article> </article> <li> <nav>".split(),
            ]
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_edge_case_rows_and_empty_table(spark):
    schema = "page_id long, html string, text int"
    rows = [
        (1, None, 0),
        (2, "", 0),
        (None, "<p>a", 0),
        (3, "<p>b", 0),
        (3, "<p>b", 0),
        (4, f"<p>{FIRST_PARAGRAPH}" * 20_000, 0),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    extracted_df = extract_main_text(documents(spark, rows, schema))
    assert normalize_rows(
        check_and_collect(extracted_df, "page_id", "text")
    ) == normalize_rows(expected)
    assert (
        check_and_collect(extract_main_text(documents(spark, [], schema)), "text") == []
    )
