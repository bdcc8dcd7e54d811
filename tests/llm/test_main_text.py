"""Tests for article extraction, using synthetic pages, some deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoppulse.llm.html_blocks import extract_text_blocks
from shoppulse.llm.main_text import extract_article_text

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday, after weeks of repairs. " * 3
    + "Traders were relieved."
)
SECOND_PARAGRAPH = (
    "Ferries, however, will run less often until spring. " * 4 + "Tickets stay valid."
)
COMMENT_TEXT = "I disagree, and so does everyone I know. " * 5
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(8)
)
BODY_HTML = f"<h1>Harbour open</h1><p>{FIRST_PARAGRAPH}<h2>Ferries</h2><p>{SECOND_PARAGRAPH}</p><ul><li>North<li>South</ul>"
ARTICLE_TEXT = f"Harbour open {FIRST_PARAGRAPH} Ferries {SECOND_PARAGRAPH} North South"

LAYOUTS = {
    "landmarks": f"""<header><h1>Daily Tide</h1></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article>{BODY_HTML}<div class="ad-slot">Buy boats, today!</div><footer>Share</footer>
        </article><section id="comments"><article><p>{COMMENT_TEXT}</article></section></main>
        <aside><p>{COMMENT_TEXT}</aside><form><p>Sign up, it is free.<button>Go</button></form>
        <div class="cookie_notice">We use cookies, sorry.</div><footer><p>{COMMENT_TEXT}</footer>""",
    "plain boxes": f"""<div><div>Daily Tide</div><ul>{LINKS_HTML}</ul></div>
        <div><div class="a">{BODY_HTML}</div><div class="b"><p>Weather: fine<ul>{LINKS_HTML}</ul></div></div>
        <div class="z">All rights reserved.</div>""",
    "table": f"<table><tr><td class=l><ul>{LINKS_HTML}</ul><td class=m>{BODY_HTML}<tr><td>Imprint</table>",
    "wrapped in a form": f"""<form><div class="has-sidebar"><article>{BODY_HTML}</article>
        <div class="sidebar"><p>{COMMENT_TEXT}</div></div></form>""",
    "unlabelled comments": f"""<main><div class="c1">{BODY_HTML}</div>
        <div class="c2"><h3>3 readers</h3>{f"<div><b>Kim</b><p>{COMMENT_TEXT}</div>" * 9}</div></main>""",
    "title beside the text": f"""<div class="x"><div><h1>Harbour open</h1></div>
        <div class="y">{BODY_HTML.partition("</h1>")[2]}</div></div><div class="z"><p>{COMMENT_TEXT}</div>""",
    "directly in the body": f"<div>Daily Tide</div>{BODY_HTML}<div>Buy boats, today!</div>",
    "teasers": f"<div>{BODY_HTML}</div><div id=k>{'<article><p>Storm ahead.</article>' * 5}</div>",
    "links in the article": f"<article>{BODY_HTML}<ol>{LINKS_HTML}</ol></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<head><title>Tide</title><style>p{}</style><script>if(a<b)x='</p><p>no'</script>"
    assert (
        extract_article_text(f"<!doctype html><html>{head}<body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        (
            f'<nav>{LINKS_HTML}</nav><div class="ad">Buy, now.</div><article></article>',
            "",
        ),
        ("<p>a&amp;b &lt;p&gt; &#233;&#x1F600;", "a&b <p> é😀"),
        ("<p>&amp;amp; &nope; 1 < 2", "&amp; &nope; 1 < 2"),
        (
            "<P>un<B>bro</B>ken<br>next\n\t line<p>and <i>more",
            "unbroken next line and more",
        ),
        (
            "<p title='a>b' data-x=\"<p>\">one<!-- <p>no --> two<span hidden>no</span>",
            "one two",
        ),
        ("<article><p>cut off <a href='", "cut off"),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
    ],
    ids=lambda text: text[:20],
)
def test_strips_markup_and_decodes_html_entities(page, text):
    assert extract_article_text(page) == text


def test_unclosed_paragraphs_share_one_path():
    blocks = extract_text_blocks(
        "<article><p><b>one<br><p>two</p><p id=p1>three<p id=p2>four"
    )
    assert blocks[0].path is blocks[1].path
    assert blocks[2].path is blocks[3].path
    assert blocks[3].path.parent.tag == "article"


@pytest.mark.parametrize(
    "unit", ["<div>a.", "<b>a", "<a ", "<", "<!--", "</x>", "<a b='", "&"]
)
def test_pathological_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_article_text(unit * 30_000)
    assert time.process_time() - start_time < 15


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / = ' p li td a nav svg article script x. &# !--".split()
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(parts):
    text = extract_article_text("".join(parts))
    assert text == " ".join(text.split())
