"""Tests for main-text extraction on synthetic pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from heliotally.llm import queries
from heliotally.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import sorted_tuples, pages, generate_text

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 90, "bb")
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30))
BODY = f"<h1>Title</h1><p>{FIRST}<h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\nPart\none\ntwo\n{SECOND}\nEnd."


@pytest.mark.parametrize(
    "markup",
    [
        f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>All rights reserved.</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td><div>{BODY}</div><td>Buy now, pay later!</table>",
        f"""<header>Site</header><nav>{LINKS}</nav><div class="cookie-notice">{generate_text(3, 40)}</div>
        <main class="has-sidebar"><article>{BODY}<div class=ad>Buy.</div>
        <form><p>Write to us.</p><button>Send</button></form></article></main>
        <section id="comments"><p>{generate_text(4, 900)}</p></section><aside>{generate_text(5, 50)}</aside>
        <footer>{generate_text(6, 30)}""",
        f"<form><div>{BODY}</div></form>",
        f"<div class=x><p>We use biscuits.</div><div class=y>{BODY}</div>",
        f"<div>{BODY.replace('</h1>', '</h1><div>')}</div></div><section><p>Elsewhere, more.",
        f"<div class=content-sidebar><main><article><header>{BODY.replace('</h1>', '</header>')}",
    ],
    ids=[
        "bare",
        "table",
        "labelled",
        "form",
        "meaningless classes",
        "title apart",
        "own header",
    ],
)
def test_extracts_article_from_different_layouts(markup):
    assert extract_page_text(markup, 0.3) == ARTICLE


@pytest.mark.parametrize(
    "markup",
    [
        f"<div class=content-sidebar>{BODY}<div class=sidebar>{generate_text(3, 900)}</div></div><p>Ours.",
        f"<div id=header><h1>Site</h1></div><div class=nav-open><article class=comments-on>{BODY}",
        f"<article><div class=entry-header>{BODY.replace('</h1>', '</div>')}",
        f"<article class=share-on><header>{BODY.replace('</h1>', '</header>')}",
        f"<div>{BODY.replace('<h2>', '<h2 class=section-header>')}",
        f"<div>{BODY.replace('h1', 'h2')}</div><div id=comments><h1>Replies</h1><p>{generate_text(4, 900)}",
        f"<div class=masthead><h1>Site</h1><p>{generate_text(5, 90)}</div><div>{BODY}</div>",
    ],
    ids=[
        "wrapper",
        "nested",
        "title",
        "own header",
        "heading",
        "titled comments",
        "masthead",
    ],
)
def test_boilerplate_class_or_id_does_not_exclude_article(markup):
    assert extract_page_text(markup, 0.3) == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{}</div><div id=userComments>{}",
        "<div>{}</div><div CLASS=sideBar>{}",
        "<div>{}</div><ol class=commentlist><li>{}",
        "<div>{}</div><div itemprop='comment'>{}",
        "<div>{}</div><div role='dialog'>{}",
        "<main>{}</main><div>{}",
        "<main><article>{}</article><section><h2>Your views</h2>{}",
        "<div>{}<video><source src=a>{}</video>",
    ],
)
def test_excludes_boilerplate_longer_than_article(layout):
    boilerplate = "".join(
        f"<p>{generate_text(seed, 100)}</p>" for seed in range(10, 16)
    )
    assert extract_page_text(layout.format(BODY, boilerplate), 0.3) == ARTICLE


def test_title_only_article_element_does_not_exclude_body():
    markup = f"<article><h1>Title</h1></article><div><p>{FIRST}<p>{SECOND}"
    assert extract_page_text(markup, 0.3).endswith(f"{FIRST}\n{SECOND}")


@pytest.mark.parametrize(
    "empty",
    ["<script src=a />", "<iframe/>", "<svg><title/></svg>", "<i class='icon-menu'/>"],
)
def test_self_closing_element_does_not_consume_following_content(empty):
    assert extract_page_text(f"{empty}<div>{BODY}", 0.3) == ARTICLE


def test_keeps_table_headers_and_code_comments():
    markup = """<table><tr class=header><th>Name<tr><td>Value</table>
        <pre>x = 1 <span class=code-comment># one</span></pre>"""
    assert extract_page_text(markup, 0.3) == "Name\nValue\nx = 1 # one"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; b &#233;&eacute;\n\t c</p>", "a &lt; b éé c"),
        (
            "<P>un<b>bro</B>ken, <a href='x>y'>linked</a><br>next",
            "unbroken, linked\nnext",
        ),
        (
            "<p><b>unclosed<br><p>second</p><p>third</b></i></div>",
            "unclosed\nsecond\nthird",
        ),
        (
            '<title>T</title><script>x="</p>"</script><!-- <p>no --><p>1 < 2<style>p{}',
            "1 < 2",
        ),
        (
            "<p>shown<span hidden>unseen</span></p><p style='display: none'>unseen",
            "shown",
        ),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>cut off" + "<a " * 20_000, "cut off"),
        (f"a&#{'9' * 5000};b&#{'0' * 5000}65;&#0;", "a\ufffdbA\ufffd"),
        ("<p>kept<button formaction=/send/>unseen</button>", "kept"),
        ("<p class='kXaAdBc hasSidebar'>kept", "kept"),
    ],
    ids=range(12),
)
def test_handles_malformed_and_unusual_html(markup, text):
    assert extract_page_text(markup, 0.3) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&;!-", "<p>", "</p>", "<li>", "<b>", "</b>", "<td>"]
        )
    )
)
def test_arbitrary_input_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments), 0.3)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_edge_case_rows_and_empty_table(spark):
    long_text = generate_text(7, 300_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>x"),
        (None, "u", "<p>x"),
        (3, "u", long_text),
    ]
    actual = extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        [(1, ""), (2, ""), (None, "x"), (None, "x"), (3, long_text)]
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_article_from_every_sample_page(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    texts = dict(
        queries.page_texts(spark, data_dir).select("page_id", "text").collect()
    )
    for page in queries.load(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert texts[page.page_id] == "\n".join(filter(None, blocks))
