import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendcast.llm.html_text import extract_main_text, extract_page_text
from spendcast.llm.queries import page_texts, read_corpus_table
from tests.comparing import assert_same_rows, column_by_key
from tests.llm.corpus import get_physical_plan, table

PAGES_SCHEMA = "page_id long, url string, html string"
# All page content is synthetic.
FIRST_PARAGRAPH = "The river rose, slowly at first, and then all at once. By noon, the lower town was under water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the bridge, the school and the mill will stay closed."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><ul><li>One</li><li>Two</li></ul><p>{SECOND_PARAGRAPH}</p><p>End</p>"
ARTICLE_TEXT = "\n".join(
    ["Flood", FIRST_PARAGRAPH, "Later", "One", "Two", SECOND_PARAGRAPH, "End"]
)
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/news">News, sport and weather.</a></li></ul>'
FOOTER_HTML = "<div>© Us. All rights reserved.</div>"
HTML_FRAGMENTS = [
    *"<>/\"'=! &#x1;.",
    "<p>",
    "</p>",
    "<div",
    "<td>",
    "<svg>",
    "<a href>",
    "<!--",
]
COMMENTS_HTML = (
    "<p>" + "I was there, and, honestly, it was worse than this says. " * 40 + "</p>"
)


@pytest.mark.parametrize(
    "body",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENTS_HTML}</footer>",
        f'<div class="ad">{COMMENTS_HTML}</div><main>{ARTICLE_HTML}<aside>{COMMENTS_HTML}</aside></main>',
        f'<article>{ARTICLE_HTML}<section id="comments"><article>{COMMENTS_HTML}</article></section></article>',
        f"<article>{ARTICLE_HTML}</article><div><div>{COMMENTS_HTML}</div></div>",
        f"<main><article>{ARTICLE_HTML}</article><div><div>{COMMENTS_HTML}</div></div></main>",
        f'<div class="cookieNotice">{COMMENTS_HTML}</div><div class="post has-sidebar">{ARTICLE_HTML}</div>',
        f"<div><div>{MENU_HTML}</div></div><div>Buy now.</div><div><div>{ARTICLE_HTML}</div></div>{FOOTER_HTML}",
        f'<div class="c1">{MENU_HTML}</div><div class="c2">{ARTICLE_HTML}</div><div class="c3"><p>Made by us, for you.</p></div>',
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f'<div class="post"><div class="post-header">{ARTICLE_HTML[:14]}</div><div class="x">{ARTICLE_HTML[14:]}</div></div>',
        f'<form id="page"><div>{ARTICLE_HTML}</div></form>',
        f"<div>{ARTICLE_HTML}<form><p>Leave a reply, please.</p><button>Send</button></form>{MENU_HTML}</div>",
        f'<div>{ARTICLE_HTML}<div style="display: none">{COMMENTS_HTML}</div><p hidden>Secret.</p></div>',
        f"<article><header><h1>Flood</h1><p>By us</p></header><div><div>{ARTICLE_HTML[14:]}</div></div></article>",
    ],
)
def test_extracts_article_across_layouts(body):
    page = f"<!DOCTYPE html><html><head><title>Site, of news.</title></head><body>{body}</body></html>"
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;&#xE9; &lt;i&gt; &amp;lt; &bogus;",
            "a & b éé <i> &lt; &bogus;",
        ),
        (
            "<P>  in<B>line</b>\n\t<a href=x>link</a> goes on  </P>",
            "inline link goes on",
        ),
        ("<p><b>open<br><p>next<br/>line", "open\nnext\nline"),
        (
            '<script>var t="</p><p>no";</SCRIPT><style>p{}</style><!-- <p>no</p> --><p title="a>b">yes</p>',
            "yes",
        ),
        ("1 < 2 and 3 > 2</div></p>", "1 < 2 and 3 > 2"),
        ("<p>text<script>never closed", "text"),
        ("<p>text<!-- never closed", "text"),
        ("<p>&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";", "A \ufffd"),
        (
            '<div class="a"><p>Tie.</p></div><div class="b"><p>Tie.</p></div>',
            "Tie.\nTie.",
        ),
        (f"<nav>{MENU_HTML}</nav><footer>Bye.</footer>", ""),
        ('<div class="ad">Buy, buy, buy.</div><article><h1></h1></article>', ""),
    ],
)
def test_parses_html_leniently(page, text):
    assert extract_page_text(page) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_blocks_are_non_empty_and_whitespace_normalized(page):
    text = extract_page_text(page)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<div class=ad>x", '<a b="', "<svg>", "</div>", "<!--", "<", "<p>x"],
)
def test_parses_pathological_html_within_time_limit(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_extracts_text_from_dataframe_without_shuffle(spark):
    cases = [
        (1, "u", "<p>日本 🙂</p>", "日本 🙂"),
        (2, None, None, ""),
        (None, "u", "", ""),
    ] * 2
    cases.append(
        (
            3,
            "long",
            f"<p>{FIRST_PARAGRAPH}</p>" * 30_000,
            "\n".join([FIRST_PARAGRAPH] * 30_000),
        )
    )
    result = extract_main_text(table(spark, [case[:3] for case in cases], PAGES_SCHEMA))
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(
        result, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_articles_from_sample_pages(spark, data_root):
    def reference_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = str(data_root / "sf0.1")
    pages = column_by_key(
        read_corpus_table(spark, data_dir, "pages"), "html", "page_id"
    )
    assert column_by_key(page_texts(spark, data_dir), "text", "page_id") == {
        page_id: reference_article_text(page) for page_id, page in pages.items()
    }
