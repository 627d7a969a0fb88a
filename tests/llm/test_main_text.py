"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import re

import pytest

from martwright.llm.jobs import page_texts
from martwright.llm.main_text import extract_main_text
from tests.llm.support import (
    collect_by_key,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df


def random_sentences(count, seed):
    return " ".join(
        f"{random_text(5, f'{seed}{n}')}, {random_text(6, f'{n}{seed}')}."
        for n in range(count)
    )


FIRST, SECOND, NOISE, CHATTER = (
    random_sentences(n, seed) for n, seed in zip((5, 4, 1, 6), "abcd")
)
MENU = "<ul>" + "<li><a href='/x'>Some other page, really.</a>" * 30 + "</ul>"
BODY = (
    f"<h1>Title</h1><p>{FIRST}</p><h2>Part two</h2><ul><li>One<li>Two</ul>"
    f"<blockquote><p>Said so</p></blockquote><p>{SECOND}"
)
ARTICLE = "\n".join(["Title", FIRST, "Part two", "One", "Two", "Said so", SECOND])

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1><p>{NOISE}</header><nav>{MENU}</nav><main><article>{BODY}</article>"
        f"<aside><p>{CHATTER}</p></aside></main><footer>{NOISE}</footer>",
        ARTICLE,
    ),
    "named containers": (
        f"<div class='cookie-notice'>{NOISE}</div><div class='page has-sidebar'>"
        f"<div id=story>{BODY}<div class=adBox>{NOISE}</div></div>"
        f"<div id=comments>{f'<p>{CHATTER}' * 9}</div></div>",
        ARTICLE,
    ),
    "meaningless names": (
        f"<div class=x1>{MENU}</div><div class=x2><p>{NOISE}</div><div class=x3>{BODY}</div>"
        f"<div class=x4>{f'<div><p>{NOISE}</p></div>' * 4}</div><div>{NOISE}</div>",
        ARTICLE,
    ),
    "no names": (
        f"<div>{MENU}</div><div><p>{NOISE}</div><div>{BODY}</div><div><p>{NOISE}</div>",
        ARTICLE,
    ),
    "unnamed comments longer than the article": (
        f"<div class=k>{BODY}</div><div class=m>{f'<div><b>Ann</b><p>{CHATTER}</div>' * 9}</div>",
        ARTICLE,
    ),
    "table": (
        f"<table><tr><td class=l>{MENU}<td class=c>{BODY}<tr><td class=f>{NOISE}</table>",
        ARTICLE,
    ),
    "page in a form": (
        f"<form><div>{MENU}</div><div class=text>{BODY}</div></form><form><p>{NOISE}</form>",
        ARTICLE,
    ),
    "headline apart from the paragraphs": (
        f"<article><header><h1>Title</h1></header><div><p>{FIRST}<p>{SECOND}</div>"
        f"<form><p>{NOISE}<button>Send</button></form></article><p>{NOISE}",
        f"Title\n{FIRST}\n{SECOND}",
    ),
    "line breaks in a container": (
        f"<div class=a>Go to the top</div><div class=b>{FIRST}<br><br>{SECOND}</div>",
        f"{FIRST}\n{SECOND}",
    ),
    "markup within text": (
        "<title>t</title><p> A&nbsp;<b>bo</b>ld\n <a href=x>link</a> &amp;amp; &#x1F600;&lt;p&gt;."
        "<script>let a = '</p>';</script><!-- <p>no --><i hidden>no</i><![odd]> Done",
        "A bold link &amp; \U0001f600<p>. Done",
    ),
    "deep and long": (
        "<div>" * 5000 + f"<p>{FIRST}" * 5000 + "</span>" * 5000,
        "\n".join([FIRST] * 5000),
    ),
    "plain text": ("no markup", "no markup"),
    "only a menu": (MENU, ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page) for name, (page, _) in LAYOUTS.items()]
    pages = with_clashing_columns(
        make_df(spark, "name string, html string", rows), "text", "n_chars"
    )
    return collect_by_key(extract_main_text(pages), "name")


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_layout(extracted, name):
    _, expected = LAYOUTS[name]
    assert (extracted[name]["text"], extracted[name]["n_chars"]) == (
        expected,
        len(expected),
    )


def test_duplicate_pages_and_empty_input(spark):
    pages = make_df(spark, "html string", [("<p>Hi.",)] * 2)
    assert_rows(extract_main_text(pages), [("Hi.",)] * 2, "text")
    assert not extract_main_text(pages.filter("false")).collect()


def test_extracts_article_text_from_sample_pages(spark, sample):
    expected = []
    for page in sample_rows("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, sample), expected)
