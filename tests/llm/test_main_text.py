"""Tests for HTML parsing and for separating article text from site boilerplate."""

import re
from html import unescape

import pyarrow as pa
import pytest

from shopmill.llm.main_text import extract_main_text
from shopmill.llm.markup import Page
from shopmill.llm.queries import page_texts
from tests.llm.texts import random_text, with_conflicting_columns
from tests.support import to_multiset, read_feed_rows

EXPECTED_BLOCKS_BY_HTML = {
    "<p>One <b>bold<br>word</b>.<p>Two\n\t three</p>": ["One bold word.", "Two three"],
    "<P>a &lt;b&gt; &amp;amp; caf&#233;</P>1 < 2": ["a <b> &amp; café", "1 < 2"],
    "<script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no -->yes": ["yes"],
    "<ul><li>a<ul><li>b</ul><li><a title='1 > 0'>c</a></ul>d": ["a", "b", "c", "d"],
    "<div hidden><p>no</div><p style='display: none'>no<p>yes<button>no</button>": [
        "yes"
    ],
    "<pre><span class=comment># yes</span></pre><p>a<span class=ad>no</span>": [
        "# yes",
        "a",
    ],
    "</div></p>a<svg/>b<p>cut <a href='off": ["ab", "cut"],
    "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<!--" * 20_000: ["deep"],
}


def make_pages(spark, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(("page_id", "url", "html"), zip(*rows))))
    )


@pytest.mark.parametrize("html", EXPECTED_BLOCKS_BY_HTML, ids=lambda html: html[:30])
def test_parses_html_into_text_blocks(html):
    assert [block.text for block in Page(html).blocks] == EXPECTED_BLOCKS_BY_HTML[html]


def test_entropy_alone_removes_site_boilerplate(strained_spark):
    notice = random_text("notice", 60)

    def make_html(i):
        return (
            f"<div><p>{notice}</p><div>Day {i}</div></div><div><a href=/>{random_text(-i, 9)}</a></div>"
            f"<div><div><h2>Summary</h2><p>{random_text(i, 30)}</div><div>{random_text(i / 2, 4)}</div></div>"
            f"<p>All rights reserved</p>"
        )

    rows = [
        (i, f"https://user@Site.example:80/{i}", make_html(i)) for i in range(1, 60, 2)
    ]
    rows.append(
        (0, "http://other.example/", f"<div><p>{notice}</p></div><div>and more</div>")
    )
    texts = extract_main_text(make_pages(strained_spark, rows), use_declarations=False)
    expected = {
        i: f"Summary\n\n{random_text(i, 30)}\n\n{random_text(i / 2, 4)}"
        for i in range(1, 60, 2)
    }
    assert dict(texts.drop("url").collect()) == expected | {0: f"{notice}\n\nand more"}


def test_removes_markup_declared_boilerplate_from_single_duplicate_and_edge_case_pages(
    spark,
):
    body = random_text(1, 30)
    long_body = random_text(2, 100_000)

    def make_html(i, text=body):
        return (
            f"<form class=has-sidebar><header><h1>Site</h1></header><div>{random_text(i, 5)}</div>"
            f"<main><article><header><h1 class=title>Title</h1></header><p>{text}</p>"
            f"<div class=ad-slot>{random_text(-i, 5)}</div><footer>Tags</footer></article>"
            f"<section id=comments><article>{random_text(i / 7, 5)}</article></section></main></form>"
        )

    rows = [(i, "http://copies.example/", make_html(i)) for i in range(1, 20)]
    rows += [
        rows[0],
        (None, None, make_html(20)),
        (21, "not a url", make_html(21, long_body)),
    ]
    expected = [
        (*row[:2], f"Title\n\n{long_body if row[0] == 21 else body}") for row in rows
    ]
    empty_pages = [
        (22, "http://a.example", None),
        (23, "", ""),
        (24, "//b", "<nav>Only a menu</nav>"),
    ]
    texts = extract_main_text(
        with_conflicting_columns(make_pages(spark, rows + empty_pages), "text", "host")
    )
    assert to_multiset(texts) == to_multiset(
        expected + [(*row[:2], "") for row in empty_pages]
    )


def test_extracts_exact_article_text_from_supplied_pages(spark, supplied_dir):
    expected = []
    for page in read_feed_rows(supplied_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            unescape(re.sub("<.*?>", "", b)).split()
            for b in re.split("<p>|</p>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(page_texts(spark, supplied_dir)) == to_multiset(expected)
