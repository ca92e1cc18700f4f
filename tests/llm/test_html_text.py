"""Test main-text extraction on synthetic HTML pages with a variety of layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_text import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from tallyhouse.llm.jobs import page_texts
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

BLOCKS = [
    "The title",
    prose(1, 70),
    "Yes.",
    prose(2, 40),
    "No.",
    "Why?",
    "So.",
    prose(3, 90),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = TITLE + PARAGRAPHS
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(6)) + "</ul>"
NOTE = f"<p>{prose(4, 14)}</p>"
CHATTER = "".join(f"<div><b>Reader</b><p>{prose(n, 150)}</p></div>" for n in (5, 6))

LAYOUTS = {
    "semantic": f"<header>{NOTE}<nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}</article>{CHATTER}</main>"
    f"<aside><article>{CHATTER}</article></aside><footer>{NOTE}",
    "named": f'<div id="cookieBar">{NOTE}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{CHATTER}</div><div id="comments">{CHATTER}</div></div>',
    "nameless": "".join(
        f'<div class="x{n}">{part}</div>'
        for n, part in enumerate((MENU, NOTE, ARTICLE_HTML, NOTE))
    ),
    "classless": f"<div>{MENU}</div><div>{NOTE}</div><div>{ARTICLE_HTML}</div><div>{MENU}{NOTE}</div>",
    "nameless comments": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div><h3>2 comments</h3>{CHATTER}</div>",
    "table": f"<table><tr><td>{NOTE}<tr><td>{MENU}{NOTE}<td>{ARTICLE_HTML}<td>{MENU}<tr><td>{NOTE}</table>",
    "bare": f"<body>{MENU}{ARTICLE_HTML}{MENU}</body>",
    "page in a form": f'<form id="page"><div class="menu">{MENU}</div><div>{ARTICLE_HTML}</div><footer>{NOTE}</footer></form>',
    "inserts": f'<article><header>{TITLE}<p>By someone</p></header><div class="ad-slot">{NOTE}</div>{PARAGRAPHS}'
    f"<form>{NOTE}<button>Send</button></form><p hidden>{NOTE[3:]}{MENU}"
    f'<section class="comments">{CHATTER}</section></article>',
    "misleading name": f'<nav>{MENU}</nav><article class="post comments-open">{ARTICLE_HTML}</article>',
    "listing": f'<article>{ARTICLE_HTML.replace("<p>Why?</p>", "<pre><span class=comment>Why?</span></pre>")}</article>',
    "title apart": f"<div>{MENU}</div><div>{TITLE}</div><div class='body'>{PARAGRAPHS}</div><div>{NOTE}</div>",
    "a division per paragraph": f"{MENU}<div><div>{'</div><div>'.join(BLOCKS)}</div></div><div>{MENU}</div>",
    "sections": f"{MENU}<div>{TITLE}<section><p>{'</section><section><p>'.join(BLOCKS[1:])}</section></div>{NOTE}",
    "in two parts": f"{MENU}<div>{TITLE}<div class='a'>"
    + PARAGRAPHS.replace(
        "<p>So.", f"</div><div class='b'>{NOTE}</div><div class='c'><p>So."
    )
    + f"</div></div><div>{NOTE}</div>",
    "line breaks": f"<div>{MENU}</div><div class='text'>{'<br><br>'.join(BLOCKS)}</div><div>{NOTE}</div>",
    "title deep in a header": f"<article><header><div><hgroup>{TITLE}</hgroup></div>{NOTE}</header>{PARAGRAPHS}",
    "named header": f"{MENU}<article><div class='entry-header'>{TITLE}{NOTE}</div><div>{PARAGRAPHS}</div></article>",
    "named header, no article": f"{MENU}<div><div class='post__header'>{TITLE}</div><div>{PARAGRAPHS}</div></div>",
    "site name in main": f"<main><header><div><h1>Site</h1></div></header><article>{ARTICLE_HTML}</article>{CHATTER}</main>",
    "comments as articles": f"<article>{ARTICLE_HTML}<section>{CHATTER.replace('div>', 'article>')}</section></article>",
    "body as an article": f"{MENU}<article>{TITLE}<article>{PARAGRAPHS}</article></article>",
    "labelled": f"<main>{ARTICLE_HTML}<div aria-label='Advertisement'>{NOTE}</div><section aria-label='Comments'>{CHATTER}",
    "label that is a title": f"{MENU}<section aria-label='A cookie a day'>{'<p>'.join(BLOCKS)}</section>",
    "microdata": f"<div>{ARTICLE_HTML}{CHATTER.replace('<div>', '<div itemprop=comment>')}</div>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div class='more'><article>{NOTE}</article><article>{NOTE}</article></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>let a="</p>";</script></head>'
    assert main_text(head + LAYOUTS[layout]) == " ".join(BLOCKS)


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p>Fish &amp;\n\tchips &lt;b&gt; &#x1F642;&nbsp;un<b>believ</b>able, "
    page += '<a href="/">see</a> &amp;amp;<!-- no --><p> Next '
    assert main_text(page) == "Fish & chips <b> 🙂 unbelievable, see &amp; Next"


def test_smoothing_fills_short_gap_and_threshold_separates_clusters():
    smoothed = smooth(np.array([0, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 2, 0.0]), 1.0)
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


@settings(database=None, derandomize=True, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- <? &# & text <a\thref=x> <br/> <div\tclass=ad> <span\trole=main>".split(
                " "
            )
        )
        | st.from_regex(
            r"</?(p|div|td|li|h1|header|article|main|form|script|span|a)>",
            fullmatch=True,
        ),
        max_size=25,
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    long_text = prose(0, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        (MENU, ""),
        (f"<nav>{NOTE}", ""),
        ("plain", "plain"),
        ("plain", "plain"),
    ]
    cases += [
        ("<div>" * 20_000 + long_text, long_text),
        ("<p>" + long_text.replace(". ", ".<p><b>"), long_text),
        (f"&#{'9' * 5000};", "�"),
    ]
    rows = [(page_id, page, "old") for page_id, (page, _) in enumerate(cases)]
    pages_df = spark.createDataFrame(rows, "page_id int, html string, text string")
    extracted_df = extract_main_text(add_conflicting_columns(pages_df))
    assert [
        text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")
    ] == [text for _, text in cases]
    assert_conflicting_columns_preserved(extracted_df.filter("page_id < 3"))


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, sample_dir):
    expected, generic_markup_matches = [], []
    for page_id, url, page in collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    ):
        text = " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
        generic_markup_matches.append(
            main_text(
                re.sub(r'(</?)(article|nav|footer|div class="ad")>', r"\1div>", page)
            )
            == text
        )
    assert collect_sorted_rows(page_texts(spark, sample_dir)) == expected
    assert np.mean(generic_markup_matches) >= 0.95
