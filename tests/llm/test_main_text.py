"""Tests for main text extraction, using synthetic HTML pages."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.main_text import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    label_page,
)
from ledgerloom.llm.min_cut import source_side
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower fields were under water as far as the mill."
SECOND_PARAGRAPH = "Engineers expect the level to fall by Friday, although more rain is forecast for the hills to the north."
READER_COMMENT = (
    "I have lived by this river for forty years and nobody has ever asked me what I think about the dam. "
    * 3
)
NAV_LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport and leisure</a>'
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED_CONTENT = ["Flood", FIRST_PARAGRAPH, "Short.", SECOND_PARAGRAPH]

FRAGMENTS = '<p> </p> <a> </a> <div </div> <li> <h1> </h2> <b> </b> <br> <td> < > " = <!-- & x'.split()

LAYOUTS = {
    "landmarks": f"""<header><h1>Daily Site</h1></header><nav>{NAV_LINKS}</nav><main><article>{ARTICLE_HTML}</article></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>© Daily Site</footer>""",
    "class names": f"""<div id="topMenu">{NAV_LINKS}</div><div class="cookie-notice"><p>We use cookies here.</p></div>
        <div class="post-content">{ARTICLE_HTML}</div><div id="comments"><h2>Comments</h2><p>{READER_COMMENT}<p>{READER_COMMENT}</div>""",
    "no hints": f"""<div class="a"><div>{NAV_LINKS}</div></div><div class="b"><div>Buy one now and get one free.</div></div>
        <div class="c">{ARTICLE_HTML}</div><div class="d"><div><p>{READER_COMMENT}</p></div></div><div class="e">© Daily Site</div>""",
    "line breaks": f"""<div class="a">Buy one now and get another one free.</div>
        <div class="b has-comments"><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>Short.<br/> <br/>{SECOND_PARAGRAPH}</div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "furniture inside the article": f"""<article><header><h1>Flood</h1><div class="share">{NAV_LINKS}</div></header>
        <p>{FIRST_PARAGRAPH}<div class="ad">{READER_COMMENT}</div><p>Short.</p><form><label>Your email</label><button>Go</button></form>
        <p hidden>Hidden.</p><p>{SECOND_PARAGRAPH}</p><section class="comments"><article><p>{READER_COMMENT}</p></article></section>""",
    "misleading wrappers": f"""<body class="has-sidebar"><form><div class="layout with-sidebar"><nav>{NAV_LINKS}</nav>
        <article>{ARTICLE_HTML}</article><div class="sidebar"><p>{READER_COMMENT}</p></div></div></form>""",
    "scripts and comments": f"""<title>Flood | Site</title><style>p > a {{}}</style><SCRIPT>x = "<p>no</p>"</SCRIPT>
        <!-- <p>old</p> --><noscript>Turn scripts on.</noscript><svg><text>Logo</text></svg>{ARTICLE_HTML}<!-- open""",
    "title in a named header": f"""<div class="site-header"><h1>Daily Site</h1></div><div class="post">
        <div class="post-header"><h1>Flood</h1></div><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p></div>""",
    "lesser title in a header": f"""<header><h1>Daily Site</h1></header><article><header><h2>Flood</h2></header>
        <p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p><footer>Filed under weather</footer></article>""",
    "article named like furniture": f"""<nav>{NAV_LINKS}</nav><div class="sidebar-layout"><article class="comments-open">
        {ARTICLE_HTML.replace("h1", "h2")}</article><aside><p>More inside.</p></aside></div>""",
    "headings name the furniture": f"""<main><div>{ARTICLE_HTML}</div><div><h3>Related articles</h3><p>{SECOND_PARAGRAPH}</p></div>
        <section><h2>2 Comments</h2><div><p>{READER_COMMENT}</p></div><div><p>{READER_COMMENT}</p></div></section></main>""",
    "comments without a wrapper": f"""<article>{ARTICLE_HTML}<h3>Reader comments (2)</h3><p>{READER_COMMENT}<p>{READER_COMMENT}</article>""",
    "inline furniture": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><span class="advert">{READER_COMMENT}</span><p>Short.</p>
        <div>Advertisement</div><p>{SECOND_PARAGRAPH}</p><cookie-banner><p>{READER_COMMENT}</p></cookie-banner></article>""",
    "titles of furniture": f"""<main><article>{ARTICLE_HTML}<aside><h1>Most read</h1></aside></article>
        <section id="comments"><article><h1>Too late</h1><p>{READER_COMMENT}</p></article></section></main>""",
    "comment as an article": f"""<div>{ARTICLE_HTML}</div><div class="comments"><article><p>{READER_COMMENT}</p></article></div>""",
}


def extract_content(html: str, smoothness: float = 1.5) -> list[str]:
    return [
        text
        for text, _, is_content in label_page(html, DEFAULT_WEIGHTS, smoothness)
        if is_content
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout):
    assert extract_content(LAYOUTS[layout]) == EXPECTED_CONTENT


def test_keeps_content_sections_with_boilerplate_like_names():
    html = f"""<article>{ARTICLE_HTML}<h2 id="side-effects">Side effects</h2><p>{FIRST_PARAGRAPH}</p>
        <section id="related-work"><h2>Related work</h2>
        <p>We <span class="share">share</span> the view.</p></section>"""
    assert extract_content(html) == [
        *EXPECTED_CONTENT,
        "Side effects",
        FIRST_PARAGRAPH,
        "Related work",
        "We share the view.",
    ]


def test_strips_tags_decodes_entities_and_collapses_whitespace():
    html = """<article><p title="a > b">Fish &amp; <b>ch</b>ips,\n\t&#163;3 &lt;b&gt; 1 < 2<br>today.<p><i>Next
        <ul><li>one<li>two</ul></article>"""
    assert extract_content(html) == [
        "Fish & chips, £3 <b> 1 < 2 today.",
        "Next",
        "one",
        "two",
    ]


def test_smoothing_keeps_ambiguous_block_between_content_blocks():
    html = f'<article><p>{FIRST_PARAGRAPH}</p><p><a href="/report">The full report</a></p><p>{SECOND_PARAGRAPH}</p></article>'
    assert extract_content(html) == [
        FIRST_PARAGRAPH,
        "The full report",
        SECOND_PARAGRAPH,
    ]
    assert extract_content(html, smoothness=0) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@settings(deadline=None)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(margins, edges):
    def compute_cost(labels) -> int:
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            margin for margin, label in zip(margins, labels, strict=True) if label
        )

    assert compute_cost(source_side(margins, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert all(
        text == text.strip() != "" for text in extract_content("".join(fragments))
    )


def test_classifier_learns_site_layout_from_labelled_pages(spark):
    def make_labelled_page(page_id: int) -> tuple[str, str]:
        sources = [f"Source {page_id} of part {part}" for part in range(4)]
        list_items = "".join(f'<li><a href="/">{source}</a>' for source in sources)
        return (
            f"<nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}<ul>{list_items}</ul></article>",
            "\n\n".join(EXPECTED_CONTENT + sources),
        )

    labelled = documents(
        spark,
        [*map(make_labelled_page, range(30)), (None, None)],
        "html string, text string",
    )
    html, expected_text = make_labelled_page(99)
    unseen = documents(spark, [(html,)], "html string")
    assert collect_sorted_rows(extract_main_text(unseen), "text") != [(expected_text,)]
    assert collect_sorted_rows(
        extract_main_text(unseen, fit_block_weights(labelled)), "text"
    ) == [(expected_text,)]
    assert fit_block_weights(labelled.limit(0)) == DEFAULT_WEIGHTS


def test_handles_edge_case_pages(spark):
    large_html = "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (None, ARTICLE_HTML),
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS}</nav>"),
        (4, FIRST_PARAGRAPH),
        (4, FIRST_PARAGRAPH),
        (5, large_html),
    ]
    pages = documents(
        spark, [(*row, "old") for row in rows], "page_id long, html string, text string"
    )
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == [
        (None, "\n\n".join(EXPECTED_CONTENT)),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, FIRST_PARAGRAPH),
        (4, FIRST_PARAGRAPH),
        (5, "\n\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    assert extract_main_text(pages.limit(0)).count() == 0
