# All pages in this file, including the malformed ones, are synthetic test data.
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from avaluo.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    with_main_text,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, collect_sorted, prose

TITLE = "Harbour reopens after the storm"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 3)}</a></li>' for n in range(6))
    + "</ul>"
)
NOTICE = prose(20, 45, "bb")
LEGAL = prose(21, 25, "bb")
COMMENTS = "".join(
    f'<div class="q"><div><a href="/u">reader {n}</a></div><p>{prose(n, 50, "cc")}</p></div>'
    for n in range(6)
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header>BODY<aside>{NOTICE}</aside></article>
        <section id="comments">{COMMENTS}</section></main><footer>{LEGAL}</footer>""",
    "named": f"""<div class="cookieBanner">{NOTICE}</div><div class="page has-sidebar">
        <div class="post"><h1>{TITLE}</h1><div class="ad-slot">{LEGAL}</div>BODY</div>
        <div class="sidebar">{LINKS}</div></div>""",
    "misleading names": f"""<div class="post has-comments"><div class="post-header">
        <h1>{TITLE}</h1></div>BODY</div><div class="comments">{COMMENTS}</div>""",
    "anonymous": f"""<div>{NOTICE}</div><div>{LINKS}</div><div><div><h1>{TITLE}</h1>BODY</div>
        <div>{COMMENTS}</div><div>{LINKS}<p>{LEGAL}</p></div></div><div>{LEGAL}</div>""",
    "headline apart": f"""<div>{LINKS}</div><div class="a"><h2>{TITLE}</h2>
        <div class="b">BODY</div><div class="c">{COMMENTS}</div></div><div>{LEGAL}</div>""",
    "comments as articles": f"""<article><h1>{TITLE}</h1>BODY
        <section>{f"<article><p>{NOTICE}</p><p>{LEGAL}</p></article>" * 3}</section></article>""",
    "article in an article": f"<article><h1>{TITLE}</h1><article>BODY</article></article>",
    "nameless in main": f"<main><h1>{TITLE}</h1><div>BODY</div><div>{COMMENTS}</div></main>",
    "table in a form": f"""<form><table><tr><td>{LINKS}<td><h1>{TITLE}</h1>BODY
        <tr><td colspan=2>{LEGAL}</table></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("sizes", [(40, 1, 900, 2, 30, 1), (25, 20)])
def test_extracts_only_article_text(layout, sizes):
    paragraphs = [prose(seed, size) for seed, size in enumerate(sizes)]
    body = LAYOUTS[layout].replace(
        "BODY", "".join(f"<p>{text}</p>" for text in paragraphs)
    )
    head = f'<title>{TITLE} | Site</title><script>var t = "</p>text";</script><style>p{{}}</style>'
    page = f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"
    assert extract_main_text(page).split("\n") == [TITLE, *paragraphs]


@pytest.mark.parametrize(
    "middle",
    [
        "<h2 class='section-header'>Social housing</h2>",
        "<h2 id='social-housing'>Social housing</h2><h2 id='comments'>Comments</h2>",
        "<section><header><h2>Social housing</h2></header></section>",
        "<pre><code>Social <span class='token comment'>housing</span></code></pre>",
    ],
    ids=["heading class", "heading anchor", "section header", "coloured code"],
)
def test_preserves_content_with_boilerplate_like_markup(middle):
    body = f"<p>{prose(1)}</p>{middle}<p>{prose(2)}</p>"
    page = f"<article class='category-social tag-cookies'>{body}</article><footer>{LEGAL}</footer>"
    assert extract_main_text(page).split("\n") == [prose(1), "Social housing", prose(2)]


def test_extracts_article_split_by_ad():
    halves = [f"<div><p>{prose(n)}</p><p>{prose(n + 1)}</p></div>" for n in (0, 2)]
    page = f"<main><h1>{TITLE}</h1>{f'<div class=ad>{LEGAL}</div>'.join(halves)}</main>"
    assert extract_main_text(page).split("\n") == [TITLE, *map(prose, range(4))]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><p>a &amp;\n <b>b</b>c&#233;<br>d<p><i>e</article>",
            "a & bcé\nd\ne",
        ),
        (
            "<article><p>see <a href=x>this</a> one<span hidden>no</span></article>",
            "see this one",
        ),
        ("<article>text<!-- note --><![if x]> more<a href='cut", "text more"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; R&D", "\ufffd A R&D"),
        (f"<nav>{LINKS}</nav><article></article><footer>{LEGAL}</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=["blocks", "inline", "broken off", "long references", "no article", "deep"],
)
def test_html_parsing_matches_browser_behaviour(html, text):
    assert extract_main_text(html) == text


MALFORMED_HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a> </body> <body> <h1> <main> <nav> <article> <![ < x"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*MALFORMED_HTML_FRAGMENTS.split(), "some words", "<div class=a>", "<svg>"]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    lines = extract_main_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_smoothing_and_clustering():
    smoothed = gaussian_smooth(np.array([0.0, 0, 0, 1, 0, 0, 0]), sigma=1)
    assert smoothed.sum() == pytest.approx(1) and smoothed[2] / smoothed[
        3
    ] == pytest.approx(np.exp(-0.5))
    assert cluster_threshold(np.array([1.0, 2, 9, 11])) == 5.5


def test_edge_case_rows(odd_docs):
    pages_df = odd_docs.withColumn("html", odd_docs["text"])
    rows = collect_sorted(with_main_text(pages_df))
    expected = [" ".join((text or "").split()) for _, text in EDGE_CASE_ROWS]
    assert [row["text"] for row in rows] == expected
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"kept"}
    assert with_main_text(pages_df.limit(0)).collect() == []
