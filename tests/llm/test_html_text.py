"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import html
import re

import pytest

from holdfast.llm.html_text import extract_main_text, main_text
from holdfast.llm.queries import page_texts
from holdfast.sources.tables import load
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
ASIDE = generate_text(3, 20)
LINKS = "".join(f"<a href='/{i}'>Section {i}</a> | " for i in range(12))


def test_removes_marked_boilerplate_and_keeps_full_article():
    page = f"""<!DOCTYPE html><head><title>Site</title><script>a = "<p>no</p>" < 3</script></head>
        <body class="has-sidebar"><header>{ASIDE}</header><nav>{LINKS}</nav>
        <div id=cookie-notice>{ASIDE}</div><!-- <p>{ASIDE}</p> -->
        <article><header><h1>A  title</h1></header><p>{FIRST}<div class="ad slot">{ASIDE}</div>
        <p title="a > b">Fish &amp; <a href="/x">chips</a>,
           caf&eacute; &lt;b&gt; <b>bo</b>ld<ul><li>one<li>two</ul><p hidden>no<p>{SECOND}
        <form><p>{ASIDE}</p></form><section class="comments"><p>{FIRST}</p></section></article>
        <aside>{ASIDE}</aside><footer>{ASIDE}</footer>"""
    expected = ["A title", FIRST, "Fish & chips, café <b> bold", "one", "two", SECOND]
    assert main_text(page).split("\n") == expected


@pytest.mark.parametrize("indent", ["", "\n\n\n    "])
def test_finds_article_without_semantic_markup(indent):
    page = (
        f"<div><div>{LINKS}</div><div>Welcome back</div></div>"
        f"<div><div><h2>Title</h2><p>{FIRST}</p><p>Short.</p><div>{SECOND}</div></div></div>"
        f"<div><div><p>{ASIDE}</p></div></div><div><div>All rights reserved</div></div>"
    )
    assert (
        main_text(page.replace("><", f">{indent}<"))
        == f"Title\n{FIRST}\nShort.\n{SECOND}"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a1>{aside}</div><div class=b2>{article}</div><div class=c3>{comments}</div>",
        "<div>{aside}</div><div>{article}</div><div>{comments}</div><div>{aside}</div>",
        "<table><tr><td>{links}<p>{aside}</td><td>{article}</td></tr><tr><td>{comments}</table>",
        "<main><article>{article}<p>{links}</article>{comments}</main><div>{aside}</div>",
    ],
)
def test_excludes_unmarked_notices_and_long_comments(layout):
    page = layout.format(
        article=f"<h1><a href='/'>Title</a></h1><p>{FIRST}</p><p>{SECOND}</p>",
        comments=f"<div class=z9><p>{generate_text(4, 150)}</p></div>" * 3,
        aside=ASIDE,
        links=LINKS,
    )
    assert main_text(page) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<form><nav>{links}</nav><div>{article}</div><div class=sidebar>{aside}</div></form>",
        "<div class=content-sidebar-wrap>{article}<div class=sidebar><p>{aside}</div></div>",
        "<form><div class='widget blog'>{article}<form><p>{aside}</p></form></div></form>",
        "<div class=sidebar><h1>About</h1><p>{aside}</div><form><div>{article}</div></form>",
        "<div class='css-1ad3f' id=post-5ad31b>{article}</div>",
        "<div class='story ad-free comments-open'>{article}</div>",
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(layout):
    article = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
    page = layout.format(article=article, aside=ASIDE, links=LINKS)
    assert main_text(page) == f"Title\n{FIRST}\n{SECOND}"


def test_excludes_forms_and_sidebars_with_headings():
    assert main_text("<form><h1>Sign in</h1><p>Forgot your password?</p></form>") == ""
    sidebar = f"<div class=sidebar><h1>About</h1><p>{generate_text(4, 200)}</p></div>"
    assert (
        main_text(f"{sidebar}<div><h2>Title</h2><p>{FIRST}</p></div>")
        == f"Title\n{FIRST}"
    )


@pytest.mark.parametrize(
    "attributes",
    ["class=cookieBanner", "id=AdSlot2", "class=sideBar", "aria-hidden='true'"],
)
def test_detects_boilerplate_attribute_variants_inside_article(attributes):
    page = f"<article><p>{FIRST}</p><div {attributes}>{ASIDE}</div><p>{SECOND}</p></article>"
    assert main_text(page) == f"{FIRST}\n{SECOND}"


def test_keeps_adjacent_sections_divs_and_table_cells():
    single_section = f"<section><div>{FIRST}</div><div>Short.</div></section>"
    assert main_text(single_section) == f"{FIRST}\nShort."
    table = "<table><tr><td>one<td class=n>2</table>"
    sections = (
        f"<section><p>{FIRST}</p>{table}</section><section><p>{ASIDE}</p></section>"
    )
    assert main_text(sections) == f"{FIRST}\none\n2\n{ASIDE}"


@pytest.mark.parametrize(
    "layout",
    [
        "<section id=a><p>{}</section><section id=b><p>{}</section><section id=c><p>{}</section>",
        "<div class=lead><p>{}</div><div class=body><p>{}</div><div class=end><p>{}</div>",
        "<div class=lead>{}</div><section id=b><div><p>{}</div></section><section><p>{}</section>",
    ],
)
def test_keeps_sibling_blocks_regardless_of_id_or_class(layout):
    article = layout.format(ASIDE, FIRST, SECOND)
    page = f"<div>{article}</div><div><div><p>{generate_text(4, 30)}</p></div></div>"
    assert main_text(page) == f"{ASIDE}\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "linked",
    [
        f"See <a href=/a>{ASIDE}</a>.",
        f"<a href=/a>{ASIDE}</a>",
        f"<a href=/a>{ASIDE}</a> and <a href=/b>{ASIDE}</a>",
        f"<a href=/a>{ASIDE}</a>, <a href=/b>{ASIDE}</a>.",
    ],
)
def test_keeps_linked_prose_and_removes_navigation_in_article_element(linked):
    page = f"<article><p>{FIRST}<p>{linked}<p>{LINKS}<p>{SECOND}</article>"
    assert main_text(page).split("\n") == [FIRST, re.sub("<[^>]+>", "", linked), SECOND]


def test_keeps_text_before_and_after_link_list():
    related_links = "<ul>" + "<li><a href='/'>More to read</a></li>" * 5 + "</ul>"
    assert (
        main_text(f"<p>{FIRST}</p>{related_links}<p>{SECOND}</p>")
        == f"{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
        (f"<div>{LINKS}</div>", ""),
        ("<ARTICLE>Hi.</ARTICLE>", "Hi."),
        ("1 < 2 </b></div> and <script>never closed", "1 < 2\nand"),
        ("<p>cut <a href='", "cut"),
    ],
)
def test_handles_short_empty_and_malformed_pages(page, text):
    assert main_text(page) == text


def test_handles_long_deeply_nested_and_adversarial_pages():
    assert main_text(f"<div><b><p>{FIRST}" * 20_000).count(FIRST) == 20_000
    assert main_text("<a " * 100_000 + "<!--" * 100_000) == ""
    assert main_text("a&#" + "1" * 5000 + ";") == "a�"


def test_handles_edge_cases_and_empty_input(spark):
    rows = extract_main_text(
        make_edge_case_documents(spark).selectExpr("*", "text AS html")
    ).collect()
    assert [row.text for row in rows] == [
        " ".join((row.html or "").split()) for row in rows
    ]
    assert len(rows) == 11 and preserves_extra_columns(rows)
    assert (
        extract_main_text(documents(spark, []).selectExpr("text AS html")).collect()
        == []
    )


def test_query_returns_article_text_for_every_page(spark, medium):
    pages = dict(load(spark, medium, "pages").select("page_id", "html").collect())
    rows = page_texts(spark, medium).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        )
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )
