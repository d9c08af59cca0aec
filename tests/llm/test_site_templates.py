"""Tests for main-text extraction. All sites and pages defined here are synthetic."""

import re
import time
from collections import defaultdict
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stillwatch.llm import plans
from stillwatch.llm.html_blocks import parse_page
from stillwatch.llm.site_templates import (
    extract_main_text,
    extract_host,
    extract_page_text,
)
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import create_df, collect_rows, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def html_to_text(html):
    return extract_page_text(parse_page(html), [], [])[0]


def run_text_extraction(spark, rows):
    pages = with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    return {
        row["page_id"]: row["text"] for row in collect_rows(extract_main_text(pages))
    }


def test_extracts_full_article_from_each_corpus_page(spark, corpus):
    actual = {
        row["page_id"]: row for row in collect_rows(plans.page_texts(spark, corpus))
    }
    pages = read_table_rows(corpus, "pages")
    rows_by_menu = defaultdict(dict)
    assert len(actual) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        row = actual[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
        menu_key = (
            page["url"].split("/")[2].lower(),
            re.search("<nav>.*</nav>", page["html"])[0],
        )
        rows_by_menu[menu_key][text] = row
    templated_rows = [
        row for rows in rows_by_menu.values() if len(rows) >= 3 for row in rows.values()
    ]
    assert templated_rows and all(row["template_blocks"] for row in templated_rows)


def test_template_without_semantic_markup_is_detected_only_by_recurrence(
    spark, either_join
):
    def make_page(n):
        quote = "<p>A saying that some articles share.</p>" * (n < 4)
        return (
            f"<div class='x{n}'><div>Welcome to our site</div><div>Sign  up today</div></div>"
            f"<div><p>Story {n} begins.</p>{quote}<div>Tell a friend</div>"
            f"<p>Story {n} ends.</p></div>"
            f"<div>Offer number {n % 3}</div>"
        )

    rows = [(n, f"https://Big.example:80/{n}", make_page(n)) for n in range(12)]
    rows += [(n, "http://big.example/copy", make_page(11)) for n in range(12, 60)]
    actual = run_text_extraction(
        spark, [*rows, (99, "http://small.example/", make_page(5))]
    )
    assert (
        actual[0] == "Story 0 begins. A saying that some articles share. Story 0 ends."
    )
    assert actual[5] == "Story 5 begins. Story 5 ends."
    assert actual[11] == actual[59] == "Story 11 begins. Story 11 ends."
    assert actual[99].startswith("Welcome to our site Sign up today Story 5")


def test_article_versions_are_not_treated_as_template(spark):
    def make_page(article_id, version):
        return f"<div>Menu</div><div><h1>Title {article_id}</h1><p>Take {version}<p>End {article_id}</div>"

    rows = [(n, "http://a.example", make_page(min(n, 6), n)) for n in range(10)]
    assert run_text_extraction(spark, rows)[9] == "Title 6 Take 9 End 6"


def test_removes_section_templates_and_keeps_articles_on_large_host(spark, either_join):
    def make_page(n):
        blocks = [f"Title {n}", f"Story {n} begins.", f"Story {n} ends."]
        layout = "<h1>{}</h1><p>{}</p><p>{}</p>"
        if n < 10:
            layout += "<div>This section is closed in the winter.</div>"
        elif n < 110:
            layout = "<h1>{}</h1><p>{}</p><p>Buy our book.</p><p>{}</p>"
        elif n < 210:
            blocks[2] = "A paragraph that many articles quote."
            layout = "<article><h1>{}</h1><p>{}</p><div>Join our club.</div><p>{}</p></article>"
        elif n < 330:
            blocks[0], blocks[2] = "One title", "An end that all versions have."
        elif n < 345:
            blocks[1:] = "A story that is told", "under many titles."
        elif n < 360:
            blocks = [generate_text(0, 12), f"Take {n}", generate_text(1, 12)]
            layout = "<p>{}</p><p>{}</p><p>{}</p>"
        return layout.format(*blocks), " ".join(blocks)

    rows = [(n, "http://a.example", make_page(n)[0]) for n in range(2000)]
    assert run_text_extraction(spark, rows) == {n: make_page(n)[1] for n in range(2000)}


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "plain 1 < 2 &amp; &#x41;&#66;&nbsp;&copy; &nosuch;",
            "plain 1 < 2 & AB © &nosuch;",
        ),
        (
            "<p>in<b>line</b> <i>tags<p>two<br>three<li>four",
            "inline tags two three four",
        ),
        (
            "<title>T</title><script>'</p>'</script><STYLE>p{}</STYLE>a<!-- <p>x -->b",
            "ab",
        ),
        ("<p title='a>b' x=\"c>d\">&lt;p&gt; &amp;lt;</p>", "<p> &lt;"),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><footer>f</footer>",
            "text",
        ),
        ("<p>text</p><form><label>Name</label><button>Go</button></form>", "text"),
        (
            "<div class='cookie-bar'>c</div><p>a <span class=ad>b <span>c</span> d</span> e",
            "a e",
        ),
        (
            "<article>a</article><div id=comments><article>a long comment</article></div>",
            "a",
        ),
        ("<p>intro</p><main>lead<article>a</article></main>", "a"),
        (
            "<p>intro</p><div role=main>a<p hidden>b<p style='display: none'>c</div>",
            "a",
        ),
        (
            "<article><header><h1>Title</h1>by me</header>a<footer>tags</footer></article>",
            "Title a",
        ),
        (
            "<form><div class=sidebar-layout><h1>T</h1>story<div id=sidebar>s</div></div></form>",
            "T story",
        ),
        ("<body class=nav-open><div class='post has-comments tag-social'>a</div>", "a"),
        (
            "<div><a href=/>Home</a> | <a href=/x>News</a></div><p>see <a href=/>this</a>",
            "see this",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d</div>e", "a b c de"),
        (
            "<div><h1>T</h1><p>a long story</div><div><p>reply</div>",
            "T a long story reply",
        ),
        (
            "<div><h1>T</h1><p>a long story</div><div class=reply><p>reply</div>",
            "T a long story",
        ),
        ("<div><h1>T</h1>by me</div><div>a long story</div>", "T by me a long story"),
        (
            "<article><h1>T</h1>story<article>reply</article></article><article>x</article>",
            "T story",
        ),
        (
            "<div class=header><h2>Site</h2></div><div class=post-header><h2>T</h2>me</div>a",
            "T a",
        ),
        (
            "<main><header><h2>T</h2></header>a<div id=sidebar><header><h2>More</h2></main>",
            "T a",
        ),
        ("a<script>never closed", "a"),
        ("a<p class='cut", "a"),
    ],
)
def test_extracts_text_from_markup(html, expected):
    assert html_to_text(html) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<main><div><h1>T</h1><p>{}</p></div><div><p>{}</p></div></main>",
        "<div><h1>T</h1><p>{}</p></div><p>{}</p>",
        "<table><tr><td><h1>T</h1>{}<td>{}</table>",
    ],
)
def test_keeps_article_text_outside_title_container(layout):
    start, rest = "a" * 700, "b" * 300
    assert html_to_text(layout.format(start, rest)) == f"T {start} {rest}"


HTML_FRAGMENTS = "< > </ <p> </p> <a> <b> <h1> <li> <svg> <header> <article> </article> <!-- = ' / x".split()


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<i class=ad>", "</i>", "<script>", " "])
    ).map("".join)
)
def test_parses_malformed_html(html):
    page = parse_page(html)
    assert all(
        0 <= first < end <= len(page.blocks)
        for first, end in zip(page.firsts, page.ends)
    )


@pytest.mark.parametrize(
    "unit", ["<div>a", "<i class=ad>a", "<a b='", "<", "<header>a", "</x>a"]
)
def test_pathological_html_parses_in_linear_time(unit):
    start = time.process_time()
    html_to_text(unit * 50_000)
    assert time.process_time() - start < 10


def test_extracts_host_from_url(spark):
    urls = [
        "HTTP://me:pw@A.example:8/x@y",
        "//a.example?q",
        "a.example/x",
        "ftp://[::1]:2/",
        "",
        None,
    ]
    hosts = create_df(spark, [(url,) for url in urls], "url string").select(
        extract_host("url")
    )
    assert [host for (host,) in hosts.collect()] == [
        *["a.example"] * 3,
        "[::1]",
        "",
        "",
    ]


def test_edge_case_rows(spark):
    article = generate_text(0, 200_000)
    rows = [
        (0, None, None),
        (1, "", ""),
        (2, None, "<p>a"),
        (2, None, "<p>a"),
        (None, "x", "b"),
    ]
    rows += [(3, "http://a.example", "<div>" * 5000 + article.replace("\n", "<p>"))]
    assert run_text_extraction(spark, rows) == {
        0: "",
        1: "",
        2: "a",
        None: "b",
        3: article.replace("\n", " "),
    }
    assert extract_main_text(create_df(spark, rows[:5], PAGES_SCHEMA)).count() == 5


def test_empty_table(spark):
    assert run_text_extraction(spark, []) == {}
