"""Tests for HTML-to-text rendering. The malformed markup is synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sliceload.llm import queries
from sliceload.llm.html_text import extract_text, render_html
from tests.llm.support import LONG_TEXT
from tests.support import to_multiset, frame, query_duckdb

PAGES_SCHEMA = "page_id bigint, html string, text string, title string, doc_id string"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("a \n<b> b</b>c<i> </i> d", "a bc d"),
        ("<h1>T</h1><p>a<p>b<div>c</div><div>d</div>", "T\n\na\n\nb\n\nc\nd"),
        ("<p><b>a<br><p>b<br><br>c</br>d", "a\n\nb\n\nc\nd"),
        ("a</p>b", "a\n\nb"),
        ("<h1>a<h2>b</h1>c", "a\n\nb\n\nc"),
        ("<b>a<p>b</b>c</p>", "a\n\nbc"),
        ("x<pre>\n a  b\r\n\n\tc</pre>", "x\n\n a  b\n\n\tc"),
        ("1 &lt; 2 &amp;&nbsp;&#x6c34; < 3 &bogus;", "1 < 2 & 水 < 3 &bogus;"),
        ("&#" + "9" * 5000 + ";&#0000000065;", "�A"),
        ("<a title='a>b' href=x>c</a><!-- <p>d --><?e?>f<p class=\"", "cf"),
        ("<blockquote><p>a<p>b</blockquote>", "> a\n>\n> b"),
        ("<dl><dt>a<dd>b<dt>c</dl>", "a\n    b\nc"),
    ],
)
def test_renders_blocks_whitespace_and_implied_tags(page, expected):
    assert render_html(page)[1] == expected


@pytest.mark.parametrize(
    "hidden",
    [
        '<script>"</p>x"</SCRIPT ><style>x{}</style><noscript><p>x</noscript>',
        "<head><meta x><title>x</title></head>",
        "<template><td>x<div></template>",
        "<span hidden>x<b>x</b></span><i style='color: red; DISPLAY : none'>x</i>",
        "<dialog>x</dialog><video>x</video><svg><title/><desc>x</desc></svg>",
        "<span style='visibility:hidden'>x<b>x</b></span>",
    ],
)
def test_omits_hidden_content(hidden):
    assert render_html(f"a{hidden}b")[1] == "ab"


@pytest.mark.parametrize(
    "page",
    [
        "<p hidden>x<p>a",
        "<p style='visibility:hidden'>x<b style='visibility:visible'>a</b>",
        "<details><summary>a</summary>x</details>",
        "<details open>a</details>",
        "<p aria-hidden=true title=hidden>a",
        "<table><tr hidden><td>x<tr><td hidden>x<td>a",
    ],
)
def test_preserves_visible_content_next_to_hidden_content(page):
    assert render_html(page)[1] == "a"


@pytest.mark.parametrize(
    ("sheet", "shown"),
    [
        (".x { display: none }", "b d"),
        ("#one, DIV > P.y { DISPLAY: NONE", "c d"),
        ("div .x { display: none }", "b d"),
        ("div>.x { display: none }", "b c d"),
        ("body > div * p.x.y { display: none }", "a b d"),
        (".X, p.z { display: none }", "a b c d"),
        ("#one { display: block } .x { display: none }", "a b d"),
        (".x { display: none } .y { display: block }", "b c d"),
        ("p { display: none }", "d"),
        ("p { display: none ! important } #one { display: block }", ""),
        ("div { visibility: hidden } .y { visibility: visible }", "b c d"),
        (
            "@import 'a;b'; @media print { p { display: none } } .y { display: none }",
            "a d",
        ),
        ("@media screen { .y { display: none } } #one { display: none }", "d"),
        ("@media (max-width: 9px) { p { display: none } }", "a b c d"),
        ("/* p { display: none } */ .x { content: '}'; display: none }", "b d"),
        ("p:hover, p + p, p[x], > p, p >, , p::after { display: none }", "a b c d"),
    ],
)
def test_visibility_follows_css_cascade(sheet, shown):
    body = """<div><p id=one class=x>a<p class=y>b<section><p class='x  y'>c</div>
        <p style='display: block'>d</p>"""
    assert render_html(f"{body}<style>{sheet}</style>")[1].split() == shown.split()


@pytest.mark.parametrize(
    ("sheet", "shown"),
    [
        ("html p, .away b { display: none }", "b c"),
        ("html.plain > body.home > p { display: none }", "b c"),
        ("#late b { display: none }", "a"),
        ("html > p, .home .plain p { display: none }", "a\n\nb c"),
        ("body { white-space: pre }", "a\n\nb  c"),
        ("html { visibility: hidden } body { display: none }", "a\n\nb c"),
    ],
)
def test_css_rules_match_html_and_body_but_cannot_hide_them(sheet, shown):
    body = "<body class=home><p>a</p><body class=away id=late><b>b  c"
    assert render_html(f"<html class=plain><style>{sheet}</style>{body}")[1] == shown


@pytest.mark.parametrize("opening", ["<style media=print>", "<template><style>"])
def test_ignores_print_and_template_stylesheets(opening):
    assert render_html(f"<p>a</p>{opening}p {{ display: none }}")[1] == "a"


@pytest.mark.parametrize(
    "piece", ["a", "{", "}", "/*", "'", "a ", ".a", "display ", "@media{"]
)
def test_parses_long_malformed_stylesheets_in_linear_time(piece):
    assert (
        render_html(f"<style>{piece * 100_000}{{display:none}}</style><p>a")[1] == "a"
    )


@pytest.mark.parametrize(
    ("attributes", "markers"),
    [
        ("type=a start=26", "z. aa. ab."),
        ("type=A start=0", "0. A. B."),
        ("type=i start=48", "xlviii. xlix. l."),
        ("type=I start=3998", "MMMCMXCVIII. MMMCMXCIX. 4000."),
        ("reversed", "3. 2. 1."),
        ("reversed start=1 type=x", "1. 0. -1."),
    ],
)
def test_ordered_lists_respect_type_start_and_reversed(attributes, markers):
    page = f"<ol {attributes}><li>w<li hidden>x<li>w<li>w"
    assert render_html(page)[1].split()[::2] == markers.split()


def test_table_cells_respect_alignment_and_zero_rowspan():
    page = """<table><tr><td rowspan=0>a<td>amount<td>state
        <tr><td align=RIGHT>12<td style='text-align: center'>x"""
    assert render_html(page)[1].split("\n") == ["a  amount  state", "       12    x"]


def test_renders_nested_lists_with_bullets_and_numbers():
    page = (
        "<ol start=9><li>a<br>b<li hidden>x<li>c<ul><li>d<li>e</ul><li value=20>f</ol>g"
    )
    assert render_html(page)[1] == "9. a\n   b\n10. c\n    - d\n    - e\n20. f\n\ng"


def test_table_cells_are_aligned_across_spans_and_wide_characters():
    page = """<table><caption>Stock</caption><thead><th>item<th>n<th>note
        <tbody><tr><td rowspan=2>水水水<td>1<td>a<br>b<tr><td>1000<td>c
        <tr><td colspan=2>both<td>d<tr><td><td><td>e</table>after"""
    assert render_html(page)[1].split("\n") == [
        "Stock",
        "item    n     note",
        "水水水  1     a",
        "              b",
        "        1000  c",
        "both          d",
        "              e",
        "",
        "after",
    ]


def test_one_long_cell_does_not_widen_all_rows():
    rows = render_html(f"<table><tr><td>{'x' * 9000}<td>a<tr><td>y<td>b")[1].split("\n")
    assert list(map(len, rows)) == [9003, 63]


@pytest.mark.parametrize(
    "tags", ["<div>", "<b>", "<table><td>", "<ul><li>", "<table><caption>"]
)
def test_deep_nesting_preserves_all_text(tags):
    assert render_html(f"{tags}w " * 3000)[1].count("w") == 3000


TAGS = "p div b a li ul ol table tr td th tbody caption form pre br h1 dd blockquote option".split()
MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
CELL_SPAN_TAGS = [
    "<td colspan=3>",
    "<td rowspan=3>",
    "<td rowspan=0 colspan=-1>",
    "<td colspan=999999999>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(MARKUP + CELL_SPAN_TAGS * 3 + ["<table>", "<tr>"] * 5),
        max_size=40,
    )
)
def test_tag_soup_renders_each_word_exactly_once(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_html(page)[1]))) == list(
        range(len(tags))
    )


def test_sample_pages_preserve_visible_words_in_order(spark, samples):
    sample_dir = str(samples / "sf0.01")
    text_by_page_id = {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page_id, page in query_duckdb(sample_dir, "SELECT page_id, html FROM pages"):
        stripped_text = re.sub(
            r"(?s)<(head|script|style)>.*?</\1>|<!--.*?-->|<[^>]*>", " ", page
        )
        assert (
            re.sub("(?m)^- ", "", text_by_page_id.pop(page_id)).split()
            == html.unescape(stripped_text).split()
        )
    assert not text_by_page_id


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        (1, None),
        (None, ""),
        *[(2, "<title> a\nb </title>c")] * 2,
        (3, f"<p>{LONG_TEXT}"),
    ]
    actual = extract_text(
        frame(spark, [(*row, "x", "x", "x") for row in rows], PAGES_SCHEMA)
    )
    expected = [
        (1, None, ""),
        (None, None, ""),
        *[(2, "a b", "c")] * 2,
        (3, None, LONG_TEXT),
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert extract_text(frame(spark, [], PAGES_SCHEMA)).collect() == []
