"""Test HTML-to-text rendering on synthetic pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from softrec.llm.html_text import render, extract_visible_text
from softrec.runtime import local_table

PAGES = {
    "blocks": (
        "<h1>A</h1><p>b\n  c<p>d<div>e</div><div>f<br>g<br><br>h</div>",
        "A\n\nb c\n\nd\n\ne\nf\ng\n\nh",
    ),
    "inline": ("<b>a</b>b <i> c </i> d&nbsp;&amp;&#233;&copy", "ab c d &é©"),
    "head": (
        "<!DOCTYPE html><head><title>t</title><style>p{}</style><meta charset=x>shown",
        "shown",
    ),
    "raw text": (
        'a<script>if (1<2) "</p>"</SCRIPT >b<!-- <p> -->c<textarea><b>d</textarea>',
        "abc\n<b>d",
    ),
    "attributes": ("<a title='1>2' href=x>a</a> 1 < 2", "a 1 < 2"),
    "hidden": (
        '<p hidden>x<p>a<span style="color:red; DISPLAY : none">x<b>x</b></span>b',
        "ab",
    ),
    "visibility": (
        '<div style="visibility:hidden">x<i style="visibility:visible">a</i>x</div>',
        "a",
    ),
    "sheet": (
        "<p class='a b'>x<p id=c>x<p class=B>a<i>x</i><style>/* p{} */ p.b, #c, I {display:none}</style>",
        "a",
    ),
    "cascade": (
        "<style>#a{display:block} .b{display:none} .c{display:block} .d{display:none!important}</style>"
        "<p id=a class=b>a<p class='c b'>b<p class=b style='display:block'>c<p class=d style='display:block'>x",
        "a\n\nb\n\nc",
    ),
    "media": (
        "<style>@import 'x'; @media print{.a{display:none}} @media screen{.b{visibility:hidden}}</style>"
        "<style media=print>p{display:none}</style><p class=a>a<p class=b>x",
        "a",
    ),
    "doubtful rules only show": (
        "<style>nav .a{display:none} .b,.c{display:none} nav>.b{display:block}"
        "@media (min-width:9em){.c{display:flex}}</style><p class=a>a<nav><p class=b>b<p class=c>c",
        "a\n\nb\n\nc",
    ),
    "inert sheets": (
        "<!--<style>p{display:none}--><template><style>p{display:none}</style></template><p>a",
        "a",
    ),
    "closed": (
        "<details><summary>a</summary>x</details><dialog>x</dialog><details open>b</details>",
        "a\nb",
    ),
    "template": (
        "<template><p>x<td>x</template>a<svg><title/><desc>x</desc></svg>b",
        "ab",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li><p>e</ul>f",
        "- a\n  9. b\n  10. c\n      d\n\n- e\n\nf",
    ),
    "empty items": (
        "<ol><li><li hidden>x<li><ul><li>a</ul><li value=7>b</ol>",
        "2. - a\n7. b",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": ("a<pre>\n b  c\n\n  <b>d</b></pre>e", "a\n\n b  c\n\n  d\n\ne"),
    "table": (
        "<table><caption>t<tr><th>name<th>n<tr><td>a<td>100</table>b",
        "t\nname  n\na     100\n\nb",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<br>e<td>f<tr><td colspan=2>long one<td>g</table>",
        "a  bb     c\n   d      f\n   e\nlong one  g",
    ),
    "wide cells": (
        "<table><td>東京<td>a<tr><td>e\u0301<td>b</table>",
        "東京  a\ne\u0301     b",
    ),
    "long cell": (
        f"<table><td>{'a' * 90}<td>b<tr><td>c<td>d</table>",
        f"{'a' * 90}  b\n{'c':90}  d",
    ),
    "many columns": (
        f"<table>{'<td>aa' * 40}<td>b<tr>{'<td>c' * 40}<td>d",
        f"{'aa  ' * 40}b\n{'c   ' * 40}d",
    ),
    "long colspan": (
        f"<table>{'<td>a' * 40}<td>b<tr><td colspan=40>c<td>d",
        f"{'a  ' * 40}b\n{'c':120}d",
    ),
    "far rowspan": (
        f"<table>{'<td>a' * 40}<td rowspan=2>b<td>c<tr>{'<td>d' * 40}<td>e",
        f"{'a  ' * 40}b  c\n{'d  ' * 40}   e",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table></table>",
        "a  b  c\n   d",
    ),
    "outside cells": ("<table>a<tr><td>b</td></tr></table><td>c", "a\n\nb\n\nc"),
    "misnested": ("<b>a<p>b</b>c</p></div>d</p>e", "a\n\nbc\n\nd\n\ne"),
    "cut off": ("a<p class='b", "a"),
}


@pytest.mark.parametrize("name", PAGES)
def test_renders_expected_text(name):
    html, expected = PAGES[name]
    assert render(html) == expected


TAGS = "p div ul ol li table tr td tbody caption colgroup b a h1 pre dd br select option button".split()


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), *[" x "] * 20]
        ),
        max_size=40,
    )
)
def test_malformed_html_preserves_text(parts):
    assert render("".join(parts)).count("x") == parts.count(" x ")


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x</i>", "<ul><li>x", "<table><td>x", "<b><table>x"]
)
def test_deep_nesting_preserves_text(unit):
    count = 100_000 // len(unit)
    assert render(unit * count).count("x") == count


def test_handles_oversized_table_row_and_numeric_character_reference():
    assert render("<table>" + "<td>x" * 30_000) == "  ".join("x" * 30_000)
    assert render("&#" + "1" * 5000) == "\ufffd"


@pytest.mark.parametrize(
    "unit",
    [
        "{",
        "}",
        "/*",
        "a ",
        ".a",
        "a,",
        "(",
        "@media all{",
        "a{display:none}",
        "display:",
    ],
)
def test_oversized_stylesheet_preserves_text(unit):
    assert render(f"<style>{unit * 100_000}{{display:none}}</style><p>x") == "x"


def test_extract_visible_text_handles_edge_cases(spark):
    pages = [None, "", "<p>", "plain", "plain", "<p>word " * 50_000]
    pages_df = local_table(
        spark,
        [{"html": html, "text": "mine"} for html in pages],
        "html string, text string",
    )
    rendered = [
        text for (text,) in pages_df.select(extract_visible_text("html")).collect()
    ]
    assert rendered == [None, "", "", "plain", "plain", "\n\n".join(["word"] * 50_000)]
    assert (
        pages_df.filter("html = 'absent'")
        .select(extract_visible_text("html"))
        .collect()
        == []
    )
