"""Tests for browser-style parsing of malformed HTML. All markup is synthetic, and much is intentionally invalid."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsight.functions import markup
from shelfsight.functions.html import page_anchors
from shelfsight.operators.pages import read_pages
from tests.support import collect_rows, values

CASES = {
    "page_title": {
        None: None,
        "<p>no title": None,
        "<title></title>": "",
        "<TITLE> A&nbsp;<b>\n&amp; B </title><title>second</title>": "A <b> & B",
        "<svg><title>logo</title></svg><title>real": "real",
        "<!-- <title>a</title> --><script>'<title>b</title>'</script>": None,
    },
    "snapshot": {
        None: None,
        "": "",
        "<title>head</title>bare <b>te</b>xt": "bare text",
        "<body><title>late</title></body></html>after": "late\nafter",
        "a<br>b<img src=x>c<script>if (1 < 2) '</p>'</script>d": "a\nbc\nd",
        "<table><tr><td>a<td>b<tr><th>c</table>": "a b\nc",
        "a<!-- <p> -->b<!-->c<!-- never closed <p>d": "abc",
        '1 < 2 &lt; 3 &#8363; &bogus;<p title="a>b">c<a href="cut': "1 < 2 < 3 ₫ &bogus;\nc",
        "<svg/>a<svg><svg></svg>hidden</svg>b<svg><title>open</svg>c<svg><g><p>d": "a\nb\nc\nd",
        "<head><template><p>t</p></template><title>Head</title></head><body>b": "b",
        "a<table> <tr><td>c</td>b</tr><tr><td>d<table><td>f</td>e</table></table>": "ab\nc\nde\nf",
        "<iframe><p>fallback</p></iframe>Cafe\N{COMBINING ACUTE ACCENT}": "Cafe\N{COMBINING ACUTE ACCENT}",
    },
    "pruned_text": {
        "a<nav>x</nav>b<img class=menu>c": "abc",
        "<DIV CLASS='top menu'><div>x</div>y</DIV>a<p class=menu-like>b<p class=Menu>c<p id=menu>d": "a\nb\nc\nd",
        "<body class=menu>a<span id=header>x</span><i data-class=menu>b": "ab",
        "<p class=menu>x<div>a</div>": "a",
        "<p>a<header>x</header>b": "a\nb",
        "<ul><li class=menu>x<ul><li>y</ul>z<li>a</ul>": "a",
        "<section><nav>x<div>y</section>a": "a",
        "<table><tr class=header><td>x<tr><td class=menu>y<td>a</table>b": "a\nb",
        "<div class=menu><table><tr><td></div>x</table>y</div>a": "a",
        "<dl><dt class=header>x<dd>a</dl><h2 class=header>y</h3>b": "a\nb",
        "<a class=menu>x<a>a</a><b class=menu><p>y</b>b</p>": "ab",
        "<span class=menu><div></span>x</div></span>a<div class='menu'/>y": "a",
        "<td class=menu>a": "a",
        "<p><a class=menu>x<p>y": "",
        "<p><a class=menu>x<p>y</a>a<p><b class=menu>z</p></b>b<p><a id=header>z<p><a>c": "a\nb\nc",
        "<p><b class=menu>x</p><table><td>a<i class=menu>y<td>b</table>z": "a b",
        "<table class=menu><h1>T</h1><tr><td>x</table>": "T",
        "a<aside>never closed<p>x": "a",
    },
    "markdown": {
        "<h1>A <a href=x>b</a><br>c</h1><h6>d</h6>e": "# A b\n# c\n###### d\ne",
        "<ol><li>a<ul><li>b</ul>c<li><h2>d</h2><p>e</ol>f": "- a\n- b\n- c\n## d\n- e\nf",
        "<table><tr><td></td><td> </td></tr><tr><th>a<td><td><h1>b</h1>c</table>": "| a |  | b c |",
        "<table><tr><td>a<table><td>b<tr><td>c</table>d<td>e</table>": "| a b c d | e |",
        "<table><tr><td>Ship</td><td>3 đ</td></tr><div>15 đ 12 đ</div></table>": "15 đ 12 đ\n| Ship | 3 đ |",
        "<table><h1>a<tr><td>b</table>": "# a\n| b |",
        "<template><h1>{{name}}</h1></template><h1>a</h1>": "# a",
        "<li><table><td>a<td class=menu>x<td>cut off": "| a | cut off |",
        "<table><caption>a</caption><thead><tr><th>b<tbody><tr><td>*c*</table>": "a\n| b |\n| *c* |",
    },
}


def make_pages_df(spark, sources):
    return spark.createDataFrame(
        [(source, source) for source in sources], "source string, html string"
    )


@pytest.mark.parametrize("text", CASES)
def test_page_text(spark, text):
    assert (
        dict(
            values(read_pages(make_pages_df(spark, CASES[text]), text), "source", text)
        )
        == CASES[text]
    )


def test_only_model_inputs_are_truncated_to_their_budgets(spark):
    columns = ("snapshot", "markdown", "pruned_text")
    pages_df = make_pages_df(spark, ["📚" * 20_000])
    assert [
        len(text) for text in values(read_pages(pages_df, *columns), *columns)[0]
    ] == [8_000, 15_000, 20_000]
    assert [
        len(text)
        for text in values(read_pages(pages_df, *columns, budgets={}), *columns)[0]
    ] == [20_000] * 3


def test_anchors(spark):
    html = """<A HREF=/a/ Class="x  y"><a href='?a=1&amp;b=2&copy=3&#38;' href=second><a href><a data-href=x>
        <abbr href=x><textarea><a href=x></textarea><p title="<a href=x>"><a title=">" href = "b"><a href="cut"""
    anchors = collect_rows(
        make_pages_df(spark, [html]).select(page_anchors("html").alias("anchors"))
    )[0]["anchors"]
    assert values(anchors, "href") == ["/a/", "?a=1&b=2&copy=3&", "", None, "b"]
    assert anchors[0]["classes"] == ["x", "y"]


@pytest.mark.parametrize(
    ("html", "count"),
    [
        ("<svg><title>logo</svg><a href=x>", 1),
        ("<svg><script/></svg><a href=x>", 1),
        ("<script/><a href=x></script>", 0),
        ("<template><a href=x></template>", 0),
        ("<p><a href=x>reopened<p>but one link", 1),
    ],
)
def test_anchors_around_svg_script_and_template_elements(html, count):
    assert markup.extract_anchor_attributes(html) == [{"href": "x"}] * count


TAGS = "a b p div li ul table tr td h1 svg title script nav body br template".split()
FRAGMENTS = [
    *[f"<{tag} id=x>" for tag in TAGS],
    *[f"</{tag}>" for tag in TAGS],
    "x",
    "<",
    "<!--",
    '="',
]


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(max_examples=1_000, database=None, deadline=None)
def test_start_and_end_events_are_balanced(fragments):
    depths = dict.fromkeys(TAGS, 0)
    for kind, name, _ in markup.events("".join(fragments)):
        depths[name] = (
            depths.get(name, 0) + (kind == markup.START) - (kind == markup.END)
        )
        assert depths[name] >= 0
    assert not any(depths.values())


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", "<p a='", "<span></div>", "<table><td></li>", "&"]
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    markup.events(piece * 100_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    ("opening", "deepening", "probing"),
    [
        ("<span><div>", "<i>", "</span>"),
        ("<li><ul>", "<div>", "<li>x</li>"),
        ("<p>", "<b id=x>", "<p>x"),
        ("", "<b><div>", "</b>"),
        ("", "<table>x<td>", "</table>"),
    ],
)
def test_deeply_nested_pages_parse_in_linear_time(opening, deepening, probing):
    start_time = time.process_time()
    markup.events(opening + deepening * 70_000 + probing * 70_000)
    assert time.process_time() - start_time < 10
