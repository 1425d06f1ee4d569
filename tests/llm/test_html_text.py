"""Tests for rendering HTML as visible plain text. All test pages are synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm import queries
from cartwheel.llm.html_layout import render
from cartwheel.llm.html_text import extract_text
from cartwheel.llm.html_tree import Tree
from tests.llm.corpus import frame, many_examples
from tests.support.fixtures import collect_multiset, get_sample_dir

RENDERING_CASES = {
    "white space collapses": (
        "  a \n b<b> c </b> <i>d</i>e&nbsp;&nbsp;f ",
        "a b c de  f",
    ),
    "blocks": (
        "<h1>T</h1>a<div>b</div><div><div>c</div></div><p>d</p><hr>e",
        "T\n\na\nb\nc\n\nd\n\ne",
    ),
    "line breaks": ("a<br>b<br><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "paragraphs end each other": (
        "<p><b>a<p>b<div>c</div>d</p>e",
        "a\n\nb\n\nc\nd\n\ne",
    ),
    "a hidden paragraph ends too": ("<p hidden>a<p>b", "b"),
    "head and body are implied": (
        "<head><title>t</title><meta>a<body>b</html>c",
        "abc",
    ),
    "preformatted": ("x<pre>\n a  b\n\n\tc &lt;\n</pre>y", "x\n\n a  b\n\n\tc <\n\ny"),
    "references": (
        "&amp;&eacute;&#x41;&#0000000066;&copy &nope; a&shy;b",
        "&éAB© &nope; ab",
    ),
    "stray brackets": (
        "1 < 2 <3 > 0 <a title='>' href=x>link</a><b",
        "1 < 2 <3 > 0 link",
    ),
    "comments": ("<!DOCTYPE html>a<!-- <p>b -->c<!-->d<?php e ?>f<!-- g", "acdf"),
    "scripts": (
        "a<script>'</p>'</SCRIPT >b<style>p{}</style><noscript>c</noscript><template><p>d</template>e",
        "abe",
    ),
    "hidden": (
        "a<p hidden>b</p><i style='color:red; DISPLAY : none'>c</i><u style=opacity:0.0>d</u>e",
        "ae",
    ),
    "not hidden": (
        "<i aria-hidden=true>a</i><i style='opacity:0.5' title=hidden>b</i>",
        "ab",
    ),
    "visibility is inherited": (
        "<div style=visibility:hidden>a<b>b<i style=visibility:visible>c</i></b></div>",
        "c",
    ),
    "style sheets": (
        "<style>/* .b{display:none} */ .a, #c {display:none} i.a{display:block} @media print{.b{display:none}}</style>"
        "<b class='x a'>1</b><b class=b>2</b><b id=c>3</b><i class=a>4</i><b class=a style=display:inline>5</b>",
        "2\n4\n5",
    ),
    "descendants and children": (
        "<style>.m i, DIV.n > b {display:none}</style>"
        "<div class='m n'><u><i>1</i><b>2</b></u><b>3</b></div><i>4</i><p class=n><b>5</b>",
        "2\n4\n\n5",
    ),
    "attributes and negations": (
        "<style>.t:not(.on), [data-Shut], i[lang='a b'], .x.y {display:none}</style>"
        "<b class=t>1</b><b class='t on'>2</b><b data-shut>3</b><i lang='a b'>4</i><i lang=a class=x>5</i>",
        "25",
    ),
    "specificity and importance": (
        "<style>#a b{display:none} .c.c{display:inline} .d{display:none!important} .d{display:inline}</style>"
        "<u id=a><b class=c>1</b></u><b class=d style=display:inline>2</b>"
        "<b class=d style='display:inline !important; display:none'>3</b>",
        "3",
    ),
    "implied tags match": (
        "<style>tbody>tr>.a, table>tr{display:none}</style><table><td class=a>1<td>2",
        "2",
    ),
    "other selectors hide nothing": (
        "<style>b:hover, b::after, i+b, >b, [x^=y], :not(i, b, u){display:none}</style><b x=y>1</b>",
        "1",
    ),
    "html and body are two elements": (
        "<html class=js><style>.m, html>body>i{display:none} .js .open .m{display:block}</style>"
        "<body class=open><i>1</i><p class=m>2",
        "2",
    ),
    "a page that waits for a script": (
        "<style>html{visibility:hidden} body{display:none!important}</style>a",
        "a",
    ),
    "media": (
        "<style>@media print, screen{.a{display:none}} @media screen and (max-width:9px){.b{display:none}}"
        ".c{display:none}</style><b class=a>1</b><b class=b>2</b><b class=c>3</b>",
        "2",
    ),
    "text without size": (
        "<p style=font-size:0>a<b style=font-size:2em>b</b><b style=font-size:.9rem>c</b>",
        "c",
    ),
    "boxes out of sight": (
        "<p style='position:absolute;left:-9999px'>a<p style=left:-9999px>b<p style='position:fixed;top:-5px'>c"
        "<p style='height:0;overflow:hidden'>d<p style=height:0>e<p style='height:0;overflow:hidden;padding:0 0 50%'>f",
        "b\n\nc\n\ne\n\nf",
    ),
    "closed boxes": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "drawings": ("<svg><title/><desc>a</desc><text>b</text></svg><svg hidden/>c", "bc"),
    "misnested formatting": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "bullets": (
        "x<ul><li>a<li>b<br>c<ul><li>d</ul><li hidden>e<li>f</ul>y",
        "x\n\n- a\n- b\n  c\n  - d\n- f\n\ny",
    ),
    "numbers": (
        "<ol start=9><li>a<li>b<ol type=a><li>c</ol><li value=20>d</ol>",
        "9. a\n10. b\n    a. c\n20. d",
    ),
    "falling numbers": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "indents": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "cells align": (
        "<table><caption>c<th>name<th>n<tr><td>漢<td>100<tr><td><td>7</table>",
        "c\nname  n\n漢    100\n      7",
    ),
    "cells span": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>d</table>",
        "a  wide cell  z\n   b  c       d",
    ),
    "cells of several lines": (
        "<table><td>a<br>bbb<td><table><td>c<td>d<tr><td>ee<td>f</table></table>",
        "a    c   d\nbbb  ee  f",
    ),
    "row groups": (
        "<table><tfoot><td>3<tbody><td>2<tr hidden><td>x<thead><td>1</table>",
        "1\n2\n3",
    ),
    "strays go before their table": (
        "<table>a<tr><td>b</td><i>c</i></table><td>d",
        "ac\n\nb\n\nd",
    ),
}


@pytest.mark.parametrize(
    ("html", "text"), RENDERING_CASES.values(), ids=RENDERING_CASES
)
def test_rendering(html, text):
    assert render(Tree(html)) == text


VISIBLE_TAGS = "a b blockquote br caption dd div dl h1 h2 li ol option p pre select span table tbody td th tr ul".split()
TAGS = st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(VISIBLE_TAGS))


@many_examples
@given(tags=st.lists(TAGS, min_size=20, max_size=60))
def test_malformed_html_renders_each_word_exactly_once(tags):
    text = render(
        Tree(
            "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags * 12))
        )
    )
    assert sorted(int(word[1:]) for word in text.split() if word[0] == "w") == list(
        range(12 * len(tags))
    )


PATHOLOGICAL_HTML = {
    "deep": "<div>w",
    "deep lists": "<ul><li>w",
    "deep tables": "<table><td>w<td>",
    "stray end tags": "<b>w</i>",
    "misnested": f"{'<b>' * 8}<div>w{'</b>' * 8}",
    "open quote": "w<a x='",
    "open comment": "w<!--",
    "long number": "w&#" + "9" * 5000,
}


@pytest.mark.parametrize("unit", PATHOLOGICAL_HTML.values(), ids=PATHOLOGICAL_HTML)
def test_pathological_html_has_bounded_runtime_and_output_size(unit):
    html = unit * 3000
    start_time = time.process_time()
    text = render(Tree(html))
    assert text.count("w") in (1, 3000)
    assert len(text) < 100 * len(html)
    assert time.process_time() - start_time < 10


def test_many_long_selectors_on_deeply_nested_html_have_bounded_runtime():
    stylesheet = "".join(
        f".c{i} div, {'div ' * (i % 30)}> .c{i} {{display:none}}" for i in range(3000)
    )
    start_time = time.process_time()
    assert (
        render(Tree(f"<style>{stylesheet}</style>" + "<div>w" * 3000)).count("w")
        == 3000
    )
    assert time.process_time() - start_time < 10


def test_one_long_cell_does_not_pad_all_rows():
    text = render(Tree(f"<table><td>{'x' * 50_000}<td>y" + "<tr><td>a<td>b" * 100))
    assert 50_000 < len(text) < 70_000


def test_extracts_title_and_text_from_edge_case_rows(spark):
    long_page = "<title> A &amp;\n B </title>" + "<p>word" * 50_000
    rows = [(1, None), (2, ""), (None, "plain"), (None, "plain"), (3, long_page)]
    result_df = extract_text(frame(spark, rows, "page_id bigint, html string")).select(
        "page_id", "title", "text", "row"
    )
    assert collect_multiset(result_df) == {
        (1, None, "", "extra"): 1,
        (2, None, "", "extra"): 1,
        (None, None, "plain", "extra"): 2,
        (3, "A & B", "\n\n".join(["word"] * 50_000), "extra"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert extract_text(frame(spark, [], "html string")).collect() == []


def test_sample_page_text_includes_heading_and_excludes_scripts(spark):
    pages = queries.page_texts(spark, get_sample_dir("sf0.01")).collect()
    assert len(pages) == 250
    assert all(
        page.title in page.text and "track(" not in page.text and "©" in page.text
        for page in pages
    )
