"""Test text extraction from handwritten HTML, both well-formed and malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.html_text import extract_text, render
from tests.builders import bag

HTML_TO_TEXT_CASES = {
    "<h1>Top</h1>\n<p>One  <b>bo</b>ld\nline<p>Two<br>lines<br></p>end": "Top\n\nOne bold line\n\nTwo\nlines\n\nend",
    "<div>a</div> <div><div>b</div></div>c<hr>d<br><br>e": "a\nb\nc\n\nd\n\ne",
    "<head><title>t</title><style>p{}</style><p>no body tag": "no body tag",
    '<script>if (a<b) "</p><p>x"</script><!-- <p>y --><noscript>z</noscript>shown<!-- open': "shown",
    "a &amp; b &lt;i&gt; &copy &#x41;&#66;&nbsp;c 1 < 2": "a & b <i> © AB c 1 < 2",
    '<a title="a > b" href=/x/>link</a><img alt=picture> text<a href="cut': "link text",
    "<p hidden>a<p>b<span style='DISPLAY: none !important'>c<b>d</b></span>e<template>f</template>": "be",
    '<div style="visibility:hidden">a<i style="visibility:visible">b</i></div><dialog>c</dialog>': "b",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>": "a\nc\nd",
    "<b>a<p>b</b>c</p></i></div>d<svg><defs/><text>e</text></svg>": "a\n\nbc\n\nde",
    "<pre>\n  x = 1\n\n  <b>y</b>  = 2\n</pre>after": "  x = 1\n\n  y  = 2\n\nafter",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li hidden>x<li>e</ul>f": "- a\n  9. b\n     c\n  10. d\n- e\n\nf",
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<table><caption>Cap<th>Name<th>N<tr><td>Al<td>100<tr><td><td>7</table>": "Cap\nName  N\nAl    100\n      7",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<td>d</table>": "a  b  c\n   wide one  d",
    "<table><tr><td>a<br>bcd<td>e<tr><td>日本<td>f</tr>stray</table>": "stray\na     e\nbcd\n日本  f",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
}


@pytest.mark.parametrize("html", HTML_TO_TEXT_CASES)
def test_renders_expected_layout(html):
    assert render(html) == HTML_TO_TEXT_CASES[html]


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<td colspan=999 rowspan=0>", "<p>"],
)
def test_preserves_text_in_deeply_nested_and_long_pages(opening):
    assert render("<table>" + f"{opening}word " * 3000).split().count("word") == 3000


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<!--", '<a b="', "<", "</", "&#1", "<script>"]
)
def test_unterminated_markup_does_not_hang(unfinished):
    assert render("text " + unfinished * 100_000 + "1" * 5000).startswith("text")


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<", "</"]),
            st.sampled_from("a b p li ol table tr td pre h1 br".split()),
        )
    )
)
def test_preserves_all_words_for_arbitrary_tag_sequences(tags):
    page = "".join(f"{bracket}{name}> w{i} " for i, (bracket, name) in enumerate(tags))
    assert sorted(
        int(word[1:]) for word in render(page).split() if word[0] == "w"
    ) == list(range(len(tags)))


def test_handles_nulls_duplicates_column_collisions_and_empty_tables(spark):
    pages_df = spark.createDataFrame(
        [(None, 1), ("", 2), ("<p>a", 3), ("<p>a", 3)], "html string, text int"
    ).coalesce(1)
    assert bag(extract_text(pages_df)) == bag(
        [(None, None), ("", ""), ("<p>a", "a"), ("<p>a", "a")]
    )
    assert extract_text(pages_df.limit(0)).collect() == []
