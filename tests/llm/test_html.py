"""Test HTML text layout on synthetic pages and compare supplied pages against HTMLParser."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reqsift.llm import jobs
from reqsift.llm.html_text import extract_text, render
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_test_df

HTML_LAYOUT_CASES = {
    "<h1>Top</h1><p>One <b>bo</b>ld\n  word<p>Two<br>lines": "Top\n\nOne bold word\n\nTwo\nlines",
    "<div>a</div><div> b <span> c </span> d</div>e<br><br>f": "a\nb c d\ne\n\nf",
    "<head><title>no</title><script>if (a<b) '</p>'</script>yes<!-- <p>no -->": "yes",
    "1 < 2 &amp;&lt; &#233;&nbsp;<a href='>' title=it's>link</a>": "1 < 2 &< é\xa0link",
    "a<p hidden>no<p>b<i style='color:red; DISPLAY: none'>no</i>": "a\n\nb",
    "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div>": "yes",
    "<style>.x, #y {display:none} @media print {p {display:none}}</style>"
    "<b class='w x'>no</b><b id=y>no</b><p>yes": "yes",
    "<template><p>no</template><dialog>no</dialog><svg><desc>no</desc><defs/><text>yes": "yes",
    "x<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li><li>f</ul>y": (
        "x\n\n* a\n* b\n  9. c\n  10. d\n      e\n* f\n\ny"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "a<pre>\n  b  c\n\n d</pre>e": "a\n\n  b  c\n\n d\n\ne",
    "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Gooseberry<td>7<tr><td><td>12</table>": (
        "Stock\nItem        Count\nGooseberry  7\n            12"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>": (
        "a  wide cell  z\n   b  c       y"
    ),
    "<table><tr><td>語語<td>one<br>two<tr><td>x<td><table><td>p<td>q</table></table>": (
        "語語  one\n      two\nx     p  q"
    ),
    "<div><table><td>a</div><td>b</table></span>c</p>d<a href='": "a  b\n\nc\n\nd",
}


@pytest.mark.parametrize("markup", HTML_LAYOUT_CASES)
def test_renders_expected_layout(markup):
    assert render(markup) == HTML_LAYOUT_CASES[markup]


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td colspan=9999999>", "<b></i>"]
)
def test_deep_nesting_preserves_words_with_bounded_output_size(opening):
    text = render(f"{opening}word " * 5000)
    assert text.count("word") == 5000
    assert len(text) < 200 * 5000


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "/"]),
            st.sampled_from(
                "p div table tr td th tbody caption ul li b a pre br h1 dd".split()
            ),
        ),
        max_size=40,
    )
)
def test_malformed_html_preserves_all_words(tags):
    markup = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    actual = [word for word in render(markup).split() if word != "*"]
    assert sorted(actual) == sorted(f"w{i}" for i in range(len(tags)))


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a")]
    rows += [(None, f"&#{'9' * 5000};"), (4, "<" * 10**6)]
    pages_df = create_test_df(
        spark, rows, "page_id long, html string", clashing=["Text"]
    )
    actual = sorted(row.text for row in extract_text(pages_df).collect())
    assert actual == ["", "", "<" * 10**6, "a", "a", "\N{REPLACEMENT CHARACTER}"]


class _VisibleTextParser(HTMLParser):
    text, inside = "", None

    def handle_starttag(self, tag, attrs):
        self.inside = tag
        self.text += "*" * (tag == "li")

    def handle_endtag(self, tag):
        self.inside = None

    def handle_data(self, data):
        self.text += data * (self.inside not in ("script", "style", "title"))


def test_supplied_pages_keep_all_visible_characters(spark, corpus_dir):
    actual = collect_by_id(jobs.page_texts(spark, corpus_dir), "page_id")
    for page_id, markup in corpus.read_input_rows(
        corpus_dir, "pages", "page_id", "html"
    ):
        parser = _VisibleTextParser()
        parser.feed(markup)
        assert "".join(actual[page_id]["text"].split()) == "".join(parser.text.split())
