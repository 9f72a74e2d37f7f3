"""Tests for URL rule matching and block propagation on synthetic pages."""

from __future__ import annotations

from collections import Counter

from reqsift.llm import jobs
from reqsift.llm.urls import extract_aliases, apply_url_rules, create_rule_table
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_test_df

PAGE_SCHEMA = "page_id long, url string, html string"


def make_canonical_link_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_url_rules_handle_aliases_and_edge_cases(spark):
    cases = [
        ("http://WWW.Example.com/en/a?x#y", None, "www.example.com/en/", "allow", None),
        ("http://m.example.com/en/a", "", "example.com/en/", "block", None),
        ("http://notexample.com/en/", "", "com/", "allow", None),
        ("http://example.com/EN/", "", "com/", "allow", None),
        ("http://example.com", "", None, "allow", None),
        ("http://a.net/es", "", None, "allow", None),
        ("x://net/fr/?u=http://a.com/", "", "net/fr/", "block", None),
        (
            "example.com/en/",
            make_canonical_link_html("http://b.net/es/9"),
            None,
            "allow",
            None,
        ),
        (None, make_canonical_link_html("http://b.net/es/9"), None, "allow", None),
        (
            "https://m.example.com:443/en/a/?utm_source=x",
            "",
            None,
            "block",
            "example.com/en/",
        ),
        (
            "http://one.org/1",
            make_canonical_link_html("//two.org/2"),
            None,
            "block",
            "net/es/",
        ),
        (
            "https://two.org/2",
            make_canonical_link_html("http://uncrawled.net/es/3"),
            None,
            "block",
            "net/es/",
        ),
        (
            "http://safe.com/",
            make_canonical_link_html("http://two.org/2"),
            "com/",
            "allow",
            None,
        ),
        (
            "http://behind.org/",
            make_canonical_link_html("http://safe.com/"),
            None,
            "allow",
            None,
        ),
        ("http://loop.org/a", make_canonical_link_html("b"), None, "allow", None),
        ("http://loop.org/b", make_canonical_link_html("a"), None, "allow", None),
    ]
    rows = [(i, *case) for i, case in enumerate(cases)] + [
        (1, *cases[1]),
        (None, *cases[10]),
    ]
    pages = create_test_df(
        spark, rows, PAGE_SCHEMA, clashing=["rule", "host", "target"]
    )
    actual = apply_url_rules(pages, create_rule_table(spark, jobs.URL_RULES)).collect()
    assert Counter(
        (r.page_id, r.rule, r.verdict, r.blocked_via) for r in actual
    ) == Counter((page_id, *expected) for page_id, _, _, *expected in rows)
    url_parts = {row.page_id: (row.host, row.path) for row in actual}
    assert url_parts[0] == ("www.example.com", "/en/a")
    assert (url_parts[4], url_parts[6]) == (("example.com", ""), ("net", "/fr/"))
    assert url_parts[7] == url_parts[8] == ("", "")


def test_blocks_propagate_through_redirects_and_allow_wins_ties(spark):
    rules = [
        ("block", "bad.org", "/"),
        ("block", "tie.org", "/"),
        ("allow", "TIE.org", "/"),
    ]
    rules += [(None, "org", "/"), ("block", None, "/"), ("block", "org", None)]
    hops = [f"http://hop{number}.org/" for number in range(9)] + ["http://bad.org/"]
    redirect_rows = [*zip(hops, hops[1:]), (None, hops[0])]
    redirects = create_test_df(spark, redirect_rows, "url string, target string")
    urls = [(1, hops[0]), (2, "http://tie.org/"), (3, "http://other.org/")]
    pages = create_test_df(spark, urls, "page_id long, url string")
    actual = collect_by_id(
        apply_url_rules(pages, create_rule_table(spark, rules), redirects), "page_id"
    )
    assert [actual[page_id]["verdict"] for page_id in (1, 2, 3)] == [
        "block",
        "allow",
        "allow",
    ]


def test_resolves_canonical_and_meta_refresh_links(spark):
    targets_by_html = {
        "<LINK HREF=/top REL=Canonical>": "https://a.org/top",
        make_canonical_link_html(
            "../up/./x?a=1&amp;b=2"
        ): "https://a.org/one/up/x?a=1&b=2",
        make_canonical_link_html("?page=2"): "https://a.org/one/two/page?page=2",
        "<meta content='0; URL=next' http-equiv='Refresh'>": "https://a.org/one/two/next",
        f"<!-- {make_canonical_link_html('/no')} --><script>'{make_canonical_link_html('/no')}'</script>": None,
        '<link rel="stylesheet" href="/no"><meta http-equiv="refresh" content="30">': None,
        "<p>" * 100_000 + make_canonical_link_html("/late"): "https://a.org/late",
    }
    pages = create_test_df(
        spark,
        [(1, "https://a.org/one/two/page?q", html) for html in targets_by_html],
        PAGE_SCHEMA,
    )
    actual = [row.target for row in extract_aliases(pages).collect()]
    assert sorted(actual) == sorted(filter(None, targets_by_html.values()))


def test_url_verdicts_match_sql(spark, corpus_dir):
    corpus.assert_matches_sql(
        jobs.url_verdicts(spark, corpus_dir), "winning_url_rules", corpus_dir
    )
