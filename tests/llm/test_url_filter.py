from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.specification import URL_FILTER_RESULTS_SQL
from starloom.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlTrie, evaluate_urls
from starloom.sources.records import from_records
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, get_query_plan

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.one_of(st.just(""), st.text("ab/", max_size=4).map("/".__add__))
RULES = st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)

# Synthetic URLs with their expected host, path, matched rule and verdict.
CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("example.net/de/", "", "", None, ALLOW),
    (
        "https://WWW.Example.NET/en/a?b=/c#d",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("https://example.net/en", "example.net", "/en", "net/", BLOCK),
    ("https://anexample.net/en/", "anexample.net", "/en/", "net/", BLOCK),
    ("https://É.org/fr/x://y", "É.org", "/fr/x://y", "org/fr/", ALLOW),
    ("https://example.com?/de/", "example.com", "", None, ALLOW),
    ("https://a.net", "a.net", "", None, BLOCK),
    ("https://me@example.com.:8080/de/", "me@example.com.:8080", "/de/", None, BLOCK),
    ("://net" + "/x" * 100_000, "net", "/x" * 100_000, "net/", BLOCK),
]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(RULES, min_size=10), HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    assert UrlTrie(rules).match(host, path) == max(
        matching_rules, key=UrlRule.precedence, default=None
    )


def test_tie_break_prefers_longer_host_then_block_rule():
    host_rule = UrlRule(ALLOW, "a.org", "/")
    path_rule = UrlRule(BLOCK, "org", "/fr")
    assert UrlTrie([path_rule, host_rule]).match("a.org", "/fr") == host_rule
    assert (
        UrlTrie([path_rule, path_rule._replace(verdict=ALLOW)]).match("org", "/fr")
        == path_rule
    )


def test_rejects_rule_list_too_large_to_broadcast():
    with pytest.raises(ValueError, match="more than 5 nodes"):
        UrlTrie(queries.URL_RULES, max_nodes=5)


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_edge_case_urls(spark, copies):
    pages_df = from_records(spark, [case[:1] for case in CASES] * copies, "url string")
    verdicts_df = evaluate_urls(
        with_conflicting_columns(pages_df, "host", "Verdict"),
        UrlTrie(queries.URL_RULES),
    )
    assert_rows_equal(
        verdicts_df, [(url, "extra", *rest) for url, *rest in CASES] * copies
    )


def test_query_matches_sql_without_reading_html_or_shuffling(spark, sample_folder):
    verdicts_df = queries.url_filter_results(spark, sample_folder)
    assert_matches_sql(verdicts_df, sample_folder, URL_FILTER_RESULTS_SQL)
    assert "html" not in get_query_plan(
        verdicts_df
    ) and "Exchange" not in get_query_plan(verdicts_df)
