"""Tests for URL filtering. All URLs are synthetic."""

import re

import pytest

from tallyworks.llm import queries
from tallyworks.llm.starters.urls import labelled_urls
from tallyworks.llm.url_filter import UrlFilter, UrlRule
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def url_filter(spark) -> UrlFilter:
    return UrlFilter.train(labelled_urls(spark))


def test_classifier_accuracy_on_holdout_set(spark, url_filter):
    rows = url_filter.judge(labelled_urls(spark, 1000, seed=1)).collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) > 960


def test_parses_urls_and_applies_longest_matching_rule(spark, url_filter):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=http://b/": ("example.net", "", None, "allow"),
        "x://example.com/de/1#a": ("example.com", "/de/1", "example.com/de/", "block"),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "https://planet/": ("planet", "/", None, "allow"),
        "https://poker-jackpot.example.com/de": (
            "poker-jackpot.example.com",
            "/de",
            None,
            "block",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.test" + "/news" * 40_000: ("a.test", "/news" * 40_000, None, "allow"),
    }
    pages = with_conflicting_columns(documents(spark, [*cases] * 2)).selectExpr(
        "*", "'old' AS host"
    )
    rows = collect_sorted_by_id(url_filter.judge(pages, queries.URL_RULES, url="text"))
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *cases.values()
    ] * 2
    assert_conflicting_columns_preserved(rows)


def test_block_rule_precedence_on_tie_and_empty_input_handling(spark, url_filter):
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "test", "/x/")]
    assert (
        url_filter.judge(documents(spark, ["http://a.test/x/"]), rules, "text")
        .first()
        .verdict
        == "block"
    )
    assert url_filter.judge(documents(spark, []), url="text").isEmpty()
    with pytest.raises(ValueError, match="both"):
        UrlFilter.train(labelled_urls(spark, 0))


def test_query_blocks_unwanted_sample_hosts(spark, sample_tables):
    result = queries.url_verdicts(spark, sample_tables)
    assert not re.search("Python|Arrow", get_executed_plan(result))
    for row in result.filter("rule IS NULL").collect():
        assert (row.verdict == "block") == bool(
            re.search("casino|bets|pills|adult|ads|spam", row.host)
        ), row
