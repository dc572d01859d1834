"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import numpy as np
import pytest

from aqspark.llm import url_rules

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("block", "b.example.com/"), ("allow", "ünï.org/ß")]
URLS = [
    None, "", "no scheme", "http://", "https://A.Example.NET/en/x?q=/de/#y", "http://example.net/EN/", "http://example.net", "http://notexample.net/en/",
    "http://example.com/de/1", "http://a.b.example.com/de/1", "x://b.example.com/", "http://org/fr/", "http://w.org?x=/fr/", "http://w.org#/fr/", "http://ünï.org/ß9", "ftp://a..net/x", "http://example.com:80/de/", "http://ÜNÏ.org/ß9",
]


def plain(url):
    host, path = url_rules.split_url(url)
    fits = []
    for verdict, rule in RULES:
        rule_host, slash, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            fits.append((len(rule), len(rule_host), rule, verdict))
    return max(fits)[2:] if fits else (None, "allow")


def test_rules_match_a_plain_loop(spark):
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string, rule string")
    out = url_rules.judge_urls(pages, url_rules.publish_rules(spark, RULES)).collect()
    assert len(out) == len(URLS) * 2
    for r in out:
        assert (r.rule, r.verdict) == plain(r.url), r.url
        assert (r.host, r.path) == url_rules.split_url(r.url)


def test_equal_digests_do_not_mix_up_rules():
    """The digests are made equal on purpose."""
    text = b"other.org/" + b"a.org/"
    same = url_rules.digest("a.org/")
    arrays = url_rules.RuleArrays(np.array([same, same], np.uint64), np.array([0, 10, 16]), np.array([True, False]), np.frombuffer(text, np.uint8))
    assert url_rules.decide([("x.a.org", "/p")], arrays, (1,)) == [1]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (None, None)], "page_id long, url string")
    none = url_rules.publish_rules(spark, [])
    assert [r.verdict for r in url_rules.judge_urls(pages, none, otherwise="block").collect()] == ["block", "block"]
    assert url_rules.judge_urls(pages.limit(0), none).collect() == []
    with pytest.raises(ValueError):
        url_rules.publish_rules(spark, [("allow", "org")])
