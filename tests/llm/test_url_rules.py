"""URL rules against a plain search through all rules."""

from __future__ import annotations

import itertools
import re

import pytest

from jobscope.llm import url_rules

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/e"), ("allow", "EXAMPLE.org", "/es/ok"),
         ("block", "a.b.example.org", ""), ("allow", "com", "/fr/"), ("block", "com", "/fr/"), ("block", "xample.org", "/"),
         ("allow", "x.com", "/fr"), ("block", "org.org", "/en/")]


def judged(url: str | None, rules: list[tuple[str, str, str]], default: str) -> tuple:
    host = path = ""
    if "://" in (url or ""):
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), len(h), v, h + p) for v, h, p in ((v, h.lower(), p) for v, h, p in rules)
           if (not h or host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fit)[3], max(fit)[2]) if fit else (host, path, None, default)


@pytest.fixture(scope="module")
def pages(spark):
    hosts = ["org", "example.org", "www.Example.ORG", "a.b.example.org", "z.a.b.example.org", "myexample.org", "x.com",
             "org.", ".org", "example.org:80", "com", "é.com", "net", "a..example.org", "org.org", ""]
    paths = ["", "/", "/es/", "/es/ok/1", "/en/1", "/fr/x?u=/es/", "/fr", "#/es/", "?q=1", "/e\ns"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] * 2
    urls += [None, "", "example.org/es/", "://", "x://y://example.org/es/", "http://example.org/" + "e" * 100_000]
    rows = [(i, u, "h", "p", "r") for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id long, url string, host string, `a.b` string, _c0 string").repartition(5)


@pytest.mark.parametrize("extra", [[], [("block", "", "/e")]])
def test_rules_equal_a_search_through_all_of_them(spark, pages, extra):
    got = url_rules.judge(pages, url_rules.rule_table(spark, RULES + extra)).collect()
    assert len(got) == pages.count()
    urls = {r.page_id: r.url for r in pages.collect()}
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judged(urls[r.page_id], RULES + extra, "allow"), urls[r.page_id]


def test_rules_are_found_across_ranges_of_hosts(spark):
    """Hosts fill many ranges; the rule on their common ending lies in the first one."""
    hosts = spark.range(20_000).selectExpr("id AS page_id", "concat('http://s', id, '.example.org/', id) AS url")
    rules = url_rules.rule_table(spark, [("block", "org", "/1"), ("allow", "s15.example.org", "/")])
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small ranges apart
    try:
        got = url_rules.judge(hosts, rules).where("verdict = 'block'")
        assert got.count() == sum(str(i).startswith("1") and i != 15 for i in range(20_000))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_empty_tables_and_extra_columns(spark, pages):
    rules = url_rules.rule_table(spark, RULES)
    everything = url_rules.judge(pages, rules.limit(0), default="block")
    assert everything.where("verdict = 'block' AND rule IS NULL").count() == pages.count()
    assert everything.columns == ["page_id", "url", "a.b", "_c0", "host", "path", "rule", "verdict"]
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert url_rules.keep_allowed(pages, rules).where("verdict != 'allow'").count() == 0
