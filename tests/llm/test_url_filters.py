"""Rules on hosts and paths against trying each rule on each address."""

from __future__ import annotations

import random
import re

from cardscreen.llm import url_filters

RULES = "host string, path string, verdict string"


def by_hand(url: str | None, rules: list[tuple], otherwise: str = "allow") -> tuple:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = [(len(h + p), len(h), verdict, h + p) for h, p, verdict in rules
           if (h in ("", host) or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fit)[3] if fit else None, max(fit)[2] if fit else otherwise


def test_nested_rules_on_random_addresses(spark):
    r = random.Random(3)
    rules = [(".".join(r.choices(["a", "b", "ab", "com"], k=r.randint(0, 3))),
              r.choice(["", "/", "/" + "".join(r.choices("xy/", k=r.randint(0, 4)))]), r.choice(["allow", "block"]))
             for _ in range(80)]
    urls = [None, "", "x", "://", "http://", "http://a/" + "x" * 100_000] + [
        "http://" + ".".join(r.choices(["a", "b", "ab", "", "A.b", "com"], k=r.randint(1, 4)))
        + r.choice(["", "/"]) + "".join(r.choices("xy/?#", k=r.randint(0, 6))) for _ in range(1500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that rules reach over several partitions
        got = url_filters.judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(got) == len(urls)
    for row in got:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == by_hand(row["url"], rules), row["url"]


def test_repeated_pages_other_columns_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/x", "kept", "old")] * 3, "page_id long, url string, key string, rule string")
    rules = spark.createDataFrame([("b", "/x", "block"), ("b", "/x", "allow")], RULES)
    got = url_filters.judge_urls(pages, rules)
    assert [tuple(r) for r in got.collect()] == [(1, "http://a.b/x", "kept", "a.b", "/x", "b/x", "block")] * 3
    assert url_filters.judge_urls(pages.limit(0), rules).collect() == []
    none = url_filters.judge_urls(pages, rules.limit(0), "block").collect()
    assert [(r["rule"], r["verdict"]) for r in none] == [(None, "block")] * 3
