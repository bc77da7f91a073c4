"""Web addresses judged by nested rules on hosts and paths.

A rule covers a host with all its subdomains, and the paths that begin with its own.
Written with the host's labels reversed, rules and addresses are keys of one order in
which a rule is a prefix, so it covers an interval of keys, and intervals are nested
or apart. An address has one key for each enclosing domain that rules may name. One
sweep over the sorted keys keeps a stack of the rules that are open; the top one is
the longest that covers a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.plans.store import materialize
from cardscreen.shipping import ship

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


def host_of(url: str) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: str) -> Column:
    # A host cannot hold a slash, so no rule covers a host that merely begins like its own.
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), F.col(path))


def _labels(host: str) -> Column:
    return F.when(F.col(host) == "", F.array().cast("array<string>")).otherwise(F.split(host, r"\."))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The longest rule over each key of a sorted partition that begins in the partition.

    Rules from earlier partitions may still be open: ``first``, the partition's first
    key, tells which. They are shorter than any that begins here.
    """
    open_rules: list[str] = []
    first = None
    for batch in batches:
        found = []
        for key, is_rule, host, path in batch.itertuples(index=False):
            first = key if first is None else first
            while open_rules and not key.startswith(open_rules[-1]):
                open_rules.pop()
            if is_rule:
                open_rules.append(key)
            else:
                found.append((key, host, path, open_rules[-1] if open_rules else None, first))
        yield pd.DataFrame(found, columns=["key", "host", "path", "rule", "first"])


def longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule) for the ``addresses`` (host, path) that a rule (key, depth) covers; rule is its key."""
    ship(addresses.sparkSession)
    # Only domains of as many labels as some rule's host matter: a handful of numbers, as are the keys' lengths.
    depths = [r[0] for r in rules.select("depth").distinct().collect()]
    lengths = [r[0] for r in rules.select(F.length("key")).distinct().collect()]
    labels = _labels("host")
    keys = addresses.withColumn("depth", F.explode(F.array(*map(F.lit, depths)).cast("array<int>"))).filter(
        F.size(labels) >= F.col("depth")).select(
        _key(F.slice(labels, F.size(labels) - F.col("depth") + 1, F.col("depth")), "path").alias("key"),
        F.lit(False).alias("is_rule"), "host", "path")
    both = keys.unionByName(rules.select("key", F.lit(True).alias("is_rule")), allowMissingColumns=True)
    order = ["key", F.col("is_rule").desc(), "host"]
    swept = materialize(both.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _sweep, "key string, host string, path string, rule string, first string"), "swept")
    # Rules open where a partition begins are prefixes of its first key.
    begins = swept.select("first").distinct()
    still_open = begins.select("first", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n")).filter(
        F.length("first") >= F.col("n")).select("first", F.substring("first", F.lit(1), F.col("n")).alias("earlier")).join(
        rules.select(F.col("key").alias("earlier")), "earlier")
    late = swept.filter("rule is null").join(still_open, "first").filter(
        F.col("key").startswith(F.col("earlier"))).select("host", "path", F.col("earlier").alias("rule"))
    longest = F.struct(F.length("rule"), F.instr("rule", "/"))  # then the longer host
    return swept.filter("rule is not null").select("host", "path", "rule").unionByName(late).groupBy(
        "host", "path").agg(F.max_by("rule", longest).alias("rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rules`` has host, path and verdict (allow or block). Of the rules that fit an
    address the longest wins, counted in characters of host and path, then the one
    with the longer host. Of rules for the same host and path, a blocking one wins. An
    address that no rule fits has a null rule and the verdict ``otherwise``; a null
    address and one without ``://`` have neither host nor path. Repeated pages stay.
    Other columns are kept, but for those with the names above.
    """
    host, path = (F.coalesce(c, F.lit("")).alias(c) for c in ("host", "path"))
    rules = materialize(rules.select(host, path, "verdict").groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")).select(
        _key(_labels("host"), "path").alias("key"), F.size(_labels("host")).alias("depth"),
        F.concat("host", "path").alias("rule"), "verdict"), "rules")
    made = ["host", "path", "rule", "verdict"]
    told = pages.select(*[c for c in pages.columns if c not in made],
                        F.coalesce(host_of("url"), F.lit("")).alias("host"),
                        F.coalesce(path_of("url"), F.lit("")).alias("path"))
    found = longest_rules(told.select("host", "path").distinct(), rules).withColumnRenamed("rule", "key").join(
        rules.select("key", "rule", "verdict"), "key").drop("key")
    return told.join(found, ["host", "path"], "left").select(
        *told.columns, "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
