"""Exact comparison of sets that lie in the same buckets, and the groups that result.

Buckets come from a join method that brings similar sets together. Inside a bucket
all pairs are compared, but no pair ever becomes a row: each member gets the number
of its links, the first of them and the first member it is connected with. A pair
that shares several buckets counts in the first of these alone. Large buckets are
compared in blocks, so a task holds two blocks at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.plans.store import materialize

BLOCK = 1000
_COLUMNS = 4096

LINKS = "doc_id long, line int, links long, first_doc long, first_line int, root_doc long, root_line int"


def shared_buckets(members: DataFrame) -> DataFrame:
    """Drop buckets (bucket, doc_id, line) of one member, and those with the members of another."""
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc_id", "line").cast("decimal(38,0)")).alias("who"))
    kept = sizes.filter("n > 1").groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
    return members.join(kept.select("bucket", "n"), "bucket")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1  # elements of one set alone cannot be common
    common = count[column] > 1
    owner, column = owner[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member that each member is connected with, over any number of links."""
    root = np.arange(len(linked))
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(axis=1, initial=len(linked)))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(bucket: int, crossing: bool, rows: list, threshold: float) -> pd.DataFrame | None:
    rows.sort(key=lambda r: (r.doc_id, r.line))
    size = np.array([r.size for r in rows])
    at = np.array([r.position for r in rows])
    # Length and positional filters: the most that two sets can have in common.
    most = np.minimum(at[:, None], at) + 1 + np.minimum((size - at - 1)[:, None], size - at - 1)
    possible = most >= threshold / (1 + threshold) * (size[:, None] + size) - 1e-9
    np.fill_diagonal(possible, False)
    if crossing:  # pairs inside a block are compared where the block meets itself
        block = np.array([r.block for r in rows])
        possible &= block[:, None] != block
    if not possible.any():
        return None
    common = overlaps([np.frombuffer(r.tokens, np.uint64) for r in rows])
    linked = possible & (common >= threshold * (size[:, None] + size - common) - 1e-6)
    if not linked.any():
        return None
    held = [frozenset(r.buckets) for r in rows]
    weight, counted = np.array([r.copies for r in rows]), linked.copy()
    if any(len(h) > 1 for h in held):
        for i, j in zip(*np.nonzero(np.triu(linked))):
            if min(held[i] & held[j]) != bucket:
                counted[i, j] = counted[j, i] = False
    first, root = linked.argmax(axis=1), _roots(linked)
    return pd.DataFrame([(r.doc_id, r.line, int(n), rows[f].doc_id, rows[f].line, rows[g].doc_id, rows[g].line)
                         for r, n, f, g, any_ in zip(rows, counted @ weight, first, root, linked.any(axis=1))
                         if any_], columns=[c.split()[0] for c in LINKS.split(", ")])


def links(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all members of each bucket; one row per set and bucket with a link.

    ``members`` has bucket, n (members of the bucket), doc_id, line, size, copies,
    tokens (sorted, binary), position (of the token that led to the bucket in the
    set's order; the filter then needs it to be common) and buckets (all of the set's).
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (members.withColumn("block", F.pmod(F.xxhash64("doc_id", "line"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("other", "n"))
    keys = ["bucket", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        made, size = [], 0
        for (bucket, low, high), group in groupby(rows, key=lambda r: (r.bucket, r.low, r.high)):
            found = _compare(bucket, low != high, list(group), threshold)
            if found is not None:
                made.append(found)
                size += len(found)
            if size > 10_000:
                yield pd.concat(made)
                made, size = [], 0
        if made:
            yield pd.concat(made)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, LINKS)


def connected(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of the edges (a, b) is connected with.

    Alternates two steps until nothing changes: each node's larger neighbours, then
    its smaller ones, are tied to the smallest node next to it.
    """
    def turned(e: DataFrame) -> DataFrame:
        return e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()

    def state(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = materialize(turned(edges), "edges")
    before = state(now)
    while before[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = turned(both.join(near, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = materialize(turned(small.select("a", F.col("m").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")))), "edges")
        after = state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def with_sets(docs: DataFrame, members: DataFrame, sets_of) -> DataFrame:
    """Add to bucket members (bucket, n, doc_id, line, copies, position) what ``links`` needs.

    The sets are made again from the texts, by ``sets_of`` from a text and the wanted
    lines, since few texts share a bucket and the sets of all would outgrow the texts.
    """
    wanted = members.groupBy("doc_id", "line").agg(
        F.first("copies").alias("copies"),
        F.collect_list(F.struct("bucket", "n", "position")).alias("in")).groupBy("doc_id").agg(
        F.collect_list(F.struct("line", "copies", "in")).alias("lines"))
    names = ["doc_id", "line", "copies", "in", "size", "tokens"]

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, lines in zip(batch["doc_id"], batch["text"], batch["lines"]):
                sets = sets_of(text or "", [x["line"] for x in lines])
                rows += [(doc_id, x["line"], x["copies"], x["in"], len(s), s.tobytes())
                         for x, s in zip(lines, sets)]
            yield pd.DataFrame(rows, columns=names)

    made = docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["doc_id"]).mapInPandas(
        make, "doc_id long, line int, copies long, in array<struct<bucket: long, n: long, position: int>>, "
              "size long, tokens binary")
    return made.withColumn("buckets", F.col("in.bucket")).select("*", F.inline("in")).drop("in")
