"""Near-duplicate documents: a chosen-path join on word shingles.

Each set of shingles is sampled down to a fixed number of them by min-hashing. A
run starts with all sets in one node and splits every node on one or two of the
sampled places: sets that hold the same shingle there go to the same child. Small
nodes are compared by brute force, others are split again. A similar pair stays
together all the way with a known chance, and as many runs are made as the wanted
recall takes. Before whole sets meet in a node, those go whose samples agree with no
other's as often as similar sets' do. Equal sets are one set with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.llm.set_links import BLOCK, connected, links, shared_buckets, with_sets
from cardscreen.llm.shingles import CHUNK_BYTES, mix, set_keys, shingle_sets
from cardscreen.plans.store import materialize
from cardscreen.shipping import ship

SIMILARITY = 0.8
RECALL = 0.999
PLACES = 64
#: Nodes of up to so many sets are compared; at the last level, all are.
SMALL = 100
LEVELS = 5
#: One node in so many is split on two places, the others on one: 1.25 on average.
SECOND_PLACE = 4


def agreeing(similarity: float) -> list[float]:
    """The chance that two sets of this similarity agree in 0, 1, ... of the sampled places."""
    return [comb(PLACES, k) * similarity ** k * (1 - similarity) ** (PLACES - k) for k in range(PLACES + 1)]


def least_agreement(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Places in which a pair of this similarity agrees at least, but for a tenth of the allowed misses."""
    chance = agreeing(similarity)
    return next(k for k in range(PLACES + 1) if sum(chance[:k + 1]) > (1 - recall) / 10)


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, levels: int = LEVELS) -> int:
    """Runs after which a pair of this similarity has met with the chance ``recall``.

    All runs use the same places, so the chance is taken for each number of them in
    which the pair may agree.
    """
    apart = []
    for k in range(PLACES + 1):
        meet = 1.0
        for _ in range(levels):
            one = k / PLACES * meet
            meet = one * (1 - 1 / SECOND_PLACE) + (1 - (1 - one) ** 2) / SECOND_PLACE
        apart.append(1 - meet)
    chance = agreeing(similarity)
    return next(r for r in range(1, 1000) if sum(c * a ** r for c, a in zip(chance, apart)) <= 1 - recall)


def sampled_sets(docs: DataFrame) -> DataFrame:
    """doc_id, key of the shingle set (null if it is empty), its sampled shingles and a byte of each."""
    ship(docs.sparkSession)
    factors = [int(f) | 1 for f in mix(np.arange(PLACES, dtype=np.uint64), 3)]

    def sample(texts: list[bytes]) -> tuple[list, list, list]:
        owner, shingle = shingle_sets(texts)
        keys, places, sketches = [None] * len(texts), [None] * len(texts), [None] * len(texts)
        if len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.stack([np.minimum.reduceat(shingle * np.uint64(f), first) for f in factors], axis=1)
            least = (least >> np.uint64(33)).astype(np.int32)
            for i, key, row in zip(owner[first].tolist(), set_keys(first, shingle), least):
                keys[i], places[i], sketches[i] = key, row, row.astype(np.uint8).tobytes()
        return keys, places, sketches

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, size, begun = [], 0, 0
            for i, text in enumerate(batch["text"]):
                texts.append((text or "").encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= CHUNK_BYTES or i + 1 == len(batch):
                    keys, places, sketches = sample(texts)
                    yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[begun:i + 1], "key": keys, "places": places,
                                        "sketch": sketches})
                    texts, size, begun = [], 0, i + 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        read, "doc_id long, key binary, places array<int>, sketch binary")


def _children(node: Column) -> Column:
    """The nodes that a set goes to from ``node``, by its shingles at the node's places."""
    def child(n: int) -> Column:
        place = F.pmod(F.xxhash64(node, F.lit(n)), F.lit(PLACES)).cast("int")
        return F.xxhash64(node, place, F.col("places")[place])

    return F.when(F.pmod(F.xxhash64(node), F.lit(SECOND_PLACE)) == 0,
                  F.array_distinct(F.array(child(1), child(2)))).otherwise(F.array(child(1)))


def small_nodes(sets: DataFrame, runs: int) -> DataFrame:
    """(bucket, doc_id) of all sets in nodes that need no further split and hold several."""
    leaves = None
    now = sets.withColumn("node", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))))
    for level in range(LEVELS):
        now = materialize(now.select("doc_id", F.explode(_children(F.col("node"))).alias("node")), "nodes")
        sizes = now.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        split = F.lit(level + 1 < LEVELS) & (F.col("n") > SMALL)
        done = now.join(sizes.filter(~split), "node").select(F.col("node").alias("bucket"), "doc_id")
        leaves = done if leaves is None else leaves.unionByName(done)
        large = sizes.filter(split).select("node")
        if large.isEmpty():
            break
        now = now.join(large, "node").join(sets, "doc_id")
    return leaves


def with_likely_partner(members: DataFrame, least: int) -> DataFrame:
    """The members (bucket, n, doc_id, sketch, ...) whose set must be compared in a bucket.

    Those are left out that agree with no other member in ``least`` places, or only
    with members that they also meet in an earlier bucket, where the pair counts.
    Buckets too large to hold in one task are left as they are.
    """
    columns = [c for c in members.columns if c != "sketch"]

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = []
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for bucket, group in groupby(rows, key=lambda r: r.bucket):
            group = list(group)
            places = np.frombuffer(b"".join(r.sketch for r in group), np.uint8).reshape(-1, PLACES)
            alike = sum((column[:, None] == column).astype(np.uint8) for column in places.T) >= least
            held, on = [frozenset(r.buckets) for r in group], np.zeros(len(group), bool)
            for i, j in zip(*np.nonzero(np.triu(alike, 1))):
                if not (on[i] and on[j]) and min(held[i] & held[j]) == bucket:
                    on[i] = on[j] = True
            kept += [r[:len(columns)] for r, k in zip(group, on) if k]
            if len(kept) > 10_000:
                yield pd.DataFrame(kept, columns=columns)
                kept = []
        yield pd.DataFrame(kept, columns=columns)

    small = members.filter(F.col("n") <= BLOCK).join(
        members.groupBy("doc_id").agg(F.collect_list("bucket").alias("buckets")), "doc_id").select(
        *columns, "sketch", "buckets")
    likely = small.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        keep, members.select(*columns).schema)
    return likely.unionByName(members.filter(F.col("n") > BLOCK).select(*columns))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Per document: doc_id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose shingles are at least ``similarity``
    alike by Jaccard; documents connected by links share a class, named by the
    smallest doc_id in it. A document of fewer than five words is one shingle; one
    without words is alone. Rows that share an id should share their text.
    """
    sampled = materialize(sampled_sets(docs), "samples")
    classes = materialize(sampled.filter("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("places").alias("places"),
        F.first("sketch").alias("sketch")),
        "sets")
    sets = classes.select(F.col("first_id").alias("doc_id"), "places")
    buckets = small_nodes(sets, runs_needed(similarity, recall)).withColumn("line", F.lit(0))
    shared = materialize(shared_buckets(materialize(buckets, "buckets")).join(
        classes.select(F.col("first_id").alias("doc_id"), "copies", "sketch"), "doc_id")
        .withColumn("position", F.lit(0)), "members")
    members = materialize(with_likely_partner(shared, least_agreement(similarity, recall)), "likely")
    found = materialize(links(with_sets(
        docs, members, lambda text, _: [shingle_sets([text.encode("utf-8", "replace")])[1]]), similarity), "links")
    roots = connected(found.select(F.col("doc_id").alias("a"), F.col("root_doc").alias("b")))
    linked = found.groupBy(F.col("doc_id").alias("first_id")).agg(F.sum("links").alias("links"))
    told = (classes.drop("places", "sketch").join(linked, "first_id", "left")
            .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left"))
    return sampled.select("doc_id", "key").join(told, "key", "left").select(
        "doc_id", F.coalesce("root", "first_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))
