"""Finds passages of benchmark items in training documents with an FM-index per shard.

Words are runs of letters and digits, ASCII letters in lower case. Every 13
consecutive words of an item are a test phrase; an item of fewer words is one
phrase. Each task reads its documents in shards of bounded size, indexes a shard
and searches all phrases backwards in it. Only stretches that consist of
benchmark words and are as long as the shortest phrase can hold one, so only
those are indexed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.llm.fm_index import FMIndex
from cardscreen.shipping import ship

WINDOW = 13
#: Words that a shard holds at most, but for a single longer document.
SHARD_WORDS = 2_000_000
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 8_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of words stay, A-Z in lower case; all others become spaces.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
               else 32 for b in range(256))

RESULT = ("doc_id long, text string, n_words long, n_hit long, items array<string>, "
          "spans array<struct<start: int, end: int>>")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


class Phrases:
    """The distinct test phrases of some items, as arrays of word numbers by length."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[i:i + window])].add(item)
        by_length: dict[int, list] = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.groups = [(n, np.array(p, np.int64), [owners[x] for x in p])
                       for n, p in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)


def find_in_shard(texts: list[list[bytes]], phrases: Phrases) -> Iterator[tuple[int, int, int, set]]:
    """(document, first word, number of words, items) of every phrase found."""
    if not phrases.groups:
        return
    ids = np.fromiter(chain.from_iterable(
        chain(map(phrases.vocabulary.get, t, repeat(0)), (0,)) for t in texts), np.int64)
    stops = np.flatnonzero(ids == 0)
    long_enough = np.diff(stops, prepend=-1) > phrases.shortest
    keep = np.repeat(long_enough, np.diff(stops, prepend=-1))
    if not keep.any():
        return
    position = np.flatnonzero(keep)
    index = FMIndex(ids[keep], len(phrases.vocabulary) + 1)
    first = np.cumsum([0] + [len(t) + 1 for t in texts])
    for length, group, owners in phrases.groups:
        number, start = index.find(group)
        start = position[start]
        document = np.searchsorted(first, start, side="right") - 1
        for d, s, n in zip(document.tolist(), (start - first[document]).tolist(), number.tolist()):
            yield d, s, length, owners[n]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: doc_id, text, n_words, n_hit, items found, and the spans they cover.

    ``n_hit`` counts the words inside any occurrence; ``spans`` are the merged
    passages in code points, end exclusive; ``items`` are sorted as strings. Null
    and empty texts have no words. Items without words or id are skipped; an id
    that comes twice owns the phrases of both texts. The benchmark is searched in
    blocks of bounded size, one pass for each.
    """
    spark = docs.sparkSession
    ship(spark)
    out = docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
                      F.lit(0).cast("long").alias("n_hit"),
                      F.array().cast("array<string>").alias("items"),
                      F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    block, size, passes = [], 0, 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna()
    for row in items.toLocalIterator():
        if block and size + len(row[1]) > block_chars:
            out, block, size, passes = _search(out, block, window), [], 0, passes + 1
        block.append(tuple(row))
        size += len(row[1])
    return _search(out, block, window) if block or not passes else out


def _search(found: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    phrases = found.sparkSession.sparkContext.broadcast(Phrases(items, window))

    def mark(shard: pd.DataFrame, texts: list[list[bytes]]) -> pd.DataFrame:
        hits: dict[int, set[int]] = defaultdict(set)
        owners: dict[int, set[str]] = defaultdict(set)
        for d, start, length, items in find_in_shard(texts, phrases.value):
            hits[d].update(range(start, start + length))
            owners[d] |= items
        out = {c: shard[c].tolist() for c in ("n_hit", "items", "spans")}
        for d, marked in hits.items():
            bounds = [m.span() for m in _WORD.finditer(shard["text"].iat[d])]
            for s in out["spans"][d]:  # of an earlier block of items
                marked.update(i for i, (a, b) in enumerate(bounds) if s["start"] <= a and b <= s["end"])
            order = sorted(marked)
            starts = [i for i in order if i - 1 not in marked]
            ends = [i for i in order if i + 1 not in marked]
            out["n_hit"][d] = len(order)
            out["spans"][d] = [{"start": bounds[a][0], "end": bounds[b][1]} for a, b in zip(starts, ends)]
            out["items"][d] = sorted(owners[d].union(out["items"][d]))
        return shard.assign(n_words=[len(t) for t in texts], **out)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, size, begun = [], 0, 0
            for i, text in enumerate(batch["text"]):
                texts.append(words(text))
                size += len(texts[-1])
                if size >= SHARD_WORDS or i + 1 == len(batch):
                    yield mark(batch.iloc[begun:i + 1], texts)
                    texts, size, begun = [], 0, i + 1

    return found.mapInPandas(search, RESULT)


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> F.Column:
    """At least a twentieth of the document's words come from benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def without_passages(found: DataFrame) -> DataFrame:
    """The documents with the passages cut out of their texts."""
    cut = F.aggregate(
        "spans", F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")),
        lambda a, s: F.struct(
            F.concat(a["kept"], F.substring(F.col("text"), a["at"] + 1, s["start"] - a["at"])).alias("kept"),
            s["end"].alias("at")),
        lambda a: F.concat(a["kept"], F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, cut).otherwise(F.col("text")))
