"""Removes lines that repeat an earlier line of any document, exactly or nearly.

An exact set-similarity join on the lines' word shingles. Each line's shingles are
ordered by rarity; two lines can only be similar if they share one of the rarest
few (the prefix). Lines that do are compared, unless their lengths or the shared
shingle's positions rule a match out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.llm.set_links import links, shared_buckets, with_sets
from cardscreen.llm.shingles import CHUNK_BYTES, set_keys, sets, shingle_sets, shingles
from cardscreen.plans.store import materialize
from cardscreen.shipping import ship

SIMILARITY = 0.8
#: Shingles are counted in so many groups, by hash; the counts only set an order.
COUNTERS = 1 << 16
_GROUP = np.uint64(COUNTERS - 1)


def _chunks(batch: pd.DataFrame) -> Iterator[tuple[list, list, list]]:
    """Some documents' lines at a time: doc_ids, line numbers and the lines in UTF-8."""
    ids, numbers, texts, size = [], [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        lines = (text or "").encode("utf-8", "replace").split(b"\n")
        ids += [doc_id] * len(lines)
        numbers += range(len(lines))
        texts += lines
        size += len(text or "")
        if size >= CHUNK_BYTES:
            yield ids, numbers, texts
            ids, numbers, texts, size = [], [], [], 0
    if ids:
        yield ids, numbers, texts


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each group occur over all lines."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, texts in _chunks(batch):
                shingle = shingles(texts)[1]
                seen += np.bincount((shingle & _GROUP).astype(np.int64), minlength=COUNTERS)
        group = np.flatnonzero(seen)
        yield pd.DataFrame({"shingles": group, "n": seen[group]})

    counts = np.zeros(COUNTERS, np.int64)
    counted = docs.select("doc_id", "text").mapInPandas(count, "shingles int, n long")
    for r in counted.groupBy("shingles").agg(F.sum("n").alias("n")).collect():  # COUNTERS rows at most
        counts[r["shingles"]] = r["n"]
    return counts


def line_prefixes(docs: DataFrame, similarity: float) -> DataFrame:
    """doc_id, line, key and size of the line's shingle set and its rarest shingles in order."""
    rank = np.empty(COUNTERS, np.uint64)
    rank[np.argsort(shingle_counts(docs), kind="stable")] = np.arange(COUNTERS)
    ranks = docs.sparkSession.sparkContext.broadcast(rank)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, numbers, texts in _chunks(batch):
                owner, shingle = shingles(texts)
                if not len(owner):
                    continue
                # The group's rank in place of its number: still one number per shingle, now in order of rarity.
                group = ranks.value[(shingle & _GROUP).astype(np.int64)]
                owner, shingle = sets(owner, (group << np.uint64(48)) | (shingle >> np.uint64(16)))
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                size = np.diff(first, append=len(owner))
                keys = set_keys(first, shingle)
                rare = shingle.view(np.int64)
                prefix = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
                # One shingle more or less is too much for a small set: only equal ones match it, by their key.
                prefix[size < similarity * (size + 1) - 1e-6] = 0
                line = owner[first]
                yield pd.DataFrame({
                    "doc_id": np.array(ids)[line], "line": np.array(numbers)[line], "key": keys,
                    "size": size, "prefix": [rare[a:a + p] for a, p in zip(first, prefix)]})

    return docs.select("doc_id", "text").mapInPandas(
        read, "doc_id long, line int, key binary, size int, prefix array<long>")


def _line_sets(text: str, lines: list[int]) -> list[np.ndarray]:
    all_lines = text.encode("utf-8", "replace").split(b"\n")
    owner, shingle = shingle_sets([all_lines[i] for i in lines])
    return np.split(shingle, np.searchsorted(owner, np.arange(1, len(lines))))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, lines): numbers of the lines that match an earlier one, in order.

    Earlier means a smaller doc_id, or a smaller line number in the same document.
    """
    ship(docs.sparkSession)
    lines = materialize(line_prefixes(docs, similarity), "lines")
    distinct = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("at"),
                                        F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    tokens = distinct.select("at.*", "size", F.posexplode("prefix").alias("position", "bucket"))
    # Length filter: of a shingle's lines, those whose next shorter or longer one may be similar.
    by_size = Window.partitionBy("bucket").orderBy("size")
    shared = materialize(tokens.select(
        "*", F.lag("size").over(by_size).alias("shorter"), F.lead("size").over(by_size).alias("longer"))
        .filter((F.col("shorter") >= F.col("size") * similarity - 1e-6)
                | (F.col("size") >= F.col("longer") * similarity - 1e-6))
        .select("bucket", "doc_id", "line", "position", F.lit(1).cast("long").alias("copies")), "prefixes")
    found = materialize(links(with_sets(docs, shared_buckets(shared), _line_sets), similarity), "links")
    near = found.filter("first_doc < doc_id or first_doc = doc_id and first_line < line").select(
        F.struct("doc_id", "line").alias("at")).distinct().withColumn("gone", F.lit(True))
    # Only sets that repeat or match an earlier one can cost a document a line.
    told = (lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("at"), F.count("*").alias("copies"))
            .join(near, "at", "left").filter("gone or copies > 1"))
    return (lines.select("doc_id", "line", "key").join(told, "key")
            .filter(F.col("gone").isNotNull() | (F.struct("doc_id", "line") != F.col("at")))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with ``text`` less its repeated lines, and ``n_removed``.

    A line of fewer than five words is one shingle, so it goes if an earlier line has
    the same words. Lines without words, such as blank ones and rules, stay. A null
    text stays null; a text of which every line goes becomes empty. Rows that share an id should share their text. Other columns are
    kept, but for one named n_removed.
    """
    names = [c for c in docs.columns if c != "n_removed"]
    removed = repeated_lines(docs, similarity).withColumnRenamed("lines", "_removed")
    line, gone = F.split("text", "\n"), F.col("_removed")
    # What stays are the slices between removed lines.
    bounds = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(line)))
    left = F.transform(F.array(F.struct(line.alias("lines"), bounds.alias("cut"))), lambda x: F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(x["cut"]) - 1),
        lambda i: F.slice(x["lines"], x["cut"][i - 1] + 2, x["cut"][i] - x["cut"][i - 1] - 1))))[0]
    return docs.select(*names).join(removed, "doc_id", "left").select(
        *[F.when(gone.isNotNull(), F.array_join(left, "\n")).otherwise(F.col("text")).alias("text")
          if c == "text" else c for c in names],
        F.coalesce(F.size(gone), F.lit(0)).alias("n_removed"))
