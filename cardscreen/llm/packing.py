"""Best-two-fit packing of tokenised documents into sequences of a fixed size.

Which documents share a sequence depends on their lengths alone, and there are
at most ``capacity`` different lengths. So the packing is planned on the counts
per length, which stay small however many documents there are: a plan row says
"these lengths go together, so many times". Spark then numbers the pieces of
each length and looks up the place of every number in the plan.

The plan fills a sequence greedily, longest document first, then replaces its
smallest document by two unpacked ones that fit the gap thus widened more
tightly. Longer documents are cut into pieces of ``capacity`` tokens first; the
piece that is left over comes first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.llm.tokens import END_OF_DOCUMENT, encoder, vocabulary_path
from cardscreen.plans.store import materialize
from cardscreen.shipping import ship

CAPACITY = 1024


def piece_bounds(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece: whole if it fits, else a rest and full pieces."""
    if n_ids <= capacity:
        return [(0, n_ids)]
    first = n_ids % capacity or capacity
    return [(0, first)] + [(s, capacity) for s in range(first, n_ids, capacity)]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Best-two-fit over counts per length: (number of sequences, lengths in each).

    Every pattern is repeated while all its lengths last, so the number of
    patterns depends on the number of different lengths, not of documents.
    """
    left = Counter({n: c for n, c in counts.items() if c > 0})
    patterns = []
    while left:
        used, gap, top = Counter(), capacity, capacity
        while fit := max((n for n in left if n <= min(gap, top) and left[n] > used[n]), default=0):
            used[fit] += 1
            gap, top = gap - fit, fit
        if gap and sum(used.values()) > 1:
            smallest = min(used)
            room = gap + smallest
            used[smallest] -= 1
            best = (smallest, 0)
            for a in left:
                b = min(room - a, a)
                while b > 0 and left[b] - used[b] - (a == b) <= 0:
                    b -= 1
                if b > 0 and left[a] > used[a] and a + b > sum(best):
                    best = (a, b)
            used.update(n for n in best if n)
        used = +used
        times = min(left[n] // c for n, c in used.items())
        patterns.append((times, sorted(used.elements(), reverse=True)))
        for n, c in used.items():
            left[n] -= times * c
        left = +left
    return patterns


def tokenised_pieces(docs: DataFrame, capacity: int = CAPACITY,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, piece, start, length, ids (binary), and where the piece was counted.

    ``part`` and ``nth`` say that the piece is the nth of its length that task
    ``part`` made. They are stored with the rows, so a later read in other
    splits does not change them.
    """
    ship(docs.sparkSession)
    path = vocabulary_path(tokenizer_dir)
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen, part = encoder(path), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                for piece, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length,
                                 ids[4 * start:4 * (start + length)], part, seen[length]))
                    seen[length] += 1
                size += len(ids)
                if size > 16_000_000:
                    yield pd.DataFrame(rows)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows)

    pieces = docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary, part int, nth long")
    return materialize(pieces, "pieces")


def pack(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document's tokens: doc_id, piece, start, length, ids, sequence_id, offset.

    A null or empty text is one token, the end mark. Repeated rows are packed as
    often as they occur. Other columns are ignored. No input, no output.
    """
    spark = docs.sparkSession
    pieces = tokenised_pieces(docs, capacity, tokenizer_dir)
    made = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    numbered = made.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    # At most ``capacity`` rows, whatever the input.
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    places: dict[int, list[tuple]] = {n: [] for n in counts}
    taken, sequence = Counter(), 0
    for times, lengths in plan_sequences(counts, capacity):
        offset = 0
        for n, c in sorted(Counter(lengths).items(), reverse=True):
            # numbers taken[n] .. taken[n] + times * c - 1 go, c at a time, to these sequences
            places[n].append((taken[n], sequence, c, offset))
            taken[n] += times * c
            offset += n * c
        sequence += times
    plan = spark.createDataFrame(
        [(n, p) for n, p in places.items()],
        "length long, places array<struct<first: long, sequence: long, each: long, offset: long>>")

    number = F.col("nth") + F.coalesce("before", F.lit(0))
    return (pieces.join(numbered.select("length", "part", "before"), ["length", "part"])
            .join(F.broadcast(plan), "length")
            .withColumn("number", number)
            .withColumn("place", F.element_at(
                F.filter("places", lambda p: p["first"] <= F.col("number")), -1))
            .withColumn("k", F.col("number") - F.col("place.first"))
            .select("doc_id", "piece", "start", "length", "ids",
                    (F.col("place.sequence") + F.floor(F.col("k") / F.col("place.each")))
                    .cast("long").alias("sequence_id"),
                    (F.col("place.offset") + F.col("length") * (F.col("k") % F.col("place.each")))
                    .cast("long").alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """One row per packed sequence: sequence_id, its documents and the joined ids."""
    return (packed.groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids"))).alias("p"))
            .select("sequence_id", F.col("p.doc_id").alias("doc_ids"),
                    F.col("p.length").alias("lengths"),
                    F.expr("aggregate(p.ids, cast('' as binary), (a, x) -> a || x)").alias("ids")))
