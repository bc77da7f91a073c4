"""Uniform shuffle of a dataset into shards of exactly even row counts.

Rows lie in blocks by a hash. How many rows of each block go to each shard is
drawn from the multivariate hypergeometric distribution, as a shuffle of all rows
would have it. Each block is then permuted by itself and cut by these counts, and
each shard is permuted again. No step needs all rows in one place, and all random
choices come from hashes of the row and a seed, so a repeated task repeats them.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders.
TASK_ROWS = 100_000


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without replacement, are among the ``good`` ones.

    Inverts the distribution outwards from its mode, so the time grows with the
    standard deviation and there is no largest population.
    """
    low, high = max(0, draws - bad), min(draws, good)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    peak = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - peak
    down = up = mode
    p_down = p_up = peak
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows each block sends to each shard; shard totals differ by one at most."""
    rng, total = random.Random(seed), sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in block_rows:
        free, sent = sum(room), []
        for s in range(shards):
            n = hypergeometric(rng, room[s], free - room[s], rows)
            free, rows, room[s] = free - room[s], rows - n, room[s] - n
            sent.append(n)
        matrix.append(sent)
    return matrix


def _numbered(df: DataFrame, group: str, order: list[Column], buckets: int, name: str) -> DataFrame:
    """Number the rows of each group from 0 by a random order, without gathering a group.

    A group is cut into ranges of its random numbers; the sizes of earlier ranges
    give each range its start.
    """
    cut = df.withColumn("_range", F.pmod(F.shiftrightunsigned(order[0], 32), F.lit(buckets)))
    sizes = cut.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    before = sizes.select(group, "_range", F.coalesce(F.sum("_n").over(
        Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return (cut.withColumn("_place", place).join(F.broadcast(before), [group, "_range"])
            .withColumn(name, F.col("_before") + F.col("_place"))
            .drop("_range", "_place", "_before"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 7, task_rows: int = TASK_ROWS) -> DataFrame:
    """Every row with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in its shard).

    Blocks, and the ranges that a shard is numbered in, hold about ``task_rows`` rows
    each, so tasks stay level as the input grows. Rows equal in all columns
    get slots of their own, and so do null ones. The rows are read three times and must
    be the same each time, as those of a stored table are. Input columns named shard or
    slot are replaced. An empty table gives none.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    n = rows.count()
    blocks, ranges = n // task_rows + 1, n // shards // task_rows + 1
    keyed = rows.select(*names, F.xxhash64(F.lit(seed), *names).alias("_row")).withColumn(
        "_block", F.pmod("_row", F.lit(blocks)))
    # One number per block, whatever the input.
    counts = {r["_block"]: r["n"] for r in keyed.groupBy("_block").agg(F.count("*").alias("n")).collect()}
    order = sorted(counts)
    sent = communication_matrix([counts[b] for b in order], shards, seed)
    ends = spark.createDataFrame(
        [(b, [sum(row[:s + 1]) for s in range(shards)]) for b, row in zip(order, sent)],
        "_block long, _ends array<long>")

    def dice(step: int) -> list[Column]:
        return [F.xxhash64(F.lit(seed + step), F.col("_row")), F.col("_row"),
                *(F.col(f"`{c}`") for c in names if dict(keyed.dtypes)[c][:3] not in ("map", "var"))]

    permuted = (keyed.withColumn("_at", F.row_number().over(
        Window.partitionBy("_block").orderBy(*dice(1))) - 1)
        .join(F.broadcast(ends), "_block")
        .withColumn("shard", F.size(F.filter("_ends", lambda e: e <= F.col("_at"))))
        .drop("_ends", "_at", "_block"))
    return _numbered(permuted, "shard", dice(2), ranges, "slot").select(*names, "shard", "slot")
