"""Words that differ by one letter, and the form that each rare spelling stands for.

Two words that are one edit apart hold nearly the same letters: the squared distance
of their letter counts is at most two. Words lie in blocks by length, each divided by
how many letters of a few classes a word has, so near words lie in the same block or
in one next to it. A product of two blocks' count matrices gives all distances at
once; the few pairs that pass are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.plans.store import materialize
from cardscreen.shipping import ship

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word is a variant of a near one that occurs at least so many times as often.
RATIO = 5
#: Words of one block that a task compares the others with, on average at most.
BLOCK = 4096
#: Words multiplied with a block at a time, and letters held while pairs are verified.
_ROWS, _LETTERS = 2048, 8_000_000

#: How a word comes to a block: as one of its words, as a visitor from there, or from elsewhere.
HOME, OWN, AWAY = 0, 1, 2
_NEAR = "word string, near string, near_n long"


def words_of(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): every run of letters of at least ``min_length``, A to Z in lower case.

    A null text has none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word"))
    return runs.filter(F.length("word") >= min_length).select(
        "doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the distinct words that are long and frequent enough."""
    return (words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the words' lengths."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), length


def _padded(letters: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(length), width), np.uint32)
    out[np.arange(width) < length[:, None]] = letters
    return out


def _blocks(classes: int):
    """Deal words to their block and to the neighbours where a word near them may lie.

    A block's number is a sum over its words' letters, so an edit moves a word by a
    fixed step: one class gains a letter, or another loses one as well. Of two
    blocks, one visits the other.
    """
    weight = np.random.default_rng(classes).integers(1, 1 << 62, classes, np.int64)
    steps = np.array([0, *weight, *(a - b for a, b in combinations(weight, 2))], np.int64)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            letters, length = _letters(batch["word"].tolist())
            home = np.add.reduceat(weight[letters % classes], np.cumsum(length) - length)
            yield batch.assign(block=home, visit=HOME)
            for k, step in enumerate(steps):
                yield batch.assign(block=home + step, visit=AWAY if k else OWN)

    return deal


def _one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each row of b is the same row of a with one letter replaced or, if longer, inserted."""
    differ = a != b
    first = differ.argmax(axis=1)
    moved = (a[:, :-1] != b[:, 1:])[:, ::-1]
    last = np.where(moved.any(axis=1), moved.shape[1] - 1 - moved.argmax(axis=1), -1)
    return np.where(longer, last < first, differ.sum(axis=1) == 1)


def _near_pairs(homes: pd.DataFrame, visitors: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Pairs of a home word and a visiting one that are one edit apart, told from both sides."""
    letters, length = _letters([*homes["word"], *visitors["word"]])
    number, column = np.unique(letters, return_inverse=True)
    owner = np.repeat(np.arange(len(length)), length)
    counts = np.bincount(owner * len(number) + column, minlength=len(length) * len(number)).reshape(
        len(length), -1).astype(np.float32)
    square = (counts * counts).sum(axis=1)
    width = int(length.max()) + 1
    table = _padded(letters, length, width)
    h = len(homes)
    distance = square[:h, None] + square[h:] - 2 * (counts[:h] @ counts[h:].T)
    i, j = np.nonzero(distance <= 2)
    word = np.concatenate([homes["word"].to_numpy(object), visitors["word"].to_numpy(object)])
    n = np.concatenate([homes["n"], visitors["n"]])
    own = visitors["visit"].to_numpy() == OWN
    j += h
    for at in range(0, len(i), max(1, _LETTERS // width)):
        a, b = i[at:at + max(1, _LETTERS // width)], j[at:at + max(1, _LETTERS // width)]
        swap = length[a] > length[b]
        short, long = np.where(swap, b, a), np.where(swap, a, b)
        near = _one_edit(table[short], table[long], length[short] < length[long])
        # Words of the home block visit it too: each of their pairs counts once.
        near &= ~own[b - h] | (word[a] < word[b]).astype(bool)
        a, b = a[near], b[near]
        if len(a):
            yield pd.DataFrame({"word": np.concatenate([word[a], word[b]]), "near": np.concatenate([word[b], word[a]]),
                                "near_n": np.concatenate([n[b], n[a]])})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare what visits a block with its words, which come first."""
    at, homes = None, None
    for batch in batches:
        key = batch[["block", "part"]].to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
            if begin == end:
                continue
            run = batch.iloc[begin:end]
            home = run["visit"].to_numpy() == HOME
            here = tuple(key[begin])
            homes = run[home] if here != at else pd.concat([homes, run[home]])
            at, come = here, run[~home]
            for k in range(0, len(come) if len(homes) else 0, _ROWS):
                yield from _near_pairs(homes, come.iloc[k:k + _ROWS])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): for each word (word, n), the words one edit away, with their counts."""
    ship(words.sparkSession)
    # One class more for every eightfold vocabulary keeps the blocks small.
    classes = max(2, words.count().bit_length() // 3)
    dealt = words.select("word", "n").mapInPandas(
        _blocks(classes), "word string, n long, block long, visit int")
    parts = dealt.filter(F.col("visit") == HOME).groupBy("block").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    split = dealt.join(parts, "block").withColumn("part", F.explode(F.when(
        F.col("visit") == HOME, F.array(F.pmod(F.xxhash64("word"), "parts").cast("int"))).otherwise(
        F.sequence(F.lit(0), F.col("parts") - 1)))).drop("parts")
    return (split.repartition("block", "part").sortWithinPartitions("block", "part", "visit")
            .mapInPandas(_compare, _NEAR))


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word (word, n) with ``n_near``, ``form``, ``form_n`` and ``root``.

    ``n_near`` counts the words one inserted, deleted or replaced letter away. The
    most frequent of them (of equals, the first by code point) is the word's form if
    it occurs at least ``ratio`` times as often, else the form is null. ``root`` is
    the last of the forms that follow from the word, or the word itself. Words must
    be distinct and neither null nor empty, and ``ratio`` above 1; an empty table gives none.
    """
    words = materialize(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    told = words.join(near, "word", "left")
    counts = F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False))
    found = materialize(told.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(counts, F.col("best.near")).alias("form"), F.when(counts, -F.col("best.less")).alias("form_n")),
        "spellings")
    # Each form occurs ``ratio`` times as often as the last, so chains are short; every join doubles the steps made.
    steps = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(further, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next is not null").isEmpty():
            break
    return found.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
