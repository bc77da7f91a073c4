"""Near words and their forms against a search by deleted letters."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from cardscreen.llm import spelling


def by_hand(count: dict[str, int], ratio: int) -> dict[str, tuple]:
    with_gap = defaultdict(set)
    for w in count:
        for k in range(len(w)):
            with_gap[w[:k], w[k + 1:]].add(w)
    near = defaultdict(set)
    for w in count:
        for k in range(len(w)):
            near[w] |= with_gap[w[:k], w[k + 1:]] - {w}
            if (less := w[:k] + w[k + 1:]) in count:
                near[w].add(less)
                near[less].add(w)
    best = {w: min(near[w], key=lambda v: (-count[v], v)) for w in count if near[w]}
    form = {w: v for w, v in best.items() if count[v] >= ratio * count[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (n, len(near[w]), form.get(w), count.get(form.get(w)), root(w)) for w, n in count.items()}


def told(df) -> dict[str, tuple]:
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in df.collect()}


def test_variants_equal_a_plain_search(spark, monkeypatch):
    r = random.Random(1)  # few letters, so that many words are near each other, and some odd ones
    words = {"".join(r.choices("abcé", k=r.randint(1, 7))) for _ in range(700)} | {"x" * 3000, "x" * 3001, "ß", "𝒳bc"}
    count = {w: r.choice([1, 2, 5, 11, 60, 400]) for w in words}
    table = spark.createDataFrame(list(count.items()), "word string, n long")
    want = by_hand(count, 5)
    assert told(spelling.spelling_variants(table)) == want
    monkeypatch.setattr(spelling, "BLOCK", 3)  # many parts per block
    assert told(spelling.spelling_variants(table)) == want


def test_chains_of_forms_end_at_the_last(spark):
    chain = [("abcdefgh"[:8 - k] + "z" * k, 6 ** k) for k in range(6)]
    got = told(spelling.spelling_variants(spark.createDataFrame(chain, "word string, n long")))
    assert {x[-1] for x in got.values()} == {chain[-1][0]}


def test_words_of_texts(spark, documents):
    docs = documents(["Straße STRASSE, naïve-looking 1word", None, "", "Łódź abcdefÿ", "STRASSE " * 5])
    assert Counter(r["word"] for r in spelling.words_of(docs).collect()) == {
        "straße": 1, "strasse": 6, "looking": 1, "abcdefÿ": 1}
    assert [tuple(r) for r in spelling.count_words(spelling.words_of(docs)).collect()] == [("strasse", 6)]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
