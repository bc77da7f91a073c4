"""Near duplicates, repeated lines and set links against brute force, on made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline
from cardscreen.llm import line_dedup, near_duplicates
from cardscreen.llm.decontamination import words


def shingles(text: str) -> frozenset:
    w = words(text)
    if len(w) < 5:
        return frozenset([tuple(w)] if w else [])
    return frozenset(tuple(w[i:i + 5]) for i in range(len(w) - 4))


def alike(a: frozenset, b: frozenset) -> bool:
    return bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b)


def variants(prose, base: int, n: int, seed: int) -> list[str]:
    r, out = random.Random(seed), []
    for _ in range(n):
        w = prose(r.choice([60, 120]), base).split()
        for _ in range(r.randint(0, 4)):
            w[r.randrange(len(w))] = "changed" + str(r.randrange(9))
        out.append(" ".join(w))
    return out


def test_near_duplicates_equal_brute_force(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 10)
    monkeypatch.setattr("cardscreen.llm.set_links.BLOCK", 7)
    texts = [None, "", "  ", "one two", "one two", "One, two!", *(prose(80, s) for s in range(20))]
    texts += [t for base in range(20, 26) for t in variants(prose, base, 15, base)]
    sets = [shingles(t or "") for t in texts]
    near = [[j for j, b in enumerate(sets) if i != j and alike(a, b)] for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(texts))]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in
           near_duplicates.near_duplicates(documents(texts)).collect()}
    assert got == {i: (root[i], len(near[i])) for i in range(len(texts))}


def test_no_documents(spark, documents):
    assert near_duplicates.near_duplicates(documents([])).count() == 0
    assert line_dedup.remove_repeated_lines(documents([])).count() == 0


def test_repeated_lines_equal_brute_force(spark, documents, prose):
    r = random.Random(5)
    pool = [t for base in range(8) for t in variants(prose, base, 6, base)] + ["a b", "A, b!", "five words make a shingle", "---", ""]
    texts = [None, "", *("\n".join(r.choice(pool) for _ in range(r.randint(1, 6))) for _ in range(25))]
    seen, want = [], {}
    for i, t in enumerate(texts):
        kept = []
        for line in (t or "").split("\n"):
            s = shingles(line)
            if not any(alike(s, e) for e in seen):
                kept.append(line)
            seen.append(s)
        want[i] = None if t is None else "\n".join(kept)
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(texts)).collect()}
    assert got == want


def test_repeated_document_leaves_no_stub(spark, documents, prose):
    text = f"Title\n{prose(30, 1)}\n---\n\n今日は天気が良いので散歩に行きました。\nThe end."
    texts = [text, text, "title\nnew words", "---", None]
    got = {r["doc_id"]: r["text"] for r in
           corpus_pipeline.drop_repeated_lines(spark, documents(texts), "").collect()}
    assert got == {0: text, 2: "new words", 3: "---", 4: None}
