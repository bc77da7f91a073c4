"""Verdicts on made-up texts in scripts that write vowels as marks."""

from __future__ import annotations

import random
from collections import Counter

from cardscreen.llm import quality_rules
from cardscreen.llm.weak_labels import Reliability, fit, probability

WORDS = {
    "hindi": "किताब पानी दुनिया हिंदी मेरी दिल्ली कहानी पुरानी सुबह शाम नदी किनारे बच्चे खेलते पेड़ों नीचे",
    "tamil": "தமிழ் புத்தகம் வீடு தண்ணீர் காலை மாலை குழந்தைகள் மரங்கள் நதியின் கரையில் விளையாடும் பழைய",
}


def test_vowel_signs_are_letters(spark, documents):
    r = random.Random(1)
    texts = [" ".join(r.choice(words.split()) for _ in range(120)) for words in WORDS.values()]
    for v in quality_rules.judge(documents(texts)).collect():
        assert v["n_letters"] == v["word_chars"] and v["kept"]


def test_weak_rules_are_outvoted_and_strong_ones_are_not(spark):
    r, rows = random.Random(2), []
    for _ in range(3000):  # the first rule errs on a tenth of the good texts, the others hardly ever
        good = r.random() < 0.8
        rows.append(((1 if r.random() < (0.9 if good else 0.3) else -1),
                     *((1 if r.random() < (0.995 if good else 0.1) else -1) for _ in range(3))))
    found = fit(sorted(Counter(rows).items()), Reliability(0.8, ((0.95, 0.6),) * 4))
    votes = spark.createDataFrame([(-1, 1, 1, 1), (-1, -1, 1, 1), (-1, -1, -1, 1), (1, -1, -1, -1), (0, 0, 0, 0)],
                                  "a int, b int, c int, d int")
    good = [r["p"] >= 0.5 for r in votes.select(probability("abcd", found).alias("p")).collect()]
    assert good == [True, True, False, False, True] or good == [True, False, False, False, True]
    assert abs(found.prior - 0.8) < 0.03 and abs(found.yes[0][0] - 0.9) < 0.03


def test_one_bad_vote_is_outvoted_in_texts(spark, documents, prose):
    plain = [prose(200, s) for s in range(300)]
    symbols = [" ".join(f"{w} |" if i % 5 == 0 else w for i, w in enumerate(prose(200, s).split())) for s in range(9)]
    junk = [" ".join(f"{w * 3} ##$$%% {i}" for i, w in enumerate(prose(100, s).upper().split())) for s in range(200)]
    got = {r["doc_id"]: r for r in quality_rules.judge(documents(plain + symbols + junk)).collect()}
    kept = [got[i]["kept"] for i in range(len(got))]
    assert all(kept[:309]) and not any(kept[309:])
