"""Personal data in made-up texts."""

from __future__ import annotations

import time

from cardscreen.llm import personal_data


def test_many_matches_keep_their_places(spark, documents):
    addresses = [f"10.{i // 256 % 256}.{i % 256}.7" for i in range(40_000)]
    docs = documents(["ü " + " ".join(addresses), None, ""])
    start = time.perf_counter()
    got = {r["doc_id"]: r["base"] for r in personal_data.find_personal_data(docs).collect()}
    assert time.perf_counter() - start < 60
    at, want = 2, []
    for a in addresses:
        want.append(("ip", at, at + len(a)))
        at += len(a) + 1
    assert [tuple(s) for s in got[0] if s["kind"] == "ip"] == want
    assert got[1] == got[2] == []
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []


# Each text is made up: the part in brackets is what should be found, by kind.
FOUND = {
    "credential": ["password: [hunter2secret] works", "the api_key = '[9fK2-xx81]'", "pwd is [tr0ub4dor&3].",
                   "token = [4f3ef4d6b2755a36d0011aa22bb33cc4]"],
    "name": ["Dear Mr. [John Q. Miller], thanks", "my name is [Wei Zhang]", "ask [Maria Lopez] about it"],
    "address": ["she lives at [12 Oak Tree Street, Springfield, IL 62704]", "ship to [7 Mill Lane]",
                "Address: [221b Baker Street, London]"],
    "identity": ["SSN: [123-45-6789]", "passport number is [AB1234567]", "her passport no. [45 08 123456]"],
}
NEAR_MISSES = [
    "the password policy requires", "a secret garden of roses", "passwordless logins", "the tokens were counted",
    "in the William River", "Mary had a lamb", "at the Robert College", "Was Was Was Was",
    "in 1999 Abbey Road", "the 1995 Grand Avenue", "12 oak streets", "order part 123-45-6789 today", "id 12",
    "a_very_long_name_of_a_function"]


def test_more_kinds_are_found_and_near_misses_left(spark, documents):
    marked = [(kind, text) for kind, texts in FOUND.items() for text in texts]
    docs = documents([text.replace("[", "").replace("]", "") for _, text in marked] + NEAR_MISSES)
    got = {r["doc_id"]: [tuple(s) for s in r["spans"][len(r["base"]):]]
           for r in personal_data.find_personal_data(docs).collect()}
    want = {i: [(kind, text.index("["), text.index("]") - 1)] for i, (kind, text) in enumerate(marked)}
    want |= {len(marked) + i: [] for i in range(len(NEAR_MISSES))}
    assert {i: (docs_text, got[i]) for i, docs_text in enumerate([t for _, t in marked] + NEAR_MISSES)
            if got[i] != want[i]} == {}
