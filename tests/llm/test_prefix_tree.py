"""The tree of shared beginnings against one built from all prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cardscreen.llm import jobs, prefix_tree

RECORDS = "conv_id long, turns array<struct<role: string, text: string>>"


def by_hand(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    out = {}
    for p in sorted(members, key=len, reverse=True):
        held = members[p]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = (len(held) - 1) * words + sum(saved[k] for k in children[p])
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(p))
        out[min(held), len(p)] = (min(members[p[:-1]]) if p else None, len(held), len(children[p]), leaves[p],
                                  saved[p], hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("conversations, range_turns", [(300, 40), (60, 7), (1, 5), (500, 100_000)])
def test_tree_equals_all_prefixes(spark, monkeypatch, conversations, range_turns):
    monkeypatch.setattr(prefix_tree, "RANGE_TURNS", range_turns)
    r = random.Random(range_turns)  # few different turns, so beginnings are shared across ranges
    made = {i * 7 % 1009: [(r.choice("ua"), r.choice(["x", "x  y", ""])) for _ in range(r.choice([0, 1, 2, 3, 5, 40]))]
            for i in range(conversations)}
    got = jobs.conversation_tree(spark.createDataFrame(list(made.items()), RECORDS)).collect()
    assert len(got) == len(want := by_hand(made))
    assert {(x["conv_id"], x["depth"]): tuple(x)[2:] for x in got} == want


def test_copies_long_conversations_nulls_and_none(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "RANGE_TURNS", 500)
    same = [("user", "hi"), ("assistant", "ho ho")]
    made = {i: same for i in range(900)} | {1000: same * 1500, 1001: [], 1002: [("", "")]}
    records = list(made.items())
    records[-2:] = [(1001, None), (1002, [(None, None)])]
    got = jobs.conversation_tree(spark.createDataFrame(records, RECORDS))
    want = by_hand(made)
    assert {(x["conv_id"], x["depth"]): tuple(x)[2:] for x in got.collect()} == want
    assert jobs.conversation_tree(spark.createDataFrame([], RECORDS)).collect() == []
