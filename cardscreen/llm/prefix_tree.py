"""The tree of shared beginnings of conversations.

A node is a sequence of turns that some conversation begins with. Conversations are
dealt into ranges of their turns' ids, so a range holds whole branches but for the
nodes along its two borders. Within a range the ids form padded matrices, some
columns at a time: once the rows are sorted, a node begins where a column or an
earlier one changes. Nodes along the borders are put together at the end: there are
few of them, one path for each border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.plans.store import materialize
from cardscreen.shipping import ship

WORD = r"[^\x20\x09-\x0D]+"
#: Turns in a range, and columns of the matrix that are sorted at a time.
RANGE_TURNS = 500_000
COLUMNS = 16
_NONE = np.iinfo(np.int64).max
_ROWS = 50_000

#: Where a node lies in its range: inside, or along both borders, the first or the last.
INSIDE, BOTH, FIRST, LAST = range(4)
_NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, end_id long, range int, border int, words long, key binary, parent_key binary")
NODES = [c.split()[0] for c in _NODES.split(", ")[:8]]


def turn_sequences(records: DataFrame) -> DataFrame:
    """(conv_id, ids, words): 16 bytes for each turn of ``turns`` (role, text), and its word count."""
    def id_of(t: Column) -> Column:
        role = F.coalesce(t["role"], F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(t["text"], F.lit(""))))

    ids = F.unhex(F.coalesce(F.array_join(F.transform("turns", id_of), ""), F.lit("")))
    words = F.transform("turns", lambda t: F.coalesce(F.regexp_count(t["text"], F.lit(WORD)), F.lit(0)))
    return records.select(F.col("conv_id").cast("long"), ids.alias("ids"),
                          F.coalesce(words, F.array().cast("array<int>")).alias("words"))


def _ranks(ids: bytes) -> np.ndarray:
    """A small number for each 16-byte id; numbers are in the order of the ids."""
    high, low = np.frombuffer(ids, ">u8").reshape(-1, 2).T
    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    out = np.empty(len(order), np.int32)
    out[order] = np.cumsum(new) - 1
    return out


def _level(conv: np.ndarray, ended: np.ndarray, first: np.ndarray, **more) -> dict[str, np.ndarray]:
    """The nodes of one depth; ``first`` says where each begins among the sorted conversations."""
    return {"n_convs": np.diff(first, append=len(conv)), "conv_id": np.minimum.reduceat(conv, first),
            "end_id": np.minimum.reduceat(np.where(ended, conv, _NONE), first), **more}


def _levels(conv: np.ndarray, length: np.ndarray, ids: np.ndarray, words: np.ndarray) -> list[dict]:
    """All nodes, depth by depth, each depth in order of the turns."""
    begin = np.cumsum(length) - length
    zero = np.zeros(1, np.int64)
    levels = [_level(conv, length == 0, zero, parent=zero, words=zero, turn=zero - 1)]
    row, node = np.arange(len(conv)), np.zeros(len(conv), np.int64)
    for c in range(0, int(length.max()), COLUMNS):
        row, node = row[length[row] > c], node[length[row] > c]
        turn = np.full((len(row), min(COLUMNS, int(length.max()) - c)), -1, np.int32)
        held = np.arange(c, c + turn.shape[1]) < length[row, None]
        turn[held] = ids[(begin[row, None] + np.arange(c, c + turn.shape[1]))[held]]
        order = np.lexsort((*turn.T[::-1], node))
        row, node, turn = row[order], node[order], turn[order]
        change = np.ones(turn.shape, bool)
        change[1:] = turn[1:] != turn[:-1]
        change[1:, 0] |= node[1:] != node[:-1]
        np.logical_or.accumulate(change, axis=1, out=change)
        for j in range(turn.shape[1]):
            on = np.flatnonzero(turn[:, j] >= 0)
            here, first = row[on], np.flatnonzero(change[on, j])
            at = begin[here[first]] + c + j
            levels.append(_level(conv[here], length[here] == c + j + 1, first,
                                 parent=node[on[first]], words=words[at], turn=at))
            node[on] = np.cumsum(change[on, j]) - 1
    return levels


def _to_parents(value: np.ndarray, parent: np.ndarray, n: int) -> np.ndarray:
    out, first = np.zeros(n, np.int64), np.flatnonzero(np.diff(parent, prepend=-1))
    out[parent[first]] = np.add.reduceat(value, first)
    return out


def _range_nodes(conv: np.ndarray, length: np.ndarray, ids: bytes, words: np.ndarray) -> pd.DataFrame:
    """The nodes of one range; those along its borders hold sums over their inner children only."""
    levels = _levels(conv, length, _ranks(ids), words)
    first, last = True, True
    for depth, now in enumerate(levels):
        n, above = len(now["conv_id"]), levels[depth - 1] if depth else None
        now["border"], now["key"], now["parent_key"] = np.full(n, INSIDE), np.full(n, None), np.full(n, None)
        if depth:
            # A conversation that ends comes before those that go on from there.
            first = first and now["parent"][0] == 0 and above["end_id"][0] == _NONE
            last = last and now["parent"][-1] == len(above["conv_id"]) - 1
            now["parent_key"] = above["key"][now["parent"]]
        for at, on, border in ((0, first, FIRST), (n - 1, last, LAST)):
            if on:
                now["border"][at] = BOTH if now["border"][at] else border
                turn = now["turn"][at]
                now["key"][at] = hashlib.md5((now["parent_key"][at] or b"") + ids[16 * turn:16 * turn + 16]
                                             if depth else b"").digest()
        now.update({c: np.zeros(n, np.int64) for c in ("n_children", "n_leaves", "saved_tokens")})
    for depth in range(len(levels) - 1, -1, -1):
        now, inner = levels[depth], levels[depth]["border"] == INSIDE
        now["n_leaves"][inner & (now["n_children"] == 0)] = 1
        now["saved_tokens"] += np.where(inner, (now["n_convs"] - 1) * now["words"], 0)
        if depth:
            above = levels[depth - 1]
            for c, value in (("n_children", 1), ("n_leaves", now["n_leaves"]), ("saved_tokens", now["saved_tokens"])):
                above[c] += _to_parents(np.where(inner, value, 0), now["parent"], len(above["conv_id"]))
            now["parent_conv_id"] = above["conv_id"][now["parent"]]
        else:
            now["parent_conv_id"] = now["conv_id"]
        now["depth"] = np.full(len(inner), depth)
    names = [c.split()[0] for c in _NODES.split(", ") if not c.startswith("range")]
    return pd.DataFrame({c: np.concatenate([x[c] for x in levels]) for c in names})


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = [b for b in batches if len(b)]
    if not held:
        return
    rows = pd.concat(held)
    length = np.fromiter(map(len, rows["words"]), np.int64, len(rows))
    found = _range_nodes(rows["conv_id"].to_numpy(), length, b"".join(rows["ids"]),
                         np.concatenate([*rows["words"]]).astype(np.int64))
    found["range"] = TaskContext.get().partitionId()
    found["end_id"] = found["end_id"].astype("Int64").mask(found["end_id"] == _NONE)
    for at in range(0, len(found), _ROWS):
        yield found.iloc[at:at + _ROWS]


def _join_borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the nodes that several ranges share, from the ranges' border paths in order.

    ``path`` is the last conversation's path so far. A node is done when a range begins
    or goes on outside it; it then counts for its parent.
    """
    path: list[dict] = []
    done: list[dict] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            done.append(node)
            if path:
                path[-1]["n_children"] += 1
                path[-1]["n_leaves"] += node["n_leaves"]
                path[-1]["saved_tokens"] += node["saved_tokens"]

    def told() -> pd.DataFrame:
        out = pd.DataFrame(done, columns=[c.split()[0] for c in _NODES.split(", ")])
        done.clear()
        return out.astype({"end_id": "Int64"})

    for batch in batches:
        for node in batch.astype({"end_id": object}).to_dict("records"):
            depth = node["depth"]
            node["end_id"] = None if pd.isna(node["end_id"]) else int(node["end_id"])
            if depth < len(path) and path[depth]["key"] == node["key"]:
                same = path[depth]
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    same[c] += node[c]
                same["conv_id"] = min(same["conv_id"], node["conv_id"])
                same["end_id"] = min((x["end_id"] for x in (same, node) if x["end_id"] is not None), default=None)
            else:
                close(depth)
                path.append(node)
        yield told()
    close(0)
    yield told()


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """One row per node of the tree over ``turn_sequences``.

    A node is named by its smallest conversation ``conv_id`` and its ``depth`` in
    turns. ``parent_conv_id`` names its parent (null for the root), ``n_convs`` counts
    the conversations that begin so, ``n_leaves`` the childless nodes below or here,
    and ``end_id`` is the smallest conversation that ends here, if any.
    ``saved_tokens`` sums, here and below, the words of each node's last turn for all
    its conversations but one: what storing every shared beginning once would save.
    Null roles and texts count as empty. A conversation without turns belongs to the
    root alone; an empty table has no nodes. Ids of conversations must be distinct.
    """
    ship(sequences.sparkSession)
    sequences = materialize(sequences, "turns")
    turns = sequences.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = max(turns // RANGE_TURNS + 1, min(turns // 10_000, sequences.sparkSession.sparkContext.defaultParallelism))
    nodes = materialize(sequences.repartitionByRange(int(ranges), "ids", "conv_id").mapInPandas(_nodes, _NODES), "nodes")
    borders = materialize(nodes.filter(F.col("border") != INSIDE).repartition(1).sortWithinPartitions(
        "range", "border", "depth").mapInPandas(_join_borders, _NODES), "borders")
    # Next to a border, a node's parent may have a smaller conversation in another range.
    parents = borders.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("true_parent"))
    return nodes.filter(F.col("border") == INSIDE).unionByName(borders).join(parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("true_parent", "parent_conv_id"))).select(*NODES)
