"""Chat records of many layouts, as canonical turns and as one training text each.

The layout of a record is told by a fingerprint: a hash of the paths of its fields
that hold something. The fingerprint selects a mapping from ``LAYOUTS``.

The training text marks turns with control strings. Inside roles and texts these
are escaped with a backslash, so a text can say anything and reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen.llm.arrays import begins, bind

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role: string, text: string>>"


def _turn(role: str, text: str) -> Column:
    return F.struct(F.lit(role).alias("role"), F.col(text).alias("text"))


def _messages(column: str, role: str, text: str) -> Column:
    return F.transform(column, lambda m: F.struct(
        F.when(m[role] == "human", "user").when(m[role].isin("gpt", "model"), "assistant")
        .otherwise(m[role]).alias("role"), m[text].alias("text")))


#: Field paths of a layout, and how they become turns.
LAYOUTS = {
    ("turns[].role", "turns[].text"): lambda: _messages("turns", "role", "text"),
    ("messages[].content", "messages[].role"): lambda: _messages("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"):
        lambda: _messages("conversations", "from", "value"),
    ("completion", "prompt"): lambda: F.array(_turn("user", "prompt"), _turn("assistant", "completion")),
    ("prompt", "response"): lambda: F.array(_turn("user", "prompt"), _turn("assistant", "response")),
    ("instruction", "output"):
        lambda: F.array(_turn("user", "instruction"), _turn("assistant", "output")),
    ("input", "instruction", "output"): lambda: F.array(
        F.struct(F.lit("user").alias("role"), F.concat_ws("\n", "instruction", "input").alias("text")),
        _turn("assistant", "output")),
}


def _paths(schema: T.StructType) -> dict[str, Column]:
    """The paths of the fields that can hold part of a layout, and whether a record fills them."""
    found = {}
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            for g in f.dataType.elementType.fieldNames():
                found[f"{f.name}[].{g}"] = F.coalesce(F.size(f.name) > 0, F.lit(False))
        else:
            found[f.name] = F.col(f"`{f.name}`").isNotNull()
    known = {p for layout in LAYOUTS for p in layout}
    return {p: found[p] for p in sorted(found) if p in known}


def fingerprint(paths: list[Column]) -> Column:
    """The hash of a record's field paths, given in order; absent ones are null."""
    return F.xxhash64(F.concat_ws("\n", *paths))


def canonical_turns(records: DataFrame) -> DataFrame:
    """The records with ``turns``, an array of (role, text).

    Records of different layouts may lie in one frame, as Spark's JSON reader
    merges them, with nulls for what a record lacks. Columns that belong to no
    layout are kept. A record that fits no layout has null turns.
    """
    paths = _paths(records.schema)
    turns = F.lit(None).cast(TURNS)
    for layout, mapping in LAYOUTS.items():
        if set(layout) <= set(paths):
            turns = F.when(F.col("_layout") == fingerprint([F.lit(p) for p in layout]),
                           mapping().cast(TURNS)).otherwise(turns)
    return (records.withColumn("_layout", fingerprint([F.when(ok, p) for p, ok in paths.items()]))
            .withColumn("turns", turns).drop("_layout"))


def _escape(text: Column) -> Column:
    safe = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(safe, F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _escape_role(role: Column) -> Column:
    """A role ends at the line's end, so its own line ends are written as \\n."""
    return F.replace(_escape(role), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return _unescape(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"))


def format_chat(records: DataFrame) -> DataFrame:
    """``formatted`` and ``loss`` from ``turns``; other columns are kept.

    ``loss`` lists (start, length) in code points of the assistant's texts as they
    stand in ``formatted``: what a model is trained to say. Null roles and texts
    count as empty; a record without turns becomes an empty text.
    """
    turns = F.coalesce("turns", F.array().cast(TURNS))
    parts = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"),
        _escape(t["text"]).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")))
    lengths = F.transform("_parts", lambda p: F.length(p["head"]) + F.length(p["text"]) + len(END) + 1)
    spans = bind(begins(lengths), lambda at: F.transform(
        F.filter(F.transform("_parts", lambda p, i: F.struct(
            (at[i] + F.length(p["head"])).cast("int").alias("start"), F.length(p["text"]).alias("length"),
            p["learn"].alias("learn"))), lambda s: s["learn"]),
        lambda s: F.struct(s["start"], s["length"])))
    return (records.withColumn("_parts", parts)
            .withColumn("formatted", F.array_join(F.transform(
                "_parts", lambda p: F.concat(p["head"], p["text"], F.lit(END + "\n"))), ""))
            .withColumn("loss", spans).drop("_parts"))


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    return F.transform(
        F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != ""),
        lambda x: F.struct(
            _unescape_role(F.substring_index(x, "\n", 1)).alias("role"),
            _unescape(F.substring(x, F.instr(x, "\n") + 1,
                                  F.length(x) - F.instr(x, "\n") - len(END) - 1)).alias("text")))


def read_loss(formatted: str = "formatted", loss: str = "loss") -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss, lambda s: _unescape(
        F.substring(F.col(formatted), s["start"] + 1, s["length"]))), "")


def gather_turns(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One record per conversation from one row per turn (turn, role, text).

    Turns are in order of ``turn``, nulls first; rows with the same turn stay in
    order of role and text, repeated ones included.
    """
    return rows.groupBy(conversation).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
