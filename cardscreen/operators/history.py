"""Type-2 history of full daily snapshots, with tombstones for removed keys.

A history row is one version of a key: the snapshot's value columns plus
``deleted_flg``, ``start_dttm`` and ``end_dttm``; an open version ends at
5999-12-31 23:59:59. Applying a snapshot loaded at ``T``:

* a key with no live version (open, not a tombstone) gets a version [T, open);
* a live key whose values differ closes all its open rows at ``T - 1 s`` and
  opens a new version at ``T``;
* a live key missing from the snapshot closes all its open rows at ``T - 1 s``
  and opens a tombstone (``deleted_flg = 1``, last values) at ``T``;
* an open tombstone stays open when its key returns; the key's next change
  closes both open rows.

By default values are compared with SQL ``<>``, so a change to or from NULL
alone is not a change; ``null_safe=True`` treats NULL as a value.

One merge shuffles each side once: open rows, gathered per key, are
full-outer-joined with the snapshot on the key, and every per-key decision
is an expression over the joined row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen.functions import any_differs, minus_one_second, open_end, valid_at

NEW = "new"
UPDATED = "updated"
DELETED = "deleted"


def snapshot_validation(snapshots: DataFrame, keys: list[str], required: list[str]) -> DataFrame:
    """Per delivered file: row count, NULL keys, repeated keys, missing required values.

    A file may be merged (``accepted``) only when all three problem counts are 0.
    """
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    req_null = (reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
                if required else F.lit(False))
    per_key = (snapshots.where(~key_null)
               .groupBy("file_name", *keys).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("file_name").agg(F.count_if(F.col("_n") > 1).alias("repeated_keys")))
    per_file = snapshots.groupBy("file_name").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(key_null).alias("null_keys"),
        F.count_if(req_null).alias("null_required"))
    out = per_file.join(per_key, "file_name", "left").withColumn(
        "repeated_keys", F.coalesce("repeated_keys", F.lit(0)).cast("long"))
    return out.select(
        "file_name", "snapshot_date", "rows", "null_keys", "repeated_keys", "null_required",
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)
         & (F.col("null_required") == 0)).alias("accepted"))


def day_verdicts(snapshots: DataFrame, keys: list[str], required: list[str],
                 latest_by: str | None = None) -> DataFrame:
    """Per business day, whether its snapshot may be merged (``merged``).

    A day's snapshot is all its rows, whichever files brought them. It is refused
    whole if a key or a required value is NULL, or if a key comes twice, unless
    ``latest_by`` names the column that tells which of its rows counts.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys + required])
    per_key = snapshots.groupBy("snapshot_date", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max(missing).alias("_missing"))
    bad = F.col("_missing") if latest_by else F.col("_missing") | (F.col("_n") > 1)
    return per_key.groupBy("snapshot_date").agg((~F.max(bad)).alias("merged"))


def one_row_per_key(snapshots: DataFrame, keys: list[str], values: list[str],
                    latest_by: str | None = None) -> DataFrame:
    """Keys and values of mergeable snapshots, one row per day and key."""
    if latest_by is None:
        return snapshots.select("snapshot_date", *keys, *values)
    return snapshots.groupBy("snapshot_date", *keys).agg(
        *[F.max_by(v, latest_by).alias(v) for v in values])


@dataclass
class MergeResult:
    """The outcome of applying one snapshot to the open rows of a history."""

    closed: DataFrame      # open rows closed by this snapshot, end_dttm = T - 1 s
    still_open: DataFrame  # open rows left open
    inserted: DataFrame    # new versions and tombstones, [T, open), without ids
    changes: DataFrame     # one row per affected key: keys, values, status
    rows: DataFrame        # all of the above in one frame, tagged by ``_kind``

    def open_rows(self) -> DataFrame:
        return self.still_open.unionByName(self.inserted, allowMissingColumns=True)


def merge_snapshot(open_rows: DataFrame, snapshot: DataFrame, keys: list[str], values: list[str],
                   load_ts, null_safe: bool = False) -> MergeResult:
    """Apply one validated full snapshot loaded at ``load_ts`` to the open rows.

    ``open_rows`` holds every open row (live versions and open tombstones)
    with ``id``; ``snapshot`` holds the key and value columns, one row per key.
    Open rows are first gathered per key (at most a live version and an open
    tombstone), so the full outer join with the snapshot meets one row per key
    on each side and every decision is a plain expression on the joined row.
    """
    t = F.lit(load_ts).cast("timestamp_ntz")
    row = F.struct(*[F.col(v) for v in values], "id", "deleted_flg", "start_dttm")
    cur = open_rows.groupBy(*keys).agg(F.collect_list(row).alias("_open"))
    snap = snapshot.select(*keys, F.struct(*[F.col(v) for v in values]).alias("_snap"))
    j = cur.join(snap, keys, "full").withColumn(
        "_open", F.coalesce("_open", F.array().cast(cur.schema["_open"].dataType)))

    live = F.filter("_open", lambda r: r["deleted_flg"] == 0)
    has_live = F.size(live) > 0
    live_row = F.try_element_at(live, F.lit(1))
    in_snap = F.col("_snap").isNotNull()
    differs = any_differs({v: live_row[v] for v in values}, {v: F.col("_snap")[v] for v in values},
                          null_safe)
    status = (F.when(~has_live & in_snap, F.lit(NEW))
              .when(has_live & ~in_snap, F.lit(DELETED))
              .when(has_live & differs, F.lit(UPDATED)))
    j = j.select(*keys, "_open", "_snap", live_row.alias("_live"), status.alias("_status"))
    closing = F.coalesce(F.col("_status").isin(UPDATED, DELETED), F.lit(False))
    deleted = F.col("_status") == DELETED

    def entry(kind, vals, id_, flg, start, end, stat) -> Column:
        return F.struct(
            F.lit(kind).alias("_kind"), *[v.alias(n) for v, n in zip(vals, values)],
            id_.cast("long").alias("id"), flg.cast("int").alias("deleted_flg"),
            start.cast("timestamp_ntz").alias("start_dttm"),
            end.cast("timestamp_ntz").alias("end_dttm"), stat.cast("string").alias("status"))

    # Every joined key emits, in one pass: each of its open rows (closed or
    # kept open), the new version or tombstone it gains, and its change record.
    old_rows = F.transform("_open", lambda r: entry(
        F.when(closing, F.lit("closed")).otherwise(F.lit("open")), [r[v] for v in values], r["id"],
        r["deleted_flg"], r["start_dttm"], F.when(closing, minus_one_second(t)).otherwise(open_end()),
        F.lit(None)))
    gained = [F.when(deleted, F.col("_live")[v]).otherwise(F.col("_snap")[v]) for v in values]
    extra = F.when(F.col("_status").isNotNull(), F.array(
        entry(F.lit("inserted"), gained, F.lit(None), F.when(deleted, 1).otherwise(0), t, open_end(),
              F.lit(None)),
        entry(F.lit("change"), gained, F.lit(None), F.lit(0), F.lit(None), F.lit(None),
              F.col("_status")),
    )).otherwise(F.array().cast(T.ArrayType(old_rows_type(values, j))))
    rows = j.select(*keys, F.explode(F.concat(old_rows, extra)).alias("_e")).select(*keys, "_e.*")
    history_cols = ["id", *keys, *values, "deleted_flg", "start_dttm", "end_dttm"]

    def kind(k: str) -> Column:
        return F.col("_kind") == k

    return MergeResult(
        closed=rows.where(kind("closed")).select(*history_cols),
        still_open=rows.where(kind("open")).select(*history_cols),
        inserted=rows.where(kind("inserted")).select(*history_cols),
        changes=rows.where(kind("change")).select(*keys, *values, "status"),
        rows=rows)


def old_rows_type(values: list[str], joined: DataFrame) -> T.StructType:
    """The struct type of one merge output entry."""
    snap_type = joined.schema["_snap"].dataType
    return T.StructType(
        [T.StructField("_kind", T.StringType(), False)]
        + [T.StructField(v, snap_type[v].dataType, True) for v in values]
        + [T.StructField("id", T.LongType(), True),
           T.StructField("deleted_flg", T.IntegerType(), True),
           T.StructField("start_dttm", T.TimestampNTZType(), True),
           T.StructField("end_dttm", T.TimestampNTZType(), True),
           T.StructField("status", T.StringType(), True)])


def empty_history(snapshot_like: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """An empty history frame with the columns of ``snapshot_like``'s keys and values."""
    return snapshot_like.select(
        F.lit(None).cast("long").alias("id"), *keys, *values, F.lit(0).alias("deleted_flg"),
        F.lit(None).cast("timestamp_ntz").alias("start_dttm"),
        F.lit(None).cast("timestamp_ntz").alias("end_dttm")).limit(0)


def current_versions(history: DataFrame, as_of) -> DataFrame:
    """Live versions at an instant: not a tombstone and start <= as_of < end."""
    at = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    return history.where((F.col("deleted_flg") == 0) & valid_at(at))


def fold_history(accepted: DataFrame, days: list, load_times: list, keys: list[str],
                 values: list[str], null_safe: bool = False) -> tuple[DataFrame, DataFrame]:
    """Every version and every change from a run of accepted snapshots, in one job.

    Equivalent to applying :func:`merge_snapshot` day after day, but each key's
    snapshot rows are gathered once (one shuffle) and the day-by-day rules are
    folded over the list of accepted days with the built-in ``aggregate``
    function, so the work is one pass whatever the number of days. A key's
    state is at most a live version and an open tombstone; the fold output
    grows with the key's own versions only.

    ``accepted`` has ``snapshot_date``, the keys and the values, one row per key
    and day. Returns ``(history, changes)``; history rows carry no id yet.
    """
    vtype = T.StructType([accepted.schema[v] for v in values])
    open_t = T.StructType([T.StructField("v", vtype), T.StructField("start", T.TimestampNTZType())])
    row_t = T.StructType([T.StructField("v", vtype), T.StructField("flg", T.IntegerType()),
                          T.StructField("start", T.TimestampNTZType()),
                          T.StructField("end", T.TimestampNTZType())])
    event_t = T.StructType([T.StructField("day", T.DateType()), T.StructField("v", vtype),
                            T.StructField("status", T.StringType())])
    state_t = T.StructType([T.StructField("live", open_t), T.StructField("tomb", open_t),
                            T.StructField("done", T.ArrayType(row_t)),
                            T.StructField("events", T.ArrayType(event_t))])

    if not days:
        history = accepted.select(
            *keys, *values, F.lit(0).alias("deleted_flg"),
            F.lit(None).cast("timestamp_ntz").alias("start_dttm"),
            F.lit(None).cast("timestamp_ntz").alias("end_dttm")).limit(0)
        changes = accepted.select(
            "snapshot_date", *keys, *values, F.lit(None).cast("string").alias("status")).limit(0)
        return history, changes
    per_key = accepted.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
        "snapshot_date", F.struct(*values)))).alias("_snaps"))
    day_list = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(t).cast("timestamp_ntz").alias("t"))
                         for d, t in zip(days, load_times)])
    seq = F.transform(day_list, lambda d: F.struct(
        d["day"].alias("day"), d["t"].alias("t"),
        F.try_element_at(F.col("_snaps"), d["day"]).alias("snap")))
    zero = F.struct(F.lit(None).cast(open_t).alias("live"), F.lit(None).cast(open_t).alias("tomb"),
                    F.array().cast(T.ArrayType(row_t)).alias("done"),
                    F.array().cast(T.ArrayType(event_t)).alias("events"))

    def step(state: Column, e: Column) -> Column:
        live, tomb, snap, t = state["live"], state["tomb"], e["snap"], e["t"]
        has_live, present = live.isNotNull(), snap.isNotNull()
        differs = any_differs({v: live["v"][v] for v in values}, {v: snap[v] for v in values},
                              null_safe)
        status = (F.when(~has_live & present, F.lit(NEW))
                  .when(has_live & ~present, F.lit(DELETED))
                  .when(has_live & differs, F.lit(UPDATED)))
        closing = F.coalesce(status.isin(UPDATED, DELETED), F.lit(False))
        end = minus_one_second(t)

        def closed_row(o: Column, flg: int) -> Column:
            return F.struct(o["v"].alias("v"), F.lit(flg).alias("flg"), o["start"].alias("start"),
                            end.alias("end"))

        closed = F.filter(F.array(closed_row(live, 0), closed_row(tomb, 1)),
                          lambda r: r["start"].isNotNull())
        done = F.when(closing, F.concat(state["done"], closed)).otherwise(state["done"])
        opened = F.struct(snap.alias("v"), t.alias("start"))
        new_live = (F.when(status.isin(NEW, UPDATED), opened)
                    .when(status == DELETED, F.lit(None).cast(open_t)).otherwise(live))
        new_tomb = (F.when(status == DELETED, F.struct(live["v"].alias("v"), t.alias("start")))
                    .when(status == UPDATED, F.lit(None).cast(open_t)).otherwise(tomb))
        event = F.struct(e["day"].alias("day"),
                         F.when(status == DELETED, live["v"]).otherwise(snap).alias("v"),
                         status.alias("status"))
        events = F.when(status.isNotNull(), F.concat(state["events"], F.array(event))).otherwise(
            state["events"])
        return F.struct(new_live.alias("live"), new_tomb.alias("tomb"), done.alias("done"),
                        events.alias("events"))

    folded = per_key.select(*keys, F.aggregate(seq, zero, step).alias("_st"))

    def open_row(o: Column, flg: int) -> Column:
        return F.struct(o["v"].alias("v"), F.lit(flg).alias("flg"), o["start"].alias("start"),
                        open_end().alias("end"))

    all_rows = F.concat(F.col("_st.done"), F.filter(
        F.array(open_row(F.col("_st.live"), 0), open_row(F.col("_st.tomb"), 1)),
        lambda r: r["start"].isNotNull()))
    history = folded.select(*keys, F.explode(all_rows).alias("_r")).select(
        *keys, *[F.col("_r.v")[v].alias(v) for v in values],
        F.col("_r.flg").alias("deleted_flg"), F.col("_r.start").alias("start_dttm"),
        F.col("_r.end").alias("end_dttm"))
    changes = folded.select(*keys, F.explode("_st.events").alias("_e")).select(
        F.col("_e.day").alias("snapshot_date"), *keys,
        *[F.col("_e.v")[v].alias(v) for v in values], F.col("_e.status").alias("status"))
    return history, changes
