"""Type-2 history: the golden trace, and the one-job fold against day-by-day merges."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.operators.history import fold_history, merge_snapshot, snapshot_validation
from cardscreen.plans.histories import load_instant

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
T = [load_instant(d) for d in DAYS]
OPEN = schemas.OPEN_END
SECOND = dt.timedelta(seconds=1)
SNAPSHOTS = [
    {"A": "x", "B": "x", "C": "x", "N": "x"},
    {"A": "x", "B": "y", "D": "x", "N": None},
    {"A": "x", "B": "y", "C": "z", "D": "x", "N": None},
]
HISTORY_COLS = ["k", "v", "deleted_flg", "start_dttm", "end_dttm"]


def _accepted(spark, snapshots, days):
    rows = [(d, k, v) for d, snap in zip(days, snapshots) for k, v in snap.items()]
    return spark.createDataFrame(rows, "snapshot_date date, k string, v string")


def _fold(spark, snapshots, days, null_safe=False):
    hist, changes = fold_history(_accepted(spark, snapshots, days), days,
                                 [load_instant(d) for d in days], ["k"], ["v"], null_safe)
    return hist, changes


def _loop(spark, snapshots, days, null_safe=False):
    open_rows = spark.createDataFrame(
        [], "id long, k string, v string, deleted_flg int, start_dttm timestamp_ntz, "
            "end_dttm timestamp_ntz")
    closed = []
    for day, snap in zip(days, snapshots):
        s = spark.createDataFrame(list(snap.items()), "k string, v string")
        res = merge_snapshot(open_rows, s, ["k"], ["v"], load_instant(day), null_safe)
        rows = res.rows.cache()
        closed.append(rows.where(F.col("_kind") == "closed").select(
            "id", "k", "v", "deleted_flg", "start_dttm", "end_dttm"))
        open_rows = rows.where(F.col("_kind").isin("open", "inserted")).select(
            "id", "k", "v", "deleted_flg", "start_dttm", "end_dttm")
    out = open_rows
    for c in closed:
        out = out.unionByName(c)
    return out


def _key(row):
    return tuple((v is None, v) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.select(*HISTORY_COLS).collect()), key=_key)


GOLDEN = sorted([
    ("A", "x", 0, T[0], OPEN),
    ("B", "x", 0, T[0], T[1] - SECOND),
    ("B", "y", 0, T[1], OPEN),
    ("C", "x", 0, T[0], T[1] - SECOND),
    ("C", "x", 1, T[1], OPEN),
    ("C", "z", 0, T[2], OPEN),
    ("D", "x", 0, T[1], OPEN),
    ("N", "x", 0, T[0], OPEN),
], key=_key)


def test_golden_trace_fold(spark):
    hist, _ = _fold(spark, SNAPSHOTS, DAYS)
    assert _rows(hist) == GOLDEN


def test_golden_trace_daily_merges(spark):
    assert _rows(_loop(spark, SNAPSHOTS, DAYS)) == GOLDEN


def test_null_safe_option(spark):
    expected = sorted([r for r in GOLDEN if r[0] != "N"] + [
        ("N", "x", 0, T[0], T[1] - SECOND), ("N", None, 0, T[1], OPEN)], key=_key)
    hist, _ = _fold(spark, SNAPSHOTS, DAYS, null_safe=True)
    assert _rows(hist) == expected
    assert _rows(_loop(spark, SNAPSHOTS, DAYS, null_safe=True)) == expected


def test_changes_per_day(spark):
    _, changes = _fold(spark, SNAPSHOTS, DAYS)
    got = sorted((r.snapshot_date, r.k, r.status) for r in changes.collect())
    assert got == sorted([
        (DAYS[0], "A", "new"), (DAYS[0], "B", "new"), (DAYS[0], "C", "new"),
        (DAYS[0], "N", "new"), (DAYS[1], "B", "updated"), (DAYS[1], "C", "deleted"),
        (DAYS[1], "D", "new"), (DAYS[2], "C", "new")])


def test_validation_rejects_null_and_repeated_keys(spark):
    df = spark.createDataFrame(
        [("f1", DAYS[0], "a", 1), ("f1", DAYS[0], "a", 2), ("f2", DAYS[1], None, 1),
         ("f3", DAYS[2], "b", None), ("f4", DAYS[2], "c", 1)],
        "file_name string, snapshot_date date, k string, v int")
    got = {r.file_name: (r.null_keys, r.repeated_keys, r.null_required, r.accepted)
           for r in snapshot_validation(df, ["k"], ["v"]).collect()}
    assert got == {"f1": (0, 1, 0, False), "f2": (1, 0, 0, False), "f3": (0, 0, 1, False),
                   "f4": (0, 0, 0, True)}


snapshot = st.dictionaries(st.sampled_from("ABCDE"), st.sampled_from(["x", "y", None]),
                           max_size=5)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(snapshot, min_size=1, max_size=4), st.booleans())
def test_fold_equals_daily_merges(spark, snaps, null_safe):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(snaps))]
    hist, _ = _fold(spark, snaps, days, null_safe)
    assert _rows(hist) == _rows(_loop(spark, snaps, days, null_safe))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(snapshot, min_size=1, max_size=4))
def test_null_safe_live_view_equals_each_snapshot(spark, snaps):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(snaps))]
    hist, _ = _fold(spark, snaps, days, null_safe=True)
    rows = hist.collect()
    for day, snap in zip(days, snaps):
        at = load_instant(day)
        live = {(r.k, r.v) for r in rows
                if r.deleted_flg == 0 and r.start_dttm <= at < r.end_dttm}
        assert live == set(snap.items())


@pytest.mark.parametrize("null_safe", [False, True])
def test_remerging_same_snapshot_changes_nothing(spark, null_safe):
    snaps = SNAPSHOTS + [SNAPSHOTS[-1]]
    days = DAYS + [dt.date(2024, 1, 4)]
    once, _ = _fold(spark, SNAPSHOTS, DAYS, null_safe)
    twice, _ = _fold(spark, snaps, days, null_safe)
    assert _rows(once) == _rows(twice)
