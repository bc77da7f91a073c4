"""Snapshots with repeated keys, several files a day, or out of order; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from cardscreen import schemas
from cardscreen.plans.histories import BLACKLIST, TERMINALS, build_history

DAYS = [dt.date(2024, 5, d) for d in (6, 7, 8, 9)]
OLD, NEW = dt.date(2020, 1, 1), dt.date(2021, 1, 1)


def blacklist(spark, *files):
    """(day, file suffix, rows of (date, passport)) to snapshot rows."""
    return spark.createDataFrame(
        [(date, passport, f"b{day}{more}", day) for day, more, rows in files for date, passport in rows],
        schemas.BLACKLIST_SNAPSHOT)


def terminals(spark, *files):
    return spark.createDataFrame(
        [(t, "ATM", city, None, f"t{day}{more}", day) for day, more, rows in files for t, city in rows],
        schemas.TERMINAL_SNAPSHOT)


def versions(history, feed):
    return sorted((tuple(r) for r in history.select(
        *feed.keys, *feed.values, "deleted_flg", "start_dttm", "end_dttm").collect()), key=repr)


def test_a_repeated_passport_counts_once_with_its_latest_date(spark):
    build = build_history(blacklist(
        spark, (DAYS[0], "", [(OLD, "a"), (NEW, "a"), (OLD, "b")]), (DAYS[1], "", [(None, "a")]),
        (DAYS[2], "", [(NEW, "a"), (OLD, None)]), (DAYS[3], "", [(NEW, "a")])), BLACKLIST)
    assert build.days == [DAYS[0], DAYS[3]]
    live = [r for r in build.history.collect() if r.end_dttm == schemas.OPEN_END]
    assert sorted((r.passport, r.date, r.deleted_flg) for r in live) == [("a", NEW, 0), ("b", OLD, 1)]


def test_two_files_of_one_day_are_one_snapshot(spark):
    apart = build_history(terminals(spark, (DAYS[0], "1", [("x", "A")]), (DAYS[0], "2", [("y", "A")])), TERMINALS)
    assert sorted(r.terminal_id for r in apart.history.collect()) == ["x", "y"]
    both = build_history(terminals(spark, (DAYS[0], "1", [("x", "A")]), (DAYS[0], "2", [("x", "B")])), TERMINALS)
    assert both.days == [] and both.history.count() == 0


FILES = [
    (DAYS[0], "", [("x", "A"), ("y", "A")]),
    (DAYS[1], "", [("x", "B"), ("z", "A")]),
    (DAYS[2], "", [("x", "B"), ("y", "C"), ("z", "A")]),
    (DAYS[2], "again", [("x", "B")]),  # makes the day's snapshot name x twice
]
