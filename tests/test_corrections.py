"""Refused snapshots that come again in corrected form; the rows are made up or left out on purpose."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cardscreen.plans.corrections import rerun_with_corrections, with_corrections
from cardscreen.plans.histories import TERMINALS
from cardscreen.plans.store import work_root
from cardscreen.plans.stored_report import StoredReport
from cardscreen.plans.week import Screening

SCHEMA = "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string, snapshot_date date"
D1, D2, D3 = (dt.date(2024, 5, d) for d in (6, 7, 8))


def _terminals(spark, rows):
    return spark.createDataFrame([(key, "POS", city, "a", f"f{day}", day) for key, city, day in rows], SCHEMA)


def test_corrections_replace_refused_days_only(spark):
    delivered = _terminals(spark, [("T1", "A", D1), ("T1", "A", D2), (None, "B", D2), (None, "C", D3)])
    again = _terminals(spark, [("T1", "Z", D1), ("T1", "B", D2), ("T1", "B", D2)])
    got = with_corrections(delivered, again, TERMINALS)
    assert sorted((r.snapshot_date, str(r.terminal_id), r.terminal_city) for r in got.collect()) == [
        (D1, "T1", "A"), (D2, "T1", "B"), (D3, "None", "C")]
    assert with_corrections(delivered, again.limit(0), TERMINALS).count() == delivered.count()


def test_the_stored_report_changes_by_the_returned_rows(spark, odd):
    inputs = Screening(spark, odd).inputs
    blacklist = inputs.blacklist_snapshots.where(F.col("passport").isNotNull() & F.col("date").isNotNull())
    terminals = inputs.terminal_snapshots.where(F.col("terminal_id").isNotNull()).dropDuplicates(
        ["snapshot_date", "terminal_id"])
    root = work_root(spark)
    changes = rerun_with_corrections(spark, odd, blacklist, terminals, root).collect()
    count = Counter(tuple(r) for r in Screening(spark, odd).report().collect())
    for change, *row in changes:
        count[tuple(row)] += 1 if change == "added" else -1
    assert changes and count == Counter(tuple(r) for r in StoredReport(spark, root).read().collect())
