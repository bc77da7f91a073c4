"""Whole-file loads, the check of the terminal history and time limits; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import lines
from cardscreen.plans import history_trace
from cardscreen.plans.investigation_jobs import hits_by_limit
from cardscreen.plans.week import Screening

GOOD = ("2024-05-06 10:00:00", "1,50", "1111", "PAYMENT", "SUCCESS", "T1")


def test_a_fault_in_the_terminal_history_is_found(spark, small):
    s = Screening(spark, small)
    trace, history = history_trace.trace_terminals(s), s.terminals().history
    assert history_trace.history_differences(trace, history).isEmpty()
    row = history.where(F.col("deleted_flg") == 0).first()
    wrong = history.withColumn("terminal_city", F.when(F.col("id") == row.id, "Elsewhere").otherwise(F.col("terminal_city")))
    found = history_trace.history_differences(trace, wrong).collect()
    assert sorted((r.only_in, r.terminal_id, r.terminal_city) for r in found) == [
        ("history", row.terminal_id, "Elsewhere"), ("trace", row.terminal_id, row.terminal_city)]


def test_every_hit_counts_under_each_limit_that_it_meets(spark):
    hits = spark.createDataFrame(
        [("a", 1.0, 5_000_000), ("a", 2.0, 10_000_000), ("b", 4.0, 10_000_001), (None, 8.0, 1), ("c", 16.0, 99_000_000)],
        "card_num string, amount double, span long")
    got = hits_by_limit(hits, F.col("span"), (20, 10, 5, 1), "rule").collect()
    assert sorted((r.limit_seconds, r.hits, r.cards, float(r.hit_amount)) for r in got) == [
        (1, 1, 0, 8.0), (5, 2, 1, 9.0), (10, 3, 1, 11.0), (20, 4, 2, 15.0)]
    none = hits_by_limit(hits.limit(0), F.col("span"), (5,), "rule").collect()
    assert [tuple(r)[:4] for r in none] == [("rule", 5, 0, 0)]


@pytest.mark.parametrize("days", [[], [dt.date(2024, 5, 6)]])
def test_short_histories_can_be_traced(spark, small, days):
    s = Screening(spark, small)
    s.terminals().days[:] = days
    assert {r.action for r in history_trace.trace_terminals(s).collect()} == ({"new"} if days else set())
