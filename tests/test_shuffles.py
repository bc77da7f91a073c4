"""How often transactions are parsed, moved and read by the steps that many jobs share."""

from __future__ import annotations

import re
from contextlib import contextmanager

from builders import at, lines, screening, terminal_history
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.functions import file_day
from cardscreen.operators import ledger as L
from cardscreen.operators import rules
from cardscreen.plans.daily_jobs import backfill_rerun
from cardscreen.plans.store import materialize
from cardscreen.sources.tables import Inputs

FIRST, SECOND = "transactions_01012024.txt", "transactions_02012024.txt"


@contextmanager
def setting(spark, name: str, value: str):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def delivered(spark):
    row = ("2024-01-01 10:00:00", "1,5", "c", "PAYMENT", "SUCCESS", "t")
    return L.valid_transactions(lines(spark, [("a", *row, FIRST), ("a", *row, SECOND), ("b", *row, FIRST),
                                              ("b", *row, FIRST), (None, *row, FIRST), (None, *row, SECOND)]))


def test_both_sequence_rules_run_on_one_shuffle(spark):
    rows = screening(spark, [("1", at(0), 1, "c", "PAYMENT", "REJECT", "t1", at(0).date()),
                             ("2", at(5), 2, "c", "PAYMENT", "SUCCESS", "t2", at(0).date())])
    hits = rules.sequence_hits(rules.screening_rows(rows), terminal_history(spark, [("t1", "A"), ("t2", "B")]))
    assert [(r.event_type, r.transaction_date, r.since) for r in hits.collect()] == [
        (schemas.LABEL_CITY_HOP, at(5), at(0))]
    assert len(re.findall(r"Exchange hashpartitioning\(file_name", plan(hits).split("== Initial Plan ==")[-1])) == 1


def test_both_sequence_rules_sort_a_cards_rows_twice(spark):
    rows = rules.screening_rows(screening(spark, [("1", at(0), 1, "c", "PAYMENT", "REJECT", "t1", at(0).date())]))
    hits = rules.sequence_hits(rows, terminal_history(spark, [("t1", "A")]))
    assert len(re.findall(r"Sort \[[^\]]*transaction_date", plan(hits))) == 2


def test_numbering_does_not_move_the_rows(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        numbered, counts = L.assign_dense_ids(spark.range(20).select((F.col("id") % 2).alias("g")), "g")
        assert "BroadcastHashJoin" in plan(numbered)
    assert counts == {0: 10, 1: 10}
    assert sorted(r.id for r in numbered.collect()) == list(range(1, 21))


def test_rows_written_apart_are_numbered_where_they_lie(spark):
    rows = spark.range(0, 40, 1, 4).select("id", (F.col("id") % 3).alias("g"))
    numbered, counts = L.assign_dense_ids(L.with_places(materialize(rows, "apart", ["g"])), "g", 5, "n")
    assert all("/apart-" in f for f in numbered.inputFiles()) and numbered.columns == ["n", "id", "g"]
    got = sorted((r.n, r.g) for r in numbered.collect())
    assert [n for n, _ in got] == list(range(6, 46)) and [g for _, g in got] == sorted(g for _, g in got)
    assert counts == {0: 14, 1: 13, 2: 13}


def test_only_large_groups_are_cut(spark):
    rows = rules.screening_rows(screening(spark, [
        (f"{i}", at(i), i, card, "PAYMENT", "SUCCESS" if i % 4 == 3 else "REJECT", f"t{i % 2}", at(0).date())
        for card, n in (("large", 40), ("small", 8), (None, 6)) for i in range(n)]))
    terminals = terminal_history(spark, [("t0", "A"), ("t1", "B")])
    cut, whole = (rules.sequence_hits(rows, terminals, n) for n in (10, 100))
    assert plan(cut).split("== Initial Plan ==")[-1].count("REPARTITION_BY_COL") == 1
    found = [sorted(map(str, df.collect())) for df in (cut, whole)]
    assert found[0] == found[1] and len(found[0]) > 50


def test_only_ids_delivered_again_are_looked_up(spark):
    valid = delivered(spark)
    assert [(r.transaction_id, str(r.batch_date)) for r in L.closing_times(valid).collect()] == [("a", "2024-01-01")]
    assert sorted((r.transaction_id or "", str(r.batch_date)) for r in L.current_rows(valid).collect()) == [
        ("", "2024-01-01"), ("", "2024-01-02"), ("a", "2024-01-02"), ("b", "2024-01-01"), ("b", "2024-01-01")]


def test_ids_in_one_file_only_are_not_compared(spark):
    assert sorted((r.transaction_id or "", r.first) for r in L.delivered_again(delivered(spark), "file_name").collect()) \
        == [("", FIRST), ("a", FIRST)]


def test_the_day_in_a_file_name_is_searched_once(spark):
    names = ["transactions_06052024.txt", "x\n0605202406.txt", "2024-05-06", "06052024", "99992024", "", None]
    day = file_day("name")
    assert str(day).count("regexp") == 1
    found = spark.createDataFrame([(n,) for n in names], "name string").select(day.alias("d")).collect()
    assert [str(r.d) for r in found] == ["2024-05-06", "2024-05-06", "None", "2024-05-06", "None", "None", "None"]


def test_all_tasks_read_a_days_lines_from_the_table(spark, tmp_path):
    for name, text in ((FIRST, "longer than those of the other day"), (SECOND, "t")):
        rows = [(str(i), "2024-01-01 10:00:00", "1", "c", "PAYMENT", "SUCCESS", text, name) for i in range(80)]
        lines(spark, rows).repartition(8).write.mode("append").parquet(str(tmp_path / "txn_files.parquet"))
    found = Inputs(spark, str(tmp_path)).lines_of([FIRST])
    assert found.select(F.spark_partition_id()).distinct().count() == 4 and found.count() == 80
