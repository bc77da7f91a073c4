"""The report kept in files and the analysts' own rules; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from builders import OPEN
from cardscreen import schemas
from cardscreen.plans.investigation_jobs import later_listings
from cardscreen.plans.store import work_root
from cardscreen.plans.stored_report import StoredReport, own_rule_screening

MONDAY, TUESDAY = dt.date(2024, 5, 6), dt.date(2024, 5, 7)


def _rows(spark, *names):
    return spark.createDataFrame([(None, "1", name, None, "rule", dt.datetime(2024, 5, 7)) for name in names],
                                 schemas.REPORT)


def _names(report):
    return sorted((r.fio for r in report.read().collect()), key=str)


def test_a_batch_is_replaced_whole_or_not_at_all(spark):
    report = StoredReport(spark, work_root(spark))
    assert _names(report) == []
    report.replace(MONDAY, _rows(spark, "a", "a", "", None))
    report.replace(TUESDAY, _rows(spark, "x" * 100_000))
    assert _names(report) == ["", None, "a", "a", "x" * 100_000]
    under_way = report.read()  # a reader that began before the next write keeps what it found
    report.replace(MONDAY, _rows(spark, "b"))
    assert _names(report) == ["b", "x" * 100_000] and under_way.count() == 5
    with pytest.raises(Exception, match="stopped half-way"):
        report.replace(MONDAY, _rows(spark, "c", "d").withColumn(
            "phone", F.when(F.col("fio") == "d", F.raise_error(F.lit("stopped half-way")).cast("string"))))
    assert _names(report) == ["b", "x" * 100_000]
    report.replace(MONDAY, _rows(spark))
    assert _names(StoredReport(spark.newSession(), report.root)) == ["x" * 100_000]


@pytest.mark.parametrize("query, error", [
    ("SELECT event_dt, passport, fio FROM transactions", AnalysisException),
    ("DROP VIEW transactions", ParseException),
    ("SELECT 1 FROM nowhere", AnalysisException)])
def test_a_wrong_rule_stops_the_job_before_anything_is_stored(spark, small, query, error):
    good = "SELECT transaction_date event_dt, '' passport, '' fio, '' phone FROM transactions"
    report = StoredReport(spark, work_root(spark))
    report.replace(MONDAY, _rows(spark, "kept"))
    with pytest.raises(error):
        own_rule_screening(spark, small, {"good": good, "wrong": query}, report.root)
    assert _names(report) == ["kept"]
    assert not spark.catalog.tableExists("transactions")


def test_own_hits_stand_beside_the_report(spark, small):
    root = work_root(spark)
    rule = "SELECT max(transaction_date) event_dt, NULL passport, 'x' fio, count(*) phone FROM transactions -- one row"
    hits = own_rule_screening(spark, small, {"one": rule, "two": rule}, root).collect()
    runs = {r.report_dt for r in hits}
    assert len(hits) == 2 * len(runs) and all(r.event_dt < r.report_dt and int(r.phone) > 0 for r in hits)
    report = StoredReport(spark, root)
    assert report.read().count() == len(hits) + report.read(StoredReport.STANDARD).count() > len(hits)


def test_a_later_listing_finds_what_its_own_run_did_not(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 5, day, hour)

    rows = spark.createDataFrame(
        [("c1", at(6, 9), 5.0, "SUCCESS", at(7)), ("c1", at(6, 10), 7.0, "REJECT", at(7)),
         ("c1", at(8, 9), 1.0, "SUCCESS", at(9)),   # later than the listing date
         ("c2", at(6, 9), 1.0, "SUCCESS", at(7)),   # found in its own run
         (None, at(6, 9), 1.0, "SUCCESS", at(7))],
        "card_num string, transaction_date timestamp_ntz, amount double, oper_result string, report_dt timestamp_ntz")
    people = spark.createDataFrame(
        [("c1", "P1", "A", None), ("c1", "P1", "A", None), ("c2", "P2", "B", "1"), ("c2", None, "C", "1")],
        "card_num string, passport string, fio string, phone string")
    history = spark.createDataFrame(
        [("P1", dt.date(2024, 5, 1), 0, at(7), at(8)), ("P1", dt.date(2024, 5, 7), 0, at(8), at(10)),
         ("P1", dt.date(2024, 5, 7), 1, at(10), OPEN), ("P2", dt.date(2024, 5, 7), 0, at(7), at(8)),
         ("P2", dt.date(2024, 5, 9), 0, at(8), OPEN)],
        "passport string, date date, deleted_flg int, start_dttm timestamp_ntz, end_dttm timestamp_ntz")
    got = later_listings(rows, people, history).collect()
    assert [(*r[:8], float(r[8])) for r in got] == [
        (at(8), "P1", "A", None, dt.date(2024, 5, 7), at(6, 9), at(6, 10), 2, 5.0)]
