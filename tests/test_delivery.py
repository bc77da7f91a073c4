"""Deliveries that differ from one well-named file per day; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.operators import ledger as L
from cardscreen.operators.sequence import hot_groups
from cardscreen.plans.daily_jobs import run_day


def lines(spark, *names):
    row = ("2024-05-06 10:00:00", "1,50", "1111", "PAYMENT", "SUCCESS", "T1")
    return spark.createDataFrame(
        [(f"{i}-{n}", *row, n) for n in names for i in range(3)],
        ", ".join(f"{c} string" for c in (*schemas.TXN_FIELDS, "file_name")))


def test_ids_hold_when_later_reads_split_the_files_anew(spark):
    df = spark.range(0, 50_000, 1, 4).withColumn("day", F.col("id") % 3).withColumnRenamed("id", "row")
    numbered, counts = L.assign_dense_ids(df, "day")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = numbered.agg(F.count("*"), F.countDistinct("id"), F.min("id"), F.max("id")).first()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tuple(got) == (50_000, 50_000, 1, 50_000) and sum(counts.values()) == 50_000


def test_a_long_span_does_not_overflow(spark):
    df = spark.sql("select 'c' as card, timestamp_ntz'2024-01-01' + make_dt_interval(id * 20) as at "
                   "from range(40001)")
    assert hot_groups(df, ["card"], "at", 40_000).first()._width > 0
