"""Jobs that run the stateful daily screening job over the delivered week."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.functions import file_day
from cardscreen.plans.daily import DAY_COUNTS, DailyJob, StopRequested
from cardscreen.plans.ledger_store import FileRegistry
from cardscreen.plans.store import work_root
from cardscreen.sources.tables import Inputs

SCREEN_DAY = dt.date(2024, 5, 10)
STOP_DAY = dt.date(2024, 5, 9)
STOP_AFTER = "ledger"


def daily_screening_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for every delivered day in order; return the whole report."""
    job = DailyJob(spark, Inputs(spark, folder))
    job.run()
    return job.report_rows()


def run_day(spark: SparkSession, inputs: Inputs, root: str, day: dt.date) -> DataFrame:
    """Run one day on the state that earlier calls left under ``root``; what the day's run did.

    Nothing but the stored tables is needed from those calls. A day already done is
    only reported.
    """
    job = DailyJob(spark, inputs, root)
    if day.isoformat() not in job.committed_days():
        job.run_day(day)
    return spark.createDataFrame([job.day_counts(day)], DAY_COUNTS)


def daily_runs_on_kept_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered day in a call of its own, on the tables earlier calls left; one row per day."""
    inputs, root = Inputs(spark, folder), work_root(spark, "daily")
    done = [run_day(spark, inputs, root, day) for day in DailyJob(spark, inputs, root).delivered()]
    return reduce(DataFrame.unionByName, done, spark.createDataFrame([], DAY_COUNTS))


def screen_one_batch(spark: SparkSession, folder: str, day: dt.date = SCREEN_DAY) -> DataFrame:
    """Screen the batch of ``day`` against the state the earlier days left; its report rows."""
    job = DailyJob(spark, Inputs(spark, folder))
    job.run(through=day)
    return job.report_rows([day.isoformat()])


def resume_after_stop(spark: SparkSession, folder: str, day: dt.date = STOP_DAY,
                      step: str = STOP_AFTER) -> DataFrame:
    """Stop the job after ``step`` of ``day``, start it again on the same store, finish the week."""
    inputs = Inputs(spark, folder)
    root = work_root(spark, "daily")
    try:
        DailyJob(spark, inputs, root).run(stop=(day, step))
    except StopRequested:
        pass
    job = DailyJob(spark, inputs, root)
    job.run()
    return job.report_rows()


def backfill_rerun(spark: SparkSession, folder: str, first: dt.date | None = None,
                   last: dt.date | None = None) -> DataFrame:
    """Rebuild history, ledger and report from scratch with the days' own load times.

    Days before ``first`` are replayed (merged, loaded and screened) but only
    the report rows of ``first`` to ``last`` are returned. The rebuilt report
    parts of the range replace those of the original run.
    """
    inputs = Inputs(spark, folder)
    original, rebuilt = DailyJob(spark, inputs), DailyJob(spark, inputs)
    # Neither run reads what the other stores, so each can use the cores that the other leaves idle.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for run in [pool.submit(job.run, through=last) for job in (original, rebuilt)]:
            run.result()
    days = [d for d in rebuilt.committed_days() if first is None or d >= first.isoformat()]
    for d in days:
        original.report.write(rebuilt.report.read([d]), d)
    return original.report_rows(days)


def ingested_file_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry of every delivered file, each consumed once; re-registering adds nothing."""
    inputs = Inputs(spark, folder)
    registry = FileRegistry(spark, work_root(spark, "registry"))
    feeds = [
        (inputs.txn_lines.select("file_name"), schemas.KIND_TRANSACTIONS),
        (inputs.blacklist_snapshots.select("file_name"), schemas.KIND_BLACKLIST),
        (inputs.terminal_snapshots.select("file_name"), schemas.KIND_TERMINALS),
    ]
    for _ in range(2):
        for lines, kind in feeds:
            registry.record(lines, kind)
    return registry.read().select("file_name", "kind", "business_date", "line_count")
