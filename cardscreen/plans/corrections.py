"""Snapshots that were refused and are delivered again in corrected form.

They count at their own day. The histories and the kept report end as if the corrected
snapshots had come in time, and the change to the report is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.plans.histories import BLACKLIST, TERMINALS, Feed, merged_days
from cardscreen.plans.store import VersionedTable, work_root
from cardscreen.plans.stored_report import StoredReport, keep_report
from cardscreen.plans.week import Screening
from cardscreen.sources.tables import Inputs


def with_corrections(snapshots: DataFrame, corrections: DataFrame, feed: Feed) -> DataFrame:
    """The snapshots with corrections in the place of refused days.

    Corrections of days that were accepted change nothing, one delivered twice counts
    once, and a refused day without a correction stays refused.
    """
    refused = [day for day, accepted in merged_days(snapshots, feed).items() if not accepted]
    rows = corrections.where(F.col("snapshot_date").isin(refused)).select(
        "snapshot_date", *feed.keys, *feed.values).distinct().withColumn("file_name", F.lit("correction"))
    days = [r.snapshot_date for r in rows.select("snapshot_date").distinct().collect()]
    return snapshots.where(~F.col("snapshot_date").isin(days)).unionByName(rows)


class CorrectedInputs(Inputs):
    """Inputs whose refused snapshots are corrected."""

    def __init__(self, inputs: Inputs, blacklist: DataFrame, terminals: DataFrame):
        super().__init__(inputs.spark, inputs.folder)
        self.corrected = {
            "blacklist_snapshots": with_corrections(inputs.blacklist_snapshots, blacklist, BLACKLIST),
            "terminal_snapshots": with_corrections(inputs.terminal_snapshots, terminals, TERMINALS)}

    def table(self, name: str) -> DataFrame:
        return self.corrected[name] if name in self.corrected else super().table(name)


def _keep_histories(s: Screening, root: str) -> None:
    for feed, build in ((BLACKLIST, s.blacklist()), (TERMINALS, s.terminals())):
        VersionedTable(s.spark, root, f"{feed.name}_hist").write(build.history, "current")


def rerun_with_corrections(spark: SparkSession, folder: str, blacklist: DataFrame, terminals: DataFrame,
                           root: str | None = None) -> DataFrame:
    """Correct the stored histories and report under ``root``; returns the report rows added and withdrawn."""
    root = root or work_root(spark, "stored-report")
    before, report = Screening(spark, folder), StoredReport(spark, root)
    old = keep_report(before, report)
    _keep_histories(before, root)
    after = before.with_inputs(CorrectedInputs(before.inputs, blacklist, terminals))
    new = keep_report(after, report)
    _keep_histories(after, root)
    return new.exceptAll(old).select(F.lit("added").alias("change"), "*").unionByName(
        old.exceptAll(new).select(F.lit("withdrawn").alias("change"), "*"))
