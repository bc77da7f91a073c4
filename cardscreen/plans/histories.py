"""Building and storing the type-2 histories of the snapshot feeds.

Snapshots must be applied one after another: whether a day's row is a change
depends on the live version the previous days left. Each step is one
distributed merge (:func:`merge_snapshot`); the loop only walks the list of
accepted snapshot days, which is metadata. Lineage is cut after every step,
either by a reliable checkpoint (batch builds) or by the stored table version
(the daily job), so the plan never grows with the number of days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen import schemas
from cardscreen.operators.history import day_verdicts, fold_history, merge_snapshot, one_row_per_key, \
    snapshot_validation
from cardscreen.operators.ledger import assign_dense_ids
from cardscreen.plans.store import VersionedTable, materialize


@dataclass(frozen=True)
class Feed:
    """A snapshot feed: its key, value and required columns.

    Of a key's rows in one snapshot the one with the largest ``latest_by`` counts; if
    that is None, a snapshot with a repeated key is refused.
    """

    name: str
    kind: str
    keys: list[str]
    values: list[str]
    required: list[str]
    latest_by: str | None = None


BLACKLIST = Feed("passport_blacklist", schemas.KIND_BLACKLIST, schemas.BLACKLIST_KEYS,
                 schemas.BLACKLIST_VALUES, schemas.BLACKLIST_REQUIRED, "date")
TERMINALS = Feed("terminals", schemas.KIND_TERMINALS, schemas.TERMINAL_KEYS,
                 schemas.TERMINAL_VALUES, schemas.TERMINAL_REQUIRED)


def load_instant(day: dt.date) -> dt.datetime:
    """The load time of a business day: the midnight that ends it."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def validate(snapshots: DataFrame, feed: Feed) -> DataFrame:
    return snapshot_validation(snapshots, feed.keys, feed.required)


def merged_days(snapshots: DataFrame, feed: Feed) -> dict[dt.date, bool]:
    """Each day with a snapshot, in date order, and whether it may be merged (driver-side metadata)."""
    rows = day_verdicts(snapshots, feed.keys, feed.required, feed.latest_by).collect()
    return {r.snapshot_date: r.merged for r in sorted(rows, key=lambda r: r.snapshot_date)}


def snapshot_rows(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """The rows to merge: the day, keys and values, one row per day and key."""
    return one_row_per_key(snapshots, feed.keys, feed.values, feed.latest_by)


@dataclass
class HistoryBuild:
    """A history built from a run of snapshots, with the per-day changes it applied."""

    history: DataFrame      # every version, with ids
    changes: DataFrame      # snapshot_date, keys, values, status for new/updated/deleted keys
    validation: DataFrame   # per delivered file: counts and accepted flag
    days: list[dt.date]     # the days whose snapshots were merged


def build_history(snapshots: DataFrame, feed: Feed, null_safe: bool = False) -> HistoryBuild:
    """Apply every mergeable snapshot in date order at its load time.

    The verdicts are small (one row per day) and are brought to the driver to
    list the days that are merged; the history itself is
    folded per key in one distributed job (:func:`fold_history`) and written
    to the shared checkpoint folder, so every later use reads it back instead
    of recomputing it.
    """
    days = [d for d, merged in merged_days(snapshots, feed).items() if merged]
    accepted = snapshot_rows(snapshots.where(F.col("snapshot_date").isin(days)), feed)
    rows, changes = fold_history(accepted, days, [load_instant(d) for d in days], feed.keys,
                                 feed.values, null_safe)
    stored = materialize(rows.select(*feed.keys, *feed.values, "deleted_flg", "start_dttm",
                                     "end_dttm"), f"{feed.name}-history")
    # Written again with its ids, so that its size is known and joins can broadcast it if it is small.
    history = materialize(assign_dense_ids(stored, "start_dttm")[0].select(
        "id", *feed.keys, *feed.values, "deleted_flg", "start_dttm", "end_dttm"), f"{feed.name}-numbered")
    return HistoryBuild(history=history, changes=changes, validation=validate(snapshots, feed), days=days)


class HistoryTable:
    """A stored history: per applied snapshot day, the rows it closed and the open set.

    Version ``D`` of the history is the closed rows of every version up to
    ``D`` plus the open rows written by ``D``. Applying a day writes its
    closed rows, its open rows and its change records in one job, as parts
    ``D_closed``, ``D_open`` and ``D_changes``; earlier versions are never
    touched, so a history can be read as of any applied day.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed, row_schema: T.StructType,
                 null_safe: bool = False):
        self.spark = spark
        self.feed = feed
        self.null_safe = null_safe
        self.schema = row_schema
        self.stored_schema = T.StructType(
            [*row_schema.fields, T.StructField("status", T.StringType()),
             T.StructField("snapshot_date", T.DateType())])
        self.table = VersionedTable(spark, root, f"{feed.name}_hist", self.stored_schema)

    def _parts(self, kind: str) -> list[str]:
        suffix = f"_{kind}"
        return [p[: -len(suffix)] for p in self.table.parts() if p.endswith(suffix)]

    def versions(self) -> list[str]:
        return self._parts("open")

    def max_id(self, version: str) -> int:
        return self.table.max_id(f"{version}_open")

    def rows(self, version: str | None = None) -> DataFrame:
        """Every version row as of history version ``version`` (latest by default)."""
        versions = self.versions()
        if version is not None:
            versions = [v for v in versions if v <= str(version)]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        last = versions[-1]
        parts = [f"{v}_closed" for v in self._parts("closed") if v <= last] + [f"{last}_open"]
        return self.table.read(parts).select(*self.schema.fieldNames())

    def open_rows(self, version: str | None) -> DataFrame:
        """The rows still open after a version was applied; none before the first one."""
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.table.read([f"{version}_open"]).select(*self.schema.fieldNames())

    def changes(self, version: str | None = None) -> DataFrame:
        days = [v for v in self._parts("changes") if version is None or v <= str(version)]
        cols = ["snapshot_date", *self.feed.keys, *self.feed.values, "status"]
        if not days:
            return self.spark.createDataFrame([], self.stored_schema).select(*cols)
        return self.table.read([f"{d}_changes" for d in days]).select(*cols)

    def apply(self, snapshot: DataFrame, day: dt.date, base: str | None) -> int:
        """Merge one accepted snapshot (keys and values) on top of version ``base``.

        The merge output is written once to the shared checkpoint folder;
        new rows are numbered from it and everything is stored in one job.
        Returns the largest id after the merge.
        """
        res = merge_snapshot(self.open_rows(base), snapshot, self.feed.keys, self.feed.values,
                             load_instant(day), self.null_safe)
        step = materialize(res.rows, f"{self.feed.name}-merge")
        prev_max = self.max_id(base) if base is not None else 0
        cols = [f.name for f in self.schema.fields]
        inserted, per_day = assign_dense_ids(
            step.where(F.col("_kind") == "inserted").drop("id"), "start_dttm", start=prev_max)
        new_max = prev_max + sum(per_day.values())
        d = day.isoformat()
        kept = step.where(F.col("_kind").isin("closed", "open", "change"))
        out = kept.unionByName(inserted.select(*step.columns)).select(
            *cols, "status",
            F.lit(day).alias("snapshot_date"),
            F.concat(F.lit(d + "_"), F.when(F.col("_kind") == "inserted", F.lit("open"))
                     .when(F.col("_kind") == "change", F.lit("changes"))
                     .otherwise(F.col("_kind"))).alias("_hist_part"))
        self._clear(d, self.table.write_parts(out, "_hist_part", max_ids={f"{d}_open": new_max}), new_max)
        return new_max

    def carry_over(self, day: dt.date, base: str | None) -> None:
        """Make version ``day`` equal to ``base``: its snapshot turned out not to count."""
        d = day.isoformat()
        same = self.open_rows(base).withColumn("status", F.lit(None).cast("string")).withColumn(
            "snapshot_date", F.lit(day))
        last = self.max_id(base) if base is not None else 0
        self.table.write(same, f"{d}_open", max_id=last)
        self._clear(d, [f"{d}_open"], last)

    def _clear(self, d: str, written: list[str], max_id: int) -> None:
        """Store empty parts where a version has no rows but an earlier attempt at it had some."""
        for part in (f"{d}_open", f"{d}_closed", f"{d}_changes"):
            if part not in written and (part.endswith("_open") or part in self.table.parts()):
                self.table.write(self.spark.createDataFrame([], self.stored_schema), part, max_id=max_id)
