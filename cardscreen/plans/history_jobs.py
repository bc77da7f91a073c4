"""Jobs over the snapshot feeds and their type-2 histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.functions import full_name
from cardscreen.operators.history import DELETED, NEW, UPDATED, current_versions
from cardscreen.plans.histories import BLACKLIST, TERMINALS, Feed, HistoryBuild
from cardscreen.plans.store import VersionedTable, work_root
from cardscreen.plans.week import DEFAULT_AS_OF, Screening

TERMINAL_COLS = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]


def _publish(spark: SparkSession, build: HistoryBuild, feed: Feed, as_of: dt.datetime) -> DataFrame:
    """Store the built history as a new table version and publish its current view."""
    table = VersionedTable(spark, work_root(spark, "history"), f"{feed.name}_hist")
    last = build.history.agg(F.max("start_dttm")).collect()[0][0]
    table.write(build.history, (last or as_of).date().isoformat())
    stored = table.read()
    current_versions(stored, as_of).createOrReplaceTempView(f"v_{feed.name}")
    return stored


def blacklist_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily blacklist snapshots merged into a type-2 history with tombstones."""
    build = Screening(spark, folder).blacklist()
    return _publish(spark, build, BLACKLIST, DEFAULT_AS_OF).select(
        "id", "date", "passport", "deleted_flg", "start_dttm", "end_dttm")


def terminal_history_merge(spark: SparkSession, folder: str, null_safe: bool = False) -> DataFrame:
    """Daily terminal snapshots merged into a type-2 history with tombstones."""
    build = Screening(spark, folder).terminals(null_safe)
    return _publish(spark, build, TERMINALS, DEFAULT_AS_OF).select(
        "id", *TERMINAL_COLS, "deleted_flg", "start_dttm", "end_dttm")


def terminal_history_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The terminal history where a change to or from NULL counts as a change."""
    return terminal_history_merge(spark, folder, null_safe=True)


def blacklist_current(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF
                      ) -> DataFrame:
    """Passports listed at ``as_of``, read from the blacklist history."""
    hist = Screening(spark, folder).blacklist().history
    return current_versions(hist, as_of).select("date", "passport", "start_dttm")


def terminal_current(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF
                     ) -> DataFrame:
    """Terminals in service at ``as_of``, read from the terminal history."""
    hist = Screening(spark, folder).terminals().history
    return current_versions(hist, as_of).select(*TERMINAL_COLS, "start_dttm")


def _terminal_changes(spark: SparkSession, folder: str, status: str) -> DataFrame:
    changes = Screening(spark, folder).terminals().changes
    return changes.where(F.col("status") == status).select("snapshot_date", *TERMINAL_COLS)


def terminal_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted terminal snapshot, its rows whose terminal had no live version."""
    return _terminal_changes(spark, folder, NEW)


def terminal_deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted terminal snapshot, live terminals missing from it, with last values."""
    return _terminal_changes(spark, folder, DELETED)


def terminal_updated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted terminal snapshot, terminals whose values changed (by ``<>``), new values."""
    return _terminal_changes(spark, folder, UPDATED)


def _validations(s: Screening) -> DataFrame:
    parts = []
    for feed, build in ((BLACKLIST, s.blacklist()), (TERMINALS, s.terminals())):
        parts.append(build.validation.withColumn("kind", F.lit(feed.kind)))
    return parts[0].unionByName(parts[1])


def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered snapshot file: NULL keys, repeated keys, missing required values."""
    return _validations(Screening(spark, folder)).select(
        "file_name", "kind", "snapshot_date", "rows", "null_keys", "repeated_keys",
        "null_required", "accepted")


def snapshot_diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot file: keys the merge found new, updated and removed.

    ``accepted`` is the file's own verdict. A blacklist that lists a passport twice is
    not accepted as it stands, yet merged with the passport's latest date, so it has counts.
    """
    s = Screening(spark, folder)
    parts = []
    for feed, build in ((BLACKLIST, s.blacklist()), (TERMINALS, s.terminals())):
        counts = build.changes.groupBy("snapshot_date").agg(
            *[F.count_if(F.col("status") == st).alias(n) for st, n in
              ((NEW, "new_keys"), (UPDATED, "updated_keys"), (DELETED, "deleted_keys"))])
        v = build.validation.withColumn("kind", F.lit(feed.kind))
        j = v.join(counts, "snapshot_date", "left")
        parts.append(j.select(
            "file_name", "kind", "snapshot_date", "accepted",
            *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in ("new_keys", "updated_keys", "deleted_keys")]))
    return parts[0].unionByName(parts[1])


def history_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals with more than one open row or with overlapping live versions.

    Overlapping pairs are counted with a sweep over interval starts and ends
    per key (intervals are half-open, so an end and a start at the same
    instant do not meet), never by pairing versions.
    """
    hist = Screening(spark, folder).terminals().history
    open_rows = hist.groupBy("terminal_id").agg(
        F.count_if(F.col("end_dttm") == F.expr(schemas.OPEN_END_SQL)).alias("open_rows"))
    live = hist.where(F.col("deleted_flg") == 0)
    events = live.select("terminal_id", F.col("start_dttm").alias("t"), F.lit(1).alias("kind"),
                         F.lit(1).alias("delta")).unionByName(
        live.select("terminal_id", F.col("end_dttm").alias("t"), F.lit(0).alias("kind"),
                    F.lit(-1).alias("delta")))
    w = Window.partitionBy("terminal_id").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    active = events.withColumn("active", F.sum("delta").over(w))
    overlaps = active.where(F.col("kind") == 1).groupBy("terminal_id").agg(
        F.sum(F.col("active") - 1).alias("overlaps"))
    out = open_rows.join(overlaps, "terminal_id", "left").select(
        "terminal_id", F.col("open_rows").cast("long").alias("open_rows"),
        F.coalesce("overlaps", F.lit(0)).cast("long").alias("overlaps"))
    return out.where((F.col("open_rows") > 1) | (F.col("overlaps") > 0))


def terminal_versions_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal: versions, tombstones, distinct cities and first start."""
    hist = Screening(spark, folder).terminals().history
    live = F.col("deleted_flg") == 0
    return hist.groupBy("terminal_id").agg(
        F.count_if(live).alias("versions"),
        F.count_if(F.col("deleted_flg") == 1).alias("tombstones"),
        F.count_distinct(F.when(live, F.col("terminal_city"))).alias("cities"),
        F.min("start_dttm").alias("first_start"))


def blacklist_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed passport: first and last snapshot listing it, and whether still listed."""
    snaps = Screening(spark, folder).inputs.blacklist_snapshots.where(
        F.col("passport").isNotNull())
    latest = snaps.agg(F.max("snapshot_date")).collect()[0][0]
    out = snaps.groupBy("passport").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").alias("snapshots"),
        F.count_distinct("date").alias("listing_dates"))
    return out.withColumn("still_listed", F.col("last_seen") == F.lit(latest))


def blacklisted_clients_current(spark: SparkSession, folder: str,
                                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clients whose passport is on the blacklist as it stands at ``as_of``."""
    s = Screening(spark, folder)
    live = current_versions(s.blacklist().history, as_of).select("passport", "date")
    clients = s.inputs.clients.select("client_id", full_name().alias("full_name"), "passport_num")
    j = clients.join(live, clients.passport_num == live.passport, "inner")
    return j.select("client_id", "full_name", "passport_num", "date").distinct()
