"""The terminal history told again, snapshot by snapshot, as a check on the stored one.

A recursive query walks each terminal through the merged snapshots. It shares nothing
with the merge but the snapshots themselves, so a fault in either shows as a difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.functions import load_time
from cardscreen.plans.store import VersionedTable, materialize, work_root
from cardscreen.plans.week import Screening

VALUES = ["terminal_type", "terminal_city", "terminal_address"]

#: Step i holds every terminal as snapshot i left it; before the first one nothing is held.
TRACE = """
WITH RECURSIVE trace (step, terminal_id, action, held, terminal_type, terminal_city, terminal_address, null_ignored) AS (
  SELECT 0, terminal_id, CAST(NULL AS STRING), false, CAST(NULL AS STRING), CAST(NULL AS STRING), CAST(NULL AS STRING), false
  FROM (SELECT DISTINCT terminal_id FROM {snapshots})
  UNION ALL
  SELECT step + 1, terminal_id, action, delivered,
         if(action IN ('new', 'changed'), new_type, terminal_type),
         if(action IN ('new', 'changed'), new_city, terminal_city),
         if(action IN ('new', 'changed'), new_address, terminal_address),
         coalesce(action = 'same' AND (isnull(new_type) <> isnull(terminal_type) OR isnull(new_city) <> isnull(terminal_city)
                                       OR isnull(new_address) <> isnull(terminal_address)), false)
  FROM (
    SELECT t.*, s.terminal_id IS NOT NULL AS delivered,
           s.terminal_type AS new_type, s.terminal_city AS new_city, s.terminal_address AS new_address,
           CASE WHEN s.terminal_id IS NULL THEN if(t.held, 'removed', NULL)
                WHEN NOT t.held THEN 'new'
                WHEN t.terminal_type <> s.terminal_type OR t.terminal_city <> s.terminal_city
                     OR t.terminal_address <> s.terminal_address THEN 'changed'
                ELSE 'same' END AS action
    FROM (SELECT step, terminal_id, held, terminal_type, terminal_city, terminal_address FROM trace) t
    LEFT JOIN {snapshots} s ON s.terminal_id = t.terminal_id AND s.step = t.step + 1
    WHERE t.step < {steps})
)
SELECT * FROM trace WHERE action IS NOT NULL
"""


@contextmanager
def _recursion(spark: SparkSession, levels: int) -> Iterator[None]:
    """Let recursive queries go that deep, over any number of rows."""
    wanted = {"spark.sql.cteRecursionLevelLimit": str(levels), "spark.sql.cteRecursionRowLimit": "-1"}
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def trace_terminals(s: Screening) -> DataFrame:
    """What each merged snapshot did to each terminal in it or held before it."""
    spark, days = s.spark, s.terminals().days
    steps = spark.createDataFrame(list(enumerate(days, 1)), "step int, snapshot_date date")
    view = f"snapshots_{uuid4().hex}"
    materialize(s.inputs.terminal_snapshots.join(steps, "snapshot_date").select(
        "step", "terminal_id", *VALUES), "snapshots").createOrReplaceTempView(view)
    try:
        with _recursion(spark, len(days) + 2):
            traced = materialize(spark.sql(TRACE.format(snapshots=view, steps=len(days))), "trace")
    finally:
        spark.catalog.dropTempView(view)
    return traced.join(steps, "step").select("snapshot_date", "terminal_id", "action", *VALUES, "null_ignored")


def history_differences(trace: DataFrame, history: DataFrame) -> DataFrame:
    """Versions and tombstones that only the trace or only the stored history has."""
    told = trace.where(F.col("action") != "same").select(
        "terminal_id", *VALUES, (F.col("action") == "removed").cast("int").alias("deleted_flg"),
        load_time("snapshot_date").alias("start_dttm"))
    stored = history.select(*told.columns)
    return told.exceptAll(stored).withColumn("only_in", F.lit("trace")).unionByName(
        stored.exceptAll(told).withColumn("only_in", F.lit("history")))


def terminal_history_sql_check(spark: SparkSession, folder: str) -> DataFrame:
    """The trace of all terminals; where the merged history differs, the job fails and says where.

    The differences are stored first, so they can be looked into.
    """
    s = Screening(spark, folder)
    trace = trace_terminals(s)
    table = VersionedTable(spark, work_root(spark, "history-check"), "differences")
    if n := table.write(history_differences(trace, s.terminals().history), "terminals"):
        raise ValueError(f"the terminal history differs from its snapshots in {n} rows, see {table.path}")
    return trace
