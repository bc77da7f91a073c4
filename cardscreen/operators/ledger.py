"""Transaction ledger: parsing, validation, versioning and surrogate ids.

A delivered file is one batch. Its business day ``D`` is written in the file
name and its load time is ``D + 1 day, 00:00``. Valid lines are appended to
the ledger; the ledger is never updated in place. A transaction id delivered
again in a later batch gets a new row, and the earlier rows are closed at the
later load time minus one second: that closing time (``update_dttm``) is
derived from the batches that delivered each id, so history stays append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.functions import file_day, load_time, minus_one_second, open_end, parse_amount, \
    parse_timestamp

REASON_BAD_DATE = "bad_date"
REASON_BAD_AMOUNT = "bad_amount"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type delivered lines leniently: unparsable dates and amounts become NULL.

    Text columns pass through unchanged; ``batch_date`` is the day in the file name.
    """
    return lines.select(
        "transaction_id",
        parse_timestamp("transaction_date").alias("transaction_date"),
        parse_amount("amount").alias("amount"),
        "card_num", "oper_type", "oper_result", "terminal", "file_name",
        file_day("file_name").alias("batch_date"),
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines with their parsed date and amount and the reason they fail, if any.

    Valid rows and quarantined rows are both filters of this one frame, so a
    load parses each line once.
    """
    return _with_reason(lines)


def _with_reason(lines: DataFrame) -> DataFrame:
    ts = parse_timestamp("transaction_date")
    amount = parse_amount("amount")
    reason = (F.when(ts.isNull(), F.lit(REASON_BAD_DATE))
              .when(amount.isNull(), F.lit(REASON_BAD_AMOUNT)))
    return lines.select(
        *[F.col(c) for c in lines.columns],
        ts.alias("_ts"), amount.alias("_amount"), reason.alias("reason"),
        file_day("file_name").alias("batch_date"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, as delivered, with the first failing check."""
    return quarantined(_with_reason(lines))


def quarantined(checked: DataFrame) -> DataFrame:
    """The failing rows of :func:`checked_lines`, as delivered, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select(
        *schemas.TXN_FIELDS, "file_name", "batch_date", "reason")


def valid_transactions(lines: DataFrame) -> DataFrame:
    """Lines that pass validation, typed, with their batch day and load time."""
    return passed(_with_reason(lines))


def passed(checked: DataFrame, *more: str) -> DataFrame:
    """The passing rows of :func:`checked_lines`, typed, with batch day, load time and ``more`` columns."""
    return checked.where(F.col("reason").isNull()).select(
        "transaction_id",
        F.col("_ts").alias("transaction_date"),
        F.col("_amount").alias("amount"),
        "card_num", "oper_type", "oper_result", "terminal", "file_name", "batch_date",
        load_time("batch_date").alias("create_dttm"), *more,
    )


def closing_times(ledger: DataFrame) -> DataFrame:
    """``(transaction_id, batch_date, update_dttm)`` for every batch whose id a later one delivered again.

    Pre-aggregated to one row per id and batch before the window, so even an
    id repeated on a third of all lines reaches the window as a handful of rows.
    A NULL id never matches a later delivery and stays open. The result is written to
    the shared checkpoint folder: its size then tells Spark whether the ledger has to
    be shuffled to meet it.
    """
    from cardscreen.plans.store import materialize

    pairs = (ledger.where(F.col("transaction_id").isNotNull())
             .select("transaction_id", "batch_date").distinct())
    later = Window.partitionBy("transaction_id").orderBy("batch_date").rowsBetween(1, 1)
    nxt = F.first("batch_date").over(later)
    return materialize(pairs.withColumn("_next", nxt).where(F.col("_next").isNotNull()).select(
        "transaction_id", "batch_date", minus_one_second(load_time("_next")).alias("update_dttm")), "closed")


def with_closing_times(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``update_dttm`` derived from later deliveries of their id."""
    closes = closing_times(ledger)
    return (ledger.join(closes, ["transaction_id", "batch_date"], "left")
            .withColumn("update_dttm", F.coalesce("update_dttm", open_end())))


def current_rows(ledger: DataFrame) -> DataFrame:
    """Open ledger rows: each id's rows from the latest batch that delivered it.

    Repeats within that batch all stay. NULL ids have no later delivery and
    stay open.
    """
    dated = ledger.where(F.col("transaction_id").isNull() | F.col("batch_date").isNotNull())
    return dated.join(closing_times(ledger), ["transaction_id", "batch_date"], "left_anti").select(*ledger.columns)


def delivered_again(ledger: DataFrame, by: str) -> DataFrame:
    """Ids found in two or more different ``by`` (files or batch days), with the earliest as ``first``."""
    return ledger.select("transaction_id", by).distinct().groupBy("transaction_id").agg(
        F.min(by).alias("first"), F.count(by).alias("_n")).where(F.col("_n") > 1).drop("_n")


#: Where a stored row lies: what wrote or holds it, and its place there.
PLACE = ["_task", "_place"]


def with_places(stored: DataFrame) -> DataFrame:
    """Rows read from files, each with its file and its number there as ``PLACE``."""
    return stored.select("*", F.col("_metadata.file_name").alias("_task"), F.col("_metadata.row_index").alias("_place"))


def assign_dense_ids(df: DataFrame, order_col: str, start: int = 0, id_col: str = "id"
                     ) -> tuple[DataFrame, dict]:
    """Number rows ``start + 1 .. start + N`` without a global sort or single task.

    Rows are grouped by ``order_col`` (for example the batch) so that all ids of
    a group exceed those of every earlier group. Each row is written to the
    shared checkpoint folder together with the task that wrote it and its place
    there, so the numbers hold however later reads split the files. The counts
    per group and task give every run of rows its offset; these are summed in
    Spark and broadcast, so the rows themselves stay where they are. Rows that come
    with their place (:func:`with_places`), from files that hold one group each, are
    neither sorted nor written again. ``start`` is the largest id already handed out.
    Returns the numbered frame and the row count per group.
    """
    from cardscreen.plans.store import materialize

    columns = [c for c in df.columns if c not in PLACE]
    located = df if len(columns) < len(df.columns) else materialize(df.sortWithinPartitions(order_col).select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_place")), "ids")
    runs = located.groupBy(order_col, "_task").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    groups = sorted(((r[0], r[1]) for r in runs.groupBy(order_col).agg(F.sum("_n")).collect()),
                    key=lambda g: (g[0] is not None, g[0]))
    begins, running = [], int(start)
    for group, n in groups:
        begins.append((group, running))
        running += n
    order_type = df.schema[order_col].dataType.simpleString()
    begin = df.sparkSession.createDataFrame(begins, f"_group {order_type}, _begin long")
    earlier = Window.partitionBy(order_col).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .join(begin, F.col(order_col).eqNullSafe(F.col("_group")))
               .select(F.col("_group"), F.col("_task").alias("_run_task"),
                       (F.col("_begin") + F.col("_before") - F.col("_first") + 1).alias("_offset")))
    numbered = located.join(F.broadcast(offsets), F.col(order_col).eqNullSafe(F.col("_group"))
                            & (F.col("_task") == F.col("_run_task"))).select(
        (F.col("_place") + F.col("_offset")).cast("long").alias(id_col), *[F.col(c) for c in columns])
    return numbered, dict(groups)


def ledger_rows(valid: DataFrame, processed_through=None) -> DataFrame:
    """Valid transactions as ledger rows with audit columns.

    ``fraud_processed`` is true for batches up to ``processed_through`` (a date
    or None for none).
    """
    closed = with_closing_times(valid)
    processed = (F.lit(False) if processed_through is None
                 else (F.col("batch_date") <= F.lit(processed_through)))
    return closed.withColumn("fraud_processed", processed)
