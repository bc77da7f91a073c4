"""Jobs over the delivered transaction lines and the ledger.

Each job takes the Spark session and the folder holding the input tables
and returns a DataFrame. Aggregations pre-aggregate before any join, so a
card or id that carries a large share of all lines reaches a join as a few
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.functions import file_day
from cardscreen.operators import ledger as L
from cardscreen.plans.ledger_store import LedgerStore
from cardscreen.plans.store import materialize, work_root
from cardscreen.plans.week import Screening

SCREENED_THROUGH = dt.date(2024, 5, 9)

LEDGER_OUT = ["id", "transaction_id", "transaction_date", "amount", "card_num", "oper_type",
              "oper_result", "terminal", "create_dttm", "update_dttm", "fraud_processed"]


def parsed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line typed leniently: bad dates and amounts become NULL."""
    return L.parse_lines(Screening(spark, folder).lines)


def transaction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines rejected by validation, as delivered, with the reason."""
    return L.quarantine(Screening(spark, folder).lines)


def load_ledger(spark: SparkSession, folder: str) -> LedgerStore:
    """Load every delivered file into a fresh ledger store and return it."""
    store = LedgerStore(spark, work_root(spark, "ledger"))
    store.load(Screening(spark, folder).lines)
    return store


def transaction_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every line and append the valid ones to the ledger, one part per batch.

    Invalid lines go to the quarantine, each file is registered once, and
    rows inserted per batch are logged with the batch.
    """
    return load_ledger(spark, folder).view().select(*LEDGER_OUT)


def strict_transaction_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each file whole, or not at all if one of its lines has a bad date or amount."""
    return LedgerStore(spark, work_root(spark, "ledger")).load_whole_files(Screening(spark, folder).lines)


def ledger_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 64-bit ids 1..N, in consecutive ranges per batch in date order."""
    return load_ledger(spark, folder).rows().select("id", "transaction_id", "file_name")


def ledger_current(spark: SparkSession, folder: str) -> DataFrame:
    """Open ledger rows: each id's rows from the latest batch that delivered it."""
    return Screening(spark, folder).current.select(
        "transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result",
        "terminal", "batch_date", "create_dttm")


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines loaded, lines quarantined, and loaded lines re-delivering an earlier id."""
    s = Screening(spark, folder)
    files = s.lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    again = materialize(L.delivered_again(s.valid.where(F.col("transaction_id").isNotNull()), "batch_date"), "again")
    loaded = s.valid.join(again, "transaction_id", "left").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(F.col("batch_date") > F.col("first")).alias("redelivered"))
    out = files.join(loaded, "file_name", "left")
    return out.select(
        "file_name", file_day("file_name").alias("batch_date"),
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
        (F.col("lines") - F.coalesce("loaded", F.lit(0))).cast("long").alias("quarantined"),
        F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered"))


def unscreened_transactions(spark: SparkSession, folder: str,
                            screened_through: dt.date = SCREENED_THROUGH) -> DataFrame:
    """Ledger rows still waiting for screening after the runs up to ``screened_through``."""
    return Screening(spark, folder).valid.where(F.col("batch_date") > F.lit(screened_through)).select(
        "transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result",
        "terminal", "batch_date")


def screening_progress(spark: SparkSession, folder: str,
                       screened_through: dt.date = SCREENED_THROUGH) -> DataFrame:
    """Per batch: ledger rows, and how many of them the runs so far have flagged."""
    s = Screening(spark, folder)
    files = s.lines.select("file_name").distinct()
    counts = s.valid.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    out = files.join(counts, "file_name", "left").select(
        file_day("file_name").alias("batch_date"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("ledger_rows"))
    out = out.groupBy("batch_date").agg(F.sum("ledger_rows").cast("long").alias("ledger_rows"))
    return out.select("batch_date", "ledger_rows", F.when(
        F.col("batch_date") <= F.lit(screened_through), F.col("ledger_rows")).otherwise(F.lit(0))
        .cast("long").alias("screened_rows"))


def redelivered_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered in more than one file, and whether the deliveries disagree."""
    s = Screening(spark, folder)
    vals = ["transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal"]
    again = materialize(L.delivered_again(s.valid, "file_name").select(F.col("transaction_id").alias("_id")), "again")
    repeated = s.valid.join(again, F.col("transaction_id").eqNullSafe(F.col("_id")), "left_semi")
    distinct_lines = repeated.select("transaction_id", "file_name", "batch_date", *vals).distinct()
    per_id = distinct_lines.groupBy("transaction_id").agg(
        F.count_distinct("file_name").alias("files"),
        F.min("batch_date").alias("first_batch"), F.max("batch_date").alias("last_batch"),
        (F.count_distinct(F.struct(*vals)) > 1).alias("changed"))
    return per_id.where(F.col("files") >= 2).select(
        "transaction_id", F.col("files").cast("long").alias("files"), "first_batch", "last_batch",
        "changed")


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines dated before the day of the file that delivered them."""
    v = Screening(spark, folder).valid
    day = F.to_date("transaction_date")
    return v.where(day < F.col("batch_date")).select(
        "transaction_id", "transaction_date", "card_num", "file_name", "batch_date",
        F.datediff("batch_date", day).cast("int").alias("days_late"))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once, identically, within one file."""
    lines = Screening(spark, folder).lines
    cols = ["file_name", *schemas.TXN_FIELDS]
    return lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2).select(*cols, "copies")


def _success_amount(amount: str = "amount") -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("oper_result") == schemas.SUCCESS, F.col(amount))),
                      F.lit(0)).cast("decimal(28,2)")


def card_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and day: transactions, successes, successful amount and deposits."""
    cur = Screening(spark, folder).current
    return cur.groupBy("card_num", F.to_date("transaction_date").alias("txn_day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("oper_result") == schemas.SUCCESS).alias("success_count"),
        _success_amount().alias("success_amount"),
        F.count_if(F.col("oper_type") == schemas.DEPOSIT).alias("deposit_count"))


def terminal_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal and day: transactions, distinct cards, rejects and successful amount."""
    cur = Screening(spark, folder).current
    out = cur.groupBy("terminal", F.to_date("transaction_date").alias("txn_day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("card_num").alias("card_count"),
        F.count_if(F.col("oper_result") == schemas.REJECT).alias("reject_count"),
        _success_amount().alias("success_amount"))
    return out.withColumn("reject_share", F.col("reject_count") / F.col("txn_count"))


def approx_distinct_cards_per_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct cards per terminal and day (about 1% error).

    The sketches grow with the cards they have seen, so many quiet terminals take little memory.
    """
    cur = Screening(spark, folder).current
    card = F.concat(F.lit("="), F.col("card_num"))  # a sketch passes over empty text
    return cur.groupBy("terminal", F.to_date("transaction_date").alias("txn_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(card, 14)).cast("double").alias("approx_cards"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful amounts per type."""
    cur = Screening(spark, folder).current.where(
        (F.col("oper_result") == schemas.SUCCESS) & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10_000)
    out = cur.groupBy("oper_type").agg(q.alias("_q"))
    return out.select("oper_type", *[F.col("_q")[i].cast("double").alias(n)
                                     for i, n in enumerate(["p50", "p90", "p99"])])
