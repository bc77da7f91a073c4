"""Jobs over the master tables, the fraud rules and the fraud report."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.functions import seconds_between, within
from cardscreen.operators import rules
from cardscreen.operators.owners import card_identity, full_names as client_full_names
from cardscreen.operators.sequence import Lag, ordered_lags, split_hot_groups
from cardscreen.plans.store import VersionedTable, work_root
from cardscreen.plans.week import Screening
from cardscreen.sources.tables import conform

EXPIRY_AS_OF = dt.date(2024, 5, 6)
EXPIRY_DAYS = 30


# Master tables ---------------------------------------------------------------

def full_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's printed full name."""
    return client_full_names(Screening(spark, folder).inputs.clients)


def card_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Cards, accounts and clients in one row, keeping rows without a partner."""
    return Screening(spark, folder).owners


def owner_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Broken links among the master tables, one row per kind and id."""
    i = Screening(spark, folder).inputs
    cards, accounts, clients = i.cards, i.accounts, i.clients
    parts = [
        cards.join(accounts.select("account"), "account", "left_anti")
        .select(F.lit("card_without_account").alias("kind"), F.col("card_num").alias("id")),
        accounts.join(cards.select("account"), "account", "left_anti")
        .select(F.lit("account_without_card").alias("kind"), F.col("account").alias("id")),
        accounts.join(clients.select(F.col("client_id").alias("client")), "client", "left_anti")
        .select(F.lit("account_without_client").alias("kind"), F.col("account").alias("id")),
        clients.join(accounts.select(F.col("client").alias("client_id")), "client_id", "left_anti")
        .select(F.lit("client_without_account").alias("kind"), F.col("client_id").alias("id")),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("id").isNotNull()).distinct()


def expiring_documents(spark: SparkSession, folder: str, as_of: dt.date = EXPIRY_AS_OF,
                       days: int = EXPIRY_DAYS) -> DataFrame:
    """Clients whose passport or an account expires within ``days`` after ``as_of``."""
    i = Screening(spark, folder).inputs
    lo, hi = F.lit(as_of), F.date_add(F.lit(as_of), days)
    passports = i.clients.where(F.col("passport_valid_to").between(lo, hi)).select(
        "client_id", F.lit("passport").alias("document"), F.col("passport_num").alias("document_id"),
        F.col("passport_valid_to").alias("valid_to"))
    owned = i.accounts.join(i.clients.select(F.col("client_id").alias("client")), "client",
                            "left_semi")
    accounts = owned.where(F.col("valid_to").between(lo, hi)).select(
        F.col("client").alias("client_id"), F.lit("account").alias("document"),
        F.col("account").alias("document_id"), "valid_to")
    return passports.unionByName(accounts).distinct()


def master_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the three master tables to their schemas and store each as a new version."""
    i = Screening(spark, folder).inputs
    root = work_root(spark, "masters")
    out = []
    for name, schema in schemas.MASTER_SCHEMAS.items():
        df = conform(i.table(name), schema)
        key = schema.fields[0].name
        seen = Observation(f"load-{name}-{root[-8:]}")
        table = VersionedTable(spark, root, name, schema)
        table.write(df.observe(seen, F.count_if(F.col(key).isNull()).alias("null_keys")), "current")
        stored = table.log()[-1]
        out.append((name, int(stored.rows), int(seen.get["null_keys"])))
    return spark.createDataFrame(out, "table_name string, row_count long, null_key_count long")


# Rules -----------------------------------------------------------------------

def fraud_expired_passport(spark: SparkSession, folder: str) -> DataFrame:
    s = Screening(spark, folder)
    return rules.fraud_expired_passport(s.card_days(), s.owners)


def fraud_blacklisted_passport(spark: SparkSession, folder: str, when: str = "on_or_before"
                               ) -> DataFrame:
    s = Screening(spark, folder)
    return rules.fraud_blacklisted_passport(s.card_days(), s.owners, s.blacklist().history, when)


def fraud_blacklisted_on_or_after(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_blacklisted_passport(spark, folder, "on_or_after")


def fraud_expired_account(spark: SparkSession, folder: str) -> DataFrame:
    s = Screening(spark, folder)
    return rules.fraud_expired_account(s.card_days(), s.owners)


def fraud_city_hop(spark: SparkSession, folder: str) -> DataFrame:
    s = Screening(spark, folder)
    tagged, split = rules.sliced(s.screening_rows, s.split_rows)
    return rules.fraud_city_hop(rules.with_terminal(tagged, s.terminals().history), s.owners,
                                carry=split)


def fraud_city_hop_continuous(spark: SparkSession, folder: str) -> DataFrame:
    """City hops over each card's whole ledger, so pairs spanning two batches count.

    Each row keeps the city of its own batch's run; the order runs over all
    batches by time, id and batch day.
    """
    s = Screening(spark, folder)
    rows, split = split_hot_groups(s.screening_rows, ["card_num"], "transaction_date", s.split_rows)
    tagged = rules.with_terminal(rows, s.terminals().history)
    order = [F.col(c).asc_nulls_last() for c in (
        "transaction_date", "transaction_id", "batch_date", *rules.ORDER_COLUMNS[2:])]
    prev = ordered_lags(tagged, ["card_num"], order, [
        Lag("prev_date", "transaction_date", 1), Lag("prev_city", "terminal_city", 1)], split)
    hits = rules.city_hop_hits(prev)
    ident = card_identity(s.owners)
    j = hits.select("card_num", F.col("transaction_date").alias("event_dt"), "report_dt").join(
        ident, "card_num", "left")
    return j.select("event_dt", "passport", "fio", "phone",
                    F.lit(schemas.LABEL_CITY_HOP).alias("event_type"), "report_dt")


def fraud_amount_ladder(spark: SparkSession, folder: str, direction: str = "rising") -> DataFrame:
    s = Screening(spark, folder)
    tagged, split = rules.sliced(s.screening_rows, s.split_rows)
    return rules.fraud_amount_ladder(tagged, s.owners, direction, carry=split)


def fraud_amount_ladder_falling(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_amount_ladder(spark, folder, "falling")


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The report of every batch, each screened as of its run (not stored)."""
    return Screening(spark, folder).report()


def fraud_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All five rules' hits for every batch, appended as one report part per batch."""
    report = report_rows(spark, folder).withColumn(
        "batch_date", F.date_sub(F.to_date("report_dt"), 1))
    table = VersionedTable(spark, work_root(spark, "report"), "fraud_report")
    table.write_parts(report, "batch_date")
    return table.read().select(*schemas.REPORT_COLUMNS)


def report_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The report newest event first, then by label."""
    return rules.sort_report(report_rows(spark, folder))


def first_report_per_person_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Daily repeats of the report collapsed to one row per person and rule."""
    r = report_rows(spark, folder)
    return r.groupBy("event_type", "passport", "fio", "phone").agg(
        F.min("event_dt").alias("first_event"), F.min("report_dt").alias("first_report"),
        F.max("report_dt").alias("last_report"), F.count_distinct("report_dt").alias("runs"))


def person_hit_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per flagged person: hits per rule over the week and the first flagged event."""
    r = report_rows(spark, folder)
    counts = [F.count_if(F.col("event_type") == label).alias(name)
              for name, label in schemas.RULE_LABELS.items()]
    out = r.groupBy("passport", "fio", "phone").agg(
        *counts, F.count(F.lit(1)).alias("total"), F.min("event_dt").alias("first_event"))
    return out.select("passport", "fio", "phone", *schemas.RULE_LABELS, "total", "first_event")


def report_summary_by_day_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per run and rule, with the number of distinct people (NULL counts as a value)."""
    r = report_rows(spark, folder)
    per_person = r.groupBy("report_dt", "event_type", "passport", "fio", "phone").agg(
        F.count(F.lit(1)).alias("n"))
    return per_person.groupBy("report_dt", "event_type").agg(
        F.sum("n").cast("long").alias("hits"), F.count(F.lit(1)).alias("people"))


# Enriched transactions ------------------------------------------------------------

def person_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: first and last transaction of the week and how many they made.

    Transactions are first reduced to one row per card, so the owner join
    sees cards, not lines.
    """
    s = Screening(spark, folder)
    per_card = s.valid.groupBy("card_num").agg(
        F.min("transaction_date").alias("first_dt"), F.max("transaction_date").alias("last_dt"),
        F.count(F.lit(1)).alias("n"))
    ident = card_identity(s.owners)
    j = per_card.join(ident, "card_num", "left")
    return j.groupBy("passport", "fio", "phone").agg(
        F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"),
        F.sum("n").cast("long").alias("txn_count"))


def transactions_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger row with the card's owner; unknown cards keep one row with NULLs."""
    s = Screening(spark, folder)
    owners = s.owners.where(F.col("card_num").isNotNull()).select(
        "card_num", "account", "client", "passport_num", "full_name")
    return s.valid.select("transaction_id", "transaction_date", "card_num").join(
        owners, "card_num", "left").select(
        "transaction_id", "transaction_date", "card_num", "account", "client", "passport_num",
        "full_name")


def transactions_with_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger row with its terminal as known when its batch was screened."""
    return Screening(spark, folder).with_run_city().select(
        "transaction_id", "transaction_date", "terminal", "batch_date", "terminal_type",
        "terminal_city", "terminal_address")


def _as_of_transaction(s: Screening, rows: DataFrame) -> DataFrame:
    """Rows with the accepted terminal snapshot in force on the transaction's own day."""
    build = s.terminals()
    days = build.days
    accepted = s.inputs.terminal_snapshots.where(F.col("snapshot_date").isin(days)).select(
        F.col("terminal_id").alias("_t_id"), F.col("snapshot_date").alias("_s_date"),
        "terminal_type", "terminal_city", "terminal_address")
    day_list = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    txn_day = F.to_date("transaction_date")
    chosen = F.array_max(F.filter(day_list, lambda d: d <= txn_day))
    tagged = rows.withColumn("snapshot_date", chosen)
    j = tagged.join(accepted, (tagged.terminal == accepted._t_id)
                    & (tagged.snapshot_date == accepted._s_date), "left")
    return j.drop("_t_id", "_s_date")


def terminals_as_of_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger row with the terminal snapshot in force on its own transaction day."""
    s = Screening(spark, folder)
    rows = s.valid.select("transaction_id", "transaction_date", "terminal")
    return _as_of_transaction(s, rows).select(
        "transaction_id", "transaction_date", "terminal", "snapshot_date", "terminal_type",
        "terminal_city", "terminal_address")


def city_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and successful amount per city (as of each transaction's day) and hour."""
    s = Screening(spark, folder)
    rows = s.current.select("transaction_date", "terminal", "amount", "oper_result")
    j = _as_of_transaction(s, rows)
    return j.groupBy("terminal_city",
                     F.date_trunc("hour", "transaction_date").cast("timestamp_ntz").alias(
                         "hour_start")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(F.col("oper_result") == schemas.SUCCESS, F.col("amount"))),
                   F.lit(0)).cast("decimal(28,2)").alias("success_amount"))


def unknown_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose card or terminal matches nothing known."""
    s = Screening(spark, folder)
    rows = s.valid.select("transaction_id", "file_name", "card_num", "terminal")
    cards = s.inputs.cards.select("card_num").where(F.col("card_num").isNotNull()).distinct()
    terms = s.inputs.terminal_snapshots.select(F.col("terminal_id").alias("terminal")).where(
        F.col("terminal").isNotNull()).distinct()
    unknown_card = rows.join(cards, "card_num", "left_anti").withColumn(
        "problem", F.lit("unknown_card"))
    unknown_terminal = rows.join(terms, "terminal", "left_anti").withColumn(
        "problem", F.lit("unknown_terminal"))
    return unknown_card.unionByName(unknown_terminal).select(
        "transaction_id", "file_name", "card_num", "terminal", "problem")


# Sequence views ----------------------------------------------------------------

def card_prev_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each row with the time and city of the card's previous row in its batch."""
    s = Screening(spark, folder)
    tagged, split = rules.sliced(s.screening_rows, s.split_rows)
    prev = rules.card_previous_city(rules.with_terminal(tagged, s.terminals().history), split)
    return prev.select(
        "transaction_id", "card_num", "batch_date", "transaction_date", "terminal_city",
        "prev_date", "prev_city",
        seconds_between("transaction_date", "prev_date").alias("gap_seconds"))


def card_type_prev_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Non-deposit rows with the previous amount of the same card and type in the batch."""
    s = Screening(spark, folder)
    tagged, split = rules.sliced(s.screening_rows, s.split_rows)
    steps = rules.ladder_steps(tagged, carry=split)
    return steps.select("transaction_id", "card_num", "oper_type", "batch_date",
                        "transaction_date", "amount", "prev_amount", F.col("up").cast("int"))


def card_third_prev_time(spark: SparkSession, folder: str) -> DataFrame:
    """Non-deposit rows with the time of the card's third previous non-deposit row."""
    s = Screening(spark, folder)
    tagged, split = rules.sliced(s.screening_rows, s.split_rows)
    rows = tagged.where(F.col("oper_type") != schemas.DEPOSIT)
    w = ordered_lags(rows, rules.CARD_BATCH, rules.row_order(),
                     [Lag("third_prev_date", "transaction_date", 3)], split)
    return w.select("transaction_id", "card_num", "batch_date", "transaction_date",
                    "third_prev_date",
                    F.coalesce(within("transaction_date", "third_prev_date", rules.LADDER_SECONDS),
                               F.lit(False)).alias("within_20_min"))


def card_rise_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Rising steps and successes summed over each row and the card's three previous rows."""
    s = Screening(spark, folder)
    tagged, split = rules.sliced(s.screening_rows, s.split_rows)
    w = rules.ladder_windows(rules.ladder_steps(tagged, carry=split), carry=split)
    return w.select("transaction_id", "card_num", "batch_date", "transaction_date",
                    F.col("up").cast("int"), F.col("ok").cast("int"), "rise_sum", "ok_sum")
