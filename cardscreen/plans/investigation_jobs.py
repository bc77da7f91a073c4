"""Jobs for the people who follow up on the fraud report.

They show what lies behind each report row, how the rules would do under other time
limits, and which terminals the cards have in common that were misused later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.functions import valid_at
from cardscreen.operators import rules
from cardscreen.operators.owners import card_identity
from cardscreen.plans.store import materialize
from cardscreen.plans.week import Screening

HOP_LIMITS = (900, 1800, 3600, 7200)
LADDER_LIMITS = (600, 1200, 2400)

TXN_COLUMNS = schemas.TXN_TYPED.fieldNames()
PERSON = ["passport", "fio", "phone"]


def _sequence_hits(s: Screening, **options) -> DataFrame:
    """The hits of the two sequence rules, written to the shared checkpoint folder, since jobs read them repeatedly."""
    return materialize(rules.sequence_hits(s.screening_rows, s.terminals().history, s.split_rows, **options), "hits")


# Evidence ---------------------------------------------------------------------

def _owner_evidence(rows: DataFrame, people: DataFrame, meets: Column, label: str) -> DataFrame:
    """Ledger rows that meet an owner rule, each once per person, with the person's report row."""
    found = rows.join(people, "card_num").where(meets).select(
        "file_name", "report_dt", *PERSON, F.col("_txn").alias("txn"))
    group = ["file_name", "report_dt", *PERSON]
    first = found.groupBy(*group).agg(F.min("txn.transaction_date").alias("event_dt")).select(
        "event_dt", *[F.col(c).alias(f"_{c}") for c in group])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    return found.join(first, same).select("event_dt", *PERSON, F.lit(label).alias("event_type"), "report_dt", "txn.*")


def _hit_evidence(hits: DataFrame, owners: DataFrame) -> DataFrame:
    """The rows behind each hit, once for every owner row of its card."""
    return hits.withColumnRenamed("transaction_date", "event_dt").join(card_identity(owners), "card_num", "left").select(
        *schemas.REPORT_COLUMNS, F.explode("evidence").alias("txn")).select(*schemas.REPORT_COLUMNS, "txn.*")


def report_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of the fraud report, the transactions that caused it.

    Behind a row of an owner rule stand all transactions of its batch that meet the
    rule for the person; behind a city hop the two it lies between; behind an amount
    ladder its four steps.
    """
    s = Screening(spark, folder)
    s.prepare()
    rows = s.screening_rows.select("card_num", "file_name", "report_dt", F.to_date("transaction_date").alias("day"),
                                   F.struct(*TXN_COLUMNS).alias("_txn"))
    # One row per card and person: if any of the person's documents has run out by a day, the first has.
    people = s.owners.where(F.col("card_num").isNotNull()).groupBy(
        "card_num", F.col("passport_num").alias("passport"), F.col("full_name").alias("fio"), "phone").agg(
        F.min("passport_valid_to").alias("passport_valid_to"), F.min("account_valid_to").alias("account_valid_to"))
    listed = s.blacklist().history.where(F.col("deleted_flg") == 0).select(
        "passport", F.col("date").alias("listed"), "start_dttm", "end_dttm")
    parts = [
        _owner_evidence(rows, people, F.col("day") > F.col("passport_valid_to"), schemas.LABEL_EXPIRED_PASSPORT),
        _owner_evidence(rows, people.join(listed, "passport"), valid_at("report_dt") & (F.col("day") <= F.col("listed")),
                        schemas.LABEL_BLACKLISTED_PASSPORT),
        _owner_evidence(rows, people, F.col("day") > F.col("account_valid_to"), schemas.LABEL_EXPIRED_ACCOUNT),
        _hit_evidence(_sequence_hits(s, evidence=TXN_COLUMNS), s.owners),
    ]
    return reduce(DataFrame.unionByName, parts).select(*schemas.REPORT_COLUMNS, *TXN_COLUMNS)


# Time limits --------------------------------------------------------------------

def hits_by_limit(hits: DataFrame, span: Column, limits: tuple[int, ...], label: str) -> DataFrame:
    """What each limit on ``span`` (microseconds) would hit, from the hits under the longest.

    Every hit counts at the smallest limit that it meets, and every card at the
    smallest of its hits; sums over the limits so far give the rest.
    """
    limits = tuple(sorted(set(limits)))
    smallest = reduce(lambda others, n: F.when(span <= n * 1_000_000, n).otherwise(others), reversed(limits), F.lit(None))
    per_card = hits.withColumn("limit_seconds", smallest.cast("long")).groupBy("card_num", "limit_seconds").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("amount").alias("hit_amount"))
    cards = per_card.where(F.col("card_num").isNotNull()).groupBy("card_num").agg(
        F.min("limit_seconds").alias("limit_seconds")).groupBy("limit_seconds").agg(F.count(F.lit(1)).alias("cards"))
    sums = per_card.groupBy("limit_seconds").agg(F.sum("hits").alias("hits"), F.sum("hit_amount").alias("hit_amount"))
    all_limits = hits.sparkSession.createDataFrame([(label, n) for n in limits], "event_type string, limit_seconds long")
    so_far = Window.partitionBy("event_type").orderBy("limit_seconds")
    return all_limits.join(sums, "limit_seconds", "left").join(cards, "limit_seconds", "left").select(
        "event_type", "limit_seconds",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(t).alias(c) for c, t in (
            ("hits", "long"), ("cards", "long"), ("hit_amount", "decimal(28,2)"))])


def rule_limit_study(spark: SparkSession, folder: str, hop_limits: tuple[int, ...] = HOP_LIMITS,
                     ladder_limits: tuple[int, ...] = LADDER_LIMITS, hop_label: str = schemas.LABEL_CITY_HOP,
                     ladder_label: str = schemas.LABEL_AMOUNT_LADDER) -> DataFrame:
    """Hits, cards and amounts that the two sequence rules would give under several time limits."""
    s = Screening(spark, folder)
    s.store_valid()
    hits = _sequence_hits(s, hop_seconds=max(hop_limits), ladder_seconds=max(ladder_limits))
    span = F.timestamp_diff("MICROSECOND", F.col("since"), F.col("transaction_date"))
    return hits_by_limit(hits.where(F.col("event_type") == schemas.LABEL_CITY_HOP), span, hop_limits, hop_label).unionByName(
        hits_by_limit(hits.where(F.col("event_type") == schemas.LABEL_AMOUNT_LADDER), span, ladder_limits, ladder_label))


# Terminals in common ----------------------------------------------------------------

def terminal_common_point(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal: the cards used there, and how many of them a card rule hit later.

    A card's first hit meets its first use of each terminal, so the join sees cards
    and terminals, not transactions.
    """
    s = Screening(spark, folder)
    s.store_valid()
    first_hit = _sequence_hits(s).where(F.col("card_num").isNotNull()).groupBy("card_num").agg(F.min("transaction_date").alias("first_hit"))
    first_use = s.current.where(F.col("card_num").isNotNull() & F.col("terminal").isNotNull()).groupBy(
        "terminal", "card_num").agg(F.min("transaction_date").alias("first_use"))
    return first_use.join(first_hit, "card_num", "left").groupBy("terminal").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(F.col("first_use") < F.col("first_hit")).alias("hit_later")).select(
        "terminal", "cards", "hit_later", (F.col("hit_later") / F.col("cards")).alias("hit_share"))


# After the report ---------------------------------------------------------------------

def spend_after_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule and reported person, what still went through their cards after the first report.

    Reports are made at midnight, so spending is first summed per card and day.
    """
    s = Screening(spark, folder)
    named = s.report().where(F.col("passport").isNotNull()).groupBy("event_type", *PERSON).agg(
        F.min("report_dt").alias("reported_at"))
    held = card_identity(s.owners).distinct().select("card_num", *[F.col(c).alias(f"_{c}") for c in PERSON])
    cards = named.join(held, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PERSON]))
    days = s.current.where((F.col("oper_result") == schemas.SUCCESS) & (F.col("oper_type") != schemas.DEPOSIT)).groupBy(
        F.col("card_num").alias("_card"), F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent"), F.max("transaction_date").alias("last"))
    after = (F.col("card_num") == F.col("_card")) & (F.col("day") >= F.to_date("reported_at"))
    person = ["event_type", *PERSON, "reported_at"]
    per_card = cards.join(days, after, "left").groupBy(*person, "card_num").agg(
        F.sum("n").alias("n"), F.sum("spent").alias("spent"), F.max("last").alias("last"))
    return per_card.groupBy(*person).agg(
        F.count(F.lit(1)).alias("cards"), F.count("n").alias("cards_used"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("amount"), F.max("last").alias("last_dt"))


def later_listings(rows: DataFrame, people: DataFrame, history: DataFrame) -> DataFrame:
    """Screened transactions that a later listing of their owner's passport concerns.

    What a passport is listed with only changes when a version of it starts. So the first
    run that would find a transaction is its own, where the report has it already, or
    the start of the first later version dated on or after the transaction.
    """
    listings = history.where(F.col("deleted_flg") == 0).groupBy("passport").agg(
        F.collect_list(F.struct("start_dttm", "end_dttm", "date")).alias("listings"))
    days = rows.groupBy("card_num", "report_dt", F.to_date("transaction_date").alias("day")).agg(
        F.min("transaction_date").alias("event_dt"), F.max("transaction_date").alias("last_dt"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("oper_result") == schemas.SUCCESS, F.col("amount"))).alias("spent"))
    concerned = days.join(people.distinct().join(listings, "passport"), "card_num").withColumn(
        "listings", F.filter("listings", lambda v: v["date"] >= F.col("day")))
    in_own_run = F.exists("listings", lambda v: (v["start_dttm"] <= F.col("report_dt")) & (F.col("report_dt") < v["end_dttm"]))
    later = F.array_min(F.filter("listings", lambda v: v["start_dttm"] > F.col("report_dt")))
    return concerned.where(~in_own_run).withColumn("found", later).where(F.col("found").isNotNull()).groupBy(
        F.col("found.start_dttm").alias("report_dt"), *PERSON, F.col("found.date").alias("listing_date")).agg(
        F.min("event_dt").alias("event_dt"), F.max("last_dt").alias("last_dt"), F.sum("n").alias("txn_count"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("success_amount"))


def blacklist_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Per blacklist run and person, transactions screened earlier that the new listing date covers."""
    s = Screening(spark, folder)
    return later_listings(s.screening_rows, card_identity(s.owners), s.blacklist().history)
