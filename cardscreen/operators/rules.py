"""The five fraud rules and the report that unions their hits.

Every rule screens *batches*: the rows a screening run has not seen yet,
tagged with their ``file_name`` and the run instant ``report_dt``. Windows and
groups partition by file, so one call can screen a single new batch (the
daily run) or every batch of a period at once (a backfill) with the same
result. Dimensions are joined as they stood at each batch's run: a history
version matches when it is live at ``report_dt``.

Shared work is done once. The three owner rules only need, per batch, card
and day, the first transaction time, so transactions are pre-aggregated to
that grain before they meet the owner table. The two sequence rules run on
row-level windows whose large groups are split by :mod:`sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.functions import flag, valid_at, within
from cardscreen.operators.owners import card_identity
from cardscreen.operators.sequence import DEFAULT_SPLIT_ROWS, HOT, Lag, ordered_lags, split_hot_groups, wide_groups

CITY_HOP_SECONDS = 3600
LADDER_SECONDS = 20 * 60
LADDER_STEPS = 4

# Row order inside a card's batch: time, then id as text, NULLs last as in
# the SQL engines the rules were written for; the remaining columns order
# otherwise equal rows, and ``_seq`` (a row number taken at the scan) makes
# every window over the same rows agree on the order of identical lines.
ORDER_COLUMNS = ["transaction_date", "transaction_id", "amount", "oper_type", "oper_result",
                 "terminal", "_seq"]


def row_order() -> list:
    """The window order of a card's rows (see ``ORDER_COLUMNS``)."""
    return [F.col(c).asc_nulls_last() for c in ORDER_COLUMNS]

SCREEN_COLUMNS = ["transaction_id", "transaction_date", "amount", "card_num", "oper_type",
                  "oper_result", "terminal", "file_name", "batch_date", "report_dt"]

# Each delivered file is screened as a batch of its own.
CARD_BATCH = ["file_name", "card_num"]


def _report(df: DataFrame, label: str) -> DataFrame:
    return df.select(
        F.col("event_dt").cast("timestamp_ntz").alias("event_dt"), "passport", "fio", "phone",
        F.lit(label).alias("event_type"), F.col("report_dt").cast("timestamp_ntz").alias("report_dt"))


def card_day_firsts(txns: DataFrame) -> DataFrame:
    """First and last transaction and their number per batch, card and transaction day (pre-aggregation)."""
    return txns.groupBy(*CARD_BATCH, "report_dt",
                        F.to_date("transaction_date").alias("txn_day")).agg(
        F.min("transaction_date").alias("first_dt"), F.max("transaction_date").alias("last_dt"),
        F.count(F.lit(1)).alias("n"))


def _owned(card_days: DataFrame, owners: DataFrame) -> DataFrame:
    """Card days joined to their owners.

    The same plan serves the three owner rules (each filters afterwards), so
    Spark reuses one exchange of each side for all three.
    """
    o = owners.where(F.col("card_num").isNotNull()).select(
        "card_num", F.col("passport_num").alias("passport"), F.col("full_name").alias("fio"),
        "phone", "passport_valid_to", "account_valid_to")
    return card_days.join(o, "card_num", "inner")


def _first_per_person(pairs: DataFrame, label: str) -> DataFrame:
    firsts = pairs.groupBy("file_name", "report_dt", "passport", "fio", "phone").agg(
        F.min("first_dt").alias("event_dt"))
    return _report(firsts, label)


def fraud_expired_passport(card_days: DataFrame, owners: DataFrame) -> DataFrame:
    """People who transacted on a day after their passport's expiry; first such time per run."""
    pairs = _owned(card_days, owners).where(
        F.col("txn_day") > F.col("passport_valid_to"))
    return _first_per_person(pairs, schemas.LABEL_EXPIRED_PASSPORT)


def fraud_expired_account(card_days: DataFrame, owners: DataFrame) -> DataFrame:
    """People who transacted on a day after their account contract ended."""
    pairs = _owned(card_days, owners).where(
        F.col("txn_day") > F.col("account_valid_to"))
    return _first_per_person(pairs, schemas.LABEL_EXPIRED_ACCOUNT)


def fraud_blacklisted_passport(card_days: DataFrame, owners: DataFrame, blacklist: DataFrame,
                               when: str = "on_or_before") -> DataFrame:
    """People whose passport is on the blacklist live at the run.

    ``when='on_or_before'`` keeps transactions on or before the listing date,
    as the established rule does; ``'on_or_after'`` keeps those on or after it.
    """
    if when not in ("on_or_before", "on_or_after"):
        raise ValueError(f"unknown blacklist direction {when!r}")
    pairs = _owned(card_days, owners).where(F.col("passport").isNotNull())
    bl = blacklist.where(F.col("deleted_flg") == 0).select(
        F.col("passport").alias("_bl_passport"), F.col("date").alias("_listed"),
        "start_dttm", "end_dttm")
    j = pairs.join(bl, (pairs.passport == bl._bl_passport) & valid_at(pairs.report_dt), "inner")
    keep = (F.col("txn_day") <= F.col("_listed")) if when == "on_or_before" else (
        F.col("txn_day") >= F.col("_listed"))
    return _first_per_person(j.where(keep), schemas.LABEL_BLACKLISTED_PASSPORT)


def with_terminal(txns: DataFrame, terminals: DataFrame, at_col: str = "report_dt") -> DataFrame:
    """Each row with its terminal's type, city and address live at ``at_col``.

    One live version per terminal exists at any instant, so rows never multiply.
    """
    t = terminals.where(F.col("deleted_flg") == 0).select(
        F.col("terminal_id").alias("_t_id"), "terminal_type", "terminal_city", "terminal_address",
        "start_dttm", "end_dttm")
    j = txns.join(t, (txns.terminal == t._t_id) & valid_at(txns[at_col]), "left")
    return j.select(*[txns[c] for c in txns.columns], "terminal_type", "terminal_city",
                    "terminal_address")


def sliced(txns: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS,
           card_days: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """Tag rows with the time slices that split very large card-batch groups.

    Returns the tagged rows and whether any group was split. With the rows'
    ``card_days``, the groups are found from these.
    """
    large = None if card_days is None else wide_groups(card_days.groupBy(*CARD_BATCH).agg(
        F.sum("n").alias("_n"), F.min("first_dt").alias("_t0"), F.max("last_dt").alias("_t1")), CARD_BATCH, split_rows)
    return split_hot_groups(txns, CARD_BATCH, "transaction_date", split_rows, large)


def card_previous_city(txns_with_city: DataFrame, carry: bool = True, more: Sequence[Lag] = ()) -> DataFrame:
    """Previous transaction time and city of the same card within the batch, and what ``more`` asks for."""
    return ordered_lags(txns_with_city, CARD_BATCH, row_order(), [
        Lag("prev_date", "transaction_date", 1), Lag("prev_city", "terminal_city", 1), *more], carry)


def _identity(hits: DataFrame, owners: DataFrame, label: str) -> DataFrame:
    ident = card_identity(owners)
    rows = hits.select("card_num", F.col("transaction_date").alias("event_dt"), "report_dt")
    return _report(rows.join(ident, "card_num", "left"), label)


def city_hop_hits(with_prev: DataFrame, seconds: int = CITY_HOP_SECONDS) -> DataFrame:
    """Rows whose previous card transaction was in another known city at most ``seconds`` earlier."""
    return with_prev.where(_is_city_hop(seconds))


def _is_city_hop(seconds: int) -> Column:
    return (F.col("prev_date").isNotNull() & within("transaction_date", "prev_date", seconds)
            & F.col("terminal_city").isNotNull() & F.col("prev_city").isNotNull()
            & (F.col("terminal_city") != F.col("prev_city")))


def fraud_city_hop(txns_with_city: DataFrame, owners: DataFrame,
                   seconds: int = CITY_HOP_SECONDS, carry: bool = True,
                   label: str = schemas.LABEL_CITY_HOP) -> DataFrame:
    """Transactions in a different city from the card's previous one within the hour."""
    hits = city_hop_hits(card_previous_city(txns_with_city, carry), seconds)
    return _identity(hits, owners, label)


def ladder_steps(txns: DataFrame, direction: str = "rising", carry: bool = True) -> DataFrame:
    """Non-deposit rows with ``prev_amount`` (same card and type) and the ``up`` step flag."""
    return _with_steps(txns.where(F.col("oper_type") != F.lit(schemas.DEPOSIT)), direction, carry)


def _with_steps(txns: DataFrame, direction: str, carry: bool) -> DataFrame:
    if direction not in ("rising", "falling"):
        raise ValueError(f"unknown ladder direction {direction!r}")
    with_prev = ordered_lags(txns, [*CARD_BATCH, "oper_type"], row_order(),
                             [Lag("prev_amount", "amount", 1)], carry)
    step = (F.col("prev_amount") < F.col("amount")) if direction == "rising" else (
        F.col("prev_amount") > F.col("amount"))
    return with_prev.withColumn("up", flag(F.col("prev_amount").isNotNull() & step)).withColumn(
        "ok", flag(F.col("oper_result") == F.lit(schemas.SUCCESS)))


def ladder_windows(steps: DataFrame, carry: bool = True, more: Sequence[Lag] = (),
                   group: Sequence[str] = tuple(CARD_BATCH)) -> DataFrame:
    """Rise and success sums over each row and the card's three previous rows; ``more`` adds columns of these."""
    back = LADDER_STEPS - 1
    lags = [*more, *(Lag(f"up_{k}", "up", k) for k in range(1, back + 1))]
    lags += [Lag(f"ok_{k}", "ok", k) for k in range(1, back + 1)]
    lags += [Lag("third_prev_date", "transaction_date", back)]
    w = ordered_lags(steps, list(group), row_order(), lags, carry)
    rise = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"up_{k}"), F.lit(0))
                                       for k in range(1, back + 1)], F.col("up"))
    oks = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"ok_{k}"), F.lit(0))
                                      for k in range(1, back + 1)], F.col("ok"))
    return w.withColumn("rise_sum", rise.cast("long")).withColumn("ok_sum", oks.cast("long"))


def ladder_hits(windows: DataFrame, seconds: int = LADDER_SECONDS) -> DataFrame:
    return windows.where(_is_ladder(seconds))


def _is_ladder(seconds: int) -> Column:
    return ((F.col("rise_sum") == LADDER_STEPS) & (F.col("ok_sum") == 1) & (F.col("ok") == 1)
            & F.col("third_prev_date").isNotNull()
            & within("transaction_date", "third_prev_date", seconds))


def sequence_hits(txns: DataFrame, terminals: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS,
                  hop_seconds: int = CITY_HOP_SECONDS, ladder_seconds: int = LADDER_SECONDS,
                  direction: str = "rising", evidence: Sequence[str] = (),
                  card_days: DataFrame | None = None) -> DataFrame:
    """The rows that the two sequence rules hit, once per rule, labelled with ``event_type``.

    ``since`` is the time of the earliest row the rule looked at; ``evidence`` names
    columns of all these rows to bring along as an array. The transactions are shuffled
    once, by batch and card, and every window of both rules runs on them there. Only
    for the groups that are large enough to be split does each rule take its own way.
    """
    tagged, split = sliced(txns, split_rows, card_days)
    rows = with_terminal(tagged, terminals)
    options = hop_seconds, ladder_seconds, direction, evidence
    if not split:
        return _hits_in_groups(rows, False, *options)
    return _hits_in_groups(rows.where(~F.col(HOT)), False, *options).unionByName(
        _hits_in_groups(rows.where(F.col(HOT)), True, *options))


def _hits_in_groups(rows: DataFrame, split: bool, hop_seconds: int, ladder_seconds: int, direction: str,
                    evidence: Sequence[str]) -> DataFrame:
    """The hits of both sequence rules among rows whose groups are all whole, or all split."""
    if not split:
        return _hits_in_whole_groups(rows, hop_seconds, ladder_seconds, direction, evidence)
    back = [f"_prev_{k}" for k in range(1, LADDER_STEPS)]
    one, more = [], []
    if evidence:
        rows = rows.withColumn("_txn", F.struct(*evidence))
        one = [Lag("_prev", "_txn", 1)]
        more = [Lag(name, "_txn", k) for k, name in enumerate(back, 1)]

    hop = _hit(schemas.LABEL_CITY_HOP, "prev_date", ["_prev"], evidence)
    ladder = _hit(schemas.LABEL_AMOUNT_LADDER, "third_prev_date", back, evidence)
    hops = city_hop_hits(card_previous_city(rows, True, one), hop_seconds)
    ladders = ladder_hits(ladder_windows(ladder_steps(rows, direction), True, more), ladder_seconds)
    return hops.select(*HIT_COLUMNS, hop.alias("_hit")).unionByName(
        ladders.select(*HIT_COLUMNS, ladder.alias("_hit"))).select(*HIT_COLUMNS, "_hit.*")


HIT_COLUMNS = ["card_num", "transaction_date", "amount", "report_dt"]


def _hit(label: str, since: str, seen: Sequence[str], evidence: Sequence[str]) -> Column:
    return F.struct(F.lit(label).alias("event_type"), F.col(since).alias("since"),
                    *([F.array("_txn", *seen).alias("evidence")] if evidence else []))


def _hits_in_whole_groups(rows: DataFrame, hop_seconds: int, ladder_seconds: int, direction: str,
                          evidence: Sequence[str]) -> DataFrame:
    """The hits of both sequence rules, from two sorts of each card's rows.

    The first, by operation type, gives each row its step. In the second, by time alone, a
    row sees the one before it, and the three steps before it past all deposits. A ladder
    is a successful rise after three rises that failed.
    """
    card = CARD_BATCH[::-1]  # Sorts compare cards first: file names hardly differ.
    if evidence:
        rows = rows.withColumn("_txn", F.struct(*evidence))
    txn = ["_txn"] if evidence else []
    by_type = Window.partitionBy(*card, "oper_type").orderBy(*row_order())
    by_time = Window.partitionBy(*card).orderBy(*row_order())
    before = F.lag("amount").over(by_type)
    rises = before < F.col("amount") if direction == "rising" else before > F.col("amount")
    ok = F.col("oper_result").eqNullSafe(F.lit(schemas.SUCCESS))
    steps = rows.repartition(*CARD_BATCH).withColumn("_up", F.coalesce(rises, F.lit(False))).withColumn(
        "_step", F.when(F.col("oper_type") != F.lit(schemas.DEPOSIT), F.struct(
            (F.col("_up") & ~ok).alias("failed_rise"), "transaction_date", *txn)))
    seen = steps.select(
        *HIT_COLUMNS, *txn, "terminal_city", (F.col("_up") & ok & F.col("_step").isNotNull()).alias("_top"),
        F.lag(F.struct("transaction_date", "terminal_city", *txn)).over(by_time).alias("_last"),
        *[F.expr(f"lag(_step, {k}) IGNORE NULLS").over(by_time).alias(f"_step_{k}") for k in range(1, LADDER_STEPS)])
    back = [f"_step_{k}" for k in range(1, LADDER_STEPS)]
    found = seen.withColumns({
        "prev_date": F.col("_last.transaction_date"), "prev_city": F.col("_last.terminal_city"),
        "third_prev_date": F.col(f"{back[-1]}.transaction_date")}).withColumns({
            "_hop": F.coalesce(_is_city_hop(hop_seconds), F.lit(False)),
            "_ladder": F.coalesce(reduce(lambda a, b: a & b, [F.col(f"{s}.failed_rise") for s in back], F.col("_top"))
                                  & within("transaction_date", "third_prev_date", ladder_seconds), F.lit(False))})
    hop = _hit(schemas.LABEL_CITY_HOP, "prev_date", ["_last._txn"], evidence)
    ladder = _hit(schemas.LABEL_AMOUNT_LADDER, "third_prev_date", [f"{s}._txn" for s in back], evidence)
    return found.where(F.col("_hop") | F.col("_ladder")).select(*HIT_COLUMNS, F.explode(F.array_compact(F.array(
        F.when(F.col("_hop"), hop), F.when(F.col("_ladder"), ladder)))).alias("_hit")).select(*HIT_COLUMNS, "_hit.*")


def fraud_amount_ladder(txns: DataFrame, owners: DataFrame, direction: str = "rising",
                        seconds: int = LADDER_SECONDS, carry: bool = True,
                        label: str = schemas.LABEL_AMOUNT_LADDER) -> DataFrame:
    """A card's fourth step within 20 minutes where only the last attempt succeeded."""
    hits = ladder_hits(ladder_windows(ladder_steps(txns, direction, carry), carry), seconds)
    return _identity(hits, owners, label)


def screening_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows prepared for screening: the columns the rules read and the run instant."""
    cols = [c for c in SCREEN_COLUMNS if c != "report_dt"]
    out = ledger.select(*cols, F.monotonically_increasing_id().alias("_seq"))
    if "report_dt" in ledger.columns:
        return out.withColumn("report_dt", ledger["report_dt"])
    return out.withColumn("report_dt", F.date_add("batch_date", 1).cast("timestamp_ntz"))


def fraud_report(txns: DataFrame, owners: DataFrame, terminals: DataFrame, blacklist: DataFrame,
                 split_rows: int = DEFAULT_SPLIT_ROWS, blacklist_when: str = "on_or_before",
                 ladder_direction: str = "rising") -> DataFrame:
    """All five rules' hits for the given batches, a bag union stamped with each run time."""
    from cardscreen.plans.store import materialize

    rows = screening_rows(txns)
    # Written once: the owner rules and the search for large groups all need just these.
    card_days = materialize(card_day_firsts(rows), "card-days")
    hits = sequence_hits(rows, terminals, split_rows, direction=ladder_direction, card_days=card_days).join(
        card_identity(owners), "card_num", "left")
    parts = [
        fraud_expired_passport(card_days, owners),
        fraud_blacklisted_passport(card_days, owners, blacklist, blacklist_when),
        fraud_expired_account(card_days, owners),
        hits.withColumnRenamed("transaction_date", "event_dt").select(*schemas.REPORT_COLUMNS),
    ]
    return reduce(DataFrame.unionByName, parts)


def sort_report(report: DataFrame) -> DataFrame:
    """Newest event first (NULL first), then by label in code-point order (NULL last)."""
    return report.orderBy(F.col("event_dt").desc_nulls_first(), F.col("event_type").asc_nulls_last())

