"""The fraud report kept in files, and the analysts' own rules beside it.

Every batch is one part that is replaced whole. Readers see a part's last finished
write, so a write under way or one that failed changes nothing for them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen import schemas
from cardscreen.functions import file_day
from cardscreen.operators.history import current_versions
from cardscreen.plans.histories import load_instant
from cardscreen.plans.ledger_store import LedgerStore
from cardscreen.plans.store import VersionedTable, materialize, work_root
from cardscreen.plans.week import DEFAULT_AS_OF, Screening

LABEL_UNKNOWN_TERMINAL = "неизвестный терминал"
#: Rules by label. A rule gives event_dt, passport, fio and phone of each hit in one batch.
OWN_RULES = {LABEL_UNKNOWN_TERMINAL: """
    SELECT t.transaction_date AS event_dt, o.passport_num AS passport, o.full_name AS fio, o.phone
    FROM transactions t LEFT JOIN v_clients_accounts_cards o ON t.card_num = o.card_num
    WHERE NOT EXISTS (SELECT 1 FROM v_terminals v WHERE v.terminal_id = t.terminal)"""}


class StoredReport:
    """Report rows under one root, by batch and by the set of rules that found them.

    If two jobs write a batch at once, the rows of the one that ends last stay, whole.
    """

    STANDARD, OWN = "standard", "own"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.root, "stored_report", schemas.REPORT)

    def replace(self, batch: dt.date, rows: DataFrame, found_by: str = STANDARD) -> int:
        """Put ``rows`` in the place of the batch's rows, also if there are none; returns their number."""
        return self._table().write(rows.select(*schemas.REPORT_COLUMNS), f"{batch.isoformat()}-{found_by}")

    def read(self, found_by: str | None = None) -> DataFrame:
        """The report as it stands now: of one set of rules, or all of it."""
        table = self._table()
        return table.read([p for p in table.parts() if found_by is None or p.endswith(f"-{found_by}")])


def _batches(s: Screening) -> list[dt.date]:
    days = s.inputs.txn_lines.select(file_day("file_name").alias("day")).distinct().dropna()
    return sorted(r.day for r in days.collect())


def keep_report(s: Screening, report: StoredReport) -> DataFrame:
    """Store the report of every batch; returns its rows."""
    rows = materialize(s.report(), "report")
    for day in _batches(s):
        report.replace(day, rows.where(F.col("report_dt") == F.lit(load_instant(day))))
    return rows


def report_to_database_local(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the fraud report batch by batch and return it as the next reader finds it.

    With the ``root`` of an earlier call, each batch delivered in ``folder`` replaces its old rows.
    """
    report = StoredReport(spark, root or work_root(spark, "stored-report"))
    keep_report(Screening(spark, folder), report)
    return report.read()


# The analysts' own rules --------------------------------------------------------

def _session_of_its_own(spark: SparkSession) -> SparkSession:
    """A session with the same settings, whose views don't replace those of the caller."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    return own


def _define_views(s: Screening, ledger: DataFrame, run: dt.datetime) -> None:
    """The four views that a rule may read, as they stand when a batch is screened."""
    ledger.where(F.col("create_dttm") == F.lit(run)).createOrReplaceTempView("transactions")
    s.owners.createOrReplaceTempView("v_clients_accounts_cards")
    for name, build in (("v_terminals", s.terminals()), ("v_passport_blacklist", s.blacklist())):
        current_versions(build.history, run).drop(
            "id", "deleted_flg", "end_dttm").createOrReplaceTempView(name)


def _own_hits(spark: SparkSession, rules: Mapping[str, str], run: dt.datetime) -> DataFrame:
    """What the rules find on the present views. As subqueries they can only read."""
    hits = spark.createDataFrame([], schemas.REPORT)
    for label, query in rules.items():
        found = spark.sql(f"SELECT event_dt, passport, fio, phone FROM (\n{query}\n)")
        hits = hits.union(found.select(
            F.col("event_dt").cast("timestamp_ntz"), *[F.col(c).cast("string") for c in ("passport", "fio", "phone")],
            F.lit(label), F.lit(run).cast("timestamp_ntz")))
    return hits


def own_rule_screening(spark: SparkSession, folder: str, rules: Mapping[str, str] = OWN_RULES,
                       root: str | None = None) -> DataFrame:
    """Screen every batch with rules written in SQL; returns their hits, kept beside the report's.

    A rule reads ``transactions`` (the batch's ledger rows), ``v_clients_accounts_cards``,
    ``v_terminals`` and ``v_passport_blacklist``, the last two as of the batch's run. If a
    rule is no valid query or lacks a column, nothing is screened or stored.
    """
    own = _session_of_its_own(spark)
    root = root or work_root(spark, "stored-report")
    s = Screening(own, folder)
    s.prepare()
    store = LedgerStore(own, work_root(own, "ledger"))
    store.load(s.lines)
    ledger = store.view().select(*schemas.LEDGER_COLUMNS)

    _define_views(s, ledger, DEFAULT_AS_OF)
    _own_hits(own, rules, DEFAULT_AS_OF)

    report = StoredReport(own, root)
    keep_report(s, report)
    for day in _batches(s):
        run = load_instant(day)
        _define_views(s, ledger, run)
        report.replace(day, _own_hits(own, rules, run), StoredReport.OWN)
    return StoredReport(spark, root).read(StoredReport.OWN)
