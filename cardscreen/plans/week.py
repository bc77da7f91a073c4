"""Shared building blocks of the batch jobs over a folder of inputs.

A :class:`Screening` holds the lazily built frames most jobs start from: the
typed ledger, the two histories, the card owners and the fraud report over
every delivered batch. Frames are built once per object, so a job that needs
several of them does not rebuild the histories.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.operators import ledger as L
from cardscreen.operators import rules
from cardscreen.operators.owners import card_owners
from cardscreen.operators.sequence import DEFAULT_SPLIT_ROWS
from cardscreen.plans.histories import BLACKLIST, TERMINALS, HistoryBuild, build_history
from cardscreen.plans.store import materialize
from cardscreen.sources.tables import Inputs, spread

# End of the business week covered by the inputs' default parameters.
DEFAULT_AS_OF = dt.datetime(2024, 5, 13, 0, 0, 0)


class Screening:
    """Frames derived from one folder of inputs."""

    def __init__(self, spark: SparkSession, folder: str, split_rows: int = DEFAULT_SPLIT_ROWS):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.split_rows = split_rows
        self._lock = threading.Lock()
        self._valid_stored = False

    @cached_property
    def lines(self) -> DataFrame:
        return spread(self.inputs.txn_lines)

    @cached_property
    def valid(self) -> DataFrame:
        """Valid lines, typed, with batch day and load time (``create_dttm``).

        A plan over the delivered lines; :meth:`prepare` replaces it with the
        parsed rows written to the shared checkpoint folder when several jobs
        will read it.
        """
        return L.valid_transactions(self.lines)

    def store_valid(self) -> DataFrame:
        """Parse once and write the valid rows, so every later use reads typed columns."""
        with self._lock:
            if not self._valid_stored:
                self.__dict__["valid"] = materialize(L.valid_transactions(self.lines), "valid")
                self._valid_stored = True
        return self.valid

    def with_inputs(self, inputs: Inputs) -> Screening:
        """The same ledger and owners against the snapshots of other inputs."""
        other = Screening(self.spark, self.inputs.folder, self.split_rows)
        other.inputs = inputs
        other.__dict__.update(valid=self.store_valid(), owners=self.owners, _valid_stored=True)
        return other

    @cached_property
    def ledger(self) -> DataFrame:
        """Ledger rows without ids: valid lines with ``update_dttm`` and ``fraud_processed``."""
        return L.ledger_rows(self.valid)

    @cached_property
    def current(self) -> DataFrame:
        """Open ledger rows (latest delivery of each id)."""
        return L.current_rows(self.valid)

    @cached_property
    def owners(self) -> DataFrame:
        """Card owners, written once to the shared checkpoint folder and read back."""
        i = self.inputs
        return materialize(card_owners(i.cards, i.accounts, i.clients), "owners")

    def blacklist(self, null_safe: bool = False) -> HistoryBuild:
        return self._history("blacklist", null_safe)

    def terminals(self, null_safe: bool = False) -> HistoryBuild:
        return self._history("terminals", null_safe)

    def _history(self, which: str, null_safe: bool) -> HistoryBuild:
        cache = self.__dict__.setdefault("_histories", {})
        key = (which, null_safe)
        with self._lock:
            if key in cache:
                return cache[key]
        if key not in cache:
            feed, snaps = ((BLACKLIST, self.inputs.blacklist_snapshots) if which == "blacklist"
                           else (TERMINALS, self.inputs.terminal_snapshots))
            cache[key] = build_history(snaps, feed, null_safe)
        return cache[key]

    @cached_property
    def screening_rows(self) -> DataFrame:
        return rules.screening_rows(self.valid)

    def prepare(self) -> None:
        """Build the independent inputs of the report concurrently.

        The two histories, the owners and the parsed ledger do not depend on
        each other; building them from parallel driver threads lets Spark run
        their jobs side by side instead of one after another.
        """
        tasks = [lambda: self.blacklist(), lambda: self.terminals(), lambda: self.owners,
                 self.store_valid]
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            for f in [pool.submit(t) for t in tasks]:
                f.result()

    def report(self, blacklist_when: str = "on_or_before", ladder_direction: str = "rising"
               ) -> DataFrame:
        """The fraud report of every batch, each screened as of its own run."""
        self.prepare()
        return rules.fraud_report(
            self.valid, self.owners, self.terminals().history, self.blacklist().history,
            self.split_rows, blacklist_when, ladder_direction)

    def with_run_city(self) -> DataFrame:
        """Screening rows with terminal attributes live at their batch's run."""
        return rules.with_terminal(self.screening_rows, self.terminals().history)

    def card_days(self) -> DataFrame:
        return rules.card_day_firsts(self.screening_rows)


def as_timestamp(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")
