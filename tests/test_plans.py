"""Plan checks: no cartesian product, no Python UDF in the rules, pushdown at the scan."""

from __future__ import annotations

import re

from cardscreen.operators import rules
from cardscreen.operators.ledger import valid_transactions
from cardscreen.plans import ledger_jobs
from cardscreen.plans.week import Screening


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_cartesian_or_python(spark, small):
    plan = _plan(Screening(spark, small).report())
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_screening_scan_prunes_columns(spark, small):
    # Only tables of fewer files than cores are spread by all their columns first; this is the plan of the others.
    lines = Screening(spark, small).inputs.txn_lines
    plan = _plan(rules.card_day_firsts(rules.screening_rows(valid_transactions(lines))))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert scans and all(set(re.findall(r"(\w+)#", scan)) == {
        "transaction_date", "amount", "card_num", "file_name"} for scan in scans), scans
    assert "terminal_city" not in plan


def test_distinct_card_estimates_keep_no_fixed_buffer_per_terminal(spark, small):
    df = ledger_jobs.approx_distinct_cards_per_terminal(spark, small)
    assert "ObjectHashAggregate" in _plan(df)
    exact = {(r.terminal, r.txn_day): r.card_count for r in ledger_jobs.terminal_daily_volume(spark, small).collect()}
    got = {(r.terminal, r.txn_day): r.approx_cards for r in df.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
