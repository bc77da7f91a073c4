"""Ledger parsing, validation, versioning and dense ids (all rows made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import lines
from cardscreen.operators import ledger as L
from cardscreen.schemas import OPEN_END

F1 = "transactions_01012024.txt"
F2 = "transactions_02012024.txt"


def _lines(spark):
    return lines(spark, [
        ("0001", "2024-01-01 10:00:00", "12,50", "C1", "PAYMENT", "SUCCESS", "T1", F1),
        ("0002", "2024-01-01 11:00:00", "12.50", "C1", "PAYMENT", "SUCCESS", "T1", F1),
        ("0002", "2024-01-01 11:00:00", "12.50", "C1", "PAYMENT", "SUCCESS", "T1", F1),
        ("0003", "2024-01-01 25:00:00", "1,00", "C1", "PAYMENT", "SUCCESS", "T1", F1),
        ("0004", "2024-01-01 12:00:00", "", "C1", "PAYMENT", "SUCCESS", "T1", F1),
        ("0005", "", "", "C1", "PAYMENT", "SUCCESS", "T1", F1),
        ("0001", "2024-01-01 10:00:00", "13,00", "C1", "PAYMENT", "SUCCESS", "T1", F2),
    ])


def test_validation_and_quarantine_split_every_line(spark):
    raw = _lines(spark)
    valid = L.valid_transactions(raw)
    bad = L.quarantine(raw)
    assert valid.count() + bad.count() == raw.count()
    assert sorted((r.transaction_id, r.reason) for r in bad.collect()) == [
        ("0003", "bad_date"), ("0004", "bad_amount"), ("0005", "bad_date")]
    first = valid.where("transaction_id = '0001' and batch_date = '2024-01-01'").first()
    assert first.amount == Decimal("12.50")
    assert first.create_dttm == dt.datetime(2024, 1, 2)


def test_redelivery_closes_earlier_rows(spark):
    ledger = L.ledger_rows(L.valid_transactions(_lines(spark)))
    got = sorted((r.transaction_id, r.batch_date.day, r.update_dttm) for r in ledger.collect())
    assert got == [
        ("0001", 1, dt.datetime(2024, 1, 2, 23, 59, 59)),
        ("0001", 2, OPEN_END),
        ("0002", 1, OPEN_END),
        ("0002", 1, OPEN_END),
    ]
    current = L.current_rows(L.valid_transactions(_lines(spark)))
    assert sorted((r.transaction_id, r.amount) for r in current.collect()) == [
        ("0001", Decimal("13.00")), ("0002", Decimal("12.50")), ("0002", Decimal("12.50"))]


def test_dense_ids_grow_by_batch(spark):
    df = spark.range(0, 500).selectExpr(
        "cast(id as string) as transaction_id",
        "date_add(date'2024-01-01', cast(id % 3 as int)) as batch_date").repartition(7)
    numbered, counts = L.assign_dense_ids(df, "batch_date", start=10)
    rows = numbered.collect()
    ids = sorted(r.id for r in rows)
    assert ids == list(range(11, 511))
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_date, []).append(r.id)
    ordered = [by_batch[d] for d in sorted(by_batch)]
    assert all(max(a) < min(b) for a, b in zip(ordered, ordered[1:]))
    assert sum(counts.values()) == 500
