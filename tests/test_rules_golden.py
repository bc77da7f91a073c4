"""Golden cases of the five fraud rules on hand-built rows (all values made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import DAY, at, empty_blacklist, owners, screening, terminal_history
from cardscreen import schemas
from cardscreen.operators import rules

TYPES = {"P": "PAYMENT", "W": "WITHDRAW", "D": "DEPOSIT"}
RESULTS = {"R": "REJECT", "S": "SUCCESS"}

LADDER_CASES = [
    # name, minutes, amounts, types, results, hits rising, hits falling
    ("rising", [0, 2, 4, 6, 8], [10, 20, 30, 40, 50], "PPPPP", "RRRRS", [8], []),
    ("falling", [0, 2, 4, 6, 8], [50, 40, 30, 20, 10], "PPPPP", "RRRRS", [], [8]),
    ("only four rows", [0, 2, 4, 6], [10, 20, 30, 40], "PPPP", "RRRS", [], []),
    ("exactly 20 minutes", [0, 300, 305, 310, 320], [10, 20, 30, 40, 50], "PPPPP", "SRRRS",
     [320], []),
    ("21 minutes", [0, 300, 305, 310, 321], [10, 20, 30, 40, 50], "PPPPP", "SRRRS", [], []),
    ("two successes", [0, 2, 4, 6, 8], [10, 20, 30, 40, 50], "PPPPP", "RRSRS", [], []),
    ("deposit ignored", [0, 2, 4, 5, 6, 8], [10, 20, 30, 1, 40, 50], "PPPDPP", "RRRSRS", [8], []),
    ("interleaved types", [0, 1, 2, 3, 4, 5], [10, 500, 20, 600, 30, 700], "PWPWPW", "RRRRRS",
     [5], []),
    ("equal amounts", [0, 2, 4, 6, 8], [10, 20, 20, 40, 50], "PPPPP", "RRRRS", [], []),
]


def _ladder_rows(spark, minutes, amounts, types, results, card="C1"):
    return screening(spark, [
        (f"{i:04d}", at(m), amt, card, TYPES[t], RESULTS[r], "T1", DAY)
        for i, (m, amt, t, r) in enumerate(zip(minutes, amounts, types, results))])


def _hit_minutes(report):
    start = at(0)
    return sorted(int((r.event_dt - start).total_seconds() // 60) for r in report.collect())


@pytest.mark.parametrize("case", LADDER_CASES, ids=[c[0] for c in LADDER_CASES])
@pytest.mark.parametrize("direction", ["rising", "falling"])
def test_amount_ladder(spark, case, direction):
    _, minutes, amounts, types, results, rising, falling = case
    rows = rules.screening_rows(_ladder_rows(spark, minutes, amounts, types, results))
    tagged, split = rules.sliced(rows)
    own = owners(spark, [{"card_num": "C1", "passport_num": "P1", "full_name": "A B C"}])
    report = rules.fraud_amount_ladder(tagged, own, direction, carry=split)
    assert _hit_minutes(report) == (rising if direction == "rising" else falling)


def _hop_report(spark, events, card="C1", batches=None, known=("C1",)):
    cities = {"X": "T_X", "Y": "T_Y", "?": "T_UNKNOWN"}
    rows = screening(spark, [
        (f"{i:04d}", dt.datetime.combine(DAY, dt.time(10)) + dt.timedelta(seconds=s),
         10, card, "PAYMENT", "SUCCESS", cities[c], (batches or {}).get(i, DAY))
        for i, (c, s) in enumerate(events)])
    terms = terminal_history(spark, [("T_X", "Xcity"), ("T_Y", "Ycity")])
    own = owners(spark, [{"card_num": k, "passport_num": "P1", "full_name": "A B C",
                          "phone": "1"} for k in known])
    tagged, split = rules.sliced(rules.screening_rows(rows))
    return rules.fraud_city_hop(rules.with_terminal(tagged, terms), own, carry=split)


def _hop_seconds(report):
    start = dt.datetime.combine(DAY, dt.time(10))
    return sorted(int((r.event_dt - start).total_seconds()) for r in report.collect())


@pytest.mark.parametrize("events, hits", [
    ([("X", 0), ("Y", 3600)], [3600]),
    ([("X", 0), ("Y", 3601)], []),
    ([("X", 0), ("Y", 60), ("X", 120)], [60, 120]),
    ([("X", 0), ("Y", 60), ("Y", 120)], [60]),
    ([("X", 0), ("?", 60), ("Y", 120)], []),
])
def test_city_hop(spark, events, hits):
    assert _hop_seconds(_hop_report(spark, events)) == hits


def test_city_hop_needs_one_batch(spark):
    report = _hop_report(spark, [("X", 0), ("Y", 60)], batches={1: DAY + dt.timedelta(days=1)})
    assert report.count() == 0


def test_city_hop_unknown_card_reports_null_identity(spark):
    report = _hop_report(spark, [("X", 0), ("Y", 60)], card="C9")
    rows = report.collect()
    assert [(r.passport, r.fio, r.phone) for r in rows] == [(None, None, None)]


def _owner_rule_rows(spark, stamps):
    return rules.card_day_firsts(rules.screening_rows(screening(spark, [
        (f"{i:04d}", ts, 10, card, "PAYMENT", res, "T1", ts.date())
        for i, (ts, card, res) in enumerate(stamps)])))


def test_expired_passport_boundaries(spark):
    jan2, jan3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    own = owners(spark, [
        {"card_num": "C1", "passport_num": "P1", "full_name": "A B ", "passport_valid_to": jan2},
        {"card_num": "C2", "passport_num": "P1", "full_name": "A B ", "passport_valid_to": jan2},
        {"card_num": "C3", "passport_num": "P3", "full_name": "N N N"},
    ])
    days = _owner_rule_rows(spark, [
        (dt.datetime(2024, 1, 2, 23, 59, 59), "C1", "SUCCESS"),
        (dt.datetime(2024, 1, 3, 9, 0), "C1", "REJECT"),
        (dt.datetime(2024, 1, 3, 10, 0), "C2", "SUCCESS"),
        (dt.datetime(2024, 1, 3, 11, 0), "C3", "SUCCESS"),
        (dt.datetime(2024, 1, 3, 12, 0), "C9", "SUCCESS"),
    ])
    rows = rules.fraud_expired_passport(days, own).collect()
    assert [(r.event_dt, r.passport, r.fio, r.event_type) for r in rows] == [
        (dt.datetime(2024, 1, 3, 9, 0), "P1", "A B ", schemas.LABEL_EXPIRED_PASSPORT)]
    assert rows[0].report_dt == dt.datetime.combine(jan3 + dt.timedelta(days=1), dt.time())


@pytest.mark.parametrize("when, expected", [
    ("on_or_before", [1, 2]), ("on_or_after", [2, 3])])
def test_blacklist_direction(spark, when, expected):
    own = owners(spark, [{"card_num": f"C{d}", "passport_num": f"P{d}", "full_name": "x"}
                         for d in (1, 2, 3)])
    listed = dt.date(2024, 1, 2)
    bl = spark.createDataFrame(
        [(d, f"P{d}", listed, 0, dt.datetime(2000, 1, 1), schemas.OPEN_END) for d in (1, 2, 3)],
        "id long, passport string, date date, deleted_flg int, start_dttm timestamp_ntz, "
        "end_dttm timestamp_ntz")
    days = _owner_rule_rows(spark, [(dt.datetime(2024, 1, d, 12), f"C{d}", "SUCCESS")
                                    for d in (1, 2, 3)])
    hits = rules.fraud_blacklisted_passport(days, own, bl, when).collect()
    assert sorted(int(r.passport[1:]) for r in hits) == expected


def test_removed_passport_is_not_listed(spark):
    own = owners(spark, [{"card_num": "C1", "passport_num": "P1", "full_name": "x"}])
    run = dt.datetime(2024, 1, 2)
    bl = spark.createDataFrame(
        [(1, "P1", dt.date(2024, 1, 5), 0, dt.datetime(2000, 1, 1),
          run - dt.timedelta(days=1, seconds=1)),
         (2, "P1", dt.date(2024, 1, 5), 1, run - dt.timedelta(days=1), schemas.OPEN_END)],
        "id long, passport string, date date, deleted_flg int, start_dttm timestamp_ntz, "
        "end_dttm timestamp_ntz")
    days = _owner_rule_rows(spark, [(dt.datetime(2024, 1, 1, 12), "C1", "SUCCESS")])
    assert rules.fraud_blacklisted_passport(days, own, bl).count() == 0


def test_report_is_bag_union_of_rules(spark):
    rows = _ladder_rows(spark, [0, 2, 4, 6, 8], [10, 20, 30, 40, 50], "PPPPP", "RRRRS")
    own = owners(spark, [{"card_num": "C1", "passport_num": "P1", "full_name": "A B C",
                          "passport_valid_to": dt.date(2023, 12, 31)}])
    terms = terminal_history(spark, [("T1", "Xcity")])
    report = rules.fraud_report(rows, own, terms, empty_blacklist(spark))
    labels = sorted(r.event_type for r in report.collect())
    assert labels == sorted([schemas.LABEL_EXPIRED_PASSPORT, schemas.LABEL_AMOUNT_LADDER])


def test_two_files_of_one_day_are_screened_apart(spark):
    rows = screening(spark, [
        ("1", at(0), 10, "c1", "PAYMENT", "SUCCESS", "T1", DAY),
        ("2", at(5), 10, "c1", "PAYMENT", "SUCCESS", "T2", DAY)])
    terms = terminal_history(spark, [("T1", "Omsk"), ("T2", "Tomsk")])
    own = owners(spark, [dict(card_num="c1", full_name="A B", passport_num="1", phone="2",
                              passport_valid_to=dt.date(2020, 1, 1), account_valid_to=dt.date(2030, 1, 1))])

    def labels(txns):
        report = rules.fraud_report(txns, own, terms, empty_blacklist(spark))
        return sorted(r.event_type for r in report.collect())

    apart = rows.withColumn("file_name", F.concat("transaction_id", F.lit("_01012024.txt")))
    assert labels(rows) == sorted([schemas.LABEL_EXPIRED_PASSPORT, schemas.LABEL_CITY_HOP])
    assert labels(apart) == [schemas.LABEL_EXPIRED_PASSPORT] * 2
