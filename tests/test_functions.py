"""Column functions: names, parsing, file days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardscreen.functions import file_day, full_name, parse_amount, parse_timestamp


def test_full_name_keeps_spaces(spark):
    df = spark.createDataFrame([("A", "B", None), (None, None, None), ("A ", "B", "C")],
                               "l string, f string, p string")
    got = [r[0] for r in df.select(full_name("l", "f", "p")).collect()]
    assert got == ["A B ", "  ", "A  B C"]


def test_parse_amount_comma_or_dot(spark):
    df = spark.createDataFrame([("12,50",), ("12.50",), ("",), (None,), ("abc",), ("1,005",)],
                               "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [Decimal("12.50"), Decimal("12.50"), None, None, None, Decimal("1.01")]


def test_parse_timestamp_strict_shape(spark):
    df = spark.createDataFrame(
        [("2024-05-06 10:11:12",), ("2024-05-32 10:00:00",), ("24:61:00",), ("2024-05-06",),
         ("0000-00-00 00:00:00",), ("",), (None,), ("2024-02-29 23:59:59",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [dt.datetime(2024, 5, 6, 10, 11, 12), None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_file_day(spark):
    df = spark.createDataFrame([("transactions_06052024.txt",), ("terminals_31122023.xlsx",),
                                ("no_day.txt",)], "n string")
    got = [r[0] for r in df.select(file_day("n")).collect()]
    assert got == [dt.date(2024, 5, 6), dt.date(2023, 12, 31), None]
