"""Small hand-built inputs for the golden cases (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen import schemas

DAY = dt.date(2024, 1, 1)
OPEN = schemas.OPEN_END


def lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Delivered lines: (id, date text, amount text, card, type, result, terminal, file)."""
    return spark.createDataFrame(rows, schemas.TXN_LINE)


def owners(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = ["card_num", "account", "account_valid_to", "create_dt", "update_dt", "client",
            "full_name", "date_of_birth", "passport_num", "passport_valid_to", "phone"]
    schema = ("card_num string, account string, account_valid_to date, create_dt date, "
              "update_dt date, client string, full_name string, date_of_birth date, "
              "passport_num string, passport_valid_to date, phone string")
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def screening(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Ledger rows: (id, timestamp, amount, card, type, result, terminal, batch day), one file a day."""
    schema = ("transaction_id string, transaction_date timestamp_ntz, amount decimal(18,2), "
              "card_num string, oper_type string, oper_result string, terminal string, "
              "batch_date date")
    fixed = [(r[0], r[1], None if r[2] is None else Decimal(str(r[2])), *r[3:]) for r in rows]
    return spark.createDataFrame(fixed, schema).withColumn(
        "file_name", F.date_format("batch_date", "'transactions_'ddMMyyyy'.txt'"))


def terminal_history(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Live terminal versions: (terminal_id, city), open since the epoch."""
    schema = ("id long, terminal_id string, terminal_type string, terminal_city string, "
              "terminal_address string, deleted_flg int, start_dttm timestamp_ntz, "
              "end_dttm timestamp_ntz")
    start = dt.datetime(2000, 1, 1)
    return spark.createDataFrame(
        [(i, t, "POS", c, "addr", 0, start, OPEN) for i, (t, c) in enumerate(rows, 1)], schema)


def empty_blacklist(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id long, passport string, date date, deleted_flg int, "
                                     "start_dttm timestamp_ntz, end_dttm timestamp_ntz")


def at(minutes: float, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(10)) + dt.timedelta(minutes=minutes)


def collect(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*cols).collect())


def col(name: str):
    return F.col(name)
