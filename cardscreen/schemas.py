"""Declared schemas, sentinels and report labels of the card-screening warehouse.

Every table the jobs read or write has its schema here, so loaders never infer
types. Identifiers (cards, accounts, clients, passports, transaction ids) are
kept as text: accounts have 20 digits and ids carry leading zeros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# End of an open version in history tables and of an open ledger row.
OPEN_END = dt.datetime(5999, 12, 31, 23, 59, 59)
OPEN_END_SQL = "TIMESTAMP_NTZ '5999-12-31 23:59:59'"

# Operation codes the rules test for.
DEPOSIT = "DEPOSIT"
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Report labels, one per fraud rule, as the report prints them:
# expired passport, blacklisted passport, contract not in force,
# different cities within one hour, four decreasing transactions with one
# successful within 20 minutes (the rule actually matches rising amounts).
LABEL_EXPIRED_PASSPORT = "просроченный паспорт"
LABEL_BLACKLISTED_PASSPORT = "заблокированный паспорт"
LABEL_EXPIRED_ACCOUNT = "не действующий договор"
LABEL_CITY_HOP = "в разных городах в течение одного часа"
LABEL_AMOUNT_LADDER = "4 убывающие транзакции с одной успешной в течение 20 минут"

RULE_LABELS = {
    "expired_passport": LABEL_EXPIRED_PASSPORT,
    "blacklisted": LABEL_BLACKLISTED_PASSPORT,
    "expired_account": LABEL_EXPIRED_ACCOUNT,
    "city_hop": LABEL_CITY_HOP,
    "amount_ladder": LABEL_AMOUNT_LADDER,
}

# Kinds of delivered files.
KIND_TRANSACTIONS = "transactions"
KIND_BLACKLIST = "passport_blacklist"
KIND_TERMINALS = "terminals"

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLIENTS = _struct(
    ("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
    ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D),
    ("phone", S), ("create_dt", D), ("update_dt", D),
)
ACCOUNTS = _struct(
    ("account", S), ("valid_to", D), ("client", S), ("create_dt", D), ("update_dt", D),
)
CARDS = _struct(("card_num", S), ("account", S), ("create_dt", D), ("update_dt", D))

MASTER_SCHEMAS = {"bank_clients": CLIENTS, "bank_accounts": ACCOUNTS, "bank_cards": CARDS}

# Daily full snapshots as delivered (one row per spreadsheet row), plus the
# delivering file's name and business day.
BLACKLIST_SNAPSHOT = _struct(("date", D), ("passport", S), ("file_name", S), ("snapshot_date", D))
TERMINAL_SNAPSHOT = _struct(
    ("terminal_id", S), ("terminal_type", S), ("terminal_city", S), ("terminal_address", S),
    ("file_name", S), ("snapshot_date", D),
)

# History keys and value columns of the two snapshot feeds.
BLACKLIST_KEYS = ["passport"]
BLACKLIST_VALUES = ["date"]
BLACKLIST_REQUIRED = ["date"]
TERMINAL_KEYS = ["terminal_id"]
TERMINAL_VALUES = ["terminal_type", "terminal_city", "terminal_address"]
TERMINAL_REQUIRED: list[str] = []

# Transaction file lines as delivered: every field is text.
TXN_FIELDS = [
    "transaction_id", "transaction_date", "amount", "card_num",
    "oper_type", "oper_result", "terminal",
]
TXN_LINE = _struct(*[(c, S) for c in TXN_FIELDS], ("file_name", S))

# Typed transaction columns of the ledger.
TXN_TYPED = _struct(
    ("transaction_id", S), ("transaction_date", TS), ("amount", AMOUNT), ("card_num", S),
    ("oper_type", S), ("oper_result", S), ("terminal", S),
)

LEDGER_COLUMNS = [
    "id", "transaction_id", "transaction_date", "amount", "card_num", "oper_type",
    "oper_result", "terminal", "create_dttm", "update_dttm", "fraud_processed",
]

REPORT = _struct(
    ("event_dt", TS), ("passport", S), ("fio", S), ("phone", S), ("event_type", S),
    ("report_dt", TS),
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]

HISTORY_SYSTEM_COLUMNS = ["deleted_flg", "start_dttm", "end_dttm"]
