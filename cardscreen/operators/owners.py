"""Card owners: card, account and client in one row.

The master tables carry no declared keys, so joins follow bag semantics: a
card whose account appears twice gives two owner rows. Cards, accounts and
clients without a partner are kept (full outer joins), so orphans stay
visible to the data-quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.functions import full_name

OWNER_COLUMNS = [
    "card_num", "account", "account_valid_to", "create_dt", "update_dt", "client",
    "full_name", "date_of_birth", "passport_num", "passport_valid_to", "phone",
]


def full_names(clients: DataFrame) -> DataFrame:
    """Each client row with its printed full name."""
    return clients.select("client_id", full_name().alias("full_name"))


def card_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Cards full-outer-joined to accounts, then to clients.

    Keys compare as exact text and NULL keys match nothing. When a caller
    filters on owner columns (as the rules do), Catalyst turns these outer
    joins into left or inner joins by itself.
    """
    c = cards.select(
        "card_num", F.col("account").alias("card_account"), "create_dt", "update_dt")
    a = accounts.select(
        F.col("account").alias("acc_account"), F.col("valid_to").alias("account_valid_to"),
        "client")
    cl = clients.select(
        "client_id", "last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
        "passport_valid_to", "phone")
    ca = c.join(a, c.card_account == a.acc_account, "full")
    cac = ca.join(cl, ca.client == cl.client_id, "full")
    return cac.select(
        "card_num",
        F.col("card_account").alias("account"),
        "account_valid_to",
        "create_dt",
        "update_dt",
        "client",
        full_name().alias("full_name"),
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    )


def card_identity(owners: DataFrame) -> DataFrame:
    """The owner columns the report prints, keyed by card; cards only."""
    return owners.where(F.col("card_num").isNotNull()).select(
        "card_num", F.col("passport_num").alias("passport"), F.col("full_name").alias("fio"),
        "phone")
