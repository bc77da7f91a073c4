"""Previous-row values over ordered groups that stay balanced under skew.

The rules compare each transaction with the card's previous ones. A plain
``lag`` window puts every row of a card-batch into one task, and one card can
carry a large share of all lines. Groups above ``split_rows`` rows are
therefore cut into time slices of about ``split_rows`` rows each; the window
runs per slice, and the few rows a slice needs from before its start (at most
the largest lag offset) are carried in from the tails of the preceding
slices. Small groups form a single slice and take the plain window path.

The hot-group table holds at most ``N / split_rows`` rows for ``N`` input
rows, which is what bounds its broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPLIT_ROWS = 2_000_000
SLICE = "_slice"
HOT = "_hot"


@dataclass(frozen=True)
class Lag:
    """``out`` is ``column`` taken ``offset`` rows earlier in the group's order."""

    out: str
    column: str
    offset: int = 1


def hot_groups(df: DataFrame, group_cols: list[str], time_col: str,
               split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Groups with more than ``split_rows`` rows, with a slice width in microseconds.

    The count is a partial (map-side) aggregate, so only per-group counts
    cross the network. Slices are equal spans of time; their width targets
    ``split_rows`` rows each.
    """
    return wide_groups(df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_t0"), F.max(time_col).alias("_t1")), group_cols, split_rows)


def wide_groups(stats: DataFrame, group_cols: list[str], split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The same from the groups' row counts ``_n`` and first and last times ``_t0`` and ``_t1``."""
    span = F.timestamp_diff("MICROSECOND", F.col("_t0"), F.col("_t1"))
    return stats.where(F.col("_n") > F.lit(split_rows)).select(
        *group_cols, "_t0",
        F.greatest(F.lit(1).cast("long"),
                   (span.cast("double") * split_rows / F.col("_n")).cast("long")).alias("_width"))


def split_hot_groups(df: DataFrame, group_cols: list[str], time_col: str, split_rows: int = DEFAULT_SPLIT_ROWS,
                     hot_df: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """Tag rows with time slices; also say whether any group needed splitting.

    ``hot_df`` gives the groups to split if they are known (see :func:`wide_groups`).

    The hot-group table is brought to the driver (at most ``N / split_rows``
    rows) and broadcast back, so the tagging does not recompute the counts.
    When no group is hot, every row gets slice 0 and windows can skip the
    carry step altogether.
    """
    spark = df.sparkSession
    if hot_df is None:
        hot_df = hot_groups(df, group_cols, time_col, split_rows)
    hot = hot_df.collect()
    if not hot:
        return df.select("*", F.lit(0).cast("long").alias(SLICE), F.lit(False).alias(HOT)), False
    table = spark.createDataFrame(hot, hot_df.schema)
    return with_slices(df, table, group_cols, time_col), True


def with_slices(df: DataFrame, hot: DataFrame, group_cols: list[str], time_col: str) -> DataFrame:
    """Tag rows with their slice (0 for small groups) and whether the group is split."""
    h = hot.select(*[F.col(c).alias(f"_h_{c}") for c in group_cols], "_t0", "_width")
    on = reduce(lambda a, b: a & b, [df[c].eqNullSafe(h[f"_h_{c}"]) for c in group_cols])
    joined = df.join(F.broadcast(h), on, "left")
    offset = F.timestamp_diff("MICROSECOND", F.col("_t0"), F.col(time_col))
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.floor(offset / F.col("_width")), F.lit(0)).cast("long").alias(SLICE),
        F.col("_t0").isNotNull().alias(HOT))


def ordered_lags(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                 lags: list[Lag], carry: bool = True) -> DataFrame:
    """Add each ``Lag`` as a column, ordering every group by ``order_cols``.

    ``df`` must carry the slice tags of :func:`with_slices` computed on the
    same or a coarser grouping (slices only need to be ordered in time).
    With ``carry`` False (no group was split) this is a plain window.
    """
    if not carry:
        plain = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return df.select("*", *[F.lag(lag.column, lag.offset).over(plain).alias(lag.out)
                                for lag in lags])
    depth = max(lag.offset for lag in lags)
    carried = sorted({lag.column for lag in lags})
    within = Window.partitionBy(*group_cols, SLICE).orderBy(*order_cols)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = df.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_cnt"),
        *[F.lag(lag.column, lag.offset).over(within).alias(f"_in_{lag.out}") for lag in lags])

    tail_rows = base.where(F.col(HOT) & (F.col("_cnt") - F.col("_rn") < depth))
    tails = tail_rows.groupBy(*group_cols, SLICE).agg(
        F.sort_array(F.collect_list(F.struct("_rn", *carried))).alias("_tail"))
    before = Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(-depth, -1)
    carried_in = tails.select(
        *[F.col(c).alias(f"_c_{c}") for c in group_cols], F.col(SLICE).alias("_c_slice"),
        F.flatten(F.collect_list("_tail").over(before)).alias("_carry"))
    on = reduce(lambda a, b: a & b,
                [base[c].eqNullSafe(carried_in[f"_c_{c}"]) for c in group_cols]) & (
        base[SLICE] == carried_in["_c_slice"])
    joined = base.join(F.broadcast(carried_in), on, "left")

    outs = []
    for lag in lags:
        idx = F.size("_carry") - (F.lit(lag.offset) - F.col("_rn"))
        from_carry = F.when(F.col("_carry").isNotNull() & (idx >= 1),
                            F.try_element_at(F.col("_carry"), idx.cast("int"))[lag.column])
        outs.append(F.when(F.col("_rn") > lag.offset, F.col(f"_in_{lag.out}"))
                    .otherwise(from_carry).alias(lag.out))
    return joined.select(*[base[c] for c in df.columns], *outs)
