"""Expressions over arrays that stay inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it as often as needed."""
    return F.transform(F.array(value), use)[0]


def _sums_before(lengths: Column, first: Column) -> Column:
    return F.aggregate(
        lengths, F.struct(first.cast("long").alias("at"), F.array().cast("array<long>").alias("sums")),
        lambda a, n: F.struct((a["at"] + n).alias("at"), F.concat(a["sums"], F.array(a["at"])).alias("sums")),
        lambda a: a["sums"])


def begins(lengths: Column) -> Column:
    """Where each element begins if elements of these lengths follow each other from 0.

    Appending copies an array, so the sums are made in runs of about the square root
    of their number, and the runs are joined.
    """
    def joined(runs: Column) -> Column:
        totals = F.transform(runs, lambda r: F.aggregate(r, F.lit(0).cast("long"), lambda a, n: a + n))
        return F.flatten(F.zip_with(runs, _sums_before(totals, F.lit(0)), _sums_before))

    def cut(n: Column) -> Column:
        run = F.greatest(F.ceil(F.sqrt(F.size(n))), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(n) - 1) / run).cast("int")),
                           lambda i: F.slice(n, i * run + 1, run))

    return bind(lengths, lambda n: F.when(F.size(n) > 0, bind(cut(n), joined)).otherwise(
        F.array().cast("array<long>")))
