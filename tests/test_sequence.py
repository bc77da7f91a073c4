"""The skew-splitting lag path equals a plain window (brute-force comparison)."""

from __future__ import annotations

import datetime as dt
import random

from cardscreen.operators.sequence import Lag, ordered_lags, split_hot_groups

LAGS = [Lag("p1", "v", 1), Lag("p2", "v", 2), Lag("p3", "v", 3), Lag("t3", "ts", 3)]


def _rows(spark):
    rnd = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        card = "HOT" if i % 3 else rnd.choice(["a", "b", None])
        ts = start + dt.timedelta(seconds=rnd.randrange(0, 86_400))
        rows.append((card, ts, f"{i:05d}", i))
    rows += [("HOT", start, "dup", 1)] * 5
    return spark.createDataFrame(rows, "card string, ts timestamp_ntz, tid string, v int")


def _lagged(df, split_rows):
    tagged, split = split_hot_groups(df, ["card"], "ts", split_rows)
    return ordered_lags(tagged, ["card"], ["ts", "tid", "v"], LAGS, split), split


def _bag(df):
    return sorted((tuple(r) for r in df.select("card", "ts", "tid", "v", "p1", "p2", "p3", "t3")
                   .collect()), key=repr)


def test_split_path_equals_plain_window(spark):
    df = _rows(spark)
    plain, split_plain = _lagged(df, 10**9)
    sliced, split_hot = _lagged(df, 17)
    assert not split_plain and split_hot
    assert _bag(sliced) == _bag(plain)
