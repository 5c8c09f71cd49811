"""Rolling windows against brute force over small random payments made for the test."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.rolling import rolling_window

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
AGGREGATES = {
    "n": ("count", "always"), "total": ("sum", "amount"), "low": ("min", "amount"), "top": ("max", "amount"),
    "mean": ("avg", "amount"), "spread": ("stddev", "amount"), "devices": ("count_distinct", "device"),
    "places": ("count_distinct", "place"),
}


def brute_force(rows: list[tuple], days: int) -> list[tuple]:
    out = []
    for n, user, at, _, _, _ in rows:
        if user is None or at is None:
            continue
        seen = [r for r in rows if r[1] == user and r[2] and at - dt.timedelta(days=days) <= r[2] <= at]
        amounts = [r[3] for r in seen if r[3] is not None]
        out.append((n, len(seen), sum(amounts) if amounts else None, min(amounts, default=None), max(amounts, default=None),
                    float(sum(amounts) / len(amounts)) if amounts else None, statistics.stdev(map(float, amounts)) if len(amounts) > 1 else None,
                    len({r[4] for r in seen} - {None}), len({r[5] for r in seen})))
    return sorted(out)


@pytest.mark.parametrize("days", [1, 3, 30])
def test_any_aggregate(spark, days):
    draw = np.random.default_rng(days)
    rows = []
    for n in range(400):
        # Few distinct times, so that rows tie and fall exactly on the window's ends.
        at = START + dt.timedelta(hours=int(draw.integers(0, 24 * 90 // 12)) * 12, microseconds=int(draw.integers(0, 2)))
        rows.append((n, "ab"[int(draw.integers(2))] if n % 20 else None, at if n % 31 else None, Decimal(int(draw.integers(1, 99999))) / 100 if n % 7 else None,
                     f"d{draw.integers(6)}" if n % 9 else None, "xXyYz"[int(draw.integers(5))]))
    rows.append((400, "once", START - dt.timedelta(days=20_000), Decimal("500.01"), "d", "x"))
    df = spark.createDataFrame(rows, "n_row int, user string, at timestamp, amount decimal(18,2), device string, place string")
    df = df.withColumn("always", F.lit(1)).withColumn("top", F.lit("own"))
    got = rolling_window(df, "user", days, AGGREGATES, "at")
    assert got.columns == ["n_row", "user", "at", "amount", "device", "place", "always", *AGGREGATES]
    found = sorted(map(tuple, got.select("n_row", *AGGREGATES).collect()))
    for a, b in zip(found, brute_force(rows, days), strict=True):
        assert (*a[:5], *a[7:]) == (*b[:5], *b[7:])
        assert [x if x is None else float(x) for x in a[5:7]] == pytest.approx(b[5:7], abs=1e-6)


def test_empty_and_unknown(spark):
    df = spark.createDataFrame([], "user string, event_at timestamp, amount decimal(18,2), device string, place string, always int")
    assert rolling_window(df, "user", 7, AGGREGATES).count() == 0
    with pytest.raises(ValueError):
        rolling_window(df, "user", 7, {"x": ("median", "amount")})
    with pytest.raises(ValueError):
        rolling_window(df, "user", 0, {"x": ("sum", "amount")})
