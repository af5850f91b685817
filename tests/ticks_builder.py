"""Build small tick tables in memory for tests."""

from __future__ import annotations

import datetime as dt

from tickcast.schemas import TRADE_TICKS

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def tick_rows(prices, symbol="A", seq0=1, step_ms=1000, start=START):
    """One row per price, one second apart, seq increasing."""
    rows = []
    for i, p in enumerate(prices):
        ts = start + dt.timedelta(milliseconds=i * step_ms)
        rows.append((seq0 + i, symbol, float(p), 1.0, ts, ts))
    return rows


def ticks_frame(spark, rows):
    return spark.createDataFrame(rows, TRADE_TICKS)
