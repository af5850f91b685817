"""Rolling windows on hand-sized series, chunk boundaries, and window laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.ticks_builder import START, tick_rows, ticks_frame
from tickcast.operators.arima import yule_walker_forecast
from tickcast.operators.ticks import ordered_ticks
from tickcast.operators.windows import trailing_windows
from tickcast.plans.ticks import ticks_for_day
from tickcast.sources.tables import read_table

WARMUP_PRICES = [100, 101, 99, 102, 102, 103, 101, 104, 105, 103, 106, 107]
WARMUP_VOLS = [0.0, 0.0, 0.014975, 0.020490, 0.017974, 0.016191, 0.017576, 0.018924, 0.017751, 0.018532,
               0.019165, 0.018301]
WARMUP_YULE_WALKER = {10: 103.400867, 11: 105.694829, 12: 106.665396}


def _by_k(df, col):
    return {r["k"]: r[col] for r in df.select("k", col).collect()}


def test_warmup_volatility_and_yule_walker(spark):
    numbered = ordered_ticks(ticks_frame(spark, tick_rows(WARMUP_PRICES)))
    vols = _by_k(trailing_windows(numbered, features=["realized_volatility"]), "realized_volatility")
    assert [vols[k] for k in range(1, 13)] == pytest.approx(WARMUP_VOLS, abs=1e-12)
    preds = _by_k(yule_walker_forecast(numbered), "arima_pred")
    for k in range(1, 10):
        assert preds[k] == 0.0
    for k, want in WARMUP_YULE_WALKER.items():
        assert preds[k] == pytest.approx(want, abs=1e-6)


def test_eviction_at_tick_101(spark):
    prices = [200] + [100] * 100
    numbered = ordered_ticks(ticks_frame(spark, tick_rows(prices)))
    vols = _by_k(trailing_windows(numbered, features=["realized_volatility"]), "realized_volatility")
    assert vols[3] == pytest.approx(0.346574, abs=1e-12)
    assert vols[99] == pytest.approx(0.069660, abs=1e-12)
    assert vols[100] == pytest.approx(0.069311, abs=1e-12)
    assert vols[101] == 0.0
    preds = _by_k(yule_walker_forecast(numbered), "arima_pred")
    assert preds[101] == 100.0


def test_copies_and_invalid_rows_do_not_enter_windows(spark):
    rows = tick_rows([10, 11, 12, 13])
    rows.append(rows[1])  # a whole copy of seq 2
    bad = [(100, "A", float("nan"), 1.0, START, START), (101, "A", 0.0, 1.0, START, START),
           (102, "A", 5.0, float("inf"), START, START), (103, None, 5.0, 1.0, START, START),
           (104, "A", 5.0, 1.0, None, START)]
    numbered = ordered_ticks(ticks_frame(spark, rows + bad))
    out = trailing_windows(numbered, features=["prices"]).orderBy("k").collect()
    assert [r["seq"] for r in out] == [1, 2, 3, 4]
    assert out[-1]["prices"] == [10.0, 11.0, 12.0, 13.0]


def test_order_is_timestamp_then_seq(spark):
    t = START
    rows = [(5, "A", 1.0, 1.0, t, t), (3, "A", 2.0, 1.0, t, t),
            (1, "A", 3.0, 1.0, t + dt.timedelta(seconds=1), t)]
    numbered = ordered_ticks(ticks_frame(spark, rows))
    assert [r["seq"] for r in numbered.orderBy("k").collect()] == [3, 5, 1]


@pytest.mark.parametrize("chunk_rows", [200, 250, 397])
def test_chunk_size_does_not_change_windows(spark, sf_mid, chunk_rows):
    numbered = ordered_ticks(read_table(spark, sf_mid, "trade_ticks"), bucket_unit="minute")
    features = ["log_return", "realized_volatility", "prices", "vols"]
    small = trailing_windows(numbered, features=features, chunk_rows=chunk_rows)
    whole = trailing_windows(numbered, features=features)
    cols = ["seq", "k", "log_return", "realized_volatility", "prices", "vols"]
    assert small.select(*cols).exceptAll(whole.select(*cols)).count() == 0
    assert whole.select(*cols).exceptAll(small.select(*cols)).count() == 0


def test_scaling_prices_keeps_volatility(spark):
    rng = np.random.default_rng(0)
    prices = list(100 * np.exp(np.cumsum(rng.normal(scale=0.01, size=150))))
    base = trailing_windows(ordered_ticks(ticks_frame(spark, tick_rows(prices))), features=["realized_volatility"])
    scaled = trailing_windows(ordered_ticks(ticks_frame(spark, tick_rows([p * 8.0 for p in prices]))),
                              features=["realized_volatility"])
    a = _by_k(base, "realized_volatility")
    b = _by_k(scaled, "realized_volatility")
    assert all(abs(a[k] - b[k]) <= 1e-6 + 1e-12 for k in a)


def test_symbols_do_not_affect_each_other(spark):
    a = tick_rows([10, 11, 9, 12, 13], symbol="A")
    b = tick_rows([50, 40, 45], symbol="B", seq0=100)
    both = trailing_windows(ordered_ticks(ticks_frame(spark, a + b)), features=["realized_volatility", "prices"])
    alone = trailing_windows(ordered_ticks(ticks_frame(spark, a)), features=["realized_volatility", "prices"])
    cols = ["seq", "k", "realized_volatility", "prices"]
    assert both.where(F.col("symbol") == "A").select(*cols).exceptAll(alone.select(*cols)).count() == 0


def test_yule_walker_matches_dense_solve(spark, sf_mid):
    numbered = ordered_ticks(read_table(spark, sf_mid, "trade_ticks").where(F.col("symbol") == "ORBX:KTHUSD"))
    rows = yule_walker_forecast(numbered).orderBy("k").collect()
    p = np.array([r["price"] for r in rows])
    for r in rows[::37]:
        k = r["k"]
        if k < 10:
            assert r["arima_pred"] == 0.0
            continue
        w = p[max(0, k - 100):k]
        d = np.diff(w)
        m = len(d)
        acov = [sum(d[t] * d[t - j] for t in range(j, m)) for j in range(6)]
        if acov[0] == 0:
            assert r["arima_pred"] == w[-1]
            continue
        mat = np.array([[acov[abs(i - j)] for j in range(5)] for i in range(5)])
        phi = np.linalg.solve(mat, np.array(acov[1:6]))
        want = w[-1] + sum(phi[j] * d[m - 1 - j] for j in range(5))
        assert r["arima_pred"] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_day_windows_reach_into_earlier_days(spark):
    # 150 ticks one minute apart from 22:00 on the day before, crossing midnight.
    start = dt.datetime(2026, 3, 4, 22, tzinfo=dt.timezone.utc)
    rows = tick_rows([100 + (i % 7) for i in range(300)], step_ms=60_000, start=start)
    ticks = ticks_frame(spark, rows)
    day = trailing_windows(ticks_for_day(ticks, "2026-03-05", history=198), features=["realized_volatility", "vols"])
    whole = trailing_windows(ordered_ticks(ticks), features=["realized_volatility", "vols"])
    cols = ["seq", "k", "realized_volatility", "vols"]
    on_day = whole.where(F.col("timestamp") >= F.lit(dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)))
    got = day.where("_on_day").select(*cols)
    assert got.count() == on_day.count() > 0
    assert got.exceptAll(on_day.select(*cols)).count() == 0


def test_heavy_hours_are_ranked_by_second(spark):
    # 600 ticks inside one hour, with a bucket budget of 100 rows, so that hour is split
    # into seconds; ordinals and windows must not change.
    rows = tick_rows([100 + (i % 11) * 0.5 for i in range(600)], step_ms=250)
    ticks = ticks_frame(spark, rows)
    fine = trailing_windows(ordered_ticks(ticks, max_bucket_rows=100), features=["realized_volatility", "vols"])
    coarse = trailing_windows(ordered_ticks(ticks), features=["realized_volatility", "vols"])
    cols = ["seq", "k", "realized_volatility", "vols"]
    assert fine.count() == 600
    assert fine.select(*cols).exceptAll(coarse.select(*cols)).count() == 0


def test_late_rows_with_split_heavy_hours(spark):
    from tickcast.operators.lateness import late_rows
    from tickcast.operators.ordering import with_adaptive_bucket

    # One symbol, 400 arrivals 0.5 s apart; every 7th trade time is 3 s older than its arrival.
    rows = []
    for i in range(400):
        arrival = START + dt.timedelta(milliseconds=500 * i)
        trade = arrival - dt.timedelta(seconds=3) if i % 7 == 0 else arrival
        rows.append(("A", arrival, i, trade))
    df = spark.createDataFrame(rows, "symbol string, arrival timestamp, pos long, trade timestamp")
    results = []
    for max_rows in (50, 10_000):
        staged = with_adaptive_bucket(df, "symbol", "arrival", max_rows=max_rows)
        late = late_rows(staged, "symbol", ["arrival", "pos"], "trade", F.col("_tb"))
        results.append(sorted((r["pos"], r["lateness_ms"]) for r in late.collect()))
    # Direct: the latest earlier trade time minus this one.
    want = []
    latest = None
    for _sym, _arr, pos, trade in rows:
        if latest is not None and latest > trade:
            want.append((pos, int((latest - trade).total_seconds() * 1000)))
        latest = trade if latest is None else max(latest, trade)
    assert results[0] == results[1] == want and want
