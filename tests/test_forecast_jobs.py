"""Forecast jobs on Spark agree with the kernels and with each other."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.ticks_builder import tick_rows, ticks_frame
from tickcast.operators import direction
from tickcast.operators import forecast as fc
from tickcast.operators.enrich import enrich_numbered
from tickcast.operators.ticks import ordered_ticks
from tickcast.operators.windows import tick_runs, trailing_windows
from tickcast.sources.tables import read_table


@pytest.fixture(scope="module")
def windows(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i, sym in enumerate(["A", "B", "C"]):
        prices = 50 + np.cumsum(np.round(rng.normal(size=130 + 40 * i), 2))
        rows += tick_rows(list(np.maximum(prices, 1.0)), symbol=sym, seq0=1000 * i + 1)
    rows += tick_rows([7.0] * 12, symbol="FLAT", seq0=9000)
    numbered = ordered_ticks(ticks_frame(spark, rows))
    return trailing_windows(numbered, features=["realized_volatility", "prices", "vols"], chunk_rows=250).cache()


def test_forecasts_of_runs_equal_those_of_stored_windows(spark, windows):
    numbered = windows.select("seq", "symbol", "price", "k")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)  # windows reach back over batches
    try:
        runs = fc.forecast_runs(tick_runs(numbered, chunk_rows=210, tasks=3), where=F.col("k") % 3 > 0)
        got = {r["seq"]: r for r in runs.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert not any("array" in kind for _, kind in runs.dtypes)
    expected = fc.ensemble_forecast(windows.where(F.col("k") % 3 > 0)).collect()
    assert len(got) == len(expected)
    for r in expected:
        for c in ("price", "realized_volatility", "final_forecast", "arima_pred", "xgboost_resid"):
            assert got[r["seq"]][c] == pytest.approx(r[c], rel=1e-9, abs=1e-9)


def test_warmup_and_flat_windows(windows):
    out = {r["seq"]: r for r in fc.ensemble_forecast(windows).collect()}
    for seq, r in out.items():
        if r["k"] < 10:
            assert (r["final_forecast"], r["arima_pred"], r["xgboost_resid"]) == (r["price"], 0.0, 0.0)
    flat = [r for r in out.values() if r["symbol"] == "FLAT" and r["k"] >= 10]
    assert flat and all(r["arima_pred"] == 7.0 for r in flat)


def test_parts_agree_across_jobs(windows):
    ens = fc.ensemble_forecast(windows).select("seq", "arima_pred", "xgboost_resid")
    mle = fc.arima_mle_forecast(windows).select("seq", F.col("arima_pred").alias("mle"))
    boosted = fc.boosted_residual(fc.arima_residuals(windows)).select("seq", F.col("xgboost_resid").alias("b"))
    joined = ens.join(mle, "seq").join(boosted, "seq").collect()
    assert all(r["arima_pred"] == pytest.approx(r["mle"], rel=1e-12) for r in joined)
    assert all(r["xgboost_resid"] == pytest.approx(r["b"], rel=1e-9, abs=1e-9) for r in joined)


def test_boosting_accepts_batches_without_any_residuals(spark):
    early = trailing_windows(ordered_ticks(ticks_frame(spark, tick_rows([5.0, 6.0, 5.5]))), features=["prices", "vols"])
    out = fc.boosted_residual(fc.arima_residuals(early)).collect()
    assert [r["xgboost_resid"] for r in out] == [0.0, 0.0, 0.0]


def test_zero_first_residual_changes_only_the_correction(windows):
    level = {r["seq"]: r for r in fc.ensemble_forecast(windows).collect()}
    zero = {r["seq"]: r for r in fc.ensemble_forecast(windows, first_residual="zero").collect()}
    assert all(level[s]["arima_pred"] == zero[s]["arima_pred"] for s in level)
    assert any(level[s]["xgboost_resid"] != zero[s]["xgboost_resid"] for s in level if level[s]["k"] >= 10)


def test_training_rows(windows):
    resid = fc.arima_residuals(windows)
    rows = fc.residual_training_rows(resid)
    one = resid.where("k = 40 AND symbol = 'A'").first()
    mine = rows.where(F.col("seq") == one["seq"]).orderBy("position").collect()
    assert len(mine) == 41 and mine[-1]["scoring"] and mine[-1]["position"] == 40
    assert mine[0]["residual"] == one["prices"][0]
    assert [r["volatility"] for r in mine[:-1]] == one["vols"]
    assert rows.where("NOT scoring").groupBy("seq").count().where("count > 100").count() == 0


def test_enrichment_does_not_depend_on_chunking(spark):
    rng = np.random.default_rng(5)
    prices = list(np.maximum(20 + np.cumsum(np.round(rng.normal(size=320), 2)), 1.0))
    numbered = ordered_ticks(ticks_frame(spark, tick_rows(prices)))
    small = enrich_numbered(numbered, chunk_rows=210).orderBy("seq").collect()
    big = enrich_numbered(numbered, chunk_rows=5000).orderBy("seq").collect()
    assert [tuple(r) for r in small] == [tuple(r) for r in big]


def test_forecasts_by_order_agree_with_the_last_price_and_the_fixed_order(windows):
    later = windows.where("k >= 10")
    fixed = {r["seq"]: r["arima_pred"] for r in fc.arima_mle_forecast(later).collect()}
    for row in fc.arima_order_forecasts(later, [0, 2, 5]).collect():
        assert row["by_order"][0] == row["price"]
        assert row["by_order"][2] == pytest.approx(fixed[row["seq"]], rel=1e-9)


def test_direction_model_learns_reversals_and_can_be_loaded(spark, scratch):
    # Made-up prices that go up and down in turn; the chunks are small enough for several per symbol.
    ticks = ordered_ticks(ticks_frame(spark, tick_rows([100.0 + i % 2 for i in range(60)]) + tick_rows([5.0] * 3, "FLAT", 100)))
    moves = direction.with_recent_moves(ticks, size=5, chunk_rows=10)
    assert moves.count() == 63
    direction.train_direction_model(moves).save(f"{scratch}/model")
    scored = direction.forecast_direction(moves, PipelineModel.load(f"{scratch}/model")).where("k > 1").collect()
    for row in scored:
        expected = 0 if row["symbol"] == "FLAT" else 1 if row["price"] == 100 else -1
        assert np.sign(row["forecast"] - row["price"]) == expected
    with pytest.raises(ValueError, match="nothing to learn"):
        direction.train_direction_model(moves.where("symbol = 'FLAT'"))


def test_fit_workers_keep_the_memory_of_freed_arrays():
    code = """
import resource, sys
import numpy as np
from tickcast.operators.forecast import _slices
list(_slices(1))
faults = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_minflt
work = lambda: [np.ones(100_000) for _ in range(8)]
work()
before = faults()
for _ in range(50):
    work()
print(faults() - before)
"""
    run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert int(run.stdout) < 5000  # about 20,000 with the default settings
