"""Per-tick forecasts as pandas UDFs over the window arrays.

The UDFs take the ``prices`` and ``vols`` arrays built by ``windows`` and run
the batched kernels of ``tickcast.operators.kernels`` on whole Arrow batches, so
Python sees each window once and all per-window work is vectorised. They are
applied right after the window operator, inside the same stage: no extra
shuffle, and a hot symbol's windows are already spread over its chunks.

Warm-up and failures: windows of fewer than 10 prices, and windows whose fit fails
numerically, get (final_forecast, arima_pred, xgboost_resid) = (price, 0.0, 0.0).
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.operators import kernels
from tickcast.operators.windows import WINDOW_SIZE
from tickcast.session import ship_package

# Windows per kernel call: bounds the Python worker's memory whatever the Arrow batch size.
KERNEL_SLICE = 2048

ENSEMBLE_TYPE = T.StructType([
    T.StructField("final_forecast", T.DoubleType()),
    T.StructField("arima_pred", T.DoubleType()),
    T.StructField("xgboost_resid", T.DoubleType()),
])


@functools.cache
def reuse_freed_memory() -> bool:
    """Let this Python worker keep the memory of freed arrays for the next ones; returns whether it does.

    The kernels make many short-lived arrays of about a megabyte. By default the GNU C library gives each back to the
    system, and with several workers on a machine, getting new pages takes longer than the arithmetic.
    """
    trim_threshold, mmap_threshold = -1, -3  # the numbers of these settings in malloc.h
    mallopt = getattr(ctypes.CDLL(None), "mallopt", None)  # other C libraries have none
    return mallopt is not None and bool(mallopt(mmap_threshold, 32 << 20) and mallopt(trim_threshold, 256 << 20))


def _slices(n: int):
    reuse_freed_memory()
    for start in range(0, n, KERNEL_SLICE):
        yield slice(start, min(n, start + KERNEL_SLICE))


def _ensemble_frame(prices: pd.Series, vols: pd.Series, first_residual: str) -> pd.DataFrame:
    n = len(prices)
    final = np.empty(n)
    arima = np.empty(n)
    resid = np.empty(n)
    for sl in _slices(n):
        f, a, r = kernels.ensemble(list(prices.iloc[sl]), list(vols.iloc[sl]), first_residual=first_residual)
        final[sl], arima[sl], resid[sl] = f, a, r
    return pd.DataFrame({"final_forecast": final, "arima_pred": arima, "xgboost_resid": resid})


@F.pandas_udf(ENSEMBLE_TYPE)
def _ensemble_level(prices: pd.Series, vols: pd.Series) -> pd.DataFrame:
    return _ensemble_frame(prices, vols, "level")


@F.pandas_udf(ENSEMBLE_TYPE)
def _ensemble_zero(prices: pd.Series, vols: pd.Series) -> pd.DataFrame:
    return _ensemble_frame(prices, vols, "zero")


@F.pandas_udf(T.DoubleType())
def _arima_mle(prices: pd.Series) -> pd.Series:
    out = np.zeros(len(prices))
    for sl in _slices(len(prices)):
        p, n = kernels.pad(list(prices.iloc[sl]))
        use = n >= kernels.MIN_HISTORY
        if use.any():
            fc, _resid, ok = kernels.arima_fit(p[use], n[use])
            part = np.zeros(len(n))
            part[np.nonzero(use)[0][ok]] = fc[ok]
            out[sl] = part
    return pd.Series(out)


def _residual_arrays(prices: pd.Series, first_residual: str) -> pd.Series:
    rows: list = [None] * len(prices)
    for sl in _slices(len(prices)):
        p, n = kernels.pad(list(prices.iloc[sl]))
        use = np.nonzero(n >= kernels.MIN_HISTORY)[0]
        if len(use):
            _fc, resid, ok = kernels.arima_fit(p[use], n[use], first_residual=first_residual)
            for j, i in enumerate(use):
                if ok[j]:
                    rows[sl.start + i] = resid[j, :n[i]]
    return pd.Series(rows, dtype=object)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _residuals_level(prices: pd.Series) -> pd.Series:
    return _residual_arrays(prices, "level")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _residuals_zero(prices: pd.Series) -> pd.Series:
    return _residual_arrays(prices, "zero")


@F.pandas_udf(T.DoubleType())
def _boosted(residuals: pd.Series, vols: pd.Series) -> pd.Series:
    out = np.zeros(len(residuals))
    for sl in _slices(len(residuals)):
        use = np.nonzero(residuals.iloc[sl].notna())[0] + sl.start  # a window without residuals still has volatilities
        if len(use):
            r, n = kernels.pad(list(residuals.iloc[use]))
            v, _ = kernels.pad(list(vols.iloc[use]), width=r.shape[1])
            out[use] = kernels.boost_last_fitted(np.nan_to_num(r), v, n)
    return pd.Series(out)


def _check_mode(first_residual: str) -> None:
    if first_residual not in ("level", "zero"):
        raise ValueError("first_residual must be 'level' or 'zero'")


def ensemble_forecast(windows: DataFrame, first_residual: str = "level") -> DataFrame:
    """Add ``final_forecast``, ``arima_pred`` and ``xgboost_resid`` from ``prices`` and ``vols``.

    ``first_residual="level"`` keeps the first residual of each window as the first
    price (the ARIMA fit's own in-sample error); ``"zero"`` sets it to zero,
    removing the upward bias it gives the boosted correction.
    """
    _check_mode(first_residual)
    ship_package(windows.sparkSession)
    udf = _ensemble_level if first_residual == "level" else _ensemble_zero
    return (windows.withColumn("_fc", udf(F.col("prices"), F.col("vols")))
            .withColumns({c: F.col(f"_fc.{c}") for c in ("final_forecast", "arima_pred", "xgboost_resid")})
            .drop("_fc"))


def forecast_runs(runs: DataFrame, first_residual: str = "level", where: Column | None = None) -> DataFrame:
    """``ensemble_forecast`` for the runs of ``windows.tick_runs``, without their leading ticks.

    ``where`` may choose the ticks to forecast and return; the others still serve as history. The windows
    are cut from the run's prices inside the task, so no window is ever stored or sent.
    """
    _check_mode(first_residual)
    ship_package(runs.sparkSession)
    wanted = ~F.col("_history") if where is None else ~F.col("_history") & F.coalesce(where, F.lit(False))
    ordered = runs.withColumn("_wanted", wanted).sortWithinPartitions("symbol", "_run", "k")
    kept = [f for f in runs.schema if f.name not in ("_run", "_history", "_window")]
    names = [f.name for f in [*kept, *ENSEMBLE_TYPE]]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prices = vols = np.empty(0)
        for batch in batches:
            before = len(prices)
            prices, vols = (np.concatenate([old, batch.column(name).to_numpy(zero_copy_only=False)])
                            for old, name in ((prices, "price"), (vols, "realized_volatility")))
            wanted = np.nonzero(batch.column("_wanted").to_numpy(zero_copy_only=False))[0]
            sizes = batch.column("_window").to_numpy(zero_copy_only=False).astype(np.int64)
            for sl in _slices(len(wanted)):
                rows = wanted[sl]
                n, ends = sizes[rows], rows + before
                found = kernels.ensemble_padded(kernels.trailing(prices, ends, n), kernels.trailing(vols, ends, n), n, first_residual)
                ticks = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ticks.column(f.name) for f in kept] + [pa.array(f) for f in found], names)
            prices, vols = prices[-WINDOW_SIZE:], vols[-WINDOW_SIZE:]

    return ordered.mapInArrow(fit, T.StructType([*kept, *ENSEMBLE_TYPE]))


def arima_mle_forecast(windows: DataFrame) -> DataFrame:
    """Add ``arima_pred``: the exact-likelihood ARIMA(5,1,0) forecast of ``prices``."""
    ship_package(windows.sparkSession)
    return windows.withColumn("arima_pred", _arima_mle(F.col("prices")))


def arima_residuals(windows: DataFrame, first_residual: str = "level") -> DataFrame:
    """Add ``residuals``: the in-sample one-step errors of each window's fit, one per
    price (null during warm-up or when the fit fails)."""
    _check_mode(first_residual)
    ship_package(windows.sparkSession)
    udf = _residuals_level if first_residual == "level" else _residuals_zero
    return windows.withColumn("residuals", udf(F.col("prices")))


def boosted_residual(windows: DataFrame) -> DataFrame:
    """Add ``xgboost_resid``: the boosted-tree prediction of the next residual from
    ``residuals`` and ``vols`` (0.0 during warm-up or when the fit fails)."""
    ship_package(windows.sparkSession)
    return windows.withColumn(
        "xgboost_resid",
        F.when(F.col("residuals").isNotNull(), _boosted(F.col("residuals"), F.col("vols"))).otherwise(F.lit(0.0)))


def residual_training_rows(windows: DataFrame) -> DataFrame:
    """The boosted model's rows for each tick: one training row per residual with its
    position and stored volatility, plus the scoring row (position n, latest
    volatility, no target). Needs ``residuals`` and ``vols``; warm-up ticks have none.
    """
    def row(position, volatility, residual, scoring: bool):
        return F.struct(position.cast("int").alias("position"), volatility.alias("volatility"),
                        residual.cast("double").alias("residual"), F.lit(scoring).alias("scoring"))

    # One generator for both kinds of rows, so that each window is fitted once; null residuals give no row.
    train = F.transform(F.arrays_zip("vols", "residuals"), lambda pair, i: row(i, pair["vols"], pair["residuals"], False))
    score = F.array(row(F.size("prices"), F.element_at("vols", -1), F.lit(None), True))
    return windows.select("seq", "symbol", F.explode(F.concat(train, score)).alias("_row")).select("seq", "symbol", "_row.*")


def arima_order_forecasts(windows: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Add ``by_order``: the ARIMA(p,1,0) forecast of each window for every p of ``orders``.

    With p = 0, and where a fit fails, that is the last price.
    """

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def fit_orders(prices: pd.Series) -> pd.Series:
        found = np.empty((len(prices), len(orders)))
        for sl in _slices(len(prices)):
            p, n = kernels.pad(list(prices.iloc[sl]))
            last = p[np.arange(len(n)), n - 1]
            for place, order in enumerate(orders):
                forecast, _, ok = kernels.arima_fit(p, n, order) if order else (last, None, True)
                found[sl, place] = np.where(ok, forecast, last)
        return pd.Series(list(found))

    ship_package(windows.sparkSession)
    return windows.withColumn("by_order", fit_orders("prices"))
