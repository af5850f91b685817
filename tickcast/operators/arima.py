"""ARIMA(5,1,0) one-step forecasts of each tick's price window.

For a window p_1..p_n with differences d_t = p_t - p_(t-1), the forecast is
``p_n + phi_1 d_n + ... + phi_5 d_(n-4)``, with no constant. Two estimators:

* ``yule_walker``: closed form, entirely in Spark SQL. ``r_j`` is the sum of
  ``d_t * d_(t-j)`` over the pairs inside the window (no mean removed), summed by
  a trailing window; the 5x5 Toeplitz system is solved by five Levinson steps as
  column arithmetic. A flat window (r_0 = 0) predicts its last price.
* ``mle``: exact Gaussian maximum likelihood of a stationary AR(5) on the
  differences, fitted per window by the vectorised NumPy kernel in
  ``tickcast.operators.kernels`` inside a pandas UDF.

Forecasts start at the 10th tick of a symbol; earlier ticks get 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.operators.ordering import DEFAULT_CHUNK_ROWS, chunk_by_ordinal

AR_ORDER = 5
MIN_HISTORY = 10
WINDOW_SIZE = 100


def _levinson_steps(df: DataFrame, r: list[str], prefix: str = "_phi") -> tuple[DataFrame, list[str]]:
    """Add coefficients solving sum_j phi_j r_|i-j| = r_i (Levinson-Durbin), one
    projection per step so each generated expression stays small.

    Returns the frame and the names of phi_1..phi_p; helper columns start with ``prefix``.
    """
    p = len(r) - 1
    names: list[str] = []
    v = F.col(r[0])
    for m in range(1, p + 1):
        acc = F.col(r[m])
        for j in range(1, m):
            acc = acc - F.col(names[j - 1]) * F.col(r[m - j])
        k = F.try_divide(acc, v)
        df = df.withColumn(f"{prefix}{m}_{m}", k)
        kc = F.col(f"{prefix}{m}_{m}")
        updated = {f"{prefix}{m}_{j}": F.col(names[j - 1]) - kc * F.col(names[m - j - 1]) for j in range(1, m)}
        updated[f"{prefix}v{m}"] = v * (F.lit(1.0) - kc * kc)
        df = df.withColumns(updated)
        names = [f"{prefix}{m}_{j}" for j in range(1, m + 1)]
        v = F.col(f"{prefix}v{m}")
    return df, names


def yule_walker_forecast(numbered: DataFrame, key: str = "symbol", size: int = WINDOW_SIZE,
                         order: int = AR_ORDER, min_history: int = MIN_HISTORY,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS, ordinal: str = "k") -> DataFrame:
    """Add ``arima_pred`` by the Yule-Walker estimator to ticks numbered per ``key``.

    Needs ``price`` and the ordinal; runs in chunks of ``chunk_rows`` ticks with
    ``size - 1`` ticks of history copied in, so a hot symbol spreads over tasks.
    """
    halo = size - 1
    chunked = chunk_by_ordinal(numbered, halo=halo, chunk_rows=max(chunk_rows, halo + 1), ordinal=ordinal)
    w = Window.partitionBy(key, "_chunk").orderBy(ordinal)
    d = F.col("price") - F.lag("price").over(w)
    staged = chunked.withColumn("_d", d)
    lags = {f"_d{j}": F.lag("_d", j).over(w) for j in range(1, order + 1)}
    staged = staged.withColumns(lags)
    # r_j over the window: the pairs (t, t-j) whose earlier term is still inside it.
    sums = {f"_r{j}": F.sum(F.col("_d") * (F.col(f"_d{j}") if j else F.col("_d"))).over(w.rowsBetween(-(size - 2 - j), 0))
            for j in range(order + 1)}
    staged = staged.withColumns(sums)
    staged, phi = _levinson_steps(staged, [f"_r{j}" for j in range(order + 1)])
    step = F.lit(0.0)
    for j in range(1, order + 1):
        step = step + F.col(phi[j - 1]) * (F.col("_d") if j == 1 else F.col(f"_d{j - 1}"))
    forecast = F.col("price") + step
    flat = F.coalesce(F.col("_r0"), F.lit(0.0)) == F.lit(0.0)
    pred = (F.when(F.col(ordinal) < F.lit(min_history), F.lit(0.0))
            .when(flat, F.col("price"))
            .otherwise(forecast))
    helper = ["_d", *lags, *sums, "_chunk", "_halo", *[c for c in staged.columns if c.startswith("_phi")]]
    return staged.withColumn("arima_pred", pred).where(~F.col("_halo")).drop(*helper)
