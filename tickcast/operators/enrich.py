"""The enrichment of ticks: OHLCV shape, rolling volatility and the ensemble forecast.

One enriched row per tick, in the fixed 11-column order of the enriched table
(optionally led by ``seq``). Windows and forecasts run per (symbol, chunk), so
the work is spread evenly however skewed the symbols are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.operators.forecast import ensemble_forecast, forecast_runs
from tickcast.operators.ordering import FIT_CHUNK_ROWS
from tickcast.operators.ticks import tick_ohlcv
from tickcast.operators.windows import fit_tasks, tick_runs
from tickcast.schemas import ENRICHED_COLUMNS


def enrich_windows(windows: DataFrame, first_residual: str = "level", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Enriched rows from ticks that already carry ``realized_volatility``, ``prices`` and ``vols``."""
    return tick_ohlcv(ensemble_forecast(windows, first_residual)).select(*keep, *ENRICHED_COLUMNS)


def enrich_runs(runs: DataFrame, first_residual: str = "level", keep: tuple[str, ...] = ("seq",),
                where: Column | None = None) -> DataFrame:
    """Enriched rows from runs of ticks (see ``windows.tick_runs``), of those that ``where`` chooses."""
    return tick_ohlcv(forecast_runs(runs, first_residual, where)).select(*keep, *ENRICHED_COLUMNS)


def enrich_numbered(numbered: DataFrame, first_residual: str = "level", keep: tuple[str, ...] = ("seq",),
                    chunk_rows: int = FIT_CHUNK_ROWS, emit: str | None = None) -> DataFrame:
    """Enrich ticks numbered per symbol (``k``). With ``emit``, only rows where that
    boolean column is true are forecast and returned; the others serve as history."""
    runs = tick_runs(numbered, chunk_rows, fit_tasks(numbered.sparkSession))
    return enrich_runs(runs, first_residual, keep, F.col(emit) if emit else None)
