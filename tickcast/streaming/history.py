"""Per-symbol price and volatility history carried across micro-batches.

Streaming queries cannot use row-frame windows, so the trailing windows of
``operators.windows`` are restated as keyed state: for each symbol the state
holds its tick count and its last 100 prices and volatilities. The state
function only appends and rolls windows (linear work); model fits happen
downstream on the emitted arrays, spread over all tasks.

Within a micro-batch a symbol's ticks are taken in the given order columns. A
tick arriving in a later micro-batch is appended as the newest one, and rows
already emitted are never revised. State never expires.

A symbol's rows of one micro-batch are sorted together in one task, since each
tick's window depends on all ticks before it. Continuous jobs therefore bound
their micro-batches at the source (``maxOffsetsPerTrigger`` for the topic,
``maxFilesPerTrigger`` for landed files), which bounds that work for the
hottest pair too; the per-tick model fits that follow are spread over all tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Generator, Iterator, Sequence
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tickcast.schemas import HISTORY_STATE

WINDOW_SIZE = 100
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SLICE_TICKS = 1000  # ticks whose windows are held and emitted at once
_QUANTUM = Decimal("0.000001")


def round_half_even_6(values: np.ndarray) -> np.ndarray:
    """Round to 6 decimals, half to even, on the shortest decimal form of each value
    (the rule Spark's ``bround`` applies), so stream and batch store equal values.

    Scaled rounding is exact except next to a tie, so only values within a hair of
    a half step go through decimal arithmetic.
    """
    values = np.asarray(values, dtype=np.float64)
    scaled = values * 1e6
    out = np.round(scaled) / 1e6
    frac = np.abs(scaled - np.floor(scaled) - 0.5)
    near_tie = np.isfinite(values) & (frac < 1e-6)
    for i in np.nonzero(near_tie)[0]:
        out[i] = float(Decimal(repr(float(values[i]))).quantize(_QUANTUM, rounding=ROUND_HALF_EVEN))
    return out


def roll_history(prices: list[float], vols: list[float], new_prices: np.ndarray, size: int = WINDOW_SIZE,
                 as_lists: bool = True, windows: bool = True):
    """Extend a history by ``new_prices`` in order.

    Returns (windows, vol_windows, vols_new, prices_tail, vols_tail): for every new
    tick its price window and volatility window (oldest first, at most ``size``),
    its own rounded volatility, and the histories to keep as state. Without
    ``as_lists`` the windows are slices of one array, which Arrow copies faster. Without ``windows``
    both window lists are empty.
    """
    base = len(prices)
    allp = np.concatenate([np.asarray(prices, dtype=np.float64), new_prices.astype(np.float64)])
    returns = np.diff(np.log(allp))
    m = len(new_prices)
    ends = base + np.arange(m)  # index of each new tick in allp
    counts = np.minimum(ends, size - 1)  # returns in each tick's window
    vols_new = np.zeros(m)
    full = counts == size - 1
    if full.any():
        # Windows with the full number of returns: one strided view, one std call.
        span = np.lib.stride_tricks.sliding_window_view(returns, size - 1)
        vols_new[full] = np.std(span[ends[full] - (size - 1)], axis=1)
    for i in np.nonzero(~full & (counts >= 1))[0]:
        vols_new[i] = float(np.std(returns[ends[i] - counts[i]:ends[i]]))
    vols_new = round_half_even_6(vols_new)
    allv = np.concatenate([np.asarray(vols, dtype=np.float64), vols_new])
    price_windows = []
    vol_windows = []
    for i in range(m if windows else 0):
        end = base + i + 1
        lo = max(0, end - size)
        price_windows.append(allp[lo:end].tolist() if as_lists else allp[lo:end])
        vol_windows.append(allv[lo:end].tolist() if as_lists else allv[lo:end])
    return price_windows, vol_windows, vols_new, allp[-size:].tolist(), allv[-size:].tolist()


TICK_FIELDS = [T.StructField("k", T.LongType()), T.StructField("realized_volatility", T.DoubleType())]
WINDOW_FIELDS = [T.StructField("prices", T.ArrayType(T.DoubleType())), T.StructField("vols", T.ArrayType(T.DoubleType()))]
RUN_FIELDS = [T.StructField("_run", T.LongType()), T.StructField("_history", T.BooleanType()), T.StructField("_window", T.IntegerType())]
PREVIOUS_FIELDS = [T.StructField("previous_price", T.DoubleType()), T.StructField("previous_volatility", T.DoubleType())]


History = tuple[int, list[float], list[float]]  # ticks so far, last prices, last volatilities


def extend_history(history: History, frames: Iterator[pd.DataFrame], order: Sequence[str], passthrough: Sequence[str],
                   size: int = WINDOW_SIZE, windows: bool = True, runs: bool = False) -> Generator[pd.DataFrame, None, History]:
    """Sort a symbol's rows of a micro-batch by ``order`` and yield one row per tick: the ``passthrough``
    columns, its ordinal ``k``, volatility and both windows, ``SLICE_TICKS`` ticks at a time. Returns the
    extended history. Without ``windows``, the price and volatility of the tick before take their place.
    With ``runs``, every slice is a run as ``operators.windows.tick_runs`` gives them."""
    ticks, prices, vols = int(history[0]), list(history[1]), list(history[2])
    batch = pd.concat(list(frames), ignore_index=True)
    batch = batch.sort_values(list(order), kind="stable").reset_index(drop=True)
    for start in range(0, len(batch), SLICE_TICKS):
        part = batch.iloc[start:start + SLICE_TICKS]
        earlier = prices, vols
        before, new_prices = (prices[-1:] or [np.nan], vols[-1:] or [np.nan]), part["price"].to_numpy(dtype=np.float64)
        price_windows, vol_windows, vols_new, prices, vols = roll_history(
            prices, vols, new_prices, size, as_lists=False, windows=windows and not runs)
        out = part[list(passthrough)].copy()
        out["k"] = np.arange(ticks + 1, ticks + 1 + len(part), dtype=np.int64)
        out["realized_volatility"] = vols_new
        if runs:
            out = _as_run(out, new_prices, vols_new, *earlier, size)
        elif windows:
            out["prices"], out["vols"] = price_windows, vol_windows
        else:
            out["previous_price"] = np.concatenate([before[0], new_prices[:-1]])
            out["previous_volatility"] = np.concatenate([before[1], vols_new[:-1]])
        ticks += len(part)
        yield out
    return ticks, prices, vols


def _as_run(ticks: pd.DataFrame, new_prices: np.ndarray, new_vols: np.ndarray, prices: list[float], vols: list[float],
            size: int) -> pd.DataFrame:
    """``ticks`` behind the earlier ones that their windows reach back to, of which only price and volatility count."""
    lead = min(len(prices), size - 1)
    place = np.arange(-lead, len(ticks))
    run = ticks.iloc[np.maximum(place, 0)].reset_index(drop=True)
    first = int(ticks["k"].iloc[0])
    run["k"], run["_run"] = first + place, first
    run["price"] = np.concatenate([prices[len(prices) - lead:], new_prices])
    run["realized_volatility"] = np.concatenate([vols[len(vols) - lead:], new_vols])
    run["_history"], run["_window"] = place < 0, np.minimum(place + lead + 1, size).astype(np.int32)
    return run


def make_history_function(order: Sequence[str], passthrough: Sequence[str], size: int = WINDOW_SIZE, windows: bool = True,
                          runs: bool = False):
    """State function for ``applyInPandasWithState`` around ``extend_history``."""

    def advance(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        history = state.get if state.exists else (0, [], [])
        state.update((yield from extend_history(history, frames, order, passthrough, size, windows, runs)))

    return advance


class HistoryProcessor(StatefulProcessor):
    """``extend_history`` for streams that continue saved histories (symbol, ticks, prices, vols)."""

    def __init__(self, order: Sequence[str], passthrough: Sequence[str], size: int = WINDOW_SIZE, windows: bool = True,
                 runs: bool = False) -> None:
        self.settings = (list(order), list(passthrough), size, windows, runs)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("history", HISTORY_STATE)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        saved = initialState.iloc[0]
        self.state.update((int(saved["ticks"]), [float(p) for p in saved["prices"]], [float(v) for v in saved["vols"]]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        history = self.state.get() if self.state.exists() else (0, [], [])
        self.state.update((yield from extend_history(history, rows, *self.settings)))

    def close(self) -> None:
        pass


def stream_history(ticks: DataFrame, order: Sequence[str], passthrough: Sequence[str],
                   key: str = "symbol", size: int = WINDOW_SIZE, initial: DataFrame | None = None,
                   windows: bool = True, runs: bool = False) -> DataFrame:
    """Carry each symbol's history across micro-batches of a streaming tick frame.

    Needs ``price`` and the ``order`` columns; emits the ``passthrough`` columns
    (which must include the key) plus ``k``, ``realized_volatility``, ``prices``
    and ``vols``. The output is append-only. Jobs that need no windows leave them out with ``windows=False``
    and get ``previous_price`` and ``previous_volatility``, a hundredth of the data. Jobs that forecast take
    ``runs=True``, which gives each price once and not in a hundred windows (see ``operators.windows.tick_runs``).

    ``initial`` is an optional table of saved histories (key, ticks, prices, vols), one row per key,
    such as one rebuilt from the topic. The stream's first micro-batch starts from it; a restart
    finds it in the checkpoint. Such a stream keeps its state in RocksDB.
    """
    from tickcast.session import ship_package

    spark = ticks.sparkSession
    ship_package(spark)
    schema = T.StructType([ticks.schema[c] for c in passthrough] + TICK_FIELDS
                          + (RUN_FIELDS if runs else WINDOW_FIELDS if windows else PREVIOUS_FIELDS))
    if initial is None:
        return ticks.groupBy(key).applyInPandasWithState(
            make_history_function(order, passthrough, size, windows, runs), schema, HISTORY_STATE, "append", "NoTimeout")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Spark starts a Python process beside the driver for this operator, which does not see shipped packages.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return ticks.groupBy(key).transformWithStateInPandas(
        HistoryProcessor(order, passthrough, size, windows, runs), schema, "append", "none",
        initialState=initial.select(key, "ticks", "prices", "vols").groupBy(key))
