"""Trailing per-symbol windows over the last ``size`` ticks (100 by default).

For a tick with ordinal ``k`` the price window holds ticks ``max(1, k-size+1)..k``.
Its realized volatility is the population standard deviation of the window's
consecutive log-price differences (``size - 1`` returns at most), 0.0 below two
prices, rounded half-to-even to 6 decimals. The volatility window holds the
stored volatilities of the same ticks as the price window, so a tick depends on
the ``2 * (size - 1)`` ticks before it.

All windows are built-in window functions over (symbol, chunk) partitions ordered
by ``k`` (see ``ordering``), planned as one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tickcast.functions.numeric import round_volatility
from tickcast.operators.ordering import DEFAULT_CHUNK_ROWS, chunk_by_ordinal, latest_in_order

WINDOW_SIZE = 100
FEATURES = ("log_return", "realized_volatility", "prices", "vols")


def fit_tasks(spark) -> int:
    """Partitions for stages that fit models: the session's shuffle partitions, and at
    least eight per core, so that chunks hashed onto the same partition do not hold
    up the stage."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 8 * spark.sparkContext.defaultParallelism)


def halo_for(features: Iterable[str], size: int = WINDOW_SIZE) -> int:
    """Ticks of history a chunk needs so that the requested windows are exact."""
    features = set(features)
    if "vols" in features:
        return 2 * (size - 1)
    if features & {"prices", "realized_volatility"}:
        return size - 1
    return 1


def trailing_windows(numbered: DataFrame, key: str | Sequence[str] = "symbol",
                     features: Iterable[str] = FEATURES, size: int = WINDOW_SIZE,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS, ordinal: str = "k",
                     tasks: int | None = None) -> DataFrame:
    """Add the requested window columns to ticks numbered by ``number_in_order``.

    ``features`` is any of ``log_return``, ``realized_volatility``, ``prices`` and
    ``vols``; rows keep all their columns. Needs ``price`` and the ordinal.

    ``tasks`` fixes the number of (symbol, chunk) partitions. Use it when the
    windows feed CPU-heavy work such as model fits: adaptive execution sizes
    partitions by bytes and would otherwise merge a few megabytes of windows,
    hours of fitting, into one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    features = list(features)
    unknown = set(features) - set(FEATURES)
    if unknown:
        raise ValueError(f"unknown window features {sorted(unknown)}")
    halo = halo_for(features, size)
    chunked = chunk_by_ordinal(numbered, halo=halo, chunk_rows=max(chunk_rows, halo + 1), ordinal=ordinal)
    if tasks:
        chunked = chunked.repartition(tasks, *keys, "_chunk")
    w = Window.partitionBy(*keys, "_chunk").orderBy(ordinal)
    out = _with_log_return(chunked, w)
    need_vol = "realized_volatility" in features or "vols" in features
    if need_vol:
        out = _with_volatility(out, w, size)
    if "prices" in features:
        out = out.withColumn("prices", F.collect_list("price").over(w.rowsBetween(-(size - 1), 0)))
    if "vols" in features:
        out = out.withColumn("vols", F.collect_list("realized_volatility").over(w.rowsBetween(-(size - 1), 0)))
    drop = ["_chunk", "_halo"]
    if "log_return" not in features:
        drop.append("log_return")
    if need_vol and "realized_volatility" not in features:
        drop.append("realized_volatility")
    return out.where(~F.col("_halo")).drop(*drop)


def _with_log_return(chunked: DataFrame, w: WindowSpec) -> DataFrame:
    log_price = F.log(F.col("price"))
    return chunked.withColumn("log_return", log_price - F.lag(log_price).over(w))


def _with_volatility(chunked: DataFrame, w: WindowSpec, size: int) -> DataFrame:
    deviation = F.stddev_pop("log_return").over(w.rowsBetween(-(size - 2), 0))
    return chunked.withColumn("realized_volatility", round_volatility(F.coalesce(deviation, F.lit(0.0))))


def tick_runs(numbered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, tasks: int | None = None,
              size: int = WINDOW_SIZE) -> DataFrame:
    """Numbered ticks with ``realized_volatility``, cut into runs for jobs that build the windows themselves.

    A run holds consecutive ticks of a symbol in one partition, led by the ticks that its first windows reach
    back to. ``_window`` is the number of prices in a tick's window: its own and those of the rows before it.
    ``_history`` marks the leading ticks, which belong to another run. This moves each price once and not
    in a hundred windows. ``tasks`` is that of ``trailing_windows``.
    """
    halo = halo_for(["vols"], size)
    chunked = chunk_by_ordinal(numbered, halo=halo, chunk_rows=max(chunk_rows, halo + 1))
    if tasks:
        chunked = chunked.repartition(tasks, "symbol", "_chunk")
    w = Window.partitionBy("symbol", "_chunk").orderBy("k")
    return (_with_volatility(_with_log_return(chunked, w), w, size).drop("log_return")
            .withColumn("_window", F.least(F.row_number().over(w), F.lit(size)))
            .withColumnsRenamed({"_chunk": "_run", "_halo": "_history"}))


def with_next_tick(numbered: DataFrame, columns: Sequence[str], chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``next_<column>`` from each symbol's next tick for numbered ticks; null on its last one."""
    chunked = chunk_by_ordinal(numbered, halo=0, chunk_rows=chunk_rows, ahead=1)
    w = Window.partitionBy("symbol", "_chunk").orderBy("k")
    following = {f"next_{c}": F.lead(c).over(w) for c in columns}
    return chunked.withColumns(following).where(~F.col("_halo")).drop("_chunk", "_halo")


def latest_histories(ticks: DataFrame, order: Sequence[str], distinct_on: str | None = None, keep: Sequence[str] = (),
                     size: int = WINDOW_SIZE) -> DataFrame:
    """Each symbol's windows at its last tick: symbol, ``ticks`` (their count), ``prices`` and ``vols``,
    and the columns ``keep`` of that tick. Ready to be the initial state of a stream."""
    last = latest_in_order(ticks, "symbol", order, 2 * size - 1, distinct_on)
    return (trailing_windows(last, features=["prices", "vols"], size=size).where(F.col("k") == F.col("_total"))
            .select("symbol", F.col("_total").alias("ticks"), *keep, "prices", "vols"))
