"""Tick-table operators: valid ticks, symbol order, OHLCV shape, subscriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.functions.ticks import is_valid_tick
from tickcast.operators.ordering import (
    DEFAULT_BUCKET,
    MAX_BUCKET_ROWS,
    number_in_order,
    with_adaptive_bucket,
)

TICK_ORDER = ("timestamp", "seq")
TICK_COLUMNS = ("seq", "symbol", "price", "volume", "timestamp")


def valid_ticks(ticks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ticks that can enter a history (see ``is_valid_tick``), with the columns ``keep``; copies are still present."""
    return ticks.where(is_valid_tick()).select(*TICK_COLUMNS, *keep)


def invalid_ticks(ticks: DataFrame) -> DataFrame:
    """The quarantine side of ``valid_ticks``: every row that is not a usable tick."""
    return ticks.where(~is_valid_tick())


def number_ticks(valid: DataFrame, bucket_unit: str = DEFAULT_BUCKET, ordinal: str = "k",
                 max_bucket_rows: int = MAX_BUCKET_ROWS) -> DataFrame:
    """Usable ticks, one per ``seq``, with their 1-based ordinal ``k`` per symbol in
    (timestamp, seq) order and the symbol's tick count ``_total``."""
    bucketed = with_adaptive_bucket(valid, "symbol", "timestamp", bucket_unit, max_rows=max_bucket_rows)
    return number_in_order(bucketed, "symbol", TICK_ORDER, F.col("_tb"), distinct_on="seq", ordinal=ordinal).drop("_tb")


def ordered_ticks(ticks: DataFrame, bucket_unit: str = DEFAULT_BUCKET, ordinal: str = "k",
                  max_bucket_rows: int = MAX_BUCKET_ROWS) -> DataFrame:
    """``number_ticks`` of the valid ones among ``ticks``."""
    return number_ticks(valid_ticks(ticks), bucket_unit, ordinal, max_bucket_rows)


def tick_ohlcv(ticks: DataFrame, price: Column | str = "price") -> DataFrame:
    """Open, high, low and close all set to the tick price; no bars are formed."""
    p = F.col(price) if isinstance(price, str) else price
    return ticks.withColumns({"open": p, "high": p, "low": p, "close": p})


def subscribed_symbols(instruments: DataFrame) -> DataFrame:
    """Symbols the feed subscribes to. The instrument list is small and does not
    grow with the tick tables, so joins against it are broadcast by the planner's
    size check."""
    return instruments.where(F.col("subscribed")).select("symbol").distinct()


def filter_symbols(df: DataFrame, symbols: DataFrame, column: str = "symbol") -> DataFrame:
    """Rows whose ``column`` equals exactly one of ``symbols.symbol`` (left semi join)."""
    wanted = symbols.select(F.col("symbol").alias("_wanted"))
    return df.join(wanted, df[column] == wanted["_wanted"], "left_semi")
