"""Row-level rules for ticks: which decoded ticks can enter a per-symbol history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickcast.functions.numeric import is_finite, is_positive_price


def is_valid_tick(symbol: Column = None, price: Column = None, volume: Column = None,
                  timestamp: Column = None) -> Column:
    """A usable tick: symbol, price, volume and timestamp present, price finite and
    above zero, volume finite (zero volume is a legal trade)."""
    symbol = F.col("symbol") if symbol is None else symbol
    price = F.col("price") if price is None else price
    volume = F.col("volume") if volume is None else volume
    timestamp = F.col("timestamp") if timestamp is None else timestamp
    return (symbol.isNotNull() & timestamp.isNotNull() & is_positive_price(price) & is_finite(volume))
