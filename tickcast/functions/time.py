"""Epoch conversions that keep sub-millisecond parts and never overflow into errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds (a double, possibly fractional) as a microsecond timestamp.

    Scaling to whole microseconds before the conversion keeps a fractional
    millisecond, and an out-of-range value gives null instead of failing the job.
    """
    micros = F.round(ms.cast("double") * F.lit(1000.0)).try_cast("bigint")
    return F.timestamp_micros(micros)


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp (the sub-millisecond part is dropped)."""
    return F.unix_millis(ts.cast("timestamp"))
