"""Physical plans: windows share one exchange, filters reach the scan, Python runs
only where models are fitted, and topic records have the producer's shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickcast.operators import ticks as tk
from tickcast.operators.windows import trailing_windows
from tickcast.plans import ticks
from tickcast.sources.tables import read_table
from tickcast.sources.topic import as_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_windows_share_one_chunk_exchange(spark, sf_small):
    numbered = tk.ordered_ticks(read_table(spark, sf_small, "trade_ticks"))
    plan = _plan(trailing_windows(numbered, features=["log_return", "realized_volatility", "prices", "vols"]))
    assert plan.count("hashpartitioning(symbol#") >= 1
    assert sum(1 for line in plan.split("\n") if "Exchange hashpartitioning" in line and "_chunk" in line) == 1


def test_symbol_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(ticks.symbol_price_volatility(spark, sf_small))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("EqualTo(symbol,ORBX:KTHUSD)" in line for line in scans)


def test_topic_records_shape(spark, sf_small):
    records = as_records(ticks.encode_tick_messages(spark, sf_small).select("key", "value"))
    assert [f.name for f in records.schema.fields] == ["key", "value", "topic"]
    assert str(records.schema["key"].dataType) == "BinaryType()"
    assert records.where(F.col("topic") != "ticks_raw").count() == 0


def test_latest_state_drops_older_ticks_before_the_shuffle(spark, sf_small):
    from tickcast.plans.messages import rebuild_stream_state
    from tickcast.plans.ticks import day_realized_volatility, latest_symbol_state

    for job in (latest_symbol_state, rebuild_stream_state, day_realized_volatility):
        assert "WindowGroupLimit" in _plan(job(spark, sf_small)), job.__name__
