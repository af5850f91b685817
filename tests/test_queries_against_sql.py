"""Every job that has reference SQL gives the same rows as DuckDB on the small tables
and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tickcast.plans import  streams

STREAM_CASES = [
    (streams.stream_decode_ticks, streams.STREAM_DECODE_TICKS_SQL),
    (streams.stream_realized_volatility, streams.STREAM_REALIZED_VOLATILITY_SQL),
    (streams.price_shock_alerts, streams.PRICE_SHOCK_ALERTS_SQL),
    (streams.stream_price_history, streams.STREAM_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_streams_final_result(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_streams_final_result_on_odd_tables(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)
