"""Quality checks on a hand-made extract, the gate, and the full-refresh writer."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from tickcast.operators import quality as qc
from tickcast.plans.extracts import run_extract_refresh, run_repair
from tickcast.schemas import ENRICHED
from tickcast.sources.sinks import enriched_rows, enriched_table, read_enriched, read_refreshed, refresh_table

T1 = dt.datetime(2026, 3, 2, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 3, 2, 2, tzinfo=dt.timezone.utc)
SCHEMA = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("close", T.DoubleType()),
                       T.StructField("final_forecast", T.DoubleType())])


def _extract(spark):
    rows = [(T1, 1.0, 1.0), (T1, None, 1.0), (T2, 1.0, None), (None, 1.0, 1.0), (None, 1.0, 1.0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_rule_failures(spark):
    report = {(r["rule"], r["column_name"]): r["failures"] for r in qc.gate_report(_extract(spark)).collect()}
    assert report == {("not_null", "timestamp"): 2, ("unique", "timestamp"): 2, ("not_null", "close"): 1,
                      ("not_null", "final_forecast"): 1}
    dups = {(r["timestamp"], r["cnt"]) for r in qc.unique_violations(_extract(spark), "timestamp").collect()}
    assert dups == {(T1.replace(tzinfo=None), 2), (None, 2)}


def test_gate_raises_and_empty_extract_passes(spark):
    with pytest.raises(qc.QualityGateError):
        qc.enforce(qc.gate_report(_extract(spark)))
    empty = spark.createDataFrame([], SCHEMA)
    report = qc.complete_report(qc.gate_report(empty), empty).collect()
    assert len(report) == 4 and all(r["passed"] for r in report)


def _enriched(spark, symbol, close):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(symbol, close, close, close, close, 1.0, t, 0.0, close, 0.0, 0.0)], ENRICHED)


def test_refresh_keeps_previous_table_when_the_build_fails(spark, scratch):
    target = os.path.join(scratch, "extract")
    run_extract_refresh(spark, _enriched(spark, "S", 5.0), target, symbol="S")
    assert read_refreshed(spark, target).count() == 1
    broken = _enriched(spark, "S", 6.0).selectExpr("*", "raise_error('boom') AS fail")
    with pytest.raises(Exception):
        refresh_table(broken, target)
    assert [r["close"] for r in read_refreshed(spark, target).collect()] == [5.0]
    # Two runs in a row leave the same extract.
    run_extract_refresh(spark, _enriched(spark, "S", 5.0), target, symbol="S")
    assert [r["close"] for r in read_refreshed(spark, target).collect()] == [5.0]


def test_an_extract_that_fails_its_checks_is_never_shown(spark, scratch):
    target = os.path.join(scratch, "extract")
    run_extract_refresh(spark, _enriched(spark, "S", 4.0), target, symbol="S")
    bad = _enriched(spark, "S", 5.0).unionByName(_enriched(spark, "S", 5.0))  # duplicate timestamp
    with pytest.raises(qc.QualityGateError):
        run_extract_refresh(spark, bad, target, symbol="S")
    assert [r["close"] for r in read_refreshed(spark, target).collect()] == [4.0]
    report = run_extract_refresh(spark, bad, target, symbol="S", enforce=False)
    assert report.where("not passed").count() == 1 and read_refreshed(spark, target).count() == 2


def test_a_refreshed_catalog_name_shows_the_newest_table(spark):
    run_extract_refresh(spark, _enriched(spark, "S", 4.0), "pair_extract", symbol="S")
    run_extract_refresh(spark, _enriched(spark, "S", 5.0), "pair_extract", symbol="S")
    with pytest.raises(Exception):
        refresh_table(_enriched(spark, "S", 6.0).selectExpr("*", "raise_error('boom') AS fail"), "pair_extract")
    assert [r["close"] for r in read_refreshed(spark, "pair_extract").collect()] == [5.0]


def test_repair_drops_copies_and_keeps_rows_that_arrive_meanwhile(spark, scratch):
    path = os.path.join(scratch, "enriched")
    rows = _enriched(spark, "S", float("nan")).unionByName(_enriched(spark, "S", None)).unionByName(_enriched(spark, "T", 1.0))
    table = enriched_table(spark, path)
    for _ in range(3):
        table.append(enriched_rows(rows))
    run_repair(spark, path)
    assert read_enriched(spark, path).count() == 3

    def change(before):
        table.append(enriched_rows(_enriched(spark, "U", 2.0)))
        return before

    table.rewrite(change)
    assert read_enriched(spark, path).count() == 4
