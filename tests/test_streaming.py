"""Streaming jobs: results do not depend on micro-batch boundaries, and a restart from
the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_rows
from tickcast.plans.streams import STREAM_PRICE_HISTORY_SQL
from tickcast.sources.landed_topic import publish_batch, read_landed_stream
from tickcast.sources.published import PublishedTable
from tickcast.sources.sinks import enriched_table, read_enriched, read_refreshed
from tickcast.sources.tables import read_table, read_table_stream
from tickcast.streaming import jobs

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _split_in_arrival_order(src_root: str, dst_root: str, parts: int, by: str = "timestamp") -> list[str]:
    """Write tick_messages as ``parts`` files, in record-time order, under dst_root/tick_messages.parquet/."""
    table = pq.read_table(os.path.join(src_root, "tick_messages.parquet"))
    table = table.sort_by([(by, "ascending"), ("partition", "ascending"), ("offset", "ascending")][: 3 if by == "timestamp" else 2])
    folder = os.path.join(dst_root, "tick_messages.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), _staged(path))
    return paths


def _staged(path: str) -> str:
    # File sources skip names starting with "_", so a staged file is invisible until it lands.
    return os.path.join(os.path.dirname(path), "_" + os.path.basename(path))


def _land(path: str) -> None:
    os.rename(_staged(path), path)


def test_history_stream_across_batches_and_restart(spark, sf_small, scratch):
    paths = _split_in_arrival_order(sf_small, scratch, 4)
    out = os.path.join(scratch, "history")
    checkpoint = os.path.join(scratch, "checkpoint")
    for batch in (paths[:1], paths[1:3], paths[3:]):
        for p in batch:
            _land(p)
        messages = read_table_stream(spark, scratch, "tick_messages", max_files_per_trigger=1)
        jobs.await_all([jobs.history_stream(messages, out, checkpoint)])
    got = spark.read.parquet(out).select("partition", "offset", "symbol", "prices", "vols")
    assert_same_rows(got, scratch, STREAM_PRICE_HISTORY_SQL)


def test_decode_stream_restart_keeps_every_row_once(spark, sf_small, scratch):
    paths = _split_in_arrival_order(sf_small, scratch, 3)
    ticks, quarantine, ck = (os.path.join(scratch, n) for n in ("ticks", "quarantine", "ck"))
    for batch in (paths[:2], paths[2:], []):
        for p in batch:
            _land(p)
        messages = read_table_stream(spark, scratch, "tick_messages")
        jobs.await_all(jobs.decode_stream(messages, ticks, quarantine, ck))
    total = read_table(spark, sf_small, "tick_messages").count()
    decoded = spark.read.parquet(ticks)
    rejected = spark.read.parquet(quarantine)
    assert decoded.count() + rejected.count() == total
    keys = decoded.select("partition", "offset").unionByName(rejected.select("partition", "offset"))
    assert keys.distinct().count() == total


def test_enrich_stream_writes_rows_in_fixed_order(spark, sf_small, scratch):
    paths = _split_in_arrival_order(sf_small, scratch, 2)
    out = os.path.join(scratch, "enriched")
    ck = os.path.join(scratch, "ck")
    for batch in (paths[:1], paths[1:], []):
        for p in batch:
            _land(p)
        history = jobs.message_history(read_table_stream(spark, scratch, "tick_messages"))
        jobs.await_all([jobs.enrich_stream(history, out, ck)])
    enriched = read_enriched(spark, out)
    assert enriched.columns == ["symbol", "open", "high", "low", "close", "volume", "timestamp",
                                "realized_volatility", "final_forecast", "arima_pred", "xgboost_resid"]
    _cols, expected = duck_rows(scratch, STREAM_PRICE_HISTORY_SQL)
    assert enriched.count() == len(expected)
    bad = enriched.where("abs(final_forecast - (arima_pred + xgboost_resid)) > 1e-6 * abs(final_forecast) "
                         "AND NOT (arima_pred = 0.0 AND xgboost_resid = 0.0 AND final_forecast = close)")
    assert bad.count() == 0
    # The third run has no new input and adds nothing, and neither does a batch that is replayed.
    snapshot = enriched_table(spark, out).snapshot()
    assert snapshot.number == 2
    replayed = spark.createDataFrame([("S", 1.0, 1.0, None, 0.0, [1.0], [0.0])], "symbol string, price double, volume double, "
                                     "timestamp timestamp, realized_volatility double, prices array<double>, vols array<double>")
    jobs.enrich_batch_writer(out, ck)(replayed, 1)
    assert enriched_table(spark, out).snapshot() == snapshot


def test_stream_resumes_from_rebuilt_state(spark, sf_small, scratch):
    from tickcast.plans.messages import run_rebuild_state

    paths = _split_in_arrival_order(sf_small, scratch, 2)
    first_half = os.path.join(scratch, "first")
    os.makedirs(first_half)
    os.rename(_staged(paths[0]), os.path.join(first_half, "tick_messages.parquet"))
    state = os.path.join(scratch, "state")
    run_rebuild_state(spark, first_half, state)
    # A new stream, without checkpoint, over the second half only, continuing the state.
    _land(paths[1])
    out = os.path.join(scratch, "history")
    messages = read_table_stream(spark, scratch, "tick_messages")
    jobs.await_all([jobs.history_stream(messages, out, os.path.join(scratch, "ck"),
                                        initial=read_refreshed(spark, state))])
    got = spark.read.parquet(out).select("partition", "offset", "symbol", "prices", "vols")
    # The whole table's history, restricted to the second half's messages.
    whole = os.path.join(scratch, "whole")
    os.makedirs(whole)
    shutil.copy(os.path.join(sf_small, "tick_messages.parquet"), os.path.join(whole, "tick_messages.parquet"))
    second = pq.read_table(paths[1]).select(["partition", "offset"]).to_pylist()
    keys = ",".join(f"({r['partition']},{r['offset']})" for r in second)
    sql = (f"SELECT * FROM ({STREAM_PRICE_HISTORY_SQL}) h "
           f'WHERE ("partition", "offset") IN (SELECT * FROM (VALUES {keys}) v(a, b))')
    assert_same_rows(got, whole, sql)


def test_roll_history_matches_direct_formula():
    import numpy as np

    from tickcast.streaming.history import roll_history, round_half_even_6

    rng = np.random.default_rng(3)
    prices = list(100 * np.exp(np.cumsum(rng.normal(scale=0.01, size=250))))
    state_p, state_v = prices[:120][-100:], []
    # Direct: every tick's volatility from its own window of at most 100 prices.
    direct = []
    for k in range(1, len(prices) + 1):
        w = np.log(prices[max(0, k - 100):k])
        direct.append(float(np.std(np.diff(w))) if k > 1 else 0.0)
    direct = round_half_even_6(np.array(direct))
    _w, _vw, first, state_p, state_v = roll_history([], [], np.array(prices[:120]))
    _w, vol_windows, second, _p, _v = roll_history(state_p, state_v, np.array(prices[120:]))
    assert np.array_equal(np.concatenate([first, second]), direct)
    assert vol_windows[-1] == list(direct[-100:])
    assert round_half_even_6(np.array([0.0123455, 0.0123465, 2.5e-7, 0.1234565]))[:2].tolist() == [0.012346, 0.012346]


def test_frame_message_stream_equals_batch_on_odd_tables(spark, odd_root):
    from tickcast.plans.frames import frames_to_ticks_batch
    from tickcast.plans.streams import frames_to_ticks_stream

    stream = frames_to_ticks_stream(spark, odd_root)
    batch = frames_to_ticks_batch(spark, odd_root)
    assert stream.count() == batch.count() > 0
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_history_is_emitted_in_slices():
    from tickcast.streaming.history import SLICE_TICKS, make_history_function, roll_history

    class State:
        exists, get, value = False, None, None

        def update(self, value):
            self.value = value

    ticks = 3 * SLICE_TICKS + 7
    rows = pd.DataFrame({"symbol": "A", "n": range(ticks), "price": 100 + np.arange(ticks) % 13})
    state = State()
    slices = list(make_history_function(["n"], ["symbol", "n"])(("A",), iter([rows]), state))
    assert [len(s) for s in slices] == [SLICE_TICKS] * 3 + [7]
    _, _, volatility, prices, vols = roll_history([], [], rows["price"].to_numpy(dtype=float))
    assert np.allclose(np.concatenate([s["realized_volatility"] for s in slices]), volatility, atol=1.1e-6)
    assert state.value[0] == ticks and state.value[1] == prices


def test_history_without_windows_gives_the_tick_before():
    from types import SimpleNamespace

    from tickcast.streaming.history import SLICE_TICKS, make_history_function

    rows = pd.DataFrame({"symbol": "A", "n": range(SLICE_TICKS + 5), "price": 100 + np.arange(SLICE_TICKS + 5) % 13})

    def run(**settings):
        state = SimpleNamespace(exists=False, get=None, update=lambda value: None)
        return pd.concat(make_history_function(["n"], ["symbol", "n"], **settings)(("A",), iter([rows]), state), ignore_index=True)

    full, short = run(), run(windows=False)
    assert list(short.columns) == ["symbol", "n", "k", "realized_volatility", "previous_price", "previous_volatility"]
    assert short.iloc[0][["previous_price", "previous_volatility"]].isna().all()
    assert short["previous_price"].tolist()[1:] == [p[-2] for p in full["prices"][1:]]
    assert short["previous_volatility"].tolist()[1:] == [v[-2] for v in full["vols"][1:]]


def test_a_stream_without_usable_messages_gives_an_empty_result(spark, scratch):
    from tickcast.plans.streams import enrich_tick_stream
    from tickcast.schemas import TICK_MESSAGES

    spark.createDataFrame([], TICK_MESSAGES).write.parquet(os.path.join(scratch, "tick_messages.parquet"))
    assert enrich_tick_stream(spark, scratch).count() == 0


TICKS = ["symbol", "close", "volume", "timestamp", "realized_volatility"]


def test_a_stream_resumed_from_saved_state_equals_one_that_never_stopped(spark, sf_small):
    from tickcast.operators.messages import valid_messages
    from tickcast.plans.streams import enrich_tick_stream, stream_enrich_from_state

    messages = valid_messages(read_table(spark, sf_small, "tick_messages"))
    later = messages.where("record_timestamp >= timestamp'2026-03-06 00:00:00+00:00'").count()
    resumed, whole = stream_enrich_from_state(spark, sf_small), enrich_tick_stream(spark, sf_small)
    assert 0 < resumed.count() == later < whole.count()
    assert resumed.select(TICKS).exceptAll(whole.select(TICKS)).count() == 0
    near = "abs(a.final_forecast - b.final_forecast) <= 1e-6 * abs(a.final_forecast)"
    same_tick = " and ".join(f"a.{c} <=> b.{c}" for c in TICKS)
    assert resumed.alias("a").join(whole.alias("b"), F.expr(f"{same_tick} and {near}"), "left_anti").count() == 0


def test_history_and_live_ticks_fill_one_table(spark, sf_small):
    from tickcast.plans.streams import BACKFILL_THEN_STREAM_TICKS_SQL, backfill_then_stream

    table = backfill_then_stream(spark, sf_small)
    assert_same_rows(table.select(TICKS), sf_small, BACKFILL_THEN_STREAM_TICKS_SQL)
    assert table.where("final_forecast is null or arima_pred is null or xgboost_resid is null").count() == 0


def test_a_landed_topic_starts_anywhere_and_restarts_from_its_checkpoint(spark, sf_small, scratch):
    paths = _split_in_arrival_order(sf_small, scratch, 3, by="offset")
    topic, out, ck = (os.path.join(scratch, n) for n in ("tick_messages.parquet", "out", "ck"))
    whole = read_table(spark, sf_small, "tick_messages").where("partition <> 1 or offset >= 20").select("partition", "offset", "value")
    for batch in (paths[:1], paths[1:], []):
        for p in batch:
            _land(p)
        messages = read_landed_stream(spark, topic, {1: 20})
        jobs.await_all([jobs.quarantine_stream(messages.select("partition", "offset", "value"), out, ck)])
    got = spark.read.parquet(out)
    assert got.exceptAll(whole).count() == 0 == whole.exceptAll(got).count() and got.count() > 0


def test_published_records_have_one_offset_each(spark, scratch):
    topic = os.path.join(scratch, "topic")
    rows = [(f"k{i % 5}", f"v{i}", T0 + dt.timedelta(seconds=i), i) for i in range(60)]
    batches = [spark.createDataFrame(part, "key string, value string, record_timestamp timestamp, n long") for part in (rows[:25], rows[25:])]
    for number in (0, 0, 1, 1, 0):
        publish_batch(batches[number], topic, order=["record_timestamp", "n"], stream="s", batch=number)
    records = PublishedTable(spark, topic).read().orderBy("partition", "offset").collect()
    assert sorted(r["n"] for r in records) == list(range(60))
    for partition in range(3):
        held = [r for r in records if r["partition"] == partition]
        assert [r["offset"] for r in held] == list(range(len(held))) and [r["n"] for r in held] == sorted(r["n"] for r in held)
    assert len({(r["key"], r["partition"]) for r in records}) == 5


def test_a_rekeyed_topic_holds_each_usable_message_once(spark, sf_small, scratch):
    from tickcast.operators.messages import duplicate_messages, usable_records

    paths = _split_in_arrival_order(sf_small, scratch, 2)
    topic, ck = os.path.join(scratch, "by_symbol"), os.path.join(scratch, "ck")
    for path in (*paths, None):
        if path:
            _land(path)
        messages = read_table_stream(spark, scratch, "tick_messages")
        jobs.await_all([jobs.rekey_stream(messages, topic, ck, "ticks_by_symbol")])
    source = read_table(spark, sf_small, "tick_messages")
    resent = duplicate_messages(source).toDF("source_partition", "source_offset", "first_offset")
    expected = usable_records(source).join(resent, ["source_partition", "source_offset"], "left_anti")
    got = PublishedTable(spark, topic).read()
    fields = ["source_partition", "source_offset", "key", "value"]
    wanted = expected.withColumn("key", F.col("key").cast("binary")).select(fields)
    assert got.select(fields).exceptAll(wanted).count() == 0 == wanted.exceptAll(got.select(fields)).count()
    for rows in got.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("low"), F.max("offset").alias("high")).collect():
        assert (rows["low"], rows["high"]) == (0, rows["n"] - 1)
    assert got.groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0


def test_published_feed_gives_the_rows_of_its_trades(spark, odd_root):
    from tickcast.plans.streams import feed_to_enriched_stream

    frames, instruments = read_table(spark, odd_root, "feed_frames"), read_table(spark, odd_root, "instruments")
    usable, _ = jobs.frame_ticks(frames, instruments)
    got = feed_to_enriched_stream(spark, odd_root)
    fields = ["symbol", "close", "volume", "timestamp"]
    expected = usable.withColumn("close", F.col("price")).select(fields)
    assert got.select(fields).exceptAll(expected).count() == 0 == expected.exceptAll(got.select(fields)).count()
