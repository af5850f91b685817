"""Decoding tick messages and frames on hand-made lines, and the encode/decode round trip.

All payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickcast.functions import json as js
from tickcast.operators import frames as fr
from tickcast.operators import messages as msg
from tickcast.operators.ticks import valid_ticks
from tickcast.plans.frames import subscribed_trade_messages
from tickcast.schemas import FEED_FRAMES, INSTRUMENTS, TICK_MESSAGES
from tickcast.sources.tables import read_table

GOOD = '{"symbol":"A","price":1,"volume":2,"timestamp":1704067200123}'
CASES = {
    GOOD: True,
    '{"timestamp":1704067200123, "volume":2, "price":1, "symbol":"A", "note":"extra"}': True,
    '{"symbol":"A","price":1,"volume":0,"timestamp":1704067200123}': True,
    '{"symbol":"A","price":1.5e3,"volume":2,"timestamp":1704067200123.5}': True,
    '{"symbol":"A","price":"1.5","volume":2,"timestamp":1704067200123}': False,
    '{"symbol":"A","price":"NaN","volume":2,"timestamp":1704067200123}': False,
    '{"symbol":"A","price":0,"volume":2,"timestamp":1704067200123}': False,
    '{"symbol":"A","price":-1,"volume":2,"timestamp":1704067200123}': False,
    '{"symbol":"A","volume":2,"timestamp":1704067200123}': False,
    '{"symbol":"A","price":1,"volume":null,"timestamp":1704067200123}': False,
    '{"symbol":"A","price":1,"volume":2,"timestamp":"1704067200123"}': False,
    '{"symbol":7,"price":1,"volume":2,"timestamp":1704067200123}': False,
    '{"symbol":"A","price":1,"volume":2,"timestamp":1704067200123} trailing': False,
    '{"symbol":"A","price":1,"volume":2,"timest': False,
    "not json": False,
    "": False,
    "[1, 2]": False,
}


def _messages(spark, payloads):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(None, None if p is None else p.encode("utf-8"), "ticks_raw", 0, i, t, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TICK_MESSAGES)


def test_message_validity(spark):
    payloads = list(CASES) + [None]
    df = _messages(spark, payloads)
    valid = {r["offset"] for r in msg.valid_messages(df).collect()}
    rejected = {r["offset"] for r in msg.rejected_messages(df).collect()}
    assert valid.isdisjoint(rejected) and valid | rejected == set(range(len(payloads)))
    for i, p in enumerate(payloads):
        assert (i in valid) == bool(p is not None and CASES[p]), p


def test_decoded_values(spark):
    df = _messages(spark, [GOOD, '{"symbol":"A","price":1.5e3,"volume":2,"timestamp":1704067200123.5}'])
    rows = msg.valid_messages(df).orderBy("offset").collect()
    assert rows[0]["symbol"] == "A" and rows[0]["price"] == 1.0 and rows[0]["volume"] == 2.0
    assert rows[0]["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert rows[1]["price"] == 1500.0
    assert rows[1]["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123500)


def test_duplicates_compare_bytes(spark):
    payloads = [GOOD, GOOD, GOOD.replace(",", ", "), "", "", None, None]
    out = {(r["offset"], r["first_offset"]) for r in msg.duplicate_messages(_messages(spark, payloads)).collect()}
    assert out == {(1, 0), (4, 3)}


FRAME_LINES = [
    '{"type":"trade","data":[{"s":"A","p":10.5,"v":0.25,"t":1704067200123},'
    '{"s":"B","p":7,"v":1,"t":1704067200123,"c":null}]}',
    '{"type":"trade","data":[]}',
    '{"type":"ping"}',
    "not json",
    '{"data":[{"s":"A","p":"1","v":1}],"type":"trade"}',
    '{"type":"Trade","data":[{"s":"A","p":1,"v":1,"t":1}]}',
    '{"type":"trade","data":[{"s":"A","p":1,"v":1,"t":1}]',
]


def _frames(spark, lines):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, t, line) for i, line in enumerate(lines)], FEED_FRAMES)


def test_frame_parsing(spark):
    parsed = {r["frame_id"]: r for r in fr.parse_frames(_frames(spark, FRAME_LINES)).collect()}
    assert parsed[0]["parsed"] and parsed[0]["frame_type"] == "trade" and parsed[0]["trade_count"] == 2
    assert parsed[1]["trade_count"] == 0
    assert parsed[2]["frame_type"] == "ping" and parsed[2]["trade_count"] is None
    assert not parsed[3]["parsed"] and parsed[3]["frame_type"] is None
    assert parsed[5]["frame_type"] == "Trade"
    assert not parsed[6]["parsed"]
    rejected = {r["frame_id"] for r in fr.rejected_frames(_frames(spark, FRAME_LINES)).collect()}
    assert rejected == {3, 6}


def test_frame_trades(spark):
    trades = fr.explode_trades(_frames(spark, FRAME_LINES)).orderBy("frame_id", "position").collect()
    got = [(r["frame_id"], r["position"], r["symbol"], r["price"], r["volume"], r["trade_ms"]) for r in trades]
    assert got == [(0, 0, "A", 10.5, 0.25, 1704067200123), (0, 1, "B", 7.0, 1.0, 1704067200123),
                   (4, 0, "A", None, 1.0, None)]


def test_trade_messages_keep_subscribed_symbols_and_nulls(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    instruments = spark.createDataFrame(
        [("A", "X", "A", "USD", 2, True, t, None), ("B", "X", "B", "USD", 2, False, t, None)], INSTRUMENTS)
    out = subscribed_trade_messages(_frames(spark, FRAME_LINES), instruments).orderBy("frame_id", "position").collect()
    assert [(r["frame_id"], r["position"], r["key"]) for r in out] == [(0, 0, "A"), (4, 0, "A")]
    assert json.loads(out[0]["value"]) == {"symbol": "A", "price": 10.5, "volume": 0.25, "timestamp": 1704067200123}
    assert json.loads(out[1]["value"]) == {"symbol": "A", "price": None, "volume": 1.0, "timestamp": None}


def test_encode_then_decode_round_trip(spark, sf_small):
    ticks = valid_ticks(read_table(spark, sf_small, "trade_ticks")).dropDuplicates(["seq"])
    encoded = msg.encode_ticks(ticks)
    for r in encoded.limit(50).collect():
        body = json.loads(r["value"])
        assert set(body) == {"symbol", "price", "volume", "timestamp"}
        assert isinstance(body["timestamp"], int) and r["key"] == body["symbol"]
    as_topic = encoded.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                              F.lit("ticks_raw").alias("topic"), F.lit(0).alias("partition"),
                              F.col("seq").alias("offset"), F.col("timestamp"), F.lit(0).alias("timestampType"))
    back = msg.valid_messages(as_topic).select(F.col("offset").alias("seq"), "symbol", "price", "volume", "timestamp")
    original = ticks.select("seq", "symbol", "price", "volume", "timestamp")
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0


def test_frame_lines_from_text_files(spark, scratch):
    import os

    from tickcast.sources.frames import read_frame_lines

    folder = os.path.join(scratch, "frames")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("\n".join(FRAME_LINES[:4]) + "\n")
    lines = read_frame_lines(spark, folder)
    assert lines.count() == 4 and lines.where("received_at IS NULL").count() == 0
    trades = fr.explode_trades(lines).collect()
    assert sorted((r["position"], r["symbol"]) for r in trades) == [(0, "A"), (1, "B")]


def test_frames_to_ticks_batch_matches_sql_after_parsing(spark, sf_small):
    from tests.oracle import duck_rows
    from tickcast.plans.frames import EXPLODED_TRADES_SQL, frames_to_ticks_batch

    got = sorted((r["frame_id"], r["position"], r["key"],
                  tuple(json.loads(r["value"])[k] for k in ("symbol", "price", "volume", "timestamp")))
                 for r in frames_to_ticks_batch(spark, sf_small).collect())
    sql = (f"SELECT * FROM ({EXPLODED_TRADES_SQL}) e "
           "WHERE symbol IN (SELECT symbol FROM instruments WHERE subscribed)")
    _cols, rows = duck_rows(sf_small, sql)
    want = sorted((r[0], r[1], r[2], (r[2], r[3], r[4], r[5])) for r in rows)
    assert got == want


def test_encoded_ticks_match_valid_ticks(spark, sf_small):
    from tests.oracle import duck_rows
    from tickcast.plans.ticks import VALID_TICKS_SQL, encode_tick_messages

    got = {r["seq"]: (r["key"], json.loads(r["value"])) for r in encode_tick_messages(spark, sf_small).collect()}
    _cols, rows = duck_rows(sf_small, f"SELECT seq, symbol, price, volume, epoch_ms(\"timestamp\") FROM ({VALID_TICKS_SQL}) v")
    assert len(got) == len(rows)
    for seq, symbol, price, volume, ms in rows:
        key, body = got[seq]
        assert key == symbol and body == {"symbol": symbol, "price": price, "volume": volume, "timestamp": ms}


def test_only_whole_json_objects_count(spark):
    # Deliberately corrupted lines, made up for this test.
    good = ['{"a": 1}', ' {"a": {"b": [1, 2]}} ', '{"a": 1, "a": 2}', "{}"]
    bad = ['{"a": 1}]', '{"a": 1}] junk', '{"a": 1}} junk', "{'a': 1}", '{"a": 1} {"b": 2}', '{"a": 1', "[1]", "", None, '{"a": 1},{"b": 2}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    found = {r["text"]: r["ok"] for r in rows.withColumn("ok", js.is_json_object(F.col("text"))).collect()}
    assert found == {t: True for t in good} | {t: False for t in bad}


def test_a_repeated_key_in_one_trade_keeps_the_frame(spark):
    line = '{"type":"trade","data":[{"s":"A","p":1.5,"p":1.5,"v":1,"t":5},{"s":"B","p":2.5,"v":1,"t":6}]}'
    frames = spark.createDataFrame([(1, line)], "frame_id long, value string")
    assert fr.parse_frames(frames).first()["trade_count"] == 2
    assert [(r["symbol"], r["price"]) for r in fr.explode_trades(frames).orderBy("position").collect()] == [("A", 1.5), ("B", 2.5)]
