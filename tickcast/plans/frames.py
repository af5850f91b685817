"""Jobs over landed websocket frames: parse, quarantine, flatten, and turn into messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators import frames as fr
from tickcast.operators.ticks import filter_symbols, subscribed_symbols
from tickcast.sources.tables import read_table


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_frames")


def parse_feed_frames(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its frame type and trade count, marking lines that are not JSON objects."""
    return fr.parse_frames(_frames(spark, root)).select("frame_id", "frame_type", "trade_count", "parsed")


def rejected_feed_frames(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be read as one JSON object, copied unchanged."""
    return fr.rejected_frames(_frames(spark, root)).select("frame_id", "received_at", "value")


def explode_frame_trades(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per trade of every trade frame; no symbol filter."""
    return fr.explode_trades(_frames(spark, root)).select(
        "frame_id", "position", "symbol", "price", "volume", "trade_ms")


def subscribed_trade_messages(frames: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trades of subscribed symbols as topic records (frame_id, position, key, value)."""
    trades = filter_symbols(fr.explode_trades(frames), subscribed_symbols(instruments))
    return fr.trades_to_messages(trades).select("frame_id", "position", "key", "value")


def frames_to_ticks_batch(spark: SparkSession, root: str) -> DataFrame:
    """Landed frames turned into one tick message per trade of a subscribed symbol."""
    return subscribed_trade_messages(_frames(spark, root), read_table(spark, root, "instruments"))


# Reference SQL (DuckDB) for the frame jobs.
PARSED_FRAMES_SQL = """
WITH j AS (SELECT frame_id, received_at, value, CASE WHEN json_valid(value) THEN value END AS jt FROM feed_frames)
SELECT frame_id, received_at, CASE WHEN json_type(jt) = 'OBJECT' THEN jt END AS obj, value,
       coalesce(json_type(jt) = 'OBJECT', false) AS parsed
FROM j
"""

PARSE_FEED_FRAMES_SQL = f"""
SELECT frame_id,
       CASE WHEN json_type(obj, '$.type') = 'VARCHAR' THEN json_extract_string(obj, '$.type') END AS frame_type,
       CASE WHEN json_type(obj, '$.data') = 'ARRAY' THEN CAST(json_array_length(obj, '$.data') AS INTEGER) END
         AS trade_count,
       parsed
FROM ({PARSED_FRAMES_SQL}) p
"""

REJECTED_FEED_FRAMES_SQL = f"""
SELECT frame_id, received_at, value FROM ({PARSED_FRAMES_SQL}) p WHERE NOT parsed
"""

EXPLODED_TRADES_SQL = f"""
WITH tf AS (
  SELECT frame_id, obj FROM ({PARSED_FRAMES_SQL}) p
  WHERE json_type(obj, '$.type') = 'VARCHAR' AND json_extract_string(obj, '$.type') = 'trade'
    AND json_type(obj, '$.data') = 'ARRAY'
), e AS (
  SELECT frame_id, CAST(i AS INTEGER) AS position, json_extract(obj, '$.data[' || i || ']') AS el
  FROM tf, range(CAST(json_array_length(obj, '$.data') AS BIGINT)) r(i)
)
SELECT frame_id, position,
  CASE WHEN json_type(el, '$.s') = 'VARCHAR' THEN json_extract_string(el, '$.s') END AS symbol,
  CASE WHEN json_type(el, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(el, '$.p') AS DOUBLE) END AS price,
  CASE WHEN json_type(el, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(el, '$.v') AS DOUBLE) END AS volume,
  CASE WHEN json_type(el, '$.t') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.t') AS BIGINT) END AS trade_ms
FROM e
"""

EXPLODE_FRAME_TRADES_SQL = EXPLODED_TRADES_SQL


def run_frames_to_topic(spark: SparkSession, root: str, servers: str, quarantine_path: str,
                        topic: str = "ticks_raw") -> None:
    """The batch ingest job: quarantine unreadable frame lines, then publish one tick
    message per trade of a subscribed symbol to ``topic``, keyed by symbol. A
    delivery error fails the job (the Kafka sink waits for every acknowledgement)."""
    from tickcast.sources.sinks import append
    from tickcast.sources.topic import publish

    frames = _frames(spark, root)
    append(fr.rejected_frames(frames), quarantine_path)
    publish(subscribed_trade_messages(frames, read_table(spark, root, "instruments")).select("key", "value"),
            servers, topic)
