"""Streaming jobs run over a folder of tables until the input is drained.

Each function starts the job with a fresh checkpoint and sink under the
session's checkpoint folder, runs it with an available-now trigger (all landed
data, then stop) and returns what the sink holds. Run continuously, the same
jobs take a processing-time trigger instead (see ``tickcast.streaming.jobs``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators import ticks as tk
from tickcast.operators.enrich import enrich_numbered
from tickcast.operators.messages import rejected_messages
from tickcast.operators.windows import latest_histories
from tickcast.plans.messages import DECODE_TICK_MESSAGES_SQL, DECODED_MESSAGES_SQL, message_state
from tickcast.schemas import PRICE_SHOCKS
from tickcast.session import run_folder
from tickcast.sources.landed_topic import read_landed_stream
from tickcast.sources.published import PublishedTable
from tickcast.sources.sinks import enriched_rows, enriched_table, read_enriched, read_refreshed, refresh_table
from tickcast.sources.tables import read_table, read_table_stream, table_path
from tickcast.sources.topic import TICK_TOPIC
from tickcast.streaming import jobs


def stream_decode_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Decode the tick topic continuously; usable ticks out, the rest to the quarantine."""
    work = run_folder(spark, "stream_decode_ticks")
    messages = read_table_stream(spark, root, "tick_messages")
    jobs.await_all(jobs.decode_stream(messages, os.path.join(work, "ticks"), os.path.join(work, "quarantine"),
                                      os.path.join(work, "checkpoints")))
    return spark.read.parquet(os.path.join(work, "ticks")).select(
        "partition", "offset", "symbol", "price", "volume", "timestamp")


def _history(spark: SparkSession, root: str, name: str) -> DataFrame:
    work = run_folder(spark, name)
    messages = read_table_stream(spark, root, "tick_messages")
    out = os.path.join(work, "history")
    jobs.await_all([jobs.history_stream(messages, out, os.path.join(work, "checkpoint"))])
    return spark.read.parquet(out)


def stream_realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Rolling volatility of every usable message, kept per symbol across micro-batches."""
    return _history(spark, root, "stream_realized_volatility").select(
        "partition", "offset", "symbol", "realized_volatility")


def stream_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price and volatility windows of every usable message, kept per symbol across micro-batches."""
    return _history(spark, root, "stream_price_history").select("partition", "offset", "symbol", "prices", "vols")


def enrich_tick_stream(spark: SparkSession, root: str, starting_offsets: str | dict[int, int] = "earliest") -> DataFrame:
    """The main streaming job: subscribe to the tick topic, carry history, forecast and append enriched rows."""
    work = run_folder(spark, "enrich_tick_stream")
    messages = read_landed_stream(spark, table_path(root, "tick_messages"), starting_offsets)
    out = os.path.join(work, "enriched")
    queries = [
        jobs.enrich_stream(jobs.message_history(messages, runs=True), out, os.path.join(work, "checkpoint")),
        jobs.quarantine_stream(rejected_messages(messages), os.path.join(work, "quarantine"),
                               os.path.join(work, "checkpoint_quarantine")),
    ]
    jobs.await_all(queries)
    return read_enriched(spark, out)


def frames_to_ticks_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed frames turned continuously into published tick messages of subscribed symbols."""
    work = run_folder(spark, "frames_to_ticks_stream")
    frames = read_table_stream(spark, root, "feed_frames")
    instruments = read_table(spark, root, "instruments")
    topic = os.path.join(work, TICK_TOPIC)
    jobs.await_all(jobs.frame_messages_stream(frames, instruments, topic, os.path.join(work, "quarantine"),
                                              os.path.join(work, "checkpoints")))
    return PublishedTable(spark, topic).read().select(
        "frame_id", "position", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def feed_to_enriched_stream(spark: SparkSession, root: str) -> DataFrame:
    """End to end: landed frames are published as tick messages, and the topic is consumed and enriched."""
    work = run_folder(spark, "feed_to_enriched_stream")
    frames = read_table_stream(spark, root, "feed_frames")
    instruments = read_table(spark, root, "instruments")
    topic, out = os.path.join(work, TICK_TOPIC), os.path.join(work, "enriched")
    jobs.await_all(jobs.publish_feed_streams(frames, instruments, topic, os.path.join(work, "quarantine"),
                                             os.path.join(work, "checkpoints")))
    history = jobs.message_history(read_landed_stream(spark, topic), runs=True)
    jobs.await_all([jobs.enrich_stream(history, out, os.path.join(work, "checkpoints", "enrich"))])
    return read_enriched(spark, out)


def rekey_tick_topic(spark: SparkSession, root: str, starting_offsets: str | dict[int, int] = "earliest") -> DataFrame:
    """The tick topic republished, keyed by pair and without the producer's resent messages, so that each
    pair's ticks share one partition and can be consumed in order."""
    work = run_folder(spark, "rekey_tick_topic")
    messages = read_landed_stream(spark, table_path(root, "tick_messages"), starting_offsets)
    topic = os.path.join(work, "ticks_by_symbol")
    jobs.await_all([
        jobs.rekey_stream(messages, topic, os.path.join(work, "checkpoint"), "ticks_by_symbol"),
        jobs.quarantine_stream(rejected_messages(messages), os.path.join(work, "quarantine"),
                               os.path.join(work, "checkpoint_quarantine")),
    ])
    return PublishedTable(spark, topic).read().select(
        "source_partition", "source_offset", F.col("key").cast("string").alias("key"), "value", "partition", "offset")


def price_shock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Ticks whose price jumped far beyond the pair's realized volatility, found on the live topic."""
    work = run_folder(spark, "price_shock_alerts")
    out = os.path.join(work, "alerts")
    jobs.await_all([jobs.shock_stream(read_table_stream(spark, root, "tick_messages"), out, os.path.join(work, "checkpoint"))])
    return spark.read.schema(PRICE_SHOCKS).parquet(out)


def backfill_then_stream(spark: SparkSession, root: str, cutover: str = "2026-03-06 00:00:00+00:00") -> DataFrame:
    """Fill one enriched table from both sides: ticks traded before ``cutover`` from the tick table, later
    ones from the live topic, whose windows continue each pair's history."""
    work = run_folder(spark, "backfill_then_stream")
    out, state = os.path.join(work, "enriched"), os.path.join(work, "state")
    ticks = read_table(spark, root, "trade_ticks")
    past = ticks.where(F.col("timestamp") < F.lit(cutover).cast("timestamp"))
    enriched_table(spark, out).replace(enriched_rows(enrich_numbered(tk.ordered_ticks(past))))
    refresh_table(tk.invalid_ticks(ticks), os.path.join(work, "quarantine_ticks"))
    refresh_table(latest_histories(tk.valid_ticks(past), tk.TICK_ORDER, "seq"), state)
    messages = read_table_stream(spark, root, "tick_messages")
    history = jobs.message_history(messages, initial=read_refreshed(spark, state),
                                   where=F.col("timestamp") >= F.lit(cutover).cast("timestamp"), runs=True)
    jobs.await_all([
        jobs.enrich_stream(history, out, os.path.join(work, "checkpoint")),
        jobs.quarantine_stream(rejected_messages(messages), os.path.join(work, "quarantine"),
                               os.path.join(work, "checkpoint_quarantine")),
    ])
    return read_enriched(spark, out)


def stream_enrich_from_state(spark: SparkSession, root: str, lost_at: str = "2026-03-06 00:00:00+00:00") -> DataFrame:
    """Resume the enrichment without its checkpoint: the messages recorded before ``lost_at`` are reduced to a
    state table, and a new stream continues from that table with the first message after them."""
    work = run_folder(spark, "stream_enrich_from_state")
    out, state = os.path.join(work, "enriched"), os.path.join(work, "state")
    recorded_later = F.col("timestamp") >= F.lit(lost_at).cast("timestamp")
    topic = read_table(spark, root, "tick_messages")
    refresh_table(message_state(topic.where(~recorded_later)), state)
    starts = {row["partition"]: row["first"] for row in (
        topic.where(recorded_later).groupBy("partition").agg(F.min("offset").alias("first")).collect())}
    messages = read_landed_stream(spark, table_path(root, "tick_messages"), starts).where(recorded_later)
    history = jobs.message_history(messages, initial=read_refreshed(spark, state), runs=True)
    jobs.await_all([jobs.enrich_stream(history, out, os.path.join(work, "checkpoint"))])
    return read_enriched(spark, out)


# Reference SQL (DuckDB): the final result of each stream over the whole table.

STREAM_DECODE_TICKS_SQL = DECODE_TICK_MESSAGES_SQL

MESSAGE_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) d WHERE ok),
r AS (
  SELECT *, ln(price) - lag(ln(price)) OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset") AS lr
  FROM v
), rv AS (
  SELECT *, round_even(coalesce(stddev_pop(lr) OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset"
                                                     ROWS BETWEEN 98 PRECEDING AND CURRENT ROW), 0.0), 6) AS vol
  FROM r
)
SELECT "partition", "offset", symbol, vol AS realized_volatility,
       list(price) OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset"
                         ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS prices,
       list(vol) OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset"
                       ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS vols
FROM rv
"""

PRICE_SHOCK_ALERTS_SQL = f"""
WITH v AS (SELECT *, row_number() OVER w AS k, lag(ln(price)) OVER w AS before
           FROM ({DECODED_MESSAGES_SQL}) d WHERE ok WINDOW w AS (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset")),
h AS (SELECT "partition", "offset", vols FROM ({MESSAGE_HISTORY_SQL}) h)
SELECT "partition", "offset", symbol, trade_time AS "timestamp", price, ln(price) - before AS log_return, vols[-2] AS volatility
FROM v JOIN h USING ("partition", "offset") WHERE k > 10 AND abs(ln(price) - before) > 5 * vols[-2]
"""

STREAM_REALIZED_VOLATILITY_SQL = f"""
SELECT "partition", "offset", symbol, realized_volatility FROM ({MESSAGE_HISTORY_SQL}) h
"""

STREAM_PRICE_HISTORY_SQL = f"""
SELECT "partition", "offset", symbol, prices, vols FROM ({MESSAGE_HISTORY_SQL}) h
"""

# The ticks and volatilities of ``backfill_then_stream``; forecasts have no SQL.
BACKFILL_THEN_STREAM_TICKS_SQL = f"""
WITH past AS (
  SELECT DISTINCT ON (seq) symbol, price, volume, "timestamp", 0 AS live, "timestamp" AS arrived, 0 AS part, seq AS pos FROM trade_ticks
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(volume)
    AND "timestamp" < TIMESTAMPTZ '2026-03-06 00:00:00+00'
), live AS (
  SELECT symbol, price, volume, trade_time AS "timestamp", 1 AS live, record_timestamp AS arrived, "partition" AS part, "offset" AS pos
  FROM ({DECODED_MESSAGES_SQL}) d WHERE ok AND trade_time >= TIMESTAMP '2026-03-06 00:00:00'
), r AS (
  SELECT *, ln(price) - lag(ln(price)) OVER (PARTITION BY symbol ORDER BY live, arrived, part, pos) AS lr
  FROM (SELECT * FROM past UNION ALL SELECT * FROM live)
)
SELECT symbol, price AS close, volume, "timestamp",
       round_even(coalesce(stddev_pop(lr) OVER (PARTITION BY symbol ORDER BY live, arrived, part, pos
                                                ROWS BETWEEN 98 PRECEDING AND CURRENT ROW), 0.0), 6) AS realized_volatility
FROM r
"""
