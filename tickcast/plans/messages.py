"""Jobs over the raw tick topic: decode, quarantine, replays, lateness and state rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.operators import messages as msg
from tickcast.operators.lateness import late_rows
from tickcast.operators.ordering import DEFAULT_BUCKET, with_adaptive_bucket
from tickcast.operators.windows import latest_histories
from tickcast.session import checkpoint_root
from tickcast.sources.sinks import refresh_table
from tickcast.sources.tables import read_table

# Order of a symbol's messages as the stream sees them: record time, then position.
ARRIVAL_ORDER = ("record_timestamp", "partition", "offset")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_messages")


def decode_tick_messages(spark: SparkSession, root: str) -> DataFrame:
    """Usable tick messages as typed ticks, repeats included."""
    return msg.valid_messages(_messages(spark, root)).select(
        "partition", "offset", "symbol", "price", "volume", "timestamp")


def rejected_tick_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot become ticks, with their topic position."""
    return msg.rejected_messages(_messages(spark, root))


def duplicate_tick_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages sent more than once: every copy after the first, with the first offset."""
    return msg.duplicate_messages(_messages(spark, root))


def decoded_once(messages: DataFrame) -> DataFrame:
    """Usable messages decoded once and saved as a checkpoint in the shared checkpoint
    folder, for jobs that read them in several branches: parsing the raw payloads
    is the expensive part, and the decoded rows are much narrower."""
    checkpoint_root(messages.sparkSession)
    return msg.valid_messages(messages).checkpoint(eager=True)


def late_message_report(spark: SparkSession, root: str, bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Valid messages that arrived after a newer trade of the same symbol, with how late."""
    ticks = with_adaptive_bucket(decoded_once(_messages(spark, root)), "symbol", "record_timestamp", bucket_unit)
    late = late_rows(ticks, "symbol", ARRIVAL_ORDER, "timestamp", F.col("_tb"))
    return late.select("partition", "offset", "symbol", "timestamp", "lateness_ms")


def rebuild_stream_state(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's streaming history rebuilt from the whole topic: tick count and
    the last 100 prices and volatilities, oldest first."""
    return message_state(_messages(spark, root))


def message_state(messages: DataFrame) -> DataFrame:
    """Each symbol's history after ``messages``, as a stream over them would hold it."""
    return latest_histories(decoded_once(messages), ARRIVAL_ORDER)


def run_rebuild_state(spark: SparkSession, root: str, state_path: str) -> None:
    """Write every symbol's history rebuilt from the whole topic, so that a stream started
    at the topic's end can continue it (``initial`` of ``streaming.jobs.message_history``)."""
    refresh_table(rebuild_stream_state(spark, root), state_path)


# Reference SQL (DuckDB). JSON types: a number is BIGINT, UBIGINT or DOUBLE, text is VARCHAR.
DECODED_MESSAGES_SQL = """
WITH m AS (
  SELECT "partition", "offset", "timestamp" AS record_timestamp, value, try(decode(value)) AS txt
  FROM tick_messages
), j AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jt FROM m
), o AS (
  SELECT *, CASE WHEN json_type(jt) = 'OBJECT' THEN jt END AS obj FROM j
), f AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.symbol') = 'VARCHAR' THEN json_extract_string(obj, '$.symbol') END AS symbol,
    CASE WHEN json_type(obj, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(obj, '$.price') AS DOUBLE) END AS price,
    CASE WHEN json_type(obj, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(obj, '$.volume') AS DOUBLE) END AS volume,
    CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(obj, '$.timestamp') AS DOUBLE) END AS ms
  FROM o
)
SELECT *, make_timestamp(CAST(round(ms * 1000) AS BIGINT)) AS trade_time,
       coalesce(symbol IS NOT NULL AND volume IS NOT NULL AND ms IS NOT NULL AND isfinite(price) AND price > 0, false)
         AS ok
FROM f
"""

DECODE_TICK_MESSAGES_SQL = f"""
SELECT "partition", "offset", symbol, price, volume, trade_time AS "timestamp"
FROM ({DECODED_MESSAGES_SQL}) d WHERE ok
"""

REJECTED_TICK_MESSAGES_SQL = f"""
SELECT "partition", "offset", value FROM ({DECODED_MESSAGES_SQL}) d WHERE NOT ok
"""

DUPLICATE_TICK_MESSAGES_SQL = """
SELECT "partition", "offset", first_offset FROM (
  SELECT "partition", "offset", min("offset") OVER (PARTITION BY topic, "partition", value) AS first_offset
  FROM tick_messages WHERE value IS NOT NULL
) t WHERE "offset" > first_offset
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH v AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) d WHERE ok),
r AS (
  SELECT "partition", "offset", symbol, trade_time AS "timestamp",
         max(trade_time) OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM v
)
SELECT "partition", "offset", symbol, "timestamp",
       CAST((epoch_us(latest) - epoch_us("timestamp")) // 1000 AS BIGINT) AS lateness_ms
FROM r WHERE latest > "timestamp"
"""

REBUILD_STREAM_STATE_SQL = f"""
WITH v AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) d WHERE ok),
r AS (
  SELECT *, ln(price) - lag(ln(price)) OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset") AS lr
  FROM v
), rv AS (
  SELECT *, round_even(coalesce(stddev_pop(lr) OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset"
                                                     ROWS BETWEEN 98 PRECEDING AND CURRENT ROW), 0.0), 6) AS vol
  FROM r
), w AS (
  SELECT symbol, count(*) OVER (PARTITION BY symbol) AS ticks,
         row_number() OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset") AS k,
         list(price) OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset"
                           ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS prices,
         list(vol) OVER (PARTITION BY symbol ORDER BY record_timestamp, "partition", "offset"
                         ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS vols
  FROM rv
)
SELECT symbol, ticks, prices, vols FROM w WHERE k = ticks
"""
