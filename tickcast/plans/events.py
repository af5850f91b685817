"""Jobs on ticks built from the shared event table, the smallest end-to-end slice.

An event becomes a tick: symbol = event_type, price = value, volume = the number
``k`` in the JSON text ``props``, timestamp = ``ts`` truncated to the millisecond,
seq = event_id. Only the stand-in symbol ``purchase`` is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.numeric import is_positive_price
from tickcast.operators.arima import yule_walker_forecast
from tickcast.operators.ordering import number_in_order, time_bucket
from tickcast.operators.windows import trailing_windows
from tickcast.sources.tables import read_table

STAND_IN_SYMBOL = "purchase"


def events_as_ticks(events: DataFrame) -> DataFrame:
    """Valid ticks built from events (seq, symbol, price, volume, timestamp)."""
    ticks = events.select(
        F.col("event_id").alias("seq"), F.col("event_type").alias("symbol"), F.col("value").alias("price"),
        F.get_json_object("props", "$.k").try_cast("double").alias("volume"),
        F.date_trunc("millisecond", F.col("ts")).cast("timestamp_ntz").alias("timestamp"))
    valid = (F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & F.col("volume").isNotNull()
             & is_positive_price(F.col("price")))
    return ticks.where(valid)


def _purchase_ticks(spark: SparkSession, root: str) -> DataFrame:
    ticks = events_as_ticks(read_table(spark, root, "events")).where(F.col("symbol") == F.lit(STAND_IN_SYMBOL))
    return number_in_order(ticks, "symbol", ("timestamp", "seq"), time_bucket(F.col("timestamp")))


def events_tick_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Price and rolling volatility of every valid tick of the stand-in symbol."""
    out = trailing_windows(_purchase_ticks(spark, root), features=["realized_volatility"])
    return out.select("seq", "timestamp", "price", "realized_volatility")


def events_yule_walker_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Yule-Walker one-step price forecast of every valid tick of the stand-in symbol."""
    return yule_walker_forecast(_purchase_ticks(spark, root)).select("seq", "arima_pred")


EVENTS_TICK_VOLATILITY_SQL = """
WITH t AS (
  SELECT event_id AS seq, event_type AS symbol, value AS price,
         TRY_CAST(json_extract_string(props, '$.k') AS DOUBLE) AS volume,
         date_trunc('millisecond', ts) AS "timestamp"
  FROM events
), v AS (
  SELECT * FROM t WHERE symbol = 'purchase' AND "timestamp" IS NOT NULL AND volume IS NOT NULL
    AND isfinite(price) AND price > 0
), r AS (
  SELECT *, ln(price) - lag(ln(price)) OVER (ORDER BY "timestamp", seq) AS lr FROM v
)
SELECT seq, "timestamp", price,
       round_even(coalesce(stddev_pop(lr) OVER (ORDER BY "timestamp", seq ROWS BETWEEN 98 PRECEDING AND CURRENT ROW), 0.0), 6)
         AS realized_volatility
FROM r
"""
