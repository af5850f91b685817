"""Declared schemas of every table the jobs read or write.

All columns are nullable, as in the sources. ``seq`` is the tie-breaking tick id
added on top of the wire format.
"""

from pyspark.sql import types as T

TRADE_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Records of the tick topic, in the shape a Kafka source returns them.
TICK_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEED_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("price_decimals", T.IntegerType()),
    T.StructField("subscribed", T.BooleanType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("delisted_at", T.TimestampType()),
])

# The enriched tick table, the 11 columns in their fixed order.
ENRICHED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("realized_volatility", T.DoubleType()),
    T.StructField("final_forecast", T.DoubleType()),
    T.StructField("arima_pred", T.DoubleType()),
    T.StructField("xgboost_resid", T.DoubleType()),
])
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

# Alerts on price jumps: the tick's place in the topic, its log return and the volatility before it.
PRICE_SHOCKS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("log_return", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# Per-symbol streaming state: the last prices and their volatilities, oldest first.
HISTORY_STATE = T.StructType([
    T.StructField("ticks", T.LongType()),
    T.StructField("prices", T.ArrayType(T.DoubleType())),
    T.StructField("vols", T.ArrayType(T.DoubleType())),
])

TABLE_SCHEMAS = {
    "trade_ticks": TRADE_TICKS,
    "tick_messages": TICK_MESSAGES,
    "feed_frames": FEED_FRAMES,
    "instruments": INSTRUMENTS,
    "enriched_ticks": ENRICHED,
    "events": EVENTS,
}
