"""Landed websocket frames: parse, quarantine, and flatten trades into ticks.

A frame line is ``{"type": "trade", "data": [{"s": ..., "p": ..., "v": ..., "t": ...}]}``.
Only lines that are exactly one JSON object count; among them only frames whose
type is exactly ``trade`` and whose ``data`` is an array carry trades. Non-trade
frames (ping, error, "Trade") are ignored, not rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.functions import json as js


def parse_frames(frames: DataFrame, value: str = "value") -> DataFrame:
    """Every frame line with ``parsed``, ``frame_type`` and ``trade_count`` added.

    ``frame_type`` is the top-level type when it is a JSON string; ``trade_count``
    the length of ``data`` when it is an array; both null when not parsed. The
    line is parsed once; ``_data`` keeps the text of each trade, so that a fault in
    one trade, such as a repeated key, leaves the others and the count alone.
    """
    text = F.col(value)
    staged = frames.withColumns({
        "parsed": js.is_json_object(text),
        "_obj": js.object_fields(text, ["type"], "data ARRAY<STRING>"),
    })
    return staged.withColumns({
        "frame_type": js.typed_value(F.col("_obj.type"), "string"),
        "_data": F.col("_obj.data"),
    }).withColumn("trade_count", F.when(F.col("_data").isNotNull(), F.size(F.col("_data")).cast("int"))).drop("_obj")


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Quarantine: lines that are not exactly one JSON object, copied unchanged."""
    return frames.where(~js.is_json_object(F.col("value")))


def explode_trades(frames: DataFrame) -> DataFrame:
    """One row per trade of every trade frame, with the vendor's short names renamed.

    Columns added: ``position`` (0-based index in ``data``), ``symbol`` (s),
    ``price`` (p), ``volume`` (v) and ``trade_ms`` (t). A field that is missing,
    null or of the wrong JSON type is null. Frames received twice give their
    trades twice, under each frame id. Non-trade frames emit no rows; the trade
    array is generated directly (no separate filter), so each line is parsed once.
    """
    parsed = parse_frames(frames)
    is_trade = F.coalesce(F.col("frame_type") == F.lit("trade"), F.lit(False))
    trades = F.when(is_trade, F.col("_data"))
    exploded = parsed.select(*frames.columns, F.posexplode(trades).alias("position", "_trade"))
    t = F.from_json("_trade", "s VARIANT, p VARIANT, v VARIANT, t VARIANT")
    return exploded.withColumn("_trade", t).withColumns({
        "position": F.col("position").cast("int"),
        "symbol": js.typed_value(F.col("_trade.s"), "string"),
        "price": js.typed_value(F.col("_trade.p"), "number"),
        "volume": js.typed_value(F.col("_trade.v"), "number"),
        "trade_ms": js.typed_value(F.col("_trade.t"), "integer"),
    }).drop("_trade")


def trades_to_messages(trades: DataFrame) -> DataFrame:
    """Topic records for trades: ``key`` is the symbol and ``value`` JSON text with
    exactly symbol, price, volume and timestamp (the trade epoch milliseconds), nulls
    written as null."""
    body = F.struct(F.col("symbol").alias("symbol"), F.col("price").alias("price"),
                    F.col("volume").alias("volume"), F.col("trade_ms").alias("timestamp"))
    return trades.withColumns({"key": F.col("symbol"), "value": F.to_json(body, {"ignoreNullFields": "false"})})
