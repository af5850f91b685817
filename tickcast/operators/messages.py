"""Tick messages: decode topic records into ticks, and encode ticks into records.

A message is usable when its value is UTF-8 text of one JSON object whose
``symbol`` is a JSON string and whose ``price``, ``volume`` and ``timestamp``
(epoch milliseconds) are unquoted JSON numbers, none null, with the price finite
and above zero. Extra fields are allowed and a zero volume is a legal trade.
Everything else goes to the quarantine with its topic position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.functions import json as js
from tickcast.functions.numeric import is_positive_price
from tickcast.functions.time import epoch_ms_to_timestamp, timestamp_to_epoch_ms

TICK_FIELDS = ("symbol", "price", "volume", "timestamp")


def message_text(value: Column) -> Column:
    """A binary payload as text, or null when it is not valid UTF-8."""
    return F.when(F.is_valid_utf8(value.cast("string")), value.cast("string"))


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Decode every record, keeping all its columns.

    Adds ``symbol``, ``price``, ``volume``, ``trade_time`` (the epoch milliseconds
    as a microsecond timestamp, fractions kept) and ``_valid``. The record's own
    ``timestamp`` column is left as it is. The payload is parsed once.
    """
    fields = js.object_fields(message_text(F.col(value)), list(TICK_FIELDS))
    staged = messages.withColumn("_obj", fields)
    decoded = staged.withColumns({
        "symbol": js.typed_value(F.col("_obj.symbol"), "string"),
        "price": js.typed_value(F.col("_obj.price"), "number"),
        "volume": js.typed_value(F.col("_obj.volume"), "number"),
        "_ms": js.typed_value(F.col("_obj.timestamp"), "number"),
    }).withColumn("trade_time", epoch_ms_to_timestamp(F.col("_ms")))
    valid = (F.col("symbol").isNotNull() & F.col("volume").isNotNull() & F.col("trade_time").isNotNull()
             & is_positive_price(F.col("price")))
    return decoded.withColumn("_valid", F.coalesce(valid, F.lit(False))).drop("_obj", "_ms")


def _keep_where(df: DataFrame, condition: str, columns: list[Column]) -> DataFrame:
    """Rows where ``condition`` holds, projected to ``columns``, emitted by a generator.

    A plain filter on decoded fields would be pushed below the decoding projection
    and repeat the JSON parse once per field reference; emitting zero or one row per
    record keeps the parse in one place.
    """
    return df.select(F.inline(F.when(F.col(condition), F.array(F.struct(*columns)))))


def valid_messages(messages: DataFrame) -> DataFrame:
    """Usable messages as ticks: partition, offset, symbol, price, volume, timestamp
    (the trade time), plus the record time as ``record_timestamp``."""
    decoded = decode_messages(messages)
    cols = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("record_timestamp"),
            F.col("symbol"), F.col("price"), F.col("volume"), F.col("trade_time").alias("timestamp")]
    return _keep_where(decoded, "_valid", cols)


def usable_records(messages: DataFrame) -> DataFrame:
    """Usable messages as they were sent: ``value``, their symbol as ``key``, the record time as
    ``record_timestamp`` and their position as ``source_partition`` and ``source_offset``."""
    cols = [F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
            F.col("timestamp").alias("record_timestamp"), F.col("symbol").alias("key"), F.col("value")]
    return _keep_where(decode_messages(messages), "_valid", cols)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Quarantine: messages that cannot become ticks, with their topic position."""
    decoded = decode_messages(messages).withColumn("_rejected", ~F.col("_valid"))
    return _keep_where(decoded, "_rejected", [F.col("partition"), F.col("offset"), F.col("value")])


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialise ticks into topic records keyed by symbol.

    The value is UTF-8 JSON with exactly the keys symbol, price, volume and
    timestamp; the timestamp is written as whole epoch milliseconds (an integer),
    and null fields are written as null rather than dropped.
    """
    body = F.struct(
        F.col("symbol").alias("symbol"), F.col("price").alias("price"), F.col("volume").alias("volume"),
        timestamp_to_epoch_ms(F.col("timestamp")).alias("timestamp"))
    return ticks.withColumns({
        "key": F.col("symbol"),
        "value": F.to_json(body, {"ignoreNullFields": "false"}),
    })


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Records whose exact payload already appeared at a lower offset of the same
    topic partition: partition, offset and ``first_offset``.

    Payloads are compared byte for byte; null payloads never match. The first
    offsets come from an aggregation (map-side combined, so a payload repeated
    millions of times is no hot task), and the join back is split by adaptive
    skew handling when one payload dominates.
    """
    present = messages.where(F.col("value").isNotNull()).select("topic", "partition", "offset", "value")
    firsts = (present.groupBy("topic", "partition", "value")
              .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("_copies"))
              .where(F.col("_copies") > 1).drop("_copies"))
    return (present.join(firsts, ["topic", "partition", "value"], "inner")
            .where(F.col("offset") > F.col("first_offset"))
            .select("partition", "offset", "first_offset"))
