"""The streaming jobs: decode the tick topic, carry per-symbol history, enrich,
and turn landed frames into tick messages.

Every job writes through checkpointed sinks: the file sink records each
micro-batch in its log, and the enriched table keeps the number of the last batch
of every stream that appends to it, so a restart from the checkpoint neither loses
nor repeats rows. The JDBC append is at-least-once: a batch replayed after a
failure can be inserted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickcast.functions.numeric import is_positive_price
from tickcast.functions.time import epoch_ms_to_timestamp
from tickcast.operators import frames as fr
from tickcast.operators import messages as msg
from tickcast.operators.enrich import enrich_runs, enrich_windows
from tickcast.operators.ticks import filter_symbols, subscribed_symbols
from tickcast.operators.windows import fit_tasks
from tickcast.schemas import ENRICHED_COLUMNS
from tickcast.sources.jdbc import append_enriched_jdbc
from tickcast.sources.landed_topic import RECORDS_PER_TASK, publish_stream
from tickcast.sources.published import PublishedTable, checkpoint_id
from tickcast.sources.sinks import enriched_rows, enriched_table
from tickcast.streaming.history import stream_history

MESSAGE_ORDER = ("record_timestamp", "partition", "offset")
SHOCK_VOLATILITIES, SHOCK_HISTORY = 5.0, 10
FRAME_ORDER = ("received_at", "frame_id", "position")


@dataclass
class Trigger:
    """How a streaming job runs: until the input is drained (``available_now``),
    on a processing-time interval, or with the default (as fast as possible)."""
    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer


@dataclass
class JdbcTarget:
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return trigger.apply(writer.outputMode("append")).start()


def quarantine_stream(rows: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append rejected rows to a quarantine folder."""
    return _file_sink(rows, path, checkpoint, trigger)


def decode_stream(messages: DataFrame, ticks_path: str, quarantine_path: str, checkpoint_root: str,
                  trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Continuously decode topic records: usable ticks to ``ticks_path``, the rest with
    their topic position to ``quarantine_path``. Two queries, one checkpoint each."""
    ticks = msg.valid_messages(messages).select("partition", "offset", "symbol", "price", "volume", "timestamp")
    rejected = msg.rejected_messages(messages)
    return [
        _file_sink(ticks, ticks_path, os.path.join(checkpoint_root, "ticks"), trigger),
        _file_sink(rejected, quarantine_path, os.path.join(checkpoint_root, "quarantine"), trigger),
    ]


def message_history(messages: DataFrame, initial: DataFrame | None = None, where: Column | None = None,
                    windows: bool = True, runs: bool = False) -> DataFrame:
    """Usable messages with each symbol's history carried in checkpointed state,
    ordered by record time, partition and offset; repeats are separate ticks.
    ``where`` may choose among the usable messages. ``initial`` is an optional table of saved
    histories that the stream continues. See ``stream_history`` for ``windows`` and ``runs``."""
    ticks = msg.valid_messages(messages)
    ticks = ticks if where is None else ticks.where(where)
    return stream_history(ticks, MESSAGE_ORDER,
                          ["symbol", "partition", "offset", "record_timestamp", "price", "volume", "timestamp"],
                          initial=initial, windows=windows, runs=runs)


def history_stream(messages: DataFrame, out_path: str, checkpoint: str, trigger: Trigger = Trigger(),
                   initial: DataFrame | None = None) -> StreamingQuery:
    """Per-tick volatility and both windows, appended to a file sink."""
    hist = message_history(messages, initial).select(
        "partition", "offset", "symbol", "k", "realized_volatility", "prices", "vols")
    return _file_sink(hist, out_path, checkpoint, trigger)


def shock_stream(messages: DataFrame, out_path: str, checkpoint: str, threshold: float = SHOCK_VOLATILITIES,
                 trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append an alert for every tick whose log return exceeds ``threshold`` times the volatility before it.

    A symbol's first ``SHOCK_HISTORY`` ticks raise none. After a flat window any change of the price does.
    """
    before = F.col("previous_volatility")
    change = F.log(F.col("price")) - F.log(F.col("previous_price"))
    alerts = message_history(messages, windows=False).where(F.col("k") > SHOCK_HISTORY).select(
        "partition", "offset", "symbol", "timestamp", "price", change.alias("log_return"), before.alias("volatility")).where(
        F.abs("log_return") > F.lit(threshold) * F.col("volatility"))
    return _file_sink(alerts, out_path, checkpoint, trigger)


def enrich_batch_writer(out_path: str, checkpoint: str, jdbc: JdbcTarget | None = None,
                        first_residual: str = "level") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: forecast a micro-batch of history rows and append
    the enriched rows to the table at ``out_path``. An empty micro-batch writes nothing,
    and one that the table already holds is not added again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = checkpoint_id(spark, checkpoint)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            # The stateful output is partitioned by symbol; spread the fits evenly.
            if "_run" in batch.columns:
                enriched = enrich_runs(batch.repartition(fit_tasks(spark), "symbol", "_run"), first_residual, keep=())
            else:
                enriched = enrich_windows(batch.repartition(fit_tasks(spark)), first_residual, keep=())
            enriched = enriched_rows(enriched)
            if jdbc is not None:
                enriched = enriched.persist(StorageLevel.MEMORY_AND_DISK)
            enriched_table(spark, out_path).append(enriched, stream, batch_id)
            if jdbc is not None:
                append_enriched_jdbc(enriched.select(*ENRICHED_COLUMNS), jdbc.url, jdbc.table, jdbc.properties)
                enriched.unpersist()
        finally:
            batch.unpersist()

    return write


def enrich_stream(history: DataFrame, out_path: str, checkpoint: str, trigger: Trigger = Trigger(),
                  jdbc: JdbcTarget | None = None, first_residual: str = "level") -> StreamingQuery:
    """Forecast every tick of a history stream and append the rows to the enriched table
    at ``out_path``, which batch jobs may write as well (and to a database table if given)."""
    writer = (history.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(enrich_batch_writer(out_path, checkpoint, jdbc, first_residual)))
    return trigger.apply(writer).start()


def frame_messages_stream(frames: DataFrame, instruments: DataFrame, topic_path: str, quarantine_path: str,
                          checkpoint_root: str, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Continuously turn landed frame lines into tick messages of subscribed symbols and publish
    them, keyed by symbol; lines that are not JSON objects go to the quarantine."""
    messages = filter_symbols(fr.explode_trades(frames), subscribed_symbols(instruments))
    out = fr.trades_to_messages(messages).select(*FRAME_ORDER, "key", "value")
    published = publish_stream(out, topic_path, os.path.join(checkpoint_root, "messages"), order=FRAME_ORDER, recorded="received_at")
    return [
        trigger.apply(published).start(),
        _file_sink(fr.rejected_frames(frames), quarantine_path, os.path.join(checkpoint_root, "quarantine"), trigger),
    ]


def frame_ticks(frames: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trades of frames split into usable ticks of subscribed symbols and the rest.

    Usable: symbol a subscribed instrument, price and volume numbers with the price
    finite and above zero, trade time an integer of epoch milliseconds.
    """
    trades = fr.explode_trades(frames)
    subscribed = subscribed_symbols(instruments).select(F.col("symbol").alias("_sub"))
    marked = trades.join(subscribed, trades["symbol"] == subscribed["_sub"], "left")
    ok = (F.col("_sub").isNotNull() & F.col("volume").isNotNull() & F.col("trade_ms").isNotNull()
          & is_positive_price(F.col("price")))
    marked = marked.withColumn("_ok", F.coalesce(ok, F.lit(False))).drop("_sub")
    usable = marked.where("_ok").select(
        "frame_id", "received_at", "position", "symbol", "price", "volume",
        epoch_ms_to_timestamp(F.col("trade_ms")).alias("timestamp"))
    unusable = marked.where(~F.col("_ok")).select("frame_id", "received_at", "position", "symbol", "price",
                                                  "volume", "trade_ms")
    return usable, unusable


def publish_feed_streams(frames: DataFrame, instruments: DataFrame, topic_path: str, quarantine_root: str,
                         checkpoint_root: str, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Continuously publish the usable trades of landed frames as tick messages keyed by symbol.

    A symbol's messages keep the order in which its trades were received (received_at, frame_id,
    position). Unreadable lines and unusable trades go to two quarantine sinks.
    """
    usable, unusable = frame_ticks(frames, instruments)
    messages = msg.encode_ticks(usable).select(*FRAME_ORDER, "key", "value")
    published = publish_stream(messages, topic_path, os.path.join(checkpoint_root, "publish"), order=FRAME_ORDER, recorded="received_at")
    return [
        trigger.apply(published).start(),
        _file_sink(fr.rejected_frames(frames), os.path.join(quarantine_root, "frames"),
                   os.path.join(checkpoint_root, "quarantine_frames"), trigger),
        _file_sink(unusable, os.path.join(quarantine_root, "trades"),
                   os.path.join(checkpoint_root, "quarantine_trades"), trigger),
    ]


def rekey_stream(messages: DataFrame, topic_path: str, checkpoint: str, topic: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Continuously republish usable messages keyed by symbol, without those that were sent again.

    A message was sent again if its partition held the same bytes before. What was published so far
    tells that for earlier micro-batches. The new records keep their old position as
    ``source_partition`` and ``source_offset``.
    """
    records = msg.usable_records(messages)

    def first_ones(batch: DataFrame) -> DataFrame:
        first = batch.groupBy("source_partition", "value").agg(F.min_by(F.struct("source_offset", "record_timestamp", "key"),
                                                                        "source_offset").alias("first"))
        fresh = first.select("source_partition", "value", "first.*")
        table = PublishedTable(batch.sparkSession, topic_path)
        if table.snapshot().folders:
            fresh = fresh.join(table.read().select("source_partition", "value"), ["source_partition", "value"], "left_anti")
        return fresh

    writer = publish_stream(records, topic_path, checkpoint, first_ones, order=("source_offset", "source_partition"), topic=topic,
                            bucket=F.floor(F.col("source_offset") / F.lit(RECORDS_PER_TASK)))
    return trigger.apply(writer).start()


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for every query to finish (or fail) and raise the first error."""
    for q in queries:
        q.awaitTermination(timeout)
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")

