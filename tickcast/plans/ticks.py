"""Jobs over the decoded tick table: shapes, windows, state and data reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.functions.numeric import is_finite, is_positive_price
from tickcast.operators import ticks as tk
from tickcast.operators.ordering import latest_in_order
from tickcast.operators.windows import latest_histories, trailing_windows
from tickcast.sources.tables import read_table

HOT_SYMBOL = "ORBX:KTHUSD"


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_ticks")


def tick_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Every valid tick shaped as an OHLCV row (open = high = low = close = price)."""
    valid = tk.valid_ticks(_ticks(spark, root)).dropDuplicates(["seq"])
    return tk.tick_ohlcv(valid).select("seq", "symbol", "open", "high", "low", "close", "volume", "timestamp")


def intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute open, high, low, close and volume bars of every pair, for charts and bar-based analysis.

    A minute without a valid tick has no bar. Bars are partly built before the shuffle,
    so the hot pair's ticks never meet in one task.
    """
    valid = tk.valid_ticks(_ticks(spark, root)).where(is_finite(F.col("volume"))).dropDuplicates(["seq"])
    place = F.struct("timestamp", "seq")
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / F.lit(60)) * F.lit(60))
    return (valid.groupBy("symbol", minute.alias("bar_start"))
            .agg(F.min_by("price", place).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", place).alias("close"), F.sum("volume").alias("volume")))


def symbol_return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely the hourly returns of every two subscribed pairs move together, to judge a portfolio's risk.

    A return needs a trade in its hour and in the hour before. Ticks are first reduced to one closing
    price per pair and hour, a table that does not grow with trading; only that is joined with itself, on the hour.
    """
    hour = F.floor(F.unix_seconds("timestamp") / F.lit(3600)).alias("hour")
    subscribed = tk.subscribed_symbols(read_table(spark, root, "instruments"))
    closes = (tk.filter_symbols(tk.valid_ticks(_ticks(spark, root)), subscribed)
              .groupBy("symbol", hour).agg(F.max_by("price", F.struct("timestamp", "seq")).alias("close")))
    in_order = Window.partitionBy("symbol").orderBy("hour")
    change = F.log("close") - F.log(F.lag("close").over(in_order))
    returns = (closes.withColumn("change", F.when(F.lag("hour").over(in_order) == F.col("hour") - 1, change))
               .where("change is not null").select("symbol", "hour", "change"))
    a, b = (returns.toDF(f"symbol_{side}", "hour", side) for side in "ab")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return (a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
            .agg(F.count(F.lit(1)).alias("hours"), F.when(varies, F.corr("a", "b")).alias("correlation"))
            .where("hours >= 2"))


SYMBOL_RETURN_CORRELATIONS_SQL = """
WITH v AS (
  SELECT DISTINCT ON (seq) seq, symbol, price, "timestamp" FROM trade_ticks
  WHERE symbol IN (SELECT symbol FROM instruments WHERE subscribed) AND "timestamp" IS NOT NULL AND price IS NOT NULL
    AND volume IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(volume)
), c AS (
  SELECT DISTINCT ON (symbol, hour) symbol, date_trunc('hour', "timestamp") AS hour, price FROM v ORDER BY symbol, hour, "timestamp" DESC, seq DESC
), r AS (
  SELECT n.symbol, n.hour, ln(n.price) - ln(p.price) AS change
  FROM c n JOIN c p ON p.symbol = n.symbol AND p.hour = n.hour - INTERVAL 1 HOUR
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 2
"""


def tick_log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Log return of each valid tick against the previous tick of its symbol."""
    numbered = tk.ordered_ticks(_ticks(spark, root))
    out = trailing_windows(numbered, features=["log_return"])
    return out.select("seq", "symbol", "timestamp", "log_return")


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Rolling realized volatility of every valid tick over its symbol's last 100 prices."""
    numbered = tk.ordered_ticks(_ticks(spark, root))
    out = trailing_windows(numbered, features=["realized_volatility"])
    return out.select("seq", "symbol", "timestamp", "price", "realized_volatility")


def price_history_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each valid tick's trailing window of up to 100 prices, oldest first."""
    numbered = tk.ordered_ticks(_ticks(spark, root))
    return trailing_windows(numbered, features=["prices"]).select("seq", "symbol", "prices")


def volatility_history_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each valid tick's trailing window of up to 100 stored volatilities, aligned with its prices."""
    numbered = tk.ordered_ticks(_ticks(spark, root))
    return trailing_windows(numbered, features=["vols"]).select("seq", "symbol", "vols")


def symbol_price_volatility(spark: SparkSession, root: str, symbol: str = HOT_SYMBOL) -> DataFrame:
    """Price and rolling volatility at every valid tick of one symbol.

    The symbol filter is applied before any window, so it reaches the Parquet scan;
    other symbols are never read past the row-group statistics.
    """
    ticks = _ticks(spark, root).where(F.col("symbol") == F.lit(symbol))
    numbered = tk.ordered_ticks(ticks)
    out = trailing_windows(numbered, features=["realized_volatility"])
    return out.select("seq", "timestamp", "price", "realized_volatility")


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def ticks_for_day(ticks: DataFrame, day: str | dt.date, history: int) -> DataFrame:
    """Valid ticks of one UTC day plus the ``history`` ticks before it of each symbol, numbered in order.

    Of earlier days only each symbol's last ticks are shuffled. Ordinals start at the first tick
    returned, which gives the same windows. Adds ``_on_day``.
    """
    start, end = day_bounds(day)
    valid = tk.valid_ticks(ticks)
    before = latest_in_order(valid.where(F.col("timestamp") < F.lit(start)), "symbol", tk.TICK_ORDER, history, "seq",
                             total=False).drop("k")
    on_day = valid.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    numbered = tk.number_ticks(before.unionByName(on_day))
    return numbered.withColumn("_on_day", F.col("timestamp") >= F.lit(start))


def day_realized_volatility(spark: SparkSession, root: str, day: str = "2026-03-05") -> DataFrame:
    """Rolling volatility of one UTC day's ticks, with windows reaching into earlier days."""
    numbered = ticks_for_day(_ticks(spark, root), day, history=99)
    out = trailing_windows(numbered, features=["realized_volatility"])
    return out.where(F.col("_on_day")).select("seq", "symbol", "timestamp", "realized_volatility")


def latest_symbol_state(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's final price and volatility windows after the whole tick table."""
    last_tick = (F.col("seq").alias("last_seq"), F.col("timestamp").alias("last_timestamp"))
    return latest_histories(tk.valid_ticks(_ticks(spark, root)), tk.TICK_ORDER, "seq", keep=last_tick)


def symbol_tick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ticks per symbol, valid and in total, with the time range.

    Copies of a ``seq`` collapse in a first aggregation keyed by (symbol, seq),
    which spreads a hot symbol over many tasks; the per-symbol totals are then a
    partial-then-final aggregation of already small rows.
    """
    ticks = _ticks(spark, root).where(F.col("symbol").isNotNull())
    valid = (F.col("timestamp").isNotNull() & F.col("volume").isNotNull() & is_positive_price(F.col("price"))
             & is_finite(F.col("volume")))
    per_seq = (ticks.groupBy("symbol", "seq")
               .agg(F.max(valid.cast("int")).alias("_valid"), F.min("timestamp").alias("_first"),
                    F.max("timestamp").alias("_last")))
    return (per_seq.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("ticks"), F.sum("_valid").cast("bigint").alias("valid_ticks"),
                 F.min("_first").alias("first_timestamp"), F.max("_last").alias("last_timestamp")))


def replayed_tick_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tick ids loaded more than once, with how many rows carry them."""
    return (_ticks(spark, root).groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def subscribed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Tick rows of subscribed symbols, copied unchanged (no validation here)."""
    symbols = tk.subscribed_symbols(read_table(spark, root, "instruments"))
    return tk.filter_symbols(_ticks(spark, root), symbols)


# Reference SQL (DuckDB, over views named after the tables) stating what the
# window jobs return; the tests compare the Spark jobs with it.
VALID_TICKS_SQL = """
SELECT DISTINCT ON (seq) seq, symbol, price, volume, "timestamp"
FROM trade_ticks
WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
  AND isfinite(price) AND price > 0 AND isfinite(volume)
"""

REALIZED_VOLATILITY_SQL = f"""
WITH v AS ({VALID_TICKS_SQL}),
r AS (
  SELECT *, ln(price) - lag(ln(price)) OVER (PARTITION BY symbol ORDER BY "timestamp", seq) AS lr FROM v
)
SELECT seq, symbol, "timestamp", price,
       round_even(coalesce(stddev_pop(lr) OVER (PARTITION BY symbol ORDER BY "timestamp", seq
                                                ROWS BETWEEN 98 PRECEDING AND CURRENT ROW), 0.0), 6)
         AS realized_volatility
FROM r
"""

TICK_LOG_RETURNS_SQL = f"""
WITH v AS ({VALID_TICKS_SQL})
SELECT seq, symbol, "timestamp",
       ln(price) - lag(ln(price)) OVER (PARTITION BY symbol ORDER BY "timestamp", seq) AS log_return
FROM v
"""

TICK_OHLCV_SQL = f"""
WITH v AS ({VALID_TICKS_SQL})
SELECT seq, symbol, price AS open, price AS high, price AS low, price AS close, volume, "timestamp" FROM v
"""

SYMBOL_PRICE_VOLATILITY_SQL = f"""
SELECT seq, "timestamp", price, realized_volatility FROM ({REALIZED_VOLATILITY_SQL}) t
WHERE symbol = 'ORBX:KTHUSD'
"""

DAY_REALIZED_VOLATILITY_SQL = f"""
SELECT seq, symbol, "timestamp", realized_volatility FROM ({REALIZED_VOLATILITY_SQL}) t
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-06 00:00:00+00'
"""

PRICE_HISTORY_ARRAYS_SQL = f"""
WITH v AS ({VALID_TICKS_SQL})
SELECT seq, symbol, list(price) OVER (PARTITION BY symbol ORDER BY "timestamp", seq
                                      ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS prices
FROM v
"""

VOLATILITY_HISTORY_ARRAYS_SQL = f"""
SELECT seq, symbol, list(realized_volatility) OVER (PARTITION BY symbol ORDER BY "timestamp", seq
                                                    ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS vols
FROM ({REALIZED_VOLATILITY_SQL}) t
"""

LATEST_SYMBOL_STATE_SQL = f"""
WITH rv AS ({REALIZED_VOLATILITY_SQL}),
w AS (
  SELECT symbol, seq, "timestamp",
         count(*) OVER (PARTITION BY symbol) AS ticks,
         row_number() OVER (PARTITION BY symbol ORDER BY "timestamp", seq) AS k,
         list(price) OVER (PARTITION BY symbol ORDER BY "timestamp", seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS prices,
         list(realized_volatility) OVER (PARTITION BY symbol ORDER BY "timestamp", seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS vols
  FROM rv
)
SELECT symbol, ticks, seq AS last_seq, "timestamp" AS last_timestamp, prices, vols FROM w WHERE k = ticks
"""

SYMBOL_TICK_COUNTS_SQL = """
WITH s AS (
  SELECT symbol, seq,
         max(CASE WHEN "timestamp" IS NOT NULL AND volume IS NOT NULL AND price IS NOT NULL AND isfinite(price)
                       AND price > 0 AND isfinite(volume) THEN 1 ELSE 0 END) AS ok,
         min("timestamp") AS t0, max("timestamp") AS t1
  FROM trade_ticks WHERE symbol IS NOT NULL GROUP BY symbol, seq
)
SELECT symbol, count(*) AS ticks, sum(ok) AS valid_ticks, min(t0) AS first_timestamp, max(t1) AS last_timestamp
FROM s GROUP BY symbol
"""

REPLAYED_TICK_ROWS_SQL = """
SELECT seq, count(*) AS copies FROM trade_ticks GROUP BY seq HAVING count(*) > 1
"""

SUBSCRIBED_TICKS_SQL = """
SELECT t.* FROM trade_ticks t WHERE t.symbol IN (SELECT symbol FROM instruments WHERE subscribed)
"""


def late_tick_report(spark: SparkSession, root: str, seq_bucket: int = 1_000_000) -> DataFrame:
    """Ticks loaded after a newer tick of the same symbol (lower seq, later trade time),
    with how late they were in whole milliseconds. Copies of a seq count once."""
    from tickcast.operators.lateness import late_rows

    rows = _ticks(spark, root).where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select("seq", "symbol", "timestamp")
    bucket = F.floor(F.col("seq") / F.lit(seq_bucket))
    late = late_rows(rows, "symbol", ["seq"], "timestamp", bucket, distinct_on="seq")
    return late.select("seq", "symbol", "timestamp", "lateness_ms")


def encode_tick_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks serialised as topic records keyed by symbol (value is JSON text)."""
    from tickcast.operators.messages import encode_ticks

    valid = tk.valid_ticks(_ticks(spark, root)).dropDuplicates(["seq"])
    return encode_ticks(valid).select("seq", "key", "value")


LATE_TICK_REPORT_SQL = """
WITH t AS (
  SELECT DISTINCT ON (seq) seq, symbol, "timestamp" FROM trade_ticks
  WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), r AS (
  SELECT *, max("timestamp") OVER (PARTITION BY symbol ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM t
)
SELECT seq, symbol, "timestamp", CAST((epoch_us(latest) - epoch_us("timestamp")) // 1000 AS BIGINT) AS lateness_ms
FROM r WHERE latest > "timestamp"
"""


def run_publish_ticks(spark: SparkSession, root: str, servers: str, topic: str = "ticks_raw") -> None:
    """Publish every valid tick to the tick topic keyed by symbol; delivery errors fail the job."""
    from tickcast.sources.topic import publish

    publish(encode_tick_messages(spark, root).select("key", "value"), servers, topic)

INTRADAY_BARS_SQL = """
WITH valid AS (
  SELECT DISTINCT ON (seq) * FROM trade_ticks
  WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(volume))
SELECT symbol, date_trunc('minute', "timestamp") AS bar_start, arg_min(price, ("timestamp", seq)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, ("timestamp", seq)) AS close, sum(volume) AS volume
FROM valid GROUP BY ALL
"""
