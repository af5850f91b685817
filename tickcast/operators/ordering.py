"""Per-symbol tick order at any skew.

Every per-symbol computation here is a trailing window over a symbol's ticks in
a fixed order. A plain ``Window.partitionBy("symbol")`` sends a whole symbol to
one task, and one pair may hold a third of all ticks. Instead:

1. ``number_in_order`` gives every tick its 1-based ordinal ``k`` within its
   symbol. Ticks are cut into (symbol, time bucket) groups; a small table of
   counts per group gives each group its starting ordinal, and a row number
   inside the group completes ``k``. Only the count table is ordered per symbol.
2. ``chunk_by_ordinal`` cuts each symbol into chunks of ``chunk_rows``
   consecutive ticks and copies the ``halo`` ticks before a chunk into it, so a
   trailing window of up to ``halo + 1`` ticks is exact inside every chunk. Each
   chunk is one bounded window partition, however hot its symbol is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ticks per window partition for the chunked windows. Plain windows use big
# chunks, so the copied halo (at most 198 ticks) is well under 1% of the rows;
# windows that feed model fits use small chunks, so that even a single symbol's
# fits spread over many tasks (the halo rows are never fitted).
DEFAULT_CHUNK_ROWS = 50_000
FIT_CHUNK_ROWS = 1_000
# Width of the time buckets used to number ticks; buckets are aligned to UTC
# days so a day is always a whole number of buckets.
DEFAULT_BUCKET = "hour"


# Rows a (key, bucket) group may hold before its bucket is split into seconds.
MAX_BUCKET_ROWS = 2_000_000


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def time_bucket(ts: Column, unit: str = DEFAULT_BUCKET) -> Column:
    """Start of the UTC ``unit`` (second, minute, hour or day) holding ``ts``.

    Computed from epoch microseconds, so buckets line up with UTC days whatever
    the session time zone.
    """
    width = _UNIT_SECONDS[unit] * 1_000_000
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.timestamp_micros(F.floor(micros / F.lit(width)).cast("bigint") * F.lit(width))


def with_adaptive_bucket(df: DataFrame, key: str | Sequence[str], ts: str, unit: str = DEFAULT_BUCKET,
                         fine_unit: str = "second", max_rows: int = MAX_BUCKET_ROWS,
                         name: str = "_tb") -> DataFrame:
    """Add a time bucket column that is ``unit`` wide, or ``fine_unit`` wide inside the
    (key, ``unit``) groups holding more than ``max_rows`` rows.

    The row number inside a bucket is one sort per bucket, so a bucket must stay
    small however dense a hot key's trading gets. The list of heavy groups is a
    partial-then-final count, tiny (usually empty), and joined back by the
    planner's size-checked broadcast. Both widths are aligned to UTC days and the
    bucket never decreases along time order.
    """
    keys = _key_cols(key)
    coarse = time_bucket(F.col(ts), unit)
    heavy = (df.groupBy(*keys, coarse.alias("_coarse")).agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > F.lit(max_rows)).select(*keys, "_coarse", F.lit(True).alias("_heavy")))
    marked = df.withColumn("_coarse", coarse).join(heavy, [*keys, "_coarse"], "left")
    bucket = F.when(F.col("_heavy"), time_bucket(F.col(ts), fine_unit)).otherwise(F.col("_coarse"))
    return marked.withColumn(name, bucket).drop("_coarse", "_heavy")


def _key_cols(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def number_in_order(df: DataFrame, key: str | Sequence[str], order: Sequence[str], bucket: Column,
                    distinct_on: str | None = None, ordinal: str = "k", total: str | None = "_total") -> DataFrame:
    """Add ``ordinal``: the 1-based position of each row within its key in ``order``.

    ``bucket`` must never decrease along ``order`` (a time bucket of the first
    order column). With ``distinct_on``, rows repeating that column's value are
    whole copies of one tick: they are counted once and only one copy is kept.
    """
    keys = _key_cols(key)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    # Rank inside each (key, bucket) first; the bucket sizes then come from the
    # ranks on data already partitioned by (key, bucket), and only the small
    # table of bucket offsets travels back to the rows.
    ranked = _rank_in_bucket(df.withColumn("_bucket", bucket), in_bucket, distinct_on)
    sizes = ranked.groupBy(*keys, "_bucket").agg(F.max("_r").cast("bigint").alias("_n"))
    offsets = _offsets(sizes, keys).select(*keys, "_bucket", "_start", "_total")
    numbered = ranked.join(offsets, [*keys, "_bucket"], "inner")
    numbered = (numbered.withColumn(ordinal, (F.col("_start") + F.col("_r")).cast("bigint"))
                .drop("_r", "_start", "_bucket"))
    if not total:
        return numbered.drop("_total")
    if total != "_total":
        numbered = numbered.withColumnRenamed("_total", total)
    return numbered


def _rank_in_bucket(staged: DataFrame, in_bucket, distinct_on: str | None) -> DataFrame:
    """Add ``_r``, the rank inside (key, bucket); with ``distinct_on`` copies (adjacent
    in the order) share a rank and all but the first are dropped."""
    if not distinct_on:
        return staged.withColumn("_r", F.row_number().over(in_bucket))
    copy = F.coalesce(F.lag(distinct_on).over(in_bucket) == F.col(distinct_on), F.lit(False))
    return (staged.withColumn("_r", F.dense_rank().over(in_bucket)).withColumn("_copy", copy)
            .where(~F.col("_copy")).drop("_copy"))


def _offsets(sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Bucket sizes ``_n`` to the ticks before each bucket (``_start``) and per key (``_total``)."""
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        *keys, "_bucket", "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_start"),
        F.sum("_n").over(Window.partitionBy(*keys)).cast("bigint").alias("_total"),
    )


def latest_in_order(df: DataFrame, key: str, order: Sequence[str], limit: int, distinct_on: str | None = None,
                    total: bool = True) -> DataFrame:
    """The last ``limit`` rows of each key in ``order``, numbered by ``k`` as ``number_in_order`` does.

    Each task drops all but its own last rows before the shuffle, so a key's history is neither moved
    nor sorted. ``k`` comes from the key's count, returned as ``_total``; without ``total``, it starts
    from 1 at the first row that is returned. With ``distinct_on``, copies of a row count once.
    """
    latest_first = Window.partitionBy(key).orderBy(*(F.col(c).desc() for c in order))
    rank = F.dense_rank() if distinct_on else F.row_number()
    last = df.withColumn("_r", rank.over(latest_first)).where(F.col("_r") <= F.lit(limit))
    if distinct_on:
        last = last.dropDuplicates([key, distinct_on])
    if total:
        count = F.count_distinct(distinct_on) if distinct_on else F.count(F.lit(1))
        totals = df.groupBy(key).agg(count.cast("bigint").alias("_total"))
        last = last.join(totals, key)
    else:
        last = last.withColumn("_total", F.max("_r").over(Window.partitionBy(key)))
    numbered = last.withColumn("k", (F.col("_total") - F.col("_r") + F.lit(1)).cast("bigint")).drop("_r")
    return numbered if total else numbered.drop("_total")


def chunk_by_ordinal(df: DataFrame, halo: int, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                     ordinal: str = "k", ahead: int = 0) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` ordinals and copy the last ``halo``
    rows of each chunk into the next one, and its first ``ahead`` rows into the one before.

    Adds ``_chunk`` and ``_halo`` (true on the copies, which only serve as window
    history and must be dropped after the windows). Window partitions are then
    (key, ``_chunk``), each holding at most ``chunk_rows + halo + ahead`` rows.
    """
    if chunk_rows <= max(halo, ahead):
        raise ValueError("chunk_rows must exceed the halo")
    pos = F.col(ordinal) - F.lit(1)
    home = F.floor(pos / F.lit(chunk_rows)).cast("bigint")
    spill = (pos % F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
    early = (home > 0) & ((pos % F.lit(chunk_rows)) < F.lit(ahead))
    targets = F.array_compact(F.array(F.when(early, home - F.lit(1)), home, F.when(spill, home + F.lit(1))))
    return (df.withColumn("_home", home)
            .withColumn("_chunk", F.explode(targets))
            .withColumn("_halo", F.col("_chunk") != F.col("_home"))
            .drop("_home"))
