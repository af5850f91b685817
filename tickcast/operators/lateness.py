"""Late arrivals: rows whose event time is older than an earlier-arriving row of
the same key.

The running maximum of event times in arrival order is computed in two levels so
that no task holds a whole key: a maximum per (key, arrival bucket), a prefix
maximum over a key's earlier buckets (a small table), and a running maximum
inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def late_rows(df: DataFrame, key: str, arrival_order: Sequence[str], event_time: str, bucket: Column,
              distinct_on: str | None = None) -> DataFrame:
    """Rows that arrived after a row of the same ``key`` with a later ``event_time``.

    ``bucket`` must never decrease along ``arrival_order``. Adds ``lateness_ms``:
    the latest earlier event time minus the row's own, in whole milliseconds
    (fractions truncated), always above zero. Equal event times are not late. With
    ``distinct_on``, repeated values of that column are copies and count once.
    """
    staged = df.withColumn("_bucket", bucket)
    per_bucket = staged.groupBy(key, "_bucket").agg(F.max(event_time).alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(key, "_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_before"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*arrival_order)
    joined = staged.join(prefix, [key, "_bucket"], "inner")
    if distinct_on:
        copy = F.coalesce(F.lag(distinct_on).over(inside) == F.col(distinct_on), F.lit(False))
        joined = joined.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")
    running = F.max(event_time).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    latest = F.greatest(running, F.col("_before"))
    return (joined.withColumn("_latest", latest)
            .where(F.col("_latest") > F.col(event_time))
            .withColumn("lateness_ms",
                        ((F.unix_micros(F.col("_latest")) - F.unix_micros(F.col(event_time))) / F.lit(1000))
                        .cast("bigint"))
            .drop("_bucket", "_before", "_latest"))
