"""Writers: full-refresh tables, the enriched tick table and quarantines.

Targets are either a path or a catalog table name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.schemas import ENRICHED, ENRICHED_COLUMNS
from tickcast.sources.published import PublishedTable


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def refresh_table(df: DataFrame, target: str, check: Callable[[DataFrame], object] | None = None) -> None:
    """Rebuild ``target`` in full from ``df``, in one visible step.

    The rows are written apart first and passed to ``check``. If the query, the write or the check
    fails, readers keep the previous contents. A path becomes a published table (read it with
    ``read_refreshed``). A catalog name becomes a view of the newest of several tables; it must not
    be a table itself.
    """
    if _is_path(target):
        PublishedTable(df.sparkSession, target).replace(df, check)
        return
    version = f"{target}__{uuid.uuid4().hex}"
    df.write.mode("errorifexists").saveAsTable(version)
    if check is not None:
        check(df.sparkSession.table(version))
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM {version}")


def read_refreshed(spark: SparkSession, target: str) -> DataFrame:
    """The current contents of a table that ``refresh_table`` wrote."""
    return PublishedTable(spark, target).read() if _is_path(target) else spark.table(target)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts.cast("timestamp")) / F.lit(86400)).cast("int"))


def enriched_table(spark: SparkSession, path: str) -> PublishedTable:
    """The enriched tick table at ``path``: one table for all its writers, partitioned by trade date."""
    return PublishedTable(spark, path, partition_by="trade_date")


def enriched_rows(df: DataFrame) -> DataFrame:
    """Rows as every writer of the enriched table stores them: its 11 columns in order, and the trade date."""
    return df.select(*ENRICHED_COLUMNS).to(ENRICHED).withColumn("trade_date", utc_date(F.col("timestamp")))


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The 11 columns of the enriched table at ``path``; no rows if nothing was written yet."""
    table = enriched_table(spark, path)
    return table.read().select(*ENRICHED_COLUMNS) if table.snapshot().schema else spark.createDataFrame([], ENRICHED)


def append(df: DataFrame, target: str) -> None:
    """Append rows to a Parquet path or a catalog table."""
    if _is_path(target):
        df.write.mode("append").parquet(target)
    else:
        df.write.mode("append").saveAsTable(target)
