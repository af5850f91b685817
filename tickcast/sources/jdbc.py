"""Relational database sink and source over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.schemas import ENRICHED_COLUMNS


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = "symbol VARCHAR(64)", batch_size: int = 10_000) -> None:
    """Append rows to a database table, creating it on first use.

    Each task inserts its partition in batches over its own connection, so the
    write is parallel and any failure fails the job. A retried task or a replayed
    micro-batch can insert its rows again: the append is at-least-once.
    """
    props = dict(properties or {})
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in props.items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def append_enriched_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append enriched ticks, columns in their fixed order."""
    append_jdbc(df.select(*ENRICHED_COLUMNS), url, table, properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Scan a database table, split into ranges of ``partition_column`` when given
    so that several tasks read in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()
