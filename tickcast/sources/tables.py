"""Scan named Parquet tables with their declared schemas.

Declaring the schema avoids a schema-inference pass over the files and keeps
the column types fixed whatever the files hold. Filters and projections applied
later are pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickcast.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of table ``name`` stored as Parquet under ``root``."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of the Parquet files of table ``name``.

    New files landing in the table's folder become new micro-batches. The schema
    is always declared, as streaming file sources require. A table stored as one
    Parquet file is streamed from its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()

