"""Websocket frames landed as text files, one frame per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_frame_lines(spark: SparkSession, path: str, streaming: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Frame lines from text files under ``path``, batch or as a stream of new files.

    Columns: ``value`` (the line), ``source_file`` and ``received_at`` (the file's
    modification time, the closest thing to a receive time a line file has). Line
    files carry no frame id; the Parquet landing table ``feed_frames`` has one.
    The result feeds ``operators.frames`` like the landing table does.
    """
    if streaming:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = spark.read.format("text")
    lines = reader.load(path)
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
