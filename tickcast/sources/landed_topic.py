"""A topic kept in files: the records of a message topic without a broker.

``publish_stream`` gives every message its partition and offset once and appends it to a published
table. The data source ``landed_topic`` reads such a table, or plain Parquet files of topic records,
as a stream with the same offsets a broker would report: a query may start anywhere, and a restart
goes on where its checkpoint ends. Records have the columns of ``schemas.TICK_MESSAGES``.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import DataStreamWriter

from tickcast.operators.ordering import number_in_order, time_bucket
from tickcast.schemas import TICK_MESSAGES
from tickcast.sources.published import DATA, SNAPSHOTS, PublishedTable, checkpoint_id
from tickcast.sources.topic import TICK_TOPIC

PARTITIONS = 3
RECORDS_PER_TASK = 200_000


class OffsetRange(InputPartition):
    """The records of one topic partition from ``first`` to before ``end``, and the files that hold them."""

    def __init__(self, partition: int, first: int, end: int, files: list[str]) -> None:
        self.partition, self.first, self.end, self.files = partition, first, end, files


class LandedTopicReader(DataSourceStreamReader):
    """Offsets are maps from partition to the next offset, as for a broker's topic."""

    def __init__(self, path: str, starting: str, records_per_task: int) -> None:
        self.path, self.starting, self.records_per_task = path.rstrip("/"), starting, records_per_task
        self.known: dict[str, dict[int, tuple[int, int]]] = {}  # offsets of each partition in each file; files never change

    def initialOffset(self) -> dict:
        if self.starting == "earliest":
            return {}
        return self.latestOffset() if self.starting == "latest" else json.loads(self.starting)

    def latestOffset(self) -> dict:
        ends: dict[str, int] = {}
        for ranges in self.file_ranges().values():
            for partition, (_, last) in ranges.items():
                ends[str(partition)] = max(ends.get(str(partition), 0), last + 1)
        return ends

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        tasks, files = [], self.file_ranges()
        for name, stop in end.items():
            partition = int(name)
            for first in range(start.get(name, 0), stop, self.records_per_task):
                last = min(first + self.records_per_task, stop) - 1
                held = [f for f, ranges in files.items() if partition in ranges
                        and ranges[partition][0] <= last and ranges[partition][1] >= first]
                if held:
                    tasks.append(OffsetRange(partition, first, last + 1, held))
        return tasks

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, _ = file_system(self.path)
        wanted = ((pads.field("partition") == partition.partition) & (pads.field("offset") >= partition.first)
                  & (pads.field("offset") < partition.end))
        for batch in pads.dataset(partition.files, filesystem=files, format="parquet").to_batches(columns=COLUMNS, filter=wanted):
            if batch.num_rows:
                yield batch.cast(RECORDS)

    def file_ranges(self) -> dict[str, dict[int, tuple[int, int]]]:
        """First and last offset of each partition in each file of the topic."""
        files, root = file_system(self.path)
        for name in topic_files(files, root):
            if name not in self.known:
                found = pads.dataset(name, filesystem=files, format="parquet").to_table(columns=["partition", "offset"])
                grouped = found.group_by("partition").aggregate([("offset", "min"), ("offset", "max")])
                self.known[name] = {row["partition"]: (row["offset_min"], row["offset_max"]) for row in grouped.to_pylist()}
        return self.known


COLUMNS = TICK_MESSAGES.fieldNames()
RECORDS = pa.schema(list(zip(COLUMNS, [pa.binary(), pa.binary(), pa.string(), pa.int32(), pa.int64(), pa.timestamp("us", "UTC"), pa.int32()])))


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if ":" in path else (pafs.LocalFileSystem(), os.path.abspath(path))


def topic_files(files: pafs.FileSystem, root: str) -> list[str]:
    """The topic's Parquet files: those of the latest snapshot, or all if it is a plain file or folder."""
    list_files = lambda folder: sorted(f.path for f in files.get_file_info(pafs.FileSelector(folder, recursive=True, allow_not_found=True))
                                       if f.is_file and f.base_name.endswith(".parquet"))
    if files.get_file_info(root).is_file:
        return [root]
    snapshots = sorted(f.path for f in files.get_file_info(pafs.FileSelector(f"{root}/{SNAPSHOTS}", allow_not_found=True))
                       if f.base_name.endswith(".json"))
    if not snapshots:
        return [f for f in list_files(root) if not os.path.basename(f).startswith(("_", ".")) and f"/{DATA}/" not in f]
    with files.open_input_stream(snapshots[-1]) as stream:
        folders = json.loads(stream.read())["folders"]
    return [f for folder in folders for f in list_files(f"{root}/{DATA}/{folder}")]


class LandedTopic(DataSource):
    """Options: ``path``; ``startingOffsets`` (``earliest``, ``latest`` or a JSON map of partition offsets);
    ``recordsPerTask``."""

    @classmethod
    def name(cls) -> str:
        return "landed_topic"

    def schema(self):
        return TICK_MESSAGES

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LandedTopicReader(self.options["path"], self.options.get("startingOffsets", "earliest"),
                                 int(self.options.get("recordsPerTask", RECORDS_PER_TASK)))


def read_landed_stream(spark: SparkSession, path: str, starting_offsets: str | dict[int, int] = "earliest") -> DataFrame:
    """Subscribe to the topic at ``path``; the counterpart of ``sources.topic.read_topic_stream`` without a broker."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Spark plans the stream in a process of its own
    spark.dataSource.register(LandedTopic)
    starting = starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
    return spark.readStream.format("landed_topic").option("startingOffsets", starting).load(path)


def publish_batch(messages: DataFrame, path: str, order: Sequence[str], stream: str, batch: int, topic: str = TICK_TOPIC,
                  recorded: str = "record_timestamp", partitions: int = PARTITIONS, bucket: Column | None = None) -> bool:
    """Append (key, value) messages to the topic at ``path``; other columns are kept beside the record's own.

    A key decides the partition, so messages with one key keep their ``order``. ``recorded`` names the
    column with the record's time. Offsets go on from the partition's last one. A batch that was published
    before is left out. ``bucket`` never falls along ``order`` and splits the numbering into tasks; by
    default it is the hour of the record.
    """
    table = PublishedTable(messages.sparkSession, path)
    bucket = time_bucket(F.col(recorded)) if bucket is None else bucket
    placed = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    numbered = number_in_order(placed, "partition", order, bucket, ordinal="offset", total=None)
    while True:
        before = table.snapshot()
        last = F.lit(-1)
        if before.folders:
            ends = table.read(before.number).groupBy("partition").agg(F.max("offset")).collect()  # one row per partition
            last = F.coalesce(F.create_map(*(F.lit(value) for row in ends for value in row))[F.col("partition")], last)
        own = {"key": F.col("key").cast("binary"), "value": F.col("value").cast("binary"), "topic": F.lit(topic),
               "partition": F.col("partition"), "offset": F.col("offset") + last, "timestamp": F.col(recorded),
               "timestampType": F.lit(0)}
        extra = [c for c in messages.columns if c not in (*own, recorded)]
        records = numbered.select(*(column.cast(TICK_MESSAGES[name].dataType).alias(name) for name, column in own.items()), *extra)
        added = table.append(records, stream, batch, only_after=before.number)
        if added is not None:
            return added


def publish_stream(messages: DataFrame, path: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame] = lambda m: m,
                   **settings: object) -> DataStreamWriter:
    """A writer that publishes a stream of messages to the topic at ``path``; see ``publish_batch``.

    ``prepare`` may change each micro-batch as a whole first. A failed write fails the query, and its
    replay neither loses nor repeats a message.
    """

    def publish(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            publish_batch(prepare(batch), path, stream=checkpoint_id(batch.sparkSession, checkpoint), batch=number, **settings)

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
