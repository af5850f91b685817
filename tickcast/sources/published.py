"""Tables that readers see change in one step.

A published table is a folder. Every write goes to a new folder below it, and a small snapshot
file then lists the data folders that make up the table from there on. Snapshots are numbered and appear
whole, by a rename that fails if the number is taken, so

* a write that fails at any point leaves the table as it was,
* readers keep the snapshot they began with,
* of two writers that finish together, the second adds its change to the first one's.

A snapshot also holds the last batch number of every stream that appends to the table: a batch that is
replayed after a failure is recognised and adds nothing.

Data folders that no snapshot needs any more stay until the table's owner deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOTS, DATA = "_snapshots", "_data"


@dataclass(frozen=True)
class Snapshot:
    """What a table consists of: data folders and, for each appending stream, its last batch."""

    number: int = 0
    schema: str | None = None
    folders: tuple[str, ...] = ()
    batches: dict[str, int] = field(default_factory=dict)


class PublishedTable:
    """A published table at ``path``, optionally partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None) -> None:
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), partition_by

    def read(self, number: int | None = None) -> DataFrame:
        """The table as of now, or as of an earlier snapshot. Fails if nothing was published yet."""
        snapshot = self.snapshot(number)
        if snapshot.schema is None:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        return self._scan(snapshot.folders, T.StructType.fromJson(json.loads(snapshot.schema)))

    def replace(self, rows: DataFrame, check: Callable[[DataFrame], object] | None = None) -> None:
        """Make ``rows`` the whole table. ``check`` reads them first; if it raises, the table stays as it was."""
        written = self._write(rows)
        if check is not None:
            check(self._scan(written, rows.schema))
        self._commit(lambda now: replace(now, schema=rows.schema.json(), folders=written))

    def replace_partitions(self, rows: DataFrame, values: Sequence[object]) -> None:
        """Replace the partitions with these values by ``rows``, which lie in them; a value without rows ends up empty."""
        gone = {f"{self.partition_by}={value}" for value in values}
        written = self._write(rows)
        if strange := {f.split("/")[-1] for f in written} - gone:
            raise ValueError(f"rows outside the replaced partitions: {sorted(strange)}")
        self._commit(lambda now: replace(now, schema=now.schema or rows.schema.json(), folders=(
            *(f for f in now.folders if f.split("/")[-1] not in gone), *written)))

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the table's rows by what ``change`` makes of them; rows appended meanwhile stay as they are."""
        before = self.snapshot()
        written = self._write(change(self.read(before.number)))

        def swap(now: Snapshot) -> Snapshot:
            if not set(before.folders) <= set(now.folders):
                raise RuntimeError(f"{self.path} was replaced while it was rewritten")
            return replace(now, folders=(*written, *(f for f in now.folders if f not in before.folders)))

        self._commit(swap)

    def append(self, rows: DataFrame, stream: str | None = None, batch: int | None = None,
               only_after: int | None = None) -> bool | None:
        """Add ``rows``; as ``batch`` of ``stream`` only if that stream has not come that far. Returns whether it did.

        Rows that depend on what the table held at snapshot ``only_after`` are not added to a later one;
        the result is then None.
        """
        if stream is not None and self.snapshot().batches.get(stream, -1) >= batch:
            return False
        written, late = self._write(rows), []

        def add(now: Snapshot) -> Snapshot | None:
            if stream is not None and now.batches.get(stream, -1) >= batch:
                return None
            if only_after is not None and now.number != only_after:
                late.append(now.number)
                return None
            batches = now.batches if stream is None else {**now.batches, stream: batch}
            return replace(now, schema=now.schema or rows.schema.json(), folders=(*now.folders, *written), batches=batches)

        added = self._commit(add)
        return None if late else added

    def snapshot(self, number: int | None = None) -> Snapshot:
        """The latest snapshot, or the one with ``number``."""
        folder = self._hadoop_path(SNAPSHOTS)
        files = self._files()
        if number is None:
            names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
            number = max((int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()), default=0)
            if not number:
                return Snapshot()
        stream = files.open(self._hadoop_path(f"{SNAPSHOTS}/{number:010d}.json"))
        try:
            content = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Snapshot(number, content["schema"], tuple(content["folders"]), content["batches"])

    def _write(self, rows: DataFrame) -> tuple[str, ...]:
        """Write ``rows`` to a new folder; returns its partitions' folders below the data folder."""
        run = f"run=r{uuid.uuid4().hex}"
        writer = rows.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(f"{self.path}/{DATA}/{run}")
        if not self.partition_by:
            return (run,)
        found = self._files().listStatus(self._hadoop_path(f"{DATA}/{run}"))
        return tuple(sorted(f"{run}/{f.getPath().getName()}" for f in found if f.isDirectory()))

    def _scan(self, folders: tuple[str, ...], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.path}/{DATA}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders)).select(*schema.names)

    def _commit(self, change: Callable[[Snapshot], Snapshot | None]) -> bool:
        """Publish what ``change`` makes of the latest snapshot, again if another writer was faster; None changes nothing."""
        jvm, number = self.spark._jvm, None
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._hadoop_path(SNAPSHOTS).toUri(), self.spark._jsc.hadoopConfiguration())
        while True:
            now = self.snapshot()
            changed = change(now)
            if changed is None:
                return False
            if number == now.number:
                raise RuntimeError(f"snapshot {number + 1} of {self.path} cannot be written")
            number = now.number
            staged = self._hadoop_path(f"{SNAPSHOTS}/staged-{uuid.uuid4().hex}")
            stream = self._files().create(staged)
            content = {"schema": changed.schema, "folders": changed.folders, "batches": changed.batches}
            stream.write(bytearray(json.dumps(content).encode()))
            stream.close()
            options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            try:
                context.rename(staged, self._hadoop_path(f"{SNAPSHOTS}/{number + 1:010d}.json"), options)
                return True
            except Py4JJavaError as error:
                if "AlreadyExists" not in str(error.java_exception):
                    raise

    def _hadoop_path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _files(self):
        return self._hadoop_path(DATA).getFileSystem(self.spark._jsc.hadoopConfiguration())


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query that owns a checkpoint; batches are numbered within it."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]
