"""Helpers shared by the corpus operators: table scans and Arrow text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_ROWS = 100_000  # labelled documents that a model is fitted to, at most


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def training_labels(labels: DataFrame, key: str = "doc_id", limit: int = TRAINING_ROWS) -> DataFrame:
    """At most ``limit`` rows of a table of labels, marked to be broadcast.

    Their number has a bound so that labelled texts are found without moving any text. The rows with
    the lowest hashes of their keys are taken, which does not depend on their order or on the labels.
    """
    return F.broadcast(labels.orderBy(F.xxhash64(key), key).limit(limit))


_KEPT: dict[str, object] = {}


def kept_by_worker(key: str, build: Callable[[], object]) -> object:
    """What ``build`` gives, kept by this Python worker for its later tasks.

    A worker keeps one object at a time, so a new key frees what the last one held.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of strings into runs of rows of about ``max_bytes``.

    Yields (first row, end row, UTF-8 bytes, row offsets into the bytes). A null is an
    empty text; a text longer than ``max_bytes`` is one slice of its own.
    """
    filled = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[filled.offset: filled.offset + len(filled) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(filled):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(filled))
        yield start, stop, data[offsets[start]: offsets[stop]], offsets[start: stop + 1] - offsets[start]
        start = stop
