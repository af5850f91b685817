"""Pack documents into token sequences of a fixed length with as little padding as possible.

Documents are cut only where they are longer than a sequence. All pieces of one length are alike, so
the packing is planned on the histogram of lengths: patterns of two or three lengths that fill a
sequence exactly are repeated as often as a non-negative least-squares fit to the histogram says, and
what is left is packed by best fit, longest pieces first. The plan has a size that the sequence
length bounds, however many documents there are; Spark numbers the pieces of each length and
reads their places from the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.llm.byte_vocabulary import ByteVocabulary, default_vocabulary_path, load_vocabulary
from tickcast.llm.tables import read_corpus_table
from tickcast.session import run_folder

CAPACITY = 2048
END_OF_DOCUMENT = 0
GROUP_ROWS = 1_000  # pieces of one length that are numbered together
# The fit ends when no step would change a repeat count by half a sequence, or by this share of all pieces.
SMALLEST_STEP, SMALLEST_SHARE = 0.5, 1e-5

# How byte-level vocabularies split a text before any merge.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of two or three of ``lengths`` that fill ``capacity``, as rows of three; the third may be 0."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    present[0] = True
    found = [np.empty((0, 3), dtype=np.int64)]
    for longest in lengths[lengths < capacity]:
        rest = capacity - longest
        second = np.arange((rest + 1) // 2, min(rest, longest) + 1)
        second = second[present[second] & present[rest - second]]
        found.append(np.stack([np.full(len(second), longest), second, rest - second], axis=1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats of ``patterns`` whose lengths come closest to ``counts``, by least squares.

    Errors weigh as much as the tokens they stand for, since short pieces fill gaps easily later.
    Each step moves the one repeat count that lowers the error most to its best value, so few
    patterns are used.
    """
    weights = (np.arange(len(counts)) / len(counts)) ** 2
    least = max(SMALLEST_STEP, SMALLEST_SHARE * counts.sum())
    norms = weights[patterns].sum(axis=1)
    for a, b in ((0, 1), (1, 2)):
        norms += 2 * np.where(patterns[:, a] == patterns[:, b], weights[patterns[:, a]], 0)
    norms += 2 * np.where(patterns[:, 0] == patterns[:, 2], weights[patterns[:, 0]], 0)
    order = np.argsort(patterns, axis=None, kind="stable")
    starts = np.searchsorted(patterns.ravel()[order], np.arange(len(counts) + 1))
    users = order // 3  # the patterns that hold each length, once for every time they hold it
    repeats, scale = np.zeros(len(patterns)), np.sqrt(norms)
    steps = (weights * counts)[patterns].sum(axis=1) / norms
    gains = np.abs(steps) * scale
    while len(patterns):
        best = int(np.argmax(gains))
        step = max(steps[best], -repeats[best])
        if abs(step) < least:
            break
        repeats[best] += step
        for length in patterns[best][patterns[best] > 0]:
            touched = users[starts[length]: starts[length + 1]]
            np.subtract.at(steps, touched, step * weights[length] / norms[touched])
            gains[touched] = np.abs(np.maximum(steps[touched], -repeats[touched])) * scale[touched]
    return repeats


Sequences = tuple[int, list[tuple[int, int]]]  # how many sequences are alike, and the (length, times) that each holds


def pack_best_fit(counts: np.ndarray, capacity: int) -> list[Sequences]:
    """Pack pieces, longest first, each into the fullest sequence that has room; equal sequences are kept as one."""
    open_by_room: dict[int, list[Sequences]] = {capacity: []}
    rooms = np.zeros(capacity + 1, dtype=bool)
    for length in np.flatnonzero(counts)[::-1]:
        length, left = int(length), int(counts[length])
        while left:
            room = length + int(np.argmax(rooms[length:]))
            if not rooms[room]:
                room, alike, held = capacity, left, []
            else:
                alike, held = open_by_room[room].pop()
                rooms[room] = bool(open_by_room[room])
            times = room // length  # the next equal piece finds this sequence the fullest again
            whole, rest = min(alike, left // times), 0
            if whole < alike and left < times * alike:
                rest = left - whole * times
            groups = [(whole, times), (1 if rest else 0, rest)]
            if held:
                groups.append((alike - whole - (1 if rest else 0), 0))
            for number, placed in groups:
                if number:
                    new_room = room - placed * length
                    open_by_room.setdefault(new_room, []).append((number, held + [(length, placed)] if placed else held))
                    rooms[new_room] = new_room > 0
            left -= whole * times + rest
    return [group for groups in open_by_room.values() for group in groups]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Sequences]:
    """Sequences for ``counts[length]`` pieces of each length up to ``capacity``, every piece exactly once."""
    left = counts.copy()
    patterns = exact_patterns(np.flatnonzero(counts), capacity)
    repeats = np.floor(fit_repeats(patterns, counts)).astype(np.int64)
    plan = []
    for number in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths, times = np.unique(patterns[number][patterns[number] > 0], return_counts=True)
        alike = int(min(repeats[number], (left[lengths] // times).min()))
        if alike:
            left[lengths] -= alike * times
            plan.append((alike, list(zip(lengths.tolist(), times.tolist()))))
    return plan + pack_best_fit(left, capacity)


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go: runs of pieces, by length and number within the length, in order."""

    runs: np.ndarray  # length and number of each run's first piece, as one sortable code
    sequence: np.ndarray
    times: np.ndarray  # pieces of the run in each of its sequences
    offset: np.ndarray

    @staticmethod
    def code(lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return (lengths << 40) + numbers

    @classmethod
    def of_plan(cls, plan: list[Sequences], capacity: int) -> Places:
        used, rows, sequence = np.zeros(capacity + 1, dtype=np.int64), [], 0
        for alike, held in plan:
            offset = 0
            for length, times in held:
                rows.append((cls.code(length, int(used[length])), sequence, times, offset))
                used[length] += alike * times
                offset += length * times
            sequence += alike
        return cls(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers within their lengths."""
        codes = self.code(lengths, numbers)
        run = np.searchsorted(self.runs, codes, side="right") - 1
        place = codes - self.runs[run]
        return self.sequence[run] + place // self.times[run], self.offset[run] + place % self.times[run] * lengths


def token_encoder(vocabulary: ByteVocabulary) -> tiktoken.Encoding:
    """A fast encoder that gives the ids of ``vocabulary``, whose merges must have ascending ids."""
    merged = [number for _, _, number in vocabulary.merges]
    if merged != sorted(merged):
        raise ValueError("the vocabulary numbers its tokens in another order than it merges them")
    ranks = {label: i for i, label in enumerate(vocabulary.labels) if i not in vocabulary.specials.values()}
    return tiktoken.Encoding("corpus", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=vocabulary.specials)


def cut_into_pieces(documents: DataFrame, vocabulary: ByteVocabulary, key: str = "doc_id", capacity: int = CAPACITY,
                    end: int = END_OF_DOCUMENT, with_ids: bool = True) -> DataFrame:
    """The token ids of each text, followed by ``end``, in pieces of at most ``capacity``.

    Returns the key, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, if wanted, ``ids``; other columns
    are dropped. Only a document's first piece may be shorter than ``capacity``. A null or empty
    text is the piece of ``end`` alone. Repeated rows are cut each on its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    documents = documents.select(F.col(key).alias("key"), "text")
    schema = f"key {documents.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(shared.value)
        for batch in batches:
            for row in range(0, len(batch), 200):
                some, rows = batch.slice(row, 200), []
                for number, text in enumerate(some.column("text").fill_null("").to_pylist()):
                    ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"), end).astype("<u4")
                    bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    rows += [(number, piece, start, ids[start:stop]) for piece, (start, stop) in enumerate(zip(bounds, bounds[1:]))]
                owner, piece, start, pieces = zip(*rows)
                columns = [some.column("key").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(map(len, pieces), pa.int64()), pa.array(map(zlib.crc32, pieces), pa.int64())]
                if with_ids:
                    columns.append(pa.array([p.astype(np.int32) for p in pieces], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(
                    [(name, column.type) for name, column in zip(["key", "piece", "start", "length", "ids_crc32", "ids"], columns)]))

    return documents.mapInArrow(cut, schema).withColumnRenamed("key", key)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps. ``pieces`` is read three times and must give
    the same rows each time, so pass a written table. Only the histogram of lengths reaches the
    driver. Pieces of a length are numbered in groups of about ``GROUP_ROWS``, so a length that most
    pieces share is spread over many tasks.
    """
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram:
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit into sequences of {capacity}")
        counts[length] = count
    places = spark.sparkContext.broadcast(Places.of_plan(plan_sequences(counts, capacity), capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        found = places.value.find(lengths.to_numpy(), numbers.to_numpy())
        return pa.StructArray.from_arrays([pa.array(column) for column in found], ["sequence_id", "offset"])

    groups = spark.createDataFrame([(length, -(-count // GROUP_ROWS)) for length, count in histogram], "length long, _groups long")
    columns = [c for c in pieces.columns if c != "ids"]
    grouped = (pieces.join(F.broadcast(groups), "length")
               .withColumn("_group", F.pmod(F.xxhash64(*columns), "_groups")).drop("_groups"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (grouped.groupBy("length", "_group").agg(F.count("*").alias("_size"))
              .select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first")))
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*columns)) - 1 + F.col("_first")
    return (grouped.join(firsts, ["length", "_group"]).withColumn("_place", place("length", number.cast("long")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(documents: DataFrame, vocabulary: ByteVocabulary, key: str = "doc_id", capacity: int = CAPACITY,
                   with_ids: bool = True) -> DataFrame:
    """Cut documents (key, text) into pieces and give each its sequence and offset; see the two steps."""
    folder = run_folder(documents.sparkSession, "packing")
    cut_into_pieces(documents, vocabulary, key, capacity, with_ids=with_ids).write.parquet(folder)
    return place_pieces(documents.sparkSession.read.parquet(folder), capacity)


def join_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence of ``pack_documents``, and the offsets at which its pieces begin."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most ``capacity`` ids
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.flatten("pieces.ids").alias("ids"), F.col("pieces.offset").alias("starts"))


def pack_document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    vocabulary = load_vocabulary(vocabulary_path or default_vocabulary_path())
    return pack_documents(read_corpus_table(spark, folder, "documents"), vocabulary, with_ids=False)
