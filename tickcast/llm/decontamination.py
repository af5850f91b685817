"""Documents that hold passages of a benchmark, with a few edits allowed.

By the q-gram lemma, a passage of n characters with at most k edits still shares n - q + 1 - k*q
of its q-grams with the original, all on diagonals at most k apart. Shared q-grams are counted in
overlapping bands of diagonals; bands that reach the bound are verified by a banded alignment.

The benchmark is the stated query set: it is cut into blocks of bounded size, and each block is
held by the tasks that read the documents, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus_table, text_slices
from tickcast.llm.word_hashes import IS_SPACE, LOWER_CASE, hash_texts

Q = 10
CHARACTERS_PER_EDIT = 20  # one edit is allowed for so many bytes of a passage
BLOCK_BYTES = 1 << 20  # benchmark text held at once
FILTER_BITS = 22


def normalised(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case and every white space as a blank."""
    return np.where(IS_SPACE[data], np.uint8(32), LOWER_CASE[data])


def qgrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hash of the q-gram at each byte; those across the end of a text are never complete matches."""
    starts = np.arange(max(0, len(data) - Q + 1))
    return hash_texts(data, offsets).stretch(starts, starts + Q)


@dataclass(frozen=True)
class PassageIndex:
    """Benchmark passages with their sorted q-grams, each with its passage and place."""

    items: np.ndarray
    texts: list[bytes]
    codes: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    likely: np.ndarray

    def edits(self, owner: np.ndarray) -> np.ndarray:
        return np.array([len(t) for t in self.texts])[owner] // CHARACTERS_PER_EDIT


def index_passages(items: list[int], texts: list[str]) -> PassageIndex:
    encoded = [normalised(np.frombuffer(t.encode(), dtype=np.uint8)) for t in texts]
    offsets = np.cumsum([0, *map(len, encoded)])
    data = np.concatenate([np.empty(0, np.uint8), *encoded])
    codes = qgrams(data, offsets)
    at = np.arange(len(codes))
    owner = np.searchsorted(offsets, at, side="right") - 1
    inside = at + Q <= offsets[owner + 1]
    codes, owner, place = codes[inside], owner[inside], (at - offsets[owner])[inside]
    order = np.argsort(codes, kind="stable")
    likely = np.zeros(1 << FILTER_BITS, dtype=bool)
    likely[(codes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    return PassageIndex(np.array(items, dtype=np.int64), [e.tobytes() for e in encoded], codes[order], owner[order], place[order], likely)


def align(passage: bytes, region: bytes, band: int, missing: int = 0) -> tuple[int, int, int]:
    """Fewest edits of the passage inside the region, with the start and end of that part.

    Only diagonals from 0 to ``band`` are filled, where diagonal d pairs passage byte i with region
    byte i + d, counted from ``missing`` bytes before the region, which match nothing. Costs carry their start in the low bits, so ties take the earliest start.
    """
    if (at := region.find(passage)) >= 0:
        return 0, at, at + len(passage)
    width, unit = band + 1, 1 << 32
    text = np.concatenate((np.full(missing, -1, np.int16), np.frombuffer(region, dtype=np.uint8).astype(np.int16), np.full(len(passage) + width, -1, np.int16)))
    steps = np.arange(width, dtype=np.int64) * unit
    costs = np.arange(width, dtype=np.int64)
    for i, byte in enumerate(passage):
        replaced = costs + np.where(text[i: i + width] == byte, 0, unit)
        removed = np.append(costs[1:] + unit, np.iinfo(np.int64).max // 2)
        costs = np.minimum(replaced, removed)
        costs = np.minimum.accumulate(costs - steps) + steps  # bytes added by the text
    best = int(np.argmin(costs))
    return int(costs[best] // unit), max(int(costs[best] % unit) - missing, 0), min(max(len(passage) + best - missing, 0), len(region))


def find_in_slice(index: PassageIndex, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, passage, edits, start and end of each verified passage; of several places in a row, the best."""
    data = normalised(data)
    codes = qgrams(data, offsets)
    at = np.flatnonzero(index.likely[(codes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
    first, last = (np.searchsorted(index.codes, codes[at], side=side) for side in ("left", "right"))
    shared = last - first
    at, first = at[shared > 0], first[shared > 0]
    shared = shared[shared > 0]
    if not len(at):
        return
    entry = np.repeat(first - np.concatenate(([0], np.cumsum(shared)[:-1])), shared) + np.arange(shared.sum())
    at = np.repeat(at, shared)
    owner, row = index.owner[entry], np.searchsorted(offsets, at, side="right") - 1
    lengths = np.array([len(t) for t in index.texts])
    edits = index.edits(owner)
    # Bands of diagonals twice as wide as the edits can spread, each half shared with a neighbour.
    diagonal = at - index.place[entry] + (lengths.max() + 1)
    half = diagonal // (edits + 1)
    keys = np.stack((np.tile(row, 2), np.tile(owner, 2), np.concatenate((half, half - 1))))
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(keys) != 0).any(axis=0))))
    counts = np.diff(begins, append=keys.shape[1])
    row, owner, half = keys[:, begins]
    edits = index.edits(owner)
    enough = counts >= lengths[owner] - Q + 1 - edits * Q
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for r, o, h, k in zip(*(x[enough].tolist() for x in (row, owner, half, edits))):
        if best.get((r, o), (1,))[0] == 0:
            continue
        low = h * (k + 1) - (lengths.max() + 1) - k
        start = max(int(offsets[r]), low)
        stop = min(int(offsets[r + 1]), low + int(lengths[o]) + 4 * k + 2)
        cost, begin, end = align(index.texts[o], data[start:stop].tobytes(), 4 * k + 2, start - low)
        found = (cost, start + begin - int(offsets[r]), start + end - int(offsets[r]))
        if cost <= k and found < best.get((r, o), (k + 1,)):
            best[r, o] = found
    yield from ((r, o, *found) for (r, o), found in best.items())


def passage_blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The benchmark in indexes of about ``BLOCK_BYTES`` of text each."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        some = (benchmark.where((block == number) & (F.octet_length("text") >= Q) & F.col("item_id").isNotNull())
                .select("item_id", "text").collect())
        if some:
            yield index_passages([r["item_id"] for r in some], [r["text"] for r in some])


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (doc_id, item_id) where a document holds a benchmark text, with its edits and place.

    Case and the kind of white space do not matter. ``start`` and ``end`` count bytes of the UTF-8 text.
    Benchmark texts of fewer than ``Q`` bytes have no q-gram and are never found, nor are those
    without an id; null texts are empty. Repeated documents give repeated rows. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, edits int, start long, end long"

    def search(index: PassageIndex) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, _, data, offsets in text_slices(batch.column("text")):
                    if found := list(find_in_slice(shared.value, data, offsets)):
                        rows, owners, edits, begins, ends = (np.array(x) for x in zip(*found))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(rows + start)), pa.array(shared.value.items[owners]),
                             pa.array(edits.astype(np.int32)), pa.array(begins), pa.array(ends)],
                            ["doc_id", "item_id", "edits", "start", "end"])

        return documents.select("doc_id", "text").mapInArrow(find, schema)

    nothing = documents.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, map(search, passage_blocks(benchmark)), nothing)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text holds no text of the benchmark, with all their columns."""

    def clean(index: PassageIndex) -> Column:
        shared = documents.sparkSession.sparkContext.broadcast(index)

        @F.arrow_udf("boolean")
        def without(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                kept = np.ones(len(batch), dtype=bool)
                for start, _, data, offsets in text_slices(batch):
                    kept[[start + row for row, *_ in find_in_slice(shared.value, data, offsets)]] = False
                yield pa.array(kept)

        return without(F.col(text))

    return reduce(DataFrame.where, map(clean, passage_blocks(benchmark)), documents)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a text of the benchmark, with the item and the edits."""
    return find_passages(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
