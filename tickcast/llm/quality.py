"""Rules that keep or drop a document for its quality.

Base rules count words, symbols, repeated lines and repeated five-word windows. Documents that
pass them are judged by the language: hashed one- and two-word counts of a trusted target (the
documents labelled good) and of the whole raw corpus give two multinomials, and a document's
mean log-likelihood ratio between them must reach a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus_table, text_slices, training_labels
from tickcast.llm.word_hashes import IS_SPACE, HashedTexts, hash_texts, per_row

BUCKETS = 1 << 16  # cells of each multinomial: bounds what reaches the driver and the executors
SMOOTHING = 1.0  # added to every cell, spread as the raw corpus has it
MIN_RATIO = -0.1
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def ngram_cells(texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell of every word and every pair of neighbouring words."""
    rows = texts.row_of_word()
    first, pairs = texts.windows(2)
    cells = np.concatenate((texts.words, pairs)) & np.uint64(BUCKETS - 1)
    return np.concatenate((rows, rows[first])), cells.astype(np.int64)


def ngram_counts(documents: DataFrame) -> DataFrame:
    """Cell counts over all rows (``raw``) and over the rows whose ``trusted`` is true (``target``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            trusted = np.array(batch.column("trusted").fill_null(False).to_pylist(), dtype=bool)
            for start, stop, data, offsets in text_slices(batch.column("text")):
                rows, cells = ngram_cells(hash_texts(data, offsets))
                raw += np.bincount(cells, minlength=BUCKETS)
                target += np.bincount(cells[trusted[start:stop][rows]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["cell", "raw", "target"])

    return (documents.select("text", "trusted").mapInArrow(count, "cell long, raw long, target long")
            .groupBy("cell").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """For each cell, the log of its share in the target over its share in the raw corpus."""
    found = counts.toPandas()  # at most BUCKETS rows
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[found["cell"]], target[found["cell"]] = found["raw"], found["target"]
    raw = (raw + SMOOTHING) / (raw + SMOOTHING).sum()
    target = target + SMOOTHING * BUCKETS * raw
    return np.log(target / target.sum()) - np.log(raw)


def base_counts(texts: HashedTexts) -> dict[str, np.ndarray]:
    """The counts behind the base rules, for each row."""
    data, bounds, words = texts.data, texts.offsets, texts.first_word
    row = texts.row_of_word()
    # Lines: cut at line ends and at the ends of rows; only lines with a word count.
    cuts = np.union1d(np.flatnonzero(data == 10), bounds[1:] - 1) if len(data) else np.empty(0, np.int64)
    cuts = cuts[cuts >= 0]
    line_ends = np.where(data[cuts] == 10, cuts, cuts + 1)
    line_starts = np.concatenate(([0], cuts + 1))[: len(cuts)]
    worded = np.searchsorted(texts.starts, line_starts) < np.searchsorted(texts.starts, line_ends)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_rows = np.searchsorted(bounds, line_starts, side="right") - 1
    lines = texts.stretch(line_starts, line_ends)
    order = np.lexsort((lines, line_rows))
    again = (np.diff(lines[order]) == 0) & (np.diff(line_rows[order]) == 0) if len(lines) else np.empty(0, bool)
    # Windows that a row holds more than once cover their words.
    first, windows = texts.windows(WINDOW)
    order_w = np.lexsort((windows, row[first]))
    same = (np.diff(windows[order_w]) == 0) & (np.diff(row[first][order_w]) == 0) if len(first) else np.empty(0, bool)
    twice = first[order_w[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(first) else first
    cover = np.bincount(twice, minlength=len(row) + 1) - np.bincount(twice + WINDOW, minlength=len(row) + 1)[: len(row) + 1]
    return {
        "n_words": np.diff(words),
        "word_chars": per_row(~IS_SPACE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": per_row(IS_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_rows[order][1:][again], minlength=len(bounds) - 1),
        "n_repeat_words": per_row(np.cumsum(cover)[: len(row)] > 0, words),
    }


def apply_quality_rules(documents: DataFrame, trusted: DataFrame, key: str = "doc_id") -> DataFrame:
    """Judge every row of ``documents`` (key, text); ``trusted`` holds the keys of the target corpus.

    Returns the key, the base counts, ``base_failed``, ``log_ratio`` (mean over the words and word
    pairs; null without words) and ``kept``. A null text has no words and fails. Repeated rows stay.
    Without any trusted document the two multinomials are equal and only the base rules decide.

    The raw corpus is counted in full, the target on ``TRAINING_ROWS`` trusted keys at most, so that no text
    is shuffled to find them; only cell counts, bounded by ``BUCKETS``, leave a task. Other columns are dropped.
    """
    documents = documents.select(F.col(key).alias("key"), "text")
    flags = training_labels(trusted.select(F.col(key).alias("key")).distinct(), "key").withColumn("trusted", F.lit(True))
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(ngram_counts(documents.join(flags, "key", "left"))))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column("text")):
                texts = hash_texts(data, offsets)
                rows, cells = ngram_cells(texts)
                counts = base_counts(texts)
                total = np.bincount(rows, weights=ratios.value[cells], minlength=stop - start)
                size = np.bincount(rows, minlength=stop - start)
                mean = np.divide(total, size, out=np.zeros(stop - start), where=size > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(start, stop - start), *(pa.array(counts[f].astype(np.int64)) for f in fields),
                     pa.array(mean, mask=size == 0)], ["key", *fields, "log_ratio"])

    kind = documents.schema["key"].dataType.simpleString()
    judged = documents.mapInArrow(judge, f"key {kind}, " + ", ".join(f"{f} long" for f in fields) + ", log_ratio double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (judged.withColumnRenamed("key", key).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("log_ratio") >= MIN_RATIO)))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with the documents labelled good as the target."""
    trusted = read_corpus_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return apply_quality_rules(read_corpus_table(spark, folder, "documents"), trusted)
