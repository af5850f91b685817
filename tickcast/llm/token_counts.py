"""Token counts of whole texts by rank-synchronous merging.

The distinct pre-tokens of a batch lie one after another in flat arrays. Each step finds
every pre-token's lowest-ranked pair and merges all its occurrences at once, in all
pre-tokens together, until no pair is left; the surviving symbols are the tokens. Spark deals
out the documents; a count needs no shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.byte_vocabulary import ByteVocabulary, PieceMemory, default_vocabulary_path, load_vocabulary
from tickcast.llm.tables import kept_by_worker, read_corpus_table

TOKEN_LIMIT = 512
DOCUMENTS_AT_ONCE = 500
NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Merges as sorted pair codes with their ranks and results."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        merges = np.array(vocabulary.merges, dtype=np.int64).reshape(-1, 3)
        self.width = len(vocabulary.labels)
        codes = merges[:, 0] * self.width + merges[:, 1]
        order = np.argsort(codes, kind="stable")
        self.codes = np.append(codes[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, NO_RANK).astype(np.int32)
        self.merged = merges[:, 2].astype(np.int32)
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for number, label in enumerate(vocabulary.labels):
            if len(label) == 1:
                self.byte_ids[label[0]] = number

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.codes, codes)
        return np.where(self.codes[at] == codes, self.ranks[at], NO_RANK)

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        # The rank of the pair that starts at each symbol; a pre-token's last symbol starts none.
        ranks = np.full(len(symbols), NO_RANK, dtype=np.int32)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(ranks, starts)
            active = np.repeat(lowest < NO_RANK, sizes)
            if not active.all():
                symbols, owner, ranks = symbols[active], owner[active], ranks[active]
                lowest, sizes = lowest[lowest < NO_RANK], sizes[lowest < NO_RANK]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaaa" the pair starts at every symbol: take every second one.
            fresh = np.diff(hits, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            counts -= np.bincount(owner[hits], minlength=len(counts))
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            # Only pairs beside a merged symbol have new ranks.
            touched = place[hits]
            touched = np.union1d(touched, touched[touched > 0] - 1)
            ranks[touched] = NO_RANK
            paired = touched[touched + 1 < len(symbols)]
            paired = paired[owner[paired] == owner[paired + 1]]
            ranks[paired] = self.pair_ranks(symbols[paired], symbols[paired + 1])
        return counts


def counting_memory(vocabulary: ByteVocabulary) -> PieceMemory:
    """Token counts of pieces of text."""
    table = MergeTable(vocabulary)
    return PieceMemory(vocabulary, lambda words: table.count(words).tolist(), sum, lambda _: 1)


def count_tokens(documents: DataFrame, vocabulary: ByteVocabulary, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text as column ``to``.

    A null or empty text has none. A special string inside a text is one token. All other
    columns and repeated rows stay; an existing column ``to`` is replaced.
    """
    shared, key = documents.sparkSession.sparkContext.broadcast(vocabulary), uuid.uuid4().hex

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = kept_by_worker(key, lambda: counting_memory(shared.value))
        for batch in batches:
            texts = batch.fillna("").tolist()
            slices = (texts[i: i + DOCUMENTS_AT_ONCE] for i in range(0, len(texts), DOCUMENTS_AT_ONCE))
            yield pd.Series([sum(values) for some in slices for values in memory.values(some)], dtype="int64")

    return documents.withColumn(to, tokens(F.col(text)))


def count_document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None,
                          limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    vocabulary = load_vocabulary(vocabulary_path or default_vocabulary_path())
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return (count_tokens(documents, vocabulary)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
