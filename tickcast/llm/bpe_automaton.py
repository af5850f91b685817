"""Byte-pair encoding and decoding by a compiled token automaton.

The merges of a vocabulary are compiled, one gadget after another, into a deterministic
automaton whose arcs carry tokens and whose accepted paths are exactly the token sequences
that merging would produce. A pre-token is encoded by following the one accepted path that
spells its bytes; decoding emits the labels of the arcs.

The states are the classes of tokens that may be followed by the same tokens, and the arcs
a table of bits over (state, class of next token), so the automaton of 50,000 merges takes
about 8 MB whatever the size of the corpus.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.byte_vocabulary import ByteVocabulary, PieceMemory, default_vocabulary_path, load_vocabulary
from tickcast.llm.tables import kept_by_worker, read_corpus_table

DOCUMENTS_AT_ONCE = 500


class TokenAutomaton:
    """Which token may follow which, compiled from the merges of a vocabulary."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        size = len(vocabulary.labels)
        follows = np.zeros((1024, 128), dtype=np.uint8)  # one bit for each column
        follows[0, 0] = 1 << 1  # before any merge there is one state, and every byte loops on it
        state = np.zeros(size, dtype=np.int32)  # where a token's arcs arrive
        entry = np.zeros(size, dtype=np.int32)  # the column of its arcs; column 0 is for tokens without arcs
        single = [i for i, label in enumerate(vocabulary.labels) if len(label) == 1]
        entry[single] = 1
        state_users, entry_users = (np.zeros(len(vocabulary.merges) + 2, dtype=np.int64) for _ in range(2))
        state_users[0] = entry_users[1] = len(single)
        states, entries = 1, 2
        for left, right, merged in vocabulary.merges:
            byte, bit = divmod(int(entry[right]), 8)
            if not follows[state[left], byte] >> bit & 1:
                continue  # earlier merges never leave this pair side by side
            rows, columns = follows.shape
            if states == rows or entries == 8 * columns:
                larger = np.zeros((rows + rows // 2 * (states == rows), columns + columns // 2 * (entries == 8 * columns)), dtype=np.uint8)
                larger[:rows, :columns] = follows
                follows = larger
            # The new arc arrives where the right part's arcs arrive.
            state[merged] = state[right]
            state_users[state[right]] += 1
            # The path through both parts is cut: the left part gets a state of its own without the right one's arc.
            if state_users[state[left]] > 1:
                follows[states] = follows[state[left]]
                state_users[state[left]] -= 1
                state[left], state_users[states], states = states, 1, states + 1
            if entry_users[entry[right]] > 1:
                follows[:, entries >> 3] |= (follows[:, byte] >> bit & 1) << (entries & 7)
                entry_users[entry[right]] -= 1
                entry[right], entry_users[entries], entries = entries, 1, entries + 1
            follows[state[left], entry[right] >> 3] &= 255 - (1 << int(entry[right]) % 8)
            # The new arc leaves from wherever the left part's arcs leave now.
            entry[merged] = entry[left]
            entry_users[entry[left]] += 1
        self.stride = -(-entries // 8)
        self.follows = follows[:states, : self.stride].tobytes()
        self.state, self.entry = state.tolist(), entry.tolist()
        self.ids = {label: i for i, label in enumerate(vocabulary.labels)
                    if entry[i] and i not in vocabulary.specials.values()}
        self.longest = max(map(len, self.ids))

    def encode(self, word: bytes) -> list[int]:
        """The tokens on the accepted path that spells ``word``."""
        if (whole := self.ids.get(word)) is not None:
            return [whole]
        ids, state, entry, follows, stride = self.ids, self.state, self.entry, self.follows, self.stride
        size, path, ends, dead = len(word), [], [0], set()
        start, end, row = 0, min(len(word), self.longest), -1
        while start < size:
            while end > start:
                if end not in dead and (token := ids.get(word[start:end])) is not None and (
                        row < 0 or follows[row + (entry[token] >> 3)] >> (entry[token] & 7) & 1):
                    break
                end -= 1
            else:  # No arc leads on. A prefix has one path only, so no other path leads past this point either.
                dead.add(ends.pop())
                path.pop()
                start, end = ends[-1], start - 1
                row = state[path[-1]] * stride if path else -1
                continue
            path.append(token)
            ends.append(end)
            start, end, row = end, min(size, end + self.longest), state[token] * stride
        return path


def encoding_memory(vocabulary: ByteVocabulary, automaton: TokenAutomaton) -> PieceMemory:
    """Token ids of pieces of text, as the bytes of 32-bit numbers."""
    packed = lambda numbers: array("i", numbers).tobytes()
    return PieceMemory(vocabulary, lambda words: (packed(automaton.encode(w.encode())) for w in words),
                       b"".join, lambda number: packed([number]))


def encode_documents(documents: DataFrame, vocabulary: ByteVocabulary, text: str = "text", to: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array column ``to``.

    A null or empty text has no ids. A special string inside a text is its special id. All other
    columns and repeated rows stay; an existing column ``to`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, TokenAutomaton(vocabulary)))
    key = uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = kept_by_worker(key, lambda: encoding_memory(*shared.value))
        for batch in batches:
            texts = batch.fill_null("")
            for start in range(0, len(texts), DOCUMENTS_AT_ONCE):
                rows = [b"".join(values) for values in memory.values(texts[start: start + DOCUMENTS_AT_ONCE].to_pylist())]
                offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))

    return documents.withColumn(to, ids(F.col(text)))


def decode_documents(documents: DataFrame, vocabulary: ByteVocabulary, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids spell, special tokens included, as column ``to``.

    Null or no ids give an empty text; bytes that are not UTF-8 become replacement characters.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary.labels)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = np.array([*shared.value, b""], dtype=object)[:-1]
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                some = batch[start: start + DOCUMENTS_AT_ONCE]
                parts = labels[some.flatten().to_numpy()].tolist()
                ends = np.cumsum(some.value_lengths().fill_null(0).to_numpy()).tolist()
                yield pa.array([b"".join(parts[a:b]).decode(errors="replace") for a, b in zip([0, *ends], ends)], pa.string())

    return documents.withColumn(to, texts(F.col(ids)))


def encode_document_texts(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; report its token count and digests of both results."""
    vocabulary = load_vocabulary(vocabulary_path or default_vocabulary_path())
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, vocabulary).select("doc_id", "ids")
    return (decode_documents(encoded, vocabulary)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
