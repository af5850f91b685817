"""Find stretches of text that repeat themselves, and keep one period of each.

A run is a stretch of words that equals itself shifted by its period and that no neighbouring word
extends. Every run contains a Lyndon word of its period's length that reaches up to the next
smaller suffix, so the suffixes of a text name all candidates: twice as many as there are words.
Each candidate is extended to both sides by the longest common extension, which a suffix tree of
the text and one of its reversal answer in constant time from their Euler tours.

Trees are built only over stretches in which every short window of words occurs again nearby. A run
lies inside such a stretch, so nothing is lost, and ordinary texts need no tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus_table, text_slices
from tickcast.llm.word_hashes import HashedTexts, hash_texts, scramble

MIN_WORDS = 24
MIN_PERIODS = 3
# In a run of MIN_PERIODS periods and MIN_WORDS words, each window of this size occurs again, one period away.
WINDOW = MIN_WORDS * (MIN_PERIODS - 2) // MIN_PERIODS
NARROWINGS = 4  # how often stretches are searched again for windows that occur only once in them


def suffix_tree(symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The Euler tour of the suffix tree of ``symbols``, where it turns from one leaf to the next.

    Symbols are 1 and more; the text ends in an additional 0. Returns the suffixes in the order of
    their leaves, and before each leaf the length of text down to the node where the tour turned.
    """
    text, width = [*symbols, 0], max(symbols, default=0) + 1
    size = len(text)
    child: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node = edge = length = open_suffixes = 0
    for place, symbol in enumerate(text):
        open_suffixes, unlinked = open_suffixes + 1, 0
        while open_suffixes:
            if not length:
                edge = place
            slot = node * width + text[edge]
            below = child.get(slot)
            if below is None:
                child[slot] = len(start)
                start.append(place)
                end.append(size)
                link.append(0)
                link[unlinked], unlinked = node, node
            else:
                first = start[below]
                span = min(end[below], place + 1) - first
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if text[first + length] == symbol:
                    length += 1
                    link[unlinked] = node
                    break
                inner = len(start)
                start += (first, place)
                end += (first + length, size)
                link += (0, 0)
                child[slot] = inner
                child[inner * width + symbol] = inner + 1
                start[below] = first + length
                child[inner * width + text[first + length]] = below
                link[unlinked], unlinked = inner, inner
            link[0] = 0
            open_suffixes -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = place - open_suffixes + 1
    slots = np.fromiter(child.keys(), dtype=np.int64, count=len(child))
    nodes = np.fromiter(child.values(), dtype=np.int64, count=len(child))[np.argsort(-slots)]
    parents = -np.sort(-slots) // width  # in falling order, so that a stack gives the smallest symbol first
    first_child = np.searchsorted(-parents, -np.arange(len(start)), side="left").tolist()
    last_child = np.searchsorted(-parents, -np.arange(len(start)), side="right").tolist()
    nodes, suffixes, turns, turn = nodes.tolist(), [], [], 0
    stack = [(0, 0, 0)]  # node, text length above it, and text length down to it
    while stack:
        node, above, depth = stack.pop()
        turn = min(turn, above)
        if first_child[node] == last_child[node]:
            suffixes.append(size - depth)
            turns.append(turn)
            turn = size
        else:
            stack += [(n, depth, depth + end[n] - start[n]) for n in nodes[first_child[node]: last_child[node]]]
    return np.array(suffixes), np.array(turns)


class CommonExtensions:
    """Lengths of the longest common prefixes of pairs of suffixes."""

    def __init__(self, symbols: list[int]) -> None:
        suffixes, self.turns = suffix_tree(symbols)
        self.ranks = np.empty_like(suffixes)
        self.ranks[suffixes] = np.arange(len(suffixes))

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different suffixes ``a`` and ``b``: the shallowest turn of the tour between their leaves.

        The minimum of any range is that of two ranges whose size is a power of two. Only the minima
        of one size are held at a time.
        """
        low, high = np.minimum(self.ranks[a], self.ranks[b]) + 1, np.maximum(self.ranks[a], self.ranks[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found, least = np.zeros(len(low), dtype=np.int64), self.turns
        for power in range(int(level.max(initial=-1)) + 1):
            mine = np.flatnonzero(level == power)
            found[mine] = np.minimum(least[low[mine]], least[high[mine] - (1 << power)])
            least = np.minimum(least[: -(1 << power)], least[1 << power:])
        return found


def next_smaller(values: list[int]) -> np.ndarray:
    """The place of the next smaller value after each value; the length of ``values`` where there is none."""
    found, waiting = [len(values)] * len(values), []
    for place, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = place
        waiting.append(place)
    return np.array(found, dtype=np.int64)


def runs_of(symbols: list[int]) -> np.ndarray:
    """All runs of ``symbols`` (1 and more) as rows (start, length, period), by start, then period."""
    size = len(symbols)
    forward, backward = CommonExtensions(symbols), CommonExtensions(symbols[::-1])
    # Candidates: from each suffix up to the next smaller one, for both orders of the symbols.
    ranks = forward.ranks[:size]
    place = np.tile(np.arange(size), 2)
    after = np.concatenate((next_smaller(ranks.tolist()), next_smaller((-ranks).tolist())))
    place, after = place[after < size], after[after < size]
    right = forward.lengths(place, after)
    left = backward.lengths(size - place, size - after)
    runs = np.stack((place - left, after - place + left + right, after - place), axis=1)
    runs = np.unique(runs[(runs[:, 1] >= MIN_PERIODS * runs[:, 2]) & (runs[:, 1] >= MIN_WORDS)], axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeating_stretches(texts: HashedTexts) -> list[tuple[int, int]]:
    """First and end word of the stretches that may hold runs."""
    first, windows = texts.windows(WINDOW)
    group = texts.row_of_word()[first]
    for _ in range(NARROWINGS):
        marked = windows ^ scramble(group.astype(np.uint64))
        order = np.argsort(marked)
        same = np.diff(marked[order]) == 0
        again = np.zeros(len(first), dtype=bool)
        again[order[:-1][same]] = again[order[1:][same]] = True
        again = np.flatnonzero(again)
        # A gap between windows that occur again, or a new row, begins a new stretch.
        new = (np.diff(first[again], prepend=-2) != 1) | (np.diff(group[again], prepend=-1) != 0)
        stretch = np.cumsum(new)
        long = np.bincount(stretch)[stretch] > MIN_WORDS - WINDOW if len(again) else np.zeros(0, dtype=bool)
        done = long.sum() == len(first)
        first, windows, group = first[again][long], windows[again][long], stretch[long]
        if done or not len(first):
            break
    bounds = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    return [(int(first[a]), int(first[b - 1]) + WINDOW) for a, b in zip(bounds, bounds[1:])]


def find_runs(texts: HashedTexts) -> dict[int, list[np.ndarray]]:
    """For each row with runs: rows (start, length, period) in order, starts counted within the row."""
    found: dict[int, list[np.ndarray]] = {}
    for begin, end in repeating_stretches(texts):
        from_byte = int(texts.starts[begin])
        content = texts.data[from_byte: texts.ends[end - 1]].tobytes()
        bounds = zip((texts.starts[begin:end] - from_byte).tolist(), (texts.ends[begin:end] - from_byte).tolist())
        numbers: dict[bytes, int] = {}
        runs = runs_of([numbers.setdefault(content[a:b], len(numbers) + 1) for a, b in bounds])
        if len(runs):
            row = int(np.searchsorted(texts.first_word, begin, side="right")) - 1
            runs[:, 0] += begin - texts.first_word[row]
            found.setdefault(row, []).append(runs)
    return found


def collapse_runs(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The runs of each whole text and the text without their repetitions.

    Returns the key, ``runs`` (start, length and period in words, by start, then period; words are
    separated by ASCII white space) and ``collapsed``: the words that lie in no run after its first
    period, joined by single spaces. Other columns are dropped, repeated rows stay, and a null or
    empty text has no runs and an empty result. A task holds about a megabyte of texts at a time, or
    one longer text, and some 500 bytes for each word of a stretch that may hold runs.
    """
    documents = documents.select(F.col(key).alias("key"), "text")
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column("text")):
                found, content = find_runs(hash_texts(data, offsets)), data.tobytes()
                runs, collapsed = [], []
                for row in range(stop - start):
                    words = content[offsets[row]: offsets[row + 1]].split()
                    rows = np.concatenate(found[row]) if row in found else np.empty((0, 3), dtype=np.int64)
                    if len(rows):
                        dropped = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(dropped, rows[:, 0] + rows[:, 2], 1)
                        np.add.at(dropped, rows[:, 0] + rows[:, 1], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
                    runs.append(rows)
                    collapsed.append(b" ".join(words).decode())
                bounds = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                fields = [pa.array(column) for column in np.concatenate(runs).T]
                lists = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, fields=list(run_type)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(start, stop - start), lists, pa.array(collapsed, pa.string())], ["key", "runs", "collapsed"])

    kind = documents.schema["key"].dataType.simpleString()
    schema = f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.mapInArrow(collapse, schema).withColumnRenamed("key", key)


def report_runs(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text."""
    more = "r.length * best.period > best.length * r.period"  # equal ones: the first in order stays
    best = F.expr(f"aggregate(slice(runs, 2, size(runs)), runs[0], (best, r) -> if({more}, r, best))")
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (collapse_runs(documents, key).withColumn("best", F.when(F.size("runs") > 0, best))
            .select(key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
