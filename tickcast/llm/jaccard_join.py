"""Near-duplicate documents: an exact Jaccard join of their word shingles.

Two sets with a similarity of at least 3/4 differ in at most a seventh of their joint size. If the
universe of shingles is cut into more segments than that, the sets agree in one of them (the
pigeonhole principle), so a set needs to be indexed only by the hashes of its segments. Segments
are laid out by bands of set size. Costs decide how a band is indexed: large sets by whole
segments; small sets by fewer and larger segments with their one-deletion neighbourhoods (the
segment, and the segment without each of its members), which also match segments one apart.
Shingles that many documents share are left out of the segments first. A candidate pair must pass
an exact bound on small parity sketches, and is then verified on the full sets.

Nothing is capped. A set with too few informative segments, because it consists of common shingles,
is indexed by its rarest shingles as well, of which two similar sets always share one. Groups of any
size are linked through their neighbours in each index entry. Where entries still hold several
groups after that, their sketches are compared across them, block by block, and only pairs within the
bound become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.llm.components import connected_components
from tickcast.llm.tables import read_corpus_table, text_slices
from tickcast.llm.word_hashes import hash_texts, scramble
from tickcast.session import run_folder

WORDS = 5
BAND_WIDTH = 2.5  # largest over smallest set size of a band
SMALL_SETS = 40  # bands up to this size use one-deletion neighbourhoods
COMMON_TEXTS = 20  # shingles in so many texts are left out of the segments
COMMON_IN_BATCH = 3  # texts of one batch that must hold a shingle for it to be counted
COMMON_KEPT = 500_000  # bounds the list of common shingles; others only cost time
FILTER_WORDS = 1 << 17  # 64-bit words of the filter that picks the sets to verify
CHAINED = 2  # earlier neighbours in an index entry that each set is compared with, besides the first
BLOCK = 1000  # sets of a large index entry that one task compares with as many others
KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # 48 bits tell index entries apart; zeros at the end compress in the shuffle
COMPARED_AT_ONCE = 1 << 20  # pairs of sketches in memory


def most_apart(size: int, other: int) -> int:
    """How many members at most are in only one of two sets of these sizes with a similarity of 3/4."""
    return (size + other) // 7


@lru_cache(maxsize=None)
def bands(size: int) -> tuple[tuple[int, int], ...]:
    """The (smallest, largest) sizes of the bands that hold a set; any similar pair shares one."""
    found, low = [], 1
    while low <= size:
        high = int(low * BAND_WIDTH)
        if size <= high:
            found.append((low, high))
        low = high * 3 // 4 + 1
    return tuple(found)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of all rows, and where each row's begin. Texts under five words are one shingle."""
    texts = hash_texts(data, offsets, lower_case=True)
    first, shingles = texts.windows(WORDS)
    rows = texts.row_of_word()[first]
    sizes = np.diff(texts.first_word)
    short = np.flatnonzero((sizes > 0) & (sizes < WORDS))
    whole = np.zeros(len(short), dtype=np.uint64)
    for place in range(WORDS - 1):
        there = sizes[short] > place
        whole[there] = scramble(whole[there] + texts.words[texts.first_word[short[there]] + place] + np.uint64(place + 1))
    rows, shingles = np.concatenate((rows, short)), np.concatenate((shingles, whole))
    order = np.lexsort((shingles, rows))
    rows, shingles = rows[order], shingles[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(rows[new], np.arange(len(offsets)))


def set_digests(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each row's set; 0 for the empty set."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(scramble(shingles + np.uint64(17)))))
    return np.where(np.diff(begins) > 0, scramble(sums[begins[1:]] - sums[begins[:-1]]), np.uint64(0))


def parity_sketches(shingles: np.ndarray, begins: np.ndarray) -> pa.ListArray:
    """For each set, bits that tell whether an odd number of its shingles fall on them, in 64-bit words.

    Two sets differ in at least as many shingles as their sketches differ in bits. A sketch has a
    power of two of bits, at least two for each shingle, so the larger of two can be folded and few
    shingles cancel each other.
    """
    sizes = np.diff(begins)
    bits = np.left_shift(1, np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64))
    places = np.concatenate(([0], np.cumsum(bits)))
    at = np.repeat(places[:-1], sizes) + ((shingles >> np.uint64(20)).astype(np.int64) & (np.repeat(bits, sizes) - 1))
    odd = np.bincount(at, minlength=places[-1]) & 1
    return pa.ListArray.from_arrays(pa.array((places // 64).astype(np.int32)),
                                    pa.array(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)))


def describe_sets(documents: DataFrame, folder: str) -> None:
    """Write each document's set size, digest and sketch, and the number of texts that hold a common shingle."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, all_shingles, seen = [], [], [], [np.empty(0, np.uint64)], set()
            for _, _, data, offsets in text_slices(batch.column("text")):
                shingles, begins = shingle_sets(data, offsets)
                found = set_digests(shingles, begins)
                sizes.append(np.diff(begins))
                digests.append(found)
                sketches.append(parity_sketches(shingles, begins))
                fresh = np.array([not (d in seen or seen.add(d)) for d in found.tolist()], dtype=bool)
                all_shingles.append(shingles[np.repeat(fresh, np.diff(begins))])
            values, counts = np.unique(np.concatenate(all_shingles), return_counts=True)
            common = counts >= COMMON_IN_BATCH
            texts, more = len(batch), int(common.sum())
            pad = lambda array, kind: pa.concat_arrays([array, pa.nulls(more, kind)])
            yield pa.RecordBatch.from_arrays([
                pad(batch.column("doc_id"), batch.column("doc_id").type), pad(pa.array(np.concatenate(sizes)), pa.int64()),
                pad(pa.array(np.concatenate(digests).view(np.int64)), pa.int64()),
                pad(pa.concat_arrays(sketches), pa.list_(pa.int64())),
                pa.concat_arrays([pa.nulls(texts, pa.int64()), pa.array(values[common].view(np.int64))]),
                pa.concat_arrays([pa.nulls(texts, pa.int64()), pa.array(counts[common])])],
                ["doc_id", "size", "digest", "sketch", "shingle", "texts"])

    (documents.select("doc_id", "text")
     .mapInArrow(describe, f"doc_id {kind}, size long, digest long, sketch array<long>, shingle long, texts long").write.parquet(folder))


def index_keys(shingles: np.ndarray, common: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The index entries of one set; ``texts`` tells in how many texts each common shingle is.

    In each band the set's segments are taken in order until as many are informative as a similar
    set can disagree in, plus one: then one of them agrees in both. If both sets of a pair have too
    few, both are indexed by their rarest quarter of shingles and one more.
    """
    size, keys = len(shingles), []
    place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    frequency = np.where(common[place] == shingles, texts[place], 0)
    for low, high in bands(size):
        apart, most = most_apart(size, min(high, size * 4 // 3)), most_apart(high, high)
        deletions = high <= SMALL_SETS and apart > 0
        needed = apart // 2 + 1 if deletions else apart + 1
        segments = most // 2 + 1 + most // 8 if deletions else max(1, round(high / 2.6)) if apart else 1
        label = np.uint64(low * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        mixed = scramble(shingles[frequency == 0] + label)
        owner = ((mixed >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        mixed, owner = mixed[order], owner[order]
        filled, starts, counts = np.unique(owner, return_index=True, return_counts=True)
        informative = np.cumsum(counts >= 2 if deletions else counts >= 1)
        stop = int(np.searchsorted(informative, needed)) + 1
        if len(starts):
            sums = np.add.reduceat(mixed, starts)
            keys.append(sums[:stop] + scramble(filled[:stop].astype(np.uint64) + label))
        if deletions and len(starts):
            within = np.repeat(np.arange(len(filled)), counts)
            taken = (within < stop) & (counts[within] > 1)
            keys.append(sums[within[taken]] - mixed[taken] + scramble(owner[taken].astype(np.uint64) + label))
        if stop > len(filled):
            rarest = np.lexsort((shingles, frequency))[: size - (3 * size + 3) // 4 + 1]
            keys.append(scramble(shingles[rarest] ^ label))
    return np.unique(scramble(np.concatenate(keys)) & KEY_BITS)


def index_sets(documents: DataFrame, common: DataFrame) -> DataFrame:
    """The index entries of all distinct sets, as (key, digest, size); ``common`` (shingle, texts) is of bounded size."""
    found = common.toPandas()
    values, texts = np.append(found["shingle"].to_numpy(dtype=np.int64), 0).view(np.uint64), np.append(found["texts"].to_numpy(dtype=np.int64), 0)
    order = np.argsort(values)
    shared = documents.sparkSession.sparkContext.broadcast((values[order], texts[order]))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                shingles, begins = shingle_sets(data, offsets)
                rows = [(d, begins[i], begins[i + 1]) for i, d in enumerate(set_digests(shingles, begins).tolist())
                        if not (d in seen or seen.add(d))]
                keys = [index_keys(shingles[a:b], *shared.value) for _, a, b in rows]
                places = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                values = np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(places), pa.array(values)),
                     pa.array(np.array([r[0] for r in rows], dtype=np.uint64).view(np.int64)),
                     pa.array([int(b - a) for _, a, b in rows], pa.int32())], ["keys", "digest", "size"])

    return (documents.select("text").mapInArrow(index, "keys array<long>, digest long, size int")
            .select(F.explode("keys").alias("key"), "digest", "size"))


def similar_sizes(size: Column, other: Column) -> Column:
    return 4 * F.least(size, other) >= 3 * F.greatest(size, other)


def candidate_pairs(entries: DataFrame) -> DataFrame:
    """Distinct rows (large, a, b) from the index.

    Each set meets the first set and the ``CHAINED`` sets before it in every entry: all pairs of a
    small entry, and a linear number of pairs in a large one. For large entries the members follow
    as (true, key, digest), so that groups which stay apart can be compared in full.
    """
    by_key = Window.partitionBy("key")
    ordered = by_key.orderBy("digest", "size")
    me = F.struct("digest", "size")
    others = [F.first(me).over(ordered), *(F.lag(me, i).over(ordered) for i in range(1, CHAINED + 1))]
    met = entries.select("key", "digest", "size", F.count("*").over(by_key).alias("members"), F.array(*others).alias("others"))
    pairs = F.transform(F.filter("others", lambda o: o.isNotNull() & (o["digest"] != F.col("digest")) & similar_sizes(o["size"], F.col("size"))),
                        lambda o: F.struct(F.lit(False).alias("large"), o["digest"].alias("a"), F.col("digest").alias("b")))
    member = F.when(F.col("members") > CHAINED + 2, F.array(F.struct(F.lit(True).alias("large"), F.col("key").alias("a"), F.col("digest").alias("b"))))
    return (met.where("members > 1").select(F.explode(F.concat(pairs, F.coalesce(member, F.array().cast("array<struct<large:boolean,a:long,b:long>>")))).alias("row"))
            .select("row.*").distinct())


def write_needed_sets(documents: DataFrame, pairs: DataFrame, folder: str) -> None:
    """Write the full sets that occur in ``pairs``, and a few that share a bit of the filter with them."""
    bit = F.pmod("digest", F.lit(FILTER_WORDS * 64))
    words = (pairs.select(F.explode(F.array("a", "b")).alias("digest")).groupBy((bit / 64).cast("long").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(digest, 64) as int))")).alias("bits")).toPandas())  # at most FILTER_WORDS rows
    bits = np.zeros(FILTER_WORDS, dtype=np.int64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"]
    shared = documents.sparkSession.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                shingles, begins = shingle_sets(data, offsets)
                digests = set_digests(shingles, begins).view(np.int64)
                needed = shared.value[digests % (FILTER_WORDS * 64)]
                rows = [i for i in np.flatnonzero(needed) if not (digests[i] in seen or seen.add(digests[i]))]
                parts = [shingles[begins[i]: begins[i + 1]] for i in rows]
                places = np.cumsum([0, *map(len, parts)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[rows]), pa.ListArray.from_arrays(
                        pa.array(places), pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)))], ["digest", "shingles"])

    (documents.select("text").mapInArrow(read, "digest long, shingles array<long>")
     .write.option("compression", "none").parquet(folder))


def folded(sketch: Column, words: Column) -> Column:
    """A sketch cut to ``words`` words by laying its halves over each other."""
    halves = F.zip_with(F.slice(sketch, 1, words), F.slice(sketch, words + 1, words), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > words, halves).otherwise(sketch)


def close_pairs(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches leave room for a similarity of 3/4."""
    one = described.select("digest", "size", "sketch").dropDuplicates(["digest"])
    left, right = (one.toDF(side, f"{side}_size", f"{side}_sketch") for side in "ab")
    words = F.least(F.size("a_sketch"), F.size("b_sketch"))
    unlike = F.aggregate(F.zip_with(folded(F.col("a_sketch"), words), folded(F.col("b_sketch"), words), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, bits: total + bits)
    return (pairs.select("a", "b").join(left, "a").join(right, "b").where(similar_sizes(F.col("a_size"), F.col("b_size")))
            .where(7 * unlike <= F.col("a_size") + F.col("b_size")).select("a", "b"))


def find_links(documents: DataFrame, described: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) whose sets have a similarity of at least 3/4."""
    spark = documents.sparkSession
    close_pairs(pairs, described).write.parquet(f"{folder}/close")
    close = spark.read.parquet(f"{folder}/close")
    if close.isEmpty():
        return close
    write_needed_sets(documents, close, f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets").dropDuplicates(["digest"])
    left, right = (sets.select(F.col("digest").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    (close.join(left, "a").join(right, "b").where(100 * both >= 75 * (F.size("a_set") + F.size("b_set") - both))
     .select("a", "b").write.parquet(f"{folder}/links"))
    return spark.read.parquet(f"{folder}/links")


def split_entries(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """The members (key, members, low, node, component) of large index entries that lie in several components.

    ``low`` is the smallest component of the entry. Of entries with the same members one is kept.
    """
    members = (candidates.where("large").select(F.col("a").alias("key"), F.col("b").alias("node"))
               .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    split = (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
                                        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same"))
             .where("low < high").groupBy("same", "members").agg(F.min(F.struct("key", "low")).alias("entry")))
    return members.join(split.select("entry.key", "entry.low", "members"), "key")


def sets_to_compare(entries: DataFrame) -> DataFrame:
    """Groups (whole, key, members, node, component) of sets that are to be compared with each other.

    Near copies meet in many entries. Entries that share a component are therefore compared as one
    cluster, where each set stands once, unless that takes more rows than comparing them one by one.
    """
    clusters = connected_components(entries.select(F.col("low").alias("a"), F.col("component").alias("b"))).toDF("component", "cluster")
    placed = entries.join(clusters, "component")
    sizes = (placed.groupBy("cluster", "node").agg(F.sum(F.ceil(F.col("members") / BLOCK)).alias("apart"))
             .groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("apart").alias("apart")))
    whole = F.col("sets") * F.ceil(F.col("sets") / BLOCK) <= F.col("apart")
    return (placed.join(sizes, "cluster")
            .select(whole.alias("whole"), F.when(whole, F.col("cluster")).otherwise(F.col("key")).alias("key"),
                    F.when(whole, F.col("sets")).otherwise(F.col("members")).alias("members"), "node", "component").distinct())


def sketches_by_width(block: pa.Table) -> dict[int, tuple[np.ndarray, ...]]:
    """Node, component, size and sketch of the sets of a block, for each number of words in a sketch."""
    widths = block.column("sketch").combine_chunks().value_lengths().to_numpy()
    found = {}
    for width in np.unique(widths).tolist():
        rows = block.filter(pa.array(widths == width))
        sketch = rows.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, width)
        found[width] = (*(rows.column(c).to_numpy() for c in ("node", "component", "size")), sketch)
    return found


def close_across(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Pairs of nodes from two blocks, of different components, whose sizes and sketches leave room for a link."""
    found = [np.empty((0, 2), np.int64)]
    others = sketches_by_width(right)
    for width, (node, component, size, sketch) in sketches_by_width(left).items():
        for other_width, (other, other_component, other_size, other_sketch) in others.items():
            words, mine = min(width, other_width), sketch
            if max(width, other_width) > 2 * words:
                continue  # one set is more than 4/3 of the other
            if width > words:
                mine = sketch[:, :words] ^ sketch[:, words:]
            if other_width > words:
                other_sketch = other_sketch[:, :words] ^ other_sketch[:, words:]
            step = max(1, COMPARED_AT_ONCE // len(other))
            for start in range(0, len(node), step):
                some = slice(start, start + step)
                sizes, other_sizes = size[some, None], other_size[None]
                unlike = np.zeros((len(node[some]), len(other)), dtype=np.int32)
                for word in range(words):
                    unlike += np.bitwise_count((mine[some, word, None] ^ other_sketch[None, :, word]).view(np.uint64))
                a, b = np.nonzero((7 * unlike <= sizes + other_sizes) & (component[some, None] != other_component[None])
                                  & (4 * np.minimum(sizes, other_sizes) >= 3 * np.maximum(sizes, other_sizes)))
                found.append(np.sort(np.column_stack((node[some][a], other[b])), axis=1))
    return np.unique(np.concatenate(found), axis=0)


def pairs_across(candidates: DataFrame, components: DataFrame, described: DataFrame, folder: str) -> DataFrame:
    """Distinct pairs (a, b) of sets that share a large index entry but no component, if their sketches are close.

    Groups are cut into blocks, and a task compares two blocks at a time, so its size is bounded.
    A pair becomes a row in the first group that it shares only.
    """
    spark = candidates.sparkSession
    split_entries(candidates, components).write.parquet(f"{folder}/entries")
    sets_to_compare(spark.read.parquet(f"{folder}/entries")).write.parquet(f"{folder}/groups")
    entries = spark.read.parquet(f"{folder}/groups")
    keys = entries.groupBy("node").agg(F.collect_set("key").alias("keys"))
    sketches = described.select(F.col("digest").alias("node"), "size", "sketch").dropDuplicates(["node"]).join(keys, "node")
    blocks = F.ceil(F.col("members") / BLOCK)
    mine = F.pmod(F.xxhash64("node"), blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda i: F.struct(F.least(i, "block").alias("left"), F.greatest(i, "block").alias("right")))
    placed = (entries.withColumn("block", mine).withColumn("cell", F.explode(cells))
              .join(sketches, "node")
              .select("whole", "key", "cell.left", "cell.right", "block", "node", "component", "size", "sketch",
                      F.filter("keys", lambda k: k < F.col("key")).alias("earlier")))

    def compare(cell: pa.Table) -> pa.Table:
        in_left = pc.equal(cell.column("block"), cell.column("left"))
        in_right = pc.equal(cell.column("block"), cell.column("right"))
        close = close_across(cell.filter(in_left), cell.filter(in_right))
        earlier = dict(zip(cell.column("node").to_pylist(), map(frozenset, cell.column("earlier").to_pylist())))
        close = close[np.array([earlier[a].isdisjoint(earlier[b]) for a, b in close.tolist()], dtype=bool)]
        return pa.table({"a": close[:, 0], "b": close[:, 1]})

    return placed.groupBy("whole", "key", "left", "right").applyInArrow(compare, "a long, b long")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Set size and component of every row of ``documents`` (doc_id, text).

    Rows are linked if their sets of five-word shingles have a Jaccard similarity of at least 3/4;
    ``component_id`` is the smallest id reachable through links. A null or empty text, or one of
    white space only, has an empty set and is its own component. Repeated rows stay. A row without
    an id takes part; its component has the smallest id of the others, or none.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "near-duplicates")
    documents = documents.select("doc_id", "text")
    describe_sets(documents, f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    common = (described.where("shingle is not null").groupBy("shingle").agg(F.sum("texts").alias("texts"))
              .where(F.col("texts") >= COMMON_TEXTS).orderBy(F.desc("texts"), "shingle").limit(COMMON_KEPT))
    candidate_pairs(index_sets(documents, common)).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    pairs = candidates.where("not large").select("a", "b")
    rows = described.where("size is not null")
    links = find_links(documents, rows, pairs, f"{folder}/first")
    components = connected_components(links)

    across = pairs_across(candidates, components, rows, f"{folder}/split").join(pairs, ["a", "b"], "left_anti")
    more = find_links(documents, rows, across, f"{folder}/second")
    if not more.isEmpty():
        components = connected_components(links.unionAll(more))

    rows = rows.select("doc_id", "size", "digest")
    smallest = (rows.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("least"))
                .join(components.withColumnRenamed("node", "digest"), "digest", "left")
                .withColumn("component", F.coalesce("component", "digest")))
    ids = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    named = smallest.join(ids, "component").select("digest", "component_id")
    return (rows.join(named, "digest", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and its group of near duplicates."""
    return group_near_duplicates(read_corpus_table(spark, folder, "documents"))
