"""Toxic text found by two class-conditional Kneser-Ney language models.

One model is fitted to documents labelled toxic, one to ordinary ones. As in Kneser-Ney
smoothing, a word weighs by the number of contexts it was seen in, here distinct documents, not
by its repetitions; its class counts are discounted, and what they lack comes from a backoff
distribution that both classes share. A rare word backs off to the words that begin like it: it
shares their counts under the longest beginning that was seen often enough. Words that were seen
often speak for themselves and are left out of these shared counts, so that one common toxic word
does not taint all that begin like it. A document is scored by the difference of its
log-likelihoods under the two models, divided by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus_table, text_slices, training_labels
from tickcast.llm.word_hashes import LOWER_CASE, HashedTexts, hash_texts, scramble
from tickcast.session import run_folder

BACKOFF_CONTEXTS = 5.0  # contexts that each word borrows from the shared distribution
DISCOUNT_ERRORS = 3.0  # standard errors by which a word's class counts are discounted
BEGINNINGS = (16, 12, 10, 8, 6, 4)  # letters by which words share counts, in the order of backing off
MIN_CONTEXTS = 10  # contexts that a beginning needs to speak for its words
BOUNDARY = 0.3  # where one half lies on the way from the mean ordinary to the mean toxic text
PRIOR_WORDS = 5  # neutral words added to each text, so that one word decides no short one by chance
FOLDS = 5
# Words are runs of letters: ASCII signs, digits and white space stand between them.
GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def beginnings(texts: HashedTexts) -> Iterator[np.ndarray]:
    """Where the first letters of every word end, for each length of ``BEGINNINGS``."""
    letter = (texts.data & 0xC0) != 0x80
    places, first = np.append(np.flatnonzero(letter), len(texts.data)), np.cumsum(letter)[texts.starts] - 1
    for length in BEGINNINGS:
        yield np.minimum(places[np.minimum(first + length, len(places) - 1)], texts.ends)


def word_counts(labelled: DataFrame) -> DataFrame:
    """For each word, cut to the longest beginning, and both classes: how many texts hold it, and how often it occurs."""
    names = ("toxic_texts", "ordinary_texts", "toxic_words", "ordinary_words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for start, stop, data, offsets in text_slices(batch.column("text")):
                texts = hash_texts(data, offsets, lower_case=True, gaps=GAPS)
                if not len(texts.words):
                    continue
                ends, rows = next(beginnings(texts)), texts.row_of_word()
                words = texts.stretch(texts.starts, ends)
                order = np.lexsort((rows, words))
                words, rows = words[order], rows[order]
                new_word = np.concatenate(([True], words[1:] != words[:-1]))
                new_text = new_word | np.concatenate(([True], rows[1:] != rows[:-1]))
                in_toxic, begins = toxic[start:stop][rows] == 1, np.flatnonzero(new_word)
                marks = (new_text & in_toxic, new_text & ~in_toxic, in_toxic, ~in_toxic)
                lower, one = LOWER_CASE[data].tobytes(), order[begins]
                spelled = [lower[a:b].decode() for a, b in zip(texts.starts[one].tolist(), ends[one].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spelled, pa.string()), *(pa.array(np.add.reduceat(m.astype(np.int64), begins)) for m in marks)],
                    ["word", *names])

    return (labelled.select("text", "toxic").mapInArrow(count, "word string, " + ", ".join(f"{n} long" for n in names))
            .groupBy("word").agg(*(F.sum(n).alias(n) for n in names)))


def log_ratios(toxic: pd.Series, ordinary: pd.Series, share: float) -> pd.Series:
    """The discounted log ratios of class counts, where ``share`` of all contexts are toxic."""
    toxic, ordinary = toxic + BACKOFF_CONTEXTS * share, ordinary + BACKOFF_CONTEXTS * (1 - share)
    plain = np.log(toxic / share) - np.log(ordinary / (1 - share))
    return np.sign(plain) * np.maximum(plain.abs() - DISCOUNT_ERRORS * np.sqrt(1 / toxic + 1 / ordinary), 0.0)


def speaking_forms(words: pd.DataFrame, share: float) -> pd.DataFrame:
    """The beginnings that speak for ``words``, with their length, log ratio and summed counts.

    Each word is counted once, under its longest beginning with ``MIN_CONTEXTS`` contexts among the
    words that have no longer one. A neutral beginning matters only where it keeps its words from a
    shorter, telling one, so stems without any are left out.
    """
    found = []
    for length in BEGINNINGS:
        words = words.assign(word=words["word"].str[:length]).groupby("word", as_index=False, sort=False).sum()
        ratio = log_ratios(words["toxic_texts"], words["ordinary_texts"], share)
        speaks = words["toxic_texts"] + words["ordinary_texts"] >= MIN_CONTEXTS
        found.append(words[speaks].assign(length=length, ratio=ratio[speaks]))
        words = words[~speaks]
    forms = pd.concat(found, ignore_index=True)
    return forms[forms["ratio"].abs().groupby(forms["word"].str[:BEGINNINGS[-1]]).transform("max") > 0]


def telling_forms(counts: DataFrame, share: float) -> DataFrame:
    """``speaking_forms`` of all words; those with the same stem, the shortest beginning, meet in one task."""
    fields = ["word", "length", "ratio", "toxic_words", "ordinary_words"]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []  # rows of the last stem, which may go on in the next batch
        for batch in batches:
            last = batch["stem"] == batch["stem"].iloc[-1] if len(batch) else []
            if len(batch) and not (all(last) and (not waiting or waiting[0]["stem"].iloc[0] == batch["stem"].iloc[0])):
                yield speaking_forms(pd.concat([*waiting, batch[~last]]).drop(columns="stem"), share)[fields]
                waiting = []
            waiting.append(batch[last])
        if waiting:
            yield speaking_forms(pd.concat(waiting).drop(columns="stem"), share)[fields]

    return (counts.withColumn("stem", F.left("word", F.lit(BEGINNINGS[-1]))).repartition("stem").sortWithinPartitions("stem")
            .mapInPandas(choose, "word string, length int, ratio double, toxic_words long, ordinary_words long"))


def form_keys(hashes: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """One key for a beginning and the length it was cut to."""
    return scramble(hashes + np.asarray(length).astype(np.uint64)).view(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Keys of the beginnings in order, their log ratios, and the two scores that fix the scale."""

    forms: np.ndarray
    ratios: np.ndarray
    boundary: float
    spread: float

    def ratios_of(self, texts: HashedTexts) -> np.ndarray:
        """The ratio of each word's longest known beginning."""
        _, some, word = np.unique(texts.words, return_index=True, return_inverse=True)
        ratios, open_ = np.zeros(len(some)), np.ones(len(some), dtype=bool)
        for length, ends in zip(BEGINNINGS, beginnings(texts)):
            keys = form_keys(texts.stretch(texts.starts[some], ends[some]), length)
            place = np.minimum(np.searchsorted(self.forms, keys), len(self.forms) - 1)
            found = open_ & (self.forms[place] == keys)
            ratios[found] = self.ratios[place[found]]
            open_ &= ~found
        return ratios[word]


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit both models to all rows of ``labelled`` (text, toxic 0 or 1); rows with a null label are ignored.

    If a class has no words or no word tells the classes apart, every text scores below one half.
    """
    spark = labelled.sparkSession
    folder = run_folder(spark, "toxicity-words")
    word_counts(labelled.where("toxic is not null")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    totals = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns[1:])).first()
    nothing = ToxicityModel(np.zeros(1, np.int64), np.zeros(1), 1.0, 1.0)
    if not totals["toxic_words"] or not totals["ordinary_words"]:
        return nothing
    share = totals["toxic_texts"] / (totals["toxic_texts"] + totals["ordinary_texts"])
    telling = telling_forms(counts, share).toPandas()
    if telling.empty:
        return nothing
    # The mean score of all toxic and of all ordinary words.
    mean_toxic = float(telling["ratio"] @ telling["toxic_words"]) / totals["toxic_words"]
    mean_ordinary = float(telling["ratio"] @ telling["ordinary_words"]) / totals["ordinary_words"]
    if mean_toxic <= mean_ordinary:
        return nothing
    spelled = [form.encode() for form in telling["word"]]
    hashes = hash_texts(np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]), gaps=GAPS).words
    keys = form_keys(hashes, telling["length"].to_numpy())
    order = np.argsort(keys)
    return ToxicityModel(keys[order], telling["ratio"].to_numpy()[order],
                         max(mean_ordinary + BOUNDARY * (mean_toxic - mean_ordinary), 1e-9), mean_toxic - mean_ordinary)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for each whole text; one half and more is likelier toxic.

    A null or empty text has the score of a neutral one, below one half. Other columns and
    repeated rows stay; an existing column ``to`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            means = [np.empty(0)]
            for start, stop, data, offsets in text_slices(batch):
                texts = hash_texts(data, offsets, lower_case=True, gaps=GAPS)
                total = np.bincount(texts.row_of_word(), weights=model.ratios_of(texts), minlength=stop - start)
                means.append(total / (np.diff(texts.first_word) + PRIOR_WORDS))
            distance = (np.concatenate(means) - model.boundary) / model.spread
            yield pa.array(1 / (1 + np.exp(-np.clip(4 * distance, -500, 500))))

    return documents.withColumn(to, score(F.col(text)))


def in_held_out_fold(key: Column) -> Column:
    """Whether a row is kept from training: one in ``FOLDS``, by the checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string")) % FOLDS == 0, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and label of labelled documents outside the held-out fold, ``TRAINING_ROWS`` labels at most."""
    known = labels.where(~in_held_out_fold(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return documents.select("doc_id", "text").join(training_labels(known), "doc_id").select("text", "toxic")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models fitted to the labelled documents outside the held-out fold."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(training_rows(documents, read_corpus_table(spark, folder, "labels")))
    return (score_toxicity(documents, model)
            .select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
