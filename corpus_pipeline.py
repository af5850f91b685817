"""From raw documents to token ids: a corpus for language-model training in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, where ``docs`` has the columns of
the documents table and ``folder`` holds the tables that a stage needs besides. All stages but the
last return the same columns. Rows with a null or empty text pass every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.bpe_automaton import encode_documents
from tickcast.llm.byte_vocabulary import default_vocabulary_path, load_vocabulary
from tickcast.llm.decontamination import drop_contaminated
from tickcast.llm.jaccard_join import group_near_duplicates
from tickcast.llm.sanitise import find_personal_data, sanitise_text
from tickcast.llm.tables import read_corpus_table, unused_name
from tickcast.llm.toxicity import fit_toxicity, score_toxicity, training_rows
from tickcast.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that are likelier toxic than not, by models fitted to the labelled ones."""
    model = fit_toxicity(training_rows(docs, read_corpus_table(spark, folder, "labels")))
    score = unused_name(docs, "toxicity")
    return score_toxicity(docs, model, to=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Whole copies of a row become one. Rows without an id cannot be told apart otherwise and stay.
    """
    removed = group_near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    copy = unused_name(docs, "copy")
    return (docs.join(removed, "doc_id", "left_anti").select(*docs.columns)
            .withColumn(copy, F.md5("text")).dropDuplicates(["doc_id", copy]).drop(copy))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a text of the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, folder, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and the words that reveal it by the names of their kinds."""
    spans = unused_name(docs, "spans")
    text = sanitise_text(F.col("text"), F.col(spans))
    cleaned = find_personal_data(docs, to=spans).withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return cleaned.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    ids = unused_name(docs, "ids")
    return encode_documents(docs, load_vocabulary(default_vocabulary_path()), to=ids).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", remove_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs, work = read_corpus_table(spark, folder, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
