"""Personal data in texts, and the words of the corpus that give it away.

Emails, IP addresses, card and phone numbers are found by pattern. A word can reveal one of them
as well: if it hardly occurs but beside a certain address, naming the word names the address. The
corpus tells how strongly: the pointwise mutual information of word and entity, as a share of the
entity's own information content. Words at or over the disclosure threshold are spans too, wherever
they occur. ``sanitise_text`` generalises every span to the name of its kind.

Everything is a DataFrame expression. Positions count characters; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus_table, unused_name
from tickcast.session import run_folder

# A match may begin at the start of a run of its characters, or where the last match ended. This
# leaves the leftmost matches as they are and keeps long runs from being read again and again.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$"
KINDS = ("email", "ip", "card", "phone")  # in the order in which spans with equal starts are listed
TERM = "term"

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
CONTEXT_WORDS = 3  # words on either side of an entity that count as beside it
CONTEXT_REACH = 200  # characters on either side in which those words are looked for
MIN_CONTEXTS = 5  # different surroundings in which a word must stand beside an entity
DISCLOSURE = 0.8  # share of an entity's information that a word may give away at most


def digit_sum(digits: Column) -> Column:
    return F.aggregate(F.split(digits, "(?!^)"), F.lit(0), lambda total, d: total + F.coalesce(d.try_cast("int"), F.lit(0)))


def passes_luhn(match: Column) -> Column:
    """Whether the digits of a card number add up: every second one from the right counts double."""
    reverse = F.reverse(F.regexp_replace(match, "[^0-9]", ""))
    singles, doubles = F.regexp_replace(reverse, "([0-9])[0-9]", "$1"), F.regexp_replace(reverse, "[0-9]([0-9]?)", "$1")
    return (digit_sum(singles) + digit_sum(F.translate(doubles, "0123456789", "0246813579"))) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    return {"email": F.lit(True), "ip": match.rlike(IP_PARTS), "card": digits.between(12, 19) & passes_luhn(match),
            "phone": digits.between(9, 15)}[kind]


def matches_with_places(text: Column, pattern: Column) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, match)."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(piece["match"].isNull(), done["found"]).otherwise(
            F.concat(done["found"], F.array(found))).alias("found"))

    return F.aggregate(pieces, empty, add, lambda done: done["found"])


def as_span(match: Column, rank: int, kind: str) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"),
                    F.lit(kind).alias("kind"), match["match"].alias("match"))


def spans_of_kind(text: Column, rank: int, kind: str, pattern: str) -> Column:
    valid = F.filter(matches_with_places(text, F.lit(pattern)), lambda m: is_valid(kind, m["match"]))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,match:string>>")
    return F.when(text.rlike(pattern), F.transform(valid, lambda m: as_span(m, rank, kind))).otherwise(none)


def base_spans(text: Column) -> Column:
    """Valid emails, addresses, cards and phones as a sorted array of (start, rank, end, kind, match)."""
    return F.array_sort(F.concat(*(spans_of_kind(text, rank, kind, pattern)
                                   for rank, (kind, pattern) in enumerate(zip(KINDS, (EMAIL, IP, CARD, PHONE))))))


def words_beside(texts: DataFrame) -> DataFrame:
    """Every entity with the words around it, from texts with their base spans (text_key, text, spans)."""
    before, after = rf"(?:{WORD}\s+){{0,{CONTEXT_WORDS}}}$", rf"^(?:\s+{WORD}){{0,{CONTEXT_WORDS}}}"
    span = F.col("span")
    from_ = F.greatest(span["start"] - CONTEXT_REACH, F.lit(0))
    return (texts.where(F.size("spans") > 0).select("text_key", "text", F.explode("spans").alias("span"))
            .select("text_key", span["match"].alias("entity"),
                    F.concat_ws(" ", F.regexp_extract(F.substring("text", from_ + 1, span["start"] - from_), before, 0),
                                F.regexp_extract(F.substring("text", span["end"] + 1, F.lit(CONTEXT_REACH)), after, 0)).alias("context")))


def revealing_words(texts: DataFrame) -> DataFrame | None:
    """Which different texts hold words that give away an entity, as (text_key, term); None if there are no such words.

    Only words beside an entity in ``MIN_CONTEXTS`` different surroundings are candidates, so that
    copies of one text prove nothing. Their frequency is counted over all different texts. The
    tables between are written to the shared work folder; Spark joins them by their size.
    """
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "personal-data")
    words_beside(texts).write.parquet(f"{folder}/beside")
    beside = spark.read.parquet(f"{folder}/beside")
    terms = F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(WORD), F.lit(0))))
    (beside.select("text_key", "entity", "context", terms.alias("term")).groupBy("entity", "term")
     .agg(F.countDistinct("context").alias("contexts"), F.countDistinct("text_key").alias("together"))
     .where((F.col("contexts") >= MIN_CONTEXTS) & ~F.col("term").rlike("|".join((EMAIL, IP, CARD, r"\+[0-9]"))))
     .write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    if pairs.isEmpty():
        return None
    (texts.select("text_key", F.explode(F.array_distinct(F.split("text", SPACE))).alias("term"))
     .join(pairs.select("term").distinct(), "term").distinct().write.parquet(f"{folder}/held"))
    held = spark.read.parquet(f"{folder}/held")
    frequency = held.groupBy("term").agg(F.count("*").alias("term_texts"))
    entities = beside.groupBy("entity").agg(F.countDistinct("text_key").alias("entity_texts"))
    # log(p(word, entity) / (p(word) p(entity))) against -log p(entity), over all different texts
    total = F.log(F.lit(float(max(texts.select(F.countDistinct("text_key")).first()[0], 2))))
    shared = F.log("together") + total - F.log("term_texts") - F.log("entity_texts")
    revealing = (pairs.join(frequency, "term").join(entities, "entity")
                 .where(shared >= DISCLOSURE * (total - F.log("entity_texts"))).select("term").distinct())
    held.join(revealing, "term").write.parquet(f"{folder}/revealing")
    found = spark.read.parquet(f"{folder}/revealing")
    return None if found.isEmpty() else found


def find_personal_data(documents: DataFrame, text: str = "text", to: str = "spans") -> DataFrame:
    """Add all personal data of each whole text as a sorted array of (start, rank, end, kind, match).

    Kinds are those of ``KINDS`` and ``term`` for revealing words. A null or empty text has no span.
    Other columns and repeated rows stay; an existing column ``to`` is replaced.
    """
    whole, key, terms = F.coalesce(F.col(text), F.lit("")), unused_name(documents, "text_key"), unused_name(documents, "terms")
    held = revealing_words(documents.select(F.md5(whole).alias("text_key"), whole.alias("text"), base_spans(whole).alias("spans")))
    marked = documents.withColumn(to, base_spans(whole))
    if held is None:
        return marked
    held = held.groupBy(F.col("text_key").alias(key)).agg(F.collect_set("term").alias(terms))
    quoted = F.transform(terms, lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))
    more = F.transform(matches_with_places(whole, pattern), lambda m: as_span(m, len(KINDS), TERM))
    return (marked.withColumn(key, F.md5(whole)).join(held, key, "left")
            .withColumn(to, F.when(F.col(terms).isNull(), F.col(to)).otherwise(F.array_sort(F.concat(to, more))))
            .drop(terms, key))


def sanitise_text(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans become one."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                        F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], kept).otherwise(state["done"]).alias("done"))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, replace, rest)).otherwise(text)


def list_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data of every document."""
    found = find_personal_data(read_corpus_table(spark, folder, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *(of_kind(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(list_spans(base), 256).alias("base_sha256"), list_spans(F.col("spans")).alias("spans"))
