"""A content-addressed web archive: payloads stored once, record headers apart.

An archive is a folder with two Parquet tables:

* ``payloads``: one row for each distinct payload, under its SHA-256 address;
* ``records``: one row for each capture, with the exact WARC header block and the address.

A join on the address gives every record back, revisits with their full payload, and every
payload is checked against its address when it is read. ``write_warc_files`` turns the
joined records into ordinary WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus_table
from tickcast.session import run_folder

MIN_REVISIT_BYTES = 1000
RECORD_URN = "urn:capture:"


def write_archive(captures: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive captures (capture_id, uri, payload) under a new ``folder``.

    Of captures with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    id is a response and the others are revisits of it; smaller payloads are always responses.
    A null payload is an empty one, a null uri an empty header value. Rows without an id are
    responses without a name, and whole copies of a row all keep its type. Other columns are
    ignored. Only the ids and digests are grouped, with partial maxima before the shuffle, so a
    payload shared by a third of all captures is no hot spot.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    stored = captures.select(F.col("capture_id").cast("long").alias("capture_id"), "uri", payload.alias("payload"))
    stored = stored.withColumn("address", F.sha2("payload", 256))
    (stored.select("address", "payload").dropDuplicates(["address"])
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    described = stored.select("capture_id", "uri", "address", F.octet_length("payload").cast("long").alias("size"),
                              F.sha1("payload").alias("sha1"))
    originals = (described.where(F.col("size") >= min_revisit_bytes).groupBy("address")
                 .agg(F.max("capture_id").alias("original_id"), F.count("*").alias("copies"))
                 .where("copies > 1 and original_id is not null").drop("copies"))
    revisits = F.col("original_id").isNotNull() & (F.col("capture_id") < F.col("original_id"))
    (described.join(originals, "address", "left")
     .select("capture_id", header_block(revisits, captured_at).alias("header"), "address")
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def header_block(revisits: Column, captured_at: str) -> Column:
    """The WARC/1.1 header of a described capture, each line ended by CR LF, without the blank line."""
    name = lambda c: F.concat(F.lit(f"<{RECORD_URN}"), F.col(c).cast("string"), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    uri = F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\r\n]+", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(name("capture_id"), F.lit(f"<{RECORD_URN}unnamed>"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisits, F.concat(
            line("WARC-Refers-To", name("original_id")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisits, F.lit("0")).otherwise(F.col("size").cast("string"))))


def header_value(key: str) -> Column:
    """The value of one header line, or null."""
    found = F.regexp_extract("header", rf"\r\n{key}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The payloads of an archive, each checked against its address; a damaged one fails the read."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.sha2("payload", 256) == F.col("address")
    return payloads.withColumn("payload", F.when(sound, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")))


def read_records(spark: SparkSession, folder: str, payloads: DataFrame | None = None) -> DataFrame:
    """Every archived record with its type, the id it refers to, its header and its payload.

    ``payloads`` may be ``read_payloads`` cut down to what the caller needs of each payload,
    so that digests or lengths travel through the join instead of whole payloads.
    """
    refers = F.regexp_extract("header", rf"\r\nWARC-Refers-To: <{RECORD_URN}(-?[0-9]+)>", 1)
    records = spark.read.parquet(f"{folder}/records").select(
        "capture_id", header_value("WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"), "header", "address")
    return records.join(payloads if payloads is not None else read_payloads(spark, folder), "address")


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write the output of ``read_records`` as WARC files, one for each partition.

    A record is its header, a blank line, its content block and two line ends, which Spark's
    text writer puts after every row.
    """
    content = F.when(F.col("record_type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    (records.select(F.concat("header", F.lit("\r\n"), content).alias("value"))
     .write.option("lineSep", "\r\n\r\n").text(folder))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page's HTML and report each record as it is read back from the archive."""
    pages = read_corpus_table(spark, folder, "pages")
    archive = run_folder(spark, "web-archive")
    write_archive(pages.select(F.col("page_id").alias("capture_id"), F.col("url").alias("uri"),
                               F.encode("html", "UTF-8").alias("payload")), archive)
    measured = read_payloads(spark, archive).select(
        "address", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    return (read_records(spark, archive, measured)
            .select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))


ARCHIVE_PAGES_SQL = """
WITH captures AS (
  SELECT page_id, coalesce(html, '') AS html, strlen(coalesce(html, '')) AS size FROM pages),
originals AS (SELECT html, max(page_id) AS original FROM captures WHERE size >= 1000 GROUP BY html)
SELECT page_id, size AS payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN page_id < original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id < original THEN original END AS refers_to
FROM captures LEFT JOIN originals USING (html)
"""
