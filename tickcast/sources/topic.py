"""The tick topic: records in and out of Kafka.

A record has the columns a Kafka source returns (key, value, topic, partition,
offset, timestamp, timestampType). The Kafka connector must be on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``) for the Kafka functions; the same jobs
run over files holding records of that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TICK_TOPIC = "ticks_raw"


def read_topic_stream(spark: SparkSession, servers: str, topic: str = TICK_TOPIC,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` as an unbounded stream from the chosen starting offsets
    (``earliest``, ``latest`` or a JSON map of partition offsets). A restarted query
    resumes from its checkpoint, not from these offsets."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_topic(spark: SparkSession, servers: str, topic: str = TICK_TOPIC,
               starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """Batch read of a range of the topic, for rebuilding state from it."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", starting_offsets).option("endingOffsets", ending_offsets).load())


def as_records(messages: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    """Shape (key, value) message rows as Kafka producer records (binary key and value)."""
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                           F.lit(topic).alias("topic"))


def publish(messages: DataFrame, servers: str, topic: str = TICK_TOPIC) -> None:
    """Publish messages keyed by symbol. The producer waits for every acknowledgement
    (``acks=all``) and any delivery error fails the write."""
    (as_records(messages, topic).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("kafka.acks", "all").save())


def publish_stream(messages: DataFrame, servers: str, checkpoint: str, topic: str = TICK_TOPIC):
    """Continuously publish a streaming DataFrame of messages; progress lives in ``checkpoint``."""
    return (as_records(messages, topic).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("kafka.acks", "all").option("checkpointLocation", checkpoint).start())
