"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b), as (node, component).

    Each round ties every node's larger neighbours, then its smaller ones, to the smallest
    neighbour. Long chains halve, and stars, where most groups begin, are done at once. Minima are
    partly taken before each shuffle. A round is written to the shared work folder, so a lost
    executor costs no earlier rounds. Nodes without a link to another node are not returned.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    before, number = None, 0
    while True:
        edges.write.parquet(f"{folder}/{number}")
        edges = spark.read.parquet(f"{folder}/{number}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                edges.select("low", "low").distinct())
        before, number = state, number + 1
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        outward = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        inward = outward.distinct()
        least = inward.groupBy("high").agg(F.min("low").alias("least"))
        tied = inward.join(least, "high")
        edges = (tied.select("high", F.col("least").alias("low"))
                 .unionAll(tied.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
                 .where("high > low").distinct())
