"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourspark.session import run_dir


def _written(links: DataFrame) -> DataFrame:
    """The links as written to shared storage, so that no round repeats the ones before it."""
    path = run_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (node, component).

    Takes links (a, b) in either direction. Every round hangs the larger neighbours of an id,
    then the smaller ones, under the smallest of them; long chains fold in a logarithmic number of
    rounds, and a hub's links are never gathered in one place. Ids without links don't appear.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = _written(links.distinct()), None
    while True:
        # Each id and its smallest neighbour, itself included.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a").select(
            F.col("far").alias("a"), F.col("low").alias("b"))
        own = least.where(F.col("low") < F.col("a")).select("a", F.col("low").alias("b"))
        hung = larger.unionByName(own).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = _written(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select("b", F.col("b").alias("component")).distinct().toDF("node", "component"))
        before = now
