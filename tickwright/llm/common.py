"""Shared steps of the training-data operators: tables on disk, bounded broadcasts, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.session import new_run_dir

# A side table is broadcast only when it has at most this many rows; rows of the
# tables concerned are a few dozen bytes wide, so a broadcast stays below about 50 MB.
BROADCAST_ROWS = 500_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_counted(table: DataFrame) -> DataFrame:
    """Hint a broadcast for a stored table that is counted and found small.

    Beyond the bound the join shuffles both sides, and adaptive execution splits hot keys.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of a graph with the smallest node reachable from it.

    ``edges`` has two long columns ``a`` and ``b``. Returns (node, component) for every
    node that has an edge to another. Nodes alternately hand their larger and their
    smaller neighbours to the smallest one, so each component becomes a star around its
    smallest node after a number of rounds that grows with the logarithm of its size.
    No component is ever gathered in one place, and each round is written to disk.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = stored(smaller.where("u <> v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
