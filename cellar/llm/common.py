"""Helpers shared by the training-data operators: stored intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources.storage import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs the reading tasks a retry, never the steps before.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node that links reach from it.

    Every pass first hangs the larger neighbours of each node under its smallest neighbour, then each node under
    the smallest of its smaller ones, until only stars are left.  Passes grow with the logarithm of the longest
    chain, and minima combine before each shuffle, so a hub costs no more than its edges.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or not state[0]:
            break
        before = state
        around = links.select(F.col("hi").alias("node"), F.col("lo").alias("next")).unionAll(links.select("lo", "hi"))
        least = around.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        raised = (around.where("next > node").join(least, "node")
                  .select(F.col("next").alias("hi"), F.col("least").alias("lo")).distinct())
        least = raised.groupBy("hi").agg(F.min("lo").alias("least"))
        links = stored(raised.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), "least")
                       .unionAll(least).distinct().toDF("hi", "lo"), "links")
    return links.select("hi", "lo").unionAll(links.select("lo", "lo")).distinct().toDF("node", "component")
