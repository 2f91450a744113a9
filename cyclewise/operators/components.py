"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.session import new_run_dir


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Columns node and root: equal roots mean connected nodes.

    ``links`` has the integer columns a and b and needs no order or
    uniqueness; links of a node with itself are ignored, so nodes without
    other links are absent from the result. In each round every node joins
    its neighbour of the lowest rank, and the links between the joined nodes
    remain; ranks are drawn anew per round, so about the same share of nodes
    vanishes each time and the rounds grow with the logarithm of the nodes.
    """
    folder = new_run_dir(spark, "components")
    links = _stored(links.where("a <> b").select("a", "b").distinct(), f"{folder}/links-0")
    joined: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(joined)
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c), F.col(c).alias("id"))
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min(rank("b")).alias("lowest"))
        lead = near.select(F.col("a").alias("node"), F.least("lowest", rank("a"))["id"].alias("lead"))
        lead = _stored(lead, f"{folder}/lead-{turn}")
        joined.append(lead)
        at_a = lead.select(F.col("node").alias("a"), F.col("lead").alias("to_a"))
        at_b = lead.select(F.col("node").alias("b"), F.col("lead").alias("to_b"))
        left = links.join(at_a, "a").join(at_b, "b").where("to_a <> to_b")
        pair = left.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = _stored(pair.distinct(), f"{folder}/links-{turn + 1}")
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = joined.pop().withColumnRenamed("lead", "root")
    while joined:
        later = roots.select(F.col("node").alias("lead"), F.col("root").alias("later"))
        roots = joined.pop().join(later, "lead", "left").select("node", F.coalesce("later", "lead").alias("root"))
    return roots
