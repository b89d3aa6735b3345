"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import keep


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node.

    With ``larger``, only neighbours above the node move; without, only those below it
    and the node itself.  Neighbours are never gathered: the smallest comes from an
    aggregation, so a node with very many links costs no single task more memory.
    """
    if larger:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")).select("b", "m") if larger else joined.where(
        F.col("b") != F.col("m")).select("b", "m").union(least.select("a", "m"))
    return moved.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach: ``node, component``.

    ``links`` has two columns of one comparable type.  Links may repeat, run either way or
    join a node to itself; a node whose only link is to itself is not listed.
    """
    current = keep(spark, links.toDF("a", "b").where("a != b").distinct())
    before = None
    while True:
        current = keep(spark, _star(_star(current, True), False))
        # Stars only shrink; when their size and sum of labels stand still, they are final.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        before = state
