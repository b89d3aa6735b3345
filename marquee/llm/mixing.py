"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a random order, as often as they may repeat.  The
virtual finish time of a document is the number of its source's words up to its end,
divided by the source's target, so every source reaches its target at time 1.  All
queues are merged by a global sort on that time and cut at the total budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import SPACES, keep, read_documents
from marquee.llm.totals import running_total

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each 100 words of the input, and how often a document may be taken.
BUDGET_PERCENT = 150
MOST_TIMES = 2


def source_targets(spark: SparkSession, rows: DataFrame, weights: tuple[int, ...], budget: float, most_times: int) -> DataFrame:
    """One row ``source, place, source_size, target`` for each source of ``rows`` (``source, size``).

    The budget is shared by weight.  A target stops at ``most_times`` the source's size,
    and what is left over is shared again among the others.  A null source comes last.
    """
    sizes = keep(spark, rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one")))
    placed = running_total(spark, sizes, [F.col("source").asc_nulls_last()], "one", "place")
    weight = F.element_at(F.lit(list(weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    shared = keep(spark, placed.select(
        "source", "place", "source_size", weight.alias("weight"), (F.col("source_size") * most_times).alias("most")))
    # A source is full when its share by weight exceeds its most; each pass fills one more at least.
    level, full = 0.0, -1
    while True:
        is_full = F.col("most") <= F.col("weight") * F.lit(level)
        row = shared.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, F.col("most"))).alias("spent"),
                         F.sum(F.when(~is_full, F.col("weight"))).alias("weights")).first()
        if row["full"] == full:
            break
        full = row["full"]
        level = (budget - (row["spent"] or 0)) / row["weights"] if row["weights"] else math.inf
    return shared.select("source", "place", "source_size",
                         F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(spark: SparkSession, df: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_percent: float = BUDGET_PERCENT,
                most_times: int = MOST_TIMES, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 11) -> DataFrame:
    """When, and how often, the mix takes each row.

    Returns one row ``id, size, source_size, target, times`` for each input row: its
    words, its source's words and target, and the virtual times at which the mix takes
    the whole document, ascending.  Exploding ``times`` and sorting by it gives the mix in
    order.  The order depends on ids and ``seed`` alone, so that runs agree.

    A null text has no words; texts without words are never taken.  A null source is a
    source of its own, the last.  Repeated ids queue one by one.  An empty table gives
    no rows.
    """
    words = F.regexp_count(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit(f"[^{SPACES}]+"))
    rows = keep(spark, df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
                                 words.cast("bigint").alias("size")))
    budget = (rows.agg(F.sum("size")).first()[0] or 0) * budget_percent / 100
    targets = keep(spark, source_targets(spark, rows, weights, budget, most_times)).withColumnRenamed("source", "of")
    queued = (rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")
              .withColumn("draw", F.xxhash64("id", F.lit(seed))))
    queued = running_total(spark, queued, [F.col("draw"), F.col("id"), F.col("size")], "size", "upto", within=["place"])
    times = F.transform(F.sequence(F.lit(0), F.lit(most_times - 1)),
                        lambda lap: (lap * F.col("source_size") + F.col("upto")) / F.col("target"))
    queued = keep(spark, queued.select("id", "size", "source_size", "target", F.when(
        (F.col("size") > 0) & (F.col("target") > 0), times).otherwise(F.array().cast("array<double>")).alias("times")))
    merged = running_total(spark, queued.select(F.explode("times").alias("time"), "size", "id"),
                           [F.col("time"), F.col("id"), F.col("size")], "size", "total")
    end = merged.where(F.col("total") > budget).agg(F.min("time")).first()[0]
    return queued.withColumn("times", F.filter("times", lambda t: t < F.lit(math.inf if end is None else end)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of each document, and its source's size and target."""
    return mix_sources(spark, read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.size("times")).alias("taken"))
