"""Fixed factor vectors stored in the ``embeddings`` table.

Rows with an even ``vec_id`` are film vectors with id ``vec_id / 2``; odd rows are
user vectors with id ``(vec_id - 1) / 2``.  A vector that is null, empty or holds
a null or non-finite element is unusable and left out.  Elements become doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.vectors import is_usable_vector
from marquee.sources.tables import read_table


def read_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, id, features) for every usable stored vector."""
    emb = read_table(spark, data_dir, "embeddings")
    return (
        emb.where(is_usable_vector("embedding"))
        .select(
            F.when(F.col("vec_id") % 2 == 0, F.lit("item")).otherwise(F.lit("user")).alias("side"),
            F.shiftright(F.col("vec_id"), 1).alias("id"),
            F.col("embedding").cast("array<double>").alias("features"),
        )
    )


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, features) of the usable film vectors."""
    return read_factor_table(spark, data_dir).where(F.col("side") == "item").select("id", "features")


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, features) of the usable user vectors."""
    return read_factor_table(spark, data_dir).where(F.col("side") == "user").select("id", "features")
