"""Hourly bike-rental counts per station.

Repeated rows share ``instant`` and are one record.  A null ``weathersit`` or a
zero ``hum`` (a sensor fault) never drops a row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table


def read_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_rides")


def load_summary(hourly: DataFrame) -> DataFrame:
    """Stored rows, distinct records, and the record with the smallest ``instant``."""
    first = F.min(F.struct("instant", "dteday", "cnt"))
    return hourly.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("instant").alias("n_records"),
        first.alias("first"),
    ).select("n_rows", "n_records",
             F.col("first.instant").alias("first_instant"),
             F.col("first.dteday").alias("first_dteday"),
             F.col("first.cnt").alias("first_cnt"))


def cached_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rentals table kept in memory (spilling to disk) for the steps that follow."""
    return read_hourly(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def regression_points(hourly: DataFrame, feature_cols=("season",), label: float = 1.0,
                      label_col: str | None = None) -> DataFrame:
    """One example per record: instant, label, features.

    Without ``label_col`` every example carries the constant placeholder ``label``.
    """
    label_expr = F.col(label_col).cast("double") if label_col else F.lit(float(label))
    return hourly.dropDuplicates(["instant"]).select(
        "instant",
        label_expr.alias("label"),
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
    )
