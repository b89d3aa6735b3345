"""Running totals in one global order, where no group of rows has to fit into one task.

Rows are range-partitioned in the wanted order, each partition is summed, and the sums
of the partitions before it complete the totals that a window finds inside each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.corpus import keep


def running_total(spark: SparkSession, df: DataFrame, order: Sequence[Column], value: str, total: str,
                  within: Sequence[str] = ()) -> DataFrame:
    """Add ``total``: the sum of ``value`` over this row and all before it in ``order``.

    With ``within``, totals start anew for each combination of those columns, which must
    not be null.  Rows that ``order`` doesn't tell apart follow each other in any order.
    An empty table stays empty.
    """
    ranged = keep(spark, df.repartitionByRange(*within, *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*within, "part").agg(F.sum(value).alias("part_total"))  # one row for each partition and group
    before = sums.select(*within, "part", F.coalesce(F.sum("part_total").over(earlier), F.lit(0)).alias("total_before"))
    inside = Window.partitionBy(*within, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(total, F.sum(value).over(inside)).join(before, [*within, "part"])
            .withColumn(total, F.col(total) + F.col("total_before")).drop("part", "total_before"))
