"""Running totals and positions in one global order, without a single-partition window.

A window with an ``ORDER BY`` and no ``PARTITION BY`` pulls every row into one
task.  Instead the order key is cut into value ranges at approximate quantiles,
each range is summed (one small row per range), the ranges' starting offsets are
broadcast, and the running total is finished by a window inside each range.  The
range of a row depends only on its key, so equal keys always share a range and
the result does not depend on partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

# monotonically_increasing_id() holds the row number within the partition in this many lower bits.
_ROW_BITS = 33
# Rows per range, about; each range is ordered inside one task.
ROWS_PER_RANGE = 250_000


def _with_range(df: DataFrame, key: str, n_rows: int, rows_per_range: int) -> DataFrame:
    """Add ``_range``: the number of cuts at or below the key, found by binary search."""
    n_ranges = max(1, math.ceil(n_rows / rows_per_range))
    if n_ranges == 1:
        return df.withColumn("_range", F.lit(0))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    # The error stays a fraction of a range, however many ranges there are.
    cuts = sorted(set(df.approxQuantile(key, probs, 0.25 / n_ranges)))
    ranged = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_key", outputCol="_bucket").transform(
        df.withColumn("_key", F.col(key).cast("double")))
    return ranged.withColumn("_range", F.col("_bucket").cast("int")).drop("_key", "_bucket")


def running_totals(df: DataFrame, key: str, values: list[str], descending: bool = False,
                   tiebreak: list[str] | None = None, prefix: str = "cum_",
                   rows_per_range: int | None = None) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over all rows up to and including this one.

    Rows are taken in ``key`` order (descending if asked), then ``tiebreak`` ascending.
    ``key`` must be numeric and not null.
    """
    tiebreak = tiebreak or []
    n_rows = df.count()
    staged = _with_range(df, key, n_rows, rows_per_range or ROWS_PER_RANGE)
    if descending:
        staged = staged.withColumn("_range", -F.col("_range"))
    sums = staged.groupBy("_range").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so this window is over a handful of rows.
    offsets = sums.select("_range", *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0))
                                      .alias(f"_off_{v}") for v in values])
    order_key = F.col(key).desc() if descending else F.col(key).asc()
    inside = (Window.partitionBy("_range").orderBy(order_key, *[F.col(t).asc() for t in tiebreak])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = staged.join(F.broadcast(offsets), "_range")
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.sum(v).over(inside))
    return out.drop("_range", *[f"_off_{v}" for v in values])


def global_position(df: DataFrame, key: str, tiebreak: list[str] | None = None,
                    out: str = "position", rows_per_range: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``key`` order (then ``tiebreak``)."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(ones, key, ["_one"], tiebreak=tiebreak, prefix="_cum",
                            rows_per_range=rows_per_range)
    return ranked.withColumn(out, F.col("_cum_one") - 1).drop("_one", "_cum_one")


def number_tagged(tagged: DataFrame, tag: str, out: str) -> DataFrame:
    """Replace a stored ``monotonically_increasing_id()`` by the numbers 0..n-1 in the same order."""
    part = F.shiftright(F.col(tag), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the table.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    low = F.col(tag).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_off") + low).drop("_part", "_off", tag))


def value_index(df: DataFrame, col: str, out: str = "idx") -> DataFrame:
    """(col, out): the distinct non-null values of ``col`` numbered from 0 in their own order.

    Values are range-partitioned and sorted in parallel; strings sort by code point.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.select(col).where(F.col(col).isNotNull()).distinct().repartitionByRange(col).sortWithinPartitions(col)
    tagged = ordered.withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    return number_tagged(tagged, "_tag", out)


def contiguous_block(position: Column, n_rows: int, k: int) -> Column:
    """1-based block of a 0-based position when n rows are cut into k contiguous blocks.

    Blocks differ in size by at most one; the first ``n mod k`` blocks hold the extra row.
    """
    q, r = divmod(n_rows, k)
    big = r * (q + 1)
    if q == 0:
        return (position + 1).cast("int")
    return F.when(position < big, F.floor(position / (q + 1)) + 1) \
        .otherwise(F.floor((position - big) / q) + r + 1).cast("int")
