"""Explicit-feedback matrix factorization with Spark ML's ALS, keyed by 64-bit ids.

ALS needs 32-bit integer ids while source ids are 64-bit and sparse.  When every id
already fits a non-negative int the ids are used as they are; otherwise each
side's distinct ids get a dense index 0..n-1 without a single-partition step:

1. the distinct ids are tagged with ``monotonically_increasing_id()`` (partition
   number in the upper bits, row number within the partition in the lower bits)
   and checkpointed, which fixes those tags;
2. rows per partition are counted (one small row per partition) and turned into
   starting offsets, which are broadcast;
3. index = partition offset + row number within the partition.

The model minimizes squared error plus ``reg * (n_u |u|^2 + n_i |v|^2)`` (ALS-WR
weighting, as Spark's ALS does), without bias terms.  Factors come back as
``(id bigint, features array<double>)`` tables keyed by the original ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import dot
from marquee.operators.ordering import number_tagged
from marquee.session import checkpoint_dir

RANK = 50
ITERATIONS = 10
REG = 0.01
INT_MAX = 2**31 - 1
# Ratings per ALS block at most: a block's rating links and factors live in one task.
RATINGS_PER_BLOCK = 20_000_000
# Iterations between checkpoints.  Every iteration shuffles all factors once for each block of the
# other side, and those files stay on disk until the next checkpoint; the last ones outlive the fit.
CHECKPOINT_INTERVAL = 1


def dense_index(ids: DataFrame, col: str, out: str = "idx") -> DataFrame:
    """(col, out) with ``out`` a dense int index 0..n-1 over the distinct values of ``col``."""
    checkpoint_dir(ids.sparkSession)
    tagged = (ids.select(col).where(F.col(col).isNotNull()).distinct()
              .withColumn("_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    indexed = number_tagged(tagged, "_tag", out)
    total = (indexed.agg(F.max(out)).first()[0] or 0) + 1
    if total > INT_MAX:
        raise ValueError(f"{total} distinct values of {col} do not fit a 32-bit index")
    return indexed.withColumn(out, F.col(out).cast("int"))


@dataclass
class FactorModel:
    """User and item factor tables keyed by the original ids."""

    user_factors: DataFrame
    item_factors: DataFrame

    def side_table(self) -> DataFrame:
        users = self.user_factors.select(F.lit("user").alias("side"), "id", "features")
        items = self.item_factors.select(F.lit("item").alias("side"), "id", "features")
        return users.unionByName(items)

    def predict(self, pairs: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
        """Add ``score`` = u.v for each pair; NULL when either side has no factors."""
        u = self.user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_u"))
        v = self.item_factors.select(F.col("id").alias(item_col), F.col("features").alias("_v"))
        return (pairs.join(u, user_col, "left").join(v, item_col, "left")
                .withColumn("score", dot("_u", "_v")).drop("_u", "_v"))

    def unpersist(self) -> None:
        self.user_factors.unpersist()
        self.item_factors.unpersist()


def _original_ids(factors: DataFrame, index: DataFrame | None, col: str, idx: str) -> DataFrame:
    """Factor rows keyed by the source ids, features as doubles."""
    features = F.col("features").cast("array<double>").alias("features")
    if index is None:
        return factors.select(F.col("id").cast("bigint").alias("id"), features)
    return factors.join(index, F.col("id") == F.col(idx)).select(F.col(col).cast("bigint").alias("id"), features)


def fit_als(ratings: DataFrame, rank: int = RANK, iterations: int = ITERATIONS, reg: float = REG,
            seed: int = 42, user_col: str = "user_id", item_col: str = "item_id",
            rating_col: str = "rating", blocks: int | None = None) -> FactorModel:
    """Factorize (user, item, rating) rows; one row per pair is expected.

    The input is read more than once (id bounds, indexing), so callers pass it
    persisted; only a copy with new ids is cached here.
    """
    spark = ratings.sparkSession
    checkpoint_dir(spark)
    data = ratings.select(user_col, item_col, F.col(rating_col).cast("float").alias("_r"))
    bounds = data.agg(F.min(user_col).alias("u0"), F.max(user_col).alias("u1"),
                      F.min(item_col).alias("i0"), F.max(item_col).alias("i1"),
                      F.count(F.lit(1)).alias("n")).first()
    if all(bounds[c] is not None for c in ("u0", "u1", "i0", "i1")) \
            and min(bounds["u0"], bounds["i0"]) >= 0 and max(bounds["u1"], bounds["i1"]) <= INT_MAX:
        # Every id already fits a non-negative int: use the ids themselves.
        users = items = None
        indexed = data.select(F.col(user_col).cast("int").alias("_ui"), F.col(item_col).cast("int").alias("_ii"), "_r")
    else:
        users = dense_index(data, user_col, "_ui")
        items = dense_index(data, item_col, "_ii")
        indexed = (data.join(users, user_col).join(items, item_col)
                   .select("_ui", "_ii", "_r").persist(StorageLevel.MEMORY_AND_DISK))
    # One block per core, and more when the ratings would overfill a block.
    n_blocks = blocks or max(2, spark.sparkContext.defaultParallelism,
                             math.ceil((bounds["n"] or 0) / RATINGS_PER_BLOCK))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="_ui", itemCol="_ii",
              ratingCol="_r", implicitPrefs=False, nonnegative=False, numUserBlocks=n_blocks,
              numItemBlocks=n_blocks, checkpointInterval=CHECKPOINT_INTERVAL)
    model = als.fit(indexed)
    uf = _original_ids(model.userFactors, users, user_col, "_ui").persist(StorageLevel.MEMORY_AND_DISK)
    vf = _original_ids(model.itemFactors, items, item_col, "_ii").persist(StorageLevel.MEMORY_AND_DISK)
    uf.count()
    vf.count()
    if users is not None:
        indexed.unpersist()
    return FactorModel(uf, vf)


def held_out_error(model: FactorModel, test: DataFrame) -> DataFrame:
    """(n_test, n_scored, rmse, mae) of u.v against the rating, over pairs with both factors."""
    scored = model.predict(test.select("user_id", "item_id", "rating"))
    err = F.col("score") - F.col("rating")
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("score").alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )
