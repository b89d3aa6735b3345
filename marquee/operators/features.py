"""Feature preparation over ``array<double>`` feature columns.

Statistics are computed by exploding positions and aggregating per position, which
Spark combines map-side: the shuffle carries one partial row per position and
partition, whatever the number of examples.  Only one mean and deviation per position
reach the driver, where they become literal arrays in the expressions that apply them.
Categories are numbered in parallel and joined to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import clamp_negatives, scale_elements
from marquee.operators.ordering import value_index

# Largest category index that is sent to every task; beyond it, rows are shuffled to their category.
MAX_BROADCAST_CATEGORIES = 100_000


def vector_stats(df: DataFrame, col: str = "features", by: list[str] | None = None) -> DataFrame:
    """Per position ``dim``: mean, sample variance (n - 1), min, max, non-zero count and count."""
    by = by or []
    exploded = df.select(*by, F.posexplode(col).alias("dim", "x"))
    return (
        exploded.groupBy(*by, "dim")
        .agg(F.avg("x").alias("mean"),
             F.var_samp("x").alias("variance"),
             F.min("x").alias("min"),
             F.max("x").alias("max"),
             F.count(F.when(F.col("x") != 0.0, F.lit(1))).alias("nnz"),
             F.count(F.lit(1)).alias("count"))
        .withColumn("dim", F.col("dim").cast("int"))
    )


@dataclass(frozen=True)
class Scaler:
    """Per-position mean and sample standard deviation fitted on some examples."""

    means: tuple[float, ...]
    stds: tuple[float, ...]

    def transform(self, df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
        return df.withColumn(out or col, scale_elements(F.col(col), self.means, self.stds))


def fit_scaler(df: DataFrame, col: str = "features") -> Scaler:
    """Fit a centring and scaling transform; a constant position scales to 0.0."""
    rows = (vector_stats(df, col)
            .select("dim", "mean", F.sqrt("variance").alias("std"))
            .orderBy("dim").collect())
    means = tuple(float(r["mean"]) for r in rows)
    stds = tuple(0.0 if r["std"] is None else float(r["std"]) for r in rows)
    return Scaler(means, stds)


def standardize(df: DataFrame, col: str = "features") -> DataFrame:
    """Centre and scale every position to mean 0 and unit sample deviation over ``df``."""
    return fit_scaler(df, col).transform(df, col)


def clamp_negative_features(df: DataFrame, col: str = "features") -> DataFrame:
    """Negative feature values set to 0.0, the input multinomial naive Bayes accepts."""
    return df.withColumn(col, clamp_negatives(col))


@dataclass(frozen=True)
class CategoryIndex:
    """Distinct categories in code-point order, numbered from 0: a table ``category, category_idx``."""

    table: DataFrame
    width: int

    def attach(self, df: DataFrame, col: str = "category", out: str = "category_idx") -> DataFrame:
        """Add the category's number; null where the index does not hold it."""
        index = self.table.select(F.col("category").alias("_category"), F.col("category_idx").alias(out))
        if self.width <= MAX_BROADCAST_CATEGORIES:
            index = F.broadcast(index)
        return df.join(index, F.col(col) == F.col("_category"), "left").drop("_category")

    def one_hot(self, df: DataFrame, category_col: str = "category", features_col: str = "features",
                out: str = "features") -> DataFrame:
        """Prefix the features with a full one-of-C encoding; no level is dropped."""
        idx = F.col("_idx")
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        onehot = F.when(idx.isNull(), zeros(self.width)).otherwise(
            F.concat(zeros(idx), F.array(F.lit(1.0)), zeros(self.width - 1 - idx)))
        return self.attach(df, category_col, "_idx").withColumn(out, F.concat(onehot, F.col(features_col))).drop("_idx")


def fit_category_index(df: DataFrame, col: str = "category") -> CategoryIndex:
    """Number the distinct values by code point; '?' is a value like any other, null is none."""
    table = value_index(df, col, "category_idx").select(F.col(col).alias("category"), F.col("category_idx").cast("int"))
    return CategoryIndex(table, table.count())


def category_index_table(df: DataFrame, index: CategoryIndex, col: str = "category") -> DataFrame:
    """(category, category_idx, n_examples) for every category."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_examples"))
    return index.attach(counts, col).select(col, "category_idx", "n_examples")
