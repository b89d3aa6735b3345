"""Reproducible train/test splits of a ratings table, and their text outputs.

Splits follow a declared order column (the source position ``seq``), never file
order, so they do not change with partitioning.

* k-fold: the rows in order are cut into k contiguous blocks; block f is test set
  f and the other blocks are base set f.
* per-user holdout: a row whose 1-based rank among its user's rows is between
  ``start`` and ``stop`` goes to test, as long as fewer than ``max_test`` rows
  (all users together, in order) went to test before it; ``max_test <= 0``
  disables the cap.

Per-user ranks only matter up to ``stop``, so the window keeps the first ``stop``
rows per user; Spark applies that limit map-side, which keeps a very active user
from landing in one task.  The cap is a global position among eligible rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import contiguous_block, global_position

WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Most test pairs sent to every task; a cap above this leaves the join to Spark.
MAX_BROADCAST_PAIRS = 500_000


def kfold_assign(df: DataFrame, k: int = 5, order_by: str = "seq") -> DataFrame:
    """Add ``fold`` (1..k): contiguous blocks of ``order_by`` order, sizes differing by at most one."""
    n = df.count()
    positioned = global_position(df, order_by)
    return positioned.withColumn("fold", contiguous_block(F.col("position"), n, k)).drop("position")


def holdout_pairs(df: DataFrame, start: int, stop: int, max_test: int = 0, key: str = "user_id",
                  order_by: str = "seq", pair: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """The pairs that go to test; see the module docstring for the rule."""
    w = Window.partitionBy(key).orderBy(F.col(order_by).asc())
    eligible = (df.select(*pair, order_by)
                .withColumn("_r", F.row_number().over(w))
                .where((F.col("_r") <= stop) & (F.col("_r") >= start))
                .drop("_r"))
    if max_test > 0:
        # Positions take several passes over the eligible rows.
        eligible = eligible.persist(StorageLevel.MEMORY_AND_DISK)
        eligible = global_position(eligible, order_by).where(F.col("position") < max_test).drop("position")
    pairs = eligible.select(*pair)
    return F.broadcast(pairs) if 0 < max_test <= MAX_BROADCAST_PAIRS else pairs


def with_side(df: DataFrame, test_pairs: DataFrame, out: str = "side") -> DataFrame:
    """Add ``out``: 'test' for the rows whose pair is listed, 'base' for the others."""
    marked = test_pairs.withColumn("_test", F.lit(True))
    return (df.join(marked, test_pairs.columns, "left")
            .withColumn(out, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("base")))
            .drop("_test"))


def holdout_assign(df: DataFrame, start: int, stop: int, max_test: int = 0, key: str = "user_id",
                   order_by: str = "seq", pair: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """Add ``side`` ('test' or 'base'); see the module docstring for the rule."""
    return with_side(df, holdout_pairs(df, start, stop, max_test, key, order_by, pair))


def split_text_fields() -> list:
    """The four written fields: user, film, whole-number rating, ts (empty when null)."""
    return [
        F.col("user_id").cast("string").alias("user_id"),
        F.col("item_id").cast("string").alias("item_id"),
        F.col("rating").cast("bigint").cast("string").alias("rating"),
        F.col("ts").cast("string").alias("ts"),
    ]


@contextmanager
def _open_outputs(spark: SparkSession, n: int) -> Iterator[None]:
    """Let a task keep ``n`` output files open, so that Spark doesn't sort its rows by output first."""
    before = spark.conf.get(WRITERS_CONF)
    spark.conf.set(WRITERS_CONF, str(n))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_CONF, before)


def sorted_copies(rows: DataFrame, outputs: list[Column]) -> DataFrame:
    """The written fields of each row once for every output, named by ``_output``; sorted before they are copied."""
    ordered = rows.repartitionByRange("user_id", "item_id").sortWithinPartitions("user_id", "item_id")
    return ordered.select(F.explode(F.array(*outputs)).alias("_output"), *split_text_fields())


def write_sorted_splits(rows: DataFrame, outputs: list[Column], path: str) -> None:
    """Write each row to several tab-separated outputs, each sorted by user then film.

    ``outputs`` holds one struct for each copy of a row; its fields name the copy's folder.
    Each output folder's part files, read in
    name order, hold its rows in numeric user, film order.
    """
    text = sorted_copies(rows, outputs)
    folders = text.schema["_output"].dataType.names
    with _open_outputs(rows.sparkSession, 2 * len(outputs)):  # a test and a base side for each copy
        (text.select("_output.*", *text.columns[1:]).write.mode("errorifexists").partitionBy(*folders)
         .option("sep", "\t").option("header", "false").option("nullValue", "").option("emptyValue", "")
         .csv(path))


SPLIT_TEXT_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
