"""An upsert table kept as an append-only log of micro-batch changes.

Each micro-batch appends its rows under ``epoch=<batch id>/attempt=<uuid>``; a
batch replayed after a restart writes a new attempt with the same rows.  Nothing
is ever rewritten or deleted.  Readers see committed attempts only (those with
Spark's ``_SUCCESS`` marker) and merge each key's rows into one with an aggregation,
so reading the table is a distributed merge, not a driver-side one.  A batch holds at
most one row for a key, so a single batch or snapshot is read as it is.

For long-running streams :func:`compact` writes the resolved table as a snapshot
into a sibling ``<table>_snapshots`` folder, tagged with the last batch it
covers; readers then take the newest committed snapshot plus the batches after
it, instead of every batch since the start.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_root(table_path: str) -> str:
    return table_path.rstrip("/") + "_snapshots"


def append_batch(batch: DataFrame, epoch_id: int, table_path: str) -> None:
    path = f"{table_path.rstrip('/')}/epoch={int(epoch_id)}/attempt={uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(path)


class _Folders:
    """Committed attempts below a table's folder, on whatever file system holds it."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = root.rstrip("/")
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def committed(self, epoch: int) -> str | None:
        """The attempt of a batch that holds Spark's ``_SUCCESS`` marker; attempts of one batch hold the same rows."""
        folder = f"{self._root}/epoch={epoch}"
        attempts = (f"{folder}/{name}" for name in sorted(self._names(folder)))
        return next((a for a in attempts if self._fs.exists(self._path(a, "_SUCCESS"))), None)

    def newest(self) -> tuple[int, str | None]:
        """The last committed epoch and its attempt; -1 and None when there is none."""
        epochs = sorted((int(n.split("=")[1]) for n in self._names(self._root) if n.startswith("epoch=")), reverse=True)
        return next(((e, path) for e in epochs if (path := self.committed(e))), (-1, None))

    def following(self, epoch: int) -> list[tuple[int, str]]:
        """Committed batches after ``epoch``.  Batches are numbered without gaps, so earlier ones are never listed."""
        found = []
        while path := self.committed(epoch + 1):
            epoch += 1
            found.append((epoch, path))
        return found


def _committed_paths(spark: SparkSession, table_path: str) -> list[str]:
    """The newest snapshot, then every later batch."""
    last, snapshot = _Folders(spark, snapshot_root(table_path)).newest()
    return ([snapshot] if snapshot else []) + [path for _, path in _Folders(spark, table_path).following(last)]


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema + ", epoch bigint")
    df = spark.read.schema(schema).parquet(*paths)
    return df.withColumn("epoch", F.regexp_extract(F.col("_metadata.file_path"), "/epoch=([0-9]+)/", 1).cast("bigint"))


def read_changes(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Committed rows with their ``epoch``: the newest snapshot, then every later batch."""
    return _read(spark, _committed_paths(spark, table_path), schema)


def _merged(spark: SparkSession, paths: list[str], schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    rows = _read(spark, paths, schema)
    return merge(rows) if len(paths) > 1 else rows.drop("epoch")


def read_merged(spark: SparkSession, table_path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table with one row per key; ``merge`` combines the rows of several batches and returns the columns of ``schema``."""
    return _merged(spark, _committed_paths(spark, table_path), schema, merge)


def resolve_latest(changes: DataFrame, keys: list[str], order: Column, values: list[str]) -> DataFrame:
    """One row per key: the values of the row greatest by ``order``."""
    best = F.max(F.struct(order.alias("_o"), *[F.col(v) for v in values])).alias("_m")
    return changes.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_m.{v}").alias(v) for v in values])


def compact(spark: SparkSession, table_path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write the merged table as a snapshot covering every committed batch so far.

    Returns the last batch the snapshot covers, or None when nothing is committed.  With no
    batch since the last snapshot, nothing is written.  A compaction that stops midway leaves
    a folder without a marker, which readers pass over.
    Snapshot rows are read back with the snapshot's batch number as their ``epoch``,
    so a resolution by batch order still lets any later batch override them.
    """
    last, snapshot = _Folders(spark, snapshot_root(table_path)).newest()
    later = _Folders(spark, table_path).following(last)
    if not later:
        return last if last >= 0 else None
    last = later[-1][0]
    merged = _merged(spark, ([snapshot] if snapshot else []) + [path for _, path in later], schema, merge)
    path = f"{snapshot_root(table_path)}/epoch={last}/attempt={uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(path)
    return last
