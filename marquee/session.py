"""Session helpers: building a session, and where durable intermediate data goes.

Jobs never write scratch data to a machine-local folder on a cluster.  Lineage is
cut with ``DataFrame.checkpoint()`` into the shared folder named by the session's
``spark.checkpoint.dir`` setting.  Only a local-mode session with no such setting
(tests, a laptop) gets a fresh folder under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "marquee.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "marquee",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC, no web UI, Arrow transfer on.

    Without ``shuffle_partitions``, a local session gets 8 and a cluster keeps its own setting.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a local
    session gets a new temp folder; a cluster session is refused, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3, ...) before running marquee jobs")
        configured = tempfile.mkdtemp(prefix="marquee-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``marquee.output.dir`` when set, else the session's warehouse folder.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def new_run_path(spark: SparkSession, table: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run's copy of ``table``; earlier runs are never overwritten."""
    root = (out_dir or output_root(spark)).rstrip("/")
    run_id = uuid.uuid4().hex[:12]
    return os.path.join(root, table, f"run={run_id}")


def run_concurrently(tasks: list[Callable[[], T]], max_workers: int = 4) -> list[T]:
    """Run independent Spark actions from separate threads; results come back in task order.

    Small iterative fits issue many short jobs one after another; submitting
    independent fits together lets their jobs share the executors instead of
    queueing behind each other.
    """
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
