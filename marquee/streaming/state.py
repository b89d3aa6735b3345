"""Where streaming state lives.

The counting and scoring streams de-duplicate on keys that never expire (a
re-delivered line or request may arrive at any time and must still be dropped),
so their state grows with every distinct key seen.  The RocksDB state store keeps
that state in native memory and on local disk, spills beyond memory, and with
changelog checkpointing uploads only each batch's changes to the checkpoint
folder, where the default in-heap store would snapshot whole maps and hold every
key in executor heap.

The store is chosen when a query first starts and is recorded in its checkpoint,
so a restarted query keeps the store it began with.  The number of state
partitions is fixed the same way, from ``spark.sql.shuffle.partitions`` at the
first start; size that setting for the expected key count before deploying.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def large_state_store(spark: SparkSession) -> Iterator[None]:
    """Run the enclosed stream starts with the RocksDB state store.

    A session that already names a store other than the default keeps it.  The
    session's settings are restored afterwards, so the enclosed block should start
    the query and wait for it, as the run-to-completion jobs here do.
    """
    current = spark.conf.get(PROVIDER_CONF, DEFAULT_PROVIDER)
    if current != DEFAULT_PROVIDER:
        yield
        return
    changelog = spark.conf.get(CHANGELOG_CONF, None)
    spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)
    spark.conf.set(CHANGELOG_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(PROVIDER_CONF, current)
        if changelog is None:
            spark.conf.unset(CHANGELOG_CONF)
        else:
            spark.conf.set(CHANGELOG_CONF, changelog)
