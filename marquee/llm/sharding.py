"""Sharding by sampled splitters: shards of near-equal bytes from ranges of a key.

A size-weighted sample of the keys gives quantile boundaries; rows are partitioned
into those ranges, ranges that turn out overfull are cut again, and running totals
over the ranges place every row.  Only keys and sizes move, never texts.

The key is the checksum of the text followed by a hash of the id: equal texts lie
side by side, and a text that fills a third of the table is still divisible.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.corpus import keep, read_documents

#: Rows that one range should hold, and how many times that makes it overfull.
ROWS_PER_RANGE = 250_000
OVERFULL = 2
#: Sampled keys for each range wanted.
SAMPLES_PER_RANGE = 100
OVERHEAD_BYTES = 16


def _by_range(rows: DataFrame, cuts: set[int]) -> DataFrame:
    """Add ``range``: the number of cuts at or below the key, found by binary search."""
    if not cuts:
        return rows.withColumn("range", F.lit(0))
    splits = [float("-inf"), *sorted({float(c) for c in cuts}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="key_value", outputCol="range_value").transform(
        rows.withColumn("key_value", F.col("key").cast("double")))
    return ranged.withColumn("range", F.col("range_value").cast("int")).drop("key_value", "range_value")


def _fill(ranged: DataFrame) -> list[Row]:
    """Rows, bytes and the outermost keys of each range, in key order."""
    return ranged.groupBy("range").agg(
        F.count("*").alias("n"), F.sum("size").alias("bytes"),
        F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()


def _splitters(ranged: DataFrame, overfull: dict[int, Row], rows_per_range: int, salt: int) -> set[int]:
    """Cuts that divide each overfull range into parts of near-equal bytes.

    Keys are drawn with a chance in proportion to their row's size, at least
    ``SAMPLES_PER_RANGE`` for each part on average.  The draw hashes the id, so a task
    that runs again draws the same rows.
    """
    parts = {k: -(-r["n"] // rows_per_range) for k, r in overfull.items()}
    rate = max(SAMPLES_PER_RANGE * parts[k] / r["bytes"] for k, r in overfull.items())
    draw = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1 << 40)) / float(1 << 40)
    drawn: dict[int, list[int]] = {k: [] for k in overfull}
    for r in ranged.where(F.col("range").isin(list(overfull)) & (draw < F.col("size") * rate)).select("range", "key").collect():
        drawn[r["range"]].append(r["key"])
    cuts: set[int] = set()
    for k, keys in drawn.items():
        keys.sort()
        new = {keys[len(keys) * i // parts[k]] for i in range(1, parts[k])} if keys else set()
        low, high = overfull[k]["low"], overfull[k]["high"]
        cuts |= {c for c in new if float(c) > float(low)} or {(low + high) // 2 + 1}
    return cuts


def assign_shards(spark: SparkSession, df: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Place every row in one of ``n_shards`` shards whose bytes are near equal.

    Returns ``id, size, text_crc32, shard, slot``: size is the text's UTF-8 bytes plus
    16, and slots count the rows of a shard from 0.  Shard sizes differ by at most
    about the largest single row.  A null text has no bytes; rows with equal or null
    ids are placed one by one.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    rows = keep(spark, df.select(
        F.col(f"`{id_col}`").alias("id"), (F.octet_length(text) + OVERHEAD_BYTES).cast("bigint").alias("size"),
        crc.alias("text_crc32"),
        F.shiftleft(crc, 31).bitwiseOR(F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(1 << 31))).alias("key")))
    cuts: set[int] = set()
    filled = _fill(_by_range(rows, cuts))
    # Small tables are cut as well, into about as many ranges as there are shards.
    rows_per_range = min(rows_per_range, max(1, sum(r["n"] for r in filled) // n_shards))
    while overfull := {r["range"]: r for r in filled
                       if r["n"] > OVERFULL * rows_per_range and float(r["low"]) < float(r["high"])}:
        cuts |= _splitters(_by_range(rows, cuts), overfull, rows_per_range, len(cuts))
        filled = _fill(_by_range(rows, cuts))
    total = sum(r["bytes"] for r in filled)

    before, offsets = (0, 0), []
    for r in filled:
        offsets.append((r["range"], *before))
        before = (before[0] + r["n"], before[1] + r["bytes"])
    starts = spark.createDataFrame(offsets, "range int, rows_before bigint, bytes_before bigint")
    within = Window.partitionBy("range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        _by_range(rows, cuts)
        .withColumn("nth", F.count("*").over(within)).withColumn("upto", F.sum("size").over(within))
        .join(F.broadcast(starts), "range")  # one row for each range
        .select("id", "size", "text_crc32", (F.col("rows_before") + F.col("nth") - 1).alias("position"),
                # The shard in whose bytes the middle of the row lies.
                F.expr(f"cast(((bytes_before + upto) * 2 - size) * {n_shards} div {2 * max(total, 1)} as int)").alias("shard")))
    placed = keep(spark, placed)
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row for each shard
        "id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    placed = assign_shards(spark, read_documents(spark, data_dir), 40)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
