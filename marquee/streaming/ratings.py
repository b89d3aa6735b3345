"""Restartable streaming jobs over rating lines.

All jobs read rating lines with the declared schema from a folder (or a glob),
checkpoint their progress, and can be stopped and restarted at any point: a
restart resumes from the last committed offsets, and a replayed batch changes
nothing.

* :func:`ingest_ratings_stream` drops re-delivered lines by ``seq``, quarantines invalid
  ones and upserts the current rating per (user, film).  Which line is current depends
  only on (ts, seq), never on arrival order, so late lines are applied, an older line
  never replaces a newer one, and no lateness threshold drops anything.  Each batch
  appends its per-pair best line to a change log; reading resolves the best line per pair.
* :func:`film_counts_stream` drops re-delivered lines by ``seq`` with streaming
  de-duplication state, then appends each batch's line counts and rating sums per
  (film, user) to a change log; reading adds the batches up.

* :func:`weekly_raters_stream` keeps the distinct raters of each film and week, from which
  :func:`read_weekly_charts` ranks every week's films; late lines correct past charts.

De-duplication state grows with the keys seen, so it lives in the RocksDB store (:mod:`marquee.streaming.state`).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.relational import top_n_per_group
from marquee.session import checkpoint_dir
from marquee.sources import ratings as R
from marquee.sources.tables import SCHEMAS
from marquee.streaming.changes import append_batch, compact, read_changes, read_merged, resolve_latest
from marquee.streaming.state import large_state_store

LATEST_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint, seq bigint"
CELL_SCHEMA = "item_id bigint, user_id bigint, n_lines bigint, rating_sum double"


def stream_locations(spark: SparkSession, name: str) -> dict[str, str]:
    """Fresh checkpoint and table folders for one deployment of a stream."""
    base = os.path.join(checkpoint_dir(spark), "streams", name, uuid.uuid4().hex[:12])
    return {"checkpoint": f"{base}/checkpoint", "table": f"{base}/table", "quarantine": f"{base}/quarantine"}


def read_rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["rating_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_ratings_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          quarantine_path: str, max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream over everything available now, then stop."""
    lines = read_rating_stream(spark, source, max_files_per_trigger).dropDuplicates(["seq"])

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        bad = R.quarantined_lines(batch).select("seq", "reason")
        append_batch(bad, epoch_id, quarantine_path)
        append_batch(R.latest_ratings(batch), epoch_id, table_path)
        batch.unpersist()

    with large_state_store(spark):
        query = (lines.writeStream.foreachBatch(upsert)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined lines, one row per ``seq`` however often the line was delivered."""
    changes = read_changes(spark, quarantine_path, "seq bigint, reason string")
    return changes.groupBy("seq").agg(F.min("reason").alias("reason"))


def _newest_lines(changes: DataFrame) -> DataFrame:
    return resolve_latest(changes, ["user_id", "item_id"], F.struct("ts", "seq"), ["rating", "ts", "seq"])


def read_current_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted table: one row per (user, film) with the newest valid line."""
    return read_merged(spark, table_path, LATEST_SCHEMA, _newest_lines)


def compact_current_ratings(spark: SparkSession, table_path: str) -> int | None:
    """Snapshot the current ratings so readers skip the batches it covers."""
    return compact(spark, table_path, LATEST_SCHEMA, _newest_lines)


def film_counts_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Run the per-film counting stream over everything available now, then stop."""
    lines = (read_rating_stream(spark, source, max_files_per_trigger).where(R.is_valid_line())
             .select("seq", "item_id", "user_id", "rating").dropDuplicates(["seq"]))

    def add(batch: DataFrame, epoch_id: int) -> None:
        cells = batch.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("rating").alias("rating_sum"))
        append_batch(cells, epoch_id, table_path)

    with large_state_store(spark):
        query = (lines.writeStream.foreachBatch(add)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def week_of(ts: Column) -> Column:
    """The Monday, in UTC, of the week that holds a Unix time."""
    monday = 4 * 86_400  # 5 January 1970
    return F.date_add(F.lit("1970-01-05").cast("date"), (F.floor((ts - monday) / (7 * 86_400)) * 7).cast("int"))


def weekly_raters_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Append each (week, film, rater) once, as its first line arrives, over everything available now.

    A late line joins the week of its own time.  A line delivered again, like any other rating
    of the film by that user in that week, names a rater who is already there and is dropped.
    """
    lines = read_rating_stream(spark, source, max_files_per_trigger)
    raters = (lines.where(R.is_valid_line() & F.col("ts").isNotNull())
              .select(week_of(F.col("ts")).alias("week"), "item_id", "user_id")
              .dropDuplicates(["week", "item_id", "user_id"]))
    with large_state_store(spark):
        query = (raters.writeStream.foreachBatch(lambda batch, epoch_id: append_batch(batch, epoch_id, table_path))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def read_weekly_charts(spark: SparkSession, table_path: str, n: int = 10) -> DataFrame:
    """``week, rank, item_id, n_users, previous_rank``: the ``n`` films with the most raters of every week."""
    raters = read_changes(spark, table_path, "week date, item_id bigint, user_id bigint")
    counts = raters.groupBy("week", "item_id").agg(F.count(F.lit(1)).alias("n_users"))
    charts = top_n_per_group(counts, ["week"], [F.col("n_users").desc(), F.col("item_id").asc()], n)
    before = charts.select(F.date_add("week", 7).alias("week"), "item_id", F.col("rank").alias("previous_rank"))
    return charts.join(before, ["week", "item_id"], "left").select("week", "rank", "item_id", "n_users", "previous_rank")


def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("item_id", "user_id").agg(F.sum("n_lines").alias("n_lines"), F.sum("rating_sum").alias("rating_sum"))


def compact_film_counts(spark: SparkSession, table_path: str) -> int | None:
    """Snapshot the per-(film, user) cells so readers skip the batches it covers."""
    return compact(spark, table_path, CELL_SCHEMA, _added_up)


def read_film_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Per film: distinct valid lines, distinct raters and mean rating."""
    cells = read_merged(spark, table_path, CELL_SCHEMA, _added_up)
    return (cells.groupBy("item_id")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.count(F.lit(1)).alias("n_users"),
                 (F.sum("rating_sum") / F.sum("n_lines")).alias("mean_rating")))
