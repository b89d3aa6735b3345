"""The ratings source: validation, quarantine and the current rating per pair.

A source line is valid when both ids are present and the rating is a whole number
of stars from 1 to 5.  Re-delivered lines repeat a line exactly, ``seq`` included,
so one ``seq`` is one line.  A user may rate a film again; the current rating is
the line with the greatest event time (a missing time is older than any time),
then the greatest ``seq``.  Late lines therefore never replace newer ones.

Counts are aggregations that Spark combines map-side before the shuffle, and the
current line per pair is a rank-1 window that Spark also limits map-side; both
are keyed by (user, film) or finer, so a hot film or a very active user does not
funnel into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)
# Lines that one task counts at most, about: nearly all have keys of their own, which it holds in memory.
LINES_PER_TASK = 1_000_000


def has_keys() -> Column:
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def has_valid_rating() -> Column:
    return F.coalesce(F.col("rating").isin(*VALID_STARS), F.lit(False))


def is_valid_line() -> Column:
    return has_keys() & has_valid_rating()


def rejection_reason() -> Column:
    """'missing_key', 'bad_rating', or NULL for a valid line."""
    return (F.when(~has_keys(), F.lit("missing_key"))
            .when(~has_valid_rating(), F.lit("bad_rating")))


def read_rating_log(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_log")


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per ``seq``: re-delivered copies are identical, so any one stands for all."""
    return log.dropDuplicates(["seq"])


def valid_lines(log: DataFrame) -> DataFrame:
    """Valid source lines, one per ``seq``."""
    return distinct_lines(log.where(is_valid_line()))


def quarantined_lines(log: DataFrame) -> DataFrame:
    """Invalid source lines, one per ``seq``, with the reason they were rejected."""
    bad = log.where(~is_valid_line())
    return distinct_lines(bad).select("seq", "user_id", "item_id", "rating", "ts",
                                      rejection_reason().alias("reason"))


def _recency_key() -> Column:
    # Struct ordering puts NULL first, so a missing ts is older than any ts.
    return F.struct(F.col("ts"), F.col("seq"))


def latest_ratings(log: DataFrame) -> DataFrame:
    """The current rating of every (user, film) pair with at least one valid line.

    Ranks each pair's valid lines by (ts, seq), a missing ts lowest, and keeps the
    first.  Spark applies the rank-1 limit within each map task before the shuffle.
    No de-duplication by ``seq`` is needed first: copies of a line are identical,
    so whichever copy ranks first is the same line.
    """
    newest = Window.partitionBy("user_id", "item_id").orderBy(F.col("ts").desc_nulls_last(), F.col("seq").desc())
    return (log.where(is_valid_line())
            .withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1)
            .select("user_id", "item_id", "rating", "ts", "seq"))


def _spread(log: DataFrame, lines: DataFrame, *keys: str) -> DataFrame:
    """``lines``, taken from ``log``, dealt out by ``keys`` to as many tasks as the log's size asks for.

    Counting before this shuffle would hold the keys of a whole file in one task and save next to nothing.
    """
    n_tasks = math.ceil(log.count() / LINES_PER_TASK)
    if n_tasks > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return lines.repartition(n_tasks, *keys)
    return lines.repartition(*keys)


def pair_line_counts(log: DataFrame) -> DataFrame:
    """Per (user, film): the current line plus the number of distinct valid lines."""
    return (
        _spread(log, log.where(is_valid_line()), "user_id", "item_id")
        .groupBy("user_id", "item_id")
        .agg(F.max(F.struct(_recency_key().alias("k"), F.col("rating"))).alias("m"),
             F.countDistinct("seq").alias("n_lines"))
        .select("user_id", "item_id", F.col("m.rating").alias("rating"),
                F.col("m.k.ts").alias("ts"), F.col("m.k.seq").alias("seq"), "n_lines")
    )


def rating_counts(log: DataFrame) -> DataFrame:
    """Per user: distinct valid lines sent, films rated, and mean current rating."""
    return (
        pair_line_counts(log)
        .groupBy("user_id")
        .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
             F.count(F.lit(1)).alias("n_items"),
             F.avg("rating").alias("mean_current"))
    )


def film_rating_counts(valid: DataFrame) -> DataFrame:
    """Per film over distinct valid lines: lines, distinct raters and mean rating."""
    return (
        valid.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_lines"),
             F.countDistinct("user_id").alias("n_users"),
             F.avg("rating").alias("mean_rating"))
    )


def quality_report(log: DataFrame) -> DataFrame:
    """Count stored rows by validation outcome.

    'redelivered' rows beyond the first per seq; then per distinct line
    'missing_key', 'bad_rating', 'superseded' (valid but not current) or 'current'.
    """
    redelivered = _spread(log, log.select("seq"), "seq").agg(
        (F.count(F.lit(1)) - F.countDistinct("seq")).alias("n_rows")
    ).select(F.lit("redelivered").alias("outcome"), F.col("n_rows").cast("bigint"))
    invalid = (quarantined_lines(_spread(log, log.where(~is_valid_line()), "seq")).groupBy(F.col("reason").alias("outcome"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    valid = pair_line_counts(log).agg(
        F.count(F.lit(1)).alias("current"), F.sum("n_lines").alias("valid")
    ).select(F.explode(F.array(
        F.struct(F.lit("superseded").alias("outcome"), (F.col("valid") - F.col("current")).alias("n_rows")),
        F.struct(F.lit("current").alias("outcome"), F.col("current").alias("n_rows")),
    )).alias("o")).select("o.outcome", F.col("o.n_rows").cast("bigint").alias("n_rows"))
    return redelivered.unionByName(invalid).unionByName(valid).where(F.col("n_rows") > 0)
