"""Ratings jobs: ingest with quarantine, current ratings, counts and user histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.effects import film_effects
from marquee.operators.ordering import global_position
from marquee.operators.relational import attach_titles, busiest_key, top_n_per_group
from marquee.session import new_run_path
from marquee.sources import ratings as R
from marquee.sources.catalog import read_catalog, titles
from marquee.sources.requests import distinct_requests, read_requests

TOP_RATED = 10


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_ratings(R.read_rating_log(spark, data_dir))


def ratings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the ratings source, write the clean lines and a quarantine table.

    Clean output: one row per distinct valid ``seq`` with the line as stored (re-ratings
    kept).  Quarantine: each invalid line once, with 'missing_key' or 'bad_rating'.
    Returns the written clean table.
    """
    log = R.read_rating_log(spark, data_dir)
    clean_path = new_run_path(spark, "ratings_clean", out_dir)
    quarantine_path = new_run_path(spark, "ratings_quarantine", out_dir)
    R.valid_lines(log).select("seq", "user_id", "item_id", "rating", "ts") \
        .write.mode("errorifexists").parquet(clean_path)
    R.quarantined_lines(log).select("seq", "reason").write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(clean_path)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, film): the valid line with the greatest ts, then seq."""
    return current_ratings(spark, data_dir)


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct valid lines, films rated, and mean current rating."""
    return R.rating_counts(R.read_rating_log(spark, data_dir))


def film_quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All films by quality: their ratings corrected for how generous the raters are, few ratings trusted less."""
    mean, films = film_effects(current_ratings(spark, data_dir))
    films = films.withColumn("quality", F.col("effect") + F.lit(mean)).withColumn("order", -F.col("quality"))
    ranked = global_position(films, "order", ["item_id"])
    return attach_titles(ranked, titles(read_catalog(spark, data_dir))).select(
        (F.col("position") + 1).cast("int").alias("rank"), "item_id", "title", "n_ratings", "mean_rating", "quality")


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows counted by validation outcome."""
    return R.quality_report(R.read_rating_log(spark, data_dir))


def top_rated_per_user(spark: SparkSession, data_dir: str, n: int = TOP_RATED) -> DataFrame:
    """Every user's n highest current ratings (ties by film id) with titles."""
    ranked = top_n_per_group(current_ratings(spark, data_dir), ["user_id"],
                             [F.col("rating").desc(), F.col("item_id").asc()], n)
    out = attach_titles(ranked, titles(read_catalog(spark, data_dir)))
    return out.select("user_id", F.col("rank").cast("int"), "item_id", "rating", "title")


def user_rating_report(spark: SparkSession, data_dir: str, user_id: int | None = None,
                       n: int = TOP_RATED) -> DataFrame:
    """One user's number of current ratings and their n highest-rated films with titles.

    Without ``user_id`` the report covers the user with the most current ratings
    (ties: the smallest id).
    """
    current = current_ratings(spark, data_dir)
    if user_id is None:
        user_id = busiest_key(current, "user_id")
    mine = current.where(F.col("user_id") == F.lit(user_id))
    counted = mine.withColumn("n_rated", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    ranked = top_n_per_group(counted, ["user_id"], [F.col("rating").desc(), F.col("item_id").asc()], n)
    out = attach_titles(ranked, titles(read_catalog(spark, data_dir)))
    return out.select(F.col("rank").cast("int"), "item_id", "title", "rating", F.col("n_rated").cast("bigint"))


def user_ratings_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings of every user named in a 'recommend' request.

    The source lines are narrowed to the requested users before the current line
    per (user, film) is chosen, so only their lines are reduced.  A small set of
    requested users becomes a broadcast at run time; a large one is a shuffle join
    whose skewed users Spark splits.
    """
    asked = (distinct_requests(read_requests(spark, data_dir), "recommend")
             .where(F.col("user_id").isNotNull()).select("user_id").distinct())
    requested_lines = R.read_rating_log(spark, data_dir).join(asked, "user_id", "left_semi")
    return R.latest_ratings(requested_lines).select("user_id", "item_id", "rating")


def attach_request_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request naming a film, with the film's catalog title (NULL if unlisted)."""
    reqs = (distinct_requests(read_requests(spark, data_dir))
            .where(F.col("item_id").isNotNull()).select("request_id", "item_id"))
    return attach_titles(reqs, titles(read_catalog(spark, data_dir))).select("request_id", "item_id", "title")


# --- reference SQL (DuckDB) over the stored tables ------------------------------

VALID_LINE_PREDICATE = "user_id IS NOT NULL AND item_id IS NOT NULL AND coalesce(rating IN (1, 2, 3, 4, 5), false)"

LATEST_CTE = f"""
latest AS (
  SELECT user_id, item_id, rating, ts, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, seq DESC) AS rn
    FROM rating_log WHERE {VALID_LINE_PREDICATE}
  ) WHERE rn = 1
)
"""

TITLES_CTE = """
titles AS (SELECT DISTINCT item_id, title FROM catalog)
"""

LATEST_RATINGS_SQL = "WITH " + LATEST_CTE + "SELECT user_id, item_id, rating, ts, seq FROM latest"

CLEAN_RATINGS_SQL = f"""
SELECT DISTINCT seq, user_id, item_id, rating, ts FROM rating_log WHERE {VALID_LINE_PREDICATE}
"""

RATING_COUNTS_SQL = "WITH " + LATEST_CTE + f""",
valid AS (SELECT DISTINCT seq, user_id, item_id FROM rating_log WHERE {VALID_LINE_PREDICATE})
SELECT user_id, n_lines, n_items, mean_current
FROM (SELECT user_id, COUNT(DISTINCT seq) AS n_lines FROM valid GROUP BY user_id)
JOIN (SELECT user_id, COUNT(*) AS n_items, avg(rating) AS mean_current FROM latest GROUP BY user_id)
USING (user_id)
"""

QUALITY_REPORT_SQL = "WITH " + LATEST_CTE + """,
lines AS (SELECT DISTINCT seq, user_id, item_id, rating, ts FROM rating_log),
outcomes AS (
  SELECT 'redelivered' AS outcome, (SELECT COUNT(*) FROM rating_log) - (SELECT COUNT(*) FROM lines) AS n
  UNION ALL
  SELECT CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'missing_key'
              WHEN NOT coalesce(rating IN (1, 2, 3, 4, 5), false) THEN 'bad_rating'
              WHEN seq IN (SELECT seq FROM latest) THEN 'current'
              ELSE 'superseded' END, COUNT(*)
  FROM lines GROUP BY 1
)
SELECT outcome, CAST(n AS BIGINT) AS n_rows FROM outcomes WHERE n > 0
"""

TOP_RATED_SQL = "WITH " + LATEST_CTE + "," + TITLES_CTE + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, rating, title
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id ASC) AS rank FROM latest)
LEFT JOIN titles USING (item_id)
WHERE rank <= 10
"""

USER_RATING_REPORT_SQL = "WITH " + LATEST_CTE + "," + TITLES_CTE + """,
target AS (SELECT user_id FROM latest GROUP BY user_id ORDER BY COUNT(*) DESC, user_id ASC LIMIT 1),
mine AS (SELECT * FROM latest WHERE user_id IN (SELECT user_id FROM target))
SELECT CAST(rank AS INTEGER) AS rank, item_id, title, rating, n_rated
FROM (SELECT *, row_number() OVER (ORDER BY rating DESC, item_id ASC) AS rank,
             COUNT(*) OVER () AS n_rated FROM mine)
LEFT JOIN titles USING (item_id)
WHERE rank <= 10
"""

USER_RATINGS_LOOKUP_SQL = "WITH " + LATEST_CTE + """
SELECT user_id, item_id, rating FROM latest
WHERE user_id IN (SELECT user_id FROM rec_requests WHERE kind = 'recommend' AND user_id IS NOT NULL)
"""

ATTACH_TITLES_SQL = "WITH " + TITLES_CTE + """
SELECT request_id, item_id, title
FROM (SELECT DISTINCT request_id, item_id FROM rec_requests WHERE item_id IS NOT NULL)
LEFT JOIN titles USING (item_id)
"""
