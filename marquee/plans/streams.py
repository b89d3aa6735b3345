"""Streaming jobs run over a stored table to completion, returning the table they maintain.

Each call deploys the stream with fresh checkpoint and table folders under the
session's checkpoint folder, processes everything available, stops, and reads
back the maintained table.  The :mod:`marquee.streaming` functions take explicit
folders for a long-lived deployment that is stopped and resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ordering import global_position
from marquee.operators.relational import attach_titles
from marquee.plans.factors import PREDICT_PAIRS_SQL
from marquee.plans.ratings import LATEST_RATINGS_SQL, VALID_LINE_PREDICATE
from marquee.sources.catalog import read_catalog, titles
from marquee.sources.factors import item_vectors, user_vectors
from marquee.sources.pages import parse_examples, read_page_lines
from marquee.streaming import pages as PS
from marquee.streaming import ratings as RS
from marquee.streaming import requests as QS
from marquee.streaming.pages import train_page_classifier


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming one stored table; a file stream source needs a folder or a glob."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def ratings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating lines, quarantine bad ones, upsert the current rating per pair."""
    loc = RS.stream_locations(spark, "ratings_ingest")
    RS.ingest_ratings_stream(spark, table_glob(data_dir, "rating_log"), loc["table"], loc["checkpoint"],
                             loc["quarantine"])
    return RS.read_current_ratings(spark, loc["table"])


def ratings_upsert_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating lines into the upsert log, compact it, go on streaming, and read the table.

    After the compaction readers take one snapshot row per user and film, and the batches since.
    """
    loc = RS.stream_locations(spark, "ratings_compacted")
    for _ in range(2):
        RS.ingest_ratings_stream(spark, table_glob(data_dir, "rating_log"), loc["table"], loc["checkpoint"], loc["quarantine"])
        RS.compact_current_ratings(spark, loc["table"])
    return RS.read_current_ratings(spark, loc["table"])


def rating_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating lines and maintain per-film line counts, raters and mean rating."""
    loc = RS.stream_locations(spark, "film_counts")
    RS.film_counts_stream(spark, table_glob(data_dir, "rating_log"), loc["table"], loc["checkpoint"])
    return RS.read_film_counts(spark, loc["table"])


def weekly_film_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating lines and keep every week's ten most-rated films, with titles and last week's rank."""
    loc = RS.stream_locations(spark, "weekly_charts")
    RS.weekly_raters_stream(spark, table_glob(data_dir, "rating_log"), loc["table"], loc["checkpoint"])
    charts = RS.read_weekly_charts(spark, loc["table"])
    return attach_titles(charts, titles(read_catalog(spark, data_dir))).select(
        "week", F.col("rank").cast("int"), "item_id", "title", "n_users", F.col("previous_rank").cast("int"))


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and answer each 'predict' request once against fixed vectors."""
    loc = RS.stream_locations(spark, "score_requests")
    QS.score_requests_stream(spark, table_glob(data_dir, "rec_requests"), user_vectors(spark, data_dir),
                             item_vectors(spark, data_dir), loc["table"], loc["checkpoint"])
    return QS.read_answers(spark, loc["table"])


def classify_arriving_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the page classifier on the first four fifths of the lines, save it, and classify the rest as a stream."""
    lines = read_page_lines(spark, data_dir)
    n_archive = 4 * lines.count() // 5
    last = global_position(lines.select("line_id"), "line_id").where(F.col("position") == n_archive - 1).first()
    after_line = last["line_id"] if last else -2**63
    loc = RS.stream_locations(spark, "page_classes")
    model = f"{loc['table']}_model"
    train_page_classifier(parse_examples(lines.where(F.col("line_id") <= after_line))).save(model)
    PS.classify_pages_stream(spark, table_glob(data_dir, "page_lines"), after_line, model, loc["table"], loc["quarantine"], loc["checkpoint"])
    return PS.read_classified_pages(spark, loc["table"])


STREAM_LATEST_SQL = LATEST_RATINGS_SQL

STREAM_FILM_COUNTS_SQL = f"""
WITH valid AS (SELECT DISTINCT seq, user_id, item_id, rating FROM rating_log WHERE {VALID_LINE_PREDICATE})
SELECT item_id, COUNT(*) AS n_lines, COUNT(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM valid GROUP BY item_id
"""

STREAM_PREDICT_SQL = PREDICT_PAIRS_SQL

WEEKLY_CHARTS_SQL = f"""
WITH raters AS (
  SELECT DISTINCT CAST(date_trunc('week', make_timestamp(ts * 1000000)) AS DATE) AS week, item_id, user_id
  FROM rating_log WHERE {VALID_LINE_PREDICATE} AND ts IS NOT NULL),
counts AS (SELECT week, item_id, COUNT(*) AS n_users FROM raters GROUP BY week, item_id),
charts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY week ORDER BY n_users DESC, item_id) AS rank FROM counts
  QUALIFY rank <= 10)
SELECT c.week, CAST(c.rank AS INTEGER) AS rank, c.item_id,
       (SELECT MIN(title) FROM catalog t WHERE t.item_id = c.item_id) AS title,
       c.n_users, CAST(p.rank AS INTEGER) AS previous_rank
FROM charts c LEFT JOIN charts p ON p.item_id = c.item_id AND p.week = c.week - 7
"""
