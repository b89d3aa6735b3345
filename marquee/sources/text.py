"""Readers for ratings, catalog, genre, page and rental data kept as delimited text.

Each reader returns the same columns as the corresponding stored table, so every
job runs unchanged on text input:

* ratings: tab-separated ``user item rating timestamp``, no header.  A line that
  does not have four fields or whose fields are not numbers fails the read
  (``FAILFAST``) rather than being skipped silently.  Text files carry no line
  number, so ``seq`` is the line's position in file order.
* catalog: ``|``-separated ``id|title|release|video release|url|flag0|...|flag18``.
* genres: ``|``-separated ``name|index``; blank lines are dropped.
* labelled pages: raw lines of the tab-separated file, numbered in file order;
  parsing, quote stripping and quarantine are done by :mod:`marquee.sources.pages`.
* hourly rentals: headerless comma-separated file with the 17 documented columns.

Spark reads large pieces of files first, so line numbers follow the path and the place of
each piece in its file, then the rows within the piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RATINGS_TEXT_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
HOURLY_TEXT_SCHEMA = ("instant bigint, dteday date, season int, yr int, mnth int, hr int, holiday int, "
                      "weekday int, workingday int, weathersit int, temp double, atemp double, hum double, "
                      "windspeed double, casual int, registered int, cnt int")
N_GENRE_FLAGS = 19


def with_line_numbers(df: DataFrame, out: str = "line_id") -> DataFrame:
    """Add the 0-based position of each row of freshly read files, in order of file path and line."""
    tagged = df.select("*", F.monotonically_increasing_id().alias("_tag"), F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"))
    blocks = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_tag").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a file.
    offsets = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (tagged.join(F.broadcast(offsets), ["_file", "_block"])
            .withColumn(out, F.col("_shift") + F.col("_tag")).drop("_tag", "_file", "_block", "_shift"))


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """Ratings text as ``rating_log`` rows: seq (file position), user_id, item_id, rating, ts."""
    df = (spark.read.schema(RATINGS_TEXT_SCHEMA).option("sep", "\t").option("header", "false")
          .option("mode", "FAILFAST").csv(path))
    return with_line_numbers(df, "seq").select("seq", "user_id", "item_id", "rating", "ts")


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Catalog text as ``catalog`` rows, the 19 flags joined back with '|'."""
    fields = F.split(F.col("value"), r"\|", -1)
    lines = spark.read.text(path).where(F.col("value") != "")
    return lines.select(
        F.element_at(fields, 1).cast("bigint").alias("item_id"),
        F.element_at(fields, 2).alias("title"),
        F.nullif(F.element_at(fields, 3), F.lit("")).alias("release_date"),
        F.nullif(F.element_at(fields, 4), F.lit("")).alias("video_release_date"),
        F.nullif(F.element_at(fields, 5), F.lit("")).alias("url"),
        F.array_join(F.slice(fields, 6, N_GENRE_FLAGS), "|").alias("genre_flags"),
    )


def read_genres_text(spark: SparkSession, path: str) -> DataFrame:
    """Genre text as ``genre_list`` rows (genre, genre_idx); blank lines dropped."""
    fields = F.split(F.col("value"), r"\|", -1)
    return (spark.read.text(path).where(F.col("value") != "")
            .select(F.element_at(fields, 1).alias("genre"), F.element_at(fields, 2).cast("int").alias("genre_idx")))


def read_page_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """Labelled page text as ``page_lines`` rows: line_id (file position) and the raw line."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return with_line_numbers(lines, "line_id").select("line_id", "line")


def read_hourly_text(spark: SparkSession, path: str, station_id: int = 0) -> DataFrame:
    """Hourly CSV as ``hourly_rides`` rows; the single-station file gets ``station_id``."""
    df = (spark.read.schema(HOURLY_TEXT_SCHEMA).option("header", "false").option("mode", "FAILFAST")
          .option("dateFormat", "yyyy-MM-dd").csv(path))
    return df.withColumn("station_id", F.lit(station_id).cast("bigint"))


def write_ratings_text(ratings: DataFrame, path: str) -> None:
    """Write ratings as tab-separated ``user item rating ts`` lines in ``seq`` order.

    Whole ratings are written without a decimal point; other values as they are.
    """
    rating = F.regexp_replace(F.col("rating").cast("string"), r"\.0$", "")
    (ratings.orderBy("seq")
     .select(F.col("user_id").cast("string"), F.col("item_id").cast("string"),
             rating.alias("rating"), F.col("ts").cast("string"))
     .write.mode("errorifexists").option("sep", "\t").option("header", "false").csv(path))
