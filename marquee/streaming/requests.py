"""Restartable scoring of 'predict' requests as they arrive.

Requests are read as a stream, repeated ``request_id`` rows are dropped with
streaming de-duplication state (kept in the RocksDB store, see
:mod:`marquee.streaming.state`), each request is joined to the fixed factor
tables (a stream-static join) and the answer is appended to a Parquet table by
Spark's file sink, whose commit log makes every answer appear exactly once even
across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.vectors import dot
from marquee.sources.tables import SCHEMAS
from marquee.streaming.state import large_state_store


def read_request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["rec_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def score_requests_stream(spark: SparkSession, source: str, user_factors: DataFrame, item_factors: DataFrame,
                          out_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Answer every 'predict' request available now with u.v (NULL when a vector is missing)."""
    reqs = (read_request_stream(spark, source, max_files_per_trigger)
            .where(F.col("kind") == "predict")
            .dropDuplicates(["request_id"])
            .select("request_id", "user_id", "item_id"))
    u = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    v = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_v"))
    answers = (reqs.join(u, "user_id", "left").join(v, "item_id", "left")
               .select("request_id", "user_id", "item_id", dot("_u", "_v").alias("score")))
    with large_state_store(spark):
        query = (answers.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start(out_path))
        query.awaitTermination()


def read_answers(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema("request_id bigint, user_id bigint, item_id bigint, score double").parquet(out_path)
