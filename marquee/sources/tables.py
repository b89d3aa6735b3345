"""Declared schemas for the stored tables, and a reader that applies them.

Each table is one Parquet dataset ``{data_dir}/{name}.parquet``.  Reading with a
declared schema, rather than inferring one, keeps a drifting source from silently
changing column types, and lets the scan read only the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layout of each stored table.
SCHEMAS: dict[str, str] = {
    "rating_log": "seq bigint, user_id bigint, item_id bigint, rating double, ts bigint",
    "catalog": ("item_id bigint, title string, release_date string, video_release_date string, "
                "url string, genre_flags string"),
    "genre_list": "genre string, genre_idx int",
    "page_lines": "line_id bigint, line string",
    "hourly_rides": ("instant bigint, dteday date, season int, yr int, mnth int, hr int, holiday int, "
                     "weekday int, workingday int, weathersit int, temp double, atemp double, hum double, "
                     "windspeed double, casual int, registered int, cnt int, station_id bigint"),
    "rec_requests": "request_id bigint, kind string, user_id bigint, item_id bigint, k int, requested_at timestamp",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
