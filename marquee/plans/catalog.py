"""Catalog jobs: the film dimension table and the genre dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_run_path
from marquee.sources import catalog as C
from marquee.sources.tables import read_table


def catalog_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the film dimension: one row per film with decoded genre names.

    Returns the written table: item_id, title, release_date, url, genres.
    """
    films = C.film_dimension(C.read_catalog(spark, data_dir), read_table(spark, data_dir, "genre_list"))
    path = new_run_path(spark, "films", out_dir)
    films.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def genre_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index-to-name genre dictionary without the source's blank line."""
    return C.genre_dictionary(read_table(spark, data_dir, "genre_list"))


GENRES_CTE = """
genres AS (SELECT genre_idx, genre FROM genre_list WHERE genre_idx IS NOT NULL AND genre IS NOT NULL AND genre <> '')
"""

FILM_GENRES_CTE = GENRES_CTE + """,
films AS (SELECT DISTINCT item_id, title, release_date, url, genre_flags FROM catalog),
flags AS (
  SELECT item_id, unnest(string_split(genre_flags, '|')) AS flag,
         generate_subscripts(string_split(genre_flags, '|'), 1) - 1 AS pos
  FROM films
),
named AS (
  SELECT item_id, list(genre ORDER BY pos) AS genres
  FROM flags JOIN genres ON genres.genre_idx = flags.pos
  WHERE flag = '1' GROUP BY item_id
),
film_genres AS (
  SELECT f.item_id, f.title, nullif(f.release_date, '') AS release_date, f.url,
         coalesce(named.genres, CAST([] AS VARCHAR[])) AS genres
  FROM films f LEFT JOIN named USING (item_id)
)
"""

CATALOG_INGEST_SQL = "WITH " + FILM_GENRES_CTE + """
SELECT item_id, title, release_date, url, genres FROM film_genres
"""

GENRE_DICTIONARY_SQL = "WITH " + GENRES_CTE + "SELECT genre_idx, genre FROM genres"
