"""Jobs over fixed factor vectors: similarity, recommendation, prediction, summaries.

The vectors come from the ``embeddings`` table (see :mod:`marquee.sources.factors`).
Jobs that score one query vector inline it into a narrow scan; jobs that score
every vector against every other use the blocked top-k of
:mod:`marquee.operators.topk`, exactly or within LSH buckets.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.vectors import dot, norm
from marquee.operators import similarity as S
from marquee.operators import topk as T
from marquee.operators.features import vector_stats
from marquee.operators.relational import attach_titles
from marquee.sources.catalog import read_catalog, titles
from marquee.sources.factors import item_vectors, read_factor_table, user_vectors
from marquee.sources.requests import distinct_requests, read_requests

QUERY_ITEM = 7
TOP_K = 10
SAMPLED_QUERIES = 256


def cosine_similarities(spark: SparkSession, data_dir: str, item_id: int = QUERY_ITEM) -> DataFrame:
    """Cosine between one item's vector and every item vector of its length, itself included."""
    items = item_vectors(spark, data_dir)
    q = S.vector_of(items, item_id)
    if q is None:
        return spark.createDataFrame([], "id bigint, sim double")
    return S.cosine_to(items, q).select("id", "sim")


def top_similar_with_self(spark: SparkSession, data_dir: str, item_id: int = QUERY_ITEM,
                          k: int = TOP_K) -> DataFrame:
    """The k items most cosine-similar to an item, the item itself counted among them."""
    items = item_vectors(spark, data_dir)
    q = S.vector_of(items, item_id)
    if q is None:
        return spark.createDataFrame([], "rank int, id bigint, sim double")
    return S.top_similar(items, q, k).select(F.col("rank").cast("int"), "id", "sim")


def similar_items_exact(spark: SparkSession, data_dir: str, item_id: int = QUERY_ITEM,
                        k: int = TOP_K) -> DataFrame:
    """The k items most similar to an item, excluding it by id, with catalog titles."""
    items = item_vectors(spark, data_dir)
    q = S.vector_of(items, item_id)
    if q is None:
        return spark.createDataFrame([], "rank int, item_id bigint, sim double, title string")
    top = S.top_similar(items, q, k, exclude_id=item_id).withColumnRenamed("id", "item_id")
    return attach_titles(top, titles(read_catalog(spark, data_dir))) \
        .select(F.col("rank").cast("int"), "item_id", "sim", "title")


def predict_pairs_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product of the user and item vectors of every 'predict' request (NULL if either is missing)."""
    reqs = distinct_requests(read_requests(spark, data_dir), "predict").select("request_id", "user_id", "item_id")
    users = user_vectors(spark, data_dir).select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    items = item_vectors(spark, data_dir).select(F.col("id").alias("item_id"), F.col("features").alias("i"))
    joined = reqs.join(users, "user_id", "left").join(items, "item_id", "left")
    return joined.select("request_id", "user_id", "item_id", dot("u", "i").alias("score"))


def recommend_from_factors(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every user vector, the k items with the highest dot product (no filtering)."""
    top = T.block_top_k(T.single_precision(user_vectors(spark, data_dir)), T.single_precision(item_vectors(spark, data_dir)), k, T.DOT)
    return top.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id"), "score")


def all_items_similar_exact(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every item, its k most cosine-similar other items, over all pairs."""
    items = T.single_precision(item_vectors(spark, data_dir))
    top = T.block_top_k(items, items, k, T.COSINE, exclude_self=True)
    return top.select(F.col("qid").alias("item_id"), "rank", F.col("cid").alias("other_id"),
                      F.col("score").alias("sim"))


def join_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed film with its item vector; films without one, and vectors without a film, drop out."""
    films = titles(read_catalog(spark, data_dir))
    vecs = item_vectors(spark, data_dir).withColumnRenamed("id", "item_id")
    return films.join(vecs, "item_id", "inner").select("item_id", "title", "features")


def of_common_length(vectors: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Vectors whose length is the most common one within ``by`` (ties: the longer)."""
    if not by:
        _, dim = _most_common_dim(vectors)
        return vectors.where(F.size("features") == dim)
    lengths = vectors.groupBy(*by, F.size("features").alias("len")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("len").desc())
    # One row per (side, length): a handful of rows.
    best = lengths.withColumn("r", F.row_number().over(w)).where("r = 1").select(*by, "len")
    return (vectors.join(F.broadcast(best), by)
            .where(F.size("features") == F.col("len")).drop("len"))


def factor_summary_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side and position: mean, sample variance, min, max, non-zero count and count."""
    vecs = of_common_length(read_factor_table(spark, data_dir), ["side"])
    return vector_stats(vecs, "features", by=["side"]).select(
        "side", "dim", "mean", "variance", "min", "max", "nnz", "count")


def _most_common_dim(vectors: DataFrame) -> tuple[int, int]:
    """(count of vectors, most common length)."""
    row = (vectors.groupBy(F.size("features").alias("len")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("len").desc()).collect())
    total = sum(r["n"] for r in row)
    return total, (row[0]["len"] if row else 0)


def _complete_short_lists(top: DataFrame, queries: DataFrame, candidates: DataFrame, k: int, measure: str,
                          exclude_self: bool) -> DataFrame:
    """Recompute exactly the queries whose bucketed answer has fewer than k rows.

    A query whose buckets hold too few partners would otherwise get a short or empty
    list; only those queries pay for the exact scan.
    """
    top = top.persist(StorageLevel.MEMORY_AND_DISK)
    found = top.groupBy("qid").agg(F.count(F.lit(1)).alias("n"))
    short = (queries.join(found, queries["id"] == found["qid"], "left")
             .where(F.col("n").isNull() | (F.col("n") < k)).select(queries["id"], queries["features"]))
    exact = T.block_top_k(short, candidates, k, measure, exclude_self=exclude_self)
    kept = top.join(short.select(F.col("id").alias("qid")), "qid", "left_anti")
    return kept.unionByName(exact)


def _bucketed_top_k(queries: DataFrame, candidates: DataFrame, k: int, measure: str, exclude_self: bool, vec: str,
                    vector_cost: int, seed: int) -> DataFrame:
    """Top k among vectors that share a hyperplane bucket; short lists are completed exactly.

    A bounded sample of queries, scored against all candidates, sets the buckets.
    """
    n, dim = _most_common_dim(candidates.select(F.col(vec).alias("features")))
    sample = queries.where(F.size(vec) == dim).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLED_QUERIES)
    sample = sample.select("id", vec).persist(StorageLevel.MEMORY_AND_DISK)
    best = T.block_top_k(sample, candidates, k, measure, vec=vec, exclude_self=exclude_self)
    pairs = (best.join(sample.select(F.col("id").alias("qid"), F.col(vec).alias("q")), "qid")
             .join(candidates.select(F.col("id").alias("cid"), F.col(vec).alias("c")), "cid").select("q", "c").collect())
    sample.unpersist()
    if not pairs:
        return T.block_top_k(queries, candidates, k, measure, exclude_self=exclude_self)
    planes = T.choose_planes(np.array([p["q"] for p in pairs]), np.array([p["c"] for p in pairs]), n,
                             vector_cost=vector_cost, seed=seed)
    q = T.simhash_buckets(queries, vec, planes).persist(StorageLevel.MEMORY_AND_DISK)
    c = q if candidates is queries else T.simhash_buckets(candidates, vec, planes).persist(StorageLevel.MEMORY_AND_DISK)
    top = T.block_top_k(q, c, k, measure, group_col="bucket", exclude_self=exclude_self)
    return _complete_short_lists(top, queries, candidates, k, measure, exclude_self)


def approx_similar_items(spark: SparkSession, data_dir: str, k: int = TOP_K, vector_cost: int = T.VECTOR_COST,
                         seed: int = 7) -> DataFrame:
    """Approximately the k most cosine-similar other items for every item.

    Only items that share a random-hyperplane bucket in one of several tables are compared.
    Signature length and table count follow from a sample of items searched exactly, so
    recall holds at any size; items left with fewer than k partners are recomputed exactly.
    """
    items = T.single_precision(item_vectors(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    top = _bucketed_top_k(items, items, k, T.COSINE, True, "features", vector_cost, seed)
    return top.select(F.col("qid").alias("item_id"), "rank", F.col("cid").alias("other_id"),
                      F.col("score").alias("sim"))


def approx_recommend_all_users(spark: SparkSession, data_dir: str, k: int = TOP_K, vector_cost: int = T.VECTOR_COST,
                               seed: int = 7) -> DataFrame:
    """Approximately the k highest dot-product items for every user vector.

    Maximum inner product is turned into a cosine problem by appending
    ``sqrt(M^2 - |x|^2)`` to each item (M the largest item norm) and 0 to each user;
    users and items sharing a hyperplane bucket of those extended vectors are then
    scored exactly.  Buckets are set as for similar items, and users left with fewer
    than k items are recomputed exactly, so every user gets a full list.
    """
    users = user_vectors(spark, data_dir)
    items = item_vectors(spark, data_dir)
    max_norm = items.agg(F.max(norm("features")).alias("m")).first()["m"] or 0.0
    rest = F.sqrt(F.greatest(F.lit(max_norm * max_norm) - dot("features", "features"), F.lit(0.0)))
    items = items.withColumn("ext", F.concat("features", F.array(rest))).persist(StorageLevel.MEMORY_AND_DISK)
    users = users.withColumn("ext", F.concat("features", F.array(F.lit(0.0)))).persist(StorageLevel.MEMORY_AND_DISK)
    top = _bucketed_top_k(users, items, k, T.DOT, False, "ext", vector_cost, seed)
    return top.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id"), "score")


# --- reference SQL (DuckDB) over the stored embeddings table ------------------------

FACTORS_CTE = """
factors AS (
  SELECT CASE WHEN vec_id % 2 = 0 THEN 'item' ELSE 'user' END AS side, vec_id // 2 AS id,
         CAST(embedding AS DOUBLE[]) AS features
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
),
items AS (SELECT id, features FROM factors WHERE side = 'item'),
users AS (SELECT id, features FROM factors WHERE side = 'user')
"""


def _cos(a: str, b: str) -> str:
    return (f"list_dot_product({a}, {b}) / nullif(sqrt(list_dot_product({a}, {a})) * "
            f"sqrt(list_dot_product({b}, {b})), 0)")


COSINE_SIMILARITIES_SQL = "WITH " + FACTORS_CTE + f""",
q AS (SELECT features AS qf FROM items WHERE id = {QUERY_ITEM})
SELECT id, {_cos('features', 'qf')} AS sim FROM items, q WHERE len(features) = len(qf)
"""

TOP_SIMILAR_WITH_SELF_SQL = "WITH " + FACTORS_CTE + f""",
q AS (SELECT features AS qf FROM items WHERE id = {QUERY_ITEM}),
sims AS (SELECT id, {_cos('features', 'qf')} AS sim FROM items, q WHERE len(features) = len(qf))
SELECT CAST(rank AS INTEGER) AS rank, id, sim
FROM (SELECT *, row_number() OVER (ORDER BY sim DESC NULLS LAST, id ASC) AS rank FROM sims)
WHERE rank <= {TOP_K}
"""

SIMILAR_ITEMS_EXACT_SQL = "WITH " + FACTORS_CTE + f""",
q AS (SELECT features AS qf FROM items WHERE id = {QUERY_ITEM}),
sims AS (SELECT id, {_cos('features', 'qf')} AS sim FROM items, q
         WHERE len(features) = len(qf) AND id <> {QUERY_ITEM}),
titles AS (SELECT DISTINCT item_id, title FROM catalog)
SELECT CAST(rank AS INTEGER) AS rank, id AS item_id, sim, title
FROM (SELECT *, row_number() OVER (ORDER BY sim DESC NULLS LAST, id ASC) AS rank FROM sims)
LEFT JOIN titles ON titles.item_id = id
WHERE rank <= {TOP_K}
"""

PREDICT_PAIRS_SQL = "WITH " + FACTORS_CTE + """,
reqs AS (SELECT DISTINCT request_id, user_id, item_id FROM rec_requests WHERE kind = 'predict')
SELECT r.request_id, r.user_id, r.item_id,
       CASE WHEN len(u.features) = len(i.features) THEN list_dot_product(u.features, i.features) END AS score
FROM reqs r LEFT JOIN users u ON u.id = r.user_id LEFT JOIN items i ON i.id = r.item_id
"""

RECOMMEND_FROM_FACTORS_SQL = "WITH " + FACTORS_CTE + f""",
scored AS (
  SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
  FROM users u JOIN items i ON len(u.features) = len(i.features)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, item_id ASC) AS rank
      FROM scored)
WHERE rank <= {TOP_K}
"""

ALL_ITEMS_SIMILAR_SQL = "WITH " + FACTORS_CTE + f""",
scored AS (
  SELECT a.id AS item_id, b.id AS other_id, {_cos('a.features', 'b.features')} AS sim
  FROM items a JOIN items b ON len(a.features) = len(b.features) AND a.id <> b.id
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_id, sim
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC NULLS LAST, other_id ASC) AS rank
      FROM scored)
WHERE rank <= {TOP_K}
"""

JOIN_ITEM_FACTORS_SQL = "WITH " + FACTORS_CTE + """
SELECT c.item_id, c.title, i.features
FROM (SELECT DISTINCT item_id, title FROM catalog) c JOIN items i ON i.id = c.item_id
"""

FACTOR_SUMMARY_SQL = "WITH " + FACTORS_CTE + """,
lens AS (SELECT side, len(features) AS l, COUNT(*) AS n FROM factors GROUP BY side, len(features)),
best AS (SELECT side, l FROM (SELECT *, row_number() OVER (PARTITION BY side ORDER BY n DESC, l DESC) AS r
                              FROM lens) WHERE r = 1),
cells AS (
  SELECT f.side, generate_subscripts(f.features, 1) - 1 AS dim, unnest(f.features) AS x
  FROM factors f JOIN best b ON f.side = b.side AND len(f.features) = b.l
)
SELECT side, CAST(dim AS INTEGER) AS dim, avg(x) AS mean, var_samp(x) AS variance, min(x) AS min, max(x) AS max,
       COUNT(*) FILTER (WHERE x <> 0) AS nnz, COUNT(*) AS count
FROM cells GROUP BY side, dim
"""
