"""Jobs around the rating model: fit, predict, recommend, find similar films, evaluate, cluster.

Every job trains on the current ratings (one per user and film, see
:mod:`marquee.sources.ratings`) with rank 50 and 10 iterations; the recommendation
jobs use lambda 0.01 and the clustering jobs 0.1.  A job fits the model once and
reuses its persisted factor tables for everything it answers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.vectors import dot, literal_vector
from marquee.operators import als as A
from marquee.operators import kmeans as K
from marquee.operators import similarity as S
from marquee.operators import splits as SP
from marquee.operators import topk as T
from marquee.operators.features import vector_stats
from marquee.operators.model_store import load_model
from marquee.operators.ranking import popularity_hits, ranking_measures
from marquee.operators.relational import attach_titles, busiest_key
from marquee.plans.clustering import KMEANS_ITERATIONS, KMEANS_RUNS, N_CENTRES, exemplar_report
from marquee.plans.splits import HOLDOUT_PRESETS, N_FOLDS
from marquee.sources.catalog import film_dimension, read_catalog, titles
from marquee.sources.ratings import latest_ratings, read_rating_log
from marquee.sources.requests import distinct_requests, read_requests
from marquee.sources.tables import read_table

TOP_K = 10
QUERY_ITEM = 7
CLUSTER_REG = 0.1
# Held out per user when ranked lists are judged, and the stars that show liking.
HELD_OUT_RANKS = (1, 10)
LIKED_STARS = 4


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(read_rating_log(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def _model(current: DataFrame, reg: float = A.REG, seed: int = 42) -> A.FactorModel:
    return A.fit_als(current, rank=A.RANK, iterations=A.ITERATIONS, reg=reg, seed=seed)


def _fitted(spark: SparkSession, data_dir: str, reg: float = A.REG, seed: int = 42) -> A.FactorModel:
    """The model of the current ratings, for jobs that need the ratings for nothing else."""
    current = _current(spark, data_dir)
    model = _model(current, reg, seed)
    current.unpersist()
    return model


def fit_als(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """User and film factor vectors (rank 50) of the current ratings, keyed by original ids."""
    return _fitted(spark, data_dir, seed=seed).side_table()


def predict_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """u.v for every 'predict' request; NULL when the user or film has no factors."""
    model = _fitted(spark, data_dir)
    reqs = distinct_requests(read_requests(spark, data_dir), "predict").select("request_id", "user_id", "item_id")
    return model.predict(reqs).select("request_id", "user_id", "item_id", "score")


def _best_films(users: DataFrame, model: A.FactorModel, k: int, seen: DataFrame | None = None) -> DataFrame:
    """The search over a model fitted here, whose vectors are single-precision numbers."""
    return T.block_top_k(T.single_precision(users), T.single_precision(model.item_factors), k, T.DOT, exclude_pairs=seen)


def _recommend(model: A.FactorModel, k: int, seen: DataFrame | None = None) -> DataFrame:
    top = _best_films(model.user_factors, model, k, seen)
    return top.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id"), "score")


def recommend_all_users(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Every user's k best-scored films, films already rated included."""
    return _recommend(_fitted(spark, data_dir), k)


def recommend_unseen_items(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Every user's k best-scored films among those the user has not rated."""
    current = _current(spark, data_dir)
    seen = current.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid"))
    return _recommend(_model(current), k, seen)


def recommend_for_user(spark: SparkSession, data_dir: str, user_id: int | None = None,
                       item_id: int = QUERY_ITEM, k: int = TOP_K) -> DataFrame:
    """One user's predicted rating of one film (rank 0) and their k best-scored films, with titles.

    Without ``user_id`` the user with the most current ratings is served.  An unknown
    user gives no rows.
    """
    current = _current(spark, data_dir)
    if user_id is None:
        user_id = busiest_key(current, "user_id")
    model = _model(current)
    u = S.vector_of(model.user_factors, user_id)
    if u is None:
        return spark.createDataFrame([], "rank int, item_id bigint, title string, score double")
    v = S.vector_of(model.item_factors, item_id)
    single = spark.range(1).select(
        F.lit(0).alias("rank"), F.lit(item_id).cast("bigint").alias("item_id"),
        (dot(literal_vector(u), literal_vector(v)) if v is not None else F.lit(None).cast("double")).alias("score"))
    best = S.top_scored(model.item_factors, u, k).select(
        F.col("rank").cast("int"), F.col("id").alias("item_id"), "score")
    rows = single.unionByName(best)
    return attach_titles(rows, titles(read_catalog(spark, data_dir))).select(
        F.col("rank").cast("int"), "item_id", "title", "score")


def similar_items_for_item(spark: SparkSession, data_dir: str, item_id: int = QUERY_ITEM,
                           k: int = TOP_K) -> DataFrame:
    """The k films whose factor vectors are most cosine-similar to a film's, with titles."""
    model = _fitted(spark, data_dir)
    q = S.vector_of(model.item_factors, item_id)
    if q is None:
        return spark.createDataFrame([], "rank int, item_id bigint, title string, sim double")
    top = S.top_similar(model.item_factors, q, k, exclude_id=item_id).withColumnRenamed("id", "item_id")
    return attach_titles(top, titles(read_catalog(spark, data_dir))).select(
        F.col("rank").cast("int"), "item_id", "title", "sim")


def serve_rec_requests(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Answer the whole request log from one model: the one published in ``model_dir``, or else a new fit.

    'predict': rank 0 with u.v (NULL when unknown).  'recommend': ranks 1..k of the
    user's best-scored films.  'similar': ranks 1..k of films by cosine, the film
    itself excluded.  A missing k means 10; repeated requests are answered once.
    """
    if model_dir:
        model = load_model(spark, model_dir)
        users, films = model.user_factors, model.item_factors
    else:
        model = _fitted(spark, data_dir)
        # A model fitted here has single-precision numbers; the search moves them as such.
        users, films = T.single_precision(model.user_factors), T.single_precision(model.item_factors)
    reqs = distinct_requests(read_requests(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    out_cols = ["request_id", "kind", "rank", "item_id", "score"]

    predicted = model.predict(reqs.where(F.col("kind") == "predict").select("request_id", "kind", "user_id", "item_id")) \
        .select("request_id", "kind", F.lit(0).alias("rank"), "item_id", "score")

    def ranked(kind: str, key: str, factors: DataFrame, measure: str, exclude_self: bool) -> DataFrame:
        asked = reqs.where(F.col("kind") == kind).where(F.col(key).isNotNull())
        k_max = asked.agg(F.max("k")).first()[0]
        if not k_max or k_max <= 0:
            return spark.createDataFrame([], "request_id bigint, kind string, rank int, item_id bigint, score double")
        queries = factors.join(asked.select(F.col(key).alias("id")).distinct(), "id", "left_semi")
        top = T.block_top_k(queries, films, int(k_max), measure, exclude_self=exclude_self)
        return (asked.select("request_id", "kind", F.col(key).alias("qid"), "k")
                .join(top, "qid")
                .where(F.col("rank") <= F.col("k"))
                .select("request_id", "kind", "rank", F.col("cid").alias("item_id"), "score"))

    recommended = ranked("recommend", "user_id", users, T.DOT, False)
    similar = ranked("similar", "item_id", films, T.COSINE, True)
    return (predicted.select(*out_cols)
            .unionByName(recommended.select(*out_cols))
            .unionByName(similar.select(*out_cols))
            .select("request_id", "kind", F.col("rank").cast("int"), "item_id", "score"))


def recommend_unseen_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every 'recommend' request with the user's best-scored films not yet rated.

    The serving counterpart of :func:`recommend_unseen_items`: only users named in
    requests are scored, and only their own current ratings are shipped as the
    exclusion list, so the work follows the request log rather than the user base.
    Ranks 1..k per request (a missing k means 10), ties by film id; an unknown user
    gets no rows; repeated requests are answered once.
    """
    current = _current(spark, data_dir)
    model = _model(current)
    asked = (distinct_requests(read_requests(spark, data_dir), "recommend")
             .where(F.col("user_id").isNotNull())
             .select("request_id", "user_id", "k")
             .persist(StorageLevel.MEMORY_AND_DISK))
    k_max = asked.agg(F.max("k")).first()[0]
    if not k_max or k_max <= 0:
        return spark.createDataFrame([], "request_id bigint, user_id bigint, rank int, item_id bigint, score double")
    users = asked.select(F.col("user_id").alias("id")).distinct()
    queries = model.user_factors.join(users, "id", "left_semi")
    seen = (current.join(users.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
            .select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid")))
    top = _best_films(queries, model, int(k_max), seen)
    return (asked.join(top.withColumnRenamed("qid", "user_id"), "user_id")
            .where(F.col("rank") <= F.col("k"))
            .select("request_id", "user_id", F.col("rank").cast("int"), F.col("cid").alias("item_id"), "score"))


# --- held-out evaluation -----------------------------------------------------------

def kfold_als_evaluation(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Held-out RMSE and MAE of a model fitted on the other folds, for each source-order fold."""
    current = _current(spark, data_dir)
    folded = SP.kfold_assign(current, k, "seq").persist(StorageLevel.MEMORY_AND_DISK)
    folded.count()
    current.unpersist()
    rows = []
    for f in range(1, k + 1):
        model = _model(folded.where(F.col("fold") != f))
        r = A.held_out_error(model, folded.where(F.col("fold") == f)).first()
        rows.append((f, r["n_test"], r["n_scored"], r["rmse"], r["mae"]))
        model.unpersist()
    folded.unpersist()
    return spark.createDataFrame(rows, "fold int, n_test bigint, n_scored bigint, rmse double, mae double")


def holdout_als_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE and MAE of a model fitted on each holdout preset's base side."""
    current = _current(spark, data_dir)
    rows = []
    for name, start, stop, cap in HOLDOUT_PRESETS:
        split = SP.holdout_assign(current, start, stop, cap).persist(StorageLevel.MEMORY_AND_DISK)
        model = _model(split.where(F.col("side") == "base"))
        r = A.held_out_error(model, split.where(F.col("side") == "test")).first()
        rows.append((name, r["n_test"], r["n_scored"], r["rmse"], r["mae"]))
        model.unpersist()
        split.unpersist()
    return spark.createDataFrame(rows, "split string, n_test bigint, n_scored bigint, rmse double, mae double")


def recommendation_ranking_evaluation(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """How many held-out films that users like stand in the model's top lists and in a plain popularity list.

    Each user's first ten ratings in source order are held out; both lists leave out the
    films that the user rated among the rest.  Measured over users with a held-out film they
    gave 4 or 5 stars and at least one rating left.
    """
    current = _current(spark, data_dir)
    split = SP.holdout_assign(current, *HELD_OUT_RANKS).persist(StorageLevel.MEMORY_AND_DISK)
    split.count()
    current.unpersist()
    base = split.where(F.col("side") == "base")
    seen = base.select("user_id", "item_id")
    liked = (split.where((F.col("side") == "test") & (F.col("rating") >= LIKED_STARS)).select("user_id", "item_id")
             .join(seen.select("user_id").distinct(), "user_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK))
    model = _model(base)
    judged = model.user_factors.join(liked.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    top = _best_films(judged, model, k, seen.toDF("qid", "cid"))
    model_hits = liked.join(top.select(F.col("qid").alias("user_id"), F.col("cid").alias("item_id"), "rank"), ["user_id", "item_id"])
    first, last = HELD_OUT_RANKS
    popular_hits = popularity_hits(seen, liked, k, most_liked=last - first + 1)
    rows = [ranking_measures(liked, hits, k).select(F.lit(method).alias("method"), "*")
            for method, hits in (("model", model_hits), ("popular", popular_hits))]
    return rows[0].unionByName(rows[1])


# --- clustering in factor space ------------------------------------------------------

def als_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side and factor dimension: count, mean and sample variance (clustering model, lambda 0.1)."""
    model = _fitted(spark, data_dir, reg=CLUSTER_REG)
    stats = vector_stats(model.side_table(), "features", by=["side"])
    return stats.select("side", "dim", F.col("count").cast("bigint"), "mean", "variance")


def _clustered(factors: DataFrame, seed: int = 42) -> DataFrame:
    centres = K.fit_kmeans(factors, N_CENTRES, KMEANS_ITERATIONS, KMEANS_RUNS, seed)
    return centres.assign(factors)


def item_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films clustered in factor space: per cluster the twenty listed films nearest the centre."""
    model = _fitted(spark, data_dir, reg=CLUSTER_REG)
    films = film_dimension(read_catalog(spark, data_dir), read_table(spark, data_dir, "genre_list"))
    return exemplar_report(_clustered(model.item_factors), films)


def user_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clustered in factor space: each user's cluster and squared distance to its centre."""
    model = _fitted(spark, data_dir, reg=CLUSTER_REG)
    return _clustered(model.user_factors).select(F.col("id").alias("user_id"), "cluster", "dist")
