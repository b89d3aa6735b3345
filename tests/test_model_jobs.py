"""Laws of the randomized jobs (rating model, k-means, trees, approximate search) on real tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import classification, factors, recommend
from marquee.sources import ratings as R
from marquee.sources.tables import read_table


@pytest.fixture(scope="module")
def data(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def current(spark, data):
    return R.latest_ratings(R.read_rating_log(spark, data)).cache()


def _ranked(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r["rank"])
    return out


def test_fit_als_factors_are_finite_and_beat_film_means(spark, data, current):
    table = recommend.fit_als(spark, data).cache()
    users = {r["user_id"] for r in current.select("user_id").distinct().collect()}
    items = {r["item_id"] for r in current.select("item_id").distinct().collect()}
    got = table.collect()
    assert {r["id"] for r in got if r["side"] == "user"} == users
    assert {r["id"] for r in got if r["side"] == "item"} == items
    assert all(len(r["features"]) == 50 and all(math.isfinite(x) for x in r["features"]) for r in got)
    u = table.where("side = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    v = table.where("side = 'item'").select(F.col("id").alias("item_id"), F.col("features").alias("v"))
    pred = current.join(u, "user_id").join(v, "item_id").withColumn(
        "p", F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x))
    model_rmse = pred.select(F.sqrt(F.avg((F.col("p") - F.col("rating")) ** 2))).first()[0]
    means = current.groupBy("item_id").agg(F.avg("rating").alias("m"))
    base_rmse = current.join(means, "item_id").select(F.sqrt(F.avg((F.col("m") - F.col("rating")) ** 2))).first()[0]
    assert model_rmse < base_rmse


def test_recommend_all_users_laws(spark, data, current):
    n_items = current.select("item_id").distinct().count()
    rows = recommend.recommend_all_users(spark, data).collect()
    per_user = _ranked(rows, "user_id")
    assert len(per_user) == current.select("user_id").distinct().count()
    for recs in per_user.values():
        assert [r["rank"] for r in recs] == list(range(1, min(10, n_items) + 1))
        assert len({r["item_id"] for r in recs}) == len(recs)
        scores = [r["score"] for r in recs]
        assert scores == sorted(scores, reverse=True)


def test_recommend_unseen_items_never_pairs_a_user_with_a_rated_film(spark, data, current):
    rows = recommend.recommend_unseen_items(spark, data).collect()
    rated = {(r["user_id"], r["item_id"]) for r in current.select("user_id", "item_id").collect()}
    assert not any((r["user_id"], r["item_id"]) in rated for r in rows)
    n_items = current.select("item_id").distinct().count()
    n_rated = {r["user_id"]: r["count"] for r in current.groupBy("user_id").count().collect()}
    for user, recs in _ranked(rows, "user_id").items():
        assert len(recs) == min(10, n_items - n_rated[user])
        scores = [r["score"] for r in recs]
        assert scores == sorted(scores, reverse=True)


def test_factor_summary_and_clusters_of_the_rating_model(spark, data, current):
    summary = recommend.als_factor_summary(spark, data).collect()
    assert len(summary) == 100 and all(r["variance"] >= 0 for r in summary)
    n_users = current.select("user_id").distinct().count()
    assert {r["count"] for r in summary if r["side"] == "user"} == {n_users}
    users = recommend.user_cluster_report(spark, data).collect()
    assert len(users) == n_users and {r["cluster"] for r in users} <= set(range(5))
    smallest = sorted((min(r["user_id"] for r in users if r["cluster"] == c), c) for c in {r["cluster"] for r in users})
    assert [c for _, c in smallest] == sorted(c for _, c in smallest)
    report = recommend.item_cluster_report(spark, data).collect()
    for rows in _ranked(report, "cluster").values():
        assert len(rows) <= 20
        dists = [r["dist"] for r in rows]
        assert dists == sorted(dists)


def test_tree_and_model_comparison(spark, data):
    tree = classification.fit_decision_tree(spark, data).first()
    assert tree["depth"] <= 5 and 0 <= tree["accuracy"] <= 1
    rows = {r["model"]: r for r in classification.classifier_comparison(spark, data).collect()}
    assert set(rows) == {"logistic", "svm", "naive_bayes", "decision_tree"}
    svm = classification.svm_evaluation(spark, data).first()
    assert rows["svm"]["area_roc"] == pytest.approx(svm["area_roc"])
    nb = classification.naive_bayes_evaluation(spark, data).first()
    assert rows["naive_bayes"]["area_pr"] == pytest.approx(nb["area_pr"])
    assert 0 <= rows["decision_tree"]["area_roc"] <= 1


def test_approximate_search_meets_its_recall(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    exact = _ranked(factors.all_items_similar_exact(spark, data).collect(), "item_id")
    approx = _ranked(factors.approx_similar_items(spark, data).collect(), "item_id")
    shares = [len({r["other_id"] for r in approx.get(i, [])} & {r["other_id"] for r in rows}) / len(rows)
              for i, rows in exact.items() if len(rows) == 10]
    assert sum(shares) / len(shares) >= 0.9
    for rows in approx.values():
        assert len(rows) <= 10
        sims = [r["sim"] for r in rows]
        assert sims == sorted(sims, reverse=True)
    exact_u = _ranked(factors.recommend_from_factors(spark, data).collect(), "user_id")
    approx_u = _ranked(factors.approx_recommend_all_users(spark, data).collect(), "user_id")
    assert set(approx_u) == set(exact_u)
    shares = [len({r["item_id"] for r in approx_u[u]} & {r["item_id"] for r in rows}) / len(rows)
              for u, rows in exact_u.items()]
    assert sum(shares) / len(shares) >= 0.9
    items = {r["id"]: r["features"] for r in read_table(spark, data, "embeddings").select(
        F.shiftright("vec_id", 1).alias("id"), F.col("embedding").cast("array<double>").alias("features"))
        .where(F.col("vec_id") % 2 == 0).collect()}
    users = {r["id"]: r["features"] for r in read_table(spark, data, "embeddings").select(
        F.shiftright("vec_id", 1).alias("id"), F.col("embedding").cast("array<double>").alias("features"))
        .where(F.col("vec_id") % 2 == 1).collect()}
    for u, rows in approx_u.items():
        for r in rows:
            assert r["score"] == pytest.approx(sum(a * b for a, b in zip(users[u], items[r["item_id"]])), abs=1e-9)
