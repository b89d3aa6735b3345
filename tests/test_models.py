"""Invariants of the randomized models, on small seeded inputs the tests build."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import als as A
from marquee.operators.tree import fit_decision_tree, predict_tree


def test_dense_index_is_dense_and_keeps_64_bit_ids(spark):
    ids = [2**40 + 3 * i for i in range(500)] + [7, 7, None]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint").repartition(7)
    idx = A.dense_index(df, "user_id").collect()
    assert sorted(r["idx"] for r in idx) == list(range(501))
    assert {r["user_id"] for r in idx} == {i for i in ids if i is not None}


def test_als_recovers_a_planted_low_rank_matrix(spark):
    rng = np.random.default_rng(0)
    users, items = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    full = users @ items.T + 3.0
    cells = [(u, i) for u in range(60) for i in range(40)]
    rng.shuffle(cells)
    train, held = cells[:1800], cells[1800:]
    # Ids beyond 32 bits must come back unchanged.
    def uid(u):
        return 2**33 + u

    rows = [(uid(u), 10**10 + i, float(full[u, i])) for u, i in train]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    model = A.fit_als(ratings, rank=3, iterations=15, reg=0.01, seed=1)
    test = spark.createDataFrame([(uid(u), 10**10 + i, float(full[u, i])) for u, i in held],
                                 "user_id bigint, item_id bigint, rating double")
    err = A.held_out_error(model, test).first()
    assert err["n_scored"] == err["n_test"] == len(held)
    assert err["rmse"] < 0.3
    assert model.user_factors.agg(F.min("id")).first()[0] == 2**33


def test_tree_fits_a_threshold_rule(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(0, 1, size=(400, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    df = spark.createDataFrame([(float(a), [float(v) for v in b]) for a, b in zip(y, x)],
                               "label double, features array<double>")
    model = fit_decision_tree(df)
    assert model.depth <= 5
    acc = predict_tree(model, df).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.97


def test_als_frees_shuffle_files_while_it_fits(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    ratings = spark.range(400).selectExpr("id % 20 AS user_id", "id div 20 AS item_id", "1D + id % 5 AS rating").cache()
    ratings.count()
    before = tracker.shuffleStatuses().size()
    A.fit_als(ratings, rank=2, iterations=10)
    # Two shuffles an iteration would be 20.
    assert tracker.shuffleStatuses().size() - before <= 10
