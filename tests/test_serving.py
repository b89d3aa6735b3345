"""Serving between fits: user vectors for fixed film factors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.operators import als
from marquee.operators.foldin import fit_user_vectors
from marquee.operators.reasons import _block_reasons, top_reasons
from marquee.plans import recommend
from marquee.sources.ratings import latest_ratings, read_rating_log

REG = 0.01


@pytest.fixture(scope="module")
def made_up(spark):
    rng = np.random.default_rng(4)
    films = {i * 10**10: rng.normal(size=6) for i in range(40)}
    films[7] = films[10**10].copy()
    rows = [(u, i, float(rng.integers(1, 6))) for u in range(30) for i in films if rng.random() < 0.05 + u / 40]
    rows.append((99, 123, 5.0))  # a film without a vector
    return (rows, films, spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double"),
            spark.createDataFrame([(i, v.tolist()) for i, v in films.items()], "id bigint, features array<double>"))


def solved(rows, films, user):
    mine = [(films[i], r) for u, i, r in rows if u == user and i in films]
    v, r = np.stack([m[0] for m in mine]), np.array([m[1] for m in mine])
    return np.linalg.solve(v.T @ v + REG * len(r) * np.eye(v.shape[1]), v.T @ r)


@pytest.mark.parametrize("per_part", [1000, 7])
def test_vectors_match_a_solve_for_each_user(made_up, per_part):
    rows, films, ratings, factors = made_up
    found = {r["id"]: r for r in fit_user_vectors(ratings, factors, REG, ratings_per_part=per_part).collect()}
    assert set(found) == {u for u, i, _ in rows if i in films}
    for user, r in found.items():
        assert r["n"] == sum(u == user and i in films for u, i, _ in rows)
        assert np.allclose(r["features"], solved(rows, films, user), rtol=1e-9, atol=1e-9)


def test_one_users_change_moves_no_other_vector(made_up):
    _, _, ratings, factors = made_up
    changed = ratings.withColumn("rating", F.when(F.col("user_id") == 29, 6 - F.col("rating")).otherwise(F.col("rating")))
    before, after = ({r["id"]: r["features"] for r in fit_user_vectors(x, factors, REG).collect()} for x in (ratings, changed))
    assert {u for u in before if before[u] != after[u]} == {29}


@pytest.mark.parametrize("per_part", [1000, 7])
def test_reasons_are_what_a_score_loses_without_the_rating(spark, made_up, per_part):
    rows, films, ratings, factors = made_up
    lists = [(u, rank, i) for u in range(30) for rank, i in enumerate([2 * 10**10, 7, 39 * 10**10], 1)]
    found = top_reasons(ratings, factors, spark.createDataFrame(lists, "user_id bigint, rank int, item_id bigint"), REG, 3,
                        ratings_per_part=per_part).collect()
    mine = {}
    for r in sorted(found, key=lambda r: r["reason_rank"]):
        mine.setdefault((r["user_id"], r["rank"], r["item_id"]), []).append((r["reason_id"], r["rating"], r["contribution"]))
    for user, rank, item in lists:
        rated = [(i, r) for u, i, r in rows if u == user and i in films]
        if not rated:
            assert (user, rank, item) not in mine
            continue
        score = solved(rows, films, user) @ films[item]
        lost = []
        for i, r in rated:
            without = [(u, j, 0.0 if (u, j) == (user, i) else s) for u, j, s in rows]
            lost.append((round(score - solved(without, films, user) @ films[item], 9), i, r))
        assert np.isclose(sum(x for x, _, _ in lost), score)
        best = [(i, r, x) for x, i, r in sorted(lost, key=lambda t: (-t[0], t[1]))[:3] if x > 1e-9]
        reasons = mine.get((user, rank, item), [])
        assert [x[:2] for x in reasons] == [x[:2] for x in best]
        assert np.allclose([x[2] for x in reasons], [x[2] for x in best], atol=1e-8)


def test_reasons_use_film_vectors_where_they_lie():
    n = 100_000
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(np.random.default_rng(0).normal(size=n * 50)), 50).cast(pa.list_(pa.float64()))
    films = pa.table({"wanted_id": np.arange(n), "features": vectors})
    rows = pa.table({"user_id": [1, 1, 1], "item_id": [5, 70_000, 9], "rank": [0, 0, 1], "rating": [5.0, 3.0, None], "divided": [False] * 3})
    tracemalloc.start()
    found = _block_reasons(REG, 3)(rows, films)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found["reason_id"].to_pylist()) == [5, 70_000]
    assert peak < vectors.nbytes / 4


@pytest.fixture(scope="module")
def small_store(spark, tmp_path_factory):
    """A store with ratings and requests made up for these tests."""
    root = str(tmp_path_factory.mktemp("store"))
    ratings = [(seq, seq % 9, seq % 31, float(1 + seq % 5), seq) for seq in range(400)]
    spark.createDataFrame(ratings, "seq bigint, user_id bigint, item_id bigint, rating double, ts bigint").write.parquet(f"{root}/rating_log.parquet")
    requests = [(1, "recommend", 3, None, 4), (2, "similar", None, 5, None), (3, "predict", 3, 5, None)]
    spark.createDataFrame(requests, "request_id bigint, kind string, user_id bigint, item_id bigint, k int") \
        .withColumn("requested_at", F.lit(None).cast("timestamp")).write.parquet(f"{root}/rec_requests.parquet")
    return root


@pytest.fixture
def quick_fit(monkeypatch):
    """Vectors made up in place of a fit; lists what each fit is called with."""
    calls = []

    def fit(ratings, **_):
        calls.append(ratings)
        vectors = lambda col: ratings.select(F.col(col).alias("id")).distinct().withColumn(
            "features", F.array(F.lit(0.5), F.col("id").cast("double"))).persist()
        return als.FactorModel(vectors("user_id"), vectors("item_id"))

    monkeypatch.setattr(als, "fit_als", fit)
    return calls
