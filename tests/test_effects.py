"""Film quality: the effects' optimality conditions, and ranks."""

from collections import defaultdict

import numpy as np

from marquee.operators.effects import REG, _dealt, _through_users, film_effects
from marquee.plans.ratings import LATEST_RATINGS_SQL, film_quality_ranking
from helpers import duck


def test_ranking_solves_the_joint_problem(spark, odd_dir):
    current = duck(odd_dir).sql(LATEST_RATINGS_SQL).fetchall()
    found = sorted(film_quality_ranking(spark, odd_dir).collect(), key=lambda r: r["rank"])
    mean = np.mean([r[2] for r in current])
    effect = {r["item_id"]: r["quality"] - mean for r in found}
    of_user, of_film = defaultdict(list), defaultdict(list)
    for user, film, rating, *_ in current:
        of_user[user].append(rating - mean - effect[film])
    generous = {user: sum(rest) / (len(rest) + REG) for user, rest in of_user.items()}
    for user, film, rating, *_ in current:
        of_film[film].append((rating - mean - generous[user], rating))
    assert set(of_film) == set(effect)
    for r in found:
        mine = of_film[r["item_id"]]
        assert r["n_ratings"] == len(mine) and abs(r["mean_rating"] - np.mean([x[1] for x in mine])) < 1e-9
        assert abs(effect[r["item_id"]] - sum(x[0] for x in mine) / (len(mine) + REG)) < 1e-6
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
    assert all(a["quality"] >= b["quality"] for a, b in zip(found, found[1:]))


def test_no_ratings_and_equal_ratings(spark):
    rows = spark.createDataFrame([(1, 1, 4.0), (2, 1, 4.0)], "user_id bigint, item_id bigint, rating double")
    assert film_effects(rows)[1].first()["effect"] == 0.0
    mean, films = film_effects(rows.where("false"))
    assert mean is None and films.count() == 0


def test_a_step_moves_sums_and_no_ratings(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = spark.range(60).selectExpr("id % 6 AS user_id", "id % 10 AS item_id")
        films = spark.range(10).selectExpr("id AS item_id", "double(id) AS step").localCheckpoint()
        step = _through_users(_dealt(pairs, "item_id", 9), _dealt(pairs, "user_id", 9), films, "step", REG)
        lines = step._jdf.queryExecution().executedPlan().toString().splitlines()
        scans = [i for i, line in enumerate(lines) if "InMemoryTableScan" in line]
        assert len(scans) == 2 and not any("Exchange" in line for i in scans for line in lines[i - 3:i])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
