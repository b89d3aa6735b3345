"""Ranked-list measures against plain Python counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.operators.ordering import value_index
from marquee.plans.recommend import recommendation_ranking_evaluation
from helpers import duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_popular_list_matches_a_plain_count(spark, data_root, folder):
    from marquee.plans.ratings import LATEST_RATINGS_SQL

    data_dir = f"{data_root}/{folder}"
    of_user = defaultdict(list)
    for user, film, rating, _, seq in duck(data_dir).sql(LATEST_RATINGS_SQL).fetchall():
        of_user[user].append((seq, film, rating))
    base, liked = {}, {}
    for user, mine in of_user.items():
        mine.sort()
        base[user] = {film for _, film, _ in mine[10:]}
        liked[user] = {film for _, film, rating in mine[:10] if rating >= 4}
    counts = Counter(film for films in base.values() for film in films)
    order = sorted(counts, key=lambda film: (-counts[film], film))
    measures = []
    for user in base:
        if base[user] and liked[user]:
            top = [film for film in order if film not in base[user]][:10]
            gains = [1 / math.log2(rank + 2) for rank, film in enumerate(top) if film in liked[user]]
            ideal = sum(1 / math.log2(rank + 2) for rank in range(min(10, len(liked[user]))))
            measures.append((len(gains) / 10, len(gains) / len(liked[user]), sum(gains) / ideal))
    found = {r["method"]: r for r in recommendation_ranking_evaluation(spark, data_dir).collect()}
    assert set(found) == {"model", "popular"} and {r["n_users"] for r in found.values()} == {len(measures)}
    for name, values in zip(("precision", "recall", "ndcg"), zip(*measures)):
        assert math.isclose(found["popular"][name], sum(values) / len(values), rel_tol=1e-9)
        assert 0 <= found["model"][name] <= 1


def test_values_are_numbered_in_code_point_order(spark):
    values = [chr(i) + str(i % 7) for i in range(40, 3000, 3)] + ["", "\U0001F600", "￿", None]
    df = spark.createDataFrame([(v,) for v in values * 2], "v string").repartition(7)
    found = sorted(value_index(df, "v").collect(), key=lambda r: r["idx"])
    assert [r["idx"] for r in found] == list(range(len(values) - 1))
    assert [r["v"] for r in found] == sorted(v for v in values if v is not None)
    assert value_index(df.where(F.lit(False)), "v").count() == 0
