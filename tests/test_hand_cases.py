"""Small inputs with answers worked out by hand from the definitions."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.functions.vectors import literal_vector
from marquee.operators import features as feat
from marquee.operators import linear
from marquee.operators.ordering import contiguous_block, global_position
from marquee.operators.splits import holdout_assign, kfold_assign
from marquee.sources import pages as P
from marquee.sources import ratings as R


def _page_line(fields):
    return "\t".join(fields)


def test_page_line_parsing_strips_quotes_and_trailing_tabs(spark):
    # Made-up page lines for the test, including a header and a deliberately corrupted label.
    feats = ["0.5", "?", "-2"] + ["1"] * 19
    quoted = ['"u"', '"1"', '"{""a"":1}"', '"news"'] + [f'"{x}"' for x in feats] + ['"1"']
    lines = [(1, _page_line(quoted)), (2, _page_line(quoted) + "\t"),
             (3, "url\turlid\tboilerplate\talchemy_category" + "\tf" * 22 + "\tlabel"),
             (4, _page_line(quoted[:-1] + ['"n/a"'])),
             (5, _page_line([f.strip('"') for f in quoted]))]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    parsed = {r["line_id"]: r for r in P.parse_examples(df).collect()}
    assert sorted(parsed) == [1, 2, 5]
    for i in (1, 2, 5):
        assert parsed[i]["label"] == 1.0
        assert parsed[i]["category"] == "news"
        assert parsed[i]["features"][:3] == [0.5, 0.0, -2.0]
        assert len(parsed[i]["features"]) == 22
    bad = {r["line_id"]: r["reason"] for r in P.quarantined_lines(df).collect()}
    assert bad == {3: "bad_page_id", 4: "bad_label"}


def test_clamp_negatives(spark):
    df = spark.createDataFrame([([0.5, 0.0, -2.0],)], "features array<double>")
    assert feat.clamp_negative_features(df).first()["features"] == [0.5, 0.0, 0.0]


def test_category_index_and_one_hot(spark):
    df = spark.createDataFrame([("news", [7.0]), ("?", [1.0]), ("art", [2.0])], "category string, features array<double>")
    idx = feat.fit_category_index(df)
    assert sorted(map(tuple, idx.table.collect())) == [("?", 0), ("art", 1), ("news", 2)]
    encoded = {r["category"]: r["features"] for r in idx.one_hot(df).collect()}
    assert encoded["news"] == [0.0, 0.0, 1.0, 7.0]


def test_summary_and_standardize(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    stats = {r["dim"]: r for r in feat.vector_stats(df).collect()}
    assert stats[0]["mean"] == 2.0 and stats[0]["variance"] == 1.0
    assert stats[1]["mean"] == 5.0 and stats[1]["variance"] == 0.0
    scaled = sorted(r["features"] for r in feat.standardize(df).collect())
    assert scaled == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def _hard_predictions(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    return spark.createDataFrame(rows, "prediction double, label double")


GD_X = [[1.0, 2.0], [2.0, 0.5], [-1.0, -1.0], [-2.0, 1.0], [0.5, -3.0], [3.0, 1.0]]
GD_Y = [1.0, 1.0, 0.0, 0.0, 0.0, 1.0]


def test_gradient_descent_weights(spark):
    df = spark.createDataFrame(list(zip(GD_Y, GD_X)), "label double, features array<double>")
    w = linear.fit_logistic(df).weights
    assert w == pytest.approx([1.2871649945, 0.9480781735], abs=1e-9)
    w = linear.fit_svm(df, reg=0.01).weights
    assert w == pytest.approx([1.3607008987, 1.0405359814], abs=1e-9)


def test_contiguous_folds(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "seq bigint")
    folds = [r["fold"] for r in kfold_assign(df, 5, "seq").orderBy("seq").collect()]
    assert folds == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    df = spark.createDataFrame([(i,) for i in range(13)], "seq bigint")
    folds = [r["fold"] for r in kfold_assign(df, 5, "seq").orderBy("seq").collect()]
    assert folds == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5]


def test_global_position_across_many_ranges(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = global_position(df, "k", rows_per_range=37).orderBy("k").collect()
    assert [r["position"] for r in got] == list(range(1000))
    pos = F.col("position")
    blocks = [r["count"] for r in global_position(df, "k").select(contiguous_block(pos, 1000, 3).alias("b"))
              .groupBy("b").count().orderBy("b").select("count").collect()]
    assert blocks == [334, 333, 333]


def test_holdout_ranks_and_cap(spark):
    users = ["A", "B", "A", "A", "B", "B"]
    df = spark.createDataFrame([(u, i + 1, i + 1) for i, u in enumerate(users)],
                               "user_id string, item_id bigint, seq bigint")
    test_rows = sorted(r["seq"] for r in holdout_assign(df, 2, 3).where("side = 'test'").collect())
    assert test_rows == [3, 4, 5, 6]
    test_rows = sorted(r["seq"] for r in holdout_assign(df, 2, 3, max_test=3).where("side = 'test'").collect())
    assert test_rows == [3, 4, 5]


def test_latest_rating_rules(spark):
    rows = [
        (1, 10, 100, 4.0, 500), (1, 10, 100, 4.0, 500),   # a re-delivered copy
        (2, 10, 100, 2.0, 400),                            # late line, older ts: never wins
        (3, 10, 100, 6.0, 900),                            # invalid, newer: never wins
        (4, 10, 101, 3.0, None), (5, 10, 101, 5.0, 1),     # null ts is older than any ts
        (6, 10, 102, 1.0, 7), (7, 10, 102, 2.0, 7),        # equal ts: greater seq wins
        (8, None, 103, 5.0, 1), (9, 11, 104, 2.5, 1),
    ]
    log = spark.createDataFrame(rows, "seq bigint, user_id bigint, item_id bigint, rating double, ts bigint")
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["seq"]) for r in R.latest_ratings(log).collect()}
    assert got == {(10, 100): (4.0, 1), (10, 101): (5.0, 5), (10, 102): (2.0, 7)}
    report = {r["outcome"]: r["n_rows"] for r in R.quality_report(log).collect()}
    assert report == {"redelivered": 1, "missing_key": 1, "bad_rating": 2, "superseded": 3, "current": 3}
    counts = R.rating_counts(log).collect()
    assert [(r["user_id"], r["n_lines"], r["n_items"]) for r in counts] == [(10, 6, 3)]
    assert counts[0]["mean_current"] == pytest.approx(11.0 / 3)


def test_literal_vector_roundtrip(spark):
    got = spark.range(1).select(literal_vector([1.5, -2.0]).alias("v")).first()["v"]
    assert got == [1.5, -2.0]
    assert math.isclose(sum(got), -0.5)
