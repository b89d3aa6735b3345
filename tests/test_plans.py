"""Physical-plan properties that keep the jobs scalable, and split stability."""

import os

from pyspark.sql import functions as F

from marquee.operators.splits import holdout_assign, holdout_pairs, kfold_assign, sorted_copies, with_side
from marquee.plans import catalog, ratings
from marquee.sources import ratings as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf01):
    plan = _plan(R.read_rating_log(spark, sf01).where(F.col("user_id") == 7).select("item_id"))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,7)]" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan


def test_splits_do_not_depend_on_partitioning(spark, odd_dir):
    current = R.latest_ratings(R.read_rating_log(spark, odd_dir)).cache()
    shuffled = current.repartition(13, "item_id")
    for a, b in ((kfold_assign(current, 5), kfold_assign(shuffled, 5)),
                 (holdout_assign(current, 1, 10, 500), holdout_assign(shuffled, 1, 10, 500))):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    folds = kfold_assign(current, 5)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == current.count()
    sides = holdout_assign(current, 1, 10, 500)
    assert sides.where("side = 'test'").count() == 500
    per_user = sides.where("side = 'test'").groupBy("user_id").count().agg(F.max("count")).first()[0]
    assert per_user <= 10


def test_ratings_lookup_narrows_lines_before_the_current_rating_window(spark, sf01):
    plan = ratings.user_ratings_lookup(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    # In the plan tree a child prints below its parent: the semi join must feed the window.
    assert plan.index("Window [") < plan.index("Join LeftSemi")


def test_single_user_report_pushes_the_user_to_the_scan(spark, sf01):
    # Earlier jobs may have cached the current ratings, which would replace the scan.
    spark.catalog.clearCache()
    plan = _plan(ratings.user_rating_report(spark, sf01, user_id=7))
    assert "EqualTo(user_id,7)" in plan


def _ratings(spark, n):
    return spark.range(n).selectExpr("id AS seq", "id % 7 AS user_id", "id AS item_id", "double(id % 5 + 1) AS rating", "id AS ts")


def test_split_rows_are_copied_after_the_shuffle(spark):
    outputs = [F.struct(F.lit(f).alias("fold")) for f in range(3)]
    copies = sorted_copies(_ratings(spark, 50), outputs)
    plan = _plan(copies)
    assert 0 < plan.index("explode(") < plan.index("rangepartitioning(user_id")
    assert copies.count() == 150


def test_capped_holdout_does_not_shuffle_all_ratings(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = _ratings(spark, 70)
        capped = with_side(rows, holdout_pairs(rows, 1, 3, 10))
        assert "BroadcastHashJoin [user_id" in _plan(capped)
        assert "BroadcastHashJoin [user_id" not in _plan(with_side(rows, holdout_pairs(rows, 1, 3)))
        assert sorted(r["seq"] for r in capped.where("side = 'test'").collect()) == list(range(10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(R, "LINES_PER_TASK", 10)
    log = _ratings(spark, 195)
    plan = _plan(R.pair_line_counts(log))
    assert plan.count("Exchange") == 1 and ", 20), REPARTITION_BY_NUM" in plan
    assert {r["outcome"]: r["n_rows"] for r in R.quality_report(log.union(log.limit(4))).collect()} == {"current": 195, "redelivered": 4}
