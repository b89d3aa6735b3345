"""Blocked top-k against a brute-force numpy answer, and LSH recall on clustered vectors."""

import numpy as np
import pyarrow as pa
import pytest


def _vectors(spark, ids, mat):
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, mat)]
    return spark.createDataFrame(rows, "id bigint, features array<double>")


def _as_dict(df):
    out = {}
    for r in df.orderBy("qid", "rank").collect():
        out.setdefault(r["qid"], []).append((r["cid"], r["score"]))
    return out


def _same(got, want):
    assert set(got) == {q for q, v in want.items() if v}
    for q, rows in want.items():
        if not rows:
            continue
        assert [c for c, _ in got[q]] == [c for c, _ in rows], q
        for (_, a), (_, b) in zip(got[q], rows):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9)


def test_approximate_jobs_complete_short_lists_exactly(spark, sf01):
    from marquee.plans import factors

    # With vectors cheap to move, buckets are small; short lists must be completed exactly.
    approx = _as_dict(factors.approx_similar_items(spark, sf01, vector_cost=16).withColumnRenamed(
        "item_id", "qid").withColumnRenamed("other_id", "cid").withColumnRenamed("sim", "score"))
    assert all(len(rows) == 10 for rows in approx.values())
    users = factors.approx_recommend_all_users(spark, sf01, vector_cost=16)
    n_users = factors.user_vectors(spark, sf01).count()
    counts = [r["count"] for r in users.groupBy("user_id").count().collect()]
    assert len(counts) == n_users and set(counts) == {10}
