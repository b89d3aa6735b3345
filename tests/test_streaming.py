"""Streams over chunked input, stopped and restarted, equal the batch answers."""

import os
import tempfile

from helpers import canon
from marquee.sources import ratings as R
from marquee.sources.factors import item_vectors, user_vectors
from marquee.sources.tables import read_table
from marquee.streaming import ratings as RS
from marquee.streaming import requests as QS
from marquee.streaming import state as ST


def _write_chunks(df, folder, n_chunks, start=0):
    """Write rows as separate files, one per chunk, in a shuffled arrival order."""
    for i, part in enumerate(df.randomSplit([1.0] * n_chunks, seed=17)):
        part.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"chunk_{start + i:03d}"))


def _flat_source(base):
    return os.path.join(base, "chunk_*")


def test_ratings_ingest_stream_survives_restart_and_replay(spark, odd_dir):
    log = read_table(spark, odd_dir, "rating_log")
    base = tempfile.mkdtemp(prefix="run-stream-")
    first, second = log.randomSplit([0.6, 0.4], seed=5)
    src = os.path.join(base, "src")
    _write_chunks(first, src, 3, 0)
    loc = {k: os.path.join(base, k) for k in ("table", "checkpoint", "quarantine")}
    RS.ingest_ratings_stream(spark, _flat_source(src), loc["table"], loc["checkpoint"], loc["quarantine"],
                             max_files_per_trigger=1)
    # Compact between runs: later batches must still override the snapshot.
    assert RS.compact_current_ratings(spark, loc["table"]) is not None
    # Restart with more arrivals, including re-delivered lines from the first part.
    _write_chunks(second.unionByName(first.limit(500)), src, 3, 3)
    RS.ingest_ratings_stream(spark, _flat_source(src), loc["table"], loc["checkpoint"], loc["quarantine"],
                             max_files_per_trigger=2)
    # A restart with nothing new changes nothing.
    RS.ingest_ratings_stream(spark, _flat_source(src), loc["table"], loc["checkpoint"], loc["quarantine"])
    got = canon(RS.read_current_ratings(spark, loc["table"]).select(
        "user_id", "item_id", "rating", "ts", "seq").collect())
    want = canon(R.latest_ratings(log).select("user_id", "item_id", "rating", "ts", "seq").collect())
    assert got == want
    quarantined = canon(RS.read_quarantine(spark, loc["quarantine"]).collect())
    assert quarantined == canon(R.quarantined_lines(log).select("seq", "reason").collect())


def test_film_counts_stream_counts_each_line_once(spark, odd_dir):
    log = read_table(spark, odd_dir, "rating_log")
    base = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(base, "src")
    _write_chunks(log, src, 4, 0)
    _write_chunks(log.limit(3000), src, 2, 4)  # re-delivered lines
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    RS.film_counts_stream(spark, _flat_source(src), table, ckpt, max_files_per_trigger=2)
    assert os.listdir(os.path.join(ckpt, "state")) == ["0"]  # de-duplication is the only state
    before = canon(RS.read_film_counts(spark, table).collect())
    RS.compact_film_counts(spark, table)
    assert canon(RS.read_film_counts(spark, table).collect()) == before
    _write_chunks(log.limit(2000), src, 1, 6)  # more re-delivered lines after the snapshot
    RS.film_counts_stream(spark, _flat_source(src), table, ckpt)
    got = canon(RS.read_film_counts(spark, table).collect())
    want = canon(R.film_rating_counts(R.valid_lines(log)).collect())
    # The de-duplication and count state went to the RocksDB store, recorded in the
    # checkpoint for restarts, and the session's own setting is back as it was.
    with open(os.path.join(ckpt, "offsets", "0")) as f:
        assert ST.ROCKSDB_PROVIDER in f.read()
    assert spark.conf.get(ST.PROVIDER_CONF, ST.DEFAULT_PROVIDER) == ST.DEFAULT_PROVIDER
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-9


def test_request_scoring_stream_answers_each_request_once(spark, odd_dir):
    reqs = read_table(spark, odd_dir, "rec_requests")
    base = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(base, "src")
    _write_chunks(reqs, src, 3, 0)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    users, items = user_vectors(spark, odd_dir), item_vectors(spark, odd_dir)
    QS.score_requests_stream(spark, _flat_source(src), users, items, out, ckpt, max_files_per_trigger=1)
    _write_chunks(reqs.limit(200), src, 1, 3)  # repeated requests after a restart
    QS.score_requests_stream(spark, _flat_source(src), users, items, out, ckpt)
    answers = QS.read_answers(spark, out)
    n_predict = reqs.where("kind = 'predict'").select("request_id").distinct().count()
    assert answers.count() == n_predict
    assert answers.select("request_id").distinct().count() == n_predict


def test_compaction_at_any_point_changes_no_answer(spark, odd_dir, monkeypatch):
    from marquee.streaming import changes

    log = read_table(spark, odd_dir, "rating_log").limit(20_000).cache()
    base = tempfile.mkdtemp(prefix="run-stream-")
    src, table = os.path.join(base, "src"), os.path.join(base, "table")
    ingest = lambda: RS.ingest_ratings_stream(spark, _flat_source(src), table, os.path.join(base, "checkpoint"),
                                              os.path.join(base, "quarantine"), max_files_per_trigger=1)
    current = lambda: canon(RS.read_current_ratings(spark, table).collect())
    early, late = log.randomSplit([0.5, 0.5], seed=3)
    assert RS.compact_current_ratings(spark, table) is None
    _write_chunks(early, src, 3)
    ingest()
    before = current()
    # A compaction that stopped midway leaves rows without a marker.
    early.select("user_id", "item_id", "rating", "ts", "seq").limit(9).write.parquet(f"{table}_snapshots/epoch=2/attempt=0")
    os.remove(f"{table}_snapshots/epoch=2/attempt=0/_SUCCESS")
    assert current() == before
    assert RS.compact_current_ratings(spark, table) == 2 and current() == before
    snapshots = os.listdir(f"{table}_snapshots/epoch=2")
    assert RS.compact_current_ratings(spark, table) == 2 and os.listdir(f"{table}_snapshots/epoch=2") == snapshots
    # Readers look at no batch that the snapshot covers.
    asked = []
    committed = changes._Folders.committed
    monkeypatch.setattr(changes._Folders, "committed", lambda self, e: asked.append((self._root, e)) or committed(self, e))
    current()
    assert {e for root, e in asked if root == table} == {3}
    # Later arrivals count; lines delivered again are dropped before they are written.
    _write_chunks(late.unionByName(early.limit(300)), src, 2, 3)
    ingest()
    assert current() == canon(R.latest_ratings(log).collect())
    written = spark.read.parquet(table)
    assert written.count() == written.select("seq").distinct().count()
    RS.compact_current_ratings(spark, table)
    assert current() == canon(R.latest_ratings(log).collect())


def test_late_lines_correct_past_charts(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    src, table = os.path.join(base, "src"), os.path.join(base, "table")
    monday = 1_704_067_200  # 1 January 2024
    schema = "seq bigint, user_id bigint, item_id bigint, rating double, ts bigint"

    def arrive(i, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/chunk_{i}")
        RS.weekly_raters_stream(spark, _flat_source(src), table, os.path.join(base, "checkpoint"))
        return {(str(r["week"]), r["rank"]): (r["item_id"], r["n_users"], r["previous_rank"]) for r in RS.read_weekly_charts(spark, table).collect()}

    week = 7 * 86_400
    lines = [(1, 1, 10, 4.0, monday), (2, 1, 11, 4.0, monday + week - 1), (3, 2, 11, 5.0, monday), (4, 1, 10, 4.0, monday + week),
             (5, 3, 10, 0.0, monday), (6, 3, 10, 4.0, None), (7, 1, 10, 3.0, monday + 5)]
    assert arrive(0, lines) == {("2024-01-01", 1): (11, 2, None), ("2024-01-01", 2): (10, 1, None), ("2024-01-08", 1): (10, 1, 2)}
    late = [(8, 4, 10, 5.0, monday), (9, 5, 10, 5.0, monday + 9), lines[0], (10, 9, 12, 1.0, monday - 1)]
    assert arrive(1, late) == {("2023-12-25", 1): (12, 1, None), ("2024-01-01", 1): (10, 3, None), ("2024-01-01", 2): (11, 2, None),
                               ("2024-01-08", 1): (10, 1, 1)}


def test_a_single_batch_or_snapshot_is_read_as_it_is(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    src, table = os.path.join(base, "src"), os.path.join(base, "table")
    rows = [(1, 1, 10, 4.0, 5), (2, 1, 10, 3.0, 6), (3, 2, 10, 5.0, 1)]

    def arrive(i, lines):
        spark.createDataFrame(lines, "seq bigint, user_id bigint, item_id bigint, rating double, ts bigint").coalesce(1).write.parquet(f"{src}/chunk_{i}")
        RS.ingest_ratings_stream(spark, _flat_source(src), table, os.path.join(base, "checkpoint"), os.path.join(base, "quarantine"))

    def current():
        found = RS.read_current_ratings(spark, table)
        return "Exchange" in found._jdf.queryExecution().executedPlan().toString(), sorted(map(tuple, found.collect()))

    arrive(0, rows)
    assert current() == (False, [(1, 10, 3.0, 6, 2), (2, 10, 5.0, 1, 3)])
    arrive(1, [(4, 2, 10, 1.0, 2)])
    assert current() == (True, [(1, 10, 3.0, 6, 2), (2, 10, 1.0, 2, 4)])
    RS.compact_current_ratings(spark, table)
    assert current() == (False, [(1, 10, 3.0, 6, 2), (2, 10, 1.0, 2, 4)])
