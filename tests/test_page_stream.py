"""Arriving pages: the saved classifier against plain numpy, and a stop and restart."""

import os

import numpy as np

from marquee.plans.streams import classify_arriving_pages
from marquee.sources.pages import parse_examples, read_page_lines, split_lines
from marquee.streaming import pages as PS


def test_arriving_pages_match_plain_numpy(spark, sf01):
    lines = sorted(read_page_lines(spark, sf01).collect())
    cut = lines[4 * len(lines) // 5 - 1]["line_id"]
    train = parse_examples(read_page_lines(spark, sf01).where(f"line_id <= {cut}")).collect()
    later = parse_examples(read_page_lines(spark, sf01).where(f"line_id > {cut}"), labelled=False).collect()
    names = sorted({r["category"] for r in train})
    encode = lambda rows: np.array([[float(r["category"] == c) for c in names] + r["features"] for r in rows])
    x, y = encode(train), np.array([r["label"] for r in train])
    mean, dev = x.mean(axis=0), x.std(axis=0, ddof=1)
    scale = lambda x: np.where(dev == 0, 0.0, (x - mean) / np.where(dev == 0, 1, dev))
    w, x = np.zeros(x.shape[1]), scale(x)
    for t in range(1, 11):
        step = x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) / np.sqrt(t)
        w -= step
        if t > 1 and np.linalg.norm(step) < 1e-3 * max(np.linalg.norm(w), 1):
            break
    scores = 1 / (1 + np.exp(-scale(encode(later)) @ w))
    found = {r["line_id"]: r for r in classify_arriving_pages(spark, sf01).collect()}
    assert set(found) == {r["line_id"] for r in later} and len(later) > 20
    for r, score in zip(later, scores):
        assert found[r["line_id"]]["page_id"] == r["page_id"]
        assert abs(found[r["line_id"]]["score"] - score) < 1e-9 and found[r["line_id"]]["prediction"] == float(score > 0.5)


def test_labels_may_be_missing_and_restarts_repeat_nothing(spark, sf01, tmp_path):
    lines = read_page_lines(spark, sf01).cache()
    PS.train_page_classifier(parse_examples(lines.where("line_id <= 60"))).save(f"{tmp_path}/model")
    row = lines.where("line_id = 70").first()["line"].split("\t")
    # Made-up variants of one line: no label, another label, an unknown category, and a line cut short.
    variants = [row[:26], [*row[:26], '"maybe"'], [*row[:3], '"no such category"', *row[4:]], row[:9]]

    def arrive(i, some):
        spark.createDataFrame([(100 + i * 10 + k, "\t".join(v)) for k, v in enumerate(some)], "line_id bigint, line string") \
            .coalesce(1).write.parquet(f"{tmp_path}/src/part_{i}")
        PS.classify_pages_stream(spark, f"{tmp_path}/src/part_*", 60, f"{tmp_path}/model", f"{tmp_path}/table", f"{tmp_path}/bad",
                                 f"{tmp_path}/checkpoint")
        return {r["line_id"]: r["score"] for r in PS.read_classified_pages(spark, f"{tmp_path}/table").collect()}

    first = arrive(0, variants)
    assert set(first) == {100, 101, 102} and first[100] == first[101] != first[102]
    both = arrive(1, variants[:1])
    assert both == first | {110: first[100]}
    assert os.path.isdir(f"{tmp_path}/bad/epoch=0")
    assert parse_examples(split_lines(lines.where("line_id = 70"))).count() <= 1
