"""Page text: word extraction, and the text classifier against a dense fit."""

import json
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.plans.classification import in_folds
from marquee.sources.pages import page_words


def test_words_of_a_line(spark):
    quoted = lambda text: '"http://a"\t"1"\t"' + text.replace('"', '""') + '"\t"x"'
    lines = [quoted(json.dumps({"title": 'Über "uns"', "body": "naïve-Test 2x ١٢ _a_"}, ensure_ascii=False)),
             quoted('{"title":null,"body":"Only\\tbody"}'), quoted('{"url":"no text"}'), quoted("{broken"), "a\tb", "",
             'http://a\t1\t{title:Unquoted,body:text}\tx']
    found = spark.createDataFrame(list(enumerate(lines)), "i int, line string").select("i", page_words(F.col("line"))).collect()
    assert dict(map(tuple, found)) == {
        0: ["über", "uns", "naïve", "test", "2x", "١٢", "a"], 1: ["only", "body"], 2: [], 3: [], 4: [], 5: [], 6: []}


@pytest.fixture(scope="module")
def pages():
    """Pages made up for these tests: some words speak for label 1."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(80):
        label = float(rng.random() < 0.5)
        words = [f"w{int(x)}" for x in rng.zipf(1.6, size=rng.integers(0, 30)) if x < 200] + ["good"] * int(label and rng.random() < 0.7)
        rows.append((i, label, rng.normal(size=3).tolist(), words))
    return rows


def dense_fit(train, test, reg=0.005):
    """Newton's method on dense arrays; probabilities of the test rows and the number of terms."""
    terms = sorted({w for *_, words in train for w in words})
    df = Counter(w for *_, words in train for w in set(words))

    def matrix(rows):
        x = np.zeros((len(rows), 3 + len(terms)))
        for i, (_, _, numbers, words) in enumerate(rows):
            counts = Counter(words)
            text = np.array([counts[t] * math.log((len(train) + 1) / (df[t] + 1)) for t in terms])
            x[i] = np.append(numbers, text / (np.linalg.norm(text) or 1))
        return x

    x, y = matrix(train), np.array([r[1] for r in train])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(y) + 2 * reg * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + 2 * reg * w)
    return 1 / (1 + np.exp(-matrix(test) @ w)), len(terms)


def test_folds_of_pages_ordered_in_small_ranges(spark, pages):
    df = spark.createDataFrame([(i, words) for i, _, _, words in reversed(pages)], "line_id bigint, words array<string>")
    folded = in_folds(df, 5, rows_per_range=7)
    assert {r["line_id"]: r["fold"] for r in folded.collect()} == {i: i // 16 + 1 for i in range(80)}
    folded.unpersist()
