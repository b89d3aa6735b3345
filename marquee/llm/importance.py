"""Importance resampling: draw the documents whose words look most like a target text.

Runs of words are hashed into buckets, for the corpus and for the target texts.  A
document weighs as much as its buckets are more frequent in the target than in the
corpus, on average, and a random term turns the highest scores into a weighted draw
without replacement.

Separators are collapsed to single spaces, and an overlapped regular-expression scan
gives the spans of all runs, whose checksums are the buckets.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import keep, read_documents
from marquee.llm.decontamination import read_benchmark
from marquee.llm.totals import running_total

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
DRAW_PERCENT = 10
SEED = 2024
#: Texts that a task scans before it hands on their buckets.
ROWS_AT_ONCE = 500

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def run_patterns(longest: int) -> list[regex.Pattern]:
    """For each length, a pattern that matches a run of so many words where it starts and ends at spaces."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1)) for n in range(1, longest + 1)]


def run_buckets(spaced: bytes, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """The bucket of every run in words parted by single spaces, repeats included."""
    sums = [zlib.crc32(run[0]) for p in patterns for run in p.finditer(spaced, overlapped=True)]
    return (np.array(sums, np.int64) % buckets).astype(np.int32)


def hash_runs(df: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """``id, n_words, buckets`` of each row: one bucket for every run of up to ``longest`` words.

    Null texts, and those without a word, have no buckets.
    """
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = run_patterns(longest)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                ids, texts = (c.slice(start, ROWS_AT_ONCE) for c in batch.columns)
                words = [t.translate(PLAIN).split() for t in texts.to_pylist()]
                found = [run_buckets(b" ".join(w), patterns, buckets) for w in words]
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(map(len, words), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))],
                    names=["id", "n_words", "buckets"])

    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, buckets array<int>")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket; one number for each bucket reaches the driver."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in hashed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def add_weights(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id, n_words, n_features, weight``: the mean gain of a row's buckets, rounded down; 0 without any."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2)
            ends = found.offsets.to_numpy().astype(np.int64)
            sums = np.append(0, np.cumsum(gains[found.values.to_numpy()[: ends[-1]]]))
            n = np.diff(ends)
            weights = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), pa.array(weights)],
                                             names=["id", "n_words", "n_features", "weight"])

    kind = hashed.schema["id"].dataType.simpleString()
    return hashed.mapInArrow(weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(spark: SparkSession, df: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
             min_words: int = MIN_WORDS, draw_percent: int = DRAW_PERCENT, seed: int = SEED, id_col: str = "doc_id",
             text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Draw ``draw_percent`` of the rows with at least ``min_words`` words, the likeliest under the target first.

    Returns ``id, n_words, n_features, weight, score, rank`` for every row of ``df``; rows
    that are not drawn have no rank.  Equal scores rank by id, null ids last.  The random
    part of a score depends on ``seed`` and the id alone.  A null or empty text has no
    features and weight 0.  Without target texts, weights only reflect how rare a text's
    words are.  An empty table gives no rows.
    """
    hashed = keep(spark, hash_runs(df, longest, buckets, id_col, text_col))
    wanted = hash_runs(target.withColumn("no_id", F.lit(0)), longest, buckets, "no_id", target_col)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    scored = keep(spark, add_weights(hashed, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(share)))).withColumn("able", (F.col("n_words") >= min_words).cast("int")))
    n_drawn = (scored.agg(F.sum("able")).first()[0] or 0) * draw_percent // 100
    ranked = running_total(spark, scored, [F.col("able").desc(), F.col("score").desc(), F.col("id").asc_nulls_last(),
                                           F.col("n_features"), F.col("weight")], "able", "place")
    drawn = (F.col("able") == 1) & (F.col("place") <= n_drawn)
    return ranked.select("id", "n_words", "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts, with every document's weight and score."""
    drawn = resample(spark, read_documents(spark, data_dir), read_benchmark(spark, data_dir))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
