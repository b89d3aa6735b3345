"""Near-duplicate detection by SimHash fingerprints and deletion-variant signatures.

Fingerprints within ``most`` differing bits are found without comparing all of them.
A fingerprint is cut into few enough segments that, of two linked fingerprints, one
segment differs by at most one bit.  Every segment is indexed once for each of its bits,
with that bit left out; linked fingerprints then share a key, and sharing one is checked
against the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.corpus import keep, read_documents

BITS = 64
SHINGLE_WORDS = 4
MOST_BITS = 4
#: Fingerprints of one key that a task compares at once; larger keys are compared block by block.
BLOCK = 8192
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; zero for a text without words.

    Splitting bytes at ASCII white space gives the words; a bit is set when over half of
    the shingles' hashes have it.
    """
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts = np.append(0, ends[: n - 1]).tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)], "<u8")
    total = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i: i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` of every row; the fingerprint is a signed 64-bit number."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(compute, rows.schema["id"].dataType.simpleString().join(["id ", ", fingerprint bigint"]))


def _segments(most: int) -> list[tuple[int, int]]:
    """(first bit, width) of so few segments that one of them has at most one of ``most`` differing bits."""
    n = most // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _variants(most: int) -> list[int]:
    """Masks of the bits each variant keeps: its segment, less one bit."""
    return [(((1 << width) - 1) << first) & ~(1 << bit) for first, width in _segments(most) for bit in range(first, first + width)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _links_within(prints: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of one key that are near, without listing every pair.

    A search outwards from each fingerprint takes the near ones out of the rest, so a dense
    group of g costs g links.
    """
    rest = prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            x = frontier.pop()
            near = np.bitwise_count(rest ^ x) <= most
            if near.any():
                found = rest[near]
                yield np.full(len(found), x), found
                frontier.extend(found)
                rest = rest[~near]


def _compare(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by (variant, value, blocks); a key may span batches."""
    held_keys, held = np.zeros((0, 4), np.int64), np.zeros(0, np.uint64)

    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        starts = np.append(0, change)
        sizes = np.diff(np.append(starts, len(prints)))
        a, b = [], []
        small = np.repeat(sizes <= 16, sizes)
        for step in range(1, min(16, int(sizes.max()))):  # all pairs of a small key, by distance in the sort order
            i = np.flatnonzero(small[:-step] & (keys[step:] == keys[:-step]).all(axis=1))
            i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= most]
            a.append(prints[i])
            b.append(prints[i + step])
        for start, size in zip(starts[sizes > 16].tolist(), sizes[sizes > 16].tolist()):
            for x, y in _links_within(prints[start: start + size], most):
                a.append(x)
                b.append(y)
        if a and sum(map(len, a)):
            pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]).view(np.int64), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    for batch in batches:
        keys = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:4]], axis=1)
        keys = np.concatenate([held_keys, keys])
        prints = np.concatenate([held, batch.column(4).to_numpy().view(np.uint64)])
        last = np.flatnonzero((keys != keys[-1]).any(axis=1))
        whole = last[-1] + 1 if len(last) else 0
        held_keys, held = keys[whole:], prints[whole:]
        if whole:
            yield from links(keys[:whole], prints[:whole])
    if len(held):
        yield from links(held_keys, held)


def near_fingerprints(spark: SparkSession, prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``most`` differing bits.

    ``prints`` has one column of distinct fingerprints.  Two fingerprints that are near are
    connected by the links, though not always directly.
    """
    one = prints.toDF("f")
    # A variant's key holds at most twice the fingerprints of the fuller of the two segment values it joins.
    segments = one.select("f", F.posexplode(F.array(*[F.lit(_signed(((1 << w) - 1) << s)) for s, w in _segments(most)])).alias("s", "mask"))
    full = segments.groupBy("s", F.expr("f & mask").alias("value")).count().where(F.col("count") > BLOCK // 2)
    masks = [_signed(m) for m in _variants(most)]
    per_segment = [i for i, (_, w) in enumerate(_segments(most)) for _ in range(w)]
    table = spark.createDataFrame([(v, s, m) for v, (s, m) in enumerate(zip(per_segment, masks, strict=True))], "v int, s int, mask bigint")
    crowded = keep(spark, full.join(F.broadcast(table), "s").groupBy("v", F.expr("value & mask").alias("value")).agg(
        F.ceil(2 * F.max("count") / BLOCK).cast("int").alias("blocks")))
    keys = one.select("f", F.posexplode(F.array(*map(F.lit, masks))).alias("v", "mask")).select(
        "f", "v", F.expr("f & mask").alias("value"))
    if crowded.isEmpty():
        dealt = keys.select("v", "value", F.lit(0).alias("i"), F.lit(0).alias("j"), "f")
    else:
        # Each fingerprint of a crowded key joins its own block with every other block of the key.
        own = F.pmod(F.xxhash64("f"), F.col("blocks")).cast("int")
        dealt = keys.join(crowded, ["v", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
            "v", "value", "f", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
            "v", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "f")
    sorted_keys = dealt.repartition("v", "value", "i", "j").sortWithinPartitions("v", "value", "i", "j")
    return sorted_keys.mapInArrow(lambda batches: _compare(batches, most), "a bigint, b bigint").distinct()


def near_duplicates(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``id, fingerprint, component`` of every row: the smallest id that near fingerprints reach.

    Texts without words, null ones included, share the fingerprint zero and are linked like
    any others.  Rows with equal ids belong together; a row with a null id keeps a component
    of its group, or null in a group without ids.
    """
    prints = keep(spark, add_fingerprints(df, id_col, text_col, shingle_words))
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))  # equal fingerprints count once from here on
    firsts = keep(spark, firsts)
    groups = connected_components(spark, near_fingerprints(spark, firsts.select("fingerprint"), most))
    grouped = firsts.join(groups, firsts.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component"))
    named = keep(spark, grouped.join(smallest, "group").select("fingerprint", "component"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """The rows of ``df`` without those that have a near duplicate of smaller id.  Rows with a null id stay."""
    found = near_duplicates(spark, df, id_col, text_col, shingle_words, most)
    later = found.where("component < id").select(F.col("id").alias(id_col)).distinct()
    return df.join(later, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in df.columns])


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark, read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
