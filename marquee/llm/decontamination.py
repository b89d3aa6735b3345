"""Benchmark decontamination by q-gram filtering and banded alignment.

A passage that holds a benchmark item with at most ``e`` edits shares at least
``m + 1 - q - q * e`` of its q-grams with it (``m``: the item's length), all on diagonals
that lie within ``e`` of each other.  Each task looks the q-grams of its texts up in a
table of the items', counts them in overlapping diagonal bands, and aligns only the bands
that reach that number.

Short items say too little for edits to prove anything; they must stand word for word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import keep, read_documents
from marquee.sources.tables import table_path

Q = 8
EDIT_SHARE = 0.05
#: Items with fewer characters are only found as they are, between word boundaries.
MIN_CHARS = 40
#: Characters of benchmark text that one pass holds in memory; more are searched in further passes.
PASS_CHARS = 8_000_000
SLOTS = 1 << 22
#: Characters of a text whose diagonals are counted together, so that repeated characters don't fill the memory.
SLICE_CHARS = 20_000


def _codes(text: str) -> np.ndarray:
    """Code points, with A-Z in lower case and white space as blanks."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def _plain(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the q-gram at each position, by doubling."""
    gram, width = codes, 1
    factor = np.uint32(0x9E3779B1)
    while width < Q:
        gram = (gram[:-width] * factor) ^ (gram[width:] + np.uint32(width)) if len(gram) > width else gram[:0]
        gram = gram ^ (gram >> np.uint32(15))
        factor = np.uint32((int(factor) * 0x85EBCA6B) & 0xFFFFFFFF | 1)
        width *= 2
    return gram


class Items:
    """Benchmark items, and a table from q-gram to its places in them."""

    def __init__(self, items: list[tuple[int, str]]):
        coded = [(i, _codes(t.strip())) for i, t in items if t]
        self.short = ahocorasick.Automaton()
        for i, c in coded:
            if 0 < len(c) < MIN_CHARS:
                t = _plain(c)
                self.short.add_word(t, [*self.short.get(t, []), (i, len(t))])
        self.short.make_automaton()
        kept = [(i, c) for i, c in coded if len(c) >= MIN_CHARS]
        self.ids, self.codes = [i for i, _ in kept], [c for _, c in kept]
        self.lengths = np.array([len(c) for c in self.codes], np.int64)
        # No more edits than leave at least a third of the q-grams whole.
        self.edits = np.minimum((self.lengths * EDIT_SHARE).astype(np.int64), (2 * (self.lengths + 1 - Q)) // (3 * Q))
        self.least = self.lengths + 1 - Q - Q * self.edits
        grams = [_grams(c) for c in self.codes]
        keys = np.concatenate(grams) if grams else np.zeros(0, np.uint32)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else item
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.place = keys[order], item[order], place[order]
        self.known = np.zeros(SLOTS, bool)
        self.known[self.keys & np.uint32(SLOTS - 1)] = True
        # A region of any item holds a window of the shortest region's length with this many shared q-grams.
        regions = self.lengths + self.edits
        self.window = int(regions.min()) if len(regions) else 0
        self.dense = int((-(-self.least // -(-regions // self.window))).min()) if len(regions) else 0
        self.longest = int(regions.max()) if len(regions) else 0

    def bands(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(item, first diagonals) of the bands that hold enough shared q-grams."""
        grams = _grams(codes)
        hits = np.flatnonzero(self.known[grams & np.uint32(SLOTS - 1)])
        if not len(self.ids) or len(hits) < self.dense:
            return
        # Hits that lie in a dense window, or near one.
        full = hits[self.dense - 1:] - hits[: len(hits) - self.dense + 1] < self.window
        middles = hits[: len(full)][full]
        if not len(middles):
            return
        near = np.searchsorted(middles, hits - self.longest) < np.searchsorted(middles, hits + self.longest, "right")
        hits = hits[near]
        # A band's hits lie within the longest region from its first diagonal on.
        reach = 2 * self.longest
        for start in range(-self.longest, len(codes), SLICE_CHARS):
            a, b = np.searchsorted(hits, [start, start + SLICE_CHARS + reach])
            if b > a:
                yield from self._count(grams, hits[a:b], start, start + SLICE_CHARS)

    def _count(self, grams: np.ndarray, hits: np.ndarray, start: int, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """The full bands whose first diagonal lies from ``start`` to below ``end``."""
        low, high = np.searchsorted(self.keys, grams[hits]), np.searchsorted(self.keys, grams[hits], "right")
        n = high - low
        entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item = self.item[entry]
        band = (np.repeat(hits, n) - self.place[entry] + self.longest) // (self.edits[item] + 1)
        # Bands are twice as wide as the spread that the edits allow, and overlap by half.
        found, counts = np.unique((item << 40) | band, return_counts=True)
        item, band = found >> 40, found & ((1 << 40) - 1)
        pairs = np.append((found[1:] == found[:-1] + 1) * counts[1:], 0) + counts
        alone = np.append(True, found[1:] != found[:-1] + 1) & (band > 0)  # a band that begins one step before its only hits
        item, band, counts = (np.concatenate(x) for x in ((item, item[alone]), (band, band[alone] - 1), (pairs, counts[alone])))
        first = band * (self.edits[item] + 1) - self.longest
        enough = (counts >= self.least[item]) & (first >= start) & (first < end)
        item, first = item[enough], first[enough]
        for i in np.unique(item).tolist():
            yield i, np.sort(first[item == i])

    def align(self, codes: np.ndarray, item: int, firsts: np.ndarray) -> list[tuple[int, int, int]]:
        """(edits, start, end) of the best alignment of an item in each band, where the budget allows one."""
        pattern, e = self.codes[item], int(self.edits[item])
        width = 4 * e + 3  # the band, and the budget on either side
        lows = firsts - e
        at = lows[:, None] + np.arange(len(pattern) + width)
        inside = (at >= 0) & (at < len(codes))
        windows = np.where(inside, codes[np.where(inside, at, 0)], np.uint32(0xFFFFFFFF))
        # Repeated characters give the same window again and again.
        _, some, which = np.unique(windows.view(f"V{4 * windows.shape[1]}").ravel(), return_index=True, return_inverse=True)
        text, steps = windows[some], np.arange(width)
        cost = np.zeros((len(some), width), np.int64)
        start = np.tile(steps, (len(some), 1))  # an alignment may start on any diagonal
        for i, c in enumerate(pattern):
            through = cost + (text[:, i: i + width] != c)
            skipped = np.pad(cost[:, 1:] + 1, ((0, 0), (0, 1)), constant_values=len(pattern))
            best = np.minimum(through, skipped)
            start = np.where(through <= skipped, start, np.pad(start[:, 1:], ((0, 0), (0, 1))))
            run = np.minimum.accumulate(best - steps, axis=1)
            source = np.maximum.accumulate(np.where(best - steps == run, steps, 0), axis=1)
            cost, start = run + steps, np.take_along_axis(start, source, 1)
        end = cost.argmin(axis=1)
        edits, begin = cost[np.arange(len(some)), end], start[np.arange(len(some)), end]
        return [(int(edits[w]), max(0, low + int(begin[w])), min(len(codes), low + len(pattern) + int(end[w])))
                for w, low in zip(which.tolist(), lows.tolist(), strict=True) if edits[w] <= e]

    def short_leaks(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, start, end, 0) of every short item that stands in the text between word boundaries."""
        if not len(self.short):
            return
        plain = _plain(codes)
        for last, ids in self.short.iter(plain):
            for i, length in ids:
                start, end = last + 1 - length, last + 1
                if not (start and plain[start - 1].isalnum() and plain[start].isalnum()) and not (
                        end < len(plain) and plain[end].isalnum() and plain[last].isalnum()):
                    yield i, start, end, 0

    def leaks(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of every leaked item, the best place of those that overlap."""
        codes = _codes(text)
        found: dict[int, list[tuple[int, int, int]]] = {}
        for item, firsts in self.bands(codes):
            found.setdefault(item, []).extend(self.align(codes, item, firsts))
        rows = list(self.short_leaks(codes))
        for item, hits in found.items():
            end = -1
            for edits, a, b in sorted(hits, key=lambda h: (h[1], h[0])):
                if a >= end:
                    rows.append((self.ids[item], a, b, edits))
                    end = b
        return rows


def find_leaks(spark: SparkSession, df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items found in the texts: ``id, item_id, start, end, edits``, in characters.

    The items are searched in passes of bounded size, each against all rows.  Null and
    blank items are left out; null and empty texts hold none.  Equal items and equal
    texts are each reported.  Without items, or without rows, the result is empty.
    """
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item_id bigint, start bigint, end bigint, edits int"

    def search(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)  # at most PASS_CHARS characters

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(shared.value)
            for batch in batches:
                found = [(doc, *leak) for doc, text in zip(batch.column(0), batch.column(1), strict=True) if text.is_valid
                         for leak in index.leaks(text.as_py())]
                if found:
                    ids, *others = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i.as_py() for i in ids], batch.schema.types[0]), *[pa.array(x, pa.int64()) for x in others[:3]],
                         pa.array(others[3], pa.int32())], names=["id", "item_id", "start", "end", "edits"])

        return rows.mapInArrow(run, schema)

    result = spark.createDataFrame([], schema)
    some, size = [], 0
    items = benchmark.select(F.col(f"`{item_col}`").cast("bigint"), F.col(f"`{item_text_col}`")).where(F.length(f"`{item_text_col}`") > 0)
    for item in items.toLocalIterator():
        some.append(tuple(item))
        size += len(item[1])
        if size >= PASS_CHARS:
            result = result.union(search(some))
            some, size = [], 0
    return result.union(search(some)) if some else result


def drop_leaked(spark: SparkSession, df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that hold no benchmark item.  Rows with a null id stay."""
    leaked = keep(spark, find_leaks(spark, df, benchmark, id_col, text_col).select(F.col("id").alias(id_col)).distinct())
    return df.join(leaked, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in df.columns])


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place."""
    return find_leaks(spark, read_documents(spark, data_dir), read_benchmark(spark, data_dir)).withColumnRenamed("id", "doc_id")
