"""Exact removal of repeated byte strings, by merging Burrows-Wheeler transforms.

Every string of ``length`` bytes is assigned to an anchor, the smallest hash among the
short grams inside it.  Equal strings have equal anchors, so strings whose anchor occurs
once in the corpus cannot repeat.  Anchors travel packed, with digests of the stretch around
them; only stretches that agree with a different one on enough bytes beside the anchor
have their text sent to one task.  There they are dealt into shards, each with its own suffix order and transform.  The transforms are merged by refining how their rows interleave, one symbol a
round; after ``length`` rounds the rows that still stand together are the repeated strings.
An anchor with more different stretches than a task should hold has each of their strings
compared by digest instead, spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import md5
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import keep, read_documents

LENGTH = 100
GRAM = 24
PIECE = 1 << 20  # bytes of a text whose anchors are found together
PLACE_BITS = 20
#: Bytes of texts whose stretches are packed together.
DEALT_BYTES = 1 << 25
#: Bytes of stretches that a task holds in suffix order at once.
BATCH_BYTES = 100_000
#: Bytes of different stretches of one anchor that may go to one task.
ANCHOR_BYTES = 400_000
SHARDS = 4


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, its place, first start, last start) of each run of strings that share an anchor."""
    found = []
    window = length - GRAM + 1
    for offset in range(0, max(0, len(data) - length + 1), PIECE - length + 1):
        codes = np.frombuffer(data, np.uint8, min(PIECE, len(data) - offset), offset)
        gram, width, factor = codes.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
        for width in (1, 2, 4, 8):  # grams of 2, 4, 8 and 16 bytes
            gram = (gram[:-width] * np.uint64(factor)) ^ (gram[width:] + np.uint64(width))
            gram ^= gram >> np.uint64(29)
            factor = (factor * 0xBF58476D1CE4E5B9) & ((1 << 64) - 1) | 1
        gram = gram[: len(gram) - (GRAM - 16)] * np.uint64(factor) ^ gram[GRAM - 16:]
        gram = (gram ^ (gram >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        # The hash comes first, then the place, so the smallest is the first of equal ones.
        packed = (gram >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(gram), dtype=np.uint64)
        low, span = packed, 1
        while span * 2 <= window:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < window:
            low = np.minimum(low[: len(low) - (window - span)], low[window - span:])
        first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        last = np.append(first[1:], len(low)) - 1
        place = (low[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        found.append(((low[first] >> np.uint64(PLACE_BITS)).astype(np.int64), place + offset, first + offset, last + offset))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _suffix_order(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, suffix order, transform) of sorted stretches, each after an end mark 0; bytes count from 1."""
    text = np.frombuffer(b"\0".join([b"", *stretches]), np.uint8).astype(np.int64)
    starts = np.cumsum([0, *[len(s) + 1 for s in stretches[:-1]]])
    text += 1
    text[starts] = 0
    # End marks are told apart by their order, so no comparison runs on into the next stretch.
    rank = text + len(starts)
    rank[starts] = np.arange(len(starts))
    span, longest = 1, max(map(len, stretches)) + 1
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -span)
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        span *= 2
        if span > longest or rank[order[-1]] == len(rank) - 1:
            return text, order, text[order - 1]


def merge_transforms(transforms: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted suffixes of several shards: (shard of each merged row, group of each row).

    After each round the rows stand in the order of one more leading symbol, and rows of one
    group share all symbols so far.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    group = np.zeros(len(shard), np.int32)
    # Symbols are numbered by rank: few enough for one byte, they are sorted in one pass.
    ranks = np.cumsum(np.bincount(np.concatenate(transforms)) > 0) - 1
    narrow = [ranks[t].astype(np.uint8 if ranks[-1] < 256 else np.uint16) for t in transforms]
    symbol = np.concatenate(narrow)
    edge = np.diff(np.sort(symbol)) != 0  # the same in every round
    for _ in range(length):
        # The rows of a shard keep their order, so its transform is dealt out row by row.
        for k, transform in enumerate(narrow):
            symbol[np.flatnonzero(shard == k)] = transform
        order = np.argsort(symbol, kind="stable")
        shard, group = shard[order], group[order]
        group[1:] = np.cumsum(edge | (group[1:] != group[:-1]), dtype=np.int32)
        group[:1] = 0
    return shard, group


def repeated_strings(stretches: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, stretch, place) of every string of ``length`` bytes that occurs twice or more in sorted, distinct stretches."""
    deals = [range(i, len(stretches), SHARDS) for i in range(min(SHARDS, len(stretches)))]
    built = [_suffix_order([stretches[i] for i in deal]) for deal in deals]
    shard, group = merge_transforms([b[2] for b in built], length)
    owner, place = np.empty(len(shard), np.int64), np.empty(len(shard), np.int64)
    for k, (deal, (text, order, _)) in enumerate(zip(deals, built, strict=True)):
        starts = np.flatnonzero(text == 0)
        nth = np.searchsorted(starts, order, "right") - 1
        rows = shard == k
        owner[rows], place[rows] = np.array(deal)[nth], order - starts[nth] - 1
    sizes = np.array([len(s) for s in stretches])
    whole = (place >= 0) & (place + length <= sizes[owner])
    group, owner, place = group[whole], owner[whole], place[whole]
    again = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
    return group[again], owner[again], place[again]


def _alike(rows: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int, int, bytes]]:
    """The stretches that may share a string with another one.

    A string of ``length`` bytes reaches at least half of what the anchor leaves of it to one
    side of the anchor, so two stretches that share one agree on those bytes.
    """
    reach = (length - GRAM + 1) // 2
    sides = [(s[seat - reach: seat + GRAM] if seat >= reach else None, s[seat: seat + GRAM + reach]) for _, _, seat, s in rows]
    left, right = Counter(a for a, _ in sides if a), Counter(b for _, b in sides if len(b) == GRAM + reach)
    return [row for row, (a, b) in zip(rows, sides, strict=True) if left[a] > 1 or right[b] > 1]


def _removals(rows: list[tuple[int, int, int, bytes]], length: int) -> Iterator[pa.RecordBatch]:
    """Rows of whole anchors, as (doc, start, place of the anchor, stretch): the strings that stand earlier."""
    # One stretch may stand at several anchors; its earliest place counts.
    first: dict[bytes, tuple[int, int]] = {}
    out: list[tuple[int, int, int]] = []
    for doc, start, _, s in sorted(_alike(rows, length), key=lambda row: row[:2]):
        if s in first:
            out.append((doc, start, start + len(s)))
        else:
            first[s] = (doc, start)
    if first:
        distinct = sorted(first)
        group, owner, place = repeated_strings(distinct, length)
        at = np.array([first[s] for s in distinct])
        docs, starts = at[owner, 0], at[owner, 1] + place
        order = np.lexsort((starts, docs, group))
        later = order[1:][np.diff(group[order]) == 0]
        out += zip(docs[later].tolist(), starts[later].tolist(), (starts[later] + length).tolist(), strict=True)
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], names=["id", "start", "stop"])


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of whole numbers, byte by byte, so that leading zeros cost nothing once compressed."""
    return np.stack(columns).astype(np.int64).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()


def _unpack(blobs: list[bytes], n_columns: int) -> np.ndarray:
    parts = [np.frombuffer(blob, np.uint8).reshape(n_columns, 8, -1).transpose(0, 2, 1) for blob in blobs]
    return np.ascontiguousarray(np.concatenate(parts, axis=1)).view(np.int64)[..., 0]


def _ranges(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal runs that overlapping ranges cover; ``docs`` counts from 0."""
    if not len(docs):
        return docs, starts, stops
    span = int(stops.max()) + 1
    order = np.argsort(docs * span + starts)
    docs, starts, reach = docs[order], starts[order], np.maximum.accumulate((docs * span + stops)[order])
    new = np.flatnonzero(np.append(True, docs[1:] * span + starts[1:] > reach[:-1]))
    last = np.append(new[1:], len(docs)) - 1
    return docs[new], starts[new], reach[last] - docs[new] * span


def _later_copies(anchor: np.ndarray, digest: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(earliest, later) rows of equal stretches."""
    order = np.lexsort((start, doc, digest, anchor))
    again = np.append(False, (anchor[order][1:] == anchor[order][:-1]) & (digest[order][1:] == digest[order][:-1]))
    return order[~again], order[again]


def _stretches(ids: list[int], texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(anchor, digest, position of the text in id order, start, seat, size, left, right) of all stretches.

    ``left`` and ``right`` are short digests of the bytes beside the anchor, 0 where a stretch has too few.
    """
    reach = (length - GRAM + 1) // 2
    found = []
    for nth, at in enumerate(np.argsort(ids).tolist()):
        data = texts[at]
        key, place, first, last = anchors(data, length)
        stops = last + length
        digests = b"".join([md5(data[a:b]).digest()[:8] for a, b in zip(first.tolist(), stops.tolist())])
        sides = [((crc32(data[p - reach: p + GRAM]) & 0x7FFF) + 1 if p - a >= reach else 0,
                  (crc32(data[p: p + GRAM + reach]) & 0x7FFF) + 1 if b - p >= GRAM + reach else 0)
                 for p, a, b in zip(place.tolist(), first.tolist(), stops.tolist())]
        left, right = np.array(sides, np.int64).reshape(-1, 2).T
        found.append((key, np.frombuffer(digests, np.int64), np.full(len(key), nth), first, place - first, stops - first, left, right))
    return tuple(np.concatenate(x) for x in zip(*found))


def _dealt(ids: list[int], texts: list[bytes], length: int, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Some texts' stretches, packed for the bucket of their anchor; of equal ones only the earliest.

    The others repeat whatever the rest of the corpus holds, so their ranges are final and
    travel merged.  An anchor thus reaches its bucket once for each of its different
    stretches here, however often it occurs.
    """
    anchor, digest, nth, start, *rest = _stretches(ids, texts, length)
    known = np.sort(np.array(ids, np.int64))
    first, later = _later_copies(anchor, digest, nth, start)
    docs, starts, stops = _ranges(nth[later], start[later], start[later] + rest[1][later])
    first = np.sort(first)
    bucket = anchor[first] % n_buckets
    order = np.argsort(bucket, kind="stable")
    first, bucket = first[order], bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
    rows = [(int(bucket[a]), False, _pack([x[part] for x in (anchor, digest)] + [np.diff(known[nth[part]], prepend=0)]
                                          + [x[part] for x in (start, *rest)]))
            for a, part in zip(cuts, np.split(first, cuts[1:]))]
    if len(docs):
        rows.append((int(known[0] % n_buckets), True, _pack([known[docs], starts, stops])))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["bucket", "final", "data"])


def _compared(blobs: list[bytes], final: list[bytes], length: int) -> Iterator[pa.RecordBatch]:
    """A bucket's repeated ranges, and the stretches that may share a string with a different one.

    A string reaches at least half of what the anchor leaves of it to one side of the anchor, so
    two stretches that share one agree on the bytes on that side.  On a side where a stretch
    agrees with no other, only the bytes short of that half can matter, and the rest is cut off.
    """
    reach = (length - GRAM + 1) // 2
    out = []
    if final:
        doc, start, stop = _unpack(final, 3)
        out.append((np.full(len(doc), -1), doc, start, np.zeros(len(doc), np.int64), stop - start))
    if blobs:
        parts = [_unpack([blob], 8) for blob in blobs]
        for part in parts:
            part[2] = np.cumsum(part[2])
        anchor, digest, doc, start, seat, size, left, right = np.concatenate(parts, axis=1)
        first, later = _later_copies(anchor, digest, doc, start)
        out.append((np.full(len(later), -1), doc[later], start[later], seat[later], size[later]))
        several = np.append(False, anchor[first][1:] == anchor[first][:-1])
        first = first[several | np.append(several[1:], False)]
        agrees = []
        for side in (left[first], right[first]):
            _, group, n = np.unique(anchor[first] << 16 | side, return_inverse=True, return_counts=True)
            agrees.append((side > 0) & (n[group] > 1))
        at, size = seat[first], size[first]
        begin = np.where(agrees[0], 0, np.maximum(at - reach + 1, 0))
        end = np.where(agrees[1], size, np.minimum(at + GRAM + reach - 1, size))
        whole = end - begin >= length
        out.append(tuple(x[whole] for x in (anchor[first], doc[first], start[first] + begin, at - begin, end - begin)))
    columns = [np.concatenate(x) for x in zip(*out)]
    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                                     names=["anchor", "id", "start", "seat", "size"])


def find_repeats(spark: SparkSession, texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges ``id, start, stop`` of strings of ``length`` bytes that also start earlier.

    ``texts`` holds ``id`` and ``data`` (binary); earlier means a smaller id, or the same id and
    a smaller start.  Ranges may overlap and repeat.
    """
    n_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, size = [], [], 0
        for batch in batches:
            for doc, data in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc.as_py())
                held.append(data.as_py())
                size += len(held[-1])
                if size >= DEALT_BYTES:
                    yield from _dealt(ids, held, length, n_buckets)
                    ids, held, size = [], [], 0
        if ids:
            yield from _dealt(ids, held, length, n_buckets)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs, last = ([], []), None
        for batch in batches:
            for bucket, final, data in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if bucket != last and (blobs[0] or blobs[1]):
                    yield from _compared(*blobs, length)
                    blobs = ([], [])
                blobs[final].append(data)
                last = bucket
        if blobs[0] or blobs[1]:
            yield from _compared(*blobs, length)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, bytes]] = []
        size, last = 0, None
        for batch in batches:
            for key, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if size >= BATCH_BYTES and key != last:
                    yield from _removals(rows, length)
                    rows, size = [], 0
                rows.append(tuple(row))
                size, last = size + len(row[-1]), key
        if rows:
            yield from _removals(rows, length)

    packed = texts.mapInArrow(deal, "bucket bigint, final boolean, data binary")
    compared = keep(spark, packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        compare, "anchor bigint, id bigint, start int, seat int, size int"))
    copies = compared.where("anchor < 0").select(
        "id", F.col("start").cast("bigint"), (F.col("start") + F.col("size")).cast("bigint").alias("stop"))
    different = compared.where("anchor >= 0")
    crowds = keep(spark, different.groupBy("anchor").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > ANCHOR_BYTES).select("anchor"))
    # Each one's part is cut out where its text is, so that no row for a stretch carries the whole text.
    by_text = different.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "seat", "size")).alias("runs"))
    parts = F.expr("transform(runs, r -> struct(r.anchor, r.start, r.seat, substring(data, r.start + 1, r.size) as stretch))")
    stretches = keep(spark, texts.join(by_text, "id").select("id", F.explode(parts).alias("part")).select("part.anchor", "id", "part.start", "part.seat", "part.stretch"))
    merged = stretches.join(crowds, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        merge, "id bigint, start bigint, stop bigint")
    found = merged.union(copies)
    if crowds.isEmpty():
        return found
    digests = F.expr(f"transform(sequence(0, octet_length(stretch) - {length}), i -> unhex(md5(substring(stretch, i + 1, {length}))))")
    crowded = stretches.join(crowds, "anchor").select("id", "start", digests.alias("digests"))
    strings = keep(spark, crowded.select("id", F.col("start").cast("bigint").alias("from"), F.posexplode("digests").alias("at", "digest")).select(
        "id", (F.col("from") + F.col("at")).alias("start"), "digest"))
    firsts = keep(spark, strings.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    later = strings.join(firsts, "digest").where(F.struct("id", "start") != F.col("first"))
    return found.union(later.select("id", "start", (F.col("start") + length).alias("stop")))


def remove_repeats(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id, n_bytes, kept, n_removed, n_spans`` of every row: its bytes without those of repeated strings.

    Matches never cross rows and are judged on the input.  A null or empty text has no bytes
    and loses none; texts shorter than ``length`` stay whole, as do rows with a null id, which take no part in
    the search.  Ids must be distinct whole numbers.
    """
    data = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    rows = df.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), data.alias("data"))
    found = find_repeats(spark, rows.where("id is not null"), length)
    spans = found.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    joined = rows.join(spans, "id", "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                data = row["data"]
                kept, at, n = [], 0, 0
                for start, stop in sorted((r["start"], r["stop"]) for r in row["ranges"] or ()):
                    if start > at or not n:
                        kept.append(data[at:start])
                        n += 1
                    at = max(at, stop)
                kept.append(data[at:])
                out.append((row["id"], len(data), b"".join(kept), n))
            ids, sizes, kept, n = zip(*out, strict=True) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(n, pa.int64())],
                                             names=["id", "n_bytes", "kept", "n_spans"])

    result = joined.mapInArrow(cut, "id bigint, n_bytes bigint, kept binary, n_spans bigint")
    return result.select("id", "n_bytes", "kept", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier strings of 100 bytes, and a digest of the rest."""
    return remove_repeats(spark, read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
