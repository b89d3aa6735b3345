"""Token ids as packed binary segments, and reading them back.

Each id takes the fewest bits that hold the vocabulary.  Ids are packed in blocks of
1,024; a block always starts at a whole byte, and the header lists where, so numpy can
unpack any run of ids without touching the rest.  Segments travel as a binary column of
a Parquet table: Spark commits them whole, to any store it can write.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.corpus import grouped, keep, read_documents, tokenizer_file

MAGIC = 0x4B504449
BLOCK = 1024
HEADER = 4  # 32-bit numbers before the block offsets: magic, bits, number of ids, number of blocks
#: A segment is closed once it holds this many ids; a document is never divided.
SEGMENT_IDS = 1 << 20

SEGMENTS = ("part int, segment int, start_in_part bigint, n_ids bigint, doc_ids array<bigint>, "
            "n_tokens array<bigint>, payload binary")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids below ``2 ** bits`` (1 to 32 bits) into one segment."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(n_blocks * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    eights = padded.reshape(-1, 8)  # eight ids fill exactly `bits` bytes
    body = np.zeros((len(eights), bits), np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = eights[:, k] << np.uint64(shift)
        for byte in range(first, (k * bits + bits - 1) // 8 + 1):
            body[:, byte] |= (value & np.uint64(255)).astype(np.uint8)
            value >>= np.uint64(8)
    offsets = np.arange(n_blocks, dtype="<u4") * (BLOCK // 8 * bits)
    return np.array([MAGIC, bits, len(ids), n_blocks], "<u4").tobytes() + offsets.tobytes() + body.tobytes()


def unpack_ids(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids at [start, stop) of a segment, reading only the blocks that hold them."""
    magic, bits, n, n_blocks = (int(x) for x in np.frombuffer(segment, "<u4", HEADER))
    if magic != MAGIC:
        raise ValueError("not a segment of packed ids")
    start, stop = max(0, start), n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    offsets = np.frombuffer(segment, "<u4", n_blocks, 4 * HEADER)
    low, high = start // BLOCK, (stop - 1) // BLOCK
    size = (high - low + 1) * BLOCK // 8 * bits
    body = np.frombuffer(segment, np.uint8, size, 4 * (HEADER + n_blocks) + int(offsets[low])).reshape(-1, bits)
    out = np.zeros((len(body), 8), np.uint64)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        for j, byte in enumerate(range(first, (k * bits + bits - 1) // 8 + 1)):
            out[:, k] |= body[:, byte].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (out[:, k] >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - low * BLOCK: stop - low * BLOCK].astype(np.uint32)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, one distinct word at a time.

    A token never spans white space under such a tokenizer, so the ids of a text are those
    of its words in order.  Words seen before come from a bounded cache; new ones are
    encoded together, kept apart by a special token.
    """

    CACHED = 600_000

    def __init__(self, path: str, separator: str = "<|startoftext|>", word_end: str = "</w>"):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.separator, self.separator_id = separator, self.tokenizer.token_to_id(separator)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(word_end)]] = True
        self.seen: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _store(self, words: list[str], ids: np.ndarray, starts: list[int], stops: list[int]) -> None:
        data = ids.tobytes()
        self.seen.update((w, data[4 * a: 4 * b]) for w, a, b in zip(words, starts, stops, strict=True))

    def _learn(self, words: list[str]) -> None:
        letters = list({s for w in words if (s := w.rstrip(".,")).isalpha() and len(w) - len(s) < 2 and s not in self.seen})
        odd = [w for w in words if "<|" in w]  # may hold the separator itself
        mixed = [w for w in words if "<|" not in w and not (w.rstrip(".,").isalpha() and len(w) - len(w.rstrip(".,")) < 2)]
        mixed += [m for m in ".," if m not in self.seen]
        for i in range(0, len(letters), 5000):
            some = letters[i: i + 5000]
            ids = self._ids(" ".join(some))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):  # each word of letters was one piece
                self._store(some, ids, [0, *ends[:-1].tolist()], ends.tolist())
            else:
                mixed += some
        for i in range(0, len(mixed), 5000):
            some = mixed[i: i + 5000]
            ids = self._ids(f" {self.separator} ".join(some))
            ends = np.flatnonzero(ids == self.separator_id)
            self._store(some, ids, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)])
        self.seen.update((w, self._ids(w).tobytes()) for w in odd)
        # A full stop or comma after letters is a piece of its own.
        self.seen.update((w, self.seen[w[:-1]] + self.seen[w[-1]]) for w in words if w not in self.seen)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.seen) > self.CACHED:
            self.seen.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new: set[str] = set()
        for words in split:
            new |= set(words).difference(self.seen)
        if new:
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.seen.__getitem__, words)), "<u4") for words in split]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker; the tasks it runs one after another share its words."""
    return WordEncoder(path)


def _segments(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, bits: int) -> Iterator[pa.RecordBatch]:
    encoder, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("payload", pa.binary())])
    docs: list[int | None] = []
    held: list[np.ndarray] = []
    size = start = segment = 0

    def close() -> pa.RecordBatch:
        row = [part, segment, start, size, docs, [len(x) for x in held], pack_ids(np.concatenate(held), bits)]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    for batch in batches:
        ids = batch.column(0).to_pylist()
        done = 0
        texts = (t.as_py() or "" for t in batch.column(1))
        for some in grouped(texts, 4_000_000):
            for tokens in encoder.encode(some):
                docs.append(ids[done])
                done += 1
                held.append(np.append(tokens, np.uint32(end_id)).astype(np.uint32))
                size += len(held[-1])
                if size >= SEGMENT_IDS:
                    yield close()
                    start, segment, size, docs, held = start + size, segment + 1, 0, [], []
    if docs:
        yield close()


def pack_corpus(df: DataFrame, tokenizer: str, end_id: int, vocabulary: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Encode whole texts in ascending id order and pack their ids into segments.

    Every document ends with ``end_id``; a null or empty text is that id alone.  Equal ids
    keep their rows, side by side; a null id comes first.  An empty table gives no segment.
    """
    ordered = df.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text")).repartitionByRange(
        F.col("id")).sortWithinPartitions("id")
    bits = max(1, (vocabulary - 1).bit_length())
    return ordered.mapInArrow(lambda batches: _segments(batches, tokenizer, end_id, bits), SEGMENTS)


def read_packed(segments: DataFrame) -> DataFrame:
    """One row for each packed document: ``id, start`` (ids of all documents before it) and ``ids``."""
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["payload"])
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts, pa.int64()),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["id", "start", "ids"])

    placed = segments.join(F.broadcast(offsets), "part").select(  # one row for each written part
        "doc_ids", "n_tokens", "payload", (F.col("offset") + F.col("start_in_part")).alias("first"))
    return placed.mapInArrow(unpack, "id bigint, start bigint, ids binary")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents, read the segments back, and describe what they hold.

    ``ids`` comes back as little-endian 32-bit numbers, so the checksum is that of the column.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    segments = keep(spark, pack_corpus(read_documents(spark, data_dir), tokenizer, end_id=1, vocabulary=49408))
    return read_packed(segments).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
