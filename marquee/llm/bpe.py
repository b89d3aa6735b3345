"""Byte-level BPE encoding with a pair occurrence index, and decoding.

Within a partition, the pieces not seen before are laid out as one array of symbols.
An index maps the rank of each mergeable pair to all its positions.  Ranks are applied
in ascending order, each to all its positions at once, and the neighbours of every
merged pair enter the lists of the ranks they now form.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.corpus import grouped, read_documents, tokenizer_file

#: How byte-level BPE divides a text into pieces (the public pattern of such vocabularies).
WHITE = r"\p{White_Space}"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
NO_RANK = np.int64(1 << 40)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges and tokens of a byte-level BPE file in the format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens: dict[int, bytes] = {i: bytes(letters[c] for c in t) for t, i in ids.items()}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(ids[a] << 20) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.append(pairs[order], np.int64(1 << 60)), np.append(order, NO_RANK)
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.twins = np.array([a == b for a, b in merges])
        self.pair_of_rank = pairs

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; ``NO_RANK`` where none merges or a symbol is missing."""
        key = (left << 20) | right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces in order, and where those of each piece end."""
    lengths = np.array([len(p) + 1 for p in pieces], np.int64)
    starts = np.cumsum(lengths) - lengths
    symbols = vocabulary.byte_ids[np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)]
    symbols[starts + lengths - 1] = -1  # ends of pieces, which no pair spans
    size = len(symbols)
    after, before = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size - 1, dtype=np.int32)

    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def enter(positions: np.ndarray, ranks: np.ndarray) -> None:
        found = ranks < NO_RANK
        positions, ranks = positions[found], ranks[found]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank in index:
                index[rank].append(positions[a:b])
            else:
                index[rank] = [positions[a:b]]
                heapq.heappush(waiting, rank)

    enter(np.arange(size - 1, dtype=np.int32), vocabulary.rank(symbols[:-1], symbols[1:]))
    while waiting:
        rank = heapq.heappop(waiting)
        lists = index.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        left, right = divmod(int(vocabulary.pair_of_rank[rank]), 1 << 20)
        at = at[(symbols[at] == left) & (symbols[after[at]] == right)]  # others were merged away meanwhile
        if vocabulary.twins[rank] and len(at) > 1:
            at = np.unique(at)
            # In a run such as aaaa, every second pair merges, from the left.
            new_run = np.append(True, after[at[:-1]] != at[1:])
            nth = np.arange(len(at)) - np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[nth % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        following = after[gone]
        symbols[at], symbols[gone] = vocabulary.made[rank], -2
        after[at], before[following] = following, at
        previous = before[at]
        has = previous >= 0
        enter(np.concatenate([previous[has], at]), np.concatenate([
            vocabulary.rank(symbols[previous[has]], symbols[at[has]]), vocabulary.rank(symbols[at], symbols[following])]))

    kept = symbols >= 0
    ends = np.cumsum(kept)[starts + lengths - 1]
    return symbols[kept].astype("<u4"), ends


class Encoder:
    """Encodes texts; ids of words seen before come from a bounded cache."""

    CACHED = 600_000

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces: dict[str, bytes] = {t: np.array([i], "<u4").tobytes() for t, i in vocabulary.special.items()}
        self.spaced: dict[str, bytes] = {}  # by word: the ids of one space and the word
        names = "|".join(map(regex.escape, vocabulary.special))
        self.special = regex.compile(f"({names})") if names else None

    def _learn(self, words: set[str], spaced: bool) -> None:
        """Encode words that no piece extends beyond; ``spaced`` words follow one space."""
        new, flat, counts = list(words), [], []
        for w in new:
            found = [" " + w if spaced else w] if w.isalpha() else PIECES.findall(" " + w if spaced else w)
            flat += found
            counts.append(len(found))
        ids, ends = merge_pieces([p.encode() for p in flat], self.vocabulary)
        stops = np.append(0, ends)[np.cumsum(counts)].tolist()
        data = ids.tobytes()
        (self.spaced if spaced else self.pieces).update(
            (w, data[4 * a: 4 * b]) for w, a, b in zip(new, [0, *stops[:-1]], stops, strict=True))

    def _encode_uneven(self, text: str) -> bytes:
        """Any text: cut at special tokens, then into pieces."""
        parts = self.special.split(text) if self.special else [text]
        pieces = [p for i, part in enumerate(parts) for p in ([part] if i % 2 else PIECES.findall(part))]
        if new := {p for p in pieces if p not in self.pieces}:
            self._learn(new, False)
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.

        Where single spaces part the words, no piece crosses from one word to the next, so
        the ids are those of the words.  Other texts are cut by the pattern as a whole.
        """
        if len(self.spaced) + len(self.pieces) > self.CACHED:
            self.__init__(self.vocabulary)
        new: set[str] = set()
        firsts: set[str] = set()
        even = []
        for text in texts:
            first, *others = text.split(" ")
            unseen = [w for w in set(others) if w not in self.spaced and w not in new]
            good = not any(t in text for t in self.vocabulary.special) and not any(
                not w or w[0].isspace() or w[-1].isspace() for w in (first, *unseen))
            even.append(good)
            if good:
                new.update(unseen)
                if first not in self.pieces:
                    firsts.add(first)
        if new:
            self._learn(new, True)
        if firsts:
            self._learn(firsts, False)
        found = []
        for text, good in zip(texts, even, strict=True):
            if good:
                first, *others = text.split(" ")
                found.append(self.pieces[first] + b"".join(map(self.spaced.__getitem__, others)))
            else:
                found.append(self._encode_uneven(text))
        return [np.frombuffer(x, "<u4") for x in found]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """The encoder of this Python worker; the tasks it runs one after another share its words."""
    return Encoder(load_vocabulary(path))


def text_of(ids: np.ndarray, tokens: dict[int, bytes]) -> str:
    """What ids stand for; bytes that are no valid UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(df: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "token_ids",
                 decoded_col: str | None = None) -> DataFrame:
    """Add ``ids_col``, the token ids of each whole text, as the tokenizers library gives them.

    A null text counts as empty and has no ids.  Special tokens written in a text become
    their own ids.  Other columns pass through; one already called ``ids_col`` is replaced.
    With ``decoded_col``, the text that the ids stand for is added in the same step, as by
    ``decode_ids``.
    """
    df = df.drop(ids_col, *[decoded_col] if decoded_col else [])
    at = df.columns.index(text_col)
    added = [T.StructField(ids_col, T.ArrayType(T.IntegerType()))] + ([T.StructField(decoded_col, T.StringType())] if decoded_col else [])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary_path)
        for batch in batches:
            done = 0
            for some in grouped(t.as_py() or "" for t in batch.column(at)):
                ids = encoder.encode(some)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))]
                if decoded_col:
                    columns.append(pa.array([text_of(x, encoder.vocabulary.tokens) for x in ids], pa.string()))
                part = batch.slice(done, len(some))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*batch.schema.names, *[f.name for f in added]])
                done += len(some)

    return df.mapInArrow(encode, T.StructType([*df.schema.fields, *added]))


def decode_ids(df: DataFrame, vocabulary_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text that the ids stand for; null ids give an empty text.

    Bytes that are no valid UTF-8 become replacement characters, special tokens their names.
    """
    df = df.drop(text_col)
    at = df.columns.index(ids_col)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_vocabulary(vocabulary_path).tokens
        for batch in batches:
            ids = batch.column(at)
            texts = [text_of(x.values.to_numpy(zero_copy_only=False), tokens) if x.is_valid else "" for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text_col])

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField(text_col, T.StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded text."""
    path = vocabulary_path or tokenizer_file("byte_bpe_50k.json")
    return encode_texts(read_documents(spark, data_dir).select("doc_id", "text"), path, decoded_col="decoded").select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
