"""How text filters interact: what each removes, alone and after others, in every order.

Each text gets a mask with one bit for each filter that it fails.  The masks are counted
for each part of the corpus, and the counts answer every order of the filters at once.

One filter drops exact copies.  Its bit comes from compressed tries: texts are dealt to
ranges by prefixes that are only as long as it takes to tell crowded ranges apart, each
range's texts enter a trie whose terminals hold the smallest id, and every other row of
a terminal is a copy.  Each task first puts its own texts through a trie, so a text that
fills a third of the corpus travels once for each task and not once for each copy.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.corpus import keep, read_documents
from marquee.sources.tables import table_path

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << i for i in range(len(FILTERS)))

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
BAD_SYMBOLS = b"#$%&*|"

#: Bytes of text that one range should hold, and the most ranges that one run uses.
RANGE_BYTES = 32_000_000
MOST_RANGES = 50_000
SAMPLES_PER_RANGE = 10
#: Characters by which texts are told apart at first; crowded prefixes grow by the same factor.
PREFIX = 16
#: Bytes of text after which a trie is given up for a new one, once no text that begins alike can follow.
TRIE_BYTES = 48_000_000
SORTED_BYTES = 256


class Node:
    """An edge of a compressed trie with the node it leads to."""

    __slots__ = ("label", "edges", "smallest")

    def __init__(self, label: bytes):
        self.label, self.edges, self.smallest = label, {}, None


def shared_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class TextTrie:
    """A compressed trie of whole texts; where a text ends, the smallest id it was entered with."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def _end_of(self, text: bytes) -> Node:
        """The node where the text ends, made if it is new."""
        node, at = self.root, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                edge = node.edges[text[at]] = Node(text[at:])
                self.size += len(edge.label)
            elif not text.startswith(edge.label, at):
                n = shared_length(edge.label, text[at: at + len(edge.label)])
                upper, edge.label = Node(edge.label[:n]), edge.label[n:]
                upper.edges[edge.label[0]] = edge
                edge = node.edges[text[at]] = upper
            node, at = edge, at + len(edge.label)
        return node

    def enter(self, text: bytes, text_id: object) -> bool:
        """Enter a text; whether it is there with a smaller id already.  A null id is larger than any other."""
        node = self._end_of(text)
        if node.smallest is not None and (text_id is None or text_id > node.smallest):
            return True
        if text_id is not None:
            node.smallest = text_id
        return False


def failed_rules(text: bytes, n_chars: int) -> int:
    """The mask of the filters that look at one text alone."""
    words = text.split()
    return (SHORT * (len(words) < MIN_WORDS)
            | REPETITIVE * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
            | SHOUTING * (100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * n_chars)
            | SYMBOLS * (len(text) != len(text.translate(None, BAD_SYMBOLS))))


def range_starts(spark: SparkSession, texts: DataFrame, n_ranges: int, total: int) -> list[str]:
    """Prefixes that start up to ``n_ranges`` ranges of near-equal bytes, ascending.

    ``texts`` has one column ``text``, of ``total`` bytes.  Texts are drawn with a chance in
    proportion to their size.  Where so many of them begin alike that they would crowd a
    range, longer prefixes tell them apart.
    """
    if n_ranges < 2 or not total:
        return []
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    drawn = keep(spark, texts.where(draw < F.octet_length("text") * (SAMPLES_PER_RANGE * n_ranges / total)).distinct())
    counts: dict[str, int] = {}
    length, crowded = PREFIX, drawn
    while True:
        # At most one row for each text drawn, whose number the ranges bound.
        found = dict(crowded.groupBy(F.left("text", F.lit(length))).count().collect())
        again = [p for p, n in found.items() if n > SAMPLES_PER_RANGE and len(p) == length]
        counts |= {p: n for p, n in found.items() if p not in set(again)}
        if not again:
            break
        crowded = crowded.where(F.left("text", F.lit(length)).isin(again))
        length *= PREFIX
    starts, held, most = [], 0, max(1, sum(counts.values()) // n_ranges)
    for prefix in sorted(counts):
        if held >= most:
            starts.append(prefix)
            held = 0
        held += counts[prefix]
    return starts


def audit_texts(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                part_col: str = "source") -> DataFrame:
    """``id, part, mask`` of each row: the filters that its text fails, one bit each in the order of ``FILTERS``.

    A text is a copy when an equal text has a smaller id.  A null id is larger than any
    other; of rows with equal ids and texts, none is a copy of another.  A null text
    counts as empty and a null part as the empty string.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    docs = df.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                     text.alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = min(MOST_RANGES, max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // RANGE_BYTES))
    starts = [s.encode() for s in range_starts(spark, docs.select("text"), n_ranges, total)]
    fields = f"id {docs.schema['id'].dataType.simpleString()}, part string, mask int"

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Masks and ranges; the text goes along only where this task has met no copy with a smaller id."""
        trie = TextTrie()
        for batch in batches:
            if trie.size > TRIE_BYTES:
                trie = TextTrie()
            ids, parts, texts = batch.columns
            masks, ranges, open_rows = [], [], []
            for text_id, text, n_chars in zip(ids.to_pylist(), texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist(), strict=True):
                copy = trie.enter(text, text_id)
                masks.append(failed_rules(text, n_chars) | COPY * copy)
                ranges.append(len(ranges) % n_ranges if copy else bisect_right(starts, text))
                open_rows.append(not copy)
            yield pa.RecordBatch.from_arrays(
                [ids, parts, pa.array(masks, pa.int32()), pc.if_else(pa.array(open_rows), texts, None), pa.array(ranges, pa.int32())],
                names=["id", "part", "mask", "text", "range"])

    def find_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Complete the masks of a range's texts, which come by their first characters and then by id."""
        trie, last = TextTrie(), b""
        for batch in batches:
            ids, parts, masks, texts = batch.columns
            found = []
            for text_id, mask, text in zip(ids.to_pylist(), masks.to_pylist(), texts.cast(pa.binary()).to_pylist(), strict=True):
                if text is not None:
                    if trie.size > TRIE_BYTES and text[:SORTED_BYTES] != last:
                        trie = TextTrie()
                    last = text[:SORTED_BYTES]
                    mask |= COPY * trie.enter(text, text_id)
                found.append(mask)
            yield pa.RecordBatch.from_arrays([ids, parts, pa.array(found, pa.int32())], names=["id", "part", "mask"])

    judged = docs.mapInArrow(judge, f"{fields}, text string, range int")
    dealt = judged.repartitionById(n_ranges, F.col("range")).sortWithinPartitions(
        F.substring(F.col("text").cast("binary"), 1, SORTED_BYTES), F.col("id").asc_nulls_last())
    return dealt.select("id", "part", "mask", "text").mapInArrow(find_copies, fields)


def _fails(mask: Column, filters: Column) -> Column:
    return mask.bitwiseAND(filters) != 0


def audit_orders(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what the step's filter removes, and what it costs.

    ``masks`` has ``id, part, mask`` as from ``audit_texts``; ``labels`` has ``doc_id,
    quality, toxic``.  Of repeated labels the largest counts; null and missing ones count
    as 0.  Every part has a row for each order and step, zeros included; empty
    ``masks`` give no rows.
    """
    of = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = masks.join(of, "id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    # At most one entry for each mask, of which there are 32.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = parts.select("part", "masks", F.explode(orders).alias("filter_order")).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("before", "letter"))
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    earlier = F.left("filter_order", F.col("before"))
    steps = steps.select(
        "part", "masks", "filter_order", (F.col("before") + 1).alias("step"), "letter",
        sum((F.when(F.contains(earlier, F.lit(x)), b).otherwise(0) for x, b in bits.items()), F.lit(0)).alias("before"),
        sum((F.when(F.col("letter") == x, b).otherwise(0) for x, b in bits.items()), F.lit(0)).alias("bit"))

    def total(of: str, which: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("masks", lambda m: which(m["mask"])), F.lit(0).cast("bigint"), lambda acc, m: acc + m[of])

    before, this = F.col("before"), F.col("bit")
    removes = lambda mask: ~_fails(mask, before) & _fails(mask, this)
    counted = steps.select(
        "part", "filter_order", "step", "letter",
        total("n", lambda m: ~_fails(m, before.bitwiseOR(this))).alias("kept"),
        total("n", removes).alias("removed"),
        total("n", lambda m: _fails(m, before) & _fails(m, this)).alias("redundant"),
        total("n", lambda m: m == this).alias("unique_fails"),
        total("good", removes).alias("good_lost"),
        total("toxic", removes).alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by source."""
    masks = keep(spark, audit_texts(spark, read_documents(spark, data_dir)))
    return audit_orders(masks, spark.read.parquet(table_path(data_dir, "labels")))
