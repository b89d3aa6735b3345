"""Scoring whole documents with a gated recurrent language model trained on the corpus.

Word counts over all training documents give the vocabulary and the probabilities of rare
words.  A small gated recurrent network predicts each next word in two steps: its class,
then the word within the class.  Every Spark task trains the network on its own share of
the documents by truncated backpropagation; the tasks' networks are averaged after each
round.  Scoring carries the state through a document from its first word to its end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import grouped, keep, read_documents

SMOOTHING = 0.1
#: Frequencies told apart when the most frequent words are cut off.
STEPS_PER_DOUBLING = 64
END = b"\n"  # no word holds white space
#: Words the network itself knows, words per output class, and words whose counts every task holds.
NETWORK_WORDS = 2047
CLASS_WORDS = 64
HEAD_WORDS = 100_000
EMBEDDED, HIDDEN = 16, 24
LANES, WINDOW = 256, 16
#: Windows grow up to this many steps while few lanes run, so that long documents don't end in many small ones.
LONGEST_WINDOW = 128
ROUNDS = 3
#: Steps scored at once.
SCORED_STEPS = 64
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_LOWER).split()


def _tokens(texts: list[str]) -> tuple[pa.ChunkedArray, np.ndarray]:
    """The words of all texts in turn, an end after each text, and where the next text begins."""
    parts = [pa.array([*split_words(t), END], pa.binary()) for t in texts]
    return pa.chunked_array(parts, pa.binary()), np.cumsum([len(p) for p in parts])


def _places(tokens: pa.ChunkedArray, words: pa.Array) -> np.ndarray:
    """Where each token stands among ``words``, from 1; 0 if it does not."""
    return pc.index_in(tokens, value_set=words).fill_null(-1).to_numpy() + 1


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over one text column; every text also counts one end, as the word ``END``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in grouped(t.as_py() or "" for t in batch.column(0)):
                found: Counter[bytes] = Counter()
                for text in some:
                    found.update(split_words(text))
                found[END] = len(some)
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Network:
    """A gated recurrent network with a class-factored softmax over ``n_words`` words.

    Word 0 is the rare word: it has a class of its own, so its probability is the class's.
    """

    def __init__(self, n_words: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.n_words, self.n_classes = n_words, 1 + -(-(n_words - 1) // CLASS_WORDS)
        shapes = {"embed": (n_words, EMBEDDED), "enter": (EMBEDDED, 3 * HIDDEN), "gate_bias": (3 * HIDDEN,), "recur": (HIDDEN, 3 * HIDDEN),
                  "classes": (HIDDEN, self.n_classes), "class_bias": (self.n_classes,),
                  "words": (self.n_classes, HIDDEN, CLASS_WORDS), "word_bias": (self.n_classes, CLASS_WORDS)}
        self.p = {k: (rng.normal(0, 0.1, s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
        members = np.arange(self.n_classes * CLASS_WORDS).reshape(self.n_classes, CLASS_WORDS) - CLASS_WORDS + 1
        self.p["word_bias"][(members < 1) | (members >= n_words)] = -1e4  # seats without a word
        self.speed = {k: np.full(s, 1e-4, np.float32) for k, s in shapes.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.p.values()])

    def load(self, flat: np.ndarray) -> Network:
        at = 0
        for k, x in self.p.items():
            self.p[k] = flat[at: at + x.size].reshape(x.shape).astype(np.float32)
            at += x.size
        return self

    def forward(self, tokens: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """States before each step's output, and what the way back needs.  ``fresh``: a document starts here."""
        p = self.p
        # The update gate, the reset gate and the new state lie in arrays of their own, one behind the other.  A gate
        # is 1 / (1 + exp(-x)), so what enters the gates is negated once, in the weights.
        sign = np.array([-1, -1, 1], np.float32)[:, None, None]
        recur, table = _in_three(p["recur"]) * sign, p["embed"] @ (_in_three(p["enter"]) * sign)
        table += _in_three(p["gate_bias"][None]) * sign
        states, before = np.empty((*tokens.shape, HIDDEN), np.float32), np.empty((*tokens.shape, HIDDEN), np.float32)
        given, inner = np.take(table, tokens, axis=1), np.empty((3, *tokens.shape, HIDDEN), np.float32)
        gates, (update, reset, new) = given[:2].swapaxes(0, 1), given
        steps = zip(~fresh[:, :, None], states, before, inner.swapaxes(0, 1), gates, update, reset, new, strict=True)
        for carried, state, last, product, gate, z, r, fill in steps:
            np.multiply(h, carried, out=last)
            np.matmul(last, recur, out=product)
            gate += product[:2]
            np.exp(gate, out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            fill += r * product[2]
            np.tanh(fill, out=fill)
            h = np.subtract(last, fill, out=state)
            h *= z
            h += fill
        return states, (before, update, reset, new, inner[2])

    @staticmethod
    def _softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log probability of each row's chosen column, and the exponentials with their sums; overwrites ``logits``."""
        picked = logits[np.arange(len(logits)), chosen]
        if logits.size and (logits.max() > 60 or picked.min() < -60):  # exponentials could leave single precision
            top = logits.max(axis=1, keepdims=True)
            logits -= top
            picked -= top[:, 0]
        e = np.exp(logits, out=logits)
        total = e @ np.ones(e.shape[1], e.dtype)
        return picked - np.log(total), e, total

    def outputs(self, states: np.ndarray, target: np.ndarray, learn: bool = False):
        """Natural log probability of each target; with ``learn``, also the gradients."""
        p = self.p
        kind = np.where(target > 0, (target - 1) // CLASS_WORDS + 1, 0)
        # Rows of one class side by side; those of the rare word, which come first, need no second step.
        order = _sorted_order(kind, self.n_classes)
        bounds = np.cumsum(np.bincount(kind, minlength=self.n_classes))
        n_rare, kind, seat = bounds[0], kind[order], (target[order] - 1) % CLASS_WORDS
        # A last column of ones takes the biases along in the products.
        given = np.ones((len(states), HIDDEN + 1), np.float32)
        np.take(states, order, axis=0, out=given[:, :-1])
        to_classes = np.vstack([p["classes"], p["class_bias"]])
        ordered, e, total = self._softmax(given @ to_classes, kind)
        if learn:
            e /= total[:, None]
            e[np.arange(len(e)), kind] -= 1
            to_class_grads, back = given.T @ e, e @ p["classes"].T
        to_words = np.concatenate([p["words"], p["word_bias"][:, None]], axis=1)
        parts = [(c, slice(bounds[c - 1], bounds[c])) for c in range(1, self.n_classes) if bounds[c] > bounds[c - 1]]
        logits = np.empty((len(order), CLASS_WORDS), np.float32)
        for c, part in parts:
            np.matmul(given[part], to_words[c], out=logits[part])
        within, e, total = self._softmax(logits[n_rare:], seat[n_rare:])
        ordered[n_rare:] += within
        score = np.empty_like(ordered)
        score[order] = ordered
        if not learn:
            return score
        e /= total[:, None]
        e[np.arange(len(e)), seat[n_rare:]] -= 1
        to_word_grads, from_words = np.zeros_like(to_words), np.ascontiguousarray(p["words"].swapaxes(1, 2))
        for c, part in parts:
            np.matmul(given[part].T, logits[part], out=to_word_grads[c])
            back[part] += logits[part] @ from_words[c]
        down = np.empty_like(back)
        down[order] = back
        return score, down, {"classes": to_class_grads[:-1], "class_bias": to_class_grads[-1],
                             "words": to_word_grads[:, :-1], "word_bias": to_word_grads[:, -1]}

    def learn(self, tokens: np.ndarray, fresh: np.ndarray, target: np.ndarray, h: np.ndarray, rate: float = 0.05) -> np.ndarray:
        """One step of truncated backpropagation over a window (steps x lanes); returns the state after it.

        Nothing is learned where ``target`` is negative, after the end of a lane.
        """
        H, p = HIDDEN, self.p
        states, (before, z, r, new, inner) = self.forward(tokens, fresh, h)
        real = np.flatnonzero(target.ravel() >= 0)
        if len(real) == target.size:
            _, back, grads = self.outputs(states.reshape(-1, H), target.ravel(), learn=True)
        else:
            _, learned, grads = self.outputs(states.reshape(-1, H)[real], target.ravel()[real], learn=True)
            back = np.zeros((target.size, H), np.float32)
            back[real] = learned
        back = back.reshape(states.shape)
        # What a change of the state means for the update gate, the new state and, through that, the reset gate.
        to_new = (1 - z) * (1 - new * new)
        into = np.empty((3, *tokens.shape, H), np.float32)
        np.multiply((before - new) * z, 1 - z, out=into[0])
        np.multiply(to_new * inner * r, 1 - r, out=into[1])
        np.multiply(to_new, r, out=into[2])
        down, back_recur = np.zeros_like(h), np.ascontiguousarray(_in_three(p["recur"]).swapaxes(1, 2))
        carried, starts = ~fresh[:, :, None], fresh.any(axis=1).tolist()
        for t in range(len(tokens) - 1, -1, -1):
            change, gate = back[t], into[:, t]
            change += down
            gate *= change
            down = np.add.reduce(gate @ back_recur, axis=0)
            down += change * z[t]
            if starts[t]:
                down *= carried[t]
        recur = before.reshape(-1, H).T @ into.reshape(3, -1, H)
        np.multiply(back, to_new, out=into[2])
        # The rest follows from the sums over each word's places.
        x = tokens.ravel()
        order = _sorted_order(x, self.n_words)
        ordered = x[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        words, by_word = ordered[first], np.add.reduceat(np.take(into.reshape(3, -1, H), order, axis=1), first, axis=1)
        embed = np.zeros_like(p["embed"])
        embed[words] = np.add.reduce(by_word @ _in_three(p["enter"]).swapaxes(1, 2), axis=0)
        grads |= {"recur": np.hstack(recur), "gate_bias": by_word.sum(axis=1).ravel(), "enter": np.hstack(p["embed"][words].T @ by_word), "embed": embed}
        for k, g in grads.items():
            g /= LANES  # every word weighs the same, however few lanes run
            self.speed[k] += g * g
            g *= rate
            g /= np.sqrt(self.speed[k])
            p[k] -= g
        return states[-1]


def _in_three(weights: np.ndarray) -> np.ndarray:
    """The columns for the update gate, the reset gate and the new state apart: 3 x rows x HIDDEN."""
    return np.ascontiguousarray(weights.reshape(len(weights), 3, HIDDEN).swapaxes(0, 1))


def _sorted_order(numbers: np.ndarray, below: int) -> np.ndarray:
    """Stable order of small numbers; numpy sorts 16-bit ones in linear time."""
    return np.argsort(numbers.astype(np.uint16) if below <= 2**16 else numbers, kind="stable")


def _lanes(docs: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents side by side: (previous word, document starts here, row of the document or -1), steps x lanes.

    Long documents are placed first, each in the lane that is shortest so far; lanes then
    stand longest first, so those still running are always the first ones.  Behind a lane's
    last document, words are -1.
    """
    ends = [(0, lane) for lane in range(min(lanes, len(docs)))]
    placed = []
    for i in sorted(range(len(docs)), key=lambda i: -len(docs[i])):
        at, lane = heappop(ends)
        placed.append((i, at, lane))
        heappush(ends, (at + len(docs[i]), lane))
    steps = max(at for at, _ in ends)
    seat = {lane: i for i, (_, lane) in enumerate(sorted(ends, reverse=True))}
    target = np.full((len(ends), steps), -1, np.int32)
    fresh, owner = np.ones((len(ends), steps), bool), np.full((len(ends), steps), -1, np.int32)
    for i, at, lane in placed:
        lane = seat[lane]
        stop = at + len(docs[i])
        target[lane, at:stop], owner[lane, at:stop] = docs[i], i
        fresh[lane, at + 1: stop] = False
    return np.ascontiguousarray(target.T), np.ascontiguousarray(fresh.T), np.ascontiguousarray(owner.T)


def _windows(owner: np.ndarray, size: int) -> Iterator[tuple[slice, slice]]:
    """(steps, lanes still running) of successive windows of ``size`` steps, or more while few lanes run."""
    t = 0
    while t < len(owner):
        running = int((owner[t] >= 0).sum())
        steps = max(size, min(LONGEST_WINDOW, size * LANES // running))
        yield slice(t, t + steps), slice(0, running)
        t += steps


def _shifted(target: np.ndarray, fresh: np.ndarray, end: int) -> np.ndarray:
    """The word before each one; a document begins after an end."""
    before = np.vstack([np.full((1, target.shape[1]), end, target.dtype), target[:-1]])
    return np.where(fresh, end, before)


def _train(batches: Iterable[pa.RecordBatch], start: np.ndarray, index: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    network = Network(len(index) + 1).load(start)
    words, numbers = pa.array(list(index), pa.binary()), np.array([0, *index.values()], np.int32)
    weight = 0
    for batch in batches:
        for some in grouped(t.as_py() or "" for t in batch.column(0)):
            tokens, ends = _tokens(some)
            target, fresh, owner = _lanes(np.split(numbers[_places(tokens, words)], ends[:-1]), LANES)
            given, h = _shifted(target, fresh, index[END]), np.zeros((target.shape[1], HIDDEN), np.float32)
            for cut in _windows(owner, WINDOW):
                h = network.learn(given[cut], fresh[cut], target[cut], h[cut[1]])
            weight += len(tokens)
    if weight:
        yield _model_row(network.flat() * np.float64(weight), weight)


def _model_row(total: np.ndarray, weight: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([weight], pa.int64())], names=["total", "weight"])


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, weight = None, 0
    for batch in batches:
        for x, w in zip(batch.column(0), batch.column(1), strict=True):
            value = np.frombuffer(x.as_py(), np.float64)
            total, weight = value if total is None else total + value, weight + w.as_py()
    if total is not None:
        yield _model_row(total, weight)


def train_network(spark: SparkSession, texts: DataFrame, index: dict[bytes, int], rounds: int = ROUNDS) -> np.ndarray:
    """Parameters of a network trained on the column ``text``; ``index`` numbers its words from 1.

    Every text takes part in one of the rounds, from its first word to its end.
    """
    model = Network(len(index) + 1).flat()
    words = spark.sparkContext.broadcast(index)  # at most NETWORK_WORDS words
    for round_ in range(rounds):
        start = spark.sparkContext.broadcast(model)
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_)
        models = keep(spark, share.mapInArrow(lambda b, s=start: _train(b, s.value, words.value), "total binary, weight bigint"))
        # Networks are added up in groups first, so the driver gets the square root of their number.
        groups = max(1, int(models.count() ** 0.5))
        sums = models.repartition(groups).mapInArrow(_add_up, "total binary, weight bigint").collect()
        if sums:
            model = sum(np.frombuffer(r["total"], np.float64) for r in sums) / sum(r["weight"] for r in sums)
    return model.astype(np.float32)


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """Up to ``most`` of the most frequent words with their counts, the most frequent first.

    The words are cut off at a frequency, which a small table of how many words there are of
    each order of magnitude tells, so that no other words reach the driver.
    """
    steps = F.floor(F.log2("n") * STEPS_PER_DOUBLING)
    lowest, total = None, 0
    for step, n in counts.groupBy(steps.alias("step")).count().orderBy(F.desc("step")).collect():
        total += n
        if total > most:
            break
        lowest = step
    if lowest is None:
        return []
    return sorted(((bytes(r["word"]), r["n"]) for r in counts.where(steps >= lowest).collect()), key=lambda w: (-w[1], w[0]))


def score_texts(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 likelihood of every whole text under the corpus's unigrams and under the network.

    Texts whose id has a checksum divisible by ten are held out from all learning.  Returns
    ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  A null or empty text
    is one end token.  Without training texts, every word is as likely as an unseen one.
    Rows should have distinct ids; a row with a null id is scored as if its rare words were unseen.
    """
    held_out = F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    rows = df.select(F.col(f"`{id_col}`").alias("id"), held_out.alias("held_out"), F.col(f"`{text_col}`").alias("text"))
    training = rows.where("not held_out").select("text")
    counts = keep(spark, count_words(training))
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_distinct += not n_all
    head = frequent_words(counts, HEAD_WORDS)
    known = dict(head)
    chosen = [END, *[w for w, _ in head[:NETWORK_WORDS] if w != END]][:NETWORK_WORDS]
    index = {w: i for i, w in enumerate(chosen, 1)}
    model = train_network(spark, training, index)
    rare_all, rare_distinct = n_all - sum(known.get(w, 0) for w in chosen), n_distinct - len(chosen)
    base_total = np.log10(n_all + SMOOTHING * (n_distinct + 1))
    rare_total = np.log10(rare_all + SMOOTHING * (rare_distinct + 1))
    # By place in the head: the count's log, and the word's number in the network.
    shared = spark.sparkContext.broadcast((
        pa.array([w for w, _ in head], pa.binary()), np.log10(np.array([1, *[n + SMOOTHING for _, n in head]])),
        np.array([0, *[index.get(w, 0) for w, _ in head]], np.int32), index[END], END in known, model, len(index) + 1))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, logs, numbers, end, end_is_frequent, flat, size = shared.value
        network = Network(size).load(flat)
        for batch in batches:
            done = 0
            for some in grouped(t.as_py() or "" for t in batch.column(2)):
                tokens, ends = _tokens(some)
                starts = np.append(0, ends[:-1])
                place = _places(tokens, frequent)
                number, log, outside = numbers[place], logs[place], place == 0
                if not end_is_frequent:
                    number[ends - 1] = end
                docs, n_tokens = np.split(number, ends[:-1]), ends - starts
                base, rare = np.add.reduceat(log, starts), np.add.reduceat(np.where(number == 0, log, 0), starts)
                n_rare, n_outside = (np.add.reduceat(x, starts, dtype=np.int64) for x in (number == 0, outside))
                words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_outside)), pa.int32()),
                                                 tokens.filter(pa.array(outside)).combine_chunks())
                target, fresh, owner = _lanes(docs, LANES)
                given, h = _shifted(target, fresh, end), np.zeros((target.shape[1], HIDDEN), np.float32)
                total = np.zeros(len(docs) + 1)
                for cut in _windows(owner, SCORED_STEPS):
                    states, _ = network.forward(given[cut], fresh[cut], h[cut[1]])
                    h = states[-1]
                    real = owner[cut].ravel() >= 0
                    logs_here = network.outputs(states.reshape(-1, HIDDEN)[real], target[cut].ravel()[real])
                    total += np.bincount(owner[cut].ravel()[real], logs_here, len(docs) + 1)
                part = batch.slice(done, len(some))
                done += len(some)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(n_tokens), pa.array(n_tokens - n_outside), pa.array(base - base_total * n_tokens),
                    pa.array(total[:-1] / np.log(10) + rare - rare_total * n_rare), words],
                    names=["id", "held_out", "n_tokens", "n_known", "base", "score", "words"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = keep(spark, rows.mapInArrow(score, (
        f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, words array<binary>")))
    # Words outside the head meet their counts in a join.
    weight = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    outside = scored.select("id", F.explode("words").alias("word")).join(counts, "word", "left").groupBy("id").agg(
        F.count("n").alias("more_known"), F.sum(weight).alias("more"),
        # The network itself scores the end of a text, however rare it is.
        F.sum(F.when(F.col("word") != F.lit(END), weight)).alias("more_scored"))
    return scored.join(outside, "id", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_scored", F.lit(0.0))).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 likelihoods of every document."""
    return score_texts(spark, read_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
