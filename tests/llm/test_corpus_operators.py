"""Corpus operators against brute-force versions, on small rows made up for these tests."""

import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import bpe, decontamination, language_model, licenses, lines, packing, quality, repeats, sharding, simhash

SCHEMA = "doc_id bigint, text string, words string, id string"  # the last two clash with names used inside


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(80)]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 150))) for _ in range(25)]
    texts = []
    for _ in range(70):
        text = rng.choice(base)
        if rng.random() < 0.5:
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(words) + text[at:]
        texts.append(text + rng.choice(["", "\nshared line", "\nReleased under the MIT License."]))
    return texts + [None, "", " \t\n", "a" * 350, "ab" * 200 + "x", "a" * 99, "one", "one", "x  y \n\n z", "<|endoftext|> tail",
                    "very long " * 5000, "\x00\x01" * 80, "don't STOP's  now ok \x1c q"]


@pytest.fixture(scope="module")
def rows():
    return [(3 * i, t, "clash", None) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_bytes_match_brute_force(spark, docs, rows):
    seen, expected = set(), {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i: i + 100] in seen:
                gone[i: i + 100] = b"\1" * 100
            seen.add(data[i: i + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[doc] = (len(data), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept)
    found = repeats.remove_repeats(spark, docs).select("id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == expected


def test_crowded_anchors_are_compared_string_by_string(spark, docs, monkeypatch):
    expected = sorted(repeats.remove_repeats(spark, docs).collect())
    merged = repeats._removals
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 500)

    def bounded(rows, length):
        by_anchor = Counter()
        for *_, seat, stretch in rows:
            by_anchor[stretch[seat: seat + repeats.GRAM]] += len(stretch)
        assert max(by_anchor.values()) <= 500
        return merged(rows, length)

    monkeypatch.setattr(repeats, "_removals", bounded)
    assert sorted(repeats.remove_repeats(spark, docs).collect()) == expected


def test_near_duplicate_components_match_brute_force(spark, docs, rows):
    def expected_print(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        shingles = [b" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {doc: expected_print(text) for doc, text, *_ in rows}
    component = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    component[a], changed = component[b], True
    found = simhash.near_duplicates(spark, docs).collect()
    assert {r["id"]: (r["fingerprint"] % (1 << 64), r["component"]) for r in found} == {d: (prints[d], component[d]) for d in prints}


def test_crowded_fingerprint_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(2)
    prints = sorted({0x1234567890ABCDEF ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(150)})
    prints = [p for p in prints if p < 1 << 63]
    df = spark.createDataFrame([(p,) for p in prints], "f bigint")
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in simhash.near_fingerprints(spark, df).collect():
        assert ((a ^ b) % (1 << 64)).bit_count() <= 4
        parent[root(a)] = root(b)
    assert all(root(a) == root(b) for a in prints for b in prints if (a ^ b).bit_count() <= 4)


def test_bpe_matches_the_tokenizers_library_and_round_trips(docs, rows):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    coded = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    for r in coded:
        ids = reference.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["decoded"] == (r["text"] or "") == reference.decode(ids, skip_special_tokens=False)
        assert r["words"] == "clash"
    assert len(coded) == len(rows)


def test_packed_ids_read_back(docs, rows):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    found = {r["id"]: r for r in packing.read_packed(packing.pack_corpus(docs, path, 1, 49408).cache()).collect()}
    start = 0
    for doc, text, *_ in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[doc]["start"] == start
        assert np.frombuffer(found[doc]["ids"], "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 3, 7, 8, 11, 16, 17, 31, 32])
def test_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 5000)
    segment = packing.pack_ids(ids, bits)
    assert (packing.unpack_ids(segment) == ids).all()
    assert (packing.unpack_ids(segment, 1000, 3001) == ids[1000:3001]).all()
    assert not len(packing.unpack_ids(packing.pack_ids(ids[:0], bits)))


@pytest.mark.parametrize("rows_per_range", [10, 1000])
def test_shards_have_near_equal_bytes_and_gapless_slots(spark, docs, rows, rows_per_range):
    found = sharding.assign_shards(spark, docs, 5, rows_per_range=rows_per_range).collect()
    assert sorted(r["id"] for r in found) == [r[0] for r in rows]
    text = {doc: (t or "").encode() for doc, t, *_ in rows}
    assert all(r["size"] == len(text[r["id"]]) + 16 and r["text_crc32"] == zlib.crc32(text[r["id"]]) for r in found)
    sizes = [sum(r["size"] for r in found if r["shard"] == k) for k in range(5)]
    largest = max(r["size"] for r in found)
    assert max(sizes) - min(sizes) <= 2 * largest
    for k in range(5):
        slots = sorted(r["slot"] for r in found if r["shard"] == k)
        assert slots == list(range(len(slots)))


def test_small_tables_are_cut_into_ranges_too(spark, monkeypatch):
    cuts, by_range = [], sharding._by_range
    monkeypatch.setattr(sharding, "_by_range", lambda rows, c: cuts.append(len(c)) or by_range(rows, c))
    df = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert sharding.assign_shards(spark, df, 8).count() == 1000
    assert cuts[-1] >= 7


def test_quality_counts_match_plain_python(docs, rows):
    for r in quality.measure_texts(docs).collect():
        q, text = r["quality"], r["text"] or ""
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        windows = list(zip(words, words[1:], words[2:]))
        counts = {w: windows.count(w) for w in set(windows)}
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"], q["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(full) - len(set(full))), text[:50]
        assert q["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (q["base_failed"] and q["kept"])


def test_good_texts_are_those_whose_verdict_is_good(docs):
    good = {r["doc_id"] for r in quality.measure_texts(docs).collect() if r["quality"]["kept"]}
    kept = quality.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == good


def test_license_phrases_and_templates(spark):
    df = spark.createDataFrame([
        (1, "Some words.\nReleased under the MIT License."), (2, "The Apache-License, MIT license"), (3, None), (4, "plain text of the day"),
        (5, "you can redistribute it and or modify it under the terms of the gnu general license")], "doc_id bigint, text string")
    found = {r["id"]: r for r in licenses.scan_licenses(spark, df).collect()}
    assert found[1][1:] == (7, 1, 5, 5, "mit", "mit", 1.0)
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"], found[2]["base_labels"]) == (2, 1, 3, "apache,mit")
    assert (found[3]["n_words"], found[3]["labels"], found[3]["score"], found[3]["first_word"]) == (0, "", 0.0, None)
    assert found[4]["labels"] == ""
    assert found[5]["base_labels"] == "" and found[5]["labels"] == "gpl" and 0.8 <= found[5]["score"] < 1


def test_license_labels_match_brute_force(spark):
    rng = random.Random(4)
    words_of = licenses._words
    notices = [text for _, text in licenses.TEMPLATES]
    texts = ["All guests have the same rights and some tables are reserved for them.", "ALL RIGHTS\nRESERVED", None]
    for _ in range(60):  # notices with words lost or moved, among others
        words = words_of(rng.choice(notices))
        for _ in range(rng.randint(0, 4)):
            words.pop(rng.randrange(len(words))) if len(words) > 2 else None
        if rng.random() < 0.3:
            rng.shuffle(words)
        texts.append(" ".join(rng.choices(["of", "day", "tree", "under"], k=rng.randint(0, 6)) + words))
    expected = []
    for text in texts:
        words, labels = words_of(text or ""), set()
        for label, notice in licenses.TEMPLATES:
            wanted = words_of(notice)
            if len(wanted) < licenses.SHORT_WORDS:
                found = f" {' '.join(wanted)} " in f" {' '.join(words)} "
            else:
                found = len(set(wanted) & set(words)) >= 0.8 * len(set(wanted))
            labels |= {label} if found else set()
        labels |= {label for phrase, label in licenses.PHRASES if f" {phrase} " in f" {' '.join(words)} "}
        expected.append(",".join(sorted(labels)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["id"]: r["labels"] for r in licenses.scan_licenses(spark, df).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    assert expected[:3] == ["", "rights-reserved", ""] and len(set(expected)) > 5


def test_wrapped_license_notices_are_found(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    narrow = "\n".join("some words before it Permission is hereby granted, free of charge, to any person obtaining a copy of this software".split())
    far = "all of it " + "word " * 60 + "\nrights " + "word " * 60 + "\nreserved"
    df = spark.createDataFrame([(1, bsd), (2, "word\n" * 25 + bsd), (3, narrow), (4, far)], "doc_id bigint, text string")
    assert {r["id"]: r["labels"] for r in licenses.scan_licenses(spark, df).collect()} == {1: "bsd", 2: "bsd", 3: "mit", 4: ""}


def test_recurring_line_templates_go_but_for_their_first_text(spark):
    rows = [(i, f"text number {'abcdefghijklmnop'[i]} alone\nPage {i} of 30 was made by user{i}\nlast {'qrstuvwxyzabcdef'[i]}") for i in range(16)]
    rows += [(100 + i, "copied text\nof two lines") for i in range(30)] + [(200, None), (201, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in lines.drop_recurring_lines(spark, df, count_col="gone").collect()}
    assert "Page 0" in found[0]["text"]
    assert all("Page" not in found[i]["text"] and found[i]["gone"] >= 1 for i in range(1, 16))
    assert all(found[100 + i]["text"] == "copied text\nof two lines" for i in range(30))
    assert found[200]["text"] is None and found[201]["text"] == ""


def test_lines_with_a_name_among_their_first_words_go(spark):
    names = ["".join(random.Random(i).choices("abcdefghijkl", k=7)) for i in range(25)]  # made up for the test
    rows = [(i, f"own {n[::-1]} text\nPosted by {n}\nWritten by {n} for the weekly city news letter") for i, n in enumerate(names)]
    found = lines.drop_recurring_lines(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), count_col="gone").collect()
    assert {r["doc_id"]: r["gone"] for r in found} == {i: 2 * (i > 0) for i in range(25)}


def test_long_lines_go_when_a_few_texts_share_them(spark):
    passage = "a passage of more than ten words that stands in only a few different texts"
    rows = [(i, f"own {'abc'[i]}\n{passage}\nshort one") for i in range(3)]
    rows += [(20 + i, f"pair {'ab'[i]}\nanother passage of more than ten words that two texts alone have in common") for i in range(2)]
    found = {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [i for i in found if passage in found[i]] == [0]
    assert all("short one" in found[i] for i in range(3)) and all("another passage" in found[20 + i] for i in range(2))


def test_unchanged_lines_go_with_their_numbers(spark):
    phone = "555-0100 555-0101"  # made up for the test
    rows = [(i, f"own {'abcdefghijkl'[i]}\n{phone}\n{i}7 {i}8") for i in range(12)]
    found = {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [i for i in found if phone in found[i]] == [0]
    assert all(f"{i}7 {i}8" in found[i] for i in range(12))


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(1)
    say = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [(i, say(25)) for i in range(12)]
    edited = items[3][1][:60] + "zz" + items[3][1][61:]
    docs = [(1, say(300) + " " + items[0][1].upper() + " " + say(90)), (2, say(400)), (3, edited), (4, items[5][1][:70]), (5, None), (6, "")]
    leaks = decontamination.find_leaks(
        spark, spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame([*items, (50, None), (51, "short")], "item_id bigint, text string")).collect()
    assert {(r["id"], r["item_id"]) for r in leaks} == {(1, 0), (3, 3)}  # "short" stands in no text
    whole = next(r for r in leaks if r["id"] == 1)
    assert docs[0][1][whole["start"]: whole["end"]].lower() == items[0][1] and whole["edits"] == 0


def fewest_edits(item, text):
    """Edits that turn the item into the best matching stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        before, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(before[j - 1] + (c != t), before[j] + 1, row[j - 1] + 1))
    return min(row)


def test_leaks_match_brute_force_edit_distance():
    rng = random.Random(3)
    say = lambda n: "".join(rng.choice("abcd ") for _ in range(n)).strip()
    items = [(i, say(rng.randint(45, 160))) for i in range(25)] + [(25, "-" * 60), (26, "ab" * 30)]
    index = decontamination.Items(items)
    n_near = 0
    for _ in range(60):
        i, item = rng.choice(items)
        letters = list(item)
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(letters))
            letters[at: at + rng.randint(0, 1)] = rng.choice(["", "x", "yz"[: rng.randint(0, 1)]])
        text = say(rng.randint(0, 90)) + "".join(letters) + say(rng.randint(0, 90))
        found = {r[0] for r in index.leaks(text)}
        plain = [(k, t.strip()) for k, t in items]
        expected = {k for (k, t), e in zip(plain, index.edits.tolist()) if fewest_edits(t, text) <= e}
        assert found == expected
        n_near += bool(expected)
    assert 10 < n_near < 60


def test_short_items_must_stand_word_for_word():
    index = decontamination.Items([(1, "What is 2 + 2?"), (2, "Paris"), (3, "is"), (4, "what is 2 + 2?")])
    leaks = lambda text: sorted((r[0], text[r[1]: r[2]]) for r in index.leaks(text))
    assert leaks("So:\twhat\nIS 2 + 2?") == [(1, "what\nIS 2 + 2?"), (3, "IS"), (4, "what\nIS 2 + 2?")]
    assert leaks("In paris, comparison and parish") == [(2, "paris")]
    assert leaks("") == []


def test_a_long_run_of_one_character_is_searched_in_seconds():
    index = decontamination.Items([(1, "see below " + "-" * 80), (2, "-" * 90), (3, "other words of a benchmark item that is not in the text")])
    began = time.monotonic()
    found = index.leaks("text see below " + "-" * 1_000_000)
    assert time.monotonic() - began < 60
    assert {r[0] for r in found} == {1, 2} and sum(r[0] == 2 for r in found) > 10_000


def test_network_learns_what_follows_what():
    # Made-up words in a ring, so that each one determines the next.
    rng = np.random.default_rng(0)
    network = language_model.Network(100)
    score = []
    for _ in range(300):
        words = (rng.integers(0, 90, 64) + np.arange(17)[:, None]) % 90 + 1
        fresh = np.zeros((16, 64), bool)
        fresh[0] = True
        start = np.zeros((64, language_model.HIDDEN), np.float32)
        states, _ = network.forward(words[:-1], fresh, start)
        score.append(network.outputs(states.reshape(-1, language_model.HIDDEN), words[1:].ravel()).mean())
        network.learn(words[:-1], fresh, words[1:], start)
    assert score[0] < -4 and score[-1] > -2.5


def test_network_learns_every_word_with_the_state_carried_on(monkeypatch):
    seen, states = Counter(), []
    learn = language_model.Network.learn

    def watched(self, tokens, fresh, target, h):
        if states:
            assert np.array_equal(h, states[-1][: len(h)])
        seen.update(target.ravel().tolist())
        states.append(learn(self, tokens, fresh, target, h))
        return states[-1]

    monkeypatch.setattr(language_model.Network, "learn", watched)
    index = {language_model.END: 1} | {f"w{i}".encode(): i + 2 for i in range(200)}
    texts = [" ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(90))]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    assert list(language_model._train([batch], language_model.Network(len(index) + 1).flat(), index))
    assert len(states) > 1 and all(seen[i + 2] == (2 if i < 90 else 1) for i in range(200))


def test_network_probabilities_add_up():
    network = language_model.Network(100)
    states = np.random.default_rng(1).normal(size=(1, language_model.HIDDEN)).astype(np.float32)
    total = sum(np.exp(network.outputs(states, np.array([w]))[0]) for w in range(100))
    assert abs(total - 1) < 1e-4


def test_unigram_scores_match_plain_python(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 20)  # most words then take the joined way
    tokens = {d: [*language_model.split_words(t or ""), language_model.END] for d, t, *_ in rows}
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in tokens}
    counts = Counter(w for d, words in tokens.items() if not held[d] for w in words)
    n, v = counts.total(), len(counts)
    for r in language_model.score_texts(spark, docs).collect():
        words = tokens[r["id"]]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[r["id"]], len(words), sum(w in counts for w in words), n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and math.isfinite(r["score"]) and r["score"] < 0


@pytest.mark.parametrize("head_words", [0, 5])
def test_scores_are_log_probabilities_when_the_end_is_a_rare_token(spark, monkeypatch, head_words):
    monkeypatch.setattr(language_model, "HEAD_WORDS", head_words)
    rows = [(i, "a b c d e " * 9 if i % 3 else "") for i in range(40)]  # each word occurs more often than texts end
    found = {r["id"]: r for r in language_model.score_texts(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(r["score"] < 0 for r in found.values())
    assert all(found[i]["score"] < found[0]["score"] for i, text in rows if text)


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    rng = random.Random(7)  # made-up texts in which each word depends on the one before
    rows = []
    for i in range(600):
        at, words = rng.randrange(40), []
        for _ in range(80):
            words.append(f"w{at}")
            at = (at * 3 + rng.choice([1, 1, 1, 2])) % 40
        rows.append((i, " ".join(words)))
    found = language_model.score_texts(spark, spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)).where("held_out").collect()
    assert len(found) > 30 and sum(r["score"] for r in found) > sum(r["base_score"] for r in found)


def test_empty_tables_give_empty_results(spark, none):
    assert simhash.near_duplicates(spark, none).count() == 0
    assert sharding.assign_shards(spark, none, 4).count() == 0
    assert quality.keep_good_texts(none).count() == 0
    assert lines.drop_recurring_lines(spark, none).count() == 0
    assert licenses.scan_licenses(spark, none).count() == 0
    assert repeats.remove_repeats(spark, none).count() == 0
    assert packing.read_packed(packing.pack_corpus(none, tokenizer("word_bpe_49k.json"), 1, 49408)).count() == 0
    assert language_model.score_texts(spark, none).count() == 0
    assert decontamination.find_leaks(spark, none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_network_learns_long_texts_in_few_windows_and_nothing_behind_their_end(monkeypatch):
    seen = []
    learn = language_model.Network.learn
    monkeypatch.setattr(language_model.Network, "learn", lambda self, tokens, fresh, target, h: seen.append(target) or learn(self, tokens, fresh, target, h))
    index = {language_model.END: 1, b"a": 2, b"b": 3}
    batch = pa.RecordBatch.from_arrays([pa.array(["a b " * 1000, "a b " * 30])], names=["text"])
    assert list(language_model._train([batch], language_model.Network(4).flat(), index))
    words = np.concatenate([t.ravel() for t in seen])
    assert len(seen) < 20 and (words > 0).sum() == 2062 and not (words == 0).any()
