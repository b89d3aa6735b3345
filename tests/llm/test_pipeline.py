"""The cleaning pipeline's stages on small tables made up for these tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def say(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", *("w%s" % "".join(rng.choices("abcdefghij", k=5)) for _ in range(5))]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table with nulls, copies, a near copy and a leaked item, and the benchmark."""
    folder = str(tmp_path_factory.mktemp("pipeline"))
    item = say(1, 30)
    texts = [say(10 + i, 120) for i in range(8)]
    texts += [texts[0], texts[1] + " end", f"{say(50, 80)} {item} {say(51, 40)}", None, "", "too short", "# * $ " * 80]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents_and_encodes_them(spark, folder):
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == set(range(8))
    assert all(r["token_ids"] for r in found.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_null_texts_and_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns + ["token_ids"] * (name == "token ids")
    odd = docs.where("text is null or doc_id < 2")
    result = stage(spark, odd, folder)
    assert result.columns == columns
    kept = {r["doc_id"] for r in result.collect()}
    assert kept == ({0, 1} if name == "quality rules" else {0, 1, 11})
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_stages_drop_what_they_are_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped = {name: {r["doc_id"] for r in docs.select("doc_id").subtract(stage(spark, docs, folder).select("doc_id")).collect()}
               for name, stage in corpus_pipeline.STAGES}
    assert dropped["quality rules"] == {11, 12, 13, 14}
    assert dropped["near dedup"] == {8, 9, 12}
    assert dropped["decontamination"] == {10}
    assert not dropped["line dedup"] and not dropped["token ids"]
