"""The corpus pipeline and its stages, on documents made up for the test."""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from callboard.sources.workspace import run_dir

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"question{i}" for i in range(12))


def corpus(spark, rows):
    """A folder with documents, labels and benchmark."""
    folder = run_dir(spark, "test_corpus")
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], FIELDS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not (t or "").startswith("junk")), 0) for i, t in rows if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark):
    pick = random.Random(11)

    def prose():
        return " ".join(pick.choices([f"word{i}" for i in range(500)], k=80))

    good = [prose() for _ in range(60)]
    junk = ["junk " + "buy now!!! " * pick.randint(5, 30) for _ in range(60)]
    folder = corpus(spark, [
        *enumerate(good), *enumerate(junk, 100), (200, good[0]), (201, f"{prose()} {PASSAGE} end"),
        (202, prose() + ' token = "abcdef0123456789xyz"'), (300, None), (301, ""), (302, "")])
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert name == "encoding" or result.columns == docs.columns
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert {*range(60), 200, 201, 202} <= set(left["quality"]) and not set(range(100, 160)) & set(left["quality"])
    assert {*range(60), 201, 202} <= set(left["near_duplicates"]) and 200 not in left["near_duplicates"]
    assert "question" not in left["decontamination"][201].text and left["decontamination"][201].text.endswith("end")
    assert "abcdef0123456789" not in left["secrets"][202].text
    for earlier in ("decontamination", "secrets"):
        assert all(left[earlier][i].text == good[i] for i in range(60))
    assert set(left["encoding"]) == set(left["secrets"]) and all(left["encoding"][i].n_tokens > 80 for i in range(60))


def test_no_documents(spark):
    folder = corpus(spark, [])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_the_encoder_gets_small_batches(spark, monkeypatch):
    @F.arrow_udf("array<int>")
    def rows_in_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[len(texts)]] * len(texts), pa.list_(pa.int32()))

    monkeypatch.setattr(corpus_pipeline.bpe, "encode", lambda text, vocabulary: rows_in_batch(text))
    docs = spark.range(2000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    rows = corpus_pipeline.encode_texts(spark, docs, "").selectExpr("count(*)", "max(tokens[0])").first()
    assert rows[0] == 2000 and rows[1] <= 500
