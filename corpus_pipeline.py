"""Prepares a document corpus for training: good, distinct, clean and encoded texts.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the side
tables, and returns a DataFrame. ``run`` writes every stage's result as Parquet
in the session's shared folder and reads it back for the next one, so a lost
executor never costs more than the stage at hand.

A stage sets the session's bound on the texts that go to a Python worker at once,
since executor and worker each hold such a batch. ``run`` puts the old bound back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm import bpe, decontaminate, quality, secrets, simhash
from callboard.llm.rows import read_table
from callboard.sources.workspace import run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(stage: Stage) -> Stage:
    """``stage`` with at most 2 MB of rows in each batch for a Python worker."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set(BATCH_BYTES, "2m")
        return stage(spark, docs, folder)

    return bounded


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with new texts and their lengths, in the same columns."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


@small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model rejects go."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


@small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates the document with the smallest id stays."""
    return simhash.first_of_each_group(docs)


@small_batches
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Benchmark passages are cut out; a document of nothing else goes."""
    hits = decontaminate.benchmark_hits(F.col("text"), read_table(spark, folder, "benchmark"))
    found = docs.withColumn("__found", hits).where("__found.n_hit = 0 or __found.n_hit < __found.n_words")
    return _with_text(found, decontaminate.cut_words(F.col("text"), F.col("__found.hits"))).drop("__found")


@small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every secret is replaced by a mark."""
    found = secrets.find_secrets(docs, into="__secrets")
    return _with_text(found, secrets.redact(F.col("text"), F.col("__secrets"))).drop("__secrets").select(docs.columns)


@small_batches
def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, which decode to its text."""
    tokens = docs.select("doc_id", bpe.encode(F.col("text"), bpe.read_vocabulary()).alias("tokens"))
    return tokens.withColumn("n_tokens", F.size("tokens").cast("bigint"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs, root = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    before = spark.conf.get(BATCH_BYTES)
    try:
        for name, stage in STAGES:
            stage(spark, docs, folder).write.parquet(f"{root}/{name}")
            docs = spark.read.parquet(f"{root}/{name}")
    finally:
        spark.conf.set(BATCH_BYTES, before)
    return docs
