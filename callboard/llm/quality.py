"""Document quality learned from preference pairs (a Bradley-Terry model).

Of every pair, one document is labelled good and one poor. The model finds the
weights under which the good one wins: a logistic loss on the difference of
their features. A text's features say how its kinds of characters follow each
other and how often a word repeats the one before it, so they need no
vocabulary and hold for any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import log
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callboard.llm.rows import read_table

#: Documents that score less are rejected.
CUT = 0.3
#: How often each document is compared with one of the other side, at least.
ROUNDS = 3

KINDS = 8


def _kinds() -> np.ndarray:
    """The kind of every byte."""
    kind = np.full(256, 7, np.int64)  # symbols
    kind[0:33] = 0  # control characters
    kind[32] = 1  # space
    kind[48:58] = 2  # digits
    kind[65:91] = 3  # capitals
    kind[97:123] = kind[128:] = 4  # small letters, and parts of non-ASCII ones
    kind[[ord(c) for c in ".,;:?'\"()-"]] = 5  # sentence marks
    kind[ord("!")] = 6
    return kind


KIND_OF = _kinds()
#: Characters added to a text's length, so that very short texts say little.
SMOOTHING = 1


def text_features(text: str | None) -> np.ndarray:
    """Roots of the shares of each succession of two kinds, and of words that repeat the one before."""
    text = text or ""
    kinds, words = KIND_OF[np.frombuffer(text.encode(), np.uint8)], text.split()
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) if len(kinds) else np.zeros(KINDS * KINDS)
    repeats = sum(map(eq, words, islice(words, 1, None)))
    return np.sqrt(np.append(pairs / (len(kinds) + SMOOTHING), repeats / (len(words) + 1)))


def features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def quality_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return quality_features(text)


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    threshold: float

    def score(self, text: Column) -> Column:
        """0 to 1, higher for better documents; ``CUT`` at the threshold. NULL scores as the empty text."""
        weights, shift = np.array(self.weights), self.threshold - log(CUT / (1 - CUT))

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                raw = np.array([text_features(t) @ weights for t in texts.to_pylist()], np.float64)
                yield pa.array(1 / (1 + np.exp(np.clip(shift - raw, -700, 700))))

        return quality_score(text)


def numbered(examples: DataFrame, per_shard: int = 100_000) -> DataFrame:
    """The features ``x`` of all ``examples``, shuffled and numbered by ``at`` from 0 on.

    They are ordered in shards of about ``per_shard``, so no task holds them all.
    """
    shard = F.pmod(F.xxhash64("id"), F.lit(examples.count() // per_shard + 1))
    sharded = examples.select("id", "x", shard.alias("shard"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    starts = sharded.groupBy("shard").count().select("shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64("id", "x")))
    return sharded.withColumn("place", place).join(F.broadcast(starts), "shard").select("x", (F.col("start") + F.col("place") - 1).alias("at"))


def preference_pairs(examples: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Feature differences ``x`` with ``won`` 1 (good minus poor) and 0 (the reverse), from ``(id, x, good)``.

    In each round both sides are dealt in turn into as many buckets as the
    smaller side has documents, and meet within a bucket. So every document is
    in a pair of each round, and meets others in the next.
    """
    good, poor = examples.where("good"), examples.where("not good")
    buckets = F.lit(max(min(good.count(), poor.count()), 1))
    turns = F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round")
    better = numbered(good).select(F.col("x").alias("better"), "at", turns).withColumn("bucket", (F.col("at") + F.col("round")) % buckets)
    worse = numbered(poor).select(F.col("x").alias("worse"), "at", turns).withColumn("bucket", F.col("at") % buckets)
    pairs = better.drop("at").join(worse.drop("at"), ["round", "bucket"])
    ahead = F.zip_with("better", "worse", lambda a, b: a - b)
    behind = F.zip_with("worse", "better", lambda a, b: a - b)
    return pairs.select(F.inline(F.array(
        F.struct(ahead.alias("x"), F.lit(1.0).alias("won")), F.struct(behind.alias("x"), F.lit(0.0).alias("won")))))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> QualityModel:
    """Learn from all documents that ``labels`` marks 1 (good) or 0 (poor).

    The threshold lies halfway between the 98th percentile
    of the poor ones' scores and the 2nd of the good ones'. Without examples of
    both kinds every document scores one half. NULL ids and labels are ignored.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("mark")).where("id is not null and mark in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = (
        texts.select("id", features(F.col("text")).alias("x"))  # the shuffle of the join carries no texts
        .join(marks, "id")
        .select("id", "x", (F.col("mark") == 1).alias("good"))
        .persist()
    )
    try:
        if examples.select("good").distinct().count() < 2:
            return QualityModel((0.0,) * (KINDS * KINDS + 1), log(CUT / (1 - CUT)))
        fitted = LogisticRegression(featuresCol="v", labelCol="won", fitIntercept=False, regParam=1e-4, maxIter=60).fit(
            preference_pairs(examples).select("won", array_to_vector("x").alias("v")))
        weights = tuple(float(w) for w in fitted.coefficients)
        raw = F.aggregate(F.zip_with("x", F.lit(list(weights)), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        low, high = examples.agg(F.percentile_approx(F.when(~F.col("good"), raw), 0.98, 10_000),
                                 F.percentile_approx(F.when(F.col("good"), raw), 0.02, 10_000)).first()
        return QualityModel(weights, (low + high) / 2)
    finally:
        examples.unpersist()


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels no model may see."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` doesn't reject."""
    model = learn_quality(docs, labels.where(~held_out()))
    return docs.where(model.score(F.col("text")) >= CUT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= CUT).cast("int"))
