"""Learned flags with Spark ML: calls likely to close unseen, comment lines that look machine-made, calls that grow.

The models train with distributed Spark ML estimators (the data never leaves
the cluster) and score every row. The flags split rows into training and
held-out parts by a hash of the incident id, so all rows of an incident land
on the same side and the held-out score measures generalisation to new
incidents. The forecast learns from the past and scores what comes after it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.noise import noise_pattern
from callboard.functions.stamps import seconds_between, stamp_time
from callboard.operators.versions import latest_calls
from callboard.plans.units import CALL, UNIT_ON_CALL
from callboard.sources.staging import StagingArea
from callboard.sources.workspace import run_dir

#: Share of incidents kept out of training.
HELD_OUT = 0.2


def split_by_incident(df: DataFrame, held_out: float = HELD_OUT) -> DataFrame:
    """Adds ``split``: 'test' for about ``held_out`` of the incidents, else 'train'."""
    bucket = F.pmod(F.xxhash64("eid"), F.lit(1000))
    return df.withColumn("split", F.when(bucket < int(held_out * 1000), F.lit("test")).otherwise(F.lit("train")))


def held_out_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """Area under the ROC curve of ``score`` for ``label`` on the held-out rows."""
    test = scored.where(F.col("split") == "test").select(F.col(label).cast("double").alias("label"),
                                                        F.col(score).cast("double").alias("rawPrediction"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)


def quick_close_model(agency_event: DataFrame, window_s: int = 480) -> DataFrame:
    """Score each current call version on closing within ``window_s`` of entry.

    Features: call type, zone, agency and hour of entry (one-hot). Label:
    closed, with readable stamps, at most ``window_s`` seconds after entry.
    Calls that close later stay on the board unseen until they expire, so a
    low score flags them early.
    """
    calls = latest_calls(agency_event).withColumn("entered", stamp_time("ad_ts")).where(F.col("entered").isNotNull())
    duration = seconds_between(F.col("entered"), stamp_time("xdts"))
    data = split_by_incident(
        calls.select(
            "eid", "num_1", "ad_ts", "ag_id", "tycod",
            F.col("esz").cast("string").alias("zone"),
            F.hour("entered").cast("string").alias("hour"),
            F.coalesce(duration <= window_s, F.lit(False)).cast("double").alias("label"),
        )
    )
    cats = ["ag_id", "tycod", "zone", "hour"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages += [OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                             handleInvalid="keep")]
    stages += [VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features"),
               LogisticRegression(maxIter=50, regParam=0.01)]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "eid", "num_1", "ad_ts", "ag_id", "tycod", "zone", "hour", F.col("label").cast("boolean").alias("closed_quickly"),
        vector_to_array("probability")[1].alias("score"), (F.col("prediction") == 1).alias("predicted"), "split",
    )


def line_template(comm: Column) -> Column:
    """A line with its changing parts blanked: numbers, and words in capitals such as codes and names.

    ``** Event held for 39 minutes by SIY`` becomes ``** Event held for 0 minutes by A``.
    """
    # possessive, so that long words in capitals without a digit are not searched over and over
    blanked = F.regexp_replace(F.trim(comm), "[A-Z]*+[0-9][A-Z0-9]*+", "0")
    blanked = F.regexp_replace(blanked, r"\b[A-Z]{2,}\b", "A")
    return F.regexp_replace(F.regexp_replace(blanked, r"\s+", " "), r"([^\s\w]|_)\1+", "$1$1")


def noise_line_model(evcom: DataFrame, left_out: int | None = None, max_examples: int = 200_000) -> DataFrame:
    """Score every comment line on looking machine-made, also where no noise pattern matches it.

    Machines fill in templates, people write freely. So the model sees how large
    a share of all lines has a line's template (:func:`line_template`), and what
    kinds of signs it is made of, but none of the words that the patterns search
    for. It learns from the lines that the patterns mark and recognises kinds of
    machine lines it was not shown. ``missed`` marks lines that the patterns keep
    but the model takes for noise: candidates for new patterns. Lines without
    text are left out.

    Lines of the pattern numbered ``left_out`` teach nothing, which tests how
    well an unknown kind is found. Learning takes about ``max_examples`` lines,
    chosen by a hash of incident and text; all lines are counted and scored.
    Patterns and templates are searched once per line and staged, as learning
    passes over the lines several times.
    """
    spark = evcom.sparkSession
    searched = evcom.where(F.length(F.trim("comm")) > 0).select(
        "eid", "cdts", "lin_grp", "lin_ord", "comm", noise_pattern("comm").alias("pattern"), line_template(F.col("comm")).alias("template"))
    lines = StagingArea(spark, run_dir(spark, "noise_line_model")).fill("lines", searched).withColumn(
        "label", F.col("pattern").isNotNull().cast("double"))
    total = max(lines.count(), 1)
    shares = lines.groupBy("template").agg(F.log10(F.count("*") / total).alias("share"))
    data = split_by_incident(lines.join(shares, "template")).withColumn("rest", F.col("comm"))
    # each kind of sign is taken out of what the one before left, so that a line is hardly read more than once
    signs = {"small": "[a-z]+", "capitals": "[A-Z]+", "digits": "[0-9]+", "blanks": r"\s+"}
    for name, kind in signs.items():
        data = data.withColumn("left", F.regexp_replace("rest", kind, "")).withColumn(
            name, (F.length("rest") - F.length("left")) / F.length("comm")).drop("rest").withColumnRenamed("left", "rest")
    data = data.withColumn("marks", F.length("rest") / F.length("comm")).withColumn("size", F.log10(F.length("comm"))).drop("rest", "blanks")
    examples = data.where((F.col("split") == "train") & ~F.col("pattern").eqNullSafe(F.lit(left_out or 0)))
    part = min(1.0, max_examples / total)
    examples = examples.where(F.pmod(F.xxhash64("eid", "comm"), F.lit(1_000_000)) < int(part * 1_000_000))
    stages = [VectorAssembler(inputCols=["share", "size", "capitals", "small", "digits", "marks"], outputCol="features"),
              GBTClassifier(maxIter=20, maxDepth=4, seed=1, predictionCol="")]
    scored = Pipeline(stages=stages).fit(examples).transform(data).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "eid", "cdts", "lin_grp", "lin_ord", "comm", F.col("label").cast("boolean").alias("pattern_marked"),
        "score", (F.col("score") > 0.5).alias("predicted"), ((F.col("score") > 0.5) & (F.col("label") == 0)).alias("missed"), "split",
    )


def major_call_forecast(agency_event: DataFrame, un_hi: DataFrame, split: datetime, min_units: int = 3,
                        known_s: int = 480, settle_s: int = 3600) -> DataFrame:
    """Score each call entered at or after ``split`` on at least ``min_units`` of its agency's units arriving.

    The score rests on what is known ``known_s`` seconds after the call's entry:
    how many units have reported on it, how many of them have arrived, and how
    often calls of its type grew in the past. It is learned from the calls entered
    more than ``settle_s`` seconds before ``split``, as far as their units had
    arrived by then, so nothing recorded later changes a score.

    Calls that look alike are learned once, with their number as weight: the
    model takes in all calls, but trains on few rows at any scale. If the past
    holds calls of one kind only, the share of major ones is every call's score.
    """
    end = F.lit(split).cast("timestamp_ntz")
    calls = agency_event.withColumn("entered", stamp_time("ad_ts")).where("entered is not null").groupBy(
        *CALL, "ad_ts", "entered").agg(F.min("tycod").alias("tycod"))
    at = stamp_time("status_ts")
    arrives = F.col("unit_status") == "AR"
    units = un_hi.where("unid is not null").groupBy(*UNIT_ON_CALL).agg(
        F.min(at).alias("seen"), F.min(F.when(arrives, at)).alias("arrived"), F.max(F.coalesce(arrives, F.lit(False))).alias("ever"))
    known = F.timestamp_add("SECOND", F.lit(known_s), F.col("entered"))
    data = calls.join(units, list(CALL), "left").groupBy(*CALL, "ad_ts", "entered", "tycod").agg(
        F.count_if(F.col("seen") <= known).alias("units"), F.count_if(F.col("arrived") <= known).alias("arrivals"),
        F.count_if(F.col("arrived") < end).alias("arrived_before"), F.count_if("ever").alias("ever"))

    past = data.where(F.col("entered") < F.lit(split - timedelta(seconds=max(settle_s, known_s))).cast("timestamp_ntz")).select(
        "tycod", "units", "arrivals", (F.col("arrived_before") >= min_units).cast("double").alias("label"))
    alike = past.groupBy("tycod", "units", "arrivals", "label").agg(F.count("*").cast("double").alias("weight")).persist()
    share = alike.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0] or 0.0
    # types with few calls lean towards the share of all
    types = alike.groupBy("tycod").agg(
        F.round((F.sum(F.col("label") * F.col("weight")) + 20 * share) / (F.sum("weight") + 20), 3).alias("type_share"))

    def with_type(rows: DataFrame) -> DataFrame:
        other = types.withColumnRenamed("tycod", "type")
        return rows.join(other, F.col("tycod").eqNullSafe(F.col("type")), "left").fillna(share, "type_share")

    new = with_type(data.where(F.col("entered") >= end)).withColumn("major", F.col("ever") >= min_units)
    if 0 < share < 1:
        features = VectorAssembler(inputCols=["units", "arrivals", "type_share"], outputCol="features")
        model = LogisticRegression(weightCol="weight", regParam=0.0001)
        new = Pipeline(stages=[features, model]).fit(with_type(alike)).transform(new)
        score = vector_to_array("probability")[1]
    else:
        score = F.lit(float(share))
    alike.unpersist()
    return new.select(*CALL, "ad_ts", "major", score.alias("score"))
