"""The learned flags generalise to held-out incidents."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from callboard.functions.noise import noise_pattern
from callboard.plans.models import held_out_auc, major_call_forecast, noise_line_model, quick_close_model
from callboard.sources.tables import read_table


def test_noise_model_learns_the_patterns(spark, sf001):
    scored = noise_line_model(read_table(spark, sf001, "evcom"))
    assert held_out_auc(scored, "pattern_marked") > 0.95


def test_noise_model_searches_each_line_once(spark, sf001):
    scored = noise_line_model(read_table(spark, sf001, "evcom"))
    assert "Field Event" not in scored._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("left_out", [2, 9])
def test_noise_model_finds_a_kind_it_was_not_shown(spark, sf01, left_out):
    scored = noise_line_model(read_table(spark, sf01, "evcom"), left_out).where("split = 'test'")
    kind = noise_pattern("comm")
    found, wrong = scored.agg(F.avg(F.when(kind == left_out, F.col("predicted").cast("int"))),
                              F.avg(F.when(kind.isNull(), F.col("predicted").cast("int")))).first()
    assert found > 0.7 and wrong < 0.01


def test_quick_close_model_finds_a_planted_signal(spark):
    # Made-up calls for the test: type "FAST" closes within two minutes, every other type after an hour.
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        tycod = rng.choice(["FAST", "SLOW", "MED", "ALARM"])
        minute = rng.randrange(0, 600)
        entered = f"202603141{minute // 60:01d}{minute % 60:02d}00CS"
        close_minute = minute + (2 if tycod == "FAST" else 60)
        closed = f"20260314{10 + close_minute // 60:02d}{close_minute % 60:02d}00CS"
        rows.append((26000000000 + i, "NPD", tycod, None, entered, closed, closed, f"N{i:09d}", 100 + i % 5))
    calls = spark.createDataFrame(
        rows, "eid bigint, ag_id string, tycod string, sub_tycod string, ad_ts string, udts string, "
              "xdts string, num_1 string, esz int")
    scored = quick_close_model(calls)
    assert scored.count() == 4000
    assert held_out_auc(scored, "closed_quickly") > 0.95


SPLIT = datetime(2026, 3, 14, 18)


def test_forecast_is_calibrated_and_ranks(spark, sf01):
    calls, units = (read_table(spark, sf01, name) for name in ("agency_event", "un_hi"))
    scored = major_call_forecast(calls, units, SPLIT)
    mean, share = scored.agg(F.avg("score"), F.avg(F.col("major").cast("int"))).first()
    assert abs(mean - share) < 0.05
    assert held_out_auc(scored.withColumn("split", F.lit("test")), "major") > 0.9


def test_later_statuses_do_not_change_the_forecast(spark, sf001):
    calls, units = (read_table(spark, sf001, name) for name in ("agency_event", "un_hi"))

    def scores(rows):
        return {tuple(r)[:4]: round(r.score, 9) for r in major_call_forecast(calls, rows, SPLIT).collect()}

    # made up for the test: five more units arrive on every call a day later
    late = units.select("eid", "num_1", "ag_id").distinct().select(
        "eid", "num_1", "ag_id", F.explode(F.array(*[F.lit(f"X{i}") for i in range(5)])).alias("unid"), F.lit("AR").alias("unit_status"), F.lit("20260316000000").alias("status_ts"))
    assert scores(units) == scores(units.unionByName(late))


def test_forecast_without_a_past(spark, sf001):
    calls, units = (read_table(spark, sf001, name) for name in ("agency_event", "un_hi"))
    assert {r.score for r in major_call_forecast(calls, units.limit(0), SPLIT).collect()} == {0.0}
    assert major_call_forecast(calls.limit(0), units, SPLIT).count() == 0
