"""Matching calls against what subscribers want to be told about.

A trigger may name an address, a call type, a subtype and a least number of
arrived units; every condition it sets must hold, and a trigger that sets none
matches nothing. Calls meet triggers by equality on the most selective condition
a trigger sets, so no call is compared with every trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.text import address_label, clean_part
from callboard.operators.versions import latest_calls
from callboard.plans.locations import incident_addresses
from callboard.plans.units import call_arrived_units

TRIGGER_COLUMNS = ("trigger_id", "subscriber_id", "address", "tycod", "sub_tycod", "min_units")


def clean_triggers(triggers: DataFrame) -> DataFrame:
    """Distinct triggers; addresses trimmed and in capitals, NULL when nothing is left."""
    return triggers.withColumn("address", clean_part("address")).select(*TRIGGER_COLUMNS).distinct()


def meetings(calls: DataFrame, triggers: DataFrame) -> DataFrame:
    """Each trigger's columns (``t_`` before their names) beside the calls that meet its conditions.

    ``calls`` has the columns ``address``, ``tycod``, ``sub_tycod`` and
    ``unit_count``.
    """
    named = triggers.select(*[F.col(c).alias(f"t_{c}") for c in TRIGGER_COLUMNS])

    def holds(name: str) -> Column:
        return F.col(f"t_{name}").isNull() | (F.col(f"t_{name}") == F.col(name))

    enough = F.col("t_min_units").isNull() | (F.col("unit_count") >= F.col("t_min_units"))
    parts, earlier = [], F.lit(True)
    for key in ("address", "tycod", "sub_tycod"):
        own = named.where(earlier & F.col(f"t_{key}").isNotNull())
        parts.append(calls.join(own, F.col(key) == F.col(f"t_{key}")).where(holds("tycod") & holds("sub_tycod") & enough))
        earlier = earlier & F.col(f"t_{key}").isNull()
    # a call with n units meets the thresholds 0 to n
    own = named.where(earlier & F.col("t_min_units").isNotNull()).withColumn("reached", F.greatest("t_min_units", F.lit(0)))
    steps = calls.where("unit_count >= 0").withColumn("reached", F.explode(F.sequence(F.lit(0).cast("bigint"), "unit_count")))
    parts.append(steps.join(own, "reached").drop("reached"))
    return reduce(DataFrame.unionByName, parts)


def trigger_matches(board: DataFrame, triggers: DataFrame) -> DataFrame:
    """Who is to be told of which board call: distinct matches of a trigger and a board row."""
    calls = board.withColumn("address", address_label())
    return meetings(calls, clean_triggers(triggers)).select(
        F.col("t_trigger_id").alias("trigger_id"), F.col("t_subscriber_id").alias("subscriber_id"),
        "eid", "num_1", "ad_ts", "ag_id", "tycod", "sub_tycod", "address", "unit_count").distinct()


def trigger_history(triggers: DataFrame, agency_event: DataFrame, common_event: DataFrame, un_hi: DataFrame) -> DataFrame:
    """Per trigger, the calls and incidents it would have caught, and its calls if no number of units were asked for.

    A call may have several addresses; one that equals the trigger's is enough.
    Calls are counted once per different set of conditions and number of arrived
    units, however many triggers set it, and each trigger adds up the counts
    that reach its threshold.
    """
    triggers = clean_triggers(triggers)
    named = ["address", "tycod", "sub_tycod"]

    def same(a: DataFrame, b: DataFrame) -> list[Column]:
        return [a[c].eqNullSafe(b[c]) for c in named]

    call = ["eid", "num_1", "ag_id", "ad_ts"]
    calls = latest_calls(agency_event).select(*call, "tycod", "sub_tycod").join(call_arrived_units(agency_event, un_hi), call, "left")
    places = incident_addresses(common_event).groupBy("eid").agg(F.collect_set("address").alias("places"))
    # what a trigger may ask of a call: one of its values or, as NULL, anything
    none = F.lit(None).cast("string")
    met = calls.join(places, "eid", "left").select(
        "eid", "unit_count", *[F.array_distinct(F.array(none, F.col(c))).alias(c) for c in ("tycod", "sub_tycod")],
        F.concat(F.array(none), F.coalesce("places", F.array().cast("array<string>"))).alias("address"))
    for c in named:
        met = met.withColumn(c, F.explode(c))
    wanted = triggers.select(*named).distinct()
    met = met.join(wanted, same(met, wanted), "left_semi").groupBy(*named, "eid", "unit_count").agg(F.count("*").alias("calls"))
    # an incident reaches a threshold with the call that most units arrived on
    incident = met.groupBy(*named, "eid").agg(
        F.collect_list(F.struct("unit_count", "calls", F.lit(0).alias("incidents"))).alias("calls"),
        F.struct(F.max("unit_count").alias("unit_count"), F.lit(0).cast("bigint").alias("calls"), F.lit(1).alias("incidents")).alias("top"))
    steps = incident.select(*named, F.inline(F.concat("calls", F.array("top")))).groupBy(*named, "unit_count").agg(
        F.sum("calls").alias("calls"), F.sum("incidents").alias("incidents"))
    steps = steps.groupBy(*named).agg(F.collect_list(F.struct("unit_count", "calls", "incidents")).alias("steps"))

    def total(what: str, reached: Column) -> Column:
        found = F.filter("steps", lambda s: reached | (s["unit_count"] >= F.col("min_units")))
        summed = F.aggregate(found, F.lit(0).cast("bigint"), lambda n, s: n + s[what])
        return F.when(F.coalesce(*named, F.col("min_units").cast("string")).isNotNull(), F.coalesce(summed, F.lit(0))).otherwise(F.lit(0))

    found = triggers.join(steps, same(triggers, steps), "left").select(*[triggers[c] for c in TRIGGER_COLUMNS], "steps")
    return found.select(
        *TRIGGER_COLUMNS, total("calls", F.col("min_units").isNull()).alias("calls"),
        total("incidents", F.col("min_units").isNull()).alias("incidents"), total("calls", F.lit(True)).alias("calls_any_units"))


def redundant_triggers(triggers: DataFrame) -> DataFrame:
    """Triggers that tell their subscriber nothing new, each with the trigger that covers it.

    A trigger covers another of the same subscriber if the other asks for all
    that it asks for; of triggers that ask for the same, the smallest id covers
    the others. ``covered_by`` is the smallest id among the covering triggers that
    are not covered themselves, so all triggers listed can be removed at once.

    Of the triggers with the same address, type and subtype, the one with the
    lowest threshold covers the rest. So each trigger meets at most one other for
    every choice among its own conditions, however many a subscriber has.
    """
    named = ["address", "tycod", "sub_tycod"]
    key = ["subscriber_id", *named]
    triggers = clean_triggers(triggers).where(F.coalesce(*named, F.col("min_units").cast("string")).isNotNull())
    # a missing threshold sorts below every other
    widest = triggers.groupBy(*key).agg(F.min(F.struct("min_units", "trigger_id")).alias("w")).select(*key, "w.*")

    def covered(rows: DataFrame, by: DataFrame) -> DataFrame:
        """``rows`` beside each other trigger of ``by``, its columns named ``by_``, that covers them."""
        asked = rows
        for c in named:  # a covering trigger asks for the same value or for none
            asked = asked.withColumn(f"or_{c}", F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), F.col(c)))))
        by = by.select(*[F.col(c).alias(f"by_{c}") for c in TRIGGER_COLUMNS])
        same = [F.col("subscriber_id") == F.col("by_subscriber_id"), *[F.col(f"or_{c}").eqNullSafe(F.col(f"by_{c}")) for c in named]]
        itself = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"by_{c}")) for c in TRIGGER_COLUMNS])
        reached = F.col("by_min_units").isNull() | (F.col("min_units") >= F.col("by_min_units"))
        return asked.join(by, same).where(reached & ~itself)

    inner = covered(widest, widest).select(*[F.col(c).alias(f"in_{c}") for c in key])
    uncovered = widest.join(inner, [F.col(c).eqNullSafe(F.col(f"in_{c}")) for c in key], "left_anti")
    return covered(triggers, uncovered).groupBy(*TRIGGER_COLUMNS).agg(F.min("by_trigger_id").alias("covered_by"))
