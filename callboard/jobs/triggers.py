"""Jobs that match calls against subscribed triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callboard.plans import triggers as plans
from callboard.sources.tables import read_board, read_table


def trigger_matches(spark: SparkSession, location: str, triggers: DataFrame | None = None) -> DataFrame:
    """Subscribers to be told of calls on the stored board; ``triggers`` defaults to the table of that name."""
    triggers = read_table(spark, location, "triggers") if triggers is None else triggers
    return plans.trigger_matches(read_board(spark, location), triggers)


def trigger_history(spark: SparkSession, location: str) -> DataFrame:
    """How many calls each trigger would have caught over all history."""
    return plans.trigger_history(*(read_table(spark, location, t) for t in ("triggers", "agency_event", "common_event", "un_hi")))


def redundant_triggers(spark: SparkSession, location: str) -> DataFrame:
    """Triggers that another trigger of the same subscriber makes superfluous."""
    return plans.redundant_triggers(read_table(spark, location, "triggers"))
