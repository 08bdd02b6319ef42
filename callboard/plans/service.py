"""How well the refresh service is doing: sources that fall silent, and what its lookback windows catch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.stamps import seconds_between, stamp_time
from callboard.operators.collect import kept_lines
from callboard.plans.calls import call_durations
from callboard.plans.units import unit_arrival_delays
from callboard.sources.schemas import OWN_STAMP


def service_health(sources: dict[str, DataFrame], boards: Sequence[datetime], first_round: datetime, last_round: datetime,
                   round_s: int = 120, silence_s: int = 480) -> DataFrame:
    """Per round and source, its new rows, its latest time so far and how long it has been silent.

    ``sources`` are tables whose rows have a stamp of their own. ``boards``, the times of the
    published boards, are judged like a source named ``board``, whose silence is
    the age of the newest board. A source that is silent for more than
    ``silence_s`` seconds, or has never said anything, raises an alarm. Rows
    without a readable time are ignored.

    Each source shrinks to one row per round before anything is joined or sorted.
    """
    spark = next(iter(sources.values())).sparkSession
    start = F.lit(first_round).cast("timestamp_ntz")
    rounds = int((last_round - first_round).total_seconds()) // round_s
    times = {name: df.select(stamp_time(OWN_STAMP[name]).alias("at")) for name, df in sources.items()}
    times["board"] = spark.createDataFrame([(t,) for t in boards], "at timestamp_ntz")

    def heard(name: str) -> DataFrame:
        # number -1 gathers all that came before the first round's own rows
        number = F.greatest(F.ceil(seconds_between(start, F.col("at")) / round_s), F.lit(-1))
        return times[name].where("at is not null").groupBy(number.alias("number")).agg(
            F.count("*").alias("new_rows"), F.max("at").alias("latest_at")).withColumn("table_name", F.lit(name))

    grid = spark.range(-1, rounds + 1).select(F.col("id").alias("number"), F.explode(F.array(*map(F.lit, times))).alias("table_name"))
    so_far = Window.partitionBy("table_name").orderBy("number")  # one row per round
    found = grid.join(reduce(DataFrame.unionByName, map(heard, times)), ["table_name", "number"], "left").select(
        "number", F.timestamp_add("SECOND", F.col("number") * round_s, start).alias("round_at"), "table_name",
        F.coalesce("new_rows", F.lit(0)).alias("new_rows"), F.max("latest_at").over(so_far).alias("latest_at"))
    silent = seconds_between(F.col("latest_at"), F.col("round_at"))
    return found.where("number >= 0").drop("number").withColumn("silent_s", silent).withColumn(
        "alarm", F.coalesce(F.col("silent_s") > silence_s, F.lit(True)))


def lookback_coverage(agency_event: DataFrame, evcom: DataFrame, un_hi: DataFrame, most_minutes: int = 120) -> DataFrame:
    """Per lookback of 1 to ``most_minutes`` minutes, the unit arrivals, comment lines and closes it would catch or miss.

    A lookback catches what happens at most that long after a call's entry, or
    before it. Delays are counted per minute first, and lines per second before
    they meet their calls, so a long thread of comments stays small.
    """
    calls = agency_event.select("eid", "num_1", "ad_ts").distinct().groupBy("eid", stamp_time("ad_ts").alias("entered")).agg(F.count("*").alias("calls"))
    lines = kept_lines(evcom).groupBy("eid", stamp_time("cdts").alias("written")).agg(F.count("*").alias("lines"))
    delays = {
        "arrival": (unit_arrival_delays(agency_event, un_hi), F.col("seconds_after"), F.lit(1)),
        "comment": (calls.join(lines, "eid"), seconds_between(F.col("entered"), F.col("written")), F.col("calls") * F.col("lines")),
        "close": (call_durations(agency_event), F.col("duration_s"), F.lit(1)),
    }

    def per_minute(item: str) -> DataFrame:
        rows, seconds, number = delays[item]
        minute: Column = F.least(F.greatest(F.ceil(seconds / 60), F.lit(1)), F.lit(most_minutes + 1))
        return rows.where(seconds.isNotNull()).groupBy(minute.alias("minutes")).agg(F.sum(number).alias("n")).withColumn("item", F.lit(item))

    grid = agency_event.sparkSession.range(1, most_minutes + 2).select(
        F.explode(F.array(*map(F.lit, delays))).alias("item"), F.col("id").alias("minutes"))
    counted = grid.join(reduce(DataFrame.unionByName, map(per_minute, delays)), ["item", "minutes"], "left").fillna(0, "n")
    item = Window.partitionBy("item")  # one row per minute
    caught = F.sum("n").over(item.orderBy("minutes"))
    return counted.select("item", F.col("minutes").cast("int").alias("minutes"), caught.alias("caught"),
                          (F.sum("n").over(item) - caught).alias("missed")).where(F.col("minutes") <= most_minutes)
