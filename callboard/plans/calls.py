"""Reports over agency calls: durations, volumes, type mix, multi-agency incidents, load curves."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.noise import is_kept_line
from callboard.functions.stamps import hour_start, seconds_between, stamp_time
from callboard.functions.text import clean_part
from callboard.operators.versions import latest_calls

DAY_START = datetime(2026, 3, 14, 0, 0, 0)


def call_durations(agency_event: DataFrame) -> DataFrame:
    """Per current call version: whole seconds from entry to close when both stamps are readable."""
    calls = latest_calls(agency_event)
    duration = seconds_between(stamp_time("ad_ts"), stamp_time("xdts"))
    return calls.select("eid", "num_1", "ad_ts", "ag_id", "tycod", duration.alias("duration_s"))


def hourly_call_volume(agency_event: DataFrame) -> DataFrame:
    """Calls entered per hour, agency and call type (agency and type of the current version)."""
    calls = latest_calls(agency_event).withColumn("entered", stamp_time("ad_ts")).where(F.col("entered").isNotNull())
    return calls.groupBy(hour_start("entered").alias("hour"), "ag_id", "tycod").agg(
        F.count(F.lit(1)).alias("calls")
    )


def call_type_mix_by_zone(agency_event: DataFrame) -> DataFrame:
    """Calls per zone and call type, with each type's share of its zone."""
    counts = latest_calls(agency_event).groupBy("esz", "tycod").agg(F.count(F.lit(1)).alias("calls"))
    zone = Window.partitionBy("esz")
    return counts.select("esz", "tycod", "calls", (F.col("calls") / F.sum("calls").over(zone)).alias("share"))


def multi_agency_incidents(agency_event: DataFrame) -> DataFrame:
    """Incidents worked by two or more agencies (codes trimmed and upper-cased)."""
    code = clean_part("ag_id")
    per = agency_event.groupBy("eid").agg(
        F.array_sort(F.collect_set(code)).alias("agencies"),
        F.count_distinct("num_1").alias("n_calls"),
    )
    return per.where(F.size("agencies") >= 2).select(
        "eid", "agencies", F.size("agencies").cast("int").alias("n_agencies"), "n_calls"
    )


def calls_without_location(agency_event: DataFrame, common_event: DataFrame) -> DataFrame:
    """Distinct calls whose incident has no location row."""
    return (
        agency_event.select("eid", "num_1", "ag_id", "ad_ts")
        .distinct()
        .join(common_event.select("eid"), "eid", "left_anti")
    )


def closed_unseen_calls(agency_event: DataFrame, origin: datetime = DAY_START, tick_s: int = 120,
                        lookback_s: int = 480) -> DataFrame:
    """Calls that closed after their last refresh, so the board keeps them until they expire."""
    calls = latest_calls(agency_event).withColumn("entered", stamp_time("ad_ts")).withColumn(
        "closed_at", stamp_time("xdts")
    )
    o = F.lit(origin).cast("timestamp_ntz")
    since = seconds_between(o, F.col("entered")) + F.lit(lookback_s)
    last_tick = F.timestamp_add("SECOND", F.floor(since / F.lit(tick_s)) * F.lit(tick_s), o)
    return (
        calls.where(F.col("entered").isNotNull() & F.col("closed_at").isNotNull())
        .withColumn("last_refresh_at", last_tick)
        .where(F.col("closed_at") > F.col("last_refresh_at"))
        .select("eid", "num_1", "ad_ts", "last_refresh_at", "closed_at")
    )


def open_calls_per_minute(agency_event: DataFrame, day: datetime = DAY_START, minutes: int = 1440) -> DataFrame:
    """Open calls at the start of each minute of the day.

    Each call adds +1 at the first minute at or after its entry and -1 at the
    first minute at or after its close; a running sum over the fixed minute
    grid gives the load curve.
    """
    calls = latest_calls(agency_event).select(stamp_time("ad_ts").alias("entered"), stamp_time("xdts").alias("closed"))
    calls = calls.where(F.col("entered").isNotNull())
    d = F.lit(day).cast("timestamp_ntz")
    start = F.greatest(F.ceil(seconds_between(d, F.col("entered")) / 60), F.lit(0))
    end = F.ceil(seconds_between(d, F.col("closed")) / 60)
    spans = calls.select(start.alias("s"), end.alias("e")).where(
        (F.col("s") < minutes) & (F.col("e").isNull() | (F.col("e") > F.col("s")))
    )
    deltas = (
        spans.select(F.col("s").alias("m"), F.lit(1).alias("d"))
        .unionByName(spans.where(F.col("e") < minutes).select(F.col("e").alias("m"), F.lit(-1).alias("d")))
        .groupBy("m")
        .agg(F.sum("d").alias("d"))
    )
    grid = agency_event.sparkSession.range(minutes).withColumnRenamed("id", "m")
    # The grid holds one row per minute of the day, so one ordered window over it is cheap.
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(deltas, "m", "left").select(
        F.timestamp_add("MINUTE", F.col("m"), d).alias("minute"),
        F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).cast("bigint").alias("open_calls"),
    )


def incident_summary(agency_event: DataFrame, common_event: DataFrame, evcom: DataFrame, un_hi: DataFrame,
                     arrived_status: str = "AR") -> DataFrame:
    """One row per incident with calls, first entry, last close, location, comment and arrival figures.

    Each source is aggregated per incident first, so the joins meet one row
    per incident from each side.
    """
    calls = agency_event.groupBy("eid").agg(
        F.count_distinct("num_1").alias("n_calls"),
        F.min(stamp_time("ad_ts")).alias("first_entry"),
        F.max(stamp_time("xdts")).alias("last_close"),
    )
    located = common_event.select("eid").distinct().withColumn("has_location", F.lit(True))
    comments = evcom.groupBy("eid").agg(
        F.count(F.lit(1)).alias("comment_lines"),
        F.sum(is_kept_line("comm_key", "comm").cast("int")).cast("bigint").alias("kept_lines"),
    )
    arrivals = (
        un_hi.where(F.col("unit_status") == F.lit(arrived_status))
        .groupBy("eid")
        .agg(F.count_distinct("unid").alias("arrived_units"))
    )
    return (
        calls.join(located, "eid", "left")
        .join(comments, "eid", "left")
        .join(arrivals, "eid", "left")
        .select(
            "eid", "n_calls", "first_entry", "last_close",
            F.coalesce("has_location", F.lit(False)).alias("has_location"),
            F.coalesce("comment_lines", F.lit(0)).cast("bigint").alias("comment_lines"),
            F.coalesce("kept_lines", F.lit(0)).cast("bigint").alias("kept_lines"),
            F.coalesce("arrived_units", F.lit(0)).cast("bigint").alias("arrived_units"),
        )
    )


def call_key_conflicts(agency_event: DataFrame) -> DataFrame:
    """Call keys with two or more distinct rows, and which attribute columns disagree."""
    checked = ("ag_id", "tycod", "sub_tycod", "udts", "xdts", "esz")
    # A column takes two or more values exactly when its smallest and largest differ; wrapping
    # it in a struct makes NULL a value that sorts lowest. Plain min/max aggregate partially,
    # where one distinct count per column would multiply the rows.
    per = agency_event.distinct().groupBy("eid", "num_1", "ad_ts").agg(
        F.count(F.lit(1)).alias("versions"),
        *[(F.min(F.struct(c)) != F.max(F.struct(c))).alias(f"d_{c}") for c in checked],
    )
    differing = F.filter(F.array(*[F.when(F.col(f"d_{c}"), F.lit(c)) for c in checked]), lambda x: x.isNotNull())
    return per.where(F.col("versions") >= 2).select(
        "eid", "num_1", "ad_ts", "versions", differing.alias("differing_columns")
    )


def frequent_call_types(agency_event: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Call types making up at least ``threshold`` of calls, with their counts.

    Counts are exact: the grouped count is a map-side partial aggregation
    over few distinct types, so it costs no more than a sketch would.
    """
    calls = agency_event.select("eid", "num_1", "ad_ts", "tycod").where(F.col("tycod").isNotNull()).distinct()
    counts = calls.groupBy("tycod").agg(F.count(F.lit(1)).alias("calls"))
    total = counts.agg(F.sum("calls")).scalar()
    return counts.where(F.col("calls") >= total * F.lit(threshold)).select(
        "tycod", F.col("calls").cast("double").alias("calls")
    )


def close_duration_quantiles(durations: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Per call type, approximate 50th, 90th and 99th percentile of open time (seconds)."""
    v = durations.where(F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("tycod").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "tycod", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )
