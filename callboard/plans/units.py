"""Reports over unit status history: arrivals, response times, workload, sessions, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.sketches import combined_count, distinct_sketch
from callboard.functions.stamps import hour_start, seconds_between, stamp_time

CALL = ("eid", "num_1", "ag_id")
UNIT_ON_CALL = ("eid", "num_1", "ag_id", "unid")


def _timed(un_hi: DataFrame) -> DataFrame:
    """Status rows with a unit and a readable time (column ``at``)."""
    return un_hi.withColumn("at", stamp_time("status_ts")).where(F.col("unid").isNotNull() & F.col("at").isNotNull())


def call_arrived_units(agency_event: DataFrame, un_hi: DataFrame, status: str = "AR") -> DataFrame:
    """Per call, distinct units of its agency that ever arrived; calls without an arrival are absent."""
    calls = agency_event.select("eid", "num_1", "ag_id", "ad_ts").distinct()
    arrivals = un_hi.where(F.col("unit_status") == F.lit(status)).select(*UNIT_ON_CALL).distinct()
    return (
        calls.join(arrivals, list(CALL))
        .groupBy("eid", "num_1", "ag_id", "ad_ts")
        .agg(F.count_distinct("unid").alias("unit_count"))
    )


def orphan_unit_statuses(agency_event: DataFrame, un_hi: DataFrame) -> DataFrame:
    """Status rows that match no call on eid, num_1 and ag_id (NULL matches nothing)."""
    return un_hi.join(agency_event.select(*CALL), list(CALL), "left_anti").select(
        "eid", "num_1", "ag_id", "unid", "unit_status", "status_ts"
    )


def unit_response_times(un_hi: DataFrame) -> DataFrame:
    """Per unit on a call: first dispatch, first arrival and the seconds between."""
    rows = _timed(un_hi).where(F.col("unit_status").isin("DP", "AR"))
    per = rows.groupBy(*UNIT_ON_CALL).agg(
        F.min(F.when(F.col("unit_status") == "DP", F.col("at"))).alias("dispatched_at"),
        F.min(F.when(F.col("unit_status") == "AR", F.col("at"))).alias("arrived_at"),
    )
    return per.withColumn("response_s", seconds_between(F.col("dispatched_at"), F.col("arrived_at")))


def call_first_arrival(agency_event: DataFrame, un_hi: DataFrame, status: str = "AR") -> DataFrame:
    """Per call with a readable entry, its first arrival and the seconds from entry to it."""
    calls = (
        agency_event.select("eid", "num_1", "ag_id", "ad_ts").distinct()
        .withColumn("entered", stamp_time("ad_ts")).where(F.col("entered").isNotNull())
    )
    first = (
        un_hi.where(F.col("unit_status") == F.lit(status))
        .withColumn("at", stamp_time("status_ts"))
        .where(F.col("at").isNotNull())
        .groupBy(*CALL)
        .agg(F.min("at").alias("first_arrival_at"))
    )
    return calls.join(first, list(CALL), "left").select(
        "eid", "num_1", "ag_id", "ad_ts", "first_arrival_at",
        seconds_between(F.col("entered"), F.col("first_arrival_at")).alias("seconds_to_arrival"),
    )


def agency_response_summary(first_arrivals: DataFrame) -> DataFrame:
    """Per agency: calls, calls with an arrival, mean and longest seconds to the first arrival."""
    return first_arrivals.groupBy("ag_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("first_arrival_at").alias("arrived_calls"),
        F.avg("seconds_to_arrival").alias("mean_s"),
        F.max("seconds_to_arrival").alias("max_s"),
    )


def unit_workload(un_hi: DataFrame, status: str = "AR") -> DataFrame:
    """Per unit: calls worked, calls arrived on, status rows, first and last readable status times."""
    call = F.struct(*[F.col(c) for c in CALL])
    at = stamp_time("status_ts")
    return un_hi.where(F.col("unid").isNotNull()).groupBy("unid").agg(
        F.count_distinct(call).alias("calls"),
        F.count_distinct(F.when(F.col("unit_status") == F.lit(status), call)).alias("arrived_calls"),
        F.count(F.lit(1)).alias("status_rows"),
        F.min(at).alias("first_status_at"),
        F.max(at).alias("last_status_at"),
    )


def unit_status_transitions(un_hi: DataFrame) -> DataFrame:
    """How often each status follows another for one unit on one call (whole-row repeats once)."""
    rows = _timed(un_hi.distinct())
    order = Window.partitionBy(*UNIT_ON_CALL).orderBy(F.col("at"), F.col("unit_status").asc_nulls_last())
    pairs = rows.select(F.lag("unit_status").over(order).alias("from_status"),
                        F.col("unit_status").alias("to_status"),
                        (F.row_number().over(order) > 1).alias("has_prev"))
    return pairs.where("has_prev").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def unit_busy_sessions(un_hi: DataFrame, gap_s: int = 1800, bucket_s: int = 3600) -> DataFrame:
    """Each unit's activity split into sessions wherever it is quiet for more than ``gap_s`` seconds.

    Rows are ordered per (unit, time bucket of ``bucket_s``), so a unit with a
    long, dense history is spread over many tasks. A small per-(unit, bucket)
    summary, one row per active bucket, decides whether each bucket's first
    row opens a session and carries the open session's start into the next
    bucket; every row then knows its session's start, and sessions are
    aggregated on (unit, start).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = _timed(un_hi.distinct()).select("unid", "eid", "at").withColumn(
        "bucket", F.floor(seconds_between(epoch, F.col("at")) / F.lit(bucket_s))
    )
    in_bucket = Window.partitionBy("unid", "bucket").orderBy("at")
    # A range frame takes in every row at the same instant, so ties need no order.
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("prev_at", F.lag("at").over(in_bucket)).withColumn(
        "inner_start", F.col("prev_at").isNotNull() & (seconds_between(F.col("prev_at"), F.col("at")) > gap_s)
    )
    summary = rows.groupBy("unid", "bucket").agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.max(F.when(F.col("inner_start"), F.col("at"))).alias("last_inner_start"),
    )
    # One row per unit and active bucket; ordered per unit to link buckets.
    by_unit = Window.partitionBy("unid").orderBy("bucket")
    summary = summary.withColumn("prev_last", F.lag("last_at").over(by_unit)).withColumn(
        "opens", F.col("prev_last").isNull() | (seconds_between(F.col("prev_last"), F.col("first_at")) > gap_s)
    ).withColumn(
        "open_at_end",
        F.last(F.coalesce(F.col("last_inner_start"), F.when(F.col("opens"), F.col("first_at"))), True).over(
            by_unit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).withColumn("carried", F.lag("open_at_end").over(by_unit))
    starts = rows.join(summary.select("unid", "bucket", "opens", "carried"), ["unid", "bucket"])
    is_start = F.col("inner_start") | (F.col("prev_at").isNull() & F.col("opens"))
    starts = starts.withColumn(
        "session_start", F.coalesce(F.max(F.when(is_start, F.col("at"))).over(upto), F.col("carried"))
    )
    return starts.groupBy("unid", "session_start").agg(
        F.max("at").alias("session_end"),
        F.count(F.lit(1)).alias("status_rows"),
        F.count_distinct("eid").alias("incidents"),
    ).select("unid", "session_start", "session_end", "status_rows", "incidents")


def peak_units_on_scene(un_hi: DataFrame, arrived: str = "AR", cleared: str = "CL") -> DataFrame:
    """Per incident, the most units on scene at one instant and the first instant it happened.

    A unit is on scene from its first arrival up to (not including) its first
    clear after that. Per incident, the on/off changes are summed per instant
    and a running sum finds the peak.
    """
    rows = _timed(un_hi)
    first_ar = rows.where(F.col("unit_status") == arrived).groupBy("eid", "unid").agg(F.min("at").alias("on"))
    clears = rows.where(F.col("unit_status") == cleared).select("eid", "unid", F.col("at").alias("cl"))
    spans = first_ar.join(clears, ["eid", "unid"], "left").groupBy("eid", "unid", "on").agg(
        F.min(F.when(F.col("cl") > F.col("on"), F.col("cl"))).alias("off")
    )
    changes = (
        spans.select("eid", F.col("on").alias("at"), F.lit(1).alias("d"))
        .unionByName(spans.where(F.col("off").isNotNull()).select("eid", F.col("off").alias("at"), F.lit(-1).alias("d")))
        .groupBy("eid", "at")
        .agg(F.sum("d").alias("d"))
    )
    order = Window.partitionBy("eid").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = changes.withColumn("on_scene", F.sum("d").over(order))
    return level.groupBy("eid").agg(
        F.max("on_scene").cast("bigint").alias("peak_units"),
        F.min_by("at", F.struct((-F.col("on_scene")).alias("neg"), F.col("at"))).alias("peak_at"),
    )


def status_sequence_anomalies(un_hi: DataFrame) -> DataFrame:
    """Unit histories on a call with an arrival but no dispatch, an arrival before dispatch, or repeated arrivals."""
    per = _timed(un_hi).groupBy(*UNIT_ON_CALL).agg(
        F.min(F.when(F.col("unit_status") == "AR", F.col("at"))).alias("first_ar"),
        F.min(F.when(F.col("unit_status") == "DP", F.col("at"))).alias("first_dp"),
        F.count_distinct(F.when(F.col("unit_status") == "AR", F.col("at"))).alias("ar_times"),
    )
    flags = F.array(
        F.when(F.col("first_ar").isNotNull() & F.col("first_dp").isNull(), F.lit("AR_NO_DP")),
        F.when(F.col("first_ar") < F.col("first_dp"), F.lit("AR_BEFORE_DP")),
        F.when(F.col("ar_times") >= 2, F.lit("REPEAT_AR")),
    )
    return per.select(*UNIT_ON_CALL, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("anomaly"))


def unit_arrival_delays(agency_event: DataFrame, un_hi: DataFrame, status: str = "AR") -> DataFrame:
    """Per call with a readable entry and unit that arrived on it, its first arrival and the seconds from entry to it."""
    calls = (
        agency_event.select("eid", "num_1", "ag_id", "ad_ts").distinct()
        .withColumn("entered", stamp_time("ad_ts")).where(F.col("entered").isNotNull())
    )
    first = (
        _timed(un_hi).where(F.col("unit_status") == F.lit(status))
        .groupBy(*UNIT_ON_CALL).agg(F.min("at").alias("first_arrival_at"))
    )
    gap = seconds_between(F.col("entered"), F.col("first_arrival_at"))
    return calls.join(first, list(CALL)).select(
        "eid", "num_1", "ag_id", "ad_ts", "unid", "first_arrival_at", gap.alias("seconds_after")
    )


def late_unit_arrivals(agency_event: DataFrame, un_hi: DataFrame, window_s: int = 1500, status: str = "AR") -> DataFrame:
    """Units whose first arrival on a call came more than ``window_s`` after the call's entry."""
    return unit_arrival_delays(agency_event, un_hi, status).where(F.col("seconds_after") > window_s)


def unit_sketches(un_hi: DataFrame) -> DataFrame:
    """Per agency and hour, a sketch of the active units."""
    return _timed(un_hi).groupBy("ag_id", hour_start("at").alias("hour")).agg(distinct_sketch("unid").alias("units"))


def approx_distinct_units(sketches: DataFrame, *by: str) -> DataFrame:
    """Per value of the columns ``by``, about how many distinct units :func:`unit_sketches` have seen."""
    return sketches.groupBy(*by).agg(combined_count("units").alias("units"))


def response_time_quantiles(first_arrivals: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Per agency, approximate median and 90th percentile of seconds to first arrival."""
    v = first_arrivals.where(F.col("seconds_to_arrival").isNotNull())
    q = F.percentile_approx("seconds_to_arrival", [0.5, 0.9], accuracy)
    return v.groupBy("ag_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "ag_id", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )
