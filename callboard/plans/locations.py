"""Reports over incident locations: labels, busiest addresses, repeat calls to an address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.sketches import combined_count, distinct_sketch
from callboard.functions.stamps import hour_start, seconds_between, stamp_time
from callboard.functions.text import address_label, cross_label


def location_labels(common_event: DataFrame) -> DataFrame:
    """Distinct (eid, address, cross) labels: parts trimmed, upper-cased and joined."""
    return common_event.select("eid", address_label().alias("address"), cross_label().alias("cross")).distinct()


def incident_addresses(common_event: DataFrame) -> DataFrame:
    """Distinct non-NULL (eid, address) pairs."""
    return location_labels(common_event).where(F.col("address").isNotNull()).select("eid", "address").distinct()


def top_locations(common_event: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with most incidents, ties by address; ranked 1 to ``k``.

    The cut is a top-k sort (each partition keeps its best ``k`` before one
    small merge), so the ranking never sorts every address in one task.
    """
    counts = incident_addresses(common_event).groupBy("address").agg(F.count(F.lit(1)).alias("incidents"))
    top = counts.orderBy(F.col("incidents").desc(), F.col("address").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("incidents").desc(), F.col("address").asc()))
    return top.select(rank.cast("int").alias("rank"), "address", "incidents")


def repeat_locations(agency_event: DataFrame, common_event: DataFrame, window_s: int = 3600) -> DataFrame:
    """Incidents at an address that had another incident at most ``window_s`` earlier.

    The prior incident is the one just before in (entry, eid) order at the
    same address. Rows are partitioned by address *and* time bucket of
    ``window_s``, so a busy address is spread over many tasks; the first
    incident of a bucket looks back at the last one of the previous bucket.
    """
    entries = agency_event.groupBy("eid").agg(F.min(stamp_time("ad_ts")).alias("entered")).where(
        F.col("entered").isNotNull()
    )
    at = incident_addresses(common_event).join(entries, "eid")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    at = at.withColumn("bucket", F.floor(seconds_between(epoch, F.col("entered")) / F.lit(window_s)))
    order = Window.partitionBy("address", "bucket").orderBy("entered", "eid")
    with_prev = at.withColumn("prev", F.lag(F.struct("entered", "eid")).over(order))
    last_of_bucket = at.groupBy("address", "bucket").agg(F.max(F.struct("entered", "eid")).alias("tail")).select(
        "address", (F.col("bucket") + 1).alias("bucket"), "tail"
    )
    joined = with_prev.join(last_of_bucket, ["address", "bucket"], "left")
    prior = F.coalesce(F.col("prev"), F.col("tail"))
    gap = seconds_between(prior["entered"], F.col("entered"))
    return joined.where(prior.isNotNull() & (gap <= window_s)).select(
        "eid", "address", prior["eid"].alias("prior_eid"), gap.alias("gap_s")
    )


def address_sketches(agency_event: DataFrame, common_event: DataFrame) -> DataFrame:
    """Per zone and hour of entry, a sketch of the addresses with calls; calls without a readable entry have a NULL hour."""
    zones = agency_event.select("eid", "esz", hour_start(stamp_time("ad_ts")).alias("hour")).distinct()
    return zones.join(incident_addresses(common_event), "eid").groupBy("esz", "hour").agg(distinct_sketch("address").alias("addresses"))


def approx_distinct_locations_by_zone(sketches: DataFrame) -> DataFrame:
    """Per zone, about how many distinct addresses had calls in the hours of ``sketches``."""
    return sketches.groupBy("esz").agg(combined_count("addresses").alias("addresses"))
