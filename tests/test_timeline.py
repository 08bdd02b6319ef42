"""A long incident's log is numbered by many tasks."""

from pyspark.sql import functions as F

from callboard.plans.timeline import entries, incident_timeline, numbered_ranges
from callboard.sources.schemas import AGENCY_EVENT, EVCOM, UN_HI


def test_a_hot_incident_is_sorted_in_many_tasks(spark):
    """One incident made up for the test, with a line every ten seconds of five hours."""
    lines = spark.range(1800).selectExpr(
        "7L eid", "date_format(timestamp '2026-03-14 06:00:00' + make_interval(0, 0, 0, 0, 0, 0, id * 10), 'yyyyMMddHHmmss') cdts",
        "1 lin_grp", "cast(id as int) lin_ord", "0 comm_key", "concat('line ', id) comm")
    none = [spark.createDataFrame([], schema) for schema in (AGENCY_EVENT, UN_HI)]
    ranges = numbered_ranges(entries(none[0], spark.createDataFrame(lines.collect(), EVCOM), none[1]))
    assert sorted((r.seq, r.detail) for r in incident_timeline(ranges).collect()) == [(i + 1, f"line {i}") for i in range(1800)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = [r["count"] for r in ranges.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_task) >= 6 and max(per_task) < 900
