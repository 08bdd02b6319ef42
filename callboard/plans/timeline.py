"""Everything recorded about an incident as one ordered log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callboard.functions.stamps import stamp_time
from callboard.operators.collect import kept_lines
from callboard.operators.versions import latest_calls

#: The kinds of entries, in their order within a second.
KINDS = ("entered", "comment", "status", "closed")
#: What orders entries of the same kind and second.
ORDER = ("lin_grp", "lin_ord", "ag_id", "num_1", "unid", "detail")


def entries(agency_event: DataFrame, evcom: DataFrame, un_hi: DataFrame) -> DataFrame:
    """One row per call entered or closed, ordinary comment line and unit status; repeated rows count once."""
    calls = latest_calls(agency_event)
    parts = {
        "entered": (calls, "ad_ts", "tycod"),
        "comment": (kept_lines(evcom.distinct()), "cdts", "comm"),
        "status": (un_hi.distinct(), "status_ts", "unit_status"),
        "closed": (calls.where("xdts is not null"), "xdts", "tycod"),
    }

    def part(kind: str) -> DataFrame:
        rows, stamp, detail = parts[kind]
        own = [F.col(c) if c in rows.columns else F.lit(None).cast("int" if c.startswith("lin_") else "string").alias(c) for c in ORDER[:-1]]
        return rows.select("eid", stamp_time(stamp).alias("at"), F.lit(KINDS.index(kind)).alias("place"), *own, F.col(detail).alias("detail"))

    return reduce(DataFrame.unionByName, map(part, KINDS))


def numbered_ranges(rows: DataFrame, range_s: int = 60) -> DataFrame:
    """:func:`entries` with their ``range`` of ``range_s`` seconds and their ``place_in_range`` from 1; those without a time come last.

    So an incident that lasts for hours is sorted by many tasks, however many entries it has.
    """
    start = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "at") / range_s)
    order = [F.col(c).asc_nulls_last() for c in ("at", "place", *ORDER)]
    rows = rows.withColumn("range", F.coalesce(start, F.lit((1 << 63) - 1)))
    return rows.withColumn("place_in_range", F.row_number().over(Window.partitionBy("eid", "range").orderBy(*order)))


def incident_timeline(ranges: DataFrame) -> DataFrame:
    """Every incident's entries, numbered from 1: each of its :func:`numbered_ranges` counts on where the ones before it end.

    ``ranges`` is read twice, the second time for its sizes only, so it is best stored before.
    """
    before = Window.partitionBy("eid").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("eid", "range").agg(F.count("*").alias("n")).select(
        "eid", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("place") + 1)
    return ranges.join(sizes, ["eid", "range"]).select(
        "eid", (F.col("before") + F.col("place_in_range")).alias("seq"), "at", kind.alias("kind"), "ag_id", "num_1", "unid", "detail")
