"""Input quality: per-column profiles, repeated rows, typed landing with a quarantine, stamp parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from callboard.functions.stamps import is_readable, stamp_suffix, stamp_time
from callboard.sources.schemas import OWN_STAMP, STAMP_COLUMNS


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column of ``df`` (read raw): rows, NULLs, empty strings, padded strings, unreadable stamps.

    One aggregation computes every column's measures; the result is then
    turned into one row per column.
    """
    measures = [F.count(F.lit(1)).alias("rows")]
    structs = []
    for f in df.schema.fields:
        c, is_text = F.col(f.name), isinstance(f.dataType, StringType)
        i = len(structs)
        measures.append(F.sum(c.isNull().cast("int")).alias(f"n{i}"))
        measures.append(F.sum((c == "").cast("int")).alias(f"e{i}") if is_text else F.lit(0).alias(f"e{i}"))
        measures.append(F.sum(c.rlike(r"^\s|\s$").cast("int")).alias(f"p{i}") if is_text else F.lit(None).alias(f"p{i}"))
        unreadable = c.isNotNull() & (c != "") & ~is_readable(c)
        measures.append(F.sum(unreadable.cast("int")).alias(f"u{i}") if f.name in STAMP_COLUMNS else F.lit(None).alias(f"u{i}"))
        structs.append((f.name, is_text, f.name in STAMP_COLUMNS))
    agg = df.agg(*measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("null_values"),
                F.coalesce(F.col(f"e{i}"), F.lit(0)).cast("bigint").alias("empty_values"),
                (F.coalesce(F.col(f"p{i}"), F.lit(0)) if text else F.lit(None)).cast("bigint").alias("padded_values"),
                (F.coalesce(F.col(f"u{i}"), F.lit(0)) if stamp else F.lit(None)).cast("bigint").alias("unreadable_stamps"),
            )
            for i, (name, text, stamp) in enumerate(structs)
        ]
    )
    return agg.select(F.lit(table_name).alias("table_name"), "rows", F.inline(rows)).select(
        "table_name", "column_name", "rows", "null_values", "empty_values", "padded_values", "unreadable_stamps"
    )


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of every table, one row per table and column."""
    out = None
    for name, df in tables.items():
        p = column_profile(name, df)
        out = p if out is None else out.unionByName(p)
    return out


def duplicate_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, extra copies and repeated groups of one table (NULL equal to NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum((F.col("copies") > 1).cast("int")).alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
        F.coalesce("repeated_groups", F.lit(0)).cast("bigint").alias("repeated_groups"),
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        d = duplicate_rows(name, df)
        out = d if out is None else out.unionByName(d)
    return out


def quarantine_flag(table_name: str) -> F.Column:
    """True for rows whose own stamp is missing or unreadable; tables without one never quarantine."""
    own = OWN_STAMP.get(table_name)
    if own is None:
        return F.lit(False)
    return ~is_readable(own)


def stamp_normalize(agency_event: DataFrame) -> DataFrame:
    """Each call row's stamps as wall-clock times, the entry stamp's suffix, and whether it is readable."""
    return agency_event.select(
        "eid", "num_1", "ad_ts",
        stamp_time("ad_ts").alias("entered_at"),
        stamp_time("udts").alias("updated_at"),
        stamp_time("xdts").alias("closed_at"),
        stamp_suffix("ad_ts").alias("ad_suffix"),
        is_readable("ad_ts").alias("readable"),
    )
