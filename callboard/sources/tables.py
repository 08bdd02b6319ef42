"""Parquet sources with declared schemas.

Each table lives at ``{location}/{name}.parquet`` (a file or a folder of
files). Reading applies the declared schema, so no inference pass runs, and
turns empty strings into NULL, which is how the originating database stores
them. Blank handling is a projection, so column pruning and pushed filters
still reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from callboard.sources.schemas import TABLE_SCHEMAS


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every empty string column value becomes NULL; other values are untouched."""
    cols = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, location: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A table exactly as stored, with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


def read_table(spark: SparkSession, location: str, name: str, schema: StructType | None = None,
               raw_filter: Column | None = None) -> DataFrame:
    """A table with its declared schema, empty strings read as NULL.

    ``raw_filter`` applies to the stored values before empty strings become
    NULL, so a plain column comparison reaches the parquet scan as a pushed
    filter (a comparison on the NULL-for-empty projection cannot).
    """
    raw = read_raw(spark, location, name, schema)
    if raw_filter is not None:
        raw = raw.where(raw_filter)
    return blank_to_null(raw)


@dataclass(frozen=True)
class Sources:
    """The four dispatch sources a refresh reads."""

    agency_event: DataFrame
    common_event: DataFrame
    evcom: DataFrame
    un_hi: DataFrame


def read_sources(spark: SparkSession, location: str, entered_after: str | None = None,
                 entered_before: str | None = None) -> Sources:
    """The four sources from parquet, blanks read as NULL.

    ``entered_after`` / ``entered_before`` (stamps) keep only calls whose
    ``ad_ts`` sorts above / below them, tested on the stored text inside the
    scan; a refresh passes the cutoff of its widest window, which selects
    exactly the calls it can use.
    """
    calls_filter = None
    if entered_after is not None:
        calls_filter = F.col("ad_ts") > F.lit(entered_after)
    if entered_before is not None:
        below = F.col("ad_ts") < F.lit(entered_before)
        calls_filter = below if calls_filter is None else calls_filter & below
    return Sources(
        read_table(spark, location, "agency_event", raw_filter=calls_filter),
        *(read_table(spark, location, n) for n in ("common_event", "evcom", "un_hi")),
    )


def read_board(spark: SparkSession, location: str, name: str = "hot_board") -> DataFrame:
    """A stored board, blanks read as NULL."""
    return read_table(spark, location, name)
