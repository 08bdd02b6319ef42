"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.sources.workspace import run_dir, shared_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Any executor can read it back, so losing one costs no recomputation of
    what came before.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and kept as a Parquet table in the session's shared folder.

    The shuffle files behind it go as soon as it is written, so a job of many
    such steps needs the disk of its largest step only. A stored table also has
    a known size, by which Spark can choose how to join it.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, purpose)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: Column) -> Column:
    """A never-NULL key that only rows with equal values share; it spreads hot values of one column."""
    parts = [F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("-")) for c in columns]
    return F.md5(F.concat_ws("\u0000", *parts))


def sample_share(rows: int, bound: int) -> float:
    """The share of ``rows`` that keeps a sample near ``bound`` rows."""
    return min(1.0, bound / max(rows, 1))


def hash_sample(key: Column, share: float, salt: int = 0) -> Column:
    """True for about ``share`` of all keys, always the same ones."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(salt)), F.lit(1_000_000)) < int(share * 1_000_000)


def row_groups(batches: Iterator[tuple[pa.Array, ...]], limit: int) -> Iterator[tuple[pa.Array, ...]]:
    """Batches of columns cut into neighbouring rows of about ``limit`` bytes, so that no batch is unpacked whole."""
    for columns in batches:
        size = max(1, len(columns[0]) * limit // max(columns[0].nbytes, 1))
        for start in range(0, len(columns[0]), size):
            yield tuple(c.slice(start, size) for c in columns)
        del columns
        pa.default_memory_pool().release_unused()
