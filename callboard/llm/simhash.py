"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. It is cut into segments; two fingerprints that
differ in few bits differ in fewer still within one of their segments. Every
distinct fingerprint therefore looks up, per segment, all values within a small
Hamming ball of its own segment, and the complete distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.components import connected_components
from callboard.llm.rows import read_table, row_key, settle

BITS = 64
#: Words in a shingle, and the most bits in which two linked fingerprints differ.
SHINGLE_WORDS = 3
MAX_BITS = 3


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of a text: a bit is set if it is set in over half the shingles' XXH64 hashes.

    Words are what white space separates, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    ones, total = np.zeros(BITS, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, 50_000)]:
        total += len(hashes)
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, as a BIGINT with the same 64 bits."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = [fingerprint(t, shingle_words) for t in texts.to_pylist()]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return simhash(text)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct fingerprints in column ``print`` that differ in 1 to ``max_bits`` bits.

    Of two fingerprints with different values of a segment only one looks up
    the other: the one whose highest differing bit there is 0.
    """
    width = BITS // segments
    radius = max_bits // segments
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    pieces = F.array(*[
        F.struct(F.lit(i).alias("segment"),
                 F.shiftrightunsigned("print", width * i).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for i in range(segments)
    ])
    table = prints.select("print", F.inline(pieces))
    balls = F.array(*[F.struct(F.lit(f).cast("bigint").alias("flip"),
                               F.lit(1 << f.bit_length() >> 1).cast("bigint").alias("top")) for f in flips])
    lookups = (
        table.select(F.col("print").alias("other"), "segment", F.col("value").alias("own"), F.inline(balls))
        .where(F.col("own").bitwiseAND(F.col("top")) == 0)
        .select("other", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"), "flip")
    )
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    return (
        lookups.join(table, ["segment", "value"])
        .where(((F.col("flip") != 0) | (F.col("print") < F.col("other"))) & apart.between(1, max_bits))
        .select(F.least("print", "other").alias("a"), F.greatest("print", "other").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``id``, ``row_key``, ``print`` (BIGINT), ``component`` and ``keeper``.

    ``component`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits; documents with equal fingerprints, those
    without words included, are linked. ``keeper`` is the ``row_key`` of that
    document, so exactly one distinct row of a group equals it. A NULL id is
    never the smallest unless the group has no other. Other columns of
    ``docs`` are ignored; no rows give no rows.
    """
    identity = F.struct(F.col("id").isNull().alias("unknown"), F.col("id"), F.col("row_key"))
    rows = settle(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .select("id", row_key(F.col("id"), F.col("text")).alias("row_key"),
                fingerprints(F.col("text"), shingle_words).alias("print"))
    )
    prints = settle(rows.groupBy("print").agg(F.min(identity).alias("first")))
    groups = connected_components(near_links(prints.select("print"), max_bits)).withColumnRenamed("node", "print")
    named = prints.join(groups, "print", "left").withColumn("group", F.coalesce("component", "print"))
    firsts = named.groupBy("group").agg(F.min("first").alias("least"))
    named = named.select("print", "group").join(firsts, "group").select(
        "print", F.col("least.id").alias("component"), F.col("least.row_key").alias("keeper"))
    return rows.join(named, "print")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id stays."""
    keepers = near_duplicates(docs, id_col, text_col).select(F.col("keeper").alias("__key")).distinct()
    keyed = docs.withColumn("__key", row_key(F.col(id_col), F.col(text_col)))
    return keyed.join(keepers, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
