"""Removes long passages that repeat across documents, all but their first occurrence.

Every run of ``window`` words is an edge of a De Bruijn graph, which leads from
its first words to its last ones. Edges that several documents share are joined
to paths as long as no occurrence branches off, and a path knows where it
occurs first. Its words there are compared with those of every later occurrence
before any word goes.

Few edges repeat, so the others are sorted out first: every edge has an anchor,
the least of the short word groups in it, and equal edges have equal anchors.
Neighbouring edges mostly share theirs, so comparing anchors is cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from callboard.llm.rows import read_table, row_groups, store
from callboard.llm.word_pointers import Words

#: Words that must repeat in a row, and words of an anchor.
WINDOW_WORDS = 13
ANCHOR_WORDS = 5
SHARD_BYTES = 8_000_000
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[9:14] = NOT_SPACE[32] = False
ODD = np.uint64(0x9E3779B97F4A7C15)

PROOFS = ArrayType(StructType().add("anchor", LongType()).add("code", IntegerType()).add("size", LongType()).add("proof", BinaryType()))
CUT = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("text", StringType())


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def word_hashes(words: Words) -> np.ndarray:
    sizes = words.ends - words.starts
    hashes, left, skip = sizes.astype(np.uint64), np.arange(len(sizes)), 0
    while len(left):
        hashes[left] = scramble(hashes[left] * ODD + words.eight_bytes(left, skip))
        skip += 8
        left = left[sizes[left] > skip]
    return hashes


def group_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        out = out * ODD + hashes[i : i + len(out)]
    return scramble(out)


class Edges:
    """The word windows of a shard of texts, in stretches of neighbours with the same anchor."""

    def __init__(self, texts: pa.Array, window: int):
        words = Words(texts, NOT_SPACE)
        hashes = word_hashes(words)
        edges = group_hashes(hashes, window)
        short = group_hashes(hashes, min(ANCHOR_WORDS, window))
        anchors = short[: len(edges)].copy()
        for i in range(1, len(short) - len(edges) + 1):
            np.minimum(anchors, short[i : i + len(edges)], out=anchors)
        inside = words.rows[: len(edges)] == words.rows[window - 1 :]  # no window spans two texts
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1])
        last = inside.copy()
        last[:-1] &= ~inside[1:] | (anchors[1:] != anchors[:-1])
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.rows = words.rows[self.starts]
        self.places = self.starts - words.firsts[self.rows]
        self.anchors = anchors[self.starts].view(np.int64)
        # what tells edges with the same anchor apart; 0 stands beside a text's first and last edge
        self.codes = np.zeros(len(edges) + 2, np.int32)
        self.codes[1:-1][inside] = np.maximum(edges[inside] >> np.uint64(33), 1)

    def stretches(self) -> pa.Array:
        """The codes of every stretch, with the ones before and after it."""
        sizes = self.ends - self.starts + 2
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(self.starts - offsets[:-1], sizes)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(self.codes[places]))


def find_edges(docs: DataFrame, window: int, whole: bool) -> DataFrame:
    """``(anchor, id)`` of every stretch of edges in ``docs (id, text)``, and with ``whole`` also its ``start`` and ``codes``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, ids in row_groups(((b["text"], b["id"]) for b in batches), SHARD_BYTES):
            edges = Edges(texts, window)
            columns = {"anchor": pa.array(edges.anchors), "id": ids.take(pa.array(edges.rows))}
            if whole:
                columns |= {"start": pa.array(edges.places, pa.int64()), "codes": edges.stretches()}
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("text", "id").mapInArrow(find, f"anchor long, id {kind}" + (", start long, codes array<int>" if whole else ""))


def repeated_paths(edges: DataFrame) -> DataFrame:
    """Paths of repeated edges: ``(anchor, code)`` of the first one, its first place ``(source, place)`` and the number of ``edges``.

    Two edges are joined if each occurrence of one is followed by the other,
    and each occurrence of the other follows the one. Both then occur first in
    the same document, side by side, and so do all edges of a path.
    """

    def only(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)

    repeated = edges.groupBy("anchor", "code").agg(
        F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("last"), only("before"), only("after")).where("first.id < last")
    along = Window.partitionBy("first.id").orderBy("first.place", "anchor", "code")
    joined = (F.lag("first.place").over(along) + 1 == F.col("first.place")) & (F.lag("after").over(along) == F.col("code")) & (
        F.lag("code").over(along) == F.col("before"))
    steps = repeated.select("anchor", "code", "first.*", F.coalesce(joined, F.lit(False)).alias("joined"))
    along = Window.partitionBy("id").orderBy("place", "anchor", "code")
    numbered = steps.withColumn("path", F.sum((~F.col("joined")).cast("int")).over(along))
    return numbered.groupBy("id", "path").agg(
        F.min(F.struct("place", "anchor", "code")).alias("head"), F.count("*").alias("edges")
    ).select("head.anchor", "head.code", F.col("id").alias("source"), "head.place", "edges")


def digest(words: list[bytes], start: int, size: int) -> bytes:
    return hashlib.md5(b" ".join(words[start : start + size])).digest()


@F.arrow_udf(PROOFS)
def proofs(texts: pa.Array, paths: pa.Array) -> pa.Array:
    """What the paths of a text say, as digests of their words."""
    out = []
    for text, own in zip(texts.to_pylist(), paths.to_pylist()):
        words = text.encode().split()
        out.append([{"anchor": p["anchor"], "code": p["code"], "size": p["size"], "proof": digest(words, p["start"], p["size"])} for p in own])
    return pa.array(out, to_arrow_type(PROOFS))


@F.arrow_udf(CUT)
def cut_repeats(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Texts without the spans whose words match their proof; the words left are joined by one space."""
    for texts, spans in row_groups(batches, SHARD_BYTES):
        total, removed, kept = [], [], []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            words = (text or "").encode().split()
            total.append(len(words))
            edges = np.zeros(len(words) + 1, np.int64)
            for s in own or []:
                if s["start"] + s["size"] <= len(words) and digest(words, s["start"], s["size"]) == s["proof"]:
                    edges[s["start"]] += 1
                    edges[s["start"] + s["size"]] -= 1
            if own:
                left = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                words = [words[i] for i in left.tolist()]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         ["n_words", "n_removed", "text"])


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``(id, n_words, n_removed, text)`` per document, its text without the words of repeated passages.

    A word goes if ``window`` words in a row around it also stand, in the same
    way, in a document with a smaller id. Words are what ASCII white space
    separates; those that stay are joined by one space. NULL texts have no
    words. Rows with a NULL id stay whole and take nothing from others; rows
    that share an id take nothing from each other. Other columns of ``docs``
    are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null and text is not null")
    shared = store(find_edges(known, window, False).groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where(
        "a < b").select("anchor"), "anchors")
    stretches = store(find_edges(known, window, True).join(shared, "anchor"), "edges")
    inner = F.size("codes") - 2
    codes = F.arrays_zip(*[F.slice("codes", i, inner).alias(name) for i, name in ((2, "code"), (1, "before"), (3, "after"))])
    edges = stretches.select("anchor", "id", "start", F.posexplode(codes).alias("step", "edge")).select(
        "anchor", "id", (F.col("start") + F.col("step")).alias("place"), "edge.*")

    by_source = store(repeated_paths(edges).groupBy("source").agg(F.collect_list(F.struct(
        "anchor", "code", F.col("place").alias("start"), (F.col("edges") + window - 1).alias("size"))).alias("paths")), "paths")
    proven = store(known.join(by_source, F.col("id") == F.col("source")).select("source", F.inline(proofs("text", "paths"))), "proofs")
    spans = store(edges.join(proven, ["anchor", "code"]).where("id > source").groupBy("id").agg(
        F.collect_list(F.struct(F.col("place").alias("start"), "size", "proof")).alias("spans")), "spans")
    cut = docs.join(spans, "id", "left").select("id", cut_repeats("text", "spans").alias("cut"))
    return cut.select("id", "cut.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat passages of earlier ones, and a digest of the words that stay."""
    left = drop_repeats(read_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
