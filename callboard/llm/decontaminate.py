"""Benchmark passages in training documents, found with an FM-index per shard of text.

A shard is a few million characters of neighbouring documents. Its words become
symbols: each word of the benchmark has its own, and any other word ends a run,
because no benchmark phrase can span it. Runs shorter than every phrase cannot
hold one and stay out of the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from callboard.llm.fm_index import FMIndex
from callboard.llm.rows import read_table, row_groups

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words of a benchmark item that must stand together in a document.
WINDOW_WORDS = 10
#: Bytes of documents in one index, and characters of benchmark texts in one broadcast set of phrases.
SHARD_BYTES = 4_000_000
PHRASE_SET_CHARS = 16_000_000

FOUND = "struct<n_words:bigint,n_hit:bigint,hits:array<struct<start:int,end:int>>,items:array<string>>"
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string())),
])


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


class Phrases:
    """The distinct windows of a set of benchmark items, as symbols."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.symbol: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            line = [self.symbol.setdefault(w, len(self.symbol) + 2) for w in words(text)]
            for i in range(max(1, len(line) - window + 1) if line else 0):
                owners.setdefault(tuple(line[i : i + window]), set()).add(item)
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.lines = np.zeros((len(owners), window), np.int64)
        for i, phrase in enumerate(owners):
            self.lines[i, : len(phrase)] = phrase
        self.shortest = int(self.lengths.min()) if owners else 0

    def find(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word of every document in the shard; phrase and first word of every occurrence."""
        symbols, firsts = [], [0]
        for text in texts:
            symbols.append(np.fromiter(map(self.symbol.get, words(text), repeat(1)), np.int64))
            firsts.append(firsts[-1] + len(symbols[-1]) + 1)
        # a 1 stands for a foreign word and closes every document
        line = np.concatenate([x for s in symbols for x in (s, [1])]).astype(np.int64)
        breaks = np.flatnonzero(line == 1)
        runs = np.diff(breaks, prepend=-1)  # words of a run and the 1 that ends it
        kept = np.flatnonzero(np.repeat(runs > self.shortest, runs)) if self.shortest else np.empty(0, np.int64)
        if not len(kept):
            return np.array(firsts), np.empty(0, np.int64), np.empty(0, np.int64)
        index = FMIndex(line[kept])
        low, high = index.search(self.lines, self.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return np.array(firsts), phrase, kept[index.locate(rows)]


def search_shard(texts: list[str | None], phrases: Phrases, before: list[dict | None]) -> list[dict]:
    """What each document holds of ``phrases``, joined with what was found in it ``before``."""
    firsts, phrase, at = phrases.find(texts)
    edges = np.zeros(firsts[-1] + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + phrases.lengths[phrase], -1)
    items: dict[int, set[str]] = {}
    for doc, found in np.unique(np.stack([np.searchsorted(firsts, at, "right") - 1, phrase]), axis=1).T.tolist():
        items.setdefault(doc, set()).update(phrases.owners[found])
    for doc, old in enumerate(before):
        if old and old["hits"]:
            items.setdefault(doc, set()).update(old["items"])
            for span in old["hits"]:
                edges[firsts[doc] + span["start"]] += 1
                edges[firsts[doc] + span["end"]] -= 1
    hit = np.cumsum(edges) > 0
    out = [{"n_words": n - 1, "n_hit": 0, "hits": [], "items": []} for n in np.diff(firsts).tolist()]
    for doc, names in items.items():
        own = np.diff(hit[firsts[doc] : firsts[doc + 1]].astype(np.int8), prepend=0)
        spans = list(zip(np.flatnonzero(own == 1).tolist(), np.flatnonzero(own == -1).tolist()))
        out[doc] |= {"n_hit": sum(b - a for a, b in spans), "hits": [{"start": a, "end": b} for a, b in spans], "items": sorted(names)}
    return out


def phrase_sets(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """The benchmark's phrases in sets of bounded size, so neither the driver nor a broadcast holds more than one whole."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    sets = chars // PHRASE_SET_CHARS + 1
    for i in range(sets):
        yield Phrases([tuple(r) for r in items.where(F.pmod(F.xxhash64("text", "item"), F.lit(sets)) == i).collect()], window)


def benchmark_hits(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                   window: int = WINDOW_WORDS) -> Column:
    """What a text column holds of a benchmark: word count, hit words, their merged spans and the items.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Any ``window`` consecutive words of an item count; a shorter item
    counts whole, one without words never. Spans count words from 0, end
    exclusive. NULL and empty texts have no words; an empty benchmark hits
    nothing; a NULL item id is listed as the empty text.
    """
    found = F.lit(None).cast(FOUND)
    for phrases in phrase_sets(benchmark, id_col, text_col, window):
        found = _search(phrases, benchmark.sparkSession)(text, found)
    return found


def _search(phrases: Phrases, spark: SparkSession):
    shared = spark.sparkContext.broadcast(phrases)

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in row_groups(batches, SHARD_BYTES):
            yield pa.array(search_shard(texts.to_pylist(), shared.value, before.to_pylist()), FOUND_ARROW)

    return search


@F.arrow_udf(StringType())
def cut_words(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Texts without the given spans of words; what stood between two of them stays."""
    out = []
    for text, spans in zip(texts.to_pylist(), hits.to_pylist()):
        if text and spans:
            raw = text.encode()
            places = [m.span() for m in WORD.finditer(raw.lower())]
            edges = [0, *(x for s in spans for x in (places[s["start"]][0], places[s["end"] - 1][1])), len(raw)]
            text = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
        out.append(text)
    return pa.array(out, pa.string())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of which items."""
    hits = benchmark_hits(F.col("text"), read_table(spark, folder, "benchmark"))
    found = read_table(spark, folder, "documents").select("doc_id", hits.alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
