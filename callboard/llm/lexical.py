"""Ranked lexical search: the documents that match each query's words best.

Documents are searched in shards. A shard keeps, for every query word, the
documents that hold it with their impact on the score, and a sparse table that
answers which impact is the greatest between any two documents. The sum of those
maxima over a query's words bounds every score in an interval of documents. The
interval with the highest bound is opened first, at the document with the
greatest impact, and intervals that cannot reach the best ``k`` stay closed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructType
from pyspark.sql.window import Window

from callboard.llm.rows import read_table, row_groups

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
K = 50
SHARD_BYTES = 8_000_000
#: Characters of queries that one search of the documents answers.
QUERY_SET_CHARS = 16_000_000
#: Intervals opened in one step.
WIDTH = 64


def term_list(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode().lower())


class Queries:
    """A set of queries as numbers of their different terms."""

    def __init__(self, rows: list[tuple[object, str | None]]):
        self.number: dict[bytes, int] = {}
        terms: dict[object, set[int]] = {}
        for item, text in rows:
            terms.setdefault(item, set()).update(self.number.setdefault(t, len(self.number)) for t in term_list(text))
        self.items = list(terms)
        self.terms = [np.array(sorted(t), np.int64) for t in terms.values()]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms of each text; then term, text and occurrences of the query terms, by term and text."""
        sizes, found = np.zeros(len(texts), np.int64), []
        for row, text in enumerate(texts):
            terms = term_list(text.as_py())
            sizes[row] = len(terms)
            known = np.fromiter(map(self.number.get, terms, repeat(-1)), np.int64, len(terms))
            found.append(known[known >= 0] * len(texts) + row)
        keys, times = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.int64),) * 2
        return sizes, *np.divmod(keys, max(len(texts), 1)), times


class Shard:
    """The impacts of query terms in some documents, by term and document, with range maxima."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int, terms: int):
        self.docs, self.doc, self.impact = docs, doc, np.append(impact, 0)
        self.keys = np.append(term * docs + doc, np.iinfo(np.int64).max)
        self.bounds = np.searchsorted(term, np.arange(terms + 1))
        best = np.arange(len(impact), dtype=np.int32)
        self.best = [best]  # place of the greatest impact among 1, 2, 4, ... neighbours
        longest = int(np.diff(self.bounds).max(initial=0))
        for step in (1 << i for i in range(longest.bit_length() - 1)):
            one, other = best[:-step], best[step:]
            best = np.where(impact[one] >= impact[other], one, other)
            self.best.append(np.append(best, np.zeros(len(impact) - len(best), np.int32)))
        self.best = np.stack(self.best)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The places of the greatest impacts in ranges of places; one past the last place for an empty range."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        one = self.best[level, np.minimum(low, len(self.doc) - 1)]
        other = self.best[level, np.maximum(high - (1 << level), 0)]
        return np.where(size > 0, np.where(self.impact[one] >= self.impact[other], one, other), len(self.doc))

    def search(self, terms: np.ndarray, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores; among them are the ``k`` best whose score is at least ``floor``."""
        terms = terms[self.bounds[terms] < self.bounds[terms + 1]]
        docs, scores = [np.empty(0, np.int64)], np.empty(0, np.int64)
        low, high = self.bounds[terms][None], self.bounds[terms + 1][None]
        top = self.greatest(low, high)
        bound = self.impact[top].sum(axis=1)
        while True:
            open_ = bound >= floor
            low, high, top, bound = low[open_], high[open_], top[open_], bound[open_]
            if not len(bound) or not len(terms):
                return np.concatenate(docs), scores
            now = np.argpartition(-bound, WIDTH)[:WIDTH] if len(bound) > WIDTH else np.arange(len(bound))
            peak = top[now]
            doc = self.doc[peak[np.arange(len(now)), self.impact[peak].argmax(axis=1)]]
            key = terms * self.docs + doc[:, None]
            place = np.searchsorted(self.keys, key)
            held = self.keys[place] == key
            docs.append(doc)
            scores = np.concatenate([scores, (self.impact[place] * held).sum(axis=1)])
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            rest = np.ones(len(bound), bool)
            rest[now] = False
            parts = np.concatenate([low[now], place + held]), np.concatenate([place, high[now]])
            peaks = self.greatest(*parts)
            low, high, top, bound = (np.concatenate([old[rest], new]) for old, new in (
                (low, parts[0]), (high, parts[1]), (top, peaks), (bound, self.impact[peaks].sum(axis=1))))


def document_counts(docs: DataFrame, queries) -> dict[int, int]:
    """The documents that hold each query term; under -1 those with any term, under -2 all occurrences of terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.value.number) + 2, np.int64)
        for (texts,) in row_groups(((b["text"],) for b in batches), SHARD_BYTES):
            sizes, term, _, _ = queries.value.read(texts)
            held += np.bincount(term, minlength=len(held))
            held[-1] += np.count_nonzero(sizes)
            held[-2] += sizes.sum()
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": np.where(places < len(held) - 2, places, places - len(held)), "n": held[places]})

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counts.collect()}


def best(hits: DataFrame, k: int, *group: Column) -> DataFrame:
    order = Window.partitionBy("item", *group).orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = K, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` documents that match each query best.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in small
    letters. A term weighs more the fewer documents hold it; repeating it in a
    document adds ever less, and less in a long one. A query counts each of its
    terms once; rows that share an item are one query. Equal scores go to the
    smaller id, a whole number; documents with score 0 are not listed. NULL
    texts have no terms, rows with a NULL id take no part. A repeated document
    is ranked as often as it occurs.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = queries.select(F.col(item_col).alias("item"), F.col(query_col).alias("text"))
    sets = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_SET_CHARS + 1
    hit = StructType().add("item", rows.schema["item"].dataType).add("id", LongType()).add("score", LongType())
    hits = docs.sparkSession.createDataFrame([], hit)
    for i in range(sets):
        # a query set has a bounded size, so it fits the driver and every worker
        own = Queries([tuple(r) for r in rows.where(F.pmod(F.xxhash64("item"), F.lit(sets)) == i).collect()])
        hits = hits.unionByName(_hits(docs, own, hit, k))
    # one query's hits come from every task: the best of each part first, then the best of those
    ranked = best(best(hits, k, F.pmod(F.xxhash64("id"), F.lit(64))).drop("rank"), k)
    return ranked.select("item", "rank", "id", "score")


def _hits(docs: DataFrame, queries: Queries, hit: StructType, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each query."""
    context = docs.sparkSession.sparkContext
    held = document_counts(docs, context.broadcast(queries))
    n, total = held.get(-1, 0), held.get(-2, 0)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(queries.number))], np.int64)
    shared = context.broadcast((queries, weight))
    items = pa.array(queries.items, to_arrow_type(hit["item"].dataType))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.items)
        for texts, ids in row_groups(((b["text"], b["id"]) for b in batches), SHARD_BYTES):
            sizes, term, doc, times = queries.read(texts)
            if not len(term):
                continue
            norm = 50 + 50 * sizes * n // total
            shard = Shard(term, doc, weight[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[doc])), len(texts), len(weight))
            ids = ids.to_numpy()
            for i, terms in enumerate(queries.terms):
                old_ids, old_scores = found[i]
                new, scores = shard.search(terms, int(old_scores[-1]) if len(old_scores) == k else 1, k)
                new, scores = np.concatenate([old_ids, ids[new]]), np.concatenate([old_scores, scores])
                order = np.lexsort((new, -scores))[:k]
                found[i] = new[order], scores[order]
        item = np.repeat(np.arange(len(found)), [len(f) for f, _ in found])
        if len(item):
            yield pa.RecordBatch.from_arrays([items.take(pa.array(item)), *(
                pa.array(np.concatenate(c)) for c in zip(*found))], ["item", "id", "score"])

    return docs.select("text", "id").mapInArrow(find, hit).where("score > 0")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item in their words."""
    found = search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
