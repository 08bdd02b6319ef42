"""Lexical search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

from callboard.llm import lexical


def expected(docs, queries, k):
    counts = [(i, Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower()))) for i, t in docs if i is not None]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    out = []
    for item in {q for q, _ in queries}:
        terms = {t for q, text in queries if q == item for t in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in terms}
        scores = [(-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * sum(c.values()) * n // total))) for t in terms if c[t]), i)
                  for i, c in counts if c]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out, key=repr)


def test_equals_scoring_every_document(spark, monkeypatch):
    pick = random.Random(9)
    vocabulary = ["The", "a", "é1", "日本", "42"] + [f"word{i}" for i in range(60)]

    def text(most):
        return pick.choice([" ", "-"]).join(pick.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=pick.randint(0, most)))

    docs = [(i, text(60)) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (None, "a the"), (5, docs[5][1]), (2002, "word3 " * 9000)]
    queries = [(i, text(15)) for i in range(12)] + [(20, None), (21, "unknown words"), (22, "the"), (22, "a the"), (None, "42"), (23, docs[7][1])]
    df = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, score int, item string").repartition(3)
    items = spark.createDataFrame(queries, "item_id int, text string")
    for shard, query_set, k in ((8_000_000, 16_000_000, 10), (2_000, 200, 3)):
        monkeypatch.setattr(lexical, "QUERY_SET_CHARS", query_set)
        monkeypatch.setattr(lexical, "SHARD_BYTES", shard)
        got = sorted((tuple(r) for r in lexical.search_documents(df, items, k).collect()), key=repr)
        assert got == expected(docs, queries, k)


def test_intervals_that_cannot_win_stay_closed():
    import numpy as np

    impact = np.array([1] * 500 + [9] + [1] * 499)
    shard = lexical.Shard(np.zeros(1000, np.int64), np.arange(1000), impact, 1000, 1)
    docs, scores = shard.search(np.array([0]), 2, 1)
    assert (docs.tolist(), scores.tolist()) == ([500], [9])


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical.search_documents(none, items).count() == 0
    assert lexical.search_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.where("false")).count() == 0
