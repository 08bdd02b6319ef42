"""The jobs that apply corpus operators to a folder of tables, against plain Python on the odd tables."""

import hashlib

from callboard.llm import divergence, lexical, repeats
from tests.llm import test_divergence, test_lexical, test_repeats


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def test_source_divergence(spark, odd):
    rows = divergence.source_divergence(spark, odd)
    assert rows.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    docs = table(spark, odd, "documents", "text", "lang", "source")
    assert sorted(map(tuple, rows.collect())) == test_divergence.expected(docs, 3, 200)


def test_benchmark_matches(spark, odd):
    rows = lexical.benchmark_matches(spark, odd)
    assert [c for c, _ in rows.dtypes] == ["item_id", "rank", "doc_id", "score"] and [t for _, t in rows.dtypes[1:]] == ["int", "bigint", "bigint"]
    want = test_lexical.expected(table(spark, odd, "documents", "doc_id", "text"), table(spark, odd, "benchmark", "item_id", "text"), 50)
    assert sorted(map(tuple, rows.collect()), key=repr) == want


def test_repeated_passages(spark, odd):
    rows = repeats.repeated_passages(spark, odd)
    assert rows.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest())
            for _, i, n, gone, text in test_repeats.expected(table(spark, odd, "documents", "doc_id", "text"), 13)]
    assert sorted(map(tuple, rows.collect())) == sorted(want)
    assert any(gone for _, _, gone, _ in want)
