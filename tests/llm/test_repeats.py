"""Repeated passages against a plain comparison of all word windows, on texts made up for the test."""

import random

from callboard.llm import repeats


def expected(docs, window):
    """The words left of each document, in the order of ``docs``."""
    lines = [(i, (t or "").encode().split()) for i, t in docs]
    first = {}
    for i, words in lines:
        for at in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[at : at + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, words in lines:
        gone = {at + k for at in range(len(words) - window + 1 if i is not None else 0)
                if first[tuple(words[at : at + window])] < i for k in range(window)}
        out.append((i is None, i or 0, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


def check(spark, docs, window):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, place int, codes string").repartition(3)
    got = sorted((r.id is None, r.id or 0, r.n_words, r.n_removed, r.text) for r in repeats.drop_repeats(df, window=window).collect())
    assert got == expected(docs, window)
    return got


def test_equals_a_comparison_of_all_windows(spark):
    pick = random.Random(8)
    vocabulary = ["a", "b", "é", "verylongwordverylongword", "c,", "c d", "\x00", "\x00\x00"]
    docs = []
    for i in range(40):
        text = pick.choices(vocabulary[: pick.randint(1, 8)], k=pick.randint(0, 40))
        if docs and pick.random() < 0.6:
            other = (docs[pick.randrange(len(docs))][1] or "").split()
            at = pick.randint(0, len(text))
            text[at:at] = other[pick.randint(0, 5) : pick.randint(5, 30)]
        docs.append((i * 3, pick.choice([" ", "\n ", "\t"]).join(text)))
    pick.shuffle(docs)
    docs += [(500, None), (501, ""), (502, " \n"), (None, docs[0][1]), (503, docs[0][1]), (503, docs[1][1]), (504, "a b " * 3000)]
    assert any(removed for *_, removed, _ in check(spark, docs, 4))


def test_branching_passages(spark):
    """A passage of one document returns in pieces, shifted, and with other words around it."""
    w = [f"w{i}" for i in range(80)]
    docs = [(1, " ".join(w)), (2, " ".join(w[10:40] + ["x"] + w[35:60])), (3, " ".join(["y"] + w[20:33])), (4, " ".join(w[20:32])),
            (5, " ".join(w[30:60] + w[0:30])), (6, " ".join(w[5:30] * 3))]
    got = check(spark, docs, 13)
    assert [removed for *_, removed, _ in got] == [0, 55, 13, 0, 60, 75]


def test_no_documents(spark):
    assert repeats.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
