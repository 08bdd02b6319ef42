"""The source audit against exact counts in plain Python, on texts made up for the test."""

import random
import re
from collections import Counter

from callboard.llm import divergence


def expected(docs, min_documents, top):
    docs = [tuple(x or "" for x in d) for d in docs]
    words = [[w.lower() for w in re.findall(rb"[A-Za-z\x80-\xff]+", text.encode())] for text, _, _ in docs]
    rows = []
    for lang in {d[1] for d in docs}:
        own = [(d[2], w) for d, w in zip(docs, words) if d[1] == lang]
        held = Counter(t for _, w in own for t in set(w))
        kept = {t: n for t, n in held.items() if n >= min_documents}
        counts = {s: Counter(t for x, w in own if x == s for t in w if t in kept) for s, _ in own}

        def chances(count):
            total = sum(count.values())
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = chances(sum(counts.values(), Counter()))
        for source, count in counts.items():
            p = chances(count)
            far = [(-sum((p[t] - q) ** 2 // q for t, q in chances(c).items()), s.encode()) for s, c in counts.items() if s != source]
            typical = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if count[t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(far)), ("term", sorted(typical)[:top])):
                rows += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(rows)


def test_audit_equals_exact_counts(spark):
    pick = random.Random(7)
    alphabet = ["a", "B", "b", "é", "日本", "verylongword", "verylongwords", "the", "x1y", "-", "\n"]
    docs = [(" ".join(pick.choices(alphabet, k=pick.randint(0, 20))), pick.choice(["en", "de", None]), pick.choice(["s", "t", "u", None]))
            for _ in range(60)]
    docs += [(None, "en", "silent"), ("", "xx", "one"), ("rare", "xx", "two"), ("a " * 5000, "en", "s"), docs[0]]
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, n long").repartition(3)
    for least, top in ((3, 200), (1, 2)):
        got = sorted(tuple(r) for r in divergence.audit_sources(df, min_documents=least, top_terms=top).collect())
        assert got == expected(docs, least, top)


def test_no_documents(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    result = divergence.audit_sources(none)
    assert result.count() == 0
    assert [f.dataType.simpleString() for f in result.schema] == ["string"] * 4 + ["bigint", "int"]
