"""The document operators against plain Python, on texts made up for the test."""

import os
import random
import re
import time

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callboard.llm import bpe, decontaminate, language, licenses, nearest, personal, quality, secrets, simhash
from callboard.llm.spans import written

ALPHABET = ["a", "the", " ", " ", "\n", "É", "😀", "12", "=", "token", '"', "0123456789abcdef", "AKIA", "ABCDEFGH01234567", "b@c.d",
            "1.2.3.4", "+1 (555) 555-1234", "4111111111111111", "MIT", "license", "-", "<|endoftext|>"]


def made_up_texts(n, seed=1):
    """Random, null, empty, repeated and long texts; none is real data."""
    pick = random.Random(seed)
    texts = ["".join(pick.choice(ALPHABET) for _ in range(pick.randint(0, 30))) for _ in range(n)]
    return [*texts, None, "", texts[0], "see 12.34 " * 3000]


def frame(spark, texts):
    """Documents with a column that operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")


def found_by(rules, text):
    spans = [(m.start(), i, m.end(), k) for i, (k, p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m)]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))


def test_secrets(spark):
    texts = made_up_texts(300)
    assign = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", assign, lambda m: len(m[2]) >= 12), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
             ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    rows = secrets.find_secrets(frame(spark, texts), secrets.BASE_RULES).select("doc_id", written(F.col("secrets")).alias("s")).collect()
    assert {r.doc_id: r.s for r in rows} == {i: found_by(rules, t) for i, t in enumerate(texts)}


def test_redaction_joins_overlapping_secrets(spark):
    df = frame(spark, ['é token = "0123456789abcdef01" b', "none", None])
    found = secrets.find_secrets(df)
    assert [r.t for r in found.orderBy("doc_id").select(secrets.redact(F.col("text"), F.col("secrets")).alias("t")).collect()] == [
        'é [SECRET]" b', "none", None]


def test_redaction_removes_whole_private_keys(spark):
    """The keys are random characters made up for the test."""
    pick = random.Random(6)
    lines = ["".join(pick.choices("ABCDEFabcdef0123456789+/", k=n)) for n in (64, 64, 64, 10)]
    lines[-1] += "=="
    pem, pgp = "RSA PRIVATE KEY-----", "PGP PRIVATE KEY BLOCK-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    texts = {
        "a\n-----BEGIN " + pem + "\n" + fields + "\n".join(lines) + "\n-----END " + pem + "\nb": "a\n[SECRET]\nb",
        "a -----BEGIN " + pgp + "\nVersion: 1\n\n" + "\n".join(lines) + "\n=aB3d\n-----END " + pgp + " b": "a [SECRET] b",
        '{"key": "-----BEGIN ' + pem + "\\n" + "\\n".join(lines) + "\\n-----END " + pem + '\\n"}': '{"key": "[SECRET]\\n"}',
        "a\n-----BEGIN " + pem + "\n" + fields + "\n".join(lines) + "\n\nRegards\nb": "a\n[SECRET]\n\nRegards\nb",
        "-----BEGIN " + pgp + "\r\n\r\n" + "\r\n".join(lines) + "\r\n=aB3d\r\n\r\nb": "[SECRET]\r\n\r\nb",
        "> -----BEGIN " + pem + "\n> " + "\n> ".join(lines[:3]) + "\n> abc": "> [SECRET]",
        "-----BEGIN " + pem + " " + " ".join(lines) + " and more": "[SECRET] and more",
        "-----BEGIN " + pem + " starts a key.\nNote: none here": "[SECRET] starts a key.\nNote: none here",
        "-----BEGIN " + pem + "\n" + "\n".join(lines * 20_000) + "\n-----END " + pem + " b": "[SECRET] b",
        "-----BEGIN " + pem + "\n" + "\n".join(lines[:3] * 20_000) + "\n\nb c": "[SECRET]\n\nb c",
    }
    found = secrets.find_secrets(frame(spark, list(texts))).orderBy("doc_id")
    assert [r.t for r in found.select(secrets.redact(F.col("text"), F.col("secrets")).alias("t")).collect()] == list(texts.values())


def test_personal_data(spark):
    def luhn(value):
        digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(re.sub("[^0-9]", "", value)))]
        return sum(d - 9 * (d > 9) for d in digits) % 10 == 0

    def count(m):
        return len(re.sub("[^0-9]", "", m[0]))

    texts = made_up_texts(300)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= count(m) <= 19 and luhn(m[0])),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= count(m) <= 15)]
    rows = personal.find_personal_data(frame(spark, texts)).select("id", written(F.col("base")).alias("s")).collect()
    assert {r.id: r.s for r in rows} == {i: found_by(rules, t) for i, t in enumerate(texts)}


def test_context_finds_personal_data_of_another_form(spark):
    texts = [f"Note {i} call me at +1 (555) 555-{1000 + i}" for i in range(40)] + ["Please call me at 555-123-4567 today", "in 2004123456"]
    rows = personal.find_personal_data(frame(spark, texts)).select("id", written(F.col("found")).alias("s")).collect()
    assert {r.id: r.s for r in rows if r.id >= 40} == {40: "phone:18:30", 41: ""}


def test_context_finds_most_identifiers_of_other_forms(spark):
    """Numbers and addresses made up for the test, half of them in forms that the fixed patterns miss."""
    pick = random.Random(10)
    lead = {"phone": ["you can reach me on ", "my mobile number is ", "fax: "], "email": ["please write to ", "mail: "]}
    texts, planted = [], {}
    for i in range(400):
        kind, known = pick.choice(list(lead)), i % 2 == 0
        digits = "".join(pick.choices("0123456789", k=9))
        value = {"phone": f"+1 {digits}0" if known else f"0{digits[:3]}-{digits[3:]}",
                 "email": f"n{digits}@example.org" if known else f"n{digits}@localhost"}[kind]
        texts.append(f"item {i}, " + pick.choice(lead[kind]) + value + " thanks")
        if not known:
            planted[i] = f"{kind}:{texts[-1].index(value)}:{texts[-1].index(value) + len(value)}"
    texts += [f"order number {n} was sent" for n in range(10**6, 10**6 + 100)]
    rows = personal.find_personal_data(frame(spark, texts)).select("id", written(F.col("found")).alias("s")).collect()
    found = {r.id: r.s for r in rows}
    assert sum(found[i] == s for i, s in planted.items()) >= 0.95 * len(planted)
    assert not any(found[i] for i in range(400, len(texts)))


def test_personal_data_in_a_million_characters_without_a_space(spark):
    long = ["日本語、" * 250_000, "x" * 1_000_000, "日1" * 500_000, "a.b-" * 250_000 + "@"]
    start = time.monotonic()
    rows = personal.find_personal_data(frame(spark, [t + "a@b.cd" for t in long])).select("base").collect()
    assert [len(r.base) for r in rows] == [1] * len(long)
    assert time.monotonic() - start < 60


def test_licenses(spark):
    notice = "you may not use this file except in compliance with the License. You may really obtain a copy of the License "
    notice += "at http://www.apache.org/licenses/LICENSE-2.0"
    texts = ["The MIT-License, mit license", notice, None, "", "mit"]
    rows = licenses.find_licenses(frame(spark, texts)).orderBy("id").collect()
    assert [[tuple(p) for p in r.places] for r in rows] == [[(1, "mit"), (3, "mit")], [], [], [], []]
    assert [[c.label for c in r.copies] for r in rows] == [[], ["apache-2.0"], [], [], []]
    assert [r.n_words for r in rows] == [5, len(re.findall(r"\w+", notice)), 0, 0, 1]


def test_related_licenses_are_told_apart(spark):
    header = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation, either version 3 of the License")
    texts = {
        header.format("program", "General"): ["gpl"], header.format("library", "Lesser General"): ["lgpl"],
        header.format("program", "Affero General"): ["agpl"], header.format("library", "Library General"): ["lgpl"],
        "GNU General Public License, version 2": ["gpl-2.0"], "under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "Licensed under the GNU Affero General Public License, version 3": ["agpl-3.0"],
        "Text: CC BY-NC 4.0": ["cc-by-nc-4.0"], "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"], "CC BY 3.0": ["cc-by-3.0"],
        "Creative Commons Attribution-ShareAlike 2.5 License": ["cc-by-sa-2.5"],
        "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd-4.0"],
        "Licensed under the Apache License, Version 1.1": [], "Apache License, Version 2.0; CC BY-ND 4.0": ["apache-2.0", "cc-by-nd-4.0"],
    }
    rows = licenses.find_licenses(frame(spark, list(texts))).orderBy("id").collect()
    assert [[c.label for c in r.copies] for r in rows] == list(texts.values())


def test_only_the_best_of_overlapping_copies_counts(spark):
    notices = (("long", "a b c d e f g h"), ("short", "e f g h i"), ("next", "i j k l m"))
    rows = licenses.find_licenses(frame(spark, ["a b c d e f g h i j k l m", "x e f g h i"]), notices=notices).orderBy("id").collect()
    assert [[c.label for c in r.copies] for r in rows] == [["long", "next"], ["short"]]


def test_tokens_equal_the_library(spark):
    texts = made_up_texts(300)
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library = Tokenizer.from_str(vocabulary)
    rows = frame(spark, texts).select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids")).select(
        "doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("back")).collect()
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.back == (texts[r.doc_id] or "")


def test_benchmark_passages():
    pick = random.Random(2)
    for _ in range(100):
        letters = "abcde"[: pick.randint(1, 5)]
        docs, items = ([" ".join(pick.choices(letters, k=pick.randint(0, n))) for _ in range(4)] for n in (30, 8))
        window = pick.randint(1, 5)
        found = decontaminate.search_shard([*docs, None], decontaminate.Phrases(list(zip("wxyz", items)), window), [None] * 5)
        for doc, got in zip(docs, found):
            words, hit, names = doc.split(), set(), set()
            for name, item in zip("wxyz", items):
                line = item.split()
                for phrase in [line[i : i + window] for i in range(max(1, len(line) - window + 1))] if line else []:
                    for at in range(len(words) - len(phrase) + 1):
                        if words[at : at + len(phrase)] == phrase:
                            hit |= set(range(at, at + len(phrase)))
                            names.add(name)
            assert (got["n_words"], got["n_hit"], got["items"]) == (len(words), len(hit), sorted(names))


def test_near_duplicates(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = pick.choices(words, k=3000)
    texts = [" ".join(base), " ".join(base), " ".join([*base, "more"]), " ".join(pick.choices(words, k=3000)), None, "", " "]
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    assert {r.id: r.component for r in rows} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 4}
    assert sorted(r.doc_id for r in simhash.first_of_each_group(frame(spark, texts)).collect()) == [0, 3, 4]


def test_links_equal_all_pairs(spark):
    pick = random.Random(4)
    prints = {pick.getrandbits(64) for _ in range(30)}
    prints |= {p ^ sum(1 << b for b in pick.sample(range(64), n)) for p in prints for n in (1, 2, 3, 4)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    got = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {(r.a, r.b) for r in got} == near and len(got) == len(near)


def test_top_k(spark):
    pick = random.Random(5)
    points = [(i, [pick.randint(-3, 3) for _ in range(4)]) for i in range(600)] + [(1000, None), (None, [1, 1, 1, 1])]
    df = spark.createDataFrame(points, "vec_id long, vector array<bigint>")
    got = sorted(tuple(r) for r in nearest.top_k(df, F.col("vec_id") % 100 == 0, 5, shard_rows=250).collect())
    known = [(i, v) for i, v in points if i is not None and v]
    want = []
    for i, v in known[::100]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in known if j != i)[:5]
        want += [(i, n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert got == want


def test_learned_operators_on_held_out_rows(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.document_quality(spark, sf01).where("held_out").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    named = language.document_languages(spark, sf01).where("held_out").join(docs, "doc_id")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_rare_languages_are_learned_in_a_large_corpus(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "'a' text", "if(id % 1000 = 0, concat('rare', id), 'common') lang")
    model = language.learn_languages(docs, [b"a"], max_examples=10, rounds=0)
    assert model.languages == ["common", "rare0", "rare1000", "rare2000", "rare3000", "rare4000"]


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert simhash.near_duplicates(none).count() == 0
    assert personal.find_personal_data(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert quality.keep_good(frame(spark, ["a", None]), labels).count() == 2
    model = language.learn_languages(none.withColumn("lang", F.lit("en")), [b"a"])
    assert frame(spark, ["a", None]).select(language.identify(F.col("text"), model, spark).alias("l")).first().l.lang == "und"
