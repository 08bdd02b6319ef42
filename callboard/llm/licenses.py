"""License notices in documents, by votes of shared word sequences for template diagonals.

All sequences of four words are hashed and joined to their places in known
notices. Places of one copy share the difference between document and notice
position, its diagonal; neighbouring diagonals, apart by an added or a missing
word, are merged, and a copy counts if it covers enough of the notice closely and
holds the words that tell its license from related ones. Of overlapping copies
only the one that covers its notice best counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callboard.llm.rows import read_table, row_key, settle

#: What separates words, in a text with small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The GNU licenses that differ by a word of their names, with their versions.
GNU = (("gpl", "General", ("2", "3")), ("lgpl", "Lesser General", ("2.1", "3")), ("lgpl", "Library General", ("2",)),
       ("agpl", "Affero General", ("3",)))
#: The Creative Commons licenses by what follows their short and long names.
CREATIVE_COMMONS = (
    ("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nc", "Attribution-NonCommercial"),
    ("by-nd", "Attribution-NoDerivatives"), ("by-nd", "Attribution-NoDerivs"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"), ("by-nc-nd", "Attribution-NonCommercial-NoDerivs"),
)


def gnu_notices() -> Iterator[tuple[str, ...]]:
    for label, name, versions in GNU:
        own = f"gnu {name.split()[0].lower()}"
        yield (label, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
                      "Public License as published by the Free Software Foundation", own)
        for version in versions:
            for sign in ("version ", "v"):
                yield (f"{label}-{float(version)}", f"GNU {name} Public License, {sign}{version}", own,
                       f"license {sign}{version.replace('.', ' ')}")


def creative_commons_notices() -> Iterator[tuple[str, ...]]:
    """The last four words of each tell the licenses and their versions apart."""
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        for code, name in CREATIVE_COMMONS:
            for text in (f"CC {code} {version}", f"Creative Commons {name} {version}", f"creativecommons.org/licenses/{code}/{version}"):
                yield f"cc-{code}-{version}", text, " ".join(re.split("[^a-z0-9]+", text.lower())[-GRAM_WORDS:])


GRAM_WORDS = 4
#: Wording of license notices; a label may have several. What follows the wording are the words that tell a license from
#: its relatives, at most :data:`GRAM_WORDS` in small letters: a copy must hold them all.
NOTICES = tuple(dict.fromkeys((
    ("apache-2.0", "Apache License, Version 2.0", "version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0", "apache org"),
    *gnu_notices(),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "v 2 0"),
    ("cc0-1.0", "CC0 1.0 Universal"),
    ("cc0-1.0", "creativecommons.org/publicdomain/zero/1.0", "publicdomain zero 1 0"),
    *creative_commons_notices(),
)))
#: Diagonals this far apart belong to one copy; the least share of a notice and of the copy's own stretch that must agree.
DRIFT = 3
MIN_COVER = 0.6
COPY_FIELDS = ("label", "first", "last", "cover")
COPIES = "array<struct<label:string,first:int,last:int,cover:double>>"


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def grams(words: str) -> Column:
    """Every sequence of :data:`GRAM_WORDS` words as ``(at, hash)``; the last few places hold shorter ones."""
    return F.transform(words, lambda w, i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, F.lit(GRAM_WORDS))).alias("hash")))


def notice_grams(spark: SparkSession, notices: tuple[tuple[str, ...], ...]) -> DataFrame:
    """``(notice, label, size, telling, place, hash, gram)`` for each word sequence of the notices.

    ``telling`` has, for each of the notice's telling words, the places of the sequences that hold them.
    """
    rows = spark.createDataFrame([(i, label, text, own) for i, (label, text, *own) in enumerate(notices)],
                                 "notice int, label string, text string, own array<string>")
    rows = rows.withColumn("words", word_list(F.col("text"))).withColumn("size", F.size("words") - (GRAM_WORDS - 1)).where("size > 0")

    def holds(at: Column, own: Column) -> Column:
        gram = F.array_join(F.slice("words", at + 1, F.lit(GRAM_WORDS)), " ")
        return F.contains(F.concat(F.lit(" "), gram, F.lit(" ")), F.concat(F.lit(" "), own, F.lit(" ")))

    telling = F.transform("own", lambda own: F.filter(F.sequence(F.lit(0), F.col("size") - 1), lambda at: holds(at, own)))
    rows = rows.select("notice", "label", "size", telling.alias("telling"), "words", F.inline(grams("words"))).where("at < size")
    return rows.select("notice", "label", "size", "telling", F.col("at").alias("place"), "hash", F.slice("words", F.col("at") + 1, GRAM_WORDS).alias("gram"))


def phrase_places(text: Column, words: str, phrases: dict[str, str]) -> Column:
    """``(at, label)`` wherever a phrase's words stand consecutively; only texts with such a phrase are walked."""
    anywhere = "|".join(SEPARATORS.join(p.split()) for p in phrases)
    at = F.array(*[
        F.struct(F.array(*[F.lit(w) for w in p.split()]).alias("words"), F.lit(label).alias("label")) for p, label in phrases.items()])
    places = F.flatten(F.transform(at, lambda p: F.transform(
        F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.slice(words, i, F.size(p["words"])) == p["words"]),
        lambda i: F.struct((i - 1).alias("at"), p["label"].alias("label")))))
    return F.when(F.lower(text).rlike(anywhere), places).otherwise(F.array().cast("array<struct<at:int,label:string>>"))


def best_copies(copies: DataFrame) -> DataFrame:
    """``(key, copies)`` from ``copies (key, label, first, last, cover, agreed)``, without those that overlap a better one.

    Copies are compared only within a stretch of text that overlapping ones cover together.
    """
    along = Window.partitionBy("key").orderBy("first", "last")
    apart = F.coalesce(F.col("first") >= F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    ranked = F.struct((-F.col("cover")).alias("rank"), (-F.col("agreed")).alias("size"), "label", "first", "last", "cover")
    stretches = copies.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(along)).groupBy(
        "key", "stretch").agg(F.sort_array(F.collect_list(ranked)).alias("ranked"))

    def add(kept: Column, copy: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["first"] < copy["last"]) & (copy["first"] < k["last"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(F.struct(*[copy[c].alias(c) for c in COPY_FIELDS]))))

    kept = F.aggregate("ranked", F.array().cast(COPIES), add)
    return stretches.select("key", kept.alias("kept")).groupBy("key").agg(
        F.sort_array(F.flatten(F.collect_list("kept"))).alias("copies"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: tuple[tuple[str, ...], ...] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``(id, n_words, places, copies)`` per document: named licenses and copies of notices.

    ``places`` are ``(at, label)`` of phrases, ``copies`` are ``(label, first,
    last, cover)`` of notices; words count from 0. NULL and empty texts have no
    words. Notices shorter than :data:`GRAM_WORDS` words find nothing. Other
    columns of ``docs`` are ignored.
    """
    known = notice_grams(docs.sparkSession, notices)
    hashes = [r.hash for r in known.select("hash").distinct().collect()]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("words", word_list(F.col("text")))
    shared = F.filter(grams("words"), lambda g: g["hash"].isin(hashes))
    rows = settle(rows.select(
        "id", row_key(F.col("id"), F.col("text")).alias("key"), F.size("words").cast("bigint").alias("n_words"),
        phrase_places(F.coalesce("text", F.lit("")), "words", phrases).alias("places"),
        F.transform(shared, lambda g: F.struct(g["at"].alias("at"), g["hash"].alias("hash"),
                                               F.slice("words", g["at"] + 1, F.lit(GRAM_WORDS)).alias("gram"))).alias("grams"),
    ))
    votes = rows.select("key", F.inline("grams")).distinct().join(known, ["hash", "gram"]).groupBy(
        "key", "notice", "label", "size", "telling", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("covered"))
    along = Window.partitionBy("key", "notice").orderBy("diagonal")
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    merged = votes.withColumn("fresh", fresh.cast("int")).withColumn("copy", F.sum("fresh").over(along)).groupBy(
        "key", "notice", "label", "size", "telling", "copy").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.array_distinct(F.flatten(F.collect_list("covered"))).alias("covered")).withColumn("agreed", F.size("covered"))
    told = F.forall("telling", lambda places: F.arrays_overlap(places, F.col("covered")))
    cover, close = F.col("agreed") / F.col("size"), F.col("agreed") / (F.col("last") - F.col("first") + 1)
    copies = best_copies(merged.where((cover >= MIN_COVER) & (close >= MIN_COVER) & told).select(
        "key", "label", "first", (F.col("last") + GRAM_WORDS).alias("last"), cover.alias("cover"), "agreed"))
    return rows.select("key", "id", "n_words", "places").join(copies, "key", "left").select(
        "id", "n_words", "places", F.coalesce("copies", F.array().cast(COPIES)).alias("copies"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document names or quotes. The score is 1 for a named one, else the best copy's share."""
    found = find_licenses(read_table(spark, folder, "documents"))
    named, quoted = F.col("places.label"), F.col("copies.label")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.at").cast("bigint").alias("first_word"), F.array_max("places.at").cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("copies.cover"), F.lit(0.0))).alias("score"))
