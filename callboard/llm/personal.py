"""Personal data in documents: fixed patterns, and more by what stands before them.

E-mail and IP addresses, card and phone numbers are found by their form. They
then serve as seeds: the words before them make lexical patterns, patterns and
identifiers score each other in rounds, and patterns that nearly always precede
one kind of personal data find identifiers that the fixed patterns miss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.rows import read_table, row_key, settle
from callboard.llm.spans import count_kind, merge_kinds, pattern_spans, written

#: Lookbehinds keep a search from starting again within a run it has already tried.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything that may be an identifier: a run of name characters with six digits or an at sign.
IDENTIFIER = r"(?<![\w@.+-])(?=(?:[A-Za-z_@.+-]*+[0-9]){6}|[\w.+-]*+@)[\w@.+-]++"
CONTEXT = r"(?:\p{L}++[^\p{L}\p{N}]{1,3})?\p{L}++[^\p{L}\p{N}]{0,3}$"
CONTEXT_CHARS = 60
#: Rounds of scoring; different known identifiers a pattern needs, and the score from which it is trusted.
ROUNDS = 3
MIN_SEEDS = 5
TRUSTED = 0.8


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the card numbers' checksum."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The conditions on a match that its form can't state."""
    digits = F.regexp_replace(value, r"[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4) & F.forall(
            F.split(value, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def alike(kind: Column, value: Column) -> Column:
    """Whether an identifier could be of a kind at all, by its digits and signs."""
    digits = F.length(F.regexp_replace(value, r"[^0-9]", ""))
    return (
        F.when(kind == "email", F.contains(value, F.lit("@")))
        .when(kind == "ip", value.rlike(r"^[0-9]+([.-][0-9]+){3}$"))
        .when(kind == "card", digits.between(12, 19))
        .otherwise(digits.between(7, 15) & ~F.contains(value, F.lit("@")))
    )


def context(before: Column) -> Column:
    """The one or two words that end a text, with the marks after them, in small letters; empty if none."""
    return F.regexp_extract(F.regexp_replace(F.lower(before), r"\s+", " "), CONTEXT, 0)


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """``(pattern, kind)`` that reliably announce a kind, from ``edges (pattern, value, kind)``; kind NULL: unknown.

    A pattern scores the mean score of its different identifiers, one of them
    free; an unknown identifier scores as the best pattern before it.
    """
    edges = settle(edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    support = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    seeds = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
    seeds = settle(seeds.where(F.col("seeds") >= MIN_SEEDS).join(support, "pattern"))
    scores = seeds.withColumn("score", F.col("seeds") / (F.col("values") + 1))
    unknown = settle(edges.where("kind is null").select("pattern", "value").join(seeds.select("pattern").distinct(), "pattern"))
    for _ in range(ROUNDS):
        values = unknown.join(scores.select("pattern", "kind", "score"), "pattern").groupBy("value", "kind").agg(
            F.max("score").alias("belief"))
        gained = unknown.join(values, "value").groupBy("pattern", "kind").agg(F.sum("belief").alias("gained"))
        scores = settle(seeds.join(gained, ["pattern", "kind"], "left").withColumn(
            "score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("values") + 1)))
    return scores.where(F.col("score") >= TRUSTED).select("pattern", "kind")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, found)`` per document: spans of fixed form, and all spans, as ``(start, place, end, kind)``.

    Positions count code points, ends are exclusive. A learned span never
    overlaps one of fixed form, and is judged by the last :data:`CONTEXT_CHARS`
    characters before it. NULL and empty texts hold none. Other columns of
    ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def form(kind: str) -> Column:
        spans = F.filter(pattern_spans(text, FORMS[kind], before=CONTEXT_CHARS), lambda s: valid(kind, s["value"]))
        return F.when(F.contains(text, F.lit("@")), spans) if kind == "email" else spans

    kinds = {k: F.coalesce(F.col(k), F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")) for k in FORMS}
    rows = settle(rows.select(
        "id", row_key(F.col("id"), F.col("text")).alias("key"), *[form(k).alias(k) for k in FORMS],
        pattern_spans(text, IDENTIFIER, before=CONTEXT_CHARS).alias("identifiers"),
    ).withColumn("base", merge_kinds(kinds)))

    free = F.filter("identifiers", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    others = rows.select("key", F.inline(free)).select("key", "start", "end", "value", context(F.col("before")).alias("pattern"))
    known = reduce(DataFrame.unionByName, [
        rows.select(F.inline(kinds[k])).select(context(F.col("before")).alias("pattern"), "value", F.lit(k).alias("kind"))
        for k in FORMS])
    edges = known.unionByName(others.select("pattern", "value", F.lit(None).cast("string").alias("kind")))
    patterns = trusted_patterns(edges.where("pattern <> ''"))

    places = F.array_position(F.array(*[F.lit(k) for k in FORMS]), F.col("kind")).cast("int") - 1
    learned = others.join(patterns, "pattern").where(alike(F.col("kind"), F.col("value"))).groupBy("key").agg(
        F.collect_set(F.struct("start", places.alias("place"), "end", "kind")).alias("learned"))
    return rows.select("id", "key", "base").join(learned, "key", "left").select(
        "id", "base", F.when(F.col("learned").isNull(), F.col("base")).otherwise(
            F.sort_array(F.concat("base", "learned"))).alias("found"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind by its form."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in FORMS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
