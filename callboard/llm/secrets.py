"""Secrets in documents, found through a trigram index.

From each rule's pattern follows which trigrams a text must hold. The index
lists, for those trigrams, the documents that hold them; intersecting its lists
gives a rule's candidates, and only they are searched. A rule whose pattern
makes no trigram mandatory searches every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.rows import read_table, row_key
from callboard.llm.spans import SPANS, bind, count_kind, merge_kinds, pattern_spans, written
from callboard.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the part that ``group`` names."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: What parts the lines of a key: line breaks, also written as \n, and the marks of quotes, comments and string literals.
LINE_GAP = r"""(?:\\[nr]|[\s>#*|"',+\\]){1,40}+"""
ONE_BREAK = r"""(?:\\[nr]|["',+\x20\t]){0,9}+\r?\n?[>#*|"'+\x20\t]{0,40}+"""
#: A private key reaches to its END line or, where that is missing, over header fields, lines of base64 and a short last line.
KEY_NAME = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
KEY_TO_END = rf"[^-]*+(?:-(?!----)[^-]*+)*+-----END {KEY_NAME}"
KEY_LINES = (
    rf"(?:{LINE_GAP}[A-Za-z][A-Za-z-]{{0,30}}:\x20[^\r\n\\]*+)*+(?:{LINE_GAP}[A-Za-z0-9+/=]{{16,}}+)++"
    rf"""(?:{ONE_BREAK}(?:[A-Za-z0-9+/]{{1,15}}+={{1,2}}+|=?[A-Za-z0-9+/]{{1,15}}+(?=[\r\n\\"']|\Z))){{0,2}}+"""
)

#: Assigned passwords and tokens, access keys and long hexadecimal runs; then the tokens of widely used services.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
SERVICE_RULES = (
    Rule("private_key", rf"-----BEGIN {KEY_NAME}(?:{KEY_TO_END}|{KEY_LINES})?+"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + SERVICE_RULES


def rule_candidates(keyed: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(key, rules)``: for each row of ``keyed (key, text)`` the rules whose mandatory trigrams it holds."""
    terms = [(r.kind, i, t, len(ts)) for r in rules for i, ts in enumerate(trigram_query(r.pattern)) for t in sorted(ts)]
    wanted = F.array(*[F.lit(t) for t in sorted({t for _, _, t, _ in terms})]).cast("array<string>")
    query = keyed.sparkSession.createDataFrame(terms, "rule string, option int, trigram string, needed int")
    held = F.filter(wanted, lambda t: F.contains(F.col("folded"), t))
    postings = keyed.select("key", F.lower("text").alias("folded")).select(F.explode(held).alias("trigram"), "key")
    # the rules' trigrams are few and common, so the lists stay where they are and each document is judged by its own task
    matched = postings.join(F.broadcast(query), "trigram").groupBy("key", "rule", "option", "needed").agg(
        F.count_distinct("trigram").alias("held"))
    return matched.where("held = needed").groupBy("key").agg(F.collect_set("rule").alias("rules"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text",
                 into: str = "secrets") -> DataFrame:
    """``docs`` with the column ``into``: its secrets as an array of ``(start, place, end, kind)``.

    Positions count code points, ends are exclusive. Matches of one rule don't
    overlap, those of different rules may. NULL and empty texts hold none.
    A column that is already named ``into`` is replaced; all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumn("__key", row_key(F.col(id_col), text))
    found = rule_candidates(keyed.select(F.col("__key").alias("key"), text.alias("text")), rules)
    found = found.select(F.col("key").alias("__key"), F.col("rules").alias("__rules"))
    joined = keyed.join(found.hint("shuffle_hash"), "__key", "left")

    def spans(rule: Rule) -> Column:
        matches = pattern_spans(text, rule.pattern, rule.group)
        if rule.least:
            matches = F.filter(matches, lambda s: F.length(s["value"]) >= rule.least)
        if not trigram_query(rule.pattern):
            return matches
        return F.when(F.array_contains("__rules", rule.kind), matches).otherwise(F.array().cast(SPANS))

    return joined.withColumn(into, merge_kinds({r.kind: spans(r) for r in rules})).drop("__key", "__rules")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every stretch that spans cover, overlapping ones together, replaced by ``mark``."""
    edge = "struct<at:int,parts:array<string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")).cast(edge)

    def add(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(gap, F.lit(mark)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts")).cast(edge)

    whole = bind(F.aggregate(spans, start, add), lambda d: F.concat(F.array_join(d["parts"], ""), F.substr(text, d["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, and how many of each basic kind."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: reduce(lambda a, b: a | b, [s["kind"] == r.kind for r in BASE_RULES]))
    return found.select("doc_id", "secrets", base.alias("base")).select(
        "doc_id",
        *[count_kind(F.col("base"), r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
