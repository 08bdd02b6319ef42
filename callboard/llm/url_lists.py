"""URL filtering against lists whose entries come and go.

A list's dated additions and removals become intervals in which an entry is in
force. Every capture is judged by the entries in force when it was fetched, so
a page fetched before its host was listed keeps its earlier verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def host_of(url: Column) -> Column:
    """The host of an absolute URL in small letters, without user, port and final dot; empty if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.regexp_replace(host, r"\.$", "")


def place_key(host: Column, path: Column) -> Column:
    """A host and a path in one text; a final slash makes no difference."""
    return F.concat(host, F.regexp_replace(path, r"/+$", ""))


def lookup_keys(url: Column) -> Column:
    """What an entry may name to meet a URL: its host, every parent domain, and host plus path."""
    parts = F.split(host_of(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    path = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)", 1)
    page = place_key(host_of(url), path)
    return F.when(host_of(url) != "", F.array_distinct(F.concat(domains, F.array(page)))).otherwise(F.array().cast("array<string>"))


def entry_key(entry: Column) -> Column:
    """An entry as :func:`lookup_keys` writes it: the host in small letters, the path as it is."""
    return place_key(F.lower(F.regexp_extract(F.trim(entry), r"^[^/]*", 0)), F.regexp_extract(F.trim(entry), r"(?s)/.*", 0))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list_name, entry, since, until)`` from ``changes (list_name, entry, changed_at, listed)``.

    An entry is in force from an addition until its next removal, or for ever.
    Of changes at the same moment the removal wins; adding twice changes
    nothing. Changes with a NULL in any of the four columns are ignored.
    """
    known = changes.select("list_name", entry_key(F.col("entry")).alias("entry"), "changed_at", "listed").dropna()
    known = known.groupBy("list_name", "entry", "changed_at").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    turns = known.withColumn("was", F.lag("listed", 1, False).over(history)).where("listed <> was")
    return turns.withColumn("until", F.lead("changed_at").over(history)).where("listed").select(
        "list_name", "entry", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``lists``: the sorted names of the lists that held its URL when it was fetched.

    The verdict depends on URL and time alone, so each pair is looked up once,
    however many captures share it. No list meets a NULL or relative URL or a
    NULL time. A column that is already named ``lists`` is replaced.
    """
    url, at = F.col(url_col), F.col(time_col)
    asked = captures.select(url.alias("__url"), at.alias("__at")).where("__url is not null and __at is not null").distinct()
    spans = validity_intervals(changes)
    hits = asked.select("__url", "__at", F.explode(lookup_keys(F.col("__url"))).alias("entry")).join(spans, "entry").where(
        (F.col("__at") >= F.col("since")) & (F.col("until").isNull() | (F.col("__at") < F.col("until"))))
    verdicts = hits.groupBy("__url", "__at").agg(F.sort_array(F.collect_set("list_name")).alias("__lists"))
    joined = captures.drop("lists").join(verdicts, (url == F.col("__url")) & (at == F.col("__at")), "left")
    return joined.withColumn("lists", F.coalesce("__lists", F.array().cast("array<string>"))).drop("__url", "__at", "__lists")
