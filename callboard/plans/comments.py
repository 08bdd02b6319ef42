"""Reports over dispatcher comment lines: noise flags, ordered lists, digests, lengths, terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.noise import NOISE_PATTERNS, guarded_search, is_kept_line, noise_pattern
from callboard.functions.stamps import seconds_between, stamp_time
from callboard.operators.collect import LINE_ORDER, kept_lines
from callboard.operators.ordered import ordered_lines, salted

EVCOM_COLUMNS = ("eid", "cdts", "lin_grp", "lin_ord", "comm_key", "comm")


def noise_line_flags(evcom: DataFrame) -> DataFrame:
    """Every line with the number of the first noise pattern it matches and whether the board keeps it."""
    pattern = noise_pattern("comm")
    kept = F.coalesce((F.col("comm_key") == 0) & F.col("comm").isNotNull() & pattern.isNull(), F.lit(False))
    return evcom.select(*EVCOM_COLUMNS, pattern.alias("noise_pattern"), kept.alias("kept"))


def comment_line_lists(evcom: DataFrame) -> DataFrame:
    """Per incident, every kept line in order.

    The whole list is the result, so each incident's list is assembled in
    one task; a very long thread makes one large row.
    """
    lists = ordered_lines(kept_lines(evcom), ["eid"], "comm", LINE_ORDER)
    return lists.select("eid", "lines", F.size("lines").cast("bigint").alias("n_lines"))


def ordered_comment_digest(evcom: DataFrame, sep: str = " ", max_chars: int = 60) -> DataFrame:
    """Per incident, the kept lines joined in order and cut to ``max_chars``, with the uncut length.

    An incident's lines are dealt into buckets. Each bucket keeps its first
    ``max_chars`` lines, and its first line carries the length of all of them.
    """
    n = max(max_chars, 1)
    order = [F.col(c).asc_nulls_last() for c in LINE_ORDER]
    bucket, incident = Window.partitionBy("eid", "__salt"), Window.partitionBy("eid")
    heads = salted(kept_lines(evcom).select("eid", *LINE_ORDER)).select(
        "eid", *LINE_ORDER, F.row_number().over(bucket.orderBy(*order)).alias("place"),
        F.sum(F.length("comm") + len(sep)).over(bucket).alias("chars")).where(F.col("place") <= n)
    full = F.sum(F.when(F.col("place") == 1, F.col("chars"))).over(incident) - len(sep)
    head = heads.select("eid", *LINE_ORDER, full.alias("full_chars"), F.row_number().over(incident.orderBy(*order)).alias("place"))
    return ordered_lines(head.where(F.col("place") <= n), ["eid", "full_chars"], "comm", LINE_ORDER).select(
        "eid", F.substring(F.array_join("lines", sep), 1, max_chars).alias("digest"), "full_chars")


def noise_pattern_stats(evcom: DataFrame, patterns: tuple[str, ...] = NOISE_PATTERNS) -> DataFrame:
    """Per pattern: lines it matches, lines where it is the first match, lines it alone matches."""
    hits = [F.coalesce(guarded_search(F.col("comm"), i, patterns), F.lit(False)).cast("int") for i in range(len(patterns))]
    total = sum(hits[1:], hits[0])
    first = noise_pattern("comm", patterns)
    sums = []
    for i, h in enumerate(hits, start=1):
        sums += [
            F.sum(h).alias(f"m{i}"),
            F.sum((first == i).cast("int")).alias(f"f{i}"),
            F.sum(((h == 1) & (total == 1)).cast("int")).alias(f"o{i}"),
        ]
    agg = evcom.select("comm").agg(*sums)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("pattern_id"), F.lit(p).alias("pattern"), F.col(f"m{i}").alias("m"),
                F.col(f"f{i}").alias("f"), F.col(f"o{i}").alias("o"),
            )
            for i, p in enumerate(patterns, start=1)
        ]
    )
    return agg.select(F.inline(rows)).select(
        F.col("pattern_id").cast("int"),
        "pattern",
        F.coalesce("m", F.lit(0)).cast("bigint").alias("matching_lines"),
        F.coalesce("f", F.lit(0)).cast("bigint").alias("first_match_lines"),
        F.coalesce("o", F.lit(0)).cast("bigint").alias("only_match_lines"),
    )


def comment_length_stats(evcom: DataFrame, sep: str = " ", max_chars: int = 4000) -> DataFrame:
    """Per incident: lines, kept lines, joined length of kept text, whether the cap cuts it, longest line."""
    kept = is_kept_line("comm_key", "comm")
    n_kept = F.sum(kept.cast("int"))
    kept_chars = F.sum(F.when(kept, F.length("comm")))
    joined = F.coalesce(kept_chars, F.lit(0)) + F.greatest(n_kept - 1, F.lit(0)) * F.lit(len(sep))
    out = evcom.groupBy("eid").agg(
        F.count(F.lit(1)).alias("total_lines"),
        n_kept.cast("bigint").alias("kept_lines"),
        joined.cast("bigint").alias("joined_chars"),
        F.coalesce(F.max(F.length("comm")), F.lit(0)).cast("bigint").alias("longest_line"),
    )
    return out.select(
        "eid", "total_lines", "kept_lines", "joined_chars",
        (F.col("joined_chars") > max_chars).alias("over_cap"), "longest_line",
    )


def comment_term_counts(evcom: DataFrame) -> DataFrame:
    """Per term of the kept lines: occurrences, lines containing it, incidents containing it.

    Terms are maximal runs of Unicode letters and digits of the lower-cased line.
    """
    terms = F.array_sort(F.filter(F.split(F.lower("comm"), r"[^\p{L}\p{N}]+"), lambda t: F.length(t) > 0))
    # in a sorted line, a term is new where it differs from the one before; so lines are counted without being compared
    marked = F.transform("terms", lambda t, i: F.struct(
        t.alias("term"), F.when((i > 0) & (F.get("terms", i - 1) == t), 0).otherwise(1).alias("new")))
    per_incident = (
        kept_lines(evcom).select("eid", terms.alias("terms")).select("eid", F.inline(marked))
        .groupBy("term", "eid").agg(F.count(F.lit(1)).alias("n"), F.sum("new").alias("lines"))
    )
    return per_incident.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("incidents"),
    )


def late_comment_lines(agency_event: DataFrame, evcom: DataFrame, window_s: int = 480) -> DataFrame:
    """Kept lines written more than ``window_s`` after a call of their incident was entered."""
    calls = (
        agency_event.select("eid", "num_1", "ad_ts")
        .distinct()
        .withColumn("entered", stamp_time("ad_ts"))
        .where(F.col("entered").isNotNull())
    )
    lines = kept_lines(evcom).select("eid", "cdts", "comm", stamp_time("cdts").alias("written")).where(
        F.col("written").isNotNull()
    )
    gap = seconds_between(F.col("entered"), F.col("written"))
    return (
        calls.join(lines, "eid")
        .where(gap > window_s)
        .select("eid", "num_1", "ad_ts", "cdts", "comm", gap.alias("seconds_after"))
    )


def orphan_comment_lines(agency_event: DataFrame, evcom: DataFrame) -> DataFrame:
    """Comment lines of incidents that have no agency call at all."""
    return evcom.join(agency_event.select("eid"), "eid", "left_anti").select(*EVCOM_COLUMNS)
