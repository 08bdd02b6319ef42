"""Collecting what changed recently: calls, comments and arrived-unit counts.

Recency is judged on the call's entry stamp compared *as text* with a cutoff
stamp, ``ad_ts > cutoff``: a suffixed stamp at the cutoff second passes, a bare
one fails, and there is no upper bound. The predicate is a plain string
comparison against a literal, so it is pushed into the parquet scan.

Recent calls are never broadcast to the incident tables: Spark judges their size
by the stored files, which pack stamps and numbers far tighter than memory does.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.config import BoardConfig
from callboard.functions.noise import NOISE_PATTERNS, is_kept_line
from callboard.functions.stamps import cutoff_text
from callboard.operators.ordered import ordered_concat, semi_join_salted
from callboard.sources.schemas import CALL_COLUMNS

#: Order of a call's comment lines: time written, remark group, line within it, then text.
LINE_ORDER = ("cdts", "lin_grp", "lin_ord", "comm")


def within_lookback(col: str, as_of: datetime, minutes: float):
    """``col > stamp(as_of - minutes)`` as text; NULL never passes."""
    return F.col(col) > F.lit(cutoff_text(as_of, minutes))


def recent_calls(agency_event: DataFrame, as_of: datetime, lookback_min: float = 8) -> DataFrame:
    """Agency call rows entered after ``as_of - lookback_min``, repeats kept."""
    return agency_event.where(within_lookback("ad_ts", as_of, lookback_min))


def collect_calls(
    agency_event: DataFrame, common_event: DataFrame, as_of: datetime, lookback_min: float = 8
) -> DataFrame:
    """Recent calls with their incident's address: distinct rows of the 15 call columns.

    Calls without a location row drop out; closed calls stay.
    """
    recent = recent_calls(agency_event, as_of, lookback_min)
    return recent.hint("merge").join(common_event, "eid", "inner").select(*CALL_COLUMNS).distinct()


def kept_lines(evcom: DataFrame, patterns: tuple[str, ...] = NOISE_PATTERNS) -> DataFrame:
    """Ordinary, non-NULL comment lines that match no noise pattern."""
    return evcom.where(is_kept_line("comm_key", "comm", patterns))


def collect_comments(
    agency_event: DataFrame,
    evcom: DataFrame,
    as_of: datetime,
    lookback_min: float = 8,
    patterns: tuple[str, ...] = NOISE_PATTERNS,
    sep: str = " ",
    max_chars: int = 4000,
) -> DataFrame:
    """Per recent call (eid, num_1, ad_ts), its incident's kept lines joined in order, capped.

    Comments belong to the incident, so the text is built once per incident
    and then given to each of its recent calls. Calls without a kept line
    give no row.
    """
    calls = recent_calls(agency_event, as_of, lookback_min).select("eid", "num_1", "ad_ts").distinct()
    lines = semi_join_salted(kept_lines(evcom, patterns).select("eid", *LINE_ORDER), calls, "eid")
    text = ordered_concat(lines, ["eid"], "comm", LINE_ORDER, sep, max_chars)
    return calls.hint("merge").join(text, "eid", "inner").select("eid", "num_1", "ad_ts", "comments")


def collect_unit_counts(
    agency_event: DataFrame,
    un_hi: DataFrame,
    as_of: datetime,
    lookback_min: float = 25,
    status: str = "AR",
) -> DataFrame:
    """Per recent call (eid, num_1, ag_id, ad_ts), distinct units of its agency that arrived.

    Status rows match on eid, num_1 and ag_id with plain equality, so NULL
    matches nothing; the status code is compared exactly. A call with only
    NULL-unit arrivals counts 0; a call with no arrival gives no row.
    """
    calls = (
        recent_calls(agency_event, as_of, lookback_min).select("eid", "num_1", "ag_id", "ad_ts").distinct()
    )
    # Distinct first: partial aggregation on the map side turns a hot incident's many
    # status rows into at most one row per unit before anything is shuffled to the join.
    arrivals = un_hi.where(F.col("unit_status") == F.lit(status)).select("eid", "num_1", "ag_id", "unid").distinct()
    return (
        calls.hint("merge").join(arrivals, ["eid", "num_1", "ag_id"], "inner")
        .groupBy("eid", "num_1", "ag_id", "ad_ts")
        .agg(F.count_distinct("unid").cast("bigint").alias("unit_count"))
    )


def incident_range(agency_event: DataFrame, as_of: datetime, lookback_min: float) -> tuple[int, int] | None:
    """The smallest and largest eid among calls entered in the lookback window (one small job).

    None when no call is recent.
    """
    row = recent_calls(agency_event, as_of, lookback_min).agg(F.min("eid"), F.max("eid")).collect()[0]
    return None if row[0] is None else (row[0], row[1])


def within_range(df: DataFrame, bounds: tuple[int, int] | None) -> DataFrame:
    """Rows whose eid lies in ``bounds`` (none when ``bounds`` is None).

    The range is a plain column predicate, so it reaches the parquet scan and
    skips row groups whose eid statistics lie outside it; where incident ids
    grow with time, a refresh then reads only the recent part of the comment,
    status and location tables instead of their whole history.
    """
    if bounds is None:
        return df.where(F.lit(False))
    return df.where(F.col("eid").between(F.lit(bounds[0]), F.lit(bounds[1])))


def collect_all(sources, as_of: datetime, config: BoardConfig = BoardConfig(),
                bounds: tuple[int, int] | None | str = "compute"):
    """The three staged results of one refresh: calls, comments, counts.

    The incident tables are first narrowed to the eid range of the calls in
    the longer (unit) window, or to ``bounds`` when the caller already knows
    a range that covers them; the joins that follow decide exactly which rows count.
    """
    if bounds == "compute":
        bounds = incident_range(sources.agency_event, as_of, max(config.lookback_min, config.unit_lookback_min))
    common_event, evcom, un_hi = (within_range(t, bounds) for t in (sources.common_event, sources.evcom, sources.un_hi))
    calls = collect_calls(sources.agency_event, common_event, as_of, config.lookback_min)
    comments = collect_comments(
        sources.agency_event, evcom, as_of, config.lookback_min,
        sep=config.separator, max_chars=config.max_chars,
    )
    counts = collect_unit_counts(sources.agency_event, un_hi, as_of, config.unit_lookback_min, config.arrived_status)
    return calls, comments, counts
