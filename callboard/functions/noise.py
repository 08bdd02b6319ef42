"""Machine noise in dispatcher comments.

Comment lines produced by lookups and system notices are dropped before the
board joins a call's comments. A line is noise when any of the nine searches
below finds a match anywhere in it (unanchored, case-sensitive, Java regex
semantics as in ``Column.rlike``). They are passed to Spark as Python raw
strings, never through a SQL literal, so backslashes such as ``\\s`` survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine noise searches, numbered 1 to 9 in this order: a leading upper-case
# label, coded fields ending in a slash, lookup-response trailers, dash rules,
# ten-codes followed by asterisks, licence lookups, asterisk banners,
# field-event notices and hold notices.
NOISE_PATTERNS: tuple[str, ...] = (
    r"^[A-Z,/]{3,}(\s[A-Z]{2,})?(\s[A-Z]{2,})?:",
    r"[A-Z,^0-9]{3,}/",
    r"END OF (K)?DOR RESPONSE",
    r"-{3,}",
    r"10-[0-9]{2} \*{2,}",
    r"LICENSE:",
    r"\*{3,}",
    r"Field Event",
    r"\*{2} Event held for [0-9]{2} minutes",
)

# For each pattern above, in the same order, text that every match contains: a
# cheap substring test that rules a line out before the regex runs.
NOISE_GUARDS: tuple[str, ...] = (":", "/", "DOR RESPONSE", "---", "**", "LICENSE:", "***", "Field Event", "** Event held for ")

#: The comment class of ordinary remarks; other classes never reach the board.
ORDINARY_COMMENT = 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_search(comm: Column, i: int, patterns: tuple[str, ...]) -> Column:
    """Pattern ``i`` (0-based) searched in ``comm``, behind its substring guard for the shipped patterns."""
    found = comm.rlike(patterns[i])
    if patterns is NOISE_PATTERNS:
        return comm.contains(NOISE_GUARDS[i]) & found
    return found


def noise_pattern(comm: Column | str, patterns: tuple[str, ...] = NOISE_PATTERNS) -> Column:
    """The 1-based number of the first pattern that matches, NULL if none or NULL text."""
    comm = _col(comm)
    expr = None
    for i in range(len(patterns)):
        hit = guarded_search(comm, i, patterns)
        expr = F.when(hit, F.lit(i + 1)) if expr is None else expr.when(hit, F.lit(i + 1))
    return expr.cast("int")


def matches_any(comm: Column | str, patterns: tuple[str, ...] = NOISE_PATTERNS) -> Column:
    """True when some pattern matches; NULL for NULL text (so a filter drops it).

    Each pattern is its own search, OR-ed: Java's regex engine finds literal
    parts such as ``LICENSE:`` with a fast scan, which one combined
    alternation would defeat.
    """
    comm = _col(comm)
    out = None
    for i in range(len(patterns)):
        hit = guarded_search(comm, i, patterns)
        out = hit if out is None else out | hit
    return out


def is_kept_line(
    comm_key: Column | str = "comm_key",
    comm: Column | str = "comm",
    patterns: tuple[str, ...] = NOISE_PATTERNS,
) -> Column:
    """True for an ordinary, non-NULL, non-noise line; never NULL."""
    comm_key, comm = _col(comm_key), _col(comm)
    kept = (comm_key == ORDINARY_COMMENT) & comm.isNotNull() & ~matches_any(comm, patterns)
    return F.coalesce(kept, F.lit(False))
