"""Text stamps.

Dispatch times are stored as text: ``yyyyMMddHHmmss`` followed by an optional
zone suffix such as ``CS``. The refresh compares them *as text* with cutoffs
written in the same layout, which keeps the comparison a plain string
predicate that Spark pushes into the parquet or JDBC scan. Where a real time is
needed, the first 14 characters are parsed into a ``TIMESTAMP_NTZ`` (wall-clock,
no zone shift); anything else reads as NULL.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "%Y%m%d%H%M%S"


def stamp_text(t: datetime) -> str:
    """``t`` written as a 14-character stamp (four-digit year)."""
    return t.strftime(STAMP_FORMAT)


def cutoff_text(as_of: datetime, minutes: float) -> str:
    """The stamp of ``as_of`` minus ``minutes``, to whole seconds."""
    return stamp_text(as_of - timedelta(minutes=minutes))


def parse_as_of(value: datetime | str) -> datetime:
    """Accept ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'``."""
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_prefix(c: Column | str) -> Column:
    """The first 14 characters: the stamp without its suffix."""
    return F.substring(_col(c), 1, 14)


def stamp_suffix(c: Column | str) -> Column:
    """What follows the first 14 characters of a readable stamp, NULL if nothing does."""
    c = _col(c)
    rest = F.substring(c, 15, 1 << 30)
    return F.when(stamp_time(c).isNotNull() & (F.length(rest) > 0), rest)


def stamp_time(c: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` of a stamp whose first 14 characters are a valid time, else NULL."""
    p = stamp_prefix(c)
    digits = p.rlike("^[0-9]{14}$")

    def part(start: int, n: int) -> Column:
        return F.substring(p, start, n).cast("int")

    t = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2)
    )
    return F.when(digits & (part(13, 2) < 60), t)


def hour_start(t: Column | str) -> Column:
    """The full hour of a ``TIMESTAMP_NTZ``, without passing through the session's time zone."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def is_readable(c: Column | str) -> Column:
    """True when the stamp's first 14 characters form a valid time; False for NULL."""
    return F.coalesce(stamp_time(c).isNotNull(), F.lit(False))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both ``TIMESTAMP_NTZ``), negative kept."""
    return F.timestamp_diff("SECOND", start, end)


def time_text(c: Column) -> Column:
    """A ``TIMESTAMP_NTZ`` written back as a 14-character stamp, without any zone conversion; NULL stays NULL."""
    text = F.format_string(
        "%04d%02d%02d%02d%02d%02d", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )
    return F.when(c.isNotNull(), text)
