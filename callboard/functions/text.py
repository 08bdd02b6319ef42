"""Text helpers for labels and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_part(c: Column | str) -> Column:
    """Trimmed of white space and upper-cased; NULL when nothing is left."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(F.length(t) > 0, t)


def joined_parts(parts: list[Column], sep: str) -> Column:
    """Non-NULL parts joined by ``sep``; NULL when every part is NULL."""
    joined = F.concat_ws(sep, *parts)
    return F.when(F.length(joined) > 0, joined)


def address_label(
    estnum: str = "estnum", edirpre: str = "edirpre", efeanme: str = "efeanme", efeatyp: str = "efeatyp"
) -> Column:
    """House number, direction, street name and type, cleaned and joined with one space."""
    return joined_parts([clean_part(c) for c in (estnum, edirpre, efeanme, efeatyp)], " ")


def cross_label(xstreet1: str = "xstreet1", xstreet2: str = "xstreet2") -> Column:
    """The cross streets, cleaned and joined with ' & '."""
    return joined_parts([clean_part(xstreet1), clean_part(xstreet2)], " & ")
