"""Reducing repeated rows of one key to the current one.

A call can appear in several versions (an earlier open row next to the
closed one) and as exact repeats. The current row of a key is the one with
the greatest ordering tuple, NULL lowest in every position. The reduction is a
grouped ``max`` over a struct, so partial aggregation on the map side keeps a
key with many versions cheap and no key is ever sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.config import CALL_KEY


def greatest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key`` (NULL equal to NULL): the greatest by ``order``, NULL lowest.

    ``order`` should list every non-key column so the pick is deterministic.
    Output columns keep ``df``'s order.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("__best")
    return df.groupBy(*key).agg(best).select(*[F.col(c) if c in key else F.col(f"__best.{c}").alias(c) for c in df.columns])


def latest_calls(calls: DataFrame, key: Sequence[str] = CALL_KEY) -> DataFrame:
    """Per call key, the row with the greatest ``udts``; ties go to the row greatest
    in the remaining columns taken in the frame's column order."""
    order = ["udts", *[c for c in calls.columns if c not in key and c != "udts"]]
    return greatest_per_key(calls, key, order)
