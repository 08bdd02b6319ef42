"""Catching up after a stop: run every missed refresh in order from the last published board.

Each missed tick is a full refresh over the sources as of that tick, and its
result is published before the next tick starts, so the next refresh reads a
finished snapshot (which also keeps each plan short). Skipping ticks would be
wrong: a call entered and aged past 8 minutes between two published boards
would never be collected.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from callboard.config import BoardConfig
from callboard.functions.stamps import stamp_text
from callboard.plans.cycle import refresh
from callboard.plans.replay import resumed_spans, sources_as_of
from callboard.sources.snapshots import load_board, newest_snapshot, publish_board
from callboard.sources.tables import Sources


def missed_ticks(last_done: datetime, until: datetime, tick_s: int) -> list[datetime]:
    ticks, t = [], last_done + timedelta(seconds=tick_s)
    while t <= until:
        ticks.append(t)
        t += timedelta(seconds=tick_s)
    return ticks


def resume_board(spark: SparkSession, sources: Sources, root: str, until: datetime,
                 config: BoardConfig = BoardConfig(), chunk_ticks: int = 30) -> DataFrame:
    """Catch up from the newest complete snapshot under ``root`` to ``until``; return the last board.

    The missed ticks are computed in one pass per chunk of ``chunk_ticks``
    (:func:`callboard.plans.replay.resumed_spans`), equal to refreshing at
    every tick. Each tick's board is then published as its own snapshot, in
    order, so a crash part-way resumes from the last finished tick. The chunk
    is persisted while its snapshots are written; a lost executor only means
    recomputing it from its lineage.
    """
    while True:
        found = newest_snapshot(spark, root, until)
        if not found:
            raise ValueError(f"no complete board snapshot under {root}")
        last_done = found[0]
        ticks = missed_ticks(last_done, until, config.tick_s)[:chunk_ticks]
        if not ticks:
            return load_board(spark, root, until)
        boards = resumed_spans(sources, load_board(spark, root, last_done), last_done, ticks[-1], config)
        boards = boards.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for tick in ticks:
                label = stamp_text(tick)
                publish_board(boards.where(F.lit(label).between(F.col("tick"), F.col("until"))).drop("tick", "until"), root, tick)
        finally:
            boards.unpersist()


def catch_up_by_refresh(spark: SparkSession, sources: Sources | Callable[[datetime], Sources], root: str,
                        until: datetime, config: BoardConfig = BoardConfig()) -> DataFrame:
    """Run the refresh at each tick after the newest complete snapshot under ``root`` up to ``until``.

    ``sources`` is either the sources or a function giving, for a tick, the
    sources a refresh at that tick may use (so each tick can read only its
    recent slice); either way each tick sees them as of that tick.
    """
    found = newest_snapshot(spark, root, until)
    if not found:
        raise ValueError(f"no complete board snapshot under {root}")
    last_done = found[0]
    ticks = missed_ticks(last_done, until, config.tick_s)
    if not ticks:
        return load_board(spark, root, until)
    # One eid range covers every missed tick's recent calls: those entered from the
    # longest window before the first tick up to the last tick.
    window = max(config.lookback_min, config.unit_lookback_min)
    whole = sources(ticks[0]) if callable(sources) else sources
    lo = stamp_text(ticks[0] - timedelta(minutes=window))
    row = whole.agency_event.where(F.col("ad_ts") > F.lit(lo)).agg(F.min("eid"), F.max("eid")).collect()[0]
    bounds = None if row[0] is None else (row[0], row[1])
    for tick in ticks:
        board = load_board(spark, root, tick)
        current = sources(tick) if callable(sources) else sources
        publish_board(refresh(board, sources_as_of(current, tick), tick, config, bounds=bounds), root, tick)
    return load_board(spark, root, until)
