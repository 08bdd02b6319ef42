"""Streaming jobs run over everything available, returning their result tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from callboard.config import BoardConfig
from callboard.sources.workspace import run_dir
from callboard.streaming.board import BoardStream, start_board_stream

DAY_START = datetime(2026, 3, 14, 0, 0, 0)
DAY_END = datetime(2026, 3, 15, 0, 0, 0)

__all__ = [
    "board_stream",
]


def board_stream(spark: SparkSession, location: str, first_tick: datetime = DAY_START, last_tick: datetime = DAY_END,
                 root: str | None = None, max_files_per_trigger: int | None = None,
                 config: BoardConfig = BoardConfig()) -> DataFrame:
    """Stream the four sources, publish the board after every two-minute tick, return the board at ``last_tick``.

    Passing the ``root`` of an earlier run resumes it from its checkpoint.
    """
    stream = BoardStream(spark, root or run_dir(spark, "board_stream"), first_tick, last_tick, config)
    start_board_stream(spark, location, stream, None, max_files_per_trigger).awaitTermination()
    stream.finish()
    return stream.board_at(last_tick)
