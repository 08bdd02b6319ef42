"""The comment lines of recent calls are found without sending the calls, repeated per bucket, to the driver."""

import pytest

from callboard.jobs import board
from callboard.operators import collect

JOBS = ["collect_comments", "board_cycle", "board_cold_start", "board_diff", "board_snapshot_publish", "merge_comments"]


def test_staged_results_are_merged_without_a_broadcast(spark, sf001, monkeypatch):
    published = []
    publish = board.publish_board
    monkeypatch.setattr(board, "publish_board", lambda df, *args: (published.append(df), publish(df, *args)))
    board.board_cycle(spark, sf001)
    assert published and all("BroadcastHashJoin" not in df._jdf.queryExecution().toString() for df in published)


def test_a_cold_start_merges_without_a_broadcast(spark, sf001, monkeypatch):
    published = []
    publish = board.publish_board
    monkeypatch.setattr(board, "publish_board", lambda df, *args: (published.append(df), publish(df, *args)))
    board.board_cold_start(spark, sf001)
    assert published and all("BroadcastHashJoin" not in df._jdf.queryExecution().toString() for df in published)
