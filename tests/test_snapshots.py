"""Snapshots publish whole or not at all."""

import os
from urllib.parse import urlparse
from datetime import datetime

import pytest

from callboard.sources.snapshots import load_board, publish_board, snapshot_path
from callboard.sources.tables import read_board
from callboard.sources.workspace import run_dir


def test_unfinished_snapshot_is_never_loaded(spark, sf001):
    root = run_dir(spark, "test_snapshots")
    board = read_board(spark, sf001)
    publish_board(board, root, datetime(2026, 3, 14, 12, 0))
    # An interrupted write: data files without the completion marker.
    broken = urlparse(snapshot_path(root, datetime(2026, 3, 14, 12, 2))).path
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"not parquet")
    loaded = load_board(spark, root, datetime(2026, 3, 14, 12, 2))
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, board.collect()))
    assert load_board(spark, root, datetime(2026, 3, 14, 11, 58)) is None


def test_publish_never_overwrites(spark, sf001):
    root = run_dir(spark, "test_snapshots")
    board = read_board(spark, sf001)
    publish_board(board, root, datetime(2026, 3, 14, 12, 0))
    with pytest.raises(Exception):
        publish_board(board, root, datetime(2026, 3, 14, 12, 0))


def test_round_trip_keeps_text_and_nulls(spark, odd):
    root = run_dir(spark, "test_snapshots")
    board = read_board(spark, odd)
    publish_board(board, root, datetime(2026, 3, 14, 12, 0))
    loaded = load_board(spark, root, datetime(2026, 3, 14, 12, 0))
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, board.collect()))
