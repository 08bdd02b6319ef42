"""Streams end equal to their batch counterparts, also when rows arrive in several files and the
stream is stopped and restarted in between."""

import os
import tempfile
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from callboard.jobs import board, streams
from callboard.plans.comments import noise_line_flags
from callboard.sources.tables import read_table
from callboard.sources.workspace import run_dir

TABLES = ("agency_event", "common_event", "evcom", "un_hi")


def rows(df):
    return Counter(map(repr, df.collect()))


def split_copy(src_location: str, parts: int) -> tuple[str, list[tuple[str, str]]]:
    """Each source table as a folder of ``parts`` files in file order; returns (location, pending files)."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pending = []
    for name in TABLES:
        table = pq.read_table(f"{src_location}/{name}.parquet")
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        step = -(-table.num_rows // parts)
        for i in range(parts):
            chunk = table.slice(i * step, step)
            staged = os.path.join(root, f".{name}-{i:03d}.parquet")
            pq.write_table(chunk, staged)
            pending.append((staged, os.path.join(folder, f"part-{i:03d}.parquet")))
    return root, pending


def release(pending, upto_part: int):
    for staged, final in pending:
        part = int(final.rsplit("-", 1)[1].split(".")[0])
        if part <= upto_part and os.path.exists(staged):
            os.rename(staged, final)


def test_board_stream_equals_replay_after_restart(spark, sf001):
    location, pending = split_copy(sf001, 3)
    root = run_dir(spark, "test_board_stream")
    first, last = datetime(2026, 3, 14, 9, 0), datetime(2026, 3, 14, 13, 0)
    release(pending, 0)
    streams.board_stream(spark, location, first, last, root=root, max_files_per_trigger=1)
    release(pending, 2)
    got = streams.board_stream(spark, location, first, last, root=root, max_files_per_trigger=1)
    assert rows(got) == rows(board.board_replay(spark, sf001, first, last))
