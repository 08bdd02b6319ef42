"""A board stream of many small batches keeps few folders and starts as many jobs per batch at the end as at the start."""

from collections import Counter
from datetime import datetime, timedelta

from callboard.plans.replay import replay_board
from callboard.sources.schemas import OWN_STAMP
from callboard.sources.tables import read_sources
from callboard.sources.workspace import list_children, run_dir
from callboard.streaming import board as streaming


def test_many_small_batches(spark, odd, monkeypatch):
    monkeypatch.setattr(streaming, "MERGE_AT", 3)
    first = datetime(2026, 3, 14, 9, 0)
    last = first + timedelta(hours=4)
    stream = streaming.BoardStream(spark, run_dir(spark, "test_board_stream"), first, last)
    rows = streaming.side_by_side(vars(read_sources(spark, odd))).cache()
    own = "coalesce(case source_table " + " ".join(f"when '{t}' then {c}" for t, c in OWN_STAMP.items()) + " end, '9')"
    # quarters of an hour by the rows' own times; what comes before and after them, or has no time, is in the first and last slice
    edges = ["", *(f"20260314{9 + i // 4:02d}{i % 4 * 15:02d}" for i in range(1, 16)), "99"]
    slices = [f"{own} >= '{a}' and {own} < '{b}'" for a, b in zip(edges, edges[1:])]
    tracker, jobs, folders = spark.sparkContext.statusTracker(), [], []
    for i, chosen in enumerate(slices):
        spark.sparkContext.setJobGroup(f"batch {i}", "")
        stream.on_batch(rows.where(chosen), i)
        if i == 5:  # a batch that is repeated changes nothing
            stream.on_batch(rows.where(chosen), i)
        jobs.append(len(tracker.getJobIdsForGroup(f"batch {i}")))
        folders.append(sum(len(list_children(spark, f"{stream.root}/{kind}")) for kind in ("landed", "progress")))
    spark.sparkContext.setJobGroup("end", "")
    stream.finish()
    got = Counter(map(tuple, stream.board_at(last).collect()))
    assert got == Counter(map(tuple, replay_board(read_sources(spark, odd), first, last).collect()))
    assert max(folders[9:]) <= 12
    assert sum(jobs[12:15]) <= 1.5 * sum(jobs[6:9])
    assert len(list_children(spark, f"{stream.root}/boards")) < len(slices)
