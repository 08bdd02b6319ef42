"""The one-pass replay equals a tick-by-tick loop of real refreshes."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from callboard.config import BoardConfig
from callboard.plans.replay import board_change_feed, board_size_by_tick, board_spans, boards_by_tick, replay_board
from callboard.plans.resume import resume_board
from callboard.sources.schemas import AGENCY_EVENT, COMMON_EVENT, EVCOM, UN_HI
from callboard.sources.snapshots import publish_board
from callboard.sources.tables import Sources, read_sources


@pytest.mark.parametrize("retention", [120, 26])
def test_change_feed_replays_the_boards(spark, odd, retention):
    """Applying each tick's changes to the previous board gives the next board."""
    from callboard.plans.replay import board_change_feed

    first, last = datetime(2026, 3, 14, 11, 20), datetime(2026, 3, 14, 12, 0)
    src, config = read_sources(spark, odd), BoardConfig(retention_min=retention)
    boards = {}
    for r in boards_by_tick(src, first, last, config).collect():
        boards.setdefault(r.tick, set()).add(tuple(r)[1:])
    changes = {}
    for r in board_change_feed(src, first, last, config).collect():
        changes.setdefault(r.tick, []).append(r)
    board, t = {}, first
    while t <= last:
        tick = t.strftime("%Y%m%d%H%M%S")
        for c in changes.get(tick, []):
            k = (c.eid, c.num_1, c.ad_ts)
            if c.change == "removed":
                assert k in board
                del board[k]
            else:
                assert (k in board) == (c.change == "updated")
                board[k] = tuple(c)[2:-1]
        assert set(board.values()) == boards.get(tick, set()), tick
        t += timedelta(seconds=120)


def made_up_sources(spark, calls, statuses):
    """Sources of hand-made rows: calls (eid, ag_id, ad_ts) and arrivals (eid, ag_id, unid)."""
    ids = sorted({c[0] for c in calls})
    return Sources(
        spark.createDataFrame([(e, a, "FIRE", None, t, t, None, f"N{e}", 1) for e, a, t in calls], AGENCY_EVENT),
        spark.createDataFrame([(e, "1", None, "ELM", "ST", None, None) for e in ids], COMMON_EVENT),
        spark.createDataFrame([(e, "20260314115800CS", 1, 1, 0, "smoke seen") for e in ids], EVCOM),
        spark.createDataFrame([(e, f"N{e}", a, u, "AR", "20260314115900CS") for e, a, u in statuses], UN_HI),
    )


def test_change_feed_compares_rows_before_they_get_their_text(spark, sf001, request):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.debug.maxToStringFields"))
    first = datetime(2026, 3, 14, 9, 0)
    feed = board_change_feed(read_sources(spark, sf001), first, first + timedelta(hours=1))
    plan = feed._jdf.queryExecution().analyzed().toString()  # the last step stands first
    assert 0 < plan.rindex("array_join") < plan.index("lag(new")


def test_a_row_that_stays_on_the_board_is_stored_once(spark, sf001):
    first = datetime(2026, 3, 14, 9, 0)
    spans = board_spans(read_sources(spark, sf001), first, first + timedelta(hours=3))
    rows = Counter((r.eid, r.num_1, r.ad_ts) for r in spans.collect())
    assert 0 < max(rows.values()) <= 13  # a call's ticks within 25 minutes
