"""Silent sources and old boards raise alarms; lookbacks count delays at their exact edges."""

from datetime import datetime

from callboard.jobs import reports
from callboard.plans.service import lookback_coverage, service_health
from callboard.sources.schemas import AGENCY_EVENT, EVCOM, OWN_STAMP, UN_HI
from callboard.sources.snapshots import publish_board
from callboard.sources.tables import read_board

SCHEMAS = {"agency_event": AGENCY_EVENT, "evcom": EVCOM, "un_hi": UN_HI}


def table(spark, name, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMAS[name]) for row in rows], SCHEMAS[name])


def test_silence_and_age_of_the_board(spark):
    stamps = ["20260314115500CS", "20260314120200", "20260314120200CS", "20260314120201", "2026-03-14 12:01:00", None]
    sources = {name: table(spark, name) for name in OWN_STAMP}
    sources["evcom"] = table(spark, "evcom", *[{"eid": 1, "cdts": s} for s in stamps])
    rounds = service_health(sources, [datetime(2026, 3, 14, 11, 50), datetime(2026, 3, 14, 12, 4)],
                            datetime(2026, 3, 14, 12), datetime(2026, 3, 14, 12, 14))
    found = {(r.table_name, r.round_at.minute): (r.new_rows, r.silent_s, r.alarm) for r in rounds.collect()}
    assert len(found) == 4 * 8
    assert [found["evcom", m] for m in (0, 2, 4, 6, 12)] == [
        (0, 300, False), (2, 0, False), (1, 119, False), (0, 239, False), (0, 599, True)]
    assert [found["board", m] for m in (0, 4, 12, 14)] == [(0, 600, True), (1, 0, False), (0, 480, False), (0, 600, True)]
    assert found["un_hi", 14] == (0, None, True)


def test_alarms_are_left_in_a_table(spark, sf001, tmp_path):
    publish_board(read_board(spark, sf001), str(tmp_path / "boards"), datetime(2026, 3, 14, 12))
    health = reports.service_health(spark, sf001, boards=str(tmp_path / "boards"), root=str(tmp_path / "health"))
    alarms = spark.read.parquet(str(tmp_path / "health" / "alarms"))
    assert alarms.where("table_name <> 'board'").count() == health.where("alarm").count()
    # no board before noon, and an old one from 12:10 on
    assert alarms.where("table_name = 'board'").count() == 720 - 5


def test_lookback_edges(spark):
    calls = table(spark, "agency_event", *[
        {"eid": 1, "num_1": n, "ag_id": "EFD", "ad_ts": "20260314120000CS", "xdts": closed}
        for n, closed in (("A", "20260314120100"), ("B", "20260314120101"), ("C", None), ("D", "20260314235959"))])
    lines = table(spark, "evcom", *[{"eid": 1, "comm_key": 0, "comm": "smoke", "cdts": "20260314115900"}] * 2)
    found = {(r.item, r.minutes): (r.caught, r.missed) for r in lookback_coverage(calls, lines, table(spark, "un_hi")).collect()}
    assert len(found) == 360
    assert [found["close", m] for m in (1, 2, 120)] == [(1, 2), (2, 1), (2, 1)]
    assert found["comment", 1] == (8, 0) and found["arrival", 120] == (0, 0)
