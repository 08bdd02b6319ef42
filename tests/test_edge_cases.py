"""Hand-built rows for window boundaries, NULL handling and repeated keys, refreshed at 12:00:00."""

import os
from datetime import datetime

import pytest

from callboard.jobs import reports
from callboard.operators.collect import collect_calls, collect_comments, collect_unit_counts, recent_calls
from callboard.sources.schemas import AGENCY_EVENT, COMMON_EVENT, EVCOM, UN_HI
from callboard.sources.tables import Sources, blank_to_null

AS_OF = datetime(2026, 3, 14, 12, 0, 0)


def call(eid, ad_ts, num_1="N1", ag_id="NPD", udts=None, xdts=None, tycod="MED", esz=100):
    return (eid, ag_id, tycod, None, ad_ts, udts or ad_ts, xdts, num_1, esz)


def location(eid, xstreet1="ELM"):
    return (eid, "100", "N", "MAIN", "ST", xstreet1, None)


def sources(spark, calls=(), locations=(), lines=(), statuses=()):
    return Sources(
        blank_to_null(spark.createDataFrame(list(calls), AGENCY_EVENT)),
        blank_to_null(spark.createDataFrame(list(locations), COMMON_EVENT)),
        blank_to_null(spark.createDataFrame(list(lines), EVCOM)),
        blank_to_null(spark.createDataFrame(list(statuses), UN_HI)),
    )


def test_lookback_boundary_and_no_upper_bound(spark):
    s = sources(spark, [
        call(1, "20260314115200CS"),   # at the cutoff second, suffixed: passes
        call(2, "20260314115200"),     # at the cutoff second, bare: fails
        call(3, "20260314115159CS"),   # one second early: fails
        call(4, "20260314120500CS"),   # after as_of: no upper bound
        call(5, None),                 # no entry stamp
        call(6, "2026-03-14 11:55:00"),  # other layout sorts below the cutoff
    ])
    got = sorted(r.eid for r in recent_calls(s.agency_event, AS_OF).collect())
    assert got == [1, 4]


def test_calls_without_location_drop_and_repeats_collapse(spark):
    s = sources(spark, [call(1, "20260314115500CS"), call(2, "20260314115500CS")],
                [location(1), location(1)])
    rows = collect_calls(s.agency_event, s.common_event, AS_OF).collect()
    assert [r.eid for r in rows] == [1]


def test_comment_order_nulls_last_and_noise(spark):
    s = sources(spark, [call(1, "20260314115500CS"), call(1, "20260314115600CS", num_1="E1", ag_id="EFD")],
                [location(1)], [
                    (1, None, 1, 1, 0, "undated line"),
                    (1, "20260314115700CS", 2, 1, 0, "second"),
                    (1, "20260314115600CS", 1, 2, 0, "first b"),
                    (1, "20260314115600CS", 1, 1, 0, "first a"),
                    (1, "20260314115600CS", 1, 3, 0, "PLATE STATE: KS"),   # noise
                    (1, "20260314115600CS", 1, 4, 1, "other class"),
                    (1, "20260314115600CS", 1, 5, 0, ""),                  # empty reads as NULL
                ])
    got = {(r.num_1, r.comments) for r in collect_comments(s.agency_event, s.evcom, AS_OF).collect()}
    text = "first a first b second undated line"
    assert got == {("N1", text), ("E1", text)}


def test_comment_cap_counts_code_points(spark):
    line = "é🚑" * 1250   # 2500 code points, more bytes
    s = sources(spark, [call(1, "20260314115500CS")], [location(1)],
                [(1, "20260314115600CS", 1, 1, 0, line), (1, "20260314115700CS", 1, 2, 0, line)])
    (row,) = collect_comments(s.agency_event, s.evcom, AS_OF).collect()
    assert len(row.comments) == 4000
    assert row.comments == (line + " " + line)[:4000]


def test_unit_counts_one_null_and_zero(spark):
    s = sources(spark, [call(1, "20260314115500CS", num_1="A"), call(2, "20260314115500CS", num_1="B"),
                        call(3, "20260314115500CS", num_1="C")], [], [], [
        (1, "A", "NPD", "U1", "AR", "20260314115800CS"),
        (1, "A", "NPD", "U1", "AR", "20260314115900CS"),    # arrives twice
        (1, "A", "NPD", "U2", "ar", "20260314115900CS"),    # lower case does not count
        (2, "B", "NPD", "U3", "DP", "20260314115800CS"),    # never arrives
        (3, "C", "NPD", None, "AR", "20260314115800CS"),    # arrival without a unit id
        (3, "C", "EFD", "U4", "AR", "20260314115800CS"),    # another agency
    ])
    got = {r.num_1: r.unit_count for r in collect_unit_counts(s.agency_event, s.un_hi, AS_OF).collect()}
    assert got == {"A": 1, "C": 0}


@pytest.mark.parametrize("bucket_s", [60, 3600, 86400])
def test_sessions_do_not_depend_on_buckets(spark, sf001, bucket_s):
    from callboard.plans.units import unit_busy_sessions
    from callboard.sources.tables import read_table

    un_hi = read_table(spark, sf001, "un_hi")
    base = sorted(map(tuple, unit_busy_sessions(un_hi, bucket_s=10 ** 9).collect()))
    assert sorted(map(tuple, unit_busy_sessions(un_hi, bucket_s=bucket_s).collect())) == base


def test_sessions_chain_across_buckets(spark):
    from callboard.plans.units import unit_busy_sessions

    # Made-up status rows: one unit busy every 20 minutes for five hours, then again after an hour's rest.
    times = [f"20260314{h:02d}{m:02d}00CS" for h in range(5, 10) for m in (0, 20, 40)] + ["20260314110000CS"]
    rows = [(1, "N", "NPD", "U1", "AR", t) for t in times]
    df = spark.createDataFrame(rows, UN_HI)
    got = [(r.session_start.hour, r.session_end.hour, r.status_rows) for r in
           sorted(unit_busy_sessions(df).collect(), key=lambda r: r.session_start)]
    assert got == [(5, 9, 15), (11, 11, 1)]


def test_ingest_of_a_call_table_without_rows(spark, tmp_path):
    for name in reports.SOURCES:
        rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        rows.limit(0 if name == "agency_event" else 5).write.parquet(f"{tmp_path}/{name}.parquet")
    landed = {r.table_name: r.rows_read for r in reports.source_ingest(spark, str(tmp_path)).collect()}
    assert landed == {name: 0 if name == "agency_event" else 5 for name in reports.SOURCES}
