"""Text stamps parse to wall-clock times with no zone shift; hours too."""

from pyspark.sql import functions as F

from callboard.functions.stamps import hour_start, is_readable, stamp_suffix, stamp_time, time_text


def test_stamps_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 02:30 on 2026-03-08 does not exist in America/Chicago (clocks skip to 03:00).
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        stamps = ["20260308023000CS", "20260314115200", "20261314115200", "20260314116000",
                  "20260314115960", "2026-03-14 11:52:00", "2026031411520", None]
        df = spark.createDataFrame([(s,) for s in stamps], "s string")
        got = df.select(time_text(stamp_time("s")).alias("t"), stamp_suffix("s").alias("x"),
                        is_readable("s").alias("ok")).collect()
        assert [r.t for r in got] == ["20260308023000", "20260314115200", None, None, None, None, None, None]
        assert [r.x for r in got] == ["CS", None, None, None, None, None, None, None]
        assert [r.ok for r in got] == [True, True, False, False, False, False, False, False]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        df = spark.createDataFrame([("20260308023000CS",)], "s string").select(hour_start(stamp_time("s")).alias("h"))
        assert df.dtypes == [("h", "timestamp_ntz")]
        assert df.select(time_text(F.col("h")).alias("t")).first().t == "20260308020000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
