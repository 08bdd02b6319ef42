"""Report jobs over the dispatch sources: comments, calls, locations, units and input quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.plans import calls as call_plans
from callboard.plans import comments as comment_plans
from callboard.plans import locations as location_plans
from callboard.plans import quality, service, timeline
from callboard.plans import units as unit_plans
from callboard.functions.stamps import stamp_time
from callboard.sources.schemas import OWN_STAMP
from callboard.sources.snapshots import published_times
from callboard.sources.tables import read_raw, read_table
from callboard.sources.workspace import run_dir

ALL_TABLES = ("agency_event", "common_event", "evcom", "un_hi", "hot_board")
SOURCES = ("agency_event", "common_event", "evcom", "un_hi")


def _t(spark: SparkSession, location: str, name: str) -> DataFrame:
    return read_table(spark, location, name)


def _kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table for later use, and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def incident_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Per incident, one ordered log of its calls, cleaned comments and unit statuses."""
    entries = timeline.entries(*(_t(spark, location, n) for n in ("agency_event", "evcom", "un_hi")))
    path = run_dir(spark, "incident_timeline")
    timeline.numbered_ranges(entries).write.parquet(path)
    return timeline.incident_timeline(spark.read.parquet(path))


# Comments.

def noise_line_flags(spark: SparkSession, location: str) -> DataFrame:
    """Every comment line with its first matching noise pattern and whether the board keeps it."""
    return comment_plans.noise_line_flags(_t(spark, location, "evcom"))


def comment_line_lists(spark: SparkSession, location: str) -> DataFrame:
    """Per incident, all kept comment lines in order."""
    return comment_plans.comment_line_lists(_t(spark, location, "evcom"))


def ordered_comment_digest(spark: SparkSession, location: str, sep: str = " ", max_chars: int = 60) -> DataFrame:
    """Per incident, a short capped digest of its kept lines and the uncut length."""
    return comment_plans.ordered_comment_digest(_t(spark, location, "evcom"), sep, max_chars)


def noise_pattern_stats(spark: SparkSession, location: str) -> DataFrame:
    """Lines each noise pattern matches, first-matches and alone-matches."""
    return comment_plans.noise_pattern_stats(_t(spark, location, "evcom"))


def comment_length_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per incident, comment volume before and after cleaning and against the 4000-character cap."""
    return comment_plans.comment_length_stats(_t(spark, location, "evcom"))


def comment_term_counts(spark: SparkSession, location: str) -> DataFrame:
    """Term frequencies over cleaned comment lines."""
    return comment_plans.comment_term_counts(_t(spark, location, "evcom"))


def late_comment_lines(spark: SparkSession, location: str, window_s: int = 480) -> DataFrame:
    """Kept lines written after their call left the refresh window."""
    return comment_plans.late_comment_lines(_t(spark, location, "agency_event"), _t(spark, location, "evcom"), window_s)


def orphan_comment_lines(spark: SparkSession, location: str) -> DataFrame:
    """Comment lines of incidents without any agency call."""
    return comment_plans.orphan_comment_lines(_t(spark, location, "agency_event"), _t(spark, location, "evcom"))


# Calls.

def call_durations(spark: SparkSession, location: str) -> DataFrame:
    """Open time of every current call version."""
    return call_plans.call_durations(_t(spark, location, "agency_event"))


def hourly_call_volume(spark: SparkSession, location: str) -> DataFrame:
    """Calls per hour, agency and type."""
    return call_plans.hourly_call_volume(_t(spark, location, "agency_event"))


def call_type_mix_by_zone(spark: SparkSession, location: str) -> DataFrame:
    """Call-type mix of each emergency service zone."""
    return call_plans.call_type_mix_by_zone(_t(spark, location, "agency_event"))


def multi_agency_incidents(spark: SparkSession, location: str) -> DataFrame:
    """Incidents worked by two or more agencies."""
    return call_plans.multi_agency_incidents(_t(spark, location, "agency_event"))


def calls_without_location(spark: SparkSession, location: str) -> DataFrame:
    """Calls the board drops because their incident has no location."""
    return call_plans.calls_without_location(_t(spark, location, "agency_event"), _t(spark, location, "common_event"))


def closed_unseen_calls(spark: SparkSession, location: str) -> DataFrame:
    """Calls that closed after the board stopped refreshing them."""
    return call_plans.closed_unseen_calls(_t(spark, location, "agency_event"))


def open_calls_per_minute(spark: SparkSession, location: str) -> DataFrame:
    """Open calls at the start of every minute of the day."""
    return call_plans.open_calls_per_minute(_t(spark, location, "agency_event"))


def incident_summary(spark: SparkSession, location: str) -> DataFrame:
    """One line per incident for after-action review."""
    return call_plans.incident_summary(*(_t(spark, location, n) for n in SOURCES))


def call_key_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Call keys with conflicting rows and the disagreeing columns."""
    return call_plans.call_key_conflicts(_t(spark, location, "agency_event"))


def frequent_call_types(spark: SparkSession, location: str, threshold: float = 0.01) -> DataFrame:
    """Call types with at least ``threshold`` of all calls."""
    return call_plans.frequent_call_types(_t(spark, location, "agency_event"), threshold)


def close_duration_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate open-time percentiles per call type."""
    return call_plans.close_duration_quantiles(call_durations(spark, location))


# Locations.

def location_labels(spark: SparkSession, location: str) -> DataFrame:
    """Address and cross-street labels per incident location row."""
    return location_plans.location_labels(_t(spark, location, "common_event"))


def top_locations(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    """The ``k`` addresses with most incidents."""
    return location_plans.top_locations(_t(spark, location, "common_event"), k)


def repeat_locations(spark: SparkSession, location: str, window_s: int = 3600) -> DataFrame:
    """Incidents at an address with another incident in the previous hour."""
    return location_plans.repeat_locations(_t(spark, location, "agency_event"), _t(spark, location, "common_event"),
                                           window_s)


def approx_distinct_locations_by_zone(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Estimated distinct addresses per zone, from hourly sketches that are left in the new folder ``root``."""
    sketches = location_plans.address_sketches(_t(spark, location, "agency_event"), _t(spark, location, "common_event"))
    return location_plans.approx_distinct_locations_by_zone(_kept(sketches, root or run_dir(spark, "address_sketches")))


# Units.

def call_arrived_units(spark: SparkSession, location: str) -> DataFrame:
    """Distinct arrived units per call over all history."""
    return unit_plans.call_arrived_units(_t(spark, location, "agency_event"), _t(spark, location, "un_hi"))


def orphan_unit_statuses(spark: SparkSession, location: str) -> DataFrame:
    """Status rows no call count can include."""
    return unit_plans.orphan_unit_statuses(_t(spark, location, "agency_event"), _t(spark, location, "un_hi"))


def unit_response_times(spark: SparkSession, location: str) -> DataFrame:
    """Per unit and call, first dispatch, first arrival and the seconds between."""
    return unit_plans.unit_response_times(_t(spark, location, "un_hi"))


def call_first_arrival(spark: SparkSession, location: str) -> DataFrame:
    """Per call, seconds from entry to its first arrival."""
    return unit_plans.call_first_arrival(_t(spark, location, "agency_event"), _t(spark, location, "un_hi"))


def agency_response_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per agency, calls reached and mean and longest time to first arrival."""
    return unit_plans.agency_response_summary(call_first_arrival(spark, location))


def response_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of time to first arrival per agency."""
    return unit_plans.response_time_quantiles(call_first_arrival(spark, location))


def unit_workload(spark: SparkSession, location: str) -> DataFrame:
    """Per unit: calls, arrivals, status rows, first and last status."""
    return unit_plans.unit_workload(_t(spark, location, "un_hi"))


def unit_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """How often each status follows another."""
    return unit_plans.unit_status_transitions(_t(spark, location, "un_hi"))


def unit_busy_sessions(spark: SparkSession, location: str, gap_s: int = 1800) -> DataFrame:
    """Units' busy sessions split by quiet gaps."""
    return unit_plans.unit_busy_sessions(_t(spark, location, "un_hi"), gap_s)


def peak_units_on_scene(spark: SparkSession, location: str) -> DataFrame:
    """Per incident, the most units on scene at once."""
    return unit_plans.peak_units_on_scene(_t(spark, location, "un_hi"))


def status_sequence_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Unit histories that break the dispatch order."""
    return unit_plans.status_sequence_anomalies(_t(spark, location, "un_hi"))


def late_unit_arrivals(spark: SparkSession, location: str, window_s: int = 1500) -> DataFrame:
    """Units first arriving after the 25-minute count window."""
    return unit_plans.late_unit_arrivals(_t(spark, location, "agency_event"), _t(spark, location, "un_hi"), window_s)


def approx_distinct_units_hourly(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Estimated distinct active units per agency and hour, from sketches that are left in the new folder ``root``."""
    sketches = _kept(unit_plans.unit_sketches(_t(spark, location, "un_hi")), root or run_dir(spark, "unit_sketches"))
    return unit_plans.approx_distinct_units(sketches, "ag_id", "hour")


# The refresh service.

def service_health(spark: SparkSession, location: str, first_round: datetime = datetime(2026, 3, 14, 0, 2),
                   last_round: datetime = datetime(2026, 3, 15), boards: str | None = None,
                   published_at: datetime = datetime(2026, 3, 14, 12), root: str | None = None) -> DataFrame:
    """Per two-minute round, how long each source has been silent, with an alarm after eight minutes.

    Leaves two tables under the new folder ``root``: ``rounds``, which also tells
    the age of the newest complete board published in the folder ``boards``, and
    ``alarms`` for whoever looks after the service. Without ``boards``, the
    stored ``hot_board`` counts as published at ``published_at``.
    """
    root = root or run_dir(spark, "service_health")
    published = published_times(spark, boards) if boards else [published_at]
    sources = {name: _t(spark, location, name) for name in OWN_STAMP}
    service.service_health(sources, published, first_round, last_round).coalesce(1).write.parquet(f"{root}/rounds")
    rounds = spark.read.parquet(f"{root}/rounds")
    rounds.where("alarm").write.parquet(f"{root}/alarms")
    return rounds.where("table_name <> 'board'").select("round_at", "table_name", "new_rows", "latest_at", "silent_s", "alarm")


def lookback_coverage(spark: SparkSession, location: str) -> DataFrame:
    """What lookbacks of 1 to 120 minutes would catch and miss, to set the windows of a refresh."""
    return service.lookback_coverage(*(_t(spark, location, n) for n in ("agency_event", "evcom", "un_hi")))


# Input quality.

def source_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """NULL, empty, padded and unreadable-stamp counts per table and column, over the raw tables.

    Rows with a missing or unreadable own stamp are also set aside in quarantine tables.
    """
    root = run_dir(spark, "source_quality_report")
    for name in SOURCES:
        _t(spark, location, name).where(quality.quarantine_flag(name)).write.parquet(f"{root}/quarantine/{name}")
    return quality.source_quality_report({n: read_raw(spark, location, n) for n in ALL_TABLES})


def duplicate_row_report(spark: SparkSession, location: str) -> DataFrame:
    """Exact repeated rows per table, over the raw tables."""
    return quality.duplicate_row_report({n: read_raw(spark, location, n) for n in ALL_TABLES})


def stamp_normalize(spark: SparkSession, location: str) -> DataFrame:
    """Each call row's stamps as times, with the entry suffix and readability."""
    return quality.stamp_normalize(_t(spark, location, "agency_event"))


def land_sources(spark: SparkSession, location: str, root: str) -> dict[str, tuple[str, str]]:
    """Write each source's clean rows and quarantined rows under ``root``; returns their folders.

    Clean rows have empty strings read as NULL; call rows are partitioned by
    entry date. A row is quarantined when its own stamp is missing or unreadable.
    """
    out = {}
    for name in SOURCES:
        df = _t(spark, location, name).withColumn("__quarantined", quality.quarantine_flag(name))
        clean = df.where(~F.col("__quarantined")).drop("__quarantined")
        held = df.where(F.col("__quarantined")).drop("__quarantined")
        writer = clean.write.mode("errorifexists")
        if name == "agency_event":
            clean = clean.withColumn("entry_date", F.to_date(stamp_time("ad_ts")))
            writer = clean.write.mode("errorifexists").partitionBy("entry_date")
        writer.parquet(f"{root}/clean/{name}")
        held.write.mode("errorifexists").parquet(f"{root}/quarantine/{name}")
        out[name] = (f"{root}/clean/{name}", f"{root}/quarantine/{name}")
    return out


def source_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Land the four sources as typed tables and quarantine rows whose own stamp is missing or unreadable.

    Rows read are counted in the source, the others in the written tables, so a lost row would show.
    """
    summary = None
    for name, (clean, held) in land_sources(spark, location, run_dir(spark, "source_ingest")).items():
        # the schema is given because a partitioned table without rows has no file to take it from
        written = spark.read.schema(_t(spark, location, name).schema).parquet(clean).agg(F.count(F.lit(1))).scalar()
        quarantined = spark.read.parquet(held).agg(F.count(F.lit(1))).scalar()
        read = read_raw(spark, location, name).agg(F.count(F.lit(1))).scalar()
        row = spark.range(1).select(
            F.lit(name).alias("table_name"), read.alias("rows_read"),
            written.alias("rows_written"), quarantined.alias("rows_quarantined"),
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary


# Learned flags.

def quick_close_model(spark: SparkSession, location: str) -> DataFrame:
    """Per call, the learned chance that it closes inside its eight-minute refresh window."""
    from callboard.plans.models import quick_close_model as fit_and_score

    return fit_and_score(_t(spark, location, "agency_event"))


def noise_line_model(spark: SparkSession, location: str) -> DataFrame:
    """Per comment line, the learned chance that it is machine noise, and lines the patterns miss."""
    from callboard.plans.models import noise_line_model as fit_and_score

    return fit_and_score(_t(spark, location, "evcom"))


def major_call_forecast(spark: SparkSession, location: str, split: datetime = datetime(2026, 3, 14, 18), min_units: int = 3) -> DataFrame:
    """Per call entered from ``split`` on, the chance that ``min_units`` units arrive, as known eight minutes after its entry."""
    from callboard.plans.models import major_call_forecast as fit_and_score

    return fit_and_score(_t(spark, location, "agency_event"), _t(spark, location, "un_hi"), split, min_units)
