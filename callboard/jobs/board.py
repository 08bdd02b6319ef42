"""Board refresh jobs: collecting, merging, evicting, one refresh, a cold start, publishing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from callboard.config import BoardConfig
from callboard.operators import collect as collect_ops
from callboard.operators import evict as evict_ops
from callboard.operators import merge as merge_ops
from callboard.operators.versions import latest_calls
from callboard.plans import replay, resume
from callboard.plans.cycle import board_changes, empty_board, key_audit, refresh, source_drift
from callboard.plans.rounds import NotificationService
from callboard.sources.schemas import AGENCY_EVENT
from callboard.sources.snapshots import load_board, newest_snapshot, publish_board
from callboard.sources.staging import StagingArea
from callboard.sources.tables import read_board, read_sources, read_table
from callboard.sources.workspace import run_dir
from callboard.functions.stamps import cutoff_text, stamp_text

NOON = datetime(2026, 3, 14, 12, 0, 0)
FIRST_REFRESH_AFTER_NOON = datetime(2026, 3, 14, 12, 2, 0)


def _staged(spark: SparkSession, purpose: str, name: str, df: DataFrame) -> DataFrame:
    """Empty, then fill, a staging table of its own and return its rows."""
    return StagingArea(spark, run_dir(spark, purpose)).fill(name, df)


def _recent_sources(spark: SparkSession, location: str, as_of: datetime, window_min: float):
    """The sources with only the calls a window of ``window_min`` minutes ending at ``as_of`` can use."""
    return read_sources(spark, location, entered_after=cutoff_text(as_of, window_min))


def recent_calls(spark: SparkSession, location: str, as_of: datetime = NOON, lookback_min: float = 8) -> DataFrame:
    """Agency call rows entered inside the lookback window, as a refresh sees them."""
    return collect_ops.recent_calls(_recent_sources(spark, location, as_of, lookback_min).agency_event, as_of,
                                    lookback_min)


def collect_calls(spark: SparkSession, location: str, as_of: datetime = NOON, lookback_min: float = 8) -> DataFrame:
    """Staged calls: recent calls with their address, closed calls included."""
    src = _recent_sources(spark, location, as_of, lookback_min)
    bounds = collect_ops.incident_range(src.agency_event, as_of, lookback_min)
    calls = collect_ops.collect_calls(src.agency_event, collect_ops.within_range(src.common_event, bounds), as_of,
                                      lookback_min)
    return _staged(spark, "collect_calls", "calls", calls)


def collect_comments(spark: SparkSession, location: str, as_of: datetime = NOON, lookback_min: float = 8,
                     sep: str = " ", max_chars: int = 4000) -> DataFrame:
    """Staged comments: each recent call's cleaned, ordered, capped comment text."""
    src = _recent_sources(spark, location, as_of, lookback_min)
    bounds = collect_ops.incident_range(src.agency_event, as_of, lookback_min)
    comments = collect_ops.collect_comments(src.agency_event, collect_ops.within_range(src.evcom, bounds), as_of,
                                            lookback_min, sep=sep, max_chars=max_chars)
    return _staged(spark, "collect_comments", "comments", comments)


def collect_unit_counts(spark: SparkSession, location: str, as_of: datetime = NOON, lookback_min: float = 25,
                        status: str = "AR") -> DataFrame:
    """Staged counts: distinct arrived units per recent call and agency."""
    src = _recent_sources(spark, location, as_of, lookback_min)
    bounds = collect_ops.incident_range(src.agency_event, as_of, lookback_min)
    counts = collect_ops.collect_unit_counts(src.agency_event, collect_ops.within_range(src.un_hi, bounds), as_of,
                                             lookback_min, status)
    return _staged(spark, "collect_unit_counts", "counts", counts)


def upsert_calls(spark: SparkSession, location: str, as_of: datetime = FIRST_REFRESH_AFTER_NOON) -> DataFrame:
    """The stored board after upserting the calls collected at ``as_of``."""
    src = _recent_sources(spark, location, as_of, 8)
    bounds = collect_ops.incident_range(src.agency_event, as_of, 8)
    calls = collect_ops.collect_calls(src.agency_event, collect_ops.within_range(src.common_event, bounds), as_of)
    return merge_ops.upsert_calls(read_board(spark, location), calls)


def merge_comments(spark: SparkSession, location: str, as_of: datetime = FIRST_REFRESH_AFTER_NOON) -> DataFrame:
    """The stored board with comments replaced from the text collected at ``as_of``."""
    src = _recent_sources(spark, location, as_of, 8)
    bounds = collect_ops.incident_range(src.agency_event, as_of, 8)
    comments = collect_ops.collect_comments(src.agency_event, collect_ops.within_range(src.evcom, bounds), as_of)
    return merge_ops.merge_comments(read_board(spark, location), comments)


def merge_unit_counts(spark: SparkSession, location: str, as_of: datetime = FIRST_REFRESH_AFTER_NOON) -> DataFrame:
    """The stored board with unit counts replaced from the counts collected at ``as_of``."""
    src = _recent_sources(spark, location, as_of, 25)
    bounds = collect_ops.incident_range(src.agency_event, as_of, 25)
    counts = collect_ops.collect_unit_counts(src.agency_event, collect_ops.within_range(src.un_hi, bounds), as_of)
    return merge_ops.merge_unit_counts(read_board(spark, location), counts)


def evict_closed(spark: SparkSession, location: str) -> DataFrame:
    """The stored board without its closed calls."""
    return evict_ops.evict_closed(read_board(spark, location))


def evict_expired(spark: SparkSession, location: str, as_of: datetime = NOON, retention_min: float = 120) -> DataFrame:
    """The stored board without calls entered before ``as_of - retention``."""
    return evict_ops.evict_expired(read_board(spark, location), as_of, retention_min)


def latest_call_versions(spark: SparkSession, location: str) -> DataFrame:
    """One current row per call key over the whole call extract."""
    return latest_calls(read_table(spark, location, "agency_event", AGENCY_EVENT))


def _refresh_sources(spark: SparkSession, location: str, as_of: datetime, config: BoardConfig):
    return _recent_sources(spark, location, as_of, max(config.lookback_min, config.unit_lookback_min))


def _refresh_and_publish(spark: SparkSession, location: str, board: DataFrame, as_of: datetime,
                         root: str, config: BoardConfig) -> DataFrame:
    """Refresh the newest board published under ``root``, or ``board`` if there is none, and publish the result there.

    A time that is already published is not refreshed again.
    """
    found = newest_snapshot(spark, root)
    if found and found[0] >= as_of:
        return load_board(spark, root, as_of)
    staging = StagingArea(spark, run_dir(spark, "staging"))
    try:
        new_board = refresh(load_board(spark, root) if found else board, _refresh_sources(spark, location, as_of, config),
                            as_of, config, staging)
        publish_board(new_board, root, as_of)
    finally:
        staging.empty()
    return load_board(spark, root, as_of)


def board_cycle(spark: SparkSession, location: str, as_of: datetime = FIRST_REFRESH_AFTER_NOON,
                config: BoardConfig = BoardConfig(), root: str | None = None) -> DataFrame:
    """One refresh at ``as_of``, staged, published and read back.

    Refreshes that share a ``root`` carry the board over: each starts from the
    newest complete board there. The first starts from the stored ``hot_board``.
    """
    return _refresh_and_publish(spark, location, read_board(spark, location), as_of, root or run_dir(spark, "board_cycle"), config)


def board_cold_start(spark: SparkSession, location: str, as_of: datetime = NOON,
                     config: BoardConfig = BoardConfig()) -> DataFrame:
    """The board built from nothing at ``as_of``, as after a lost state table."""
    return _refresh_and_publish(spark, location, empty_board(spark), as_of, run_dir(spark, "board_cold_start"), config)


def board_snapshot_publish(spark: SparkSession, location: str, as_of: datetime = FIRST_REFRESH_AFTER_NOON,
                           config: BoardConfig = BoardConfig(), root: str | None = None) -> DataFrame:
    """Refresh the newest board under ``root``, publish it as the snapshot of ``as_of`` and load the newest complete one."""
    root = root or run_dir(spark, "board_snapshot_publish")
    board = load_board(spark, root) or read_board(spark, location)
    publish_board(refresh(board, _refresh_sources(spark, location, as_of, config), as_of, config), root, as_of)
    return load_board(spark, root, as_of)


def board_diff(spark: SparkSession, location: str, as_of: datetime = FIRST_REFRESH_AFTER_NOON,
               config: BoardConfig = BoardConfig()) -> DataFrame:
    """Keys added, removed or changed by one refresh of the stored board."""
    old = read_board(spark, location)
    new = refresh(old, _refresh_sources(spark, location, as_of, config), as_of, config)
    return board_changes(old, new)


def board_key_audit(spark: SparkSession, location: str) -> DataFrame:
    """Keys of the stored board held by more than one row."""
    return key_audit(read_board(spark, location))


# Replay, backfill and resume.

MORNING = datetime(2026, 3, 14, 9, 0, 0)
HALF_PAST_NOON = datetime(2026, 3, 14, 12, 30, 0)


def _replay_sources(spark: SparkSession, location: str, first: datetime, last: datetime, config: BoardConfig):
    """Sources holding only the calls a replay from ``first`` to ``last`` can use, bounded inside the scan."""
    window = max(config.lookback_min, config.unit_lookback_min)
    after = cutoff_text(first, window + config.tick_s / 60 + 1)
    before = stamp_text(last + timedelta(seconds=1))
    return read_sources(spark, location, entered_after=after, entered_before=before)


def board_replay(spark: SparkSession, location: str, first_tick: datetime = MORNING, last_tick: datetime = NOON,
                 config: BoardConfig = BoardConfig()) -> DataFrame:
    """The board that two-minute refreshes from an empty start leave at ``last_tick``, in one pass."""
    return replay.replay_board(_replay_sources(spark, location, first_tick, last_tick, config), first_tick, last_tick,
                               config)


def board_size_by_tick(spark: SparkSession, location: str, first_tick: datetime = MORNING,
                       last_tick: datetime = NOON, config: BoardConfig = BoardConfig()) -> DataFrame:
    """Board size, comment coverage and count coverage after every tick of a replay."""
    return replay.board_size_by_tick(_replay_sources(spark, location, first_tick, last_tick, config), first_tick,
                                     last_tick, config)


def board_change_feed(spark: SparkSession, location: str, first_tick: datetime = MORNING,
                      last_tick: datetime = NOON, config: BoardConfig = BoardConfig()) -> DataFrame:
    """Per two-minute refresh of a replayed period, the board rows inserted, updated and removed."""
    return replay.board_change_feed(_replay_sources(spark, location, first_tick, last_tick, config), first_tick,
                                    last_tick, config)


def board_resume(spark: SparkSession, location: str, as_of: datetime = HALF_PAST_NOON,
                 published_at: datetime = NOON, config: BoardConfig = BoardConfig(), root: str | None = None) -> DataFrame:
    """Restart after a stop: from the newest board published under ``root``, run every missed tick in order.

    Without one, the stored ``hot_board`` is taken as published at
    ``published_at``. The missed ticks are computed in one pass and each tick's
    board is published as a snapshot, so a crash part-way resumes from the last
    finished tick.
    """
    root = root or run_dir(spark, "board_resume")
    found = newest_snapshot(spark, root)
    if not found:
        publish_board(read_board(spark, location), root, published_at)
    first = (found[0] if found else published_at) + timedelta(seconds=config.tick_s)
    return resume.resume_board(spark, _replay_sources(spark, location, first, max(first, as_of), config), root, as_of, config)


def notification_rounds(spark: SparkSession, location: str, as_of: datetime = HALF_PAST_NOON, published_at: datetime = NOON,
                        config: BoardConfig = BoardConfig(), root: str | None = None) -> DataFrame:
    """Whom each two-minute round up to ``as_of`` newly notifies of which call.

    Runs that share a ``root`` go on where the last one stopped. The first takes
    over the stored ``hot_board`` as left at ``published_at``.
    """
    service = NotificationService(spark, root or run_dir(spark, "notification_rounds"), config)
    triggers = read_table(spark, location, "triggers")
    if not service.last_round():
        service.start(read_board(spark, location), published_at, triggers)
    service.run(lambda first, last: _replay_sources(spark, location, first, last, config), triggers, as_of)
    return service.notices(as_of)


def board_source_drift(spark: SparkSession, location: str) -> DataFrame:
    """Per distinct row of the stored board: is its call still in the sources, has it closed, what changed."""
    current = latest_calls(read_table(spark, location, "agency_event", AGENCY_EVENT))
    return source_drift(read_board(spark, location), current)
