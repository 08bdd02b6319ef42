"""The board that a run of two-minute refreshes leaves, computed in one pass.

Refreshing every ``tick_s`` seconds from ``first`` to ``last`` (from an empty
board), each refresh seeing the sources *as of* its tick, leaves a board that
depends on history: a call's attributes, close time and comments stop
changing once it leaves the 8-minute window, its unit count once it leaves
the 25-minute window, and a call that closes after that stays until it
expires. Looping the refresh per tick costs one full job per tick; this
module computes the same result as one plan:

1. Each distinct call version is expanded to the ticks of its own 25-minute
   window (at most ``25*60/tick_s + 1`` of them) and its ``udts``/``xdts`` are
   masked as the tick would see them. A grouped ``max`` per (call, tick)
   gives the row the upsert would pick.
2. Window functions per call, over those few ticks, replay the refresh's
   state: upserts, evictions of closed calls (and re-insertion, which resets
   comments and counts), comment and count merges.
3. Comment text at a tick is a prefix of the incident's ordered kept lines,
   because a line written later also sorts later; one capped, ordered array
   per incident serves every tick. Unit counts come from each unit's first
   arrival per call.

Entry stamps are compared as text with the ticks' own stamps, as the refresh
does, so calls whose stamp is short or no possible time take part too.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.config import CALL_KEY, BoardConfig
from callboard.functions.stamps import stamp_prefix, stamp_text, time_text
from callboard.operators.collect import LINE_ORDER, kept_lines
from callboard.operators.ordered import first_rows, nulls_last_key
from callboard.sources.schemas import BOARD_COLUMNS
from callboard.sources.tables import Sources

LOCATION_COLUMNS = ("estnum", "edirpre", "efeanme", "efeatyp", "xstreet1", "xstreet2")


def tick_count(first: datetime, last: datetime, tick_s: int) -> int:
    span = int((last - first).total_seconds())
    if span < 0 or span % tick_s:
        raise ValueError("last must be first plus a whole number of ticks")
    return span // tick_s + 1


def _tick_time(first: datetime, idx: Column, tick_s: int) -> Column:
    return F.timestamp_add("SECOND", idx * F.lit(tick_s), F.lit(first).cast("timestamp_ntz"))


def _tick_text(first: datetime, idx: Column, tick_s: int) -> Column:
    return time_text(_tick_time(first, idx, tick_s))


def replay_slice(sources: Sources, first: datetime, last: datetime, config: BoardConfig = BoardConfig()) -> Sources:
    """Only what a replay from ``first`` to ``last`` can use: calls entered from the start of
    the longest window before ``first`` up to ``last``, and the other tables cut to the eid
    range of those calls (one small job computes the range; the predicate reaches the scans)."""
    window = max(config.lookback_min, config.unit_lookback_min)
    lo = stamp_text(first - timedelta(minutes=window, seconds=config.tick_s))
    hi = stamp_text(last)
    calls = sources.agency_event.where((stamp_prefix("ad_ts") >= F.lit(lo)) & (stamp_prefix("ad_ts") <= F.lit(hi)))
    bounds = calls.agg(F.min("eid"), F.max("eid")).collect()[0]
    if bounds[0] is None:
        keep = F.lit(False)
    else:
        keep = F.col("eid").between(F.lit(bounds[0]), F.lit(bounds[1]))
    return Sources(calls, sources.common_event.where(keep), sources.evcom.where(keep), sources.un_hi.where(keep))


def sources_as_of(sources: Sources, tick: datetime) -> Sources:
    """The sources as a refresh at ``tick`` sees them.

    Rows whose own stamp (entry, comment or status time; first 14 characters,
    as text) is after the tick, or NULL, are not there yet; in visible call
    rows a later ``udts`` or ``xdts`` reads as NULL. Locations have no time.
    """
    t = F.lit(stamp_text(tick))
    ae = sources.agency_event.where(stamp_prefix("ad_ts") <= t)
    ae = ae.withColumn("udts", F.when(stamp_prefix("udts") <= t, F.col("udts"))).withColumn(
        "xdts", F.when(stamp_prefix("xdts") <= t, F.col("xdts"))
    )
    return Sources(
        agency_event=ae,
        common_event=sources.common_event,
        evcom=sources.evcom.where(stamp_prefix("cdts") <= t),
        un_hi=sources.un_hi.where(stamp_prefix("status_ts") <= t),
    )


def _ticks_before(text: Column, first: datetime, n_ticks: int, config: BoardConfig, minutes: float = 0) -> Column:
    """How many ticks, each moved back by ``minutes``, have a stamp that sorts before ``text``; found by halving."""
    start = first - timedelta(minutes=minutes)
    stamps = F.split(F.lit(",".join(stamp_text(start + timedelta(seconds=i * config.tick_s)) for i in range(n_ticks))), ",")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(n_ticks.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(stamps, at + step - 1) < text, at + step).otherwise(at))


def _call_windows(agency_event: DataFrame, first: datetime, n_ticks: int, config: BoardConfig) -> DataFrame:
    """Distinct call versions with their tick ranges (indexes into the tick grid).

    As in the refresh, stamps are compared as text, so an entry need not be a
    time. A call is visible from the first tick whose stamp is not before its
    first 14 characters (``i0``) and recent while ``ad_ts > stamp(tick - lookback)``
    (through ``i8`` and ``i25``); it expires after ``i_kept``.
    """
    entered = stamp_prefix("ad_ts")

    def last_index(text: Column, window_min: int) -> Column:
        return _ticks_before(text, first, n_ticks, config, window_min) - 1

    return (
        agency_event.where(F.col("ad_ts").isNotNull())
        .distinct()
        .withColumn("i0", _ticks_before(entered, first, n_ticks, config))
        .withColumn("i8", last_index(F.col("ad_ts"), config.lookback_min))
        .withColumn("i25", last_index(F.col("ad_ts"), config.unit_lookback_min))
        # a space sorts before every digit, so a tick with the same stamp counts too
        .withColumn("i_kept", last_index(F.concat(entered, F.lit(" ")), config.retention_min))
    )


def arrival_units(un_hi: DataFrame, config: BoardConfig = BoardConfig()) -> DataFrame:
    """Per (eid, num_1, ag_id), each unit's first arrival stamp (14 characters), as an array.

    The array holds one entry per distinct unit (NULL included), so its size
    is bounded by the fleet, not by the number of status rows.
    """
    return (
        un_hi.where(
            (F.col("unit_status") == F.lit(config.arrived_status))
            & F.col("num_1").isNotNull() & F.col("ag_id").isNotNull() & F.col("status_ts").isNotNull()
        )
        .groupBy("eid", "num_1", "ag_id", "unid")
        .agg(F.min(stamp_prefix("status_ts")).alias("seen"))
        .groupBy("eid", "num_1", "ag_id")
        .agg(F.collect_list(F.struct("unid", "seen")).alias("units"))
    )


def replay_states(sources: Sources, first: datetime, last: datetime, config: BoardConfig = BoardConfig(),
                  initial: DataFrame | None = None) -> DataFrame:
    """Per call key and tick of its 25-minute window, the board row's state after that tick.

    With ``initial`` (the board published just before ``first``), keys on it
    start present: their stored rows form epoch 0 until an eviction, and they
    stay present before their first upsert only if some stored row is open.

    Columns: the key, ``i`` (tick index), ``i_last`` (the key's last window
    tick), ``present`` (row on the board after the tick), ``row`` (the call
    columns the row holds), ``com_i`` (tick whose comment text the row holds, if
    its incident had any by then; NULL for none), ``unit_count``, ``entered_text`` (first 14 entry
    characters) and ``i_kept`` (last tick before the call expires).
    """
    n = tick_count(first, last, config.tick_s)
    versions = _call_windows(sources.agency_event, first, n, config)
    expanded = versions.where(F.col("i0") <= F.col("i25")).withColumn(
        "i", F.explode(F.sequence(F.col("i0"), F.col("i25")))
    )
    tt = _tick_text(first, F.col("i"), config.tick_s)
    expanded = expanded.withColumn("udts", F.when(stamp_prefix("udts") <= tt, F.col("udts"))).withColumn(
        "xdts", F.when(stamp_prefix("xdts") <= tt, F.col("xdts"))
    )
    # The version an upsert at tick i would pick: greatest udts, then the other columns.
    picked = expanded.groupBy(*CALL_KEY, "i").agg(
        F.max(F.struct("udts", "ag_id", "tycod", "sub_tycod", "xdts", "esz")).alias("v"),
        F.first("i8").alias("i8"),
        F.first("i25").alias("i_last"),
        F.first("i_kept").alias("i_kept"),
    )
    locations = sources.common_event.groupBy("eid").agg(F.max(F.struct(*LOCATION_COLUMNS)).alias("loc"))
    states = picked.join(locations, "eid", "left")
    if initial is None:
        states = states.withColumn("stored", F.lit(False)).withColumn("stored_open", F.lit(False))
    else:
        stored = initial.groupBy(*CALL_KEY).agg(F.max(F.col("xdts").isNull()).alias("stored_open")).select(
            *[F.col(k).alias(f"stored_{k}") for k in CALL_KEY], "stored_open"
        )
        cond = None
        for k in CALL_KEY:
            c = states[k].eqNullSafe(stored[f"stored_{k}"])
            cond = c if cond is None else cond & c
        states = (
            states.join(stored.hint("merge"), cond, "left")  # a board's keys may be too many to broadcast
            .withColumn("stored", F.col("stored_eid").isNotNull())
            .withColumn("stored_open", F.coalesce("stored_open", F.lit(False)))
            .drop(*[f"stored_{k}" for k in CALL_KEY])
        )

    by_key = Window.partitionBy(*CALL_KEY).orderBy("i")
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up = (F.col("i") <= F.col("i8")) & F.col("loc").isNotNull()
    row = F.struct(
        F.col("eid"), F.col("v.ag_id").alias("ag_id"), F.col("v.tycod").alias("tycod"),
        F.col("v.sub_tycod").alias("sub_tycod"), F.col("ad_ts"), F.col("v.udts").alias("udts"),
        F.col("v.xdts").alias("xdts"), F.col("num_1"),
        *[F.col(f"loc.{c}").alias(c) for c in LOCATION_COLUMNS], F.col("v.esz").alias("esz"),
    )
    states = (
        states.withColumn("up", up)
        .withColumn("present", F.coalesce(F.last(F.when(up, F.col("v.xdts").isNull()), True).over(upto),
                                          F.col("stored") & F.col("stored_open")))
        .withColumn("row", F.last(F.when(up, row), True).over(upto))
        .withColumn("prev_present", F.coalesce(F.lag("present").over(by_key), F.col("stored")))
        .withColumn("first_up", F.min(F.when(up, F.col("i"))).over(Window.partitionBy(*CALL_KEY)))
        .withColumn("inserted", F.col("up") & ~F.col("prev_present"))
        .withColumn("epoch", F.sum(F.col("inserted").cast("int")).over(upto))
        .withColumn("at_merge", F.col("up") | F.col("prev_present"))
    )

    # Unit counts: each unit's first visible arrival per call.
    arrivals = arrival_units(sources.un_hi, config).withColumnRenamed("ag_id", "row_ag_id")
    states = states.withColumn("row_ag_id", F.col("row.ag_id")).join(arrivals, ["eid", "num_1", "row_ag_id"], "left")
    tt = _tick_text(first, F.col("i"), config.tick_s)
    visible_units = F.filter(F.col("units"), lambda u: u["seen"] <= tt)
    count_hit = F.col("at_merge") & F.coalesce(F.size(visible_units) > 0, F.lit(False))
    count_value = F.size(F.filter(visible_units, lambda u: u["unid"].isNotNull())).cast("bigint")

    in_epoch = Window.partitionBy(*CALL_KEY, "epoch").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return states.select(
        *CALL_KEY,
        "i",
        "i_last",
        "present",
        "row",
        F.last(F.when(F.col("i") <= F.col("i8"), F.col("i")), True).over(in_epoch).alias("com_i"),
        F.last(F.when(count_hit, count_value), True).over(in_epoch).alias("unit_count"),
        stamp_prefix("ad_ts").alias("entered_text"),
        "i_kept",
        "epoch",
        "stored",
        "first_up",
    )


def incident_text(evcom: DataFrame, config: BoardConfig = BoardConfig()) -> DataFrame:
    """Per incident, its first ``max_chars`` kept lines in order, with their 14-character times."""
    head = first_rows(kept_lines(evcom).select("eid", *LINE_ORDER), ["eid"], LINE_ORDER, max(config.max_chars, 1))
    return head.groupBy("eid").agg(
        F.sort_array(
            F.collect_list(F.struct(nulls_last_key(LINE_ORDER).alias("k"), stamp_prefix("cdts").alias("c14"),
                                    F.col("comm")))
        ).alias("lines")
    )


def _text_at(at: Column, config: BoardConfig) -> Column:
    """The text of an incident's ``lines`` that are visible at the stamp ``at``, joined and capped; NULL if there is none."""
    seen = F.filter("lines", lambda e: e["c14"] <= at)
    joined = F.array_join(F.transform(seen, lambda e: e["comm"]), config.separator)
    return F.when(F.size(seen) > 0, F.substring(joined, 1, config.max_chars))


def _with_comments(rows: DataFrame, evcom: DataFrame, first: datetime, config: BoardConfig) -> DataFrame:
    """Adds ``comments``: the incident's kept lines visible at tick ``com_i``, joined and capped.

    ``com_i`` becomes NULL where there is no such line. Each row meets its
    incident's capped line array once (a join on eid) and keeps only the joined text.
    """
    at = _tick_text(first, F.col("com_i"), config.tick_s)
    seen = rows.withColumn("at", at).join(incident_text(evcom, config), "eid", "left").withColumn("comments", _text_at(F.col("at"), config))
    return seen.withColumn("com_i", F.when(F.col("comments").isNotNull(), F.col("com_i"))).drop("lines", "at")


def _board_rows(states: DataFrame, *leading: Column) -> DataFrame:
    return states.select(
        *leading,
        *[F.col(f"row.{c}").alias(c) for c in BOARD_COLUMNS if c not in ("comments", "unit_count")],
        "comments",
        "unit_count",
    )


def replay_board(sources: Sources, first: datetime, last: datetime, config: BoardConfig = BoardConfig()) -> DataFrame:
    """The board after the refresh at ``last``, starting from an empty board at ``first``."""
    sources = replay_slice(sources, first, last, config)
    states = replay_states(sources, first, last, config)
    final = states.where(F.col("i") == F.col("i_last"))
    cutoff = stamp_text(last - timedelta(minutes=config.retention_min))
    final = final.where(F.col("present") & ~F.coalesce(F.col("entered_text") < F.lit(cutoff), F.lit(False)))
    return _board_rows(_with_comments(final, sources.evcom, first, config))


def board_spans(
    sources: Sources, first: datetime, last: datetime, config: BoardConfig = BoardConfig(), from_tick: datetime | None = None
) -> DataFrame:
    """Every row of the boards from ``from_tick`` (default ``first``) to ``last``, once, with the ticks
    from ``tick`` through ``until`` after which it is on the board.

    Inside its 25-minute window a call has one row per tick; the row that it
    holds from then until it expires is one more, however long the retention.
    """
    sources = replay_slice(sources, first, last, config)
    n = tick_count(first, last, config.tick_s)
    i_from = 0 if from_tick is None else int((from_tick - first).total_seconds()) // config.tick_s
    held = F.when(F.col("i") == F.col("i_last"), F.least("i_kept", F.lit(n - 1))).otherwise(F.col("i"))
    states = replay_states(sources, first, last, config).where(F.col("present") & (F.col("i") <= F.col("i_kept"))).withColumn(
        "i_until", held).where(F.col("i_until") >= i_from)
    since = F.greatest("i", F.lit(i_from))
    return _board_rows(_with_comments(states, sources.evcom, first, config),
                       _tick_text(first, since, config.tick_s).alias("tick"), _tick_text(first, F.col("i_until"), config.tick_s).alias("until"))


def _each_tick(spans: DataFrame, first: datetime, last: datetime, config: BoardConfig) -> DataFrame:
    """Rows with the ticks ``tick`` through ``until``, repeated for each of these ticks."""
    n = tick_count(first, last, config.tick_s)
    ticks = F.array(*[F.lit(stamp_text(first + timedelta(seconds=i * config.tick_s))) for i in range(n)])
    on_board = F.filter(ticks, lambda t: (t >= F.col("tick")) & (t <= F.col("until")))
    return spans.select(F.explode(on_board).alias("tick"), *BOARD_COLUMNS)


def boards_by_tick(
    sources: Sources, first: datetime, last: datetime, config: BoardConfig = BoardConfig(), from_tick: datetime | None = None
) -> DataFrame:
    """The board after every tick from ``from_tick`` (default ``first``) to ``last``, with a ``tick`` column.

    A call contributes at most one row per tick for as long as it is on the
    board, bounded by the retention. :func:`board_spans` holds the same boards in fewer rows.
    """
    return _each_tick(board_spans(sources, first, last, config, from_tick), first, last, config)


def board_size_by_tick(sources: Sources, first: datetime, last: datetime, config: BoardConfig = BoardConfig()) -> DataFrame:
    """Per tick: board rows, rows with comments and rows with a unit count, every tick present.

    Inside its window a call is counted at each of its ticks. After the
    window its last state holds until it expires, which is added as a +1/-1
    pair over the tick grid instead of one row per held tick. Every state row
    emits its contributions in one pass, so the state is computed once.
    """
    sources = replay_slice(sources, first, last, config)
    states = replay_states(sources, first, last, config)
    n = tick_count(first, last, config.tick_s)
    cutoff = time_text(F.timestamp_add("MINUTE", F.lit(-config.retention_min),
                                       _tick_time(first, F.col("i"), config.tick_s)))
    # a kept line is visible at a tick once its first 14 cdts characters are at most the tick
    first_line = kept_lines(sources.evcom).groupBy("eid").agg(F.min(stamp_prefix("cdts")).alias("first_line"))
    states = states.join(first_line, "eid", "left")
    com = F.coalesce(F.col("first_line") <= _tick_text(first, F.col("com_i"), config.tick_s), F.lit(False)).cast("int")
    cnt = F.col("unit_count").isNotNull().cast("int")
    inside = F.col("present") & ~F.coalesce(F.col("entered_text") < cutoff, F.lit(False))
    held_from = F.col("i_last") + 1
    held_to = F.col("i_kept")
    held = (F.col("i") == F.col("i_last")) & F.col("present") & (held_from <= held_to)

    def contribution(q, rows, coms, cnts, kind):
        return F.struct(q.cast("long").alias("q"), F.lit(kind).alias("kind"), rows.alias("rows"),
                        coms.alias("coms"), cnts.alias("cnts"))

    one = F.lit(1)
    parts = F.array(
        F.when(inside, contribution(F.col("i"), one, com, cnt, "at")),
        F.when(held, contribution(held_from, one, com, cnt, "step")),
        F.when(held, contribution(held_to + 1, -one, -com, -cnt, "step")),
    )
    c = states.select(F.explode(F.filter(parts, lambda x: x.isNotNull())).alias("c")).select("c.*")
    measures = ("board_rows", "with_comments", "with_count")
    per_q = c.groupBy("q").agg(
        *[F.sum(F.when(F.col("kind") == "at", F.col(v)).otherwise(0)).alias(f"at_{m}")
          for v, m in zip(("rows", "coms", "cnts"), measures)],
        *[F.sum(F.when(F.col("kind") == "step", F.col(v)).otherwise(0)).alias(f"step_{m}")
          for v, m in zip(("rows", "coms", "cnts"), measures)],
    )
    grid = states.sparkSession.range(n).withColumnRenamed("id", "q")
    running = Window.orderBy("q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The grid has one row per tick (bounded by the replayed span), so one ordered window is cheap.
    per_tick = grid.join(per_q, "q", "left").select(
        "q",
        *[(F.coalesce(F.col(f"at_{m}"), F.lit(0)) + F.sum(F.coalesce(F.col(f"step_{m}"), F.lit(0))).over(running))
          .alias(m) for m in measures],
    )
    return per_tick.select(
        _tick_text(first, F.col("q"), config.tick_s).alias("tick"),
        *[F.col(m).cast("bigint").alias(m) for m in measures],
    )


def board_change_feed(sources: Sources, first: datetime, last: datetime, config: BoardConfig = BoardConfig()) -> DataFrame:
    """Per tick, the board rows a refresh inserted, updated or removed.

    A call's row can only change inside its 25-minute window, where the replay
    has one state per tick; each is compared with the one before. After the
    window the row holds until it expires, which is one more change at a known
    tick. ``row`` columns are the new row for inserted and updated calls and the
    last row for removed ones; ``changed_columns`` names the updated columns in
    board order. The first tick is compared with the empty board. Rows get their
    comments once they stand beside the row before, so no text is sorted.
    """
    sources = replay_slice(sources, first, last, config)
    states = replay_states(sources, first, last, config)
    others = [c for c in BOARD_COLUMNS if c not in CALL_KEY]
    row = F.struct("com_i", "unit_count", *[F.col(f"row.{c}").alias(c) for c in others if c not in ("comments", "unit_count")])
    on_board = F.col("present") & (F.col("i") <= F.col("i_kept"))
    by_tick = Window.partitionBy(*CALL_KEY).orderBy("i")
    steps = states.select(*CALL_KEY, "i", "i_last", "i_kept", F.when(on_board, row).alias("new")).withColumn(
        "old", F.lag("new").over(by_tick))
    for side in ("new", "old"):
        steps = steps.withColumn(f"{side}_at", _tick_text(first, F.col(f"{side}.com_i"), config.tick_s))
    steps = steps.join(incident_text(sources.evcom, config), "eid", "left")
    for side in ("new", "old"):
        steps = steps.withColumn(side, F.col(side).withField("comments", _text_at(F.col(f"{side}_at"), config)).dropFields("com_i"))
    expires = (F.col("i") == F.col("i_last")) & F.col("new").isNotNull() & (F.col("i_kept") + 1 < tick_count(first, last, config.tick_s))
    gone = F.struct((F.col("i_kept") + 1).alias("i"), F.col("new").alias("old"), F.lit(None).cast(steps.schema["new"].dataType).alias("new"))
    changes = steps.select(*CALL_KEY, F.explode(F.array_compact(F.array(
        F.when(~F.col("old").eqNullSafe(F.col("new")), F.struct("i", "old", "new")), F.when(expires, gone)))).alias("c")).select(*CALL_KEY, "c.*")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others]))
    updated = F.col("old").isNotNull() & F.col("new").isNotNull()
    out = changes.withColumn("row", F.coalesce("new", "old"))
    return out.select(
        _tick_text(first, F.col("i"), config.tick_s).alias("tick"),
        F.when(updated, "updated").when(F.col("old").isNull(), "inserted").otherwise("removed").alias("change"),
        *[F.col(c) if c in CALL_KEY else F.col(f"row.{c}").alias(c) for c in BOARD_COLUMNS],
        F.when(updated, differ).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def resumed_boards(sources: Sources, stored: DataFrame, published_at: datetime, last: datetime,
                   config: BoardConfig = BoardConfig()) -> DataFrame:
    """The board after every tick from ``published_at`` + one tick to ``last``, starting from ``stored``.

    :func:`resumed_spans` holds the same boards in fewer rows.
    """
    first = published_at + timedelta(seconds=config.tick_s)
    return _each_tick(resumed_spans(sources, stored, published_at, last, config), first, last, config)


def resumed_spans(sources: Sources, stored: DataFrame, published_at: datetime, last: datetime,
                  config: BoardConfig = BoardConfig()) -> DataFrame:
    """The rows of the boards from ``published_at`` + one tick to ``last``, starting from ``stored``, with the
    ticks from ``tick`` through ``until`` after which they are on the board.

    Equals running the refresh at each of those ticks over the sources as of
    the tick, starting from the board published at ``published_at``, in one
    plan. Keys not on the stored board behave as in a replay from empty. A
    stored row keeps its own values until its key is first upserted (its own
    ``ag_id`` decides its unit count until then); it leaves when it closes or
    expires, and a later upsert of its key inserts a new row. After its key's
    last window tick a row changes no more, so one span holds the rest of its time.
    """
    first = published_at + timedelta(seconds=config.tick_s)
    n = tick_count(first, last, config.tick_s)
    sources = replay_slice(sources, first, last, config)
    states = replay_states(sources, first, last, config, initial=stored)
    shown = _with_comments(states.where("present"), sources.evcom, first, config)

    def span(since: Column, until: Column) -> list[Column]:
        return [_tick_text(first, since, config.tick_s).alias("tick"), _tick_text(first, until, config.tick_s).alias("until")]

    # Keys in their own rows after insertion (every epoch of a fresh key, epoch 1+ of a stored one).
    held = F.when(F.col("i") == F.col("i_last"), F.least("i_kept", F.lit(n - 1))).otherwise(F.col("i"))
    fresh = _board_rows(shown.where(~(F.col("stored") & (F.col("epoch") == 0)) & (F.col("i") <= F.col("i_kept"))),
                        *span(F.col("i"), held))

    # Stored rows, each with its copies, evaluated at every tick up to their key's last one; once if it has none.
    copies = stored.groupBy(*BOARD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = states.groupBy(*CALL_KEY).agg(F.max("i_last").alias("k_last"), F.min("first_up").alias("k_first_up"))
    cond = None
    for k in CALL_KEY:
        c = copies[k].eqNullSafe(per_key[k])
        cond = c if cond is None else cond & c
    base = copies.join(per_key.select(*[F.col(k).alias(f"pk_{k}") for k in CALL_KEY], "k_last", "k_first_up"),
                       [copies[k].eqNullSafe(F.col(f"pk_{k}")) for k in CALL_KEY], "left").drop(
        *[f"pk_{k}" for k in CALL_KEY])
    base = base.withColumn("i_at", F.explode_outer(F.sequence(F.lit(0), "k_last")))
    st = shown.where(F.col("stored") & (F.col("epoch") == 0)).select(*[F.col(k).alias(f"s_{k}") for k in CALL_KEY], F.col("i").alias("s_i"),
                       F.struct("present", "epoch", "row", "com_i", "comments", "unit_count").alias("s"))
    joined = base.join(st, [*(base[k].eqNullSafe(st[f"s_{k}"]) for k in CALL_KEY), base["i_at"] == st["s_i"]], "left")

    # A count merged before the key's first upsert uses the stored row's own agency.
    # and counts only if the sources hold a call of that agency.
    calls = sources.agency_event.select("eid", "num_1", "ag_id", "ad_ts").distinct()
    units = arrival_units(sources.un_hi, config).join(calls, ["eid", "num_1", "ag_id"]).select(
        F.col("eid").alias("u_eid"), F.col("num_1").alias("u_num_1"), F.col("ag_id").alias("u_ag_id"),
        F.col("ad_ts").alias("u_ad_ts"), "units")
    joined = joined.join(units, (joined["eid"] == units["u_eid"]) & (joined["num_1"] == units["u_num_1"])
                         & (joined["ag_id"] == units["u_ag_id"]) & (joined["ad_ts"] == units["u_ad_ts"]), "left")
    j_star = F.when(F.col("k_first_up").isNull(), F.col("i_at")).otherwise(F.least(F.col("i_at"), F.col("k_first_up") - 1))
    seen_by = F.filter("units", lambda u: u["seen"] <= _tick_text(first, j_star, config.tick_s))
    early_count = F.when((j_star >= 0) & (F.size(seen_by) > 0),
                         F.size(F.filter(seen_by, lambda u: u["unid"].isNotNull())).cast("bigint"))

    has_state = F.col("k_last").isNotNull()
    survived_first = F.col("xdts").isNull() | (F.col("k_first_up") == 0)
    entered = F.concat(stamp_prefix("ad_ts"), F.lit(" "))
    kept_to = F.when(F.col("ad_ts").isNull(), n - 1).otherwise(_ticks_before(entered, first, n, config, config.retention_min) - 1)
    since = F.coalesce("i_at", F.lit(0))
    until = F.least(F.when(F.col("i_at") < F.col("k_last"), F.col("i_at")).otherwise(n - 1), kept_to)
    alive = F.when(has_state, (F.col("s.epoch") == 0) & F.col("s.present") & survived_first).otherwise(
        F.col("xdts").isNull()) & (since <= until)
    upserted = has_state & F.col("s.row").isNotNull()
    cols = []
    for c in BOARD_COLUMNS:
        if c == "comments":
            cols.append(F.when(has_state & F.col("s.com_i").isNotNull(), F.col("s.comments")).otherwise(F.col(c)).alias(c))
        elif c == "unit_count":
            cols.append(F.coalesce(F.when(has_state, F.col("s.unit_count")), F.when(has_state, early_count),
                                   F.col(c)).alias(c))
        elif c in CALL_KEY:
            cols.append(F.col(c))
        else:
            cols.append(F.when(upserted, F.col(f"s.row.{c}")).otherwise(F.col(c)).alias(c))
    kept = joined.where(alive).select(*span(since, until), *cols,
                                      F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
    return kept.drop("_copy").unionByName(fresh)
