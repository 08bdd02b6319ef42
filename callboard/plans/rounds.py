"""The notification service: every two minutes, refresh the board and tell subscribers what is new to them.

A round leaves one folder under the service's root: the board and the notices of
this round. One job writes both, and the folder counts once that job has
committed, so board and notices can never disagree, whenever the service stops.
The next run, in the same process or another, goes on from the newest such folder.

Rounds that are due together, as after a stop, are computed in one pass over the
sources and then committed one by one. The last of them also keeps all matches
notified so far; after a stop before it, the notices of the others complete the
older list.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.window import Window

from callboard.config import CALL_KEY, BoardConfig
from callboard.functions.stamps import cutoff_text, stamp_prefix, stamp_text, stamp_time
from callboard.functions.text import address_label
from callboard.plans.replay import resumed_spans
from callboard.plans.resume import missed_ticks
from callboard.plans.triggers import clean_triggers, meetings
from callboard.sources.schemas import BOARD, BOARD_COLUMNS
from callboard.sources.snapshots import complete_snapshots, free_snapshot_path, newest_snapshot, snapshot_folder
from callboard.sources.staging import StagingArea
from callboard.sources.tables import Sources
from callboard.sources.workspace import path_exists, remove_own

#: What is notified once.
MATCH = ("trigger_id", "subscriber_id", "eid", "num_1", "ad_ts")
#: A board row's key and what triggers judge it by.
JUDGED = (*CALL_KEY, "tycod", "sub_tycod", "estnum", "edirpre", "efeanme", "efeatyp", "unit_count")
NEVER_NULL = ("tick", "trigger_id", "subscriber_id", "eid")
NOTICE = ("round_at", *MATCH, "ag_id", "tycod", "sub_tycod", "address", "unit_count", "comments")
#: A round's rows: its board, its notices and the notified matches, told apart by ``kind``.
ROUND = StructType(BOARD.fields[:]).add("trigger_id", LongType()).add("subscriber_id", LongType()).add("address", StringType())
#: Boards kept of the rounds of one run: the current one, and the one before for whoever still reads it.
KEPT_BOARDS = 2


def judged_rows(boards: DataFrame) -> DataFrame:
    """The distinct rows of ``boards`` without what no trigger looks at, such as comments, each at its first tick."""
    first = F.min(F.col("tick").cast("bigint"))
    return boards.groupBy(*JUDGED).agg(first.cast("string").alias("tick")).withColumn("address", address_label())


def matches(judged: DataFrame, triggers: DataFrame) -> DataFrame:
    """Every match with each of the judged rows behind it."""
    ids = [F.col(f"t_{c}").alias(c) for c in ("trigger_id", "subscriber_id")]
    return meetings(judged, clean_triggers(triggers)).select("tick", *ids, *JUDGED, "address")


def new_notices(boards: DataFrame, judged: DataFrame, triggers: DataFrame, notified: DataFrame) -> DataFrame:
    """The matches that are not yet ``notified``, with their board rows at the first tick where they hold.

    ``judged`` holds the :func:`judged_rows` of ``boards``.

    The notified matches are never broadcast: Spark judges their size by the
    stored files, where they take a small part of their size in memory.
    """
    def same(columns: tuple[str, ...], prefix: str) -> list[Column]:
        return [F.expr(f"{c} = {prefix}{c}" if c in NEVER_NULL else f"{c} <=> {prefix}{c}") for c in columns]

    old = notified.select(*[F.col(c).alias(f"old_{c}") for c in MATCH])
    first = F.min("tick").over(Window.partitionBy(*MATCH))
    new = matches(judged, triggers).join(old.hint("merge"), same(MATCH, "old_"), "left_anti")
    new = new.withColumn("first", first).where("tick = first").select(
        "trigger_id", "subscriber_id", "address", *[F.col(c).alias(f"new_{c}") for c in ("tick", *JUDGED)])
    behind = boards.select("tick", *BOARD_COLUMNS).join(new.hint("merge"), same(("tick", *JUDGED), "new_"))
    return behind.select("tick", "trigger_id", "subscriber_id", *BOARD_COLUMNS, "address").distinct()


class NotificationService:
    """The rounds of one service, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, config: BoardConfig = BoardConfig()):
        self.spark, self.config = spark, config
        self.root, self.rounds = root.rstrip("/"), f"{root.rstrip('/')}/rounds"
        self.made: list[str] = []

    def last_round(self) -> datetime | None:
        found = newest_snapshot(self.spark, self.rounds)
        return found[0] if found else None

    def start(self, board: DataFrame, at: datetime, triggers: DataFrame) -> None:
        """Take over ``board``, as left by a refresh at ``at``; what it matches counts as notified before."""
        judged = judged_rows(board.withColumn("tick", F.lit(stamp_text(at))))
        known = matches(judged, triggers).select(*MATCH).distinct()
        self._commit(at, board, self.spark.createDataFrame([], ROUND), known)

    def run(self, sources: Callable[[datetime, datetime], Sources], triggers: DataFrame, until: datetime,
            most_rounds: int = 30) -> None:
        """Make every round due up to ``until``, at most ``most_rounds`` in one pass.

        ``sources`` gives the sources that refreshes from a first to a last
        time can use. Staged boards and notices are removed even if a round fails.
        """
        while True:
            last, folder = newest_snapshot(self.spark, self.rounds)
            ticks = missed_ticks(last, until, self.config.tick_s)[:most_rounds]
            if not ticks:
                return
            board, notified = self._read([folder], "board"), self._notified()
            staging = StagingArea(self.spark, f"{self.root}/staging/{uuid.uuid4().hex}")
            try:
                boards = staging.fill("boards", resumed_spans(
                    sources(ticks[0], ticks[-1]), board.select(*BOARD_COLUMNS), last, ticks[-1], self.config).sortWithinPartitions("tick"))
                judged = staging.fill("judged", judged_rows(boards))
                notices = staging.fill("notices", new_notices(boards, judged, triggers, notified))
                told = notified.unionByName(notices.select(*MATCH)).distinct()
                for tick in ticks:
                    label = stamp_text(tick)
                    self._commit(tick, boards.where(F.lit(label).between(F.col("tick"), F.col("until"))),
                                 notices.where(F.col("tick") == label), told if tick == ticks[-1] else told.limit(0))
            finally:
                staging.empty()
            for old in self.made[:-KEPT_BOARDS]:  # no later round needs more than the newest board
                for kind in ("board", "notified"):
                    remove_own(self.spark, f"{old}/kind={kind}")
            del self.made[:-KEPT_BOARDS]

    def notices(self, until: datetime) -> DataFrame:
        """Whom each round up to ``until`` newly notified of which call."""
        labels = [x for x in complete_snapshots(self.spark, self.rounds) if x[:14] <= stamp_text(until)]
        rows = self._read([snapshot_folder(self.rounds, x) for x in labels], "notice")
        return rows.withColumn("round_at", stamp_time("as_of")).select(*NOTICE)

    def _notified(self) -> DataFrame:
        """The matches notified so far: those kept with the newest round that has them, and the notices since."""
        folders = []
        for label in reversed(complete_snapshots(self.spark, self.rounds)):
            folders.append(snapshot_folder(self.rounds, label))
            if path_exists(self.spark, f"{folders[-1]}/kind=notified"):
                break
        return self._read(folders, "notified", "notice").select(*MATCH)

    def _read(self, folders: list[str], *kinds: str) -> DataFrame:
        schema = StructType(ROUND.fields[:]).add("as_of", StringType()).add("kind", StringType())
        return self.spark.read.schema(schema).option("basePath", self.rounds).parquet(*folders).where(F.col("kind").isin(*kinds))

    def _commit(self, tick: datetime, board: DataFrame, notices: DataFrame, notified: DataFrame) -> None:
        """Write a round in one job; it counts once that has committed."""
        expired = F.coalesce(stamp_prefix("ad_ts") < cutoff_text(tick, self.config.retention_min), F.lit(False))
        parts = {"board": board.select(*BOARD_COLUMNS), "notice": notices.select(*ROUND.fieldNames()),
                 "notified": notified.select(*MATCH).where(~expired)}  # an expired call never returns
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
            df.withColumn("kind", F.lit(kind)) for kind, df in parts.items()])
        path = free_snapshot_path(self.spark, self.rounds, tick)
        rows.write.partitionBy("kind").option("compression", "zstd").parquet(path)
        self.made.append(path)
