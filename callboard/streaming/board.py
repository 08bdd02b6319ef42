"""The board kept current by a stream of source rows, refreshed every two minutes of data time.

The four sources arrive as one stream (a union over a tagged, widened row).
Each micro-batch:

1. lands its rows, partitioned by table, overwriting its own batch folder, so
   a replayed batch lands exactly once, and merges small folders into larger ones;
2. advances data time: the earliest, across the three timed sources, of the
   latest own stamp seen so far, so a tick runs only once every source has
   passed it;
3. publishes the board after every tick the batch spans, plus the tick last
   published before it, so rows that arrive after their tick still reach the
   current board. The boards come from the one-pass replay over the landed
   rows; only calls entered within the retention before the first published
   tick are read, which bounds the work and the data a batch touches.

When the stream has drained (``availableNow``), the remaining ticks up to
``last_tick`` are published from everything landed, so the final board equals
the replay of the full history whatever the batch sizes, arrival order or
restarts. Progress (stream offsets, landed rows, published ticks) lives under
``root``. However many batches have run, a batch starts the same number of jobs
and reads few folders.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from callboard.config import BoardConfig
from callboard.functions.stamps import cutoff_text, stamp_text, stamp_time
from callboard.plans.replay import board_spans
from callboard.sources.schemas import BOARD, OWN_STAMP, SOURCE_SCHEMAS
from callboard.sources.tables import Sources
from callboard.sources.workspace import list_children, path_exists, remove_own
from callboard.streaming.files import table_stream

TABLE_TAG = "source_table"


def side_by_side(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all sources in one table, each marked with the name of its own."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        df.withColumn(TABLE_TAG, F.lit(name)) for name, df in tables.items()])


#: Landed folders of one size that are merged into one of the next size.
MERGE_AT = 8
#: The columns of all sources side by side, as rows land.
LANDED = StructType(list({f.name: f for schema in SOURCE_SCHEMAS.values() for f in schema}.values())).add(TABLE_TAG, StringType())
PROGRESS = StructType([StructField(t, StringType()) for t in OWN_STAMP]).add(
    "landed", ArrayType(StructType().add("folder", StringType()).add("size", IntegerType()))).add(
    "boards", ArrayType(StructType().add("folder", StringType()).add("from_tick", StringType()).add("to_tick", StringType())))


@dataclass
class Progress:
    """How far a stream has come: the latest own stamp seen per timed source, the landed folders in use
    with their size (how often they were merged), and the folders of published boards with their ticks."""

    latest: dict[str, str | None] = field(default_factory=lambda: dict.fromkeys(OWN_STAMP))
    landed: list[tuple[str, int]] = field(default_factory=list)
    boards: list[tuple[str, str, str]] = field(default_factory=list)

    def folders(self) -> set[str]:
        return {folder for folder, *_ in self.landed + self.boards}


class BoardStream:
    """Landing, progress and published boards of one board stream under ``root``.

    A batch leaves one progress entry, which names every folder still in use; it
    is written last, so a batch that fails part-way counts as not done and is
    repeated from the entry before it. Folders that neither of the last two
    entries names are removed if this process made them.
    """

    def __init__(self, spark: SparkSession, root: str, first_tick: datetime, last_tick: datetime,
                 config: BoardConfig = BoardConfig()):
        self.spark, self.root = spark, root.rstrip("/")
        self.first, self.last, self.config = first_tick, last_tick, config
        self.made: set[str] = set()

    # Progress entries: batch=000012, and batch=000012.end for what finish() publishes after batch 12.

    def _entries(self) -> list[str]:
        return sorted(n for n in list_children(self.spark, f"{self.root}/progress") if n.startswith("batch="))

    def progress(self, before: int | None = None) -> tuple[str, Progress]:
        """The newest complete entry and its name; with ``before``, only what earlier batches left."""
        for name in reversed(self._entries()):
            older = before is None or (not name.endswith(".end") and int(name[6:]) < before)
            if older and path_exists(self.spark, f"{self.root}/progress/{name}/_SUCCESS"):
                row = self.spark.read.schema(PROGRESS).parquet(f"{self.root}/progress/{name}").collect()[0]
                return name, Progress({t: row[t] for t in OWN_STAMP}, [tuple(x) for x in row.landed], [tuple(x) for x in row.boards])
        return "", Progress()

    def _save(self, name: str, done: Progress) -> None:
        row = (*done.latest.values(), done.landed, done.boards)
        path = self._make(f"progress/{name}")
        self.spark.createDataFrame([row], PROGRESS).coalesce(1).write.mode("overwrite").parquet(path)

    def _make(self, folder: str) -> str:
        self.made.add(folder)
        return f"{self.root}/{folder}"

    def _clean(self, keep: set[str]) -> None:
        for folder in self.made - keep:
            remove_own(self.spark, f"{self.root}/{folder}")
        self.made &= keep

    # Landed rows.

    def rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], LANDED)
        reader = self.spark.read.schema(LANDED)
        return reduce(DataFrame.unionByName, [reader.parquet(f"{self.root}/{f}") for f in folders])

    def merged(self, landed: list[tuple[str, int]], batch_id: int, entered_from: str) -> list[tuple[str, int]]:
        """``landed`` with every :data:`MERGE_AT` folders of a size merged into one, clustered by incident.

        So the number of folders grows with the logarithm of the number of
        batches. Calls entered before ``entered_from`` are dropped: no later
        tick shows them. Other rows stay, as a new call may name an old incident.
        """
        size = 0
        while len(same := [f for f, s in landed if s == size]) >= MERGE_AT:
            live = self.rows(same).where((F.col(TABLE_TAG) != "agency_event") | (F.col("ad_ts") >= entered_from))
            folder = f"landed/merged={batch_id}-{size}"
            live.repartitionByRange(TABLE_TAG, "eid").sortWithinPartitions(TABLE_TAG, "eid").write.mode("overwrite").partitionBy(
                TABLE_TAG).parquet(self._make(folder))
            size += 1
            landed = [x for x in landed if x[0] not in same] + [(folder, size)]
        return landed

    def landed_sources(self, landed: list[tuple[str, int]], entered_from: str) -> Sources:
        """Calls entered from ``entered_from`` on, and the comment, status and location rows of their incidents."""
        rows = self.rows([folder for folder, _ in landed])

        def table(name: str) -> DataFrame:
            return rows.where(F.col(TABLE_TAG) == name).select(*SOURCE_SCHEMAS[name].fieldNames())

        calls = table("agency_event").where(F.col("ad_ts") >= F.lit(entered_from))
        incidents = calls.select("eid").distinct()
        # The eid range of those calls reaches the landed files' scans, so a batch skips
        # row groups of old incidents instead of reading every landed comment and status.
        bounds = calls.agg(F.min("eid"), F.max("eid")).collect()[0]
        in_range = F.lit(False) if bounds[0] is None else F.col("eid").between(F.lit(bounds[0]), F.lit(bounds[1]))
        return Sources(
            agency_event=calls,
            common_event=table("common_event").where(in_range).join(incidents, "eid", "left_semi"),
            evcom=table("evcom").where(in_range).join(incidents, "eid", "left_semi"),
            un_hi=table("un_hi").where(in_range).join(incidents, "eid", "left_semi"),
        )

    def _latest(self, batch: DataFrame, before: dict[str, str | None]) -> dict[str, str | None]:
        """The latest own stamp seen per timed source, this batch included."""
        seen = batch.groupBy(TABLE_TAG).agg(
            F.max(F.when(F.col(TABLE_TAG) == "agency_event", stamp_time("ad_ts"))
                  .when(F.col(TABLE_TAG) == "evcom", stamp_time("cdts"))
                  .when(F.col(TABLE_TAG) == "un_hi", stamp_time("status_ts"))).alias("latest")
        ).where("latest is not null").collect()
        new = {r[TABLE_TAG]: stamp_text(r["latest"]) for r in seen}
        return {t: max(filter(None, (before[t], new.get(t))), default=None) for t in OWN_STAMP}

    # Boards: a folder holds the boards of the ticks a batch published. A row that stays on the board is
    # stored once, with the first and last of its ticks, so a folder grows with the calls and not with their stay.

    def _start(self, done: Progress) -> datetime:
        """The last published tick, whose board later rows may still change."""
        return datetime.strptime(max(to for *_, to in done.boards), "%Y%m%d%H%M%S") if done.boards else self.first

    def _entered_from(self, start: datetime) -> str:
        """Calls entered earlier are on no board from ``start`` on."""
        return stamp_text(start - timedelta(minutes=self.config.retention_min, seconds=self.config.tick_s))

    def publish_ticks(self, folder: str, done: Progress, upto: datetime) -> None:
        """Publish the board after each tick from the last published one through ``upto``; boards past retention are let go."""
        start, upto = self._start(done), min(upto, self.last)
        if upto < start:
            return
        sources = self.landed_sources(done.landed, self._entered_from(start))
        boards = board_spans(sources, self.first, upto, self.config, from_tick=start)
        boards.write.mode("overwrite").option("compression", "zstd").parquet(self._make(folder))
        oldest = cutoff_text(start, self.config.retention_min)
        done.boards = [b for b in done.boards if b[2] >= oldest] + [(folder, stamp_text(start), stamp_text(upto))]

    def board_at(self, tick: datetime) -> DataFrame:
        """The published board after ``tick``, from the latest batch that published it; boards older than the retention are gone."""
        label = stamp_text(tick)
        found = [folder for folder, start, end in self.progress()[1].boards if start <= label <= end]
        if not found:
            return self.spark.createDataFrame([], BOARD)
        boards = self.spark.read.schema(StructType(BOARD.fields[:]).add("tick", StringType()).add("until", StringType())).parquet(
            f"{self.root}/{found[-1]}")
        return boards.where(F.lit(label).between(F.col("tick"), F.col("until"))).select(*BOARD.fieldNames())

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        name, done = self.progress(before=batch_id)
        before, folder = done.folders(), f"landed/batch={batch_id}"
        batch.write.mode("overwrite").partitionBy(TABLE_TAG).parquet(self._make(folder))
        done.latest = self._latest(self.rows([folder]), done.latest)
        done.landed = self.merged([*done.landed, (folder, 0)], batch_id, self._entered_from(self._start(done)))
        if all(done.latest.values()):
            reached = datetime.strptime(min(done.latest.values()), "%Y%m%d%H%M%S")
            ticks = (reached - self.first) // timedelta(seconds=self.config.tick_s)
            if ticks >= 0:
                self.publish_ticks(f"boards/batch={batch_id}", done, self.first + timedelta(seconds=ticks * self.config.tick_s))
        entry = f"batch={batch_id:06d}"
        self._save(entry, done)
        self._clean(before | done.folders() | {f"progress/{name}", f"progress/{entry}"})

    def finish(self) -> None:
        """Once every row has arrived: publish every tick through ``last_tick`` from all landed rows."""
        name, done = self.progress(before=1 << 60)
        if name and self.progress()[0] == name:
            self.publish_ticks(f"boards/end={name[6:]}", done, self.last)
            self._save(f"{name}.end", done)


def start_board_stream(spark: SparkSession, location: str, stream: BoardStream, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None):
    rows = side_by_side({name: table_stream(spark, location, name, schema, max_files_per_trigger)
                         for name, schema in SOURCE_SCHEMAS.items()})
    writer = rows.writeStream.foreachBatch(stream.on_batch).option("checkpointLocation", f"{stream.root}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
