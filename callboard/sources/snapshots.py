"""Dated board snapshots: publish whole or not at all, load the newest complete one.

Each refresh writes a new folder ``{root}/as_of={yyyyMMddHHmmss}``; the write
goes through Spark's commit protocol and the folder only counts once its
``_SUCCESS`` marker exists, so a failed or running write is never loaded and
the previous snapshot stays readable. A snapshot is never overwritten while
another refresh may read it, and reading the newest snapshot from storage also
cuts the plan's lineage between refreshes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from callboard.functions.stamps import stamp_text
from callboard.sources.schemas import BOARD
from callboard.sources.workspace import list_children, path_exists

PREFIX = "as_of="


def snapshot_folder(root: str, label: str) -> str:
    """The folder of one of :func:`complete_snapshots`."""
    return f"{root.rstrip('/')}/{PREFIX}{label}"


def snapshot_path(root: str, as_of: datetime) -> str:
    return snapshot_folder(root, stamp_text(as_of))


def free_snapshot_path(spark: SparkSession, root: str, as_of: datetime) -> str:
    """Where to write the snapshot of ``as_of``: beside what a failed write of it may have left. Raises if it is complete."""
    stamp = stamp_text(as_of)
    if any(label.startswith(stamp) for label in complete_snapshots(spark, root)):
        raise FileExistsError(f"the snapshot of {stamp} is already published under {root}")
    tries = sum(name.startswith(f"{PREFIX}{stamp}") for name in list_children(spark, root))
    return snapshot_folder(root, f"{stamp}-{tries}" if tries else stamp)


def publish_board(board: DataFrame, root: str, as_of: datetime) -> str:
    """Write ``board`` as the snapshot of ``as_of``; fails if that snapshot is already published."""
    path = free_snapshot_path(board.sparkSession, root, as_of)
    board.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Labels of snapshots whose write finished, oldest first: a 14-character stamp, perhaps with the number of the try."""
    labels = []
    for name in list_children(spark, root):
        if name.startswith(PREFIX) and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            labels.append(name[len(PREFIX):])
    return sorted(labels)


def published_times(spark: SparkSession, root: str) -> list[datetime]:
    """The times of the complete snapshots, oldest first."""
    return [datetime.strptime(label[:14], "%Y%m%d%H%M%S") for label in complete_snapshots(spark, root)]


def newest_snapshot(spark: SparkSession, root: str, at_or_before: datetime | None = None) -> tuple[datetime, str] | None:
    """Time and folder of the newest complete snapshot, at most as new as ``at_or_before``; None if there is none."""
    labels = complete_snapshots(spark, root)
    if at_or_before is not None:
        labels = [x for x in labels if x[:14] <= stamp_text(at_or_before)]
    if not labels:
        return None
    return datetime.strptime(labels[-1][:14], "%Y%m%d%H%M%S"), snapshot_folder(root, labels[-1])


def load_board(spark: SparkSession, root: str, at_or_before: datetime | None = None) -> DataFrame | None:
    """The newest complete snapshot labelled at or before ``at_or_before``; None if there is none."""
    found = newest_snapshot(spark, root, at_or_before)
    return spark.read.schema(BOARD).parquet(found[1]) if found else None
