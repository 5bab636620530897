"""Atomically published tables.

A published table lives under a root folder as immutable versions
(``<root>/version=<id>/``).  A version becomes visible only when its
marker file appears in ``<root>/_commits/`` after the data is complete, so
readers see either the previous version or the new one, never a half
written or half replaced table.  A stopped writer leaves an unmarked
version that no reader ever sees; rerunning simply writes a new version.

Versions of several tables can become visible together: the markers of all
but one name that one's marker, and don't count before it exists.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kegline.sources import fs
from kegline.sources.parquet import read_parquet


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def new_version(root: str, prefix: str | None = None) -> tuple[str, str]:
    """A fresh version id and its folder.  Ids sort by ``prefix`` (when
    given), then by creation time."""
    vid = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if prefix is not None:
        vid = f"{prefix}-{vid}"
    return vid, f"{root.rstrip('/')}/version={vid}"


def commit(spark: SparkSession, root: str, vid: str) -> None:
    """Make version ``vid`` the current one."""
    fs.touch(spark, f"{_commits(root)}/{vid}")


def commit_together(spark: SparkSession, first: tuple[str, str], *others: tuple[str, str]) -> None:
    """Make versions of several tables, each a (root, version id), current in one step."""
    decision = f"{_commits(first[0])}/{first[1]}"
    for root, vid in others:
        fs.create_text(spark, f"{_commits(root)}/{vid}", decision)
    fs.touch(spark, decision)


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Write a new version with ``write(path)`` and commit it; returns the path."""
    vid, path = new_version(root)
    write(path)
    commit(spark, root, vid)
    return path


def committed(spark: SparkSession, root: str) -> list[str]:
    """Ids of the versions with a marker, oldest first."""
    return fs.list_names(spark, _commits(root))


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the current (last committed) version, or None."""
    for vid in reversed(committed(spark, root)):
        decision = fs.read_text(spark, f"{_commits(root)}/{vid}")
        if not decision or fs.exists(spark, decision):
            return f"{root.rstrip('/')}/version={vid}"
    return None


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current version read with ``schema``; empty if none is committed."""
    path = current_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return read_parquet(spark, path, schema)
