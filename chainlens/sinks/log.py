"""The stored action log of a data folder: each action once, partitioned by day.

Landed files repeat deliveries, so every query over them has to find each action's first delivery.
The stored log has that done, and its daily totals answer most windowed summaries. Both are built on first use and kept in the
shared checkpoint folder under names that follow from the landed files, so all sessions share them
and new files give new ones.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators.rollup import refresh_daily_totals
from chainlens.session import scratch_path, shared_dir
from chainlens.sinks.facts import store_landed
from chainlens.sinks.partitions import read_partitions
from chainlens.sinks.versions import _fs

_BUILDING = threading.Lock()


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever a file under ``path`` is added, removed or rewritten."""
    fs, folder = _fs(spark, path)
    found, files = [fs.makeQualified(folder).toString()], fs.listFiles(folder, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]


def _kept(spark: SparkSession, name: str, build: Callable[[str], None]) -> DataFrame:
    """The table ``name`` in the shared checkpoint folder, written by ``build`` if it isn't there yet."""
    base = f"{shared_dir(spark)}/{name}"
    with _BUILDING:
        table = read_partitions(spark, base)
        if table is None:
            draft = scratch_path(spark, "draft")
            build(draft)
            fs, target = _fs(spark, base)
            if not fs.exists(target):  # else another session was faster, with the same rows
                fs.rename(_fs(spark, draft)[1], target)
            table = read_partitions(spark, base)
    return table


def stored_log(spark: SparkSession, path: str, landed: DataFrame) -> DataFrame:
    """The stored log of the landed files under ``path``, which ``landed`` reads."""
    return _kept(spark, f"action-log-{_fingerprint(spark, path)}", lambda base: store_landed(base, landed))


def stored_daily_totals(spark: SparkSession, path: str, log: DataFrame) -> DataFrame:
    """The daily totals of the stored log of the landed files under ``path``."""
    return _kept(spark, f"daily-totals-{_fingerprint(spark, path)}", lambda base: refresh_daily_totals(spark, log, base))
