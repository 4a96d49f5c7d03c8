"""Spark session helpers shared by every job.

Jobs never hard-code a scratch location: anything they must write (lineage cuts, sink tables,
streaming checkpoints) goes under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent (a laptop or a test) do we create a private folder and register
it, so the same code runs unchanged on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "chainlens") -> SparkSession:
    """A session tuned for these jobs: UTC clock, AQE with skew handling, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")  # looks up the caller of every expression
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private one is registered only when unset."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = tempfile.mkdtemp(prefix="chainlens-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Arrow UDFs are pickled by reference, so workers must import ``chainlens``. On a cluster the
    package is deployed with the job (``--py-files`` or an installed wheel); in local mode the
    workers may start elsewhere, so the package is zipped once per Spark context and added.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="chainlens-py-")
    target = os.path.join(folder, "chainlens.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def cut_lineage(df, purpose: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the written copy.

    Used where one expensive intermediate result (decoding, for instance) feeds several consumers:
    it is computed once (a reliable RDD checkpoint would compute it twice), and a lost executor
    re-reads the written files instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
