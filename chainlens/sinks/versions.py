"""Versioned Parquet tables: write a whole new version, then point readers at it.

Parquet has no MERGE or UPDATE. A dimension or catalog that must be rewritten (an upsert, a
reload, a column patch) is written in full as a new version folder ``<base>/v=<n>``; readers take
the highest complete version. A failed write leaves an incomplete folder without a ``_SUCCESS``
marker, which readers skip, so the previous version stays current and the job can simply re-run.
Listing goes through the Hadoop file system of the path, so the same code works on local disk,
HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def complete_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers under ``base`` whose write finished."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if path_exists(spark, f"{base.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
    return sorted(out)


def latest_path(spark: SparkSession, base: str) -> str | None:
    versions = complete_versions(spark, base)
    return f"{base.rstrip('/')}/v={versions[-1]}" if versions else None


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    """The current version of a versioned table, or None when none was written yet."""
    path = latest_path(spark, base)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, base: str, partition_by: str | None = None) -> str:
    """Write ``df`` as the next version of the table at ``base`` and return its folder."""
    spark = df.sparkSession
    fs, p = _fs(spark, base)
    taken = []
    if fs.exists(p):
        taken = [
            int(s.getPath().getName()[2:]) for s in fs.listStatus(p)
            if s.getPath().getName().startswith("v=") and s.getPath().getName()[2:].isdigit()
        ]
    path = f"{base.rstrip('/')}/v={max(taken, default=0) + 1}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path
