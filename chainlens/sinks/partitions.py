"""Partitioned tables that change a few partitions at a time, all at once or not at all.

A write puts whole partitions into a new folder, ``<base>/v=<n>/<column>=<value>``. A manifest then
names the folder of every current partition, and readers see the new state from that moment. A
write that fails or is repeated leaves the table as it was, and partitions that a write doesn't
name are neither read nor moved. A partition is dropped by leaving it out of the next manifest.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.sinks.versions import _fs

MANIFESTS = "_manifests"


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    fs, path = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return [int(n.removeprefix(prefix)) for n in names if n.startswith(prefix) and n.removeprefix(prefix).isdigit()]


def _manifest(spark: SparkSession, base: str) -> dict | None:
    last = max(_numbers(spark, f"{base}/{MANIFESTS}", "m"), default=None)
    if last is None:
        return None
    fs, path = _fs(spark, f"{base}/{MANIFESTS}/m{last}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")) | {"number": last}
    finally:
        stream.close()


def _commit(spark: SparkSession, base: str, before: dict | None, schema: T.StructType, partitions: dict[str, int]) -> None:
    number = before["number"] + 1 if before else 1
    fs, draft = _fs(spark, f"{base}/{MANIFESTS}/draft-{number}")
    stream = fs.create(draft, True)
    stream.write(json.dumps({"schema": schema.jsonValue(), "partitions": partitions}).encode())
    stream.close()
    target = _fs(spark, f"{base}/{MANIFESTS}/m{number}")[1]
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{base} was changed by another job at the same time")


def read_partitions(spark: SparkSession, base: str) -> DataFrame | None:
    """The table at ``base``, or None when nothing was written yet. Filters on its partition column skip folders."""
    manifest = _manifest(spark, base)
    if manifest is None:
        return None
    schema = T.StructType.fromJson(manifest["schema"])
    paths = [f"{base}/v={version}/{name}" for name, version in manifest["partitions"].items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)


def write_partitions(rows: DataFrame, base: str, column: str, drop: tuple = ()) -> None:
    """Make ``rows`` the whole content of the partitions they fall in; also remove the partitions in ``drop``.

    ``rows`` may be computed from the table itself. Columns that are new to the table read as null in
    the other partitions.
    """
    spark = rows.sparkSession
    before = _manifest(spark, base)
    version = max(_numbers(spark, base, "v="), default=0) + 1
    # hashes in hex, most of a log's bytes, take half the space with zstd
    rows.write.partitionBy(column).option("compression", "zstd").parquet(f"{base}/v={version}")
    fs, path = _fs(spark, f"{base}/v={version}")
    written = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    fields = {f.name: f for f in T.StructType.fromJson(before["schema"]).fields} if before else {}
    fields |= {f.name: f for f in rows.schema.fields if f.name not in fields}
    gone = {f"{column}={value}" for value in drop}
    kept = {name: v for name, v in before["partitions"].items() if name not in gone} if before else {}
    _commit(spark, base, before, T.StructType(list(fields.values())), kept | dict.fromkeys(written, version))


def values_of(rows: DataFrame, column: str) -> list:
    """The partitions that ``rows`` fall in; their number is bounded by the calendar, not by the rows."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def only(rows: DataFrame, column: str, values: list) -> DataFrame:
    """Rows of the named partitions. The literal list lets the scan skip all other folders."""
    match = F.col(column).isin([v for v in values if v is not None])
    return rows.where(match | F.col(column).isNull() if None in values else match)
