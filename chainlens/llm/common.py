"""Helpers shared by the corpus operators: written intermediate results and global running totals."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.session import cut_lineage, scratch_path, ship_package


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, with Python workers able to import this package."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so it is computed only once."""
    ship_package(df.sparkSession)
    return cut_lineage(df, purpose)


class RoundTable:
    """The table of a job that works in rounds: writing a round removes the one before it."""

    def __init__(self, purpose: str):
        self.purpose, self.path = purpose, None

    def write(self, df: DataFrame) -> DataFrame:
        """``df``, which may read the last round, written to the shared checkpoint folder and read back."""
        spark = df.sparkSession
        ship_package(spark)
        last, self.path = self.path, scratch_path(spark, self.purpose)
        df.write.parquet(self.path)
        if last:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(last)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.parquet(self.path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, for each entry of ``totals``, the sum of its column over all rows that come before.

    ``order`` must rank the rows without ties wherever ties matter. The rows are range-partitioned
    and written once; one sum per partition gives each partition its offset, and a window adds up
    inside it. No task holds more than one partition, however the keys are spread.
    """
    spark = df.sparkSession
    values = {f"__v_{name}": col for name, col in totals.items()}
    placed = stored(
        df.withColumns(values)
        .repartitionByRange(shuffle_partitions(spark), *order)
        .sortWithinPartitions(*order)
        .withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}),
        "running-totals",
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("__part").agg(*[F.sum(v).alias(v) for v in values])
        .select("__part", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_before") for v in values])
    )
    inside = Window.partitionBy("__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition of the exchange above, so this side stays small at any input size
    return (
        placed.join(F.broadcast(offsets), "__part")
        .withColumns({
            name: F.col(f"__v_{name}_before") + F.coalesce(F.sum(f"__v_{name}").over(inside), F.lit(0))
            for name in totals
        })
        .drop("__part", "__at", *values, *[f"{v}_before" for v in values])
    )


def batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches one by one, as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def as_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows each; ``rows`` is read no further than one batch ahead."""
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)
