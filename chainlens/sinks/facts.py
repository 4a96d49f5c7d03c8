"""Fact-table sinks: idempotent appends partitioned by block date, retention, and export.

Fact tables (actions, raw transactions) are partitioned by ``block_date``
(:mod:`chainlens.sinks.partitions`). Appends, updates and retention read and rewrite only the dates
they touch, and each takes effect at once or not at all. Nothing here deletes a path it was given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.common import unix_to_ts
from chainlens.session import cut_lineage, scratch_path
from chainlens.sinks.partitions import only, read_partitions, values_of, write_partitions

DATE = "block_date"


def first_delivery(batch: DataFrame, key: str = "id", order: str = "inserted_at") -> DataFrame:
    """One row per key, the earliest ``order`` winning (copies with equal key and order are identical).

    Rows are sorted only after they were spread by key. Without the ``repartition``, Spark also sorts
    each input split whole before the shuffle, which spills to disk and drops few rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return batch.repartition(F.col(key)).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _with_date(df: DataFrame, ts_col: str = "block_timestamp") -> DataFrame:
    return df if DATE in df.columns else df.withColumn(DATE, F.to_date(ts_col))


def append_if_absent(spark: SparkSession, base: str, batch: DataFrame, key: str = "id",
                     order: str = "inserted_at", date_col: str = DATE) -> dict:
    """Store each key once (earliest ``order`` wins); read and rewrite only the partitions of the batch.

    ``date_col`` is the partition column (derived from ``block_timestamp`` when it is the block
    date and missing). A key must always fall in the same partition. Re-applying a batch, or any
    subset of it, rewrites nothing. Returns the run's counts and the list of rewritten partition
    values (bounded by the calendar, never by rows).
    """
    incoming = first_delivery(batch, key, order)
    if date_col == DATE:
        incoming = _with_date(incoming)
    table = read_partitions(spark, base)
    if table is None:
        write_partitions(spread_by_date(incoming, key), base, date_col)
        per_date = read_partitions(spark, base).groupBy(date_col).count().collect()
        return {"dates_rewritten": len(per_date), "rows_added": sum(r["count"] for r in per_date),
                "dates": [r[0] for r in per_date]}
    stored = only(table, date_col, values_of(incoming, date_col))
    # A row changes the table when its key is new, or when it is an earlier delivery of a stored key.
    probe = incoming.join(
        stored.select(key, F.col(order).alias("_stored_at")), key, "left"
    ).filter(F.col("_stored_at").isNull() | (F.col(order) < F.col("_stored_at")))
    # One small job: the changed dates (bounded by the calendar) with the new keys of each.
    per_date = probe.groupBy(date_col).agg(F.count_if(F.col("_stored_at").isNull()).alias("added")).collect()
    parts = [r[0] for r in per_date]
    if parts:
        both = only(table, date_col, parts).unionByName(only(incoming, date_col, parts), allowMissingColumns=True)
        write_partitions(spread_by_date(first_delivery(both, key, order), key), base, date_col)
    return {"dates_rewritten": len(parts), "rows_added": sum(r["added"] for r in per_date), "dates": parts}


def spread_by_date(df: DataFrame, key: str = "id") -> DataFrame:
    """Arrange rows for a date-partitioned write: each date is spread over all tasks by its keys, so
    a busy day is written in parallel instead of by one task. Rows that a join or a de-duplication
    has just arranged by the same key are not shuffled again."""
    return df.repartition(F.col(key))


def update_facts(spark: SparkSession, base: str, updates: DataFrame, columns: list[str], key: str = "id",
                 date_col: str = DATE, among: Column | None = None, all_stored: bool = False) -> dict:
    """Overwrite ``columns`` of the stored rows named in ``updates``; rewrite only their partitions.

    ``updates`` holds ``key`` and the new values (one row per key). Rows whose key is not stored
    are ignored. With ``date_col`` among its columns, only those partitions are read; otherwise each
    row's partition is looked up by its key. Only rows that meet ``among`` are updated; the others are
    copied without a shuffle. With ``all_stored``, ``updates`` was read from this table together with
    ``date_col``, so its rows aren't looked up there before the rewrite. An empty update writes nothing.
    Returns the number of rows updated and the rewritten partition values (bounded by the calendar).
    """
    among = F.lit(True) if among is None else F.coalesce(among, F.lit(False))
    stored = read_facts(spark, base)
    upd = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    if all_stored:
        located = updates.where(F.col(key).isNotNull())
    else:
        if date_col in updates.columns:
            stored = only(stored, date_col, values_of(updates, date_col))
        located = upd.join(stored.where(among).select(key, date_col), key, "inner")
    per_date = located.groupBy(date_col).count().collect()
    parts = [r[0] for r in per_date]
    if not parts:
        return {"rows_updated": 0, "dates_rewritten": 0, "dates": []}
    old = only(stored, date_col, parts)
    merged = old.where(among).join(upd.withColumn("_hit", F.lit(True)), key, "left")
    merged = merged.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in old.columns
    ])
    write_partitions(spread_by_date(merged, key).unionByName(old.where(~among)), base, date_col)
    return {"rows_updated": sum(r["count"] for r in per_date), "dates_rewritten": len(parts), "dates": parts}


def remove_facts(spark: SparkSession, base: str, rows: DataFrame, key: str = "id", date_col: str = DATE) -> None:
    """Remove the stored rows with the keys of ``rows``, which also names their partitions; rewrite only those."""
    parts = values_of(rows, date_col)
    if parts:
        left = only(read_facts(spark, base), date_col, parts).join(rows.select(key), key, "left_anti")
        write_partitions(spread_by_date(left, key), base, date_col, drop=tuple(parts))


def store_landed(base: str, landed: DataFrame, key: str = "id", order: str = "inserted_at") -> None:
    """Store the first delivery of each key of a landed log as a new date-partitioned table.

    Few keys arrive more than once. They are found by a hash, and only their rows are shuffled. All
    others are written by the tasks that read them, so the log doesn't cross the network.
    """
    rows = _with_date(landed).withColumn("_mark", F.xxhash64(key))
    repeated = cut_lineage(rows.groupBy("_mark").count().where("count > 1").select("_mark"), "repeated-keys")
    once = rows.join(repeated, "_mark", "left_anti")
    again = first_delivery(rows.join(repeated, "_mark", "left_semi"), key, order)
    write_partitions(once.unionByName(again).drop("_mark"), base, DATE)


def store_actions(spark: SparkSession, actions: DataFrame, purpose: str = "actions-store") -> str:
    """Store an action log (first delivery of each id) in a fresh date-partitioned table; return its folder."""
    base = scratch_path(spark, purpose)
    store_landed(base, actions)
    return base


def read_facts(spark: SparkSession, base: str) -> DataFrame:
    df = read_partitions(spark, base)
    if df is None:
        raise FileNotFoundError(f"nothing stored under {base}")
    return df


def prune_facts(spark: SparkSession, base: str, cutoff: dt.datetime, time: Column, dry_run: bool = False) -> tuple[int, int]:
    """Remove the rows whose ``time`` lies before ``cutoff``; return how many were deleted and kept.

    Days before the cutoff's day are dropped whole: their rows are counted but not read. Only the
    cutoff's own day is rewritten, and only if it has expired rows. Rows without a date stay.
    """
    table = read_facts(spark, base)
    border = cutoff.date()
    per_day = {r[0]: r[1] for r in table.groupBy(DATE).count().collect()}
    edge = table.where(F.col(DATE) == border)
    expired_today = edge.where(time < F.lit(cutoff).cast("timestamp_ntz")).count() if border in per_day else 0
    expired = [day for day in per_day if day is not None and day < border]
    deleted = sum(per_day[day] for day in expired) + expired_today
    if deleted and not dry_run:
        left = edge.where(~(time < F.lit(cutoff).cast("timestamp_ntz")))
        write_partitions(spread_by_date(left, table.columns[0]), base, DATE, drop=(*expired, border))
    return deleted, sum(per_day.values()) - deleted


def retention_prune(spark: SparkSession, actions_base: str, blocks_base: str, as_of: str, days: int = 28,
                    dry_run: bool = False) -> DataFrame:
    """Remove fact rows older than ``as_of - days`` and report the rows that each table lost and kept.

    With ``dry_run`` nothing is written. A second run finds nothing to remove.
    """
    cutoff = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)
    times = {"actions": (actions_base, F.col("block_timestamp")), "blocks": (blocks_base, unix_to_ts(F.col("timestamp")))}
    rows = [(name, *prune_facts(spark, base, cutoff, time, dry_run)) for name, (base, time) in times.items()]
    return spark.createDataFrame(rows, "table_name string, deleted bigint, kept bigint")


def snapshot_export(spark: SparkSession, tables: dict[str, DataFrame], dest: str, parallel: int = 4) -> DataFrame:
    """Write every table as Parquet under ``dest/<name>`` and a row-count manifest under ``dest/_manifest``.

    The tables are independent, so up to ``parallel`` of them are written at once (Spark runs
    jobs submitted from several driver threads side by side); each count is read back from the
    written files, so the manifest describes what was exported.
    """
    from concurrent.futures import ThreadPoolExecutor

    def export(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = f"{dest.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(export, tables.items()))
    manifest = spark.createDataFrame(rows, "table_name string, rows bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{dest.rstrip('/')}/_manifest")
    return spark.read.parquet(f"{dest.rstrip('/')}/_manifest")
