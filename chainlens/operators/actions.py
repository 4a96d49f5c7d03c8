"""The stored action log as the queries see it.

The landed log can hold the same action id more than once (redelivery). Every query reads it
through :func:`stored_actions`, which keeps the first delivery of each id. When a query has a
predicate, the predicate is applied to the rows *before* the wide shuffle: only the two key columns
(``id``, ``inserted_at``) of the whole table are shuffled to find each id's first delivery, and the
filtered rows are semi-joined against that. Filters and column pruning therefore still reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Partition column of the stored log.
BLOCK_DATE = "block_date"

# DuckDB form of the same rule, used by the SQL statements that state what the queries return.
STORED_ACTIONS_SQL = (
    "SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1"
)


def stored_actions(actions: DataFrame, where: Column | None = None, since: Column | None = None,
                   until: Column | None = None) -> DataFrame:
    """One row per action id, the earliest ``inserted_at`` winning; optionally filtered first.

    A log with the column ``block_date`` comes from the store (:mod:`chainlens.sinks.log`), where each
    action lies once, so nothing is shuffled. ``since`` and ``until`` are the times that ``where`` keeps; in the
    stored log they spare the scan all other days.
    """
    if BLOCK_DATE in actions.columns:
        for bound, keep in ((since, F.col(BLOCK_DATE).__ge__), (until, F.col(BLOCK_DATE).__le__)):
            actions = actions if bound is None else actions.where(keep(F.to_date(bound)))
        return actions if where is None else actions.where(where)
    if where is None:
        w = Window.partitionBy("id").orderBy("inserted_at")
        return actions.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    first = actions.groupBy("id").agg(F.min("inserted_at").alias("inserted_at"))
    rows = actions.filter(where)
    # Copies share (id, inserted_at); de-duplicating on both reuses the join's partitioning.
    return rows.join(first, ["id", "inserted_at"], "left_semi").dropDuplicates(["id", "inserted_at"])


def in_window(col: str, lo: Column, hi: Column, lo_inclusive: bool = True) -> Column:
    c = F.col(col)
    return ((c >= lo) if lo_inclusive else (c > lo)) & (c <= hi)


def signer(col: str = "from_addr") -> Column:
    """Signers compare case-insensitively."""
    return F.lower(F.col(col))


def harvest_key(meta_key: str = "harvest_id") -> Column:
    """The harvest id of a row, or the one carried only in its metadata."""
    return F.coalesce(F.col("harvest_id"), F.get_json_object("metadata_json", f"$.{meta_key}"))


def most_active(actions: DataFrame, key: Column, name: str) -> DataFrame:
    """One-row frame holding the key with the most stored actions, ties to the smaller text."""
    counts = stored_actions(actions).select(key.alias(name)).filter(F.col(name).isNotNull()).groupBy(name).count()
    return counts.orderBy(F.desc("count"), F.asc(name)).limit(1).select(name)


def latest_entities(entities: DataFrame) -> DataFrame:
    """The dimension row with the greatest ``last_refreshed_ts`` per entity."""
    w = Window.partitionBy("entity_id").orderBy(
        F.desc("last_refreshed_ts"), F.desc_nulls_last("build_refreshed_ts"), F.asc_nulls_last("name")
    )
    return entities.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


LATEST_ENTITIES_SQL = (
    "SELECT * FROM entities QUALIFY row_number() OVER (PARTITION BY entity_id "
    "ORDER BY last_refreshed_ts DESC, build_refreshed_ts DESC NULLS LAST, name ASC NULLS LAST) = 1"
)
