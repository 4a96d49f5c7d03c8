"""Daily totals of the action log, and the windowed summaries that are sums of them.

A day's totals depend on that day's actions alone, so late actions only change their own day. Counts
and sums add up over days, and distinct entities are counted over the totals' keys. A window is
answered from the totals of its whole days plus the actions of the days that it cuts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.common import MONEY, money, pct_half_up
from chainlens.operators.actions import BLOCK_DATE, signer, stored_actions
from chainlens.operators.payouts import PAYOUT_TYPES
from chainlens.sinks.partitions import only, write_partitions

DAY = "day"
KEYS = (DAY, "signer", "action_type", "entity_id", "node_id")


def daily_totals(actions: DataFrame) -> DataFrame:
    """One row per day, signer, action type, entity and node: actions, paid ones, their payout, first and last time."""
    rows = stored_actions(actions)
    paid = F.col("action_type").isin(*PAYOUT_TYPES) & F.col("amount").isNotNull()
    return rows.groupBy(F.to_date("block_timestamp").alias(DAY), signer().alias("signer"), "action_type", "entity_id", "node_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(paid).alias("paid"),
        F.coalesce(F.sum(F.when(paid, money(F.col("amount")))), F.lit(0)).cast(MONEY).alias("payout"),
        F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"),
    )


def refresh_daily_totals(spark: SparkSession, log: DataFrame, base: str, dates: list | None = None) -> None:
    """Write the totals of ``dates`` anew, or those of all days. ``log`` is a stored log.

    An append to the log names the dates that it changed; without any, nothing is read or written.
    """
    if dates is None or dates:
        rows = daily_totals(log if dates is None else only(log, BLOCK_DATE, dates))
        write_partitions(rows.repartition(DAY), base, DAY)


def window_totals(log: DataFrame, daily: DataFrame, as_of: str, days: int, lo_inclusive: bool = True) -> DataFrame:
    """Totals of the ``days`` up to and including the time ``as_of``, exact to the microsecond."""
    until = dt.datetime.fromisoformat(as_of)
    since = until - dt.timedelta(days=days)
    whole_day = since.time() == dt.time.min and lo_inclusive
    first, last = since.date() + dt.timedelta(days=not whole_day), until.date() - dt.timedelta(days=1)
    lo, hi = F.lit(since).cast("timestamp_ntz"), F.lit(until).cast("timestamp_ntz")
    time = F.col("block_timestamp")
    cut = [day for day in {since.date(), until.date()} if not first <= day <= last]
    edges = only(log, BLOCK_DATE, cut).where((time >= lo if lo_inclusive else time > lo) & (time <= hi))
    return daily.where(F.col(DAY).between(first, last)).unionByName(daily_totals(edges))


# ---------------------------------------------------------------- summaries of a window


def action_mix(totals: DataFrame) -> DataFrame:
    """Count and share of each action type (share rounded half up to 2 places)."""
    counts = totals.groupBy("action_type").agg(F.sum("actions").alias("n"))
    everything = F.sum("n").over(Window.partitionBy())  # over a handful of type rows, not the facts
    return counts.select("action_type", "n", pct_half_up(F.col("n"), everything).alias("pct"))


def entity_summary(totals: DataFrame) -> DataFrame:
    """Per entity and type: count, plus the entity's total, first and last seen."""
    per_type = totals.where("entity_id is not null").groupBy("entity_id", "action_type").agg(
        F.sum("actions").alias("n"), F.min("first_seen").alias("_first"), F.max("last_seen").alias("_last"))
    w = Window.partitionBy("entity_id")
    return per_type.select("entity_id", "action_type", "n", F.sum("n").over(w).alias("total"),
                           F.min("_first").over(w).alias("first_seen"), F.max("_last").over(w).alias("last_seen"))


def operator_summary(totals: DataFrame) -> DataFrame:
    """Per signer and type: count, plus the signer's total, distinct entities, first and last seen."""
    pairs = totals.groupBy("signer", "entity_id").agg(
        F.sum("actions").alias("_n"), F.min("first_seen").alias("_first"), F.max("last_seen").alias("_last"))
    per_signer = pairs.groupBy("signer").agg(
        F.sum("_n").alias("total"), F.count("entity_id").alias("entities"), F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"))
    per_type = totals.groupBy("signer", "action_type").agg(F.sum("actions").alias("n"))
    return per_type.join(per_signer, "signer").select(
        "signer", "action_type", "n", "total", "entities", "first_seen", "last_seen")


def most_starts(totals: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` nodes or entities (``key``) with the most harvest starts."""
    starts = totals.where((F.col("action_type") == "harvest_start") & F.col(key).isNotNull())
    return starts.groupBy(key).agg(F.sum("actions").alias("starts")).orderBy(F.desc("starts"), F.asc(key)).limit(limit)


def operator_leaderboard(totals: DataFrame, limit: int = 20) -> DataFrame:
    """Signers by paying stops and gross payout."""
    stops = totals.where((F.col("action_type") == "harvest_stop") & (F.col("paid") > 0))
    return stops.groupBy("signer").agg(F.sum("paid").alias("stops"), F.sum("payout").cast(MONEY).alias("payout")).orderBy(
        F.desc("payout"), F.asc("signer")).limit(limit)


DAILY_TOTALS_SQL = """
SELECT block_timestamp::DATE AS day, lower(from_addr) AS signer, action_type, entity_id, node_id, count(*) AS actions,
       count(*) FILTER (p) AS paid, coalesce(sum(CASE WHEN p THEN amount::DECIMAL(38,0) END), 0)::DECIMAL(38,0) AS payout,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM (SELECT *, amount IS NOT NULL AND action_type IN ('harvest_collect', 'harvest_stop', 'harvest_liquidate') AS p
      FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1)
GROUP BY ALL
"""
