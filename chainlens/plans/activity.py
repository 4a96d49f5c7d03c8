"""Runnable activity jobs: each reads a data folder and returns the query's DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import activity as op
from chainlens.operators import rollup
from chainlens.sources.tables import Tables


def _totals(spark: SparkSession, root: str, days: int, lo_inclusive: bool = True) -> DataFrame:
    """The log's totals over the last ``days``, read from the stored daily totals."""
    t = Tables(spark, root)
    return rollup.window_totals(t.log, t.daily_totals, op.LOG_AS_OF, days, lo_inclusive)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily totals that the windowed summaries add up."""
    return Tables(spark, root).daily_totals


def entity_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollup.entity_summary(_totals(spark, root, 28))


def operator_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollup.operator_summary(_totals(spark, root, 28))


def action_mix(spark: SparkSession, root: str) -> DataFrame:
    return rollup.action_mix(_totals(spark, root, 28))


def action_mix_compare(spark: SparkSession, root: str) -> DataFrame:
    return op.action_mix_compare(Tables(spark, root).log)


def operator_fleet(spark: SparkSession, root: str) -> DataFrame:
    return op.operator_fleet(Tables(spark, root).log)


def entity_retention(spark: SparkSession, root: str) -> DataFrame:
    return op.entity_retention(Tables(spark, root).log)


def account_payout_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.account_payout_daily(t.log, t.entities)


def item_usage(spark: SparkSession, root: str) -> DataFrame:
    from chainlens.operators.catalogs import items_load

    t = Tables(spark, root)
    return op.item_usage(t.log, items_load(t.item_catalog))


def operator_profile(spark: SparkSession, root: str) -> DataFrame:
    return op.operator_profile(Tables(spark, root).log)


def latest_per_entity(spark: SparkSession, root: str) -> DataFrame:
    return op.latest_per_entity(Tables(spark, root).log)


def action_gap_median(spark: SparkSession, root: str) -> DataFrame:
    return op.action_gap_median(Tables(spark, root).log)


def examples_per_type(spark: SparkSession, root: str) -> DataFrame:
    return op.examples_per_type(Tables(spark, root).log)


def entity_actions(spark: SparkSession, root: str) -> DataFrame:
    return op.entity_actions(Tables(spark, root).log)


def recent_actions(spark: SparkSession, root: str) -> DataFrame:
    return op.recent_actions(Tables(spark, root).log)


def operator_timeline(spark: SparkSession, root: str) -> DataFrame:
    return op.operator_timeline(Tables(spark, root).log)


def top_nodes(spark: SparkSession, root: str) -> DataFrame:
    return rollup.most_starts(_totals(spark, root, 28), "node_id", 20)


def harvest_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.harvest_leaderboard(t.log, t.entities)


def top_earners(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.top_earners(t.log, t.entities)


def liquidation_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.liquidation_leaderboard(t.log, t.entities)


def operator_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return rollup.operator_leaderboard(_totals(spark, root, 7, lo_inclusive=False))


def top_starters(spark: SparkSession, root: str) -> DataFrame:
    return rollup.most_starts(_totals(spark, root, 7, lo_inclusive=False), "entity_id", 5)


def top_harvest_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.top_harvest_counts(t.log, t.entities)


def null_coverage(spark: SparkSession, root: str) -> DataFrame:
    return op.null_coverage(Tables(spark, root).log)


def entity_universe(spark: SparkSession, root: str) -> DataFrame:
    return op.entity_universe(Tables(spark, root).actions)


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return op.daily_activity(Tables(spark, root).log)


def daily_entities_approx(spark: SparkSession, root: str) -> DataFrame:
    return op.daily_entities_approx(Tables(spark, root).log)


def payout_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return op.payout_quantiles_approx(Tables(spark, root).log)


def signer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per signer: many long ones point to a script, few short ones to a person."""
    return op.signer_sessions(Tables(spark, root).log)
