"""Harvest payout per unit of gas, by ranges of the entities' base stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.common import MONEY, money
from chainlens.operators.actions import stored_actions
from chainlens.operators.payouts import PAYOUT_TYPES
from chainlens.operators.repair import repair_log

STATS = ("health", "power", "harmony", "violence")


def gas_efficiency(actions: DataFrame, receipts: DataFrame, entities: DataFrame, world: str, width: int = 20) -> DataFrame:
    """Per combination of base-stat ranges: entities, the gas their actions used, and the payout they earned with it.

    Missing entities and payouts are repaired first (:mod:`chainlens.operators.repair`). A transaction's gas
    is shared evenly by its actions; those without a known gas use or entity are left out. Actions
    are summed per entity before they meet the dimension.
    """
    log = repair_log(actions, receipts, world)
    spent = receipts.where("gasUsed > 0").groupBy(F.col("transactionHash").alias("tx_hash")).agg(F.max("gasUsed").alias("_gas"))
    share = stored_actions(actions).groupBy("tx_hash").agg(F.count(F.lit(1)).alias("_n")).join(spent, "tx_hash").select(
        "tx_hash", (F.col("_gas") / F.col("_n")).alias("_share"))
    pay = F.when(F.col("action_type").isin(*PAYOUT_TYPES), F.col("amount"))
    per_entity = log.where("entity_id is not null").select("entity_id", "tx_hash", money(pay).alias("_pay")).join(share, "tx_hash").groupBy(
        "entity_id").agg(F.sum("_share").alias("_gas"), F.sum("_pay").alias("_pay"))
    stats = entities.groupBy("entity_id").agg(*[
        F.max(F.struct("last_refreshed_ts", f"base_{s}"))[f"base_{s}"].alias(s) for s in STATS])
    ranges = [(F.floor(F.col(s) / width) * width).cast("int").alias(f"{s}_from") for s in STATS]
    return per_entity.join(stats, "entity_id", "left").groupBy(*ranges).agg(
        F.count(F.lit(1)).alias("entities"), F.sum("_gas").alias("gas"), F.coalesce(F.sum("_pay"), F.lit(0)).cast(MONEY).alias("payout"),
    ).withColumn("payout_per_gas", F.col("payout").cast("double") / F.col("gas"))
