"""What must still be fetched from the chain: blocks that never landed and receipts that are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.actions import STORED_ACTIONS_SQL, stored_actions
from chainlens.operators.payouts import PAYOUT_TYPES
from chainlens.operators.registry import CONTRACT_MATCH_SQL, contract_match

RANGE_BLOCKS = 100_000


def missing_blocks(blocks: DataFrame) -> DataFrame:
    """Longest runs of block numbers between the first and last landed one that never landed.

    The next landed block is looked up inside ranges of 100,000 numbers. Only the last block of a range
    looks further, over a table with one row per range.
    """
    landed = blocks.select("number", F.floor(F.col("number") / RANGE_BLOCKS).alias("_range")).distinct()
    inside = landed.withColumn("_next", F.lead("number").over(Window.partitionBy("_range").orderBy("number")))
    firsts = landed.groupBy("_range").agg(F.min("number").alias("_first")).select(
        "_range", F.lead("_first").over(Window.orderBy("_range")).alias("_following"))
    following = F.coalesce("_next", "_following")
    return inside.join(firsts, "_range").where(following > F.col("number") + 1).select(
        (F.col("number") + 1).alias("first_block"), (following - 1).alias("last_block"))


def fetch_worklist(blocks: DataFrame, receipts: DataFrame, refetches: DataFrame, probes: DataFrame, actions: DataFrame) -> DataFrame:
    """Missing blocks, and transactions without any receipt that are matched or hold payouts without an amount."""
    holes = missing_blocks(blocks).select(
        F.lit("blocks").alias("kind"), "first_block", "last_block", F.lit(None).cast("string").alias("tx_hash"),
        F.lit(0).cast("bigint").alias("missing_payouts"))
    unpaid = stored_actions(actions, F.col("action_type").isin(*PAYOUT_TYPES) & F.col("amount").isNull())
    wanted = contract_match(blocks, probes).select(F.col("hash").alias("tx_hash"), "block_number", F.lit(0).alias("_missing")).unionByName(
        unpaid.select("tx_hash", "block_number", F.lit(1).alias("_missing")))
    known = receipts.select(F.col("transactionHash").alias("tx_hash")).union(refetches.select("transactionHash"))
    missing = wanted.groupBy("tx_hash").agg(F.min("block_number").alias("block"), F.sum("_missing").alias("missing_payouts")).join(
        known, "tx_hash", "left_anti")
    return holes.unionByName(missing.select(
        F.lit("receipt").alias("kind"), F.col("block").alias("first_block"), F.col("block").alias("last_block"), "tx_hash", "missing_payouts"))


FETCH_WORKLIST_SQL = f"""
WITH b AS (SELECT number, lead(number) OVER (ORDER BY number) AS n FROM (SELECT DISTINCT number FROM blocks)),
w AS (SELECT tx_hash, block_number, 0 AS m FROM ({CONTRACT_MATCH_SQL})
      UNION ALL SELECT tx_hash, block_number, 1 FROM ({STORED_ACTIONS_SQL})
      WHERE amount IS NULL AND action_type IN ('harvest_collect', 'harvest_stop', 'harvest_liquidate')),
k AS (SELECT transactionHash FROM receipts UNION SELECT transactionHash FROM receipt_refetches)
SELECT 'blocks' AS kind, number + 1 AS first_block, n - 1 AS last_block, NULL::VARCHAR AS tx_hash, 0::BIGINT AS missing_payouts FROM b WHERE n > number + 1
UNION ALL SELECT 'receipt', min(block_number), min(block_number), tx_hash, sum(m)::BIGINT FROM w
WHERE tx_hash NOT IN (FROM k) GROUP BY tx_hash
"""
