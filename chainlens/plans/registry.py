"""Runnable registry and chain-record jobs: each reads a data folder and returns the query's DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import registry as op
from chainlens.session import scratch_path
from chainlens.sinks import facts
from chainlens.sinks.versions import read_latest, write_version
from chainlens.sources.tables import Tables


def deployment_history(spark: SparkSession, root: str) -> DataFrame:
    return op.deployment_history(Tables(spark, root).registry_probes)


def deployment_merge(spark: SparkSession, root: str, split: int = op.SPLIT_BLOCK) -> DataFrame:
    """Store the deployments seen up to ``split``, then merge the later probes into a new version."""
    old, new = op.split_probes(Tables(spark, root).registry_probes, split)
    base = scratch_path(spark, "deployments")
    write_version(op.deployment_history(old).drop("probes"), base)
    stored = read_latest(spark, base)
    write_version(op.deployment_merge(stored, op.deployment_history(new)), base)
    return read_latest(spark, base).select("system_id", "address", "first_seen_block", "last_seen_block", "is_new")


def current_deployment(spark: SparkSession, root: str) -> DataFrame:
    return op.current_deployment(op.deployment_history(Tables(spark, root).registry_probes))


def new_deployments(spark: SparkSession, root: str, split: int = op.SPLIT_BLOCK) -> DataFrame:
    old, new = op.split_probes(Tables(spark, root).registry_probes, split)
    return op.new_deployments(op.deployment_history(old), op.deployment_history(new))


def registry_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return op.registry_snapshot(op.deployment_history(Tables(spark, root).registry_probes))


def block_range_scan(spark: SparkSession, root: str) -> DataFrame:
    return op.block_range_scan(Tables(spark, root).blocks)


def receipt_log_scan(spark: SparkSession, root: str) -> DataFrame:
    return op.receipt_log_scan(Tables(spark, root).receipts)


def contract_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.contract_match(t.blocks, t.registry_probes).select(
        F.col("hash").alias("tx_hash"), "block_number", "to_addr", "system_id"
    )


def receipt_enrich(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    m = op.receipt_enrich(op.contract_match(t.blocks, t.registry_probes), t.receipts)
    return m.select(F.col("hash").alias("tx_hash"), "status", "gas_used", "has_receipt")


def raw_tx_build(spark: SparkSession, root: str) -> DataFrame:
    """Build raw transactions and store them partitioned by block date, inserting only new hashes."""
    t = Tables(spark, root)
    raw = op.raw_tx_build(t.blocks, t.receipts, t.registry_probes)
    base = scratch_path(spark, "raw-tx-store")
    facts.append_if_absent(spark, base, raw, key="tx_hash", order="block_number")
    return facts.read_facts(spark, base).select(*raw.columns)


def gas_costs(spark: SparkSession, root: str) -> DataFrame:
    """What each signer paid for calls of each system, and the part lost on reverted ones."""
    t = Tables(spark, root)
    return op.gas_costs(op.raw_tx_build(t.blocks, t.receipts, t.registry_probes))
