"""Runnable decode and ingest jobs over landed blocks, receipts, probes and ABI entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import activity
from chainlens.operators import decode as dec
from chainlens.operators import gaps, gas, ingest
from chainlens.operators import payouts as pay
from chainlens.operators import registry as reg
from chainlens.operators.repair import REPAIRED_COLUMNS, repair_log
from chainlens.session import cut_lineage
from chainlens.sinks import facts
from chainlens.sources.tables import Tables

# World contract of the deployment the landed receipts come from: the emitter of value-component writes.
WORLD_ADDRESS = "0x18331b46b6ef0ee3b81a02e099dbcf6c1c55140b"
LANDED_AS_OF = "2026-10-07 00:00:00"


def _decoded(t: Tables) -> DataFrame:
    raw = reg.raw_tx_build(t.blocks, t.receipts, t.registry_probes)
    fns = reg.abi_function_table(t.abi_functions)
    return dec.calldata_decode(reg.selector_dispatch(raw, fns), fns)


def calldata_decode(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(Tables(spark, root)).select(
        "tx_hash", "system_id", "signature", "call_fn", "decode_status", "args"
    )


def decode_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    raw = reg.raw_tx_build(t.blocks, t.receipts, t.registry_probes)
    fns = reg.abi_function_table(t.abi_functions)
    dispatched = reg.selector_dispatch(raw, fns)
    return dec.decode_drift(dispatched, dec.calldata_decode(dispatched, fns))


def envelope_unwrap(spark: SparkSession, root: str) -> DataFrame:
    return dec.envelope_unwrap(_decoded(Tables(spark, root)))


def batch_fanout(spark: SparkSession, root: str) -> DataFrame:
    d = _decoded(Tables(spark, root)).filter(F.col("decode_status") == "ok")
    return dec.batch_fanout(d).select("tx_hash", "sub_index", "system_id", "call_fn", "args")


def action_field_map(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = _decoded(t).filter(F.col("decode_status") == "ok")
    return dec.action_field_map(dec.batch_fanout(d), dec.rules_frame(spark))


def _ingest(t: Tables) -> ingest.IngestResult:
    return ingest.ingest_batch(
        t.blocks, t.receipts, t.registry_probes, t.abi_functions, WORLD_ADDRESS, history=t.actions,
        inserted_at=LANDED_AS_OF,
    )


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(Tables(spark, root)).actions


def decode_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ingest.decode_coverage(_ingest(Tables(spark, root)))


def payout_attach(spark: SparkSession, root: str) -> DataFrame:
    """Newly decoded payout actions with the drain of their own transaction attached."""
    t = Tables(spark, root)
    raw = reg.raw_tx_build(t.blocks, t.receipts, t.registry_probes)
    actions = ingest.decode_actions(raw, t.abi_functions)[0]
    attached = pay.attach_drains(actions, pay.drain_detect(t.receipts, WORLD_ADDRESS))
    return attached.filter(F.col("action_type").isin(*pay.PAYOUT_TYPES)).select(
        "id", "tx_hash", "action_type", "harvest_id", "amount", "patched"
    )


def harvest_leaderboard_from_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The payout leaderboard over actions decoded from the landed blocks (the week after the stored log)."""
    t = Tables(spark, root)
    return activity.harvest_leaderboard(_ingest(t).actions, t.entities, as_of=LANDED_AS_OF, days=7)


def value_write_extract(spark: SparkSession, root: str) -> DataFrame:
    return pay.value_write_extract(Tables(spark, root).receipts, WORLD_ADDRESS)


def drain_detect(spark: SparkSession, root: str) -> DataFrame:
    return pay.drain_detect(Tables(spark, root).receipts, WORLD_ADDRESS)


def payout_patch(spark: SparkSession, root: str) -> DataFrame:
    """Back-fill missing payouts of the stored log from re-fetched receipts, rewriting touched dates.

    Returns every payout-type row with ``patched``; the count of rows updated is in the report of
    :func:`chainlens.sinks.facts.update_facts`, which only rewrites dates holding a patched row.
    """
    t = Tables(spark, root)
    base = facts.store_actions(spark, t.actions)
    patched = pay.payout_patch(facts.read_facts(spark, base), t.receipts, WORLD_ADDRESS)
    filled = cut_lineage(patched.filter("patched").select("id", "amount"), "patched-rows")
    facts.update_facts(spark, base, filled, ["amount"])
    marks = filled.select("id", F.lit(True).alias("patched"))
    stored = facts.read_facts(spark, base).filter(F.col("action_type").isin(*pay.PAYOUT_TYPES))
    return stored.join(marks, "id", "left").select(
        "id", "action_type", "amount", F.coalesce("patched", F.lit(False)).alias("patched")
    )


def payout_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pay.payout_drift(t.log, t.receipt_refetches, WORLD_ADDRESS)


def repair_store(spark: SparkSession, base: str, receipts: DataFrame) -> tuple[DataFrame, dict]:
    """Repair the action log stored at ``base``, rewriting only the dates with a gap that could be filled.

    Returns the filled rows (``id, repaired``) and how many values were filled in each column. A
    second run over the same store fills nothing and writes nothing.
    """
    repaired = repair_log(facts.read_facts(spark, base), receipts, WORLD_ADDRESS, only_gaps=True).where(F.size("repaired") > 0)
    filled = cut_lineage(repaired.select("id", facts.DATE, *REPAIRED_COLUMNS, "repaired"), "repaired-rows")
    facts.update_facts(spark, base, filled, list(REPAIRED_COLUMNS), all_stored=True)
    counts = dict.fromkeys(REPAIRED_COLUMNS, 0) | dict(map(tuple, filled.select(F.explode("repaired").alias("column")).groupBy("column").count().collect()))
    return filled.select("id", "repaired"), counts


def log_repair(spark: SparkSession, root: str) -> DataFrame:
    """Store the action log, repair it, and return it with the columns that were filled in each row."""
    t = Tables(spark, root)
    base = facts.store_actions(spark, t.actions)
    filled, _ = repair_store(spark, base, t.receipts)
    return facts.read_facts(spark, base).join(filled, "id", "left").select(
        "id", "action_type", "harvest_id", "entity_id", "amount",
        F.coalesce("repaired", F.array().cast("array<string>")).alias("repaired"))


def payout_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pay.payout_reconcile(t.log, t.entities, t.account_reads)


def fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gaps.fetch_worklist(t.blocks, t.receipts, t.receipt_refetches, t.registry_probes, t.log)


def gas_efficiency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gas.gas_efficiency(t.log, t.receipts, t.entities, WORLD_ADDRESS)
