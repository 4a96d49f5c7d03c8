"""The ingest transform: landed blocks and receipts to raw transactions, actions and dead letters.

One function serves the batch backfill and every streaming micro-batch, so both produce the same
rows. Stages, in order: contract match (before anything costly), receipt join, dispatch, argument
decoding, batch fan-out, field mapping, harvest keys of starts, payouts from the same
transaction's receipt, and entity stitching against a harvest-key map that covers both the stored
history and the new rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.common import ts
from chainlens.operators import decode as dec
from chainlens.operators import registry as reg
from chainlens.operators.harvest import harvest_key_map, stitch_entities
from chainlens.operators.payouts import attach_drains, drain_detect
from chainlens.session import cut_lineage
from chainlens.sinks import facts

DEAD_LETTER_REASONS = ("unknown_system", "decode_error", "unknown_selector")
DECODE_FAILURES = ("decode_error", "no_input")
ACTION_COLUMNS = (
    "id", "tx_hash", "sub_index", "block_number", "block_timestamp", "tx_index", "action_type", "system_id",
    "from_addr", "entity_id", "target_entity_id", "node_id", "amount", "item_index", "harvest_id",
    "metadata_json", "status", "inserted_at",
)


class RunCounts:
    """Counts taken by Spark while an ingest run writes its results, so that its audit reads nothing again.

    Each stage reports once, when it is first written. Systems are those of the function table, a
    few dozen, with one count each.
    """

    def __init__(self, functions: DataFrame):
        self.systems = sorted(r[0] for r in functions.select("system_id").distinct().collect())
        self.stages = {name: Observation() for name in ("landed", "dispatched", "decoded", "actions")}

    def watch(self, df: DataFrame, stage: str) -> DataFrame:
        def tally(column: str, values) -> list:
            return [F.count_if(F.col(column) == v).alias(v) for v in values]

        metrics = {
            "landed": lambda: [F.count(F.lit(1)).alias("blocks"), F.coalesce(F.sum(F.size("transactions")), F.lit(0)).alias("transactions")],
            "dispatched": lambda: [F.count(F.lit(1)).alias("matched"), *tally("outcome", DEAD_LETTER_REASONS)],
            "decoded": lambda: [F.count_if(F.col("decode_status") == "ok").alias("ok"), *tally("decode_status", DECODE_FAILURES)],
            "actions": lambda: tally("system_id", self.systems) or [F.count(F.lit(1)).alias("none")],
        }
        return df.observe(self.stages[stage], *metrics[stage]())

    def rows(self) -> list[tuple[str, str, int]]:
        """``(section, label, n)``; failures, action types and systems that did not occur are left out."""
        landed, dispatched, decoded, systems = (self.stages[s].get for s in ("landed", "dispatched", "decoded", "actions"))
        actions = {name: systems[name] for name in self.systems}
        failures = Counter({r: dispatched[r] for r in DEAD_LETTER_REASONS}) + Counter({r: decoded[r] for r in DECODE_FAILURES})
        types = Counter()
        for system, n in actions.items():
            types[dec.ACTION_RULES[system][0] if system in dec.ACTION_RULES else system] += n
        volumes = {"blocks_delivered": landed["blocks"], "transactions_delivered": landed["transactions"],
                   "transactions_matched": dispatched["matched"], "transactions_decoded": decoded["ok"], "actions": sum(actions.values())}
        mixes = {"failure": failures, "action_type": types, "system": actions}
        return [("volume", *v) for v in volumes.items()] + [(s, *v) for s, mix in mixes.items() for v in mix.items() if v[1]]


@dataclass
class IngestResult:
    raw_tx: DataFrame
    actions: DataFrame
    dead_letters: DataFrame
    decode_failures: DataFrame
    dispatched: DataFrame
    counts: RunCounts


def decode_actions(raw_tx: DataFrame, abi: DataFrame, counts: RunCounts | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Dispatch, decode, fan out and map raw transactions: (actions, dead letters, failures, dispatched)."""
    functions = reg.abi_function_table(abi)
    watch = counts.watch if counts else lambda df, stage: df
    dispatched = cut_lineage(watch(reg.selector_dispatch(raw_tx, functions), "dispatched"), "dispatched")
    dead = reg.decode_dead_letters(dispatched)
    decoded = watch(dec.calldata_decode(dispatched, functions), "decoded")
    failures = decoded.filter(F.col("decode_status") != "ok").select(
        "tx_hash", "to_addr", "system_id", "selector", F.col("decode_status").alias("reason")
    )
    fanned = dec.batch_fanout(decoded.filter(F.col("decode_status") == "ok"))
    actions = dec.action_field_map(fanned, dec.rules_frame(raw_tx.sparkSession))
    return dec.fill_start_keys(actions), dead, failures, dispatched


def ingest_batch(
    blocks: DataFrame,
    receipts: DataFrame,
    probes: DataFrame,
    abi: DataFrame,
    world: str,
    history: DataFrame | None = None,
    inserted_at: str | None = None,
    stitch: bool = True,
) -> IngestResult:
    """The whole transform for one batch of landed blocks.

    ``history`` (stored actions) warms the harvest-key map so stops and collects of stays that
    started before this batch get their entity. ``inserted_at`` stamps the new rows. A caller that
    keeps its own key map (the streaming ingest) passes ``stitch=False`` and stitches afterwards.
    """
    counts = RunCounts(reg.abi_function_table(abi))
    raw = reg.raw_tx_build(counts.watch(blocks, "landed"), receipts, probes)
    actions, dead, failures, dispatched = decode_actions(raw, abi, counts)
    actions = attach_drains(actions, drain_detect(receipts, world)).drop("patched")
    actions = cut_lineage(counts.watch(actions, "actions"), "decoded")
    if stitch:
        pairs = actions.select("action_type", "entity_id", "harvest_id")
        if history is not None:
            pairs = pairs.unionByName(history.select("action_type", "entity_id", "harvest_id"))
        actions = stitch_entities(actions, harvest_key_map(pairs)).drop("stitched")
    stamp = ts(inserted_at) if inserted_at else F.localtimestamp()
    actions = actions.withColumn("inserted_at", stamp).select(*ACTION_COLUMNS)
    return IngestResult(raw, actions, dead, failures, dispatched, counts)


def set_aside(dispatched: DataFrame) -> DataFrame:
    """Transactions that no known function fits, whole, so that they can be decoded later; ``reason`` says why."""
    found = ("signature", "fn_name", "arg_types", "arg_names", "source")
    return dispatched.filter(F.col("outcome") != "ok").withColumnRenamed("outcome", "reason").drop(*found)


def redecode(backlog: DataFrame, abi: DataFrame, receipts: DataFrame, history: DataFrame, world: str,
             inserted_at: str | None = None) -> DataFrame:
    """Actions of the transactions in ``backlog`` that today's signatures can read.

    ``backlog`` has the rows of :func:`set_aside`. Payouts come from each transaction's own receipt, and
    entities from the stored actions (``history``) and the recovered ones. Transactions that still fit no
    function, or whose arguments can't be read, give no action.
    """
    actions = decode_actions(backlog.drop("reason", "selector"), abi)[0]
    actions = cut_lineage(attach_drains(actions, drain_detect(receipts, world)).drop("patched"), "recovered")
    pairs = [df.select("action_type", "entity_id", "harvest_id") for df in (actions, history)]
    stitched = stitch_entities(actions, harvest_key_map(pairs[0].unionByName(pairs[1]))).drop("stitched")
    return stitched.withColumn("inserted_at", ts(inserted_at) if inserted_at else F.localtimestamp()).select(*ACTION_COLUMNS)


def recover_backlog(spark: SparkSession, backlog_base: str, log_base: str, abi: DataFrame, receipts: DataFrame, world: str,
                    inserted_at: str | None = None) -> DataFrame:
    """Move what has become readable from the stored backlog to the stored action log; return those actions.

    The log is written first and takes each action once. If the job ends before the backlog is
    shortened, the next run adds nothing twice and shortens it then.
    """
    backlog = facts.read_facts(spark, backlog_base)
    recovered = cut_lineage(
        redecode(backlog.drop(facts.DATE), abi, receipts, facts.read_facts(spark, log_base), world, inserted_at), "recovered-actions")
    facts.append_if_absent(spark, log_base, recovered)
    done = recovered.select("tx_hash", F.to_date("block_timestamp").alias(facts.DATE)).distinct()
    facts.remove_facts(spark, backlog_base, done, key="tx_hash")
    return recovered


def decode_coverage(result: IngestResult) -> DataFrame:
    """Audit of one ingest run as (section, label, n) rows: volumes, failures, and mixes by type and system."""
    return result.actions.sparkSession.createDataFrame(result.counts.rows(), "section string, label string, n bigint")
