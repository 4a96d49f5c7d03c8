"""Runnable sink and operations jobs: stores, retention, export, schema evolution, SQL and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.common import unix_to_ts
from chainlens.operators import admin as op
from chainlens.operators import catalogs as cat
from chainlens.operators import dimension as dim
from chainlens.operators import harvest
from chainlens.operators import registry as reg
from chainlens.operators.actions import latest_entities
from chainlens.session import scratch_path
from chainlens.sinks import facts
from chainlens.sinks.partitions import write_partitions
from chainlens.sources.tables import TABLES, Tables

APPEND_COLUMNS = ("id", "tx_hash", "sub_index", "block_number", "block_timestamp", "action_type", "entity_id",
                  "amount", "harvest_id", "inserted_at")
LOG_AS_OF = "2026-10-01 00:00:00"
SAMPLE_SQL = (
    "SELECT action_type, count(*) AS n FROM actions "
    "WHERE block_timestamp > TIMESTAMP'2026-09-24 00:00:00' GROUP BY action_type ORDER BY n DESC, action_type"
)


def append_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Store the action log (all its deliveries) twice into a fresh store; the second run adds nothing."""
    actions = Tables(spark, root).actions
    base = scratch_path(spark, "actions-store")
    facts.append_if_absent(spark, base, actions)
    second = facts.append_if_absent(spark, base, actions)
    if second["rows_added"] or second["dates_rewritten"]:
        raise RuntimeError(f"re-applying a stored batch changed the store: {second}")
    return facts.read_facts(spark, base).select(*APPEND_COLUMNS)


def retention_prune(spark: SparkSession, root: str, as_of: str = LOG_AS_OF, days: int = 28,
                    dry_run: bool = False) -> DataFrame:
    """Store the fact tables, prune rows older than ``as_of - days``, and report what each lost and kept."""
    t = Tables(spark, root)
    actions_base, blocks_base = scratch_path(spark, "actions-store"), scratch_path(spark, "blocks-store")
    # every delivery is stored, since the report counts rows as they lie in the tables
    write_partitions(facts.spread_by_date(t.actions.withColumn(facts.DATE, F.to_date("block_timestamp"))), actions_base, facts.DATE)
    dated = t.blocks.withColumn(facts.DATE, F.to_date(unix_to_ts(F.col("timestamp"))))
    write_partitions(facts.spread_by_date(dated, key="number"), blocks_base, facts.DATE)
    return facts.retention_prune(spark, actions_base, blocks_base, as_of, days, dry_run)


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return facts.snapshot_export(spark, {name: getattr(t, name) for name in TABLES}, scratch_path(spark, "export"))


def _views(t: Tables) -> dict[str, DataFrame]:
    """What user SQL can read. Repeated deliveries and superseded rows are gone, so ``count(*)`` counts things once."""
    items, skills, nodes = cat.items_load(t.item_catalog), cat.skills_load(t.skill_catalog), cat.nodes_load(t.node_catalog)
    return {
        "actions": t.log.drop(facts.DATE), "raw_tx": reg.raw_tx_build(t.blocks, t.receipts, t.registry_probes),
        "deployments": reg.deployment_history(t.registry_probes), "entities": latest_entities(t.entities),
        "items": items, "skills": skills, "nodes": nodes,
        "entity_equipment": dim.equipment_view(t.entities, items).select(*dim.EQUIPMENT_VIEW_COLUMNS),
        "entity_skills": dim.skills_view(t.entities, skills),
        "entity_location": harvest.current_location(t.log, t.entities, nodes),
    }


def sql_view_index(spark: SparkSession, root: str) -> DataFrame:
    """The tables and views that :func:`adhoc_sql` offers, with their sizes."""
    return op.sql_view_index(_views(Tables(spark, root)))


def adhoc_sql(spark: SparkSession, root: str, text: str = SAMPLE_SQL, row_cap: int = 1000) -> DataFrame:
    return op.adhoc_sql(spark, _views(Tables(spark, root)), text, row_cap)


def ingest_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.ingest_health(t.actions, t.blocks, t.entities, t.registry_probes)
