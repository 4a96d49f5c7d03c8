"""Runnable dimension-refresh jobs over state, account and component reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import accounts
from chainlens.operators import catalogs as cat
from chainlens.operators import entities as op
from chainlens.session import scratch_path
from chainlens.sinks.versions import read_latest, write_version
from chainlens.sources.tables import Tables

AFFINITY_COLUMNS = ("affinities", "body_affinity", "hand_affinity")
UPSERT_COLUMNS = ("entity_id", "name", "level", "xp", "base_health", "body", "first_seen_ts", "last_refreshed_ts")
BUILD_PATCH_COLUMNS = ("entity_id", "skills", "equipment", "build_refreshed_ts", "last_refreshed_ts", "name")


def entity_flatten(spark: SparkSession, root: str) -> DataFrame:
    return op.entity_flatten(Tables(spark, root).state_reads)


def effective_stats(spark: SparkSession, root: str) -> DataFrame:
    return op.effective_stats(Tables(spark, root).state_reads)


def owner_addresses(spark: SparkSession, root: str) -> DataFrame:
    return op.owner_addresses(Tables(spark, root).state_reads)


def account_enrich(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.account_enrich(t.entities, t.account_reads)


def build_assemble(spark: SparkSession, root: str) -> DataFrame:
    return op.build_assemble(Tables(spark, root).components)


def _effects(t: Tables) -> tuple[DataFrame, DataFrame]:
    return (cat.skill_effect_table(cat.skills_load(t.skill_catalog)),
            cat.item_effect_table(cat.items_load(t.item_catalog)))


def modifier_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    skills, items = _effects(t)
    return op.modifier_totals(op.build_assemble(t.components), skills, items)


def _store(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new version of a dimension table and read the stored version back."""
    base = scratch_path(spark, purpose)
    write_version(df, base)
    return read_latest(spark, base)


def entity_upsert(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    new = op.entity_upsert(t.entities, op.fresh_entities(t.state_reads))
    return _store(spark, new, "entities").select(*UPSERT_COLUMNS)


def entity_build_patch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    new = op.entity_build_patch(t.entities, op.build_assemble(t.components))
    return _store(spark, new, "entities").select(*BUILD_PATCH_COLUMNS)


def dimension_patch(spark: SparkSession, root: str, columns: tuple[str, ...] = AFFINITY_COLUMNS) -> DataFrame:
    """Take the affinities, or other columns, of all entities from their latest state read; leave the rest alone."""
    t = Tables(spark, root)
    new = op.dimension_patch(t.entities, op.fresh_entities(t.state_reads), columns)
    return _store(spark, new, "entities").select("entity_id", "name", "level", *AFFINITY_COLUMNS, "last_refreshed_ts", "patched")


def entity_refresh(spark: SparkSession, root: str, mode: str = "incremental") -> DataFrame:
    t = Tables(spark, root)
    skills, items = _effects(t)
    dimension, report = op.entity_refresh(
        t.actions, t.entities, t.state_reads, t.components, t.account_reads, skills, items, mode
    )
    _store(spark, report, "refresh-reports")
    return _store(spark, dimension, "entities")


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """What an incremental and a full refresh have to read, and how many of those reads are good."""
    t = Tables(spark, root)
    partial, full = (
        op.refresh_report(op.refresh_worklist(t.actions, t.entities, mode), t.state_reads, mode) for mode in ("incremental", "full"))
    return partial.unionByName(full)


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    """When each entity changed its name, owner account or level."""
    t = Tables(spark, root)
    return op.entity_history(t.entities, t.state_reads)


def account_directory(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the account table."""
    t = Tables(spark, root)
    return _store(spark, accounts.account_directory(t.log, t.entities, t.account_reads), "accounts")
