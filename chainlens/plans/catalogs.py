"""Runnable catalog and dimension jobs: each reads a data folder and returns the query's DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import archetypes
from chainlens.operators import catalogs as cat
from chainlens.operators import dimension as dim
from chainlens.session import scratch_path
from chainlens.sinks.catalogs import store_catalog
from chainlens.sources.tables import Tables


def _items(t: Tables) -> DataFrame:
    return cat.items_load(t.item_catalog)


def _skills(t: Tables) -> DataFrame:
    return cat.skills_load(t.skill_catalog)


def _nodes(t: Tables) -> DataFrame:
    return cat.nodes_load(t.node_catalog)


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Store a cleaned catalog as a new version stamped with ``loaded_ts``; return its rows."""
    return store_catalog(spark, scratch_path(spark, name), rows).select(*rows.columns)


def items_load(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _items(Tables(spark, root)), "item-catalog")


def skills_load(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _skills(Tables(spark, root)), "skill-catalog")


def nodes_load(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _nodes(Tables(spark, root)), "node-catalog")


def skill_effect_table(spark: SparkSession, root: str) -> DataFrame:
    return cat.skill_effect_table(_skills(Tables(spark, root)))


def item_effect_table(spark: SparkSession, root: str) -> DataFrame:
    return cat.item_effect_table(_items(Tables(spark, root)))


def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.catalog_profile(_items(t), _skills(t), _nodes(t))


def node_room_check(spark: SparkSession, root: str) -> DataFrame:
    """The node catalog against the map's rooms."""
    t = Tables(spark, root)
    return cat.node_room_check(_nodes(t), t.room_catalog)


# ---------------------------------------------------------------- dimension


def modifier_audit(spark: SparkSession, root: str) -> DataFrame:
    return dim.modifier_audit(Tables(spark, root).entities)


def build_audit(spark: SparkSession, root: str) -> DataFrame:
    return dim.build_audit(Tables(spark, root).entities)


def column_coverage(spark: SparkSession, root: str) -> DataFrame:
    return dim.column_coverage(Tables(spark, root).entities)


def affinity_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return dim.affinity_crosstab(Tables(spark, root).entities)


def trait_dependency_check(spark: SparkSession, root: str) -> DataFrame:
    return dim.trait_dependency_check(Tables(spark, root).entities)


def stat_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dim.stat_histogram(Tables(spark, root).entities)


def entity_archetypes(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Which entities have similar builds, in ``k`` groups."""
    return archetypes.entity_archetypes(Tables(spark, root).entities, k)


def affinity_split(spark: SparkSession, root: str) -> DataFrame:
    return dim.affinity_split(Tables(spark, root).entities)


def top_sustain_builds(spark: SparkSession, root: str) -> DataFrame:
    return dim.top_sustain_builds(Tables(spark, root).entities)


def top_accounts(spark: SparkSession, root: str) -> DataFrame:
    return dim.top_accounts(Tables(spark, root).entities)


def top_equipped(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dim.top_equipped(t.entities, _items(t))


def _equipment_view(t: Tables) -> DataFrame:
    return dim.equipment_view(t.entities, _items(t))


def equipment_view(spark: SparkSession, root: str) -> DataFrame:
    return _equipment_view(Tables(spark, root)).select(*dim.EQUIPMENT_VIEW_COLUMNS)


def skills_view(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dim.skills_view(t.entities, _skills(t))


def equipment_summary(spark: SparkSession, root: str) -> DataFrame:
    return dim.equipment_summary(_equipment_view(Tables(spark, root)))


def skill_tree_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dim.skill_tree_totals(dim.skills_view(t.entities, _skills(t)))


def roster_equipment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dim.roster_equipment(_equipment_view(t), t.entities)


def skill_loadout(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dim.skill_loadout(dim.skills_view(t.entities, _skills(t)))
