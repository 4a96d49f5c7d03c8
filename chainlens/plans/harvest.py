"""Runnable harvest-state jobs: each reads a data folder and returns the query's DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import catalogs as cat
from chainlens.operators import harvest as op
from chainlens.operators import nodes
from chainlens.session import cut_lineage
from chainlens.sinks import facts
from chainlens.sources.tables import Tables


def _location(t: Tables) -> DataFrame:
    return op.current_location(t.log, t.entities, cat.nodes_load(t.node_catalog))


def liquidation_victims(spark: SparkSession, root: str) -> DataFrame:
    return op.liquidation_victims(Tables(spark, root).log)


def harvest_end_events(spark: SparkSession, root: str) -> DataFrame:
    return op.harvest_end_events(Tables(spark, root).log)


def current_location(spark: SparkSession, root: str) -> DataFrame:
    return _location(Tables(spark, root))


def location_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.location_summary(_location(t), cat.nodes_load(t.node_catalog))


def location_lookup(spark: SparkSession, root: str) -> DataFrame:
    return op.location_lookup(_location(Tables(spark, root)))


def resting_location(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.resting_location(_location(t), t.entities, t.account_reads, t.log)


def roster_location(spark: SparkSession, root: str, roster: list[str] | None = None) -> DataFrame:
    """Node and room of each entity in ``roster``, or of all entities."""
    t = Tables(spark, root)
    ids = None if roster is None else spark.createDataFrame([(e,) for e in roster], "entity_id string")
    return op.roster_location(t.log, t.entities, t.account_reads, cat.nodes_load(t.node_catalog), ids)


def liquidation_pairs(spark: SparkSession, root: str) -> DataFrame:
    return op.liquidation_pairs(Tables(spark, root).log)


def liquidation_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.liquidation_matrix(op.liquidation_pairs(t.log), t.entities)


def net_of_tax(spark: SparkSession, root: str) -> DataFrame:
    return op.net_of_tax(Tables(spark, root).log)


def harvest_stays(spark: SparkSession, root: str) -> DataFrame:
    return op.harvest_stays(Tables(spark, root).log)


def build_yield(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.build_yield(op.harvest_stays(t.log), t.entities)


def node_contention(spark: SparkSession, root: str) -> DataFrame:
    return op.node_contention(op.harvest_stays(Tables(spark, root).log))


def node_stay_stats(spark: SparkSession, root: str) -> DataFrame:
    return op.node_stay_stats(op.harvest_stays(Tables(spark, root).log))


def predator_scan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return nodes.predator_scan(t.log, t.entities, cat.nodes_load(t.node_catalog))


def node_rotation(spark: SparkSession, root: str) -> DataFrame:
    return nodes.node_rotation(Tables(spark, root).log)


def metadata_promote(spark: SparkSession, root: str) -> DataFrame:
    return op.metadata_promote(Tables(spark, root).log)


def harvest_key_map(spark: SparkSession, root: str) -> DataFrame:
    return op.harvest_key_map(Tables(spark, root).actions)


def entity_stitch(spark: SparkSession, root: str) -> DataFrame:
    """Stitch the stored log and rewrite the date partitions of the rows it filled.

    The log is stored first (one row per id, partitioned by block date). The filled rows are
    written aside before the store is patched; the result is the patched store with ``stitched``
    marking those rows. A second run over the patched store finds nothing to fill.
    """
    base = facts.store_actions(spark, Tables(spark, root).actions)
    filled = op.entity_stitch(facts.read_facts(spark, base)).filter("stitched").select("id", "entity_id")
    filled = cut_lineage(filled, "stitched-rows")  # only the filled rows are written aside
    facts.update_facts(spark, base, filled, ["entity_id"], among=op.lacks_entity())
    rows = facts.read_facts(spark, base).select("id", "action_type", "harvest_id", "entity_id")
    # only stops and collects with an entity can be among the filled rows, so no others are looked up
    fillable = F.coalesce(F.col("entity_id").isNotNull() & F.col("action_type").isin("harvest_stop", "harvest_collect"), F.lit(False))
    marked = rows.where(fillable).join(filled.select("id", F.lit(True).alias("stitched")), "id", "left")
    return marked.withColumn("stitched", F.coalesce("stitched", F.lit(False))).unionByName(
        rows.where(~fillable).withColumn("stitched", F.lit(False)))


def stale_entities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.stale_entities(t.actions, t.entities)


def entity_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return op.entity_profile(t.log, t.entities, cat.nodes_load(t.node_catalog))
