"""What happens on harvest nodes: who hunts there, and how harvesters move from one node to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.common import MONEY, fingerprint, hours_before, micros_between, money, ts
from chainlens.operators.asof import latest_before, time_bucket
from chainlens.operators.harvest import (
    CURRENT_LOCATION_SQL, HARVEST_STAYS_SQL, LIQUIDATION_PAIRS_SQL, LOG_AS_OF, current_location, liquidation_pairs, stays_in_order,
)


def predator_scan(actions: DataFrame, entities: DataFrame, nodes: DataFrame, as_of: str = LOG_AS_OF, hours: int = 48,
                  node: str | None = None) -> DataFrame:
    """Who liquidated on each node (or on ``node``) in the last ``hours``, how much they took, and whether they are still there."""
    recent = (F.col("block_timestamp") > hours_before(as_of, hours)) & (F.col("block_timestamp") <= ts(as_of))
    pairs = liquidation_pairs(actions, recent)
    pairs = pairs if node is None else pairs.where(F.col("node_id") == node)
    # distinct victims come from a first aggregation, so that a busy hunter sends few rows
    found = pairs.groupBy("node_id", "attacker_entity_id", "victim_entity_id").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(money(F.col("amount"))).alias("taken"), F.max("block_timestamp").alias("last_hit_ts"),
    ).groupBy("node_id", "attacker_entity_id").agg(
        F.sum("hits").alias("hits"), F.count("victim_entity_id").alias("victims"),
        F.coalesce(F.sum("taken"), F.lit(0)).cast(MONEY).alias("taken"), F.max("last_hit_ts").alias("last_hit_ts"))
    hunters = found.select(F.col("attacker_entity_id").alias("entity_id")).distinct()
    here = current_location(actions, entities, nodes, as_of, only=hunters).select(
        F.col("entity_id").alias("attacker_entity_id"), "currently_harvesting", "current_node_id")
    names = entities.groupBy(F.col("entity_id").alias("attacker_entity_id")).agg(
        F.max(F.struct("last_refreshed_ts", "name"))["name"].alias("attacker_name"))
    places = nodes.select(F.col("node_index").cast("string").alias("node_id"), F.col("name").alias("node_name"))
    there = F.when(F.col("currently_harvesting").isNotNull(),  # null: not in the dimension
                   F.col("currently_harvesting") & F.col("current_node_id").eqNullSafe(F.col("node_id")))
    return found.join(names, "attacker_entity_id", "left").join(here, "attacker_entity_id", "left").join(places, "node_id", "left").select(
        "node_id", "attacker_entity_id", "node_name", "attacker_name", "hits", "victims", "taken", "last_hit_ts", there.alias("still_there"))


def _predator_scan_sql() -> str:
    from chainlens.operators.catalogs import NODES_LOAD_SQL

    return f"""
WITH p AS (SELECT * FROM ({LIQUIDATION_PAIRS_SQL}) WHERE block_timestamp > TIMESTAMP '{LOG_AS_OF}' - INTERVAL 48 HOUR
             AND block_timestamp <= TIMESTAMP '{LOG_AS_OF}'),
n AS ({NODES_LOAD_SQL}), c AS ({CURRENT_LOCATION_SQL}),
e AS (SELECT entity_id, name FROM entities
      QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY last_refreshed_ts DESC, name DESC NULLS LAST) = 1),
g AS (SELECT node_id, attacker_entity_id, count(*) AS hits, count(DISTINCT victim_entity_id) AS victims,
             coalesce(sum(amount::DECIMAL(38,0)), 0)::DECIMAL(38,0) AS taken, max(block_timestamp) AS last_hit_ts FROM p GROUP BY 1, 2)
SELECT g.node_id, g.attacker_entity_id, n.name AS node_name, e.name AS attacker_name, hits, victims, taken, last_hit_ts,
       CASE WHEN c.entity_id IS NOT NULL THEN c.currently_harvesting AND c.current_node_id IS NOT DISTINCT FROM g.node_id END AS still_there
FROM g LEFT JOIN n ON n.node_index::VARCHAR = g.node_id LEFT JOIN e ON e.entity_id = g.attacker_entity_id
     LEFT JOIN c ON c.entity_id = g.attacker_entity_id
"""


PREDATOR_SCAN_SQL = _predator_scan_sql()


def node_rotation(actions: DataFrame, top: int = 20) -> DataFrame:
    """How often entities moved from one node to another (or the same) between two stays in a row.

    ``top_rotations`` and ``top_entities`` cover the ``top`` entities with the greatest payout per time of
    ended stays, among those with two stays or more.
    """
    stays = stays_in_order(actions).withColumns({"_bucket": time_bucket("started_at"), "_entity": fingerprint(F.col("entity_id"))})
    # as a candidate, a stay comes just after itself, so that none is its own predecessor
    place = F.col("sub_index") * 2
    visits = stays.select("_entity", "_bucket", "block_number", "tx_index", "sub_index", "node_id")
    moves = latest_before(visits.withColumn("_place", place).drop("sub_index"), visits.withColumn("_place", place + 1), "_entity",
                          ["block_number", "tx_index", "_place"], ["node_id"]).where("match is not null").groupBy(
        "_entity", F.col("match.node_id").alias("from_node_id"), F.col("node_id").alias("to_node_id")).agg(F.count(F.lit(1)).alias("n"))
    ended = stays.where("ended_at is not null").groupBy("_entity").agg(
        F.min("entity_id").alias("entity_id"), F.coalesce(F.sum("payout"), F.lit(0)).alias("_pay"), F.sum(micros_between(F.col("started_at"), F.col("ended_at"))).alias("_time"))
    rate = F.col("_pay").cast("double") / F.col("_time")
    best = moves.select("_entity").distinct().join(ended.where("_time > 0"), "_entity").orderBy(
        rate.desc(), "entity_id").limit(top).select("_entity", F.lit(True).alias("_top"))
    is_top = F.col("_top").isNotNull()
    return moves.join(best, "_entity", "left").groupBy("from_node_id", "to_node_id").agg(
        F.sum("n").alias("rotations"), F.count(F.lit(1)).alias("entities"),
        F.coalesce(F.sum(F.when(is_top, F.col("n"))), F.lit(0)).alias("top_rotations"), F.count_if(is_top).alias("top_entities"))


NODE_ROTATION_SQL = f"""
WITH s AS (SELECT s.*, a.block_number, a.tx_index, a.sub_index FROM ({HARVEST_STAYS_SQL}) s
           JOIN (SELECT DISTINCT id, block_number, tx_index, sub_index FROM actions) a ON a.id = s.start_id),
m AS (SELECT entity_id, node_id AS to_node_id, lag(node_id) OVER w AS from_node_id, lag(start_id) OVER w AS before FROM s
      WINDOW w AS (PARTITION BY entity_id ORDER BY block_number, tx_index, sub_index)),
r AS (SELECT * FROM m WHERE before IS NOT NULL),
t AS (SELECT entity_id FROM s WHERE ended_at IS NOT NULL AND entity_id IN (SELECT entity_id FROM r) GROUP BY 1
      HAVING sum(epoch_us(ended_at) - epoch_us(started_at)) > 0
      ORDER BY coalesce(sum(payout), 0)::DOUBLE / sum(epoch_us(ended_at) - epoch_us(started_at)) DESC, entity_id LIMIT 20)
SELECT from_node_id, to_node_id, count(*) AS rotations, count(DISTINCT entity_id) AS entities,
       count(*) FILTER (entity_id IN (FROM t)) AS top_rotations, count(DISTINCT entity_id) FILTER (entity_id IN (FROM t)) AS top_entities
FROM r GROUP BY 1, 2
"""
