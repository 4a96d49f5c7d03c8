"""Harvest state over the action log: victims, endings, current location, stays, tax and stitching.

A harvest id names an entity's harvest slot and is reused by every stay of that entity, so joins on
it either deduplicate the start side first (victims) or go as-of to the latest earlier start
(:mod:`chainlens.operators.asof`). Per-entity state is one conditional aggregate: partial
aggregation before the shuffle keeps a busy entity from concentrating its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.codec import harvest_key as hash_harvest_key
from chainlens.functions.common import MONEY, fingerprint, money, seconds_floor, ts, hours_before
from chainlens.operators.actions import (
    LATEST_ENTITIES_SQL,
    STORED_ACTIONS_SQL,
    harvest_key,
    latest_entities,
    most_active,
    signer,
    stored_actions,
)
from chainlens.operators.asof import latest_before, time_bucket

LOG_AS_OF = "2026-10-01 00:00:00"
DIM_AS_OF = "2026-10-07 00:00:00"
STALE_HARVEST_SECONDS = 1800  # a harvest not collected for 30 minutes is stale
UINT256_DIGITS = r"^[0-9]{1,78}$"


def chain_order() -> list[str]:
    return ["block_number", "tx_index", "sub_index", "id"]


def numeric_text_key(col: Column) -> Column:
    """Sort key that orders non-negative decimal texts as numbers."""
    return F.lpad(col, 80, "0")


# ---------------------------------------------------------------- victims and endings


def victim_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (harvest id, entity) pairs of starts: who owned each harvest slot."""
    return (
        rows.filter((F.col("action_type") == "harvest_start") & F.col("harvest_id").isNotNull() & F.col("entity_id").isNotNull())
        .select("harvest_id", F.col("entity_id").alias("victim_entity_id")).distinct()
    )


def liquidation_victims(actions: DataFrame, where: Column | None = None, only: DataFrame | None = None) -> DataFrame:
    """Each liquidation with every victim found through starts sharing its harvest id.

    ``only`` (a frame of ``entity_id``) keeps the victims among those entities; their harvest ids
    are found first, so the liquidation side is cut to those keys before any shuffle.
    """
    kinds = F.col("action_type").isin("harvest_start", "harvest_liquidate")
    rows = stored_actions(actions, kinds if where is None else kinds & where)
    liq = rows.filter((F.col("action_type") == "harvest_liquidate") & F.col("harvest_id").isNotNull()).select(
        "id", "block_timestamp", F.col("entity_id").alias("killer_entity_id"), "harvest_id"
    )
    pairs = victim_pairs(rows)
    if only is not None:
        pairs = pairs.join(only.select(F.col("entity_id").alias("victim_entity_id")), "victim_entity_id", "left_semi")
    return liq.join(pairs, "harvest_id", "inner").select(
        "id", "block_timestamp", "killer_entity_id", "victim_entity_id", "harvest_id"
    )


LIQUIDATION_VICTIMS_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
v AS (SELECT DISTINCT harvest_id, entity_id AS victim_entity_id FROM a
      WHERE action_type = 'harvest_start' AND harvest_id IS NOT NULL AND entity_id IS NOT NULL)
SELECT l.id, l.block_timestamp, l.entity_id AS killer_entity_id, v.victim_entity_id, l.harvest_id
FROM a l JOIN v USING (harvest_id) WHERE l.action_type = 'harvest_liquidate'
"""


def harvest_end_events(actions: DataFrame) -> DataFrame:
    """Own stops plus liquidations suffered, one row per (ending, entity)."""
    stops = stored_actions(actions, (F.col("action_type") == "harvest_stop") & F.col("entity_id").isNotNull()).select(
        "id", "entity_id", F.lit("stop").alias("kind"), "block_timestamp"
    )
    suffered = liquidation_victims(actions).select(
        "id", F.col("victim_entity_id").alias("entity_id"), F.lit("liquidated").alias("kind"), "block_timestamp"
    )
    return stops.unionByName(suffered)


HARVEST_END_EVENTS_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}), lv AS ({LIQUIDATION_VICTIMS_SQL})
SELECT id, entity_id, 'stop' AS kind, block_timestamp FROM a WHERE action_type = 'harvest_stop' AND entity_id IS NOT NULL
UNION ALL SELECT id, victim_entity_id, 'liquidated', block_timestamp FROM lv
"""


# ---------------------------------------------------------------- current location


def location_state(actions: DataFrame, as_of: str = LOG_AS_OF, only: DataFrame | None = None) -> DataFrame:
    """Per entity: latest active (start/collect) time, latest end time, and latest start with a node.

    ``only`` (a frame of ``entity_id``) restricts the work to those entities before aggregating.
    """
    upto = F.col("block_timestamp") <= ts(as_of)
    harvests = F.col("entity_id").isNotNull() & F.col("action_type").isin("harvest_start", "harvest_collect", "harvest_stop")
    own = stored_actions(actions, upto & harvests, until=ts(as_of)).select("entity_id", "action_type", "block_timestamp", "node_id", *[F.col(c) for c in chain_order()])
    own = own.withColumn("id", F.when(F.col("action_type") == "harvest_start", F.col("id")))  # only starts are ranked by it
    if only is not None:
        own = own.join(only.select("entity_id"), "entity_id", "left_semi")
    suffered = liquidation_victims(actions, upto, only).select(
        F.col("victim_entity_id").alias("entity_id"), F.lit("liquidated").alias("action_type"), "block_timestamp",
        F.lit(None).cast("string").alias("node_id"), *[F.lit(None).cast(t).alias(c) for c, t in (
            ("block_number", "bigint"), ("tx_index", "int"), ("sub_index", "int"), ("id", "string"))],
    )
    ev = own.unionByName(suffered)
    t, kind = F.col("block_timestamp"), F.col("action_type")
    is_start_node = (kind == "harvest_start") & F.col("node_id").isNotNull()
    order = F.struct("block_timestamp", "block_number", "tx_index", "sub_index", "id")
    return ev.groupBy("entity_id").agg(
        F.max(F.when(kind.isin("harvest_start", "harvest_collect"), t)).alias("active"),
        F.max(F.when(kind.isin("harvest_stop", "liquidated"), t)).alias("end"),
        F.max_by(F.struct(F.col("node_id").alias("node_id"), t.alias("ts")), F.when(is_start_node, order)).alias("start"),
    )


def current_location(actions: DataFrame, entities: DataFrame, nodes: DataFrame, as_of: str = LOG_AS_OF,
                     only: DataFrame | None = None) -> DataFrame:
    """One row per dimension entity: harvesting or not, node, room, last start and freshness.

    ``only`` (a frame of ``entity_id``) answers for those entities alone, as a lookup would.
    """
    state = location_state(actions, as_of, only)
    ents = latest_entities(entities).select("entity_id")
    if only is not None:
        ents = ents.join(only.select("entity_id"), "entity_id", "left_semi")
    rooms = nodes.select(F.col("node_index").cast("string").alias("_node"), F.col("room_index").alias("_room"))
    s = ents.join(state, "entity_id", "left")
    harvesting = F.col("active").isNotNull() & (F.col("end").isNull() | (F.col("end") < F.col("active")))
    s = s.withColumn("currently_harvesting", harvesting)
    since = F.greatest("active", "end")
    out = s.join(rooms, F.col("start.node_id") == F.col("_node"), "left").select(
        "entity_id",
        "currently_harvesting",
        F.when(harvesting, F.col("start.node_id")).alias("current_node_id"),
        F.when(harvesting, F.col("_room")).alias("current_room_index"),
        F.col("start.node_id").alias("last_harvest_node_id"),
        F.col("start.ts").alias("last_harvest_start_ts"),
        since.alias("since_ts"),
        seconds_floor(since, ts(as_of)).alias("freshness_seconds"),
        F.when(harvesting, seconds_floor(F.col("active"), ts(as_of)) > STALE_HARVEST_SECONDS).alias("is_stale"),
    )
    return out


def _current_location_sql(as_of: str = LOG_AS_OF) -> str:
    from chainlens.operators.catalogs import NODES_LOAD_SQL

    return f"""
WITH a AS (SELECT * FROM ({STORED_ACTIONS_SQL}) WHERE block_timestamp <= TIMESTAMP '{as_of}'),
v AS (SELECT DISTINCT harvest_id, entity_id AS victim FROM a
      WHERE action_type = 'harvest_start' AND harvest_id IS NOT NULL AND entity_id IS NOT NULL),
ev AS (SELECT entity_id, action_type, block_timestamp, node_id, block_number, tx_index, sub_index, id FROM a
       WHERE entity_id IS NOT NULL AND action_type IN ('harvest_start','harvest_collect','harvest_stop')
       UNION ALL
       SELECT v.victim, 'liquidated', l.block_timestamp, NULL, NULL, NULL, NULL, NULL
       FROM a l JOIN v USING (harvest_id) WHERE l.action_type = 'harvest_liquidate'),
st AS (SELECT entity_id,
              max(block_timestamp) FILTER (WHERE action_type IN ('harvest_start','harvest_collect')) AS active,
              max(block_timestamp) FILTER (WHERE action_type IN ('harvest_stop','liquidated')) AS "end" FROM ev GROUP BY 1),
sn AS (SELECT entity_id, node_id AS snode, block_timestamp AS sts FROM ev
       WHERE action_type = 'harvest_start' AND node_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY entity_id
               ORDER BY block_timestamp DESC, block_number DESC, tx_index DESC, sub_index DESC, id DESC) = 1),
e AS (SELECT DISTINCT entity_id FROM entities),
n AS ({NODES_LOAD_SQL}),
j AS (SELECT e.entity_id, st.active, st."end", sn.snode, sn.sts,
             coalesce(st.active IS NOT NULL AND (st."end" IS NULL OR st."end" < st.active), false) AS h
      FROM e LEFT JOIN st USING (entity_id) LEFT JOIN sn USING (entity_id))
SELECT j.entity_id, j.h AS currently_harvesting, CASE WHEN j.h THEN j.snode END AS current_node_id,
       CASE WHEN j.h THEN n.room_index END AS current_room_index, j.snode AS last_harvest_node_id,
       j.sts AS last_harvest_start_ts, greatest(j.active, j."end") AS since_ts,
       CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(greatest(j.active, j."end"))) / 1000000) AS BIGINT) AS freshness_seconds,
       CASE WHEN j.h THEN floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(j.active)) / 1000000) > {STALE_HARVEST_SECONDS} END AS is_stale
FROM j LEFT JOIN n ON CAST(n.node_index AS VARCHAR) = j.snode
"""


CURRENT_LOCATION_SQL = _current_location_sql()


def location_summary(location: DataFrame, nodes: DataFrame) -> DataFrame:
    """Population counts by location state, plus age statistics over entities with history."""
    known = nodes.select(F.col("node_index").cast("string").alias("_node"), F.lit(True).alias("_known"))
    loc = location.join(known, F.col("current_node_id") == F.col("_node"), "left")
    h = F.col("currently_harvesting")
    has_since = F.col("since_ts").isNotNull()
    age = F.when(has_since, F.col("freshness_seconds"))
    return loc.agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(h).alias("harvesting"),
        F.count_if(~h & has_since).alias("resting"),
        F.count_if(~has_since).alias("no_history"),
        F.count_if(F.col("is_stale")).alias("stale"),
        F.count_if(h & F.col("_known").isNull()).alias("unknown_node"),
        F.min(age).alias("min_age"), F.max(age).alias("max_age"), F.avg(age).alias("mean_age"),
    )


def _location_summary_sql() -> str:
    from chainlens.operators.catalogs import NODES_LOAD_SQL

    return f"""
WITH c AS ({CURRENT_LOCATION_SQL}), n AS ({NODES_LOAD_SQL})
SELECT count(*) AS entities, count(*) FILTER (WHERE currently_harvesting) AS harvesting,
       count(*) FILTER (WHERE NOT currently_harvesting AND since_ts IS NOT NULL) AS resting,
       count(*) FILTER (WHERE since_ts IS NULL) AS no_history, count(*) FILTER (WHERE is_stale) AS stale,
       count(*) FILTER (WHERE currently_harvesting AND (current_node_id IS NULL
                        OR current_node_id NOT IN (SELECT CAST(node_index AS VARCHAR) FROM n))) AS unknown_node,
       min(freshness_seconds) FILTER (WHERE since_ts IS NOT NULL) AS min_age,
       max(freshness_seconds) FILTER (WHERE since_ts IS NOT NULL) AS max_age,
       avg(freshness_seconds) FILTER (WHERE since_ts IS NOT NULL) AS mean_age
FROM c
"""


LOCATION_SUMMARY_SQL = _location_summary_sql()


def location_lookup(location: DataFrame, node: str = "1", roster: DataFrame | None = None) -> DataFrame:
    """Fresh occupants of a node (stale or unknown staleness excluded), of all entities or those in ``roster``."""
    if roster is not None:
        location = location.join(roster.select("entity_id"), "entity_id", "left_semi")
    return location.filter((F.col("current_node_id") == node) & (F.col("is_stale") == F.lit(False))).select(
        "entity_id", "current_node_id", "since_ts", "freshness_seconds"
    )


LOCATION_LOOKUP_SQL = f"""
SELECT entity_id, current_node_id, since_ts, freshness_seconds FROM ({CURRENT_LOCATION_SQL})
WHERE current_node_id = '1' AND is_stale = false
"""


def resting_location(location: DataFrame, entities: DataFrame, account_reads: DataFrame, actions: DataFrame) -> DataFrame:
    """Room of each resting entity: its account's signer's latest move, in chain order."""
    resting = location.filter(~F.col("currently_harvesting")).select("entity_id")
    acct = latest_entities(entities).select("entity_id", "account_id")
    signers = account_reads.groupBy("account_id").agg(
        F.max_by("signer", F.struct("block_number", "signer")).alias("signer")
    )
    moves = stored_actions(actions, F.col("action_type") == "move")
    last_move = moves.groupBy(signer().alias("_s")).agg(
        F.max_by(F.struct("node_id", "block_timestamp"), F.struct(*chain_order())).alias("m")
    )
    return (
        resting.join(acct, "entity_id", "left").join(signers, "account_id", "left")
        .join(last_move, F.lower(F.col("signer")) == F.col("_s"), "left")
        .select(
            "entity_id", "signer", F.col("m.node_id").try_cast("int").alias("room_index"),
            F.col("m.block_timestamp").alias("moved_at"),
        )
    )


def roster_location(actions: DataFrame, entities: DataFrame, account_reads: DataFrame, nodes: DataFrame,
                    roster: DataFrame | None = None, as_of: str = LOG_AS_OF) -> DataFrame:
    """Where each entity of a roster is: on the node it harvests, or resting in the room of its operator.

    ``roster`` has a column ``entity_id``; without one, all entities of the dimension are looked up. Only the
    roster's own actions are aggregated. Ids listed twice give one row, unknown ones none.
    """
    here = current_location(actions, entities, nodes, as_of, roster)
    resting = resting_location(here, entities, account_reads, actions).select("entity_id", F.col("room_index").alias("_resting"))
    room = F.when(F.col("currently_harvesting"), F.col("current_room_index")).otherwise(F.col("_resting"))
    return here.join(resting, "entity_id", "left").select(
        "entity_id", "currently_harvesting", "current_node_id", "last_harvest_node_id", room.cast("int").alias("room_index"),
        "freshness_seconds", "is_stale")


def _resting_location_sql() -> str:
    return f"""
WITH c AS ({CURRENT_LOCATION_SQL}), e AS ({LATEST_ENTITIES_SQL}), a AS ({STORED_ACTIONS_SQL}),
s AS (SELECT account_id, signer FROM account_reads
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY block_number DESC, signer DESC) = 1),
m AS (SELECT lower(from_addr) AS mover, TRY_CAST(node_id AS INTEGER) AS room_index, block_timestamp AS moved_at
      FROM a WHERE action_type = 'move'
      QUALIFY row_number() OVER (PARTITION BY lower(from_addr)
                                 ORDER BY block_number DESC, tx_index DESC, sub_index DESC, id DESC) = 1)
SELECT c.entity_id, s.signer, m.room_index, m.moved_at
FROM c LEFT JOIN e ON e.entity_id = c.entity_id LEFT JOIN s ON s.account_id = e.account_id
     LEFT JOIN m ON m.mover = lower(s.signer)
WHERE NOT c.currently_harvesting
"""


RESTING_LOCATION_SQL = _resting_location_sql()


ROSTER_LOCATION_SQL = f"""
WITH c AS ({CURRENT_LOCATION_SQL}), r AS ({RESTING_LOCATION_SQL})
SELECT c.entity_id, c.currently_harvesting, c.current_node_id, c.last_harvest_node_id,
       CASE WHEN c.currently_harvesting THEN c.current_room_index ELSE r.room_index END::INTEGER AS room_index,
       c.freshness_seconds, c.is_stale
FROM c LEFT JOIN r USING (entity_id)
"""


def _entity_profile_sql() -> str:
    from chainlens.operators.activity import ENTITY_SUMMARY_SQL

    return f"""
WITH a AS ({STORED_ACTIONS_SQL}),
p AS (SELECT entity_id FROM a WHERE entity_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, entity_id LIMIT 1),
s AS ({ENTITY_SUMMARY_SQL}), c AS ({CURRENT_LOCATION_SQL}), e AS ({LATEST_ENTITIES_SQL})
SELECT p.entity_id, coalesce((SELECT max(total) FROM s WHERE s.entity_id = p.entity_id), 0)::BIGINT AS actions_28d,
       c.currently_harvesting, c.current_node_id, len(e.skills)::INT AS n_skills, len(e.equipment)::INT AS n_items,
       e.strain_boost
FROM p LEFT JOIN c ON c.entity_id = p.entity_id LEFT JOIN e ON e.entity_id = p.entity_id
"""


ENTITY_PROFILE_SQL = _entity_profile_sql()


# ---------------------------------------------------------------- as-of matches


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_bucket", time_bucket())


def liquidation_pairs(actions: DataFrame, among: Column | None = None) -> DataFrame:
    """Attacker, victim, node and payout per liquidation, from the victim's latest earlier start.

    ``among`` picks liquidations by their own columns; only starts of their harvests are then matched.
    """
    rows = _with_bucket(stored_actions(actions, F.col("action_type").isin("harvest_liquidate", "harvest_start")))
    liq = rows.filter(F.col("action_type") == "harvest_liquidate")
    liq = (liq if among is None else liq.filter(among)).select(
        fingerprint(harvest_key("victim_harvest_id")).alias("_key"), "_bucket", *chain_order(), "block_timestamp", "entity_id", "amount")
    starts = rows.filter(F.col("action_type") == "harvest_start").withColumn("_key", fingerprint(F.col("harvest_id")))
    if among is not None:
        starts = starts.join(liq.select("_key").distinct(), "_key", "left_semi")
    m = latest_before(liq, starts, "_key", chain_order()[:3], ["entity_id", "node_id"])
    return m.select(
        "id", "block_timestamp", F.col("entity_id").alias("attacker_entity_id"),
        F.col("match.entity_id").alias("victim_entity_id"), F.col("match.node_id").alias("node_id"), "amount",
    )


LIQUIDATION_PAIRS_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
l AS (SELECT *, coalesce(harvest_id, json_extract_string(metadata_json, '$.victim_harvest_id')) AS k FROM a
      WHERE action_type = 'harvest_liquidate'),
m AS (SELECT l.id, s.entity_id AS victim, s.node_id AS snode FROM l JOIN a s
        ON s.action_type = 'harvest_start' AND s.harvest_id = l.k
       AND (s.block_number, s.tx_index, s.sub_index) < (l.block_number, l.tx_index, l.sub_index)
      QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY s.block_number DESC, s.tx_index DESC, s.sub_index DESC) = 1)
SELECT l.id, l.block_timestamp, l.entity_id AS attacker_entity_id, m.victim AS victim_entity_id, m.snode AS node_id, l.amount
FROM l LEFT JOIN m USING (id)
"""


def net_of_tax(actions: DataFrame) -> DataFrame:
    """Net payout of each paying collect and stop after the tax set on its harvest's latest earlier start."""
    rows = _with_bucket(stored_actions(actions, F.col("action_type").isin("harvest_start", "harvest_collect", "harvest_stop")))
    pay = rows.filter(
        F.col("action_type").isin("harvest_collect", "harvest_stop") & F.col("amount").isNotNull()
        & F.col("harvest_id").isNotNull()
    ).select(fingerprint(F.col("harvest_id")).alias("_key"), "_bucket", *chain_order(), "entity_id", "amount")
    starts = rows.filter(F.col("action_type") == "harvest_start").withColumn("_key", fingerprint(F.col("harvest_id"))).withColumn(
        "tax", F.get_json_object("metadata_json", "$.tax_amt").try_cast("bigint")
    )
    m = latest_before(pay, starts, "_key", chain_order()[:3], ["tax"])
    gross = money(F.col("amount"))
    tax = F.coalesce(F.col("match.tax"), F.lit(0)).cast("bigint")
    # gross * tax / 10000 without a 38-digit overflow: split gross into whole ten-thousands and the rest.
    big, small = F.floor(gross / 10000), gross - F.floor(gross / 10000) * 10000
    cut = big * tax + F.floor(small * tax / 10000)
    return m.select(
        "id", "entity_id", gross.cast(MONEY).alias("gross"), tax.alias("tax_bp"), (gross - cut).cast(MONEY).alias("net")
    ).filter(F.col("gross").isNotNull())


NET_OF_TAX_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
p AS (SELECT * FROM a WHERE action_type IN ('harvest_collect','harvest_stop') AND amount IS NOT NULL AND harvest_id IS NOT NULL),
m AS (SELECT p.id, TRY_CAST(json_extract_string(s.metadata_json, '$.tax_amt') AS BIGINT) AS tax FROM p JOIN a s
        ON s.action_type = 'harvest_start' AND s.harvest_id = p.harvest_id
       AND (s.block_number, s.tx_index, s.sub_index) < (p.block_number, p.tx_index, p.sub_index)
      QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY s.block_number DESC, s.tx_index DESC, s.sub_index DESC) = 1)
SELECT p.id, p.entity_id, CAST(p.amount AS DECIMAL(38,0)) AS gross, coalesce(m.tax, 0) AS tax_bp,
       CAST(CAST(p.amount AS DECIMAL(38,0)) - floor(CAST(p.amount AS DECIMAL(38,0)) * coalesce(m.tax, 0) / 10000) AS DECIMAL(38,0)) AS net
FROM p LEFT JOIN m USING (id)
"""


def liquidation_matrix(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    """Liquidations and payout taken per (attacker body affinity, victim body affinity).

    Built on :func:`liquidation_pairs`. Affinities come from the latest dimension row of each side
    (NULL when unknown, which forms its own group). The dimension has one row per entity, so both
    lookups are joins on the entity key; the result has at most (affinities + 1)² rows, and the
    grouping is a partial aggregate.
    """
    aff = latest_entities(entities).select("entity_id", "body_affinity")
    att = aff.select(F.col("entity_id").alias("attacker_entity_id"), F.col("body_affinity").alias("attacker_affinity"))
    vic = aff.select(F.col("entity_id").alias("victim_entity_id"), F.col("body_affinity").alias("victim_affinity"))
    j = pairs.join(att, "attacker_entity_id", "left").join(vic, "victim_entity_id", "left")
    return j.groupBy("attacker_affinity", "victim_affinity").agg(
        F.count(F.lit(1)).alias("liquidations"),
        F.count(F.col("victim_entity_id")).alias("with_victim"),
        F.sum(money(F.col("amount"))).cast(MONEY).alias("payout"),
    )


def _liquidation_matrix_sql() -> str:
    return f"""
WITH p AS ({LIQUIDATION_PAIRS_SQL}), e AS ({LATEST_ENTITIES_SQL})
SELECT ea.body_affinity AS attacker_affinity, ev.body_affinity AS victim_affinity, count(*) AS liquidations,
       count(p.victim_entity_id) AS with_victim, sum(TRY_CAST(p.amount AS DECIMAL(38,0)))::DECIMAL(38,0) AS payout
FROM p LEFT JOIN e ea ON ea.entity_id = p.attacker_entity_id LEFT JOIN e ev ON ev.entity_id = p.victim_entity_id
GROUP BY 1, 2
"""


LIQUIDATION_MATRIX_SQL = _liquidation_matrix_sql()


def stays_in_order(actions: DataFrame) -> DataFrame:
    """The rows of :func:`harvest_stays` with the chain position of each start."""
    rows = _with_bucket(stored_actions(actions, F.col("action_type").startswith("harvest_")))
    begun = rows.filter((F.col("action_type") == "harvest_start") & F.col("harvest_id").isNotNull()).withColumns(
        {"_key": fingerprint(F.col("harvest_id")), "_start": F.when(F.col("entity_id").isNotNull(), fingerprint(F.col("id")))})
    starts = begun.filter(F.col("entity_id").isNotNull())
    ev = rows.filter(F.col("action_type").isin("harvest_collect", "harvest_stop", "harvest_liquidate")).select(
        fingerprint(F.coalesce(
            F.col("harvest_id"),
            F.when(F.col("action_type") == "harvest_liquidate", F.get_json_object("metadata_json", "$.victim_harvest_id"))
            .otherwise(F.get_json_object("metadata_json", "$.harvest_id")),
        )).alias("_key"),
        "_bucket", *chain_order()[:3], "action_type", "amount", "block_timestamp",
    )
    m = latest_before(ev, begun, "_key", chain_order()[:3], ["_start"])
    belong = m.filter(F.col("match._start").isNotNull()).select(
        F.col("match._start").alias("_start"), "action_type", "amount", "block_timestamp",
        F.struct(*chain_order()[:3]).alias("_o"),
    )
    is_end = F.col("action_type").isin("harvest_stop", "harvest_liquidate")
    per = belong.groupBy("_start").agg(
        F.count_if(F.col("action_type") == "harvest_collect").alias("collects"),
        F.sum(F.when(F.col("action_type") == "harvest_collect", money(F.col("amount")))).alias("_collect_pay"),
        F.min_by(F.struct("action_type", "block_timestamp", "amount"), F.when(is_end, F.col("_o"))).alias("_end"),
    )
    end_pay = money(F.col("_end.amount"))
    payout = F.when(F.col("_collect_pay").isNull() & end_pay.isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_collect_pay"), F.lit(0)) + F.coalesce(end_pay, F.lit(0))
    )
    return starts.select(
        "_start", F.col("id").alias("start_id"), "entity_id", "node_id", F.col("block_timestamp").alias("started_at"), *chain_order()[:3]
    ).join(per, "_start", "left").select(
        "start_id", "entity_id", "node_id", "started_at",
        F.coalesce(F.col("collects"), F.lit(0)).cast("bigint").alias("collects"),
        payout.cast(MONEY).alias("payout"),
        F.when(F.col("_end.action_type") == "harvest_stop", "stop")
        .when(F.col("_end.action_type") == "harvest_liquidate", "liquidated").alias("end_kind"),
        F.col("_end.block_timestamp").alias("ended_at"), *chain_order()[:3],
    )


def harvest_stays(actions: DataFrame) -> DataFrame:
    """Stays per entity: each start, its collects, payout, and how and when it ended.

    A start without an entity begins no stay, but it ends the one before it under its harvest id.
    """
    return stays_in_order(actions).drop(*chain_order()[:3])


def node_stay_stats(stays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per node: stays, how many ended and how, typical stay length, and payout per hour of stay.

    Built on :func:`harvest_stays`. Stay lengths use ``percentile_approx`` so a node holding a
    large share of all stays keeps a bounded sketch per task instead of a list of its rows; the
    counts and payouts are exact partial aggregates. ``payout_per_hour`` divides the payout of
    ended stays by their total length in hours, rounded to 2 places (NULL when no ended stay
    lasted a second).
    """
    ended = F.col("ended_at").isNotNull()
    length = F.when(ended, seconds_floor(F.col("started_at"), F.col("ended_at")))
    per = stays.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(ended).alias("ended"),
        F.count_if(F.col("end_kind") == "liquidated").alias("liquidated"),
        F.percentile_approx(length, [0.5, 0.75], accuracy).alias("_q"),
        F.sum(F.when(ended, F.col("payout"))).cast(MONEY).alias("ended_payout"),
        F.sum(length).alias("_secs"),
    )
    per_hour = F.when(F.col("_secs") > 0, (F.col("ended_payout") * 3600 / F.col("_secs")).cast("decimal(38,2)"))
    return per.select(
        "node_id", "stays", "ended", "liquidated",
        F.floor(F.col("_q")[0] / 60).cast("bigint").alias("median_minutes"),
        F.floor(F.col("_q")[1] / 60).cast("bigint").alias("p75_minutes"),
        "ended_payout", per_hour.alias("payout_per_hour"),
    )


def node_contention(stays: DataFrame) -> DataFrame:
    """Per node and day a stay started: distinct harvesters, stays, stays ended by liquidation, share.

    Built on :func:`harvest_stays`. Distinct harvesters come from a first aggregation over
    (node, day, entity), so a busy entity adds one row per node-day; the share of liquidated stays
    is rounded half up to 2 places.
    """
    from chainlens.functions.common import pct_half_up

    day = F.to_date("started_at").alias("day")
    per_entity = stays.groupBy("node_id", day, "entity_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("end_kind") == "liquidated").alias("_liq")
    )
    per = per_entity.groupBy("node_id", "day").agg(
        F.count("entity_id").alias("harvesters"), F.sum("_n").cast("bigint").alias("stays"),
        F.sum("_liq").cast("bigint").alias("liquidated"),
    )
    return per.withColumn("liquidated_pct", pct_half_up(F.col("liquidated"), F.col("stays")))


def build_yield(stays: DataFrame, entities: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per modifier and quartile band of its total: value range, entities, ended stays and yield.

    Bands come from approximate quartiles of each modifier over the latest dimension rows (a
    bounded sketch per modifier, not a global ranking of entities). Each entity's ended stays
    (count, payout, seconds) are summed once per entity and joined to its bands, so the work is
    entity-sized. ``payout_per_hour`` is the band's payout over its hours of ended stays, 2 places.
    """
    from chainlens.operators.dimension import MODIFIERS

    dim = latest_entities(entities)
    long = dim.select("entity_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("modifier"), F.col(m).cast("bigint").alias("value")) for m in MODIFIERS
    ])).alias("r")).select("entity_id", "r.modifier", "r.value").filter(F.col("value").isNotNull())
    cuts = long.groupBy("modifier").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    q = F.col("_q")
    band = F.when(F.col("value") <= q[0], 1).when(F.col("value") <= q[1], 2).when(F.col("value") <= q[2], 3).otherwise(4)
    banded = long.join(cuts, "modifier").select("entity_id", "modifier", "value", band.alias("quartile"))
    ended = stays.filter(F.col("ended_at").isNotNull())
    per_entity = ended.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("_stays"), F.sum("payout").alias("_pay"),
        F.sum(seconds_floor(F.col("started_at"), F.col("ended_at"))).alias("_secs"),
    )
    per = banded.join(per_entity, "entity_id", "left").groupBy("modifier", "quartile").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("entities"), F.coalesce(F.sum("_stays"), F.lit(0)).cast("bigint").alias("stays"),
        F.sum("_pay").cast(MONEY).alias("payout"), F.sum("_secs").alias("_secs"),
    )
    per_hour = F.when(F.col("_secs") > 0, (F.col("payout") * 3600 / F.col("_secs")).cast("decimal(38,2)"))
    return per.select(
        "modifier", "quartile", "min_value", "max_value", "entities", "stays", "payout", per_hour.alias("payout_per_hour")
    )


_POS = "(block_number::HUGEINT * 1000000000000 + tx_index::HUGEINT * 1000000 + sub_index)"

HARVEST_STAYS_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
s AS (SELECT id AS start_id, entity_id, node_id, block_timestamp AS started_at, harvest_id AS k, {_POS} AS pos,
             lead({_POS}) OVER (PARTITION BY harvest_id ORDER BY {_POS}) AS next_pos
      FROM a WHERE action_type = 'harvest_start' AND harvest_id IS NOT NULL),
e AS (SELECT action_type, amount, block_timestamp, {_POS} AS pos,
             coalesce(harvest_id, CASE WHEN action_type = 'harvest_liquidate'
                                       THEN json_extract_string(metadata_json, '$.victim_harvest_id')
                                       ELSE json_extract_string(metadata_json, '$.harvest_id') END) AS k
      FROM a WHERE action_type IN ('harvest_collect', 'harvest_stop', 'harvest_liquidate')),
b AS (SELECT s.start_id, e.* FROM s JOIN e ON e.k = s.k AND e.pos > s.pos AND (s.next_pos IS NULL OR e.pos < s.next_pos)),
g AS (SELECT start_id, count(*) FILTER (WHERE action_type = 'harvest_collect') AS collects,
             sum(TRY_CAST(amount AS DECIMAL(38,0))) FILTER (WHERE action_type = 'harvest_collect') AS cp,
             arg_min({{'t': action_type, 'ts': block_timestamp, 'amt': TRY_CAST(amount AS DECIMAL(38,0))}}, pos)
               FILTER (WHERE action_type IN ('harvest_stop', 'harvest_liquidate')) AS en
      FROM b GROUP BY start_id)
SELECT s.start_id, s.entity_id, s.node_id, s.started_at, coalesce(g.collects, 0)::BIGINT AS collects,
       (CASE WHEN g.cp IS NULL AND g.en.amt IS NULL THEN NULL
             ELSE coalesce(g.cp, 0) + coalesce(g.en.amt, 0) END)::DECIMAL(38,0) AS payout,
       CASE g.en.t WHEN 'harvest_stop' THEN 'stop' WHEN 'harvest_liquidate' THEN 'liquidated' END AS end_kind,
       g.en.ts AS ended_at
FROM s LEFT JOIN g ON g.start_id = s.start_id
WHERE s.entity_id IS NOT NULL
"""


NODE_CONTENTION_SQL = f"""
WITH s AS ({HARVEST_STAYS_SQL})
SELECT node_id, started_at::DATE AS day, count(DISTINCT entity_id) AS harvesters, count(*) AS stays,
       count(*) FILTER (WHERE end_kind = 'liquidated') AS liquidated,
       (floor((count(*) FILTER (WHERE end_kind = 'liquidated') * 20000 + count(*)) / (2 * count(*))) / 100)::DECIMAL(5,2)
         AS liquidated_pct
FROM s GROUP BY 1, 2
"""


# ---------------------------------------------------------------- repair of keys and entities


def promoted_harvest_id() -> Column:
    """The harvest id, or the one that stops, collects and liquidations carry in their metadata."""
    kind = F.col("action_type")
    return F.coalesce(
        "harvest_id",
        F.when(kind.isin("harvest_stop", "harvest_collect"), F.get_json_object("metadata_json", "$.harvest_id"))
        .when(kind == "harvest_liquidate", F.get_json_object("metadata_json", "$.victim_harvest_id")),
    )


def metadata_promote(actions: DataFrame) -> DataFrame:
    """Fill a NULL harvest id from metadata: ``harvest_id`` on stops/collects, ``victim_harvest_id`` on liquidations."""
    return stored_actions(actions).select("id", "action_type", promoted_harvest_id().alias("harvest_id"))


METADATA_PROMOTE_SQL = f"""
SELECT id, action_type, coalesce(harvest_id, CASE
         WHEN action_type IN ('harvest_stop','harvest_collect') THEN json_extract_string(metadata_json, '$.harvest_id')
         WHEN action_type = 'harvest_liquidate' THEN json_extract_string(metadata_json, '$.victim_harvest_id') END) AS harvest_id
FROM ({STORED_ACTIONS_SQL})
"""


def harvest_key_map(actions: DataFrame) -> DataFrame:
    """(harvest id, entity) pairs: hashed from every entity id seen, plus pairs observed on starts.

    The log is read once, for its distinct pairs. The hash (an Arrow-batched UDF) runs on those few, never
    once per action row.
    """
    observed = F.when(F.col("action_type") == "harvest_start", F.col("harvest_id"))
    pairs = actions.where("entity_id is not null").select("entity_id", observed.alias("_observed")).distinct()
    hashed = hash_harvest_key(F.when(F.col("entity_id").rlike(UINT256_DIGITS), F.col("entity_id")))
    keys = pairs.withColumn("_hashed", hashed).select(F.explode(F.array("_hashed", "_observed")).alias("harvest_id"), "entity_id")
    return keys.where("harvest_id is not null").distinct()


def resolve_keys(key_map: DataFrame) -> DataFrame:
    """One entity per harvest key: the numerically smallest when a key names several."""
    return key_map.groupBy("harvest_id").agg(
        F.min_by("entity_id", numeric_text_key(F.col("entity_id"))).alias("_found")
    )


def lacks_entity() -> Column:
    """Stops and collects whose entity is missing, the only rows that stitching fills."""
    return F.col("entity_id").isNull() & F.col("action_type").isin("harvest_stop", "harvest_collect")


def stitch_entities(rows: DataFrame, key_map: DataFrame) -> DataFrame:
    """Fill NULL entities of stops and collects from their harvest key; adds ``stitched``.

    The key map has about one row per entity, so it is joined by key after a shuffle; AQE turns
    the join into a broadcast when the map's measured size allows.
    """
    one = resolve_keys(key_map).withColumnRenamed("harvest_id", "_key")
    needs = lacks_entity()
    # rows that need nothing get a key of their own that matches none, so that they spread over all tasks
    key = F.coalesce(F.when(needs, harvest_key()), F.concat(F.lit("none:"), "id"))
    joined = rows.withColumn("_key", key).join(one, "_key", "left")
    stitched = needs & F.col("_found").isNotNull()
    return joined.withColumn("stitched", stitched).withColumn(
        "entity_id", F.when(F.col("stitched"), F.col("_found")).otherwise(F.col("entity_id"))
    ).drop("_key", "_found")


def entity_stitch(actions: DataFrame, key_map: DataFrame | None = None) -> DataFrame:
    """Stored actions with NULL entities of stops and collects filled; orphans stay NULL."""
    rows = stored_actions(actions)
    km = key_map if key_map is not None else harvest_key_map(actions)
    return stitch_entities(rows, km).select("id", "action_type", "harvest_id", "entity_id", "stitched")


def stale_entities(actions: DataFrame, entities: DataFrame, as_of: str = DIM_AS_OF, hours: int = 24) -> DataFrame:
    """Active entities missing from the dimension or last refreshed before ``as_of - hours``."""
    active = actions.select("entity_id").filter(F.col("entity_id").isNotNull()).distinct()
    refreshed = entities.groupBy("entity_id").agg(F.max("last_refreshed_ts").alias("_r"))
    j = active.join(refreshed, "entity_id", "left")
    reason = F.when(F.col("_r").isNull(), "missing").when(F.col("_r") < hours_before(as_of, hours), "stale")
    return j.select("entity_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


STALE_ENTITIES_SQL = f"""
WITH a AS (SELECT DISTINCT entity_id FROM actions WHERE entity_id IS NOT NULL),
r AS (SELECT entity_id, max(last_refreshed_ts) AS r FROM entities GROUP BY 1)
SELECT entity_id, CASE WHEN r.r IS NULL THEN 'missing' ELSE 'stale' END AS reason
FROM a LEFT JOIN r USING (entity_id) WHERE r.r IS NULL OR r.r < TIMESTAMP '{DIM_AS_OF}' - INTERVAL 24 HOUR
"""


def entity_profile(actions: DataFrame, entities: DataFrame, nodes: DataFrame, entity: str | None = None) -> DataFrame:
    """One entity's card: 28-day activity, current location, build size and strain modifier."""
    from chainlens.operators.actions import in_window
    from chainlens.functions.common import days_before

    if entity is None:
        pick = most_active(actions, F.col("entity_id"), "entity_id")
    else:
        pick = actions.sparkSession.createDataFrame([(entity,)], "entity_id string")
    # Every part is cut to the one picked entity (a one-row frame) before it aggregates.
    window = in_window("block_timestamp", days_before(LOG_AS_OF, 28), ts(LOG_AS_OF)) & F.col("entity_id").isNotNull()
    totals = stored_actions(actions, window, days_before(LOG_AS_OF, 28), ts(LOG_AS_OF)).join(F.broadcast(pick), "entity_id", "left_semi").groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("actions_28d")
    )
    loc = current_location(actions, entities, nodes, only=F.broadcast(pick)).select(
        "entity_id", "currently_harvesting", "current_node_id"
    )
    dimrow = latest_entities(entities).join(F.broadcast(pick), "entity_id", "left_semi").select(
        "entity_id",
        F.when(F.col("skills").isNotNull(), F.size("skills")).alias("n_skills"),
        F.when(F.col("equipment").isNotNull(), F.size("equipment")).alias("n_items"),
        "strain_boost",
    )
    return pick.join(totals, "entity_id", "left").join(loc, "entity_id", "left").join(dimrow, "entity_id", "left").select(
        "entity_id", F.coalesce("actions_28d", F.lit(0)).cast("bigint").alias("actions_28d"), "currently_harvesting",
        "current_node_id", F.col("n_skills").cast("int"), F.col("n_items").cast("int"), "strain_boost",
    )
