"""Activity queries over the action log: summaries, type mixes, timelines and leaderboards.

All of them are declarative aggregates or top-k over :func:`stored_actions`; time windows are pushed
to the scan as predicates, grouping uses Spark's partial (map-side) aggregation so a hot signer or
entity never concentrates raw rows in one task, and every ``limit`` is a top-k the feature asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.common import MONEY, days_before, micros_between, money, pct_half_up, ts, ts_to_unix
from chainlens.operators.actions import (
    LATEST_ENTITIES_SQL,
    STORED_ACTIONS_SQL,
    in_window,
    latest_entities,
    most_active,
    signer,
    stored_actions,
)

LOG_AS_OF = "2026-10-01 00:00:00"
PAYOUT_TYPES = ("harvest_collect", "harvest_stop")
HARVEST_TYPES = ("harvest_start", "harvest_collect", "harvest_stop")


def _check(name: str, value: int, lo: int = 1, hi: int | None = None) -> None:
    if value < lo or hi is not None and value > hi:
        raise ValueError(f"{name} must be at least {lo}" + f" and at most {hi}" * (hi is not None) + f", got {value}")


def _window(actions: DataFrame, as_of: str, days: int, lo_inclusive: bool = True, extra=None) -> DataFrame:
    cond = in_window("block_timestamp", days_before(as_of, days), ts(as_of), lo_inclusive)
    if extra is not None:
        cond = cond & extra
    return stored_actions(actions, cond, days_before(as_of, days), ts(as_of))


# ------------------------------------------------------------------ summaries


def entity_summary(actions: DataFrame, as_of: str = LOG_AS_OF, days: int = 28) -> DataFrame:
    """Per entity and type: count, plus the entity's total, first and last seen in the window."""
    _check("days", days, 1, 28)
    rows = _window(actions, as_of, days, extra=F.col("entity_id").isNotNull())
    per_type = rows.groupBy("entity_id", "action_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("block_timestamp").alias("_f"), F.max("block_timestamp").alias("_l")
    )
    w = Window.partitionBy("entity_id")
    return per_type.select(
        "entity_id", "action_type", "n",
        F.sum("n").over(w).cast("bigint").alias("total"),
        F.min("_f").over(w).alias("first_seen"),
        F.max("_l").over(w).alias("last_seen"),
    )


ENTITY_SUMMARY_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1),
w AS (SELECT * FROM a WHERE entity_id IS NOT NULL
      AND block_timestamp >= TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 28 DAY
      AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00')
SELECT entity_id, action_type, count(*) AS n,
       sum(count(*)) OVER (PARTITION BY entity_id)::BIGINT AS total,
       min(min(block_timestamp)) OVER (PARTITION BY entity_id) AS first_seen,
       max(max(block_timestamp)) OVER (PARTITION BY entity_id) AS last_seen
FROM w GROUP BY entity_id, action_type
"""


def operator_summary(actions: DataFrame, as_of: str = LOG_AS_OF, days: int = 28) -> DataFrame:
    """Per signer and type: count, plus the signer's total, distinct entities, first and last seen."""
    _check("days", days)
    rows = _window(actions, as_of, days).withColumn("signer", signer())
    per_type = rows.groupBy("signer", "action_type").agg(F.count(F.lit(1)).alias("n"))
    # Distinct entities as a second aggregation over (signer, entity) pairs: both steps combine
    # partially, where a distinct count would expand every row before the shuffle.
    pairs = rows.groupBy("signer", "entity_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("block_timestamp").alias("_f"), F.max("block_timestamp").alias("_l")
    )
    per_signer = pairs.groupBy("signer").agg(
        F.sum("_n").cast("bigint").alias("total"),
        F.count("entity_id").alias("entities"),
        F.min("_f").alias("first_seen"),
        F.max("_l").alias("last_seen"),
    )
    return per_type.join(per_signer, "signer").select(
        "signer", "action_type", "n", "total", "entities", "first_seen", "last_seen"
    )


OPERATOR_SUMMARY_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1),
w AS (SELECT *, lower(from_addr) AS signer FROM a
      WHERE block_timestamp >= TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 28 DAY
        AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00'),
s AS (SELECT signer, count(*) AS total, count(DISTINCT entity_id) AS entities,
             min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen FROM w GROUP BY signer)
SELECT t.signer, t.action_type, t.n, s.total, s.entities, s.first_seen, s.last_seen
FROM (SELECT signer, action_type, count(*) AS n FROM w GROUP BY ALL) t JOIN s USING (signer)
"""


def action_mix(actions: DataFrame, as_of: str = LOG_AS_OF, days: int = 28) -> DataFrame:
    """Count and share of each action type in the window (share rounded half up to 2 places)."""
    _check("days", days)
    counts = _window(actions, as_of, days).groupBy("action_type").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # over a handful of type rows, not the facts
    return counts.select("action_type", "n", pct_half_up(F.col("n"), total).alias("pct"))


ACTION_MIX_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1),
c AS (SELECT action_type, count(*) AS n FROM a
      WHERE block_timestamp >= TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 28 DAY
        AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00' GROUP BY 1)
SELECT action_type, n,
       (floor((n * 20000 + sum(n) OVER ()) / (2 * sum(n) OVER ())) / 100)::DECIMAL(5,2) AS pct FROM c
"""


def action_mix_compare(
    actions: DataFrame,
    left: tuple[str, str] = ("2026-09-01 00:00:00", "2026-09-15 00:00:00"),
    right: tuple[str, str] = ("2026-09-15 00:00:00", "2026-10-01 00:00:00"),
) -> DataFrame:
    """Type histograms of two half-open windows side by side, flagging types whose counts differ."""
    c = F.col("block_timestamp")
    in_left = (c >= ts(left[0])) & (c < ts(left[1]))
    in_right = (c >= ts(right[0])) & (c < ts(right[1]))
    rows = stored_actions(actions, in_left | in_right, F.least(ts(left[0]), ts(right[0])), F.greatest(ts(left[1]), ts(right[1])))
    out = rows.groupBy("action_type").agg(
        F.count_if(in_left).alias("left_n"), F.count_if(in_right).alias("right_n")
    )
    diff = F.col("right_n") - F.col("left_n")
    return out.select("action_type", "left_n", "right_n", diff.alias("diff"), (diff != 0).alias("differs"))


ACTION_MIX_COMPARE_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1),
c AS (SELECT action_type,
        count(*) FILTER (WHERE block_timestamp >= TIMESTAMP '2026-09-01' AND block_timestamp < TIMESTAMP '2026-09-15') AS left_n,
        count(*) FILTER (WHERE block_timestamp >= TIMESTAMP '2026-09-15' AND block_timestamp < TIMESTAMP '2026-10-01') AS right_n
      FROM a WHERE block_timestamp >= TIMESTAMP '2026-09-01' AND block_timestamp < TIMESTAMP '2026-10-01' GROUP BY 1)
SELECT action_type, left_n, right_n, right_n - left_n AS diff, right_n <> left_n AS differs FROM c
"""


def operator_profile(actions: DataFrame, addr: str | None = None, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """One signer over a block range: span, type mix, its top 10 start nodes and top 5 entities."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("block_number") >= lo)
    if hi is not None:
        cond = cond & (F.col("block_number") <= hi)
    if addr is None:
        pick = most_active(actions, signer(), "signer")
        rows = stored_actions(actions, cond).withColumn("signer", signer()).join(F.broadcast(pick), "signer", "left_semi")
    else:
        rows = stored_actions(actions, cond & (signer() == addr.lower()))
    none_ts = F.lit(None).cast("timestamp_ntz")
    types = rows.groupBy(F.col("action_type").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    nodes = (
        rows.filter(F.col("action_type") == "harvest_start")
        .groupBy(F.col("node_id").alias("label")).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("label")).limit(10)
    )
    ents = (
        rows.filter(F.col("entity_id").isNotNull())
        .groupBy(F.col("entity_id").alias("label")).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("label")).limit(5)
    )
    span = rows.agg(
        F.count(F.lit(1)).alias("n"), F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last")
    )
    sections = [
        types.select(F.lit("type").alias("section"), "label", "n", none_ts.alias("first"), none_ts.alias("last")),
        nodes.select(F.lit("node").alias("section"), "label", "n", none_ts.alias("first"), none_ts.alias("last")),
        ents.select(F.lit("entity").alias("section"), "label", "n", none_ts.alias("first"), none_ts.alias("last")),
        span.select(F.lit("span").alias("section"), F.lit(None).cast("string").alias("label"), "n", "first", "last"),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


# ------------------------------------------------------------------ per-entity windows



OPERATOR_PROFILE_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
p AS (SELECT lower(from_addr) AS signer FROM a GROUP BY 1 ORDER BY count(*) DESC, signer LIMIT 1),
r AS (SELECT * FROM a WHERE lower(from_addr) = (SELECT signer FROM p))
SELECT 'type' AS section, action_type AS label, count(*)::BIGINT AS n, NULL::TIMESTAMP AS first, NULL::TIMESTAMP AS last
FROM r GROUP BY action_type
UNION ALL SELECT * FROM (SELECT 'node', node_id, count(*)::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP FROM r
  WHERE action_type = 'harvest_start' GROUP BY node_id ORDER BY count(*) DESC, node_id NULLS LAST LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'entity', entity_id, count(*)::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP FROM r
  WHERE entity_id IS NOT NULL GROUP BY entity_id ORDER BY count(*) DESC, entity_id LIMIT 5)
UNION ALL SELECT 'span', NULL, count(*)::BIGINT, min(block_timestamp), max(block_timestamp) FROM r
"""


def latest_per_entity(actions: DataFrame, types: tuple[str, ...] = HARVEST_TYPES) -> DataFrame:
    """Newest action per entity among the given types, in chain order with id as tie-breaker.

    A ``max_by`` aggregate rather than a window: partial aggregation keeps one candidate per entity
    per task before the shuffle, so a hot entity does not ship all its rows to one reducer.
    """
    rows = stored_actions(actions, F.col("action_type").isin(list(types)) & F.col("entity_id").isNotNull())
    order = F.struct("block_number", "tx_index", "sub_index", "id")
    best = rows.groupBy("entity_id").agg(
        F.max_by(F.struct("id", "action_type", "block_timestamp", "node_id"), order).alias("r")
    )
    return best.select("entity_id", "r.id", "r.action_type", "r.block_timestamp", "r.node_id")


LATEST_PER_ENTITY_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1)
SELECT entity_id, id, action_type, block_timestamp, node_id FROM a
WHERE action_type IN ('harvest_start','harvest_collect','harvest_stop') AND entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY block_number DESC, tx_index DESC, sub_index DESC, id DESC) = 1
"""


def action_gap_median(actions: DataFrame) -> DataFrame:
    """Per entity, the upper median gap (whole minutes) between consecutive actions.

    Skew-safe: gaps are computed inside (entity, day) slices, with one extra gap per slice boundary
    taken from the small per-slice first/last table; the median is then selected from a per-entity
    histogram of distinct gap values, never from a collected list of rows.
    """
    rows = stored_actions(actions, F.col("entity_id").isNotNull()).select(
        "entity_id", F.col("block_timestamp").alias("t"), F.to_date("block_timestamp").alias("day")
    )
    rows = rows.withColumn("s", ts_to_unix(F.col("t")))
    inner_w = Window.partitionBy("entity_id", "day").orderBy("s")
    inner = rows.select("entity_id", (F.col("s") - F.lag("s").over(inner_w)).alias("gap")).filter("gap IS NOT NULL")
    slices = rows.groupBy("entity_id", "day").agg(F.min("s").alias("first_s"), F.max("s").alias("last_s"))
    slice_w = Window.partitionBy("entity_id").orderBy("day")
    boundary = slices.select(
        "entity_id", (F.col("first_s") - F.lag("last_s").over(slice_w)).alias("gap")
    ).filter("gap IS NOT NULL")
    hist = inner.unionByName(boundary).groupBy("entity_id", "gap").agg(F.count(F.lit(1)).alias("c"))
    ew = Window.partitionBy("entity_id")
    cw = ew.orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select("entity_id", "gap", "c", F.sum("c").over(ew).alias("gaps"), F.sum("c").over(cw).alias("cum"))
    k = F.floor(F.col("gaps") / 2)
    pick = hist.filter((F.col("cum") - F.col("c") <= k) & (k < F.col("cum")))
    return pick.select(
        "entity_id", F.col("gaps").cast("bigint").alias("gaps"), F.floor(F.col("gap") / 60).cast("bigint").alias("median_gap_minutes")
    )


ACTION_GAP_MEDIAN_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1),
g AS (SELECT entity_id, epoch(block_timestamp)::BIGINT - lag(epoch(block_timestamp)::BIGINT)
             OVER (PARTITION BY entity_id ORDER BY block_timestamp) AS gap
      FROM a WHERE entity_id IS NOT NULL),
r AS (SELECT entity_id, gap, row_number() OVER (PARTITION BY entity_id ORDER BY gap) - 1 AS pos,
             count(*) OVER (PARTITION BY entity_id) AS gaps FROM g WHERE gap IS NOT NULL)
SELECT entity_id, gaps, floor(gap / 60)::BIGINT AS median_gap_minutes FROM r WHERE pos = gaps // 2
"""


def examples_per_type(actions: DataFrame, n: int = 3) -> DataFrame:
    """The first n actions of each type in chain order.

    ``row_number() <= n`` lets Spark insert a partial window-group limit before the shuffle, so each
    task sends at most n rows per type however skewed the type mix is.
    """
    rows = stored_actions(actions)
    w = Window.partitionBy("action_type").orderBy("block_number", "tx_index", "sub_index", "id")
    return (
        rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
        .select("action_type", F.col("rank").cast("int"), "id", "entity_id", "metadata_json")
    )


EXAMPLES_PER_TYPE_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1)
SELECT action_type, rank::INT AS rank, id, entity_id, metadata_json FROM (
  SELECT *, row_number() OVER (PARTITION BY action_type ORDER BY block_number, tx_index, sub_index, id) AS rank FROM a)
WHERE rank <= 3
"""


# ------------------------------------------------------------------ timelines (top-k)

def _newest():
    return [F.desc("block_number"), F.desc("tx_index"), F.desc("sub_index")]


def _ranked(rows: DataFrame, order, limit: int, cols: list[str]) -> DataFrame:
    top = rows.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)  # over at most `limit` rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def entity_actions(actions: DataFrame, entity: str | None = None, as_of: str = LOG_AS_OF, days: int = 7, limit: int = 500) -> DataFrame:
    """One entity's actions in the window, newest first, capped at ``limit``."""
    _check("days", days)
    _check("limit", limit)
    if entity is None:
        pick = most_active(actions, F.col("entity_id"), "entity_id")
        rows = _window(actions, as_of, days).join(F.broadcast(pick), "entity_id", "left_semi")
    else:
        rows = _window(actions, as_of, days, extra=F.col("entity_id") == entity)
    return _ranked(rows, _newest() + [F.desc("id")], limit, ["id", "action_type", "block_timestamp", "node_id", "amount"])


ENTITY_ACTIONS_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
p AS (SELECT entity_id FROM a WHERE entity_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, entity_id LIMIT 1)
SELECT (row_number() OVER (ORDER BY block_number DESC, tx_index DESC, sub_index DESC, id DESC))::INT AS rank,
       id, action_type, block_timestamp, node_id, amount
FROM a WHERE entity_id = (SELECT entity_id FROM p)
  AND block_timestamp >= TIMESTAMP '{LOG_AS_OF}' - INTERVAL 7 DAY AND block_timestamp <= TIMESTAMP '{LOG_AS_OF}'
ORDER BY block_number DESC, tx_index DESC, sub_index DESC, id DESC LIMIT 500
"""


def recent_actions(actions: DataFrame, limit: int = 100) -> DataFrame:
    """The newest actions overall, with no time filter."""
    _check("limit", limit)
    return _ranked(stored_actions(actions), _newest() + [F.desc("id")], limit, ["id", "action_type", "entity_id", "block_timestamp"])


RECENT_ACTIONS_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1)
SELECT (row_number() OVER (ORDER BY block_number DESC, tx_index DESC, sub_index DESC, id DESC))::INT AS rank,
       id, action_type, entity_id, block_timestamp
FROM a ORDER BY block_number DESC, tx_index DESC, sub_index DESC, id DESC LIMIT 100
"""


def operator_timeline(actions: DataFrame, addr: str | None = None, as_of: str = LOG_AS_OF, days: int = 7, limit: int = 2000) -> DataFrame:
    """One signer's actions over the window, newest first, capped."""
    _check("days", days)
    _check("limit", limit)
    if addr is None:
        pick = most_active(actions, signer(), "signer")
        rows = _window(actions, as_of, days).withColumn("signer", signer()).join(F.broadcast(pick), "signer", "left_semi")
    else:
        rows = _window(actions, as_of, days, extra=signer() == addr.lower())
    return _ranked(rows, _newest() + [F.asc("id")], limit, ["id", "action_type", "entity_id", "block_timestamp"])


OPERATOR_TIMELINE_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
p AS (SELECT lower(from_addr) AS signer FROM a GROUP BY 1 ORDER BY count(*) DESC, signer LIMIT 1)
SELECT (row_number() OVER (ORDER BY block_number DESC, tx_index DESC, sub_index DESC, id))::INT AS rank,
       id, action_type, entity_id, block_timestamp
FROM a WHERE lower(from_addr) = (SELECT signer FROM p)
  AND block_timestamp >= TIMESTAMP '{LOG_AS_OF}' - INTERVAL 7 DAY AND block_timestamp <= TIMESTAMP '{LOG_AS_OF}'
ORDER BY block_number DESC, tx_index DESC, sub_index DESC, id LIMIT 2000
"""


def operator_fleet(actions: DataFrame, as_of: str = LOG_AS_OF, days: int = 28) -> DataFrame:
    """Per signer: entities it drives, its busiest entity and that entity's share, and harvest payout.

    Actions in the window with an entity count. Work is two partial aggregations: per (signer,
    entity), then per signer over those pair rows, so a signer driving a hot entity never sends
    that entity's raw rows to one task. The busiest entity has the most actions, ties to the
    smaller id; its share is rounded half up to 2 places. Payout sums paying collects and stops.
    """
    _check("days", days)
    rows = _window(actions, as_of, days, extra=F.col("entity_id").isNotNull()).withColumn("signer", signer())
    paying = F.col("action_type").isin(list(PAYOUT_TYPES))
    pairs = rows.groupBy("signer", "entity_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(paying, money(F.col("amount")))).alias("pay")
    )
    per = pairs.groupBy("signer").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("n").alias("actions"),
        F.min_by(F.struct("entity_id", "n"), F.struct(-F.col("n"), F.col("entity_id"))).alias("top"),
        F.sum("pay").cast(MONEY).alias("payout"),
    )
    return per.select(
        "signer", "entities", F.col("actions").cast("bigint").alias("actions"),
        F.col("top.entity_id").alias("top_entity_id"), pct_half_up(F.col("top.n"), F.col("actions")).alias("top_entity_pct"),
        "payout",
    )


OPERATOR_FLEET_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
w AS (SELECT lower(from_addr) AS signer, * FROM a WHERE entity_id IS NOT NULL
      AND block_timestamp >= TIMESTAMP '{LOG_AS_OF}' - INTERVAL 28 DAY AND block_timestamp <= TIMESTAMP '{LOG_AS_OF}'),
p AS (SELECT signer, entity_id, count(*) AS n,
             sum(TRY_CAST(amount AS DECIMAL(38,0))) FILTER (WHERE action_type IN ('harvest_collect', 'harvest_stop')) AS pay
      FROM w GROUP BY 1, 2),
s AS (SELECT signer, count(*) AS entities, sum(n) AS actions, sum(pay)::DECIMAL(38,0) AS payout FROM p GROUP BY 1),
t AS (SELECT signer, entity_id AS top_entity_id, n AS top_n FROM p
      QUALIFY row_number() OVER (PARTITION BY signer ORDER BY n DESC, entity_id) = 1)
SELECT s.signer, s.entities, s.actions::BIGINT AS actions, t.top_entity_id,
       (floor((t.top_n * 20000 + s.actions) / (2 * s.actions)) / 100)::DECIMAL(5,2) AS top_entity_pct, s.payout
FROM s JOIN t USING (signer)
"""


def entity_retention(actions: DataFrame, offsets: tuple[int, ...] = (1, 2, 4)) -> DataFrame:
    """Cohorts of entities by the week (Monday) they first acted, and how many act again later.

    One row per cohort week: the entities first seen that week, and for each offset k the number of
    them with any action in the week k weeks after. Work runs on distinct (entity, week) pairs,
    a partial aggregate, so a hot entity contributes a handful of rows; every later step is
    entity-sized.
    """
    weeks = stored_actions(actions, F.col("entity_id").isNotNull()).select(
        "entity_id", F.to_date(F.date_trunc("week", "block_timestamp")).alias("week")
    ).distinct()
    first = weeks.groupBy("entity_id").agg(F.min("week").alias("cohort_week"))
    k = (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    rows = weeks.join(first, "entity_id").select("cohort_week", k.alias("k"))
    return rows.groupBy("cohort_week").agg(
        F.count_if(F.col("k") == 0).alias("entities"),
        *[F.count_if(F.col("k") == n).alias(f"active_week_{n}") for n in offsets],
    )


ENTITY_RETENTION_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
w AS (SELECT DISTINCT entity_id, date_trunc('week', block_timestamp)::DATE AS wk FROM a WHERE entity_id IS NOT NULL),
f AS (SELECT entity_id, min(wk) AS cohort FROM w GROUP BY 1),
o AS (SELECT f.cohort, (w.wk - f.cohort) // 7 AS k FROM w JOIN f USING (entity_id))
SELECT cohort AS cohort_week, count(*) FILTER (WHERE k = 0) AS entities, count(*) FILTER (WHERE k = 1) AS active_week_1,
       count(*) FILTER (WHERE k = 2) AS active_week_2, count(*) FILTER (WHERE k = 4) AS active_week_4
FROM o GROUP BY 1
"""


def account_payout_daily(actions: DataFrame, entities: DataFrame) -> DataFrame:
    """Per owning account and UTC day: entities that were paid, paying actions and harvest payout.

    Paying collects and stops with an amount and an entity are summed per (entity, day) first, a
    partial aggregate, so the join to the dimension (latest row per entity, accounts other than
    ``0``) sees entity-day rows rather than raw actions and a hot entity cannot skew it.
    """
    paid = stored_actions(
        actions, F.col("action_type").isin(list(PAYOUT_TYPES)) & F.col("amount").isNotNull() & F.col("entity_id").isNotNull()
    )
    per_entity = paid.groupBy("entity_id", F.to_date("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(money(F.col("amount"))).alias("_pay")
    )
    owners = latest_entities(entities).select("entity_id", "account_id").filter(
        F.col("account_id").isNotNull() & (F.col("account_id") != "0")
    )
    return per_entity.join(owners, "entity_id").groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("entities"), F.sum("_n").cast("bigint").alias("actions"),
        F.sum("_pay").cast(MONEY).alias("payout"),
    )


ACCOUNT_PAYOUT_DAILY_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}), e AS ({LATEST_ENTITIES_SQL})
SELECT e.account_id, a.block_timestamp::DATE AS day, count(DISTINCT a.entity_id) AS entities, count(*) AS actions,
       sum(TRY_CAST(a.amount AS DECIMAL(38,0)))::DECIMAL(38,0) AS payout
FROM a JOIN e ON e.entity_id = a.entity_id
WHERE a.action_type IN ('harvest_collect', 'harvest_stop') AND a.amount IS NOT NULL
  AND e.account_id IS NOT NULL AND e.account_id <> '0'
GROUP BY 1, 2
"""


def item_usage(actions: DataFrame, items: DataFrame) -> DataFrame:
    """Per item index, UTC day and action type: actions and distinct entities, with catalog labels.

    Actions naming an item (feeds, item uses, purchases) are counted per (item, day, type, entity)
    first, so a heavily used item stays a partial aggregate; the cleaned item catalog (one row per
    index) then labels each row, and items missing from it keep NULL labels.
    """
    rows = stored_actions(actions, F.col("item_index").isNotNull())
    day = F.to_date("block_timestamp").alias("day")
    per_entity = rows.groupBy("item_index", day, "action_type", "entity_id").agg(F.count(F.lit(1)).alias("_n"))
    per = per_entity.groupBy("item_index", "day", "action_type").agg(
        F.sum("_n").cast("bigint").alias("actions"), F.count("entity_id").alias("entities")
    )
    labels = items.select(F.col("item_index").cast("bigint").alias("item_index"), F.col("name").alias("item_name"),
                          F.col("type").alias("item_type"))
    return per.join(labels, "item_index", "left")


def _item_usage_sql() -> str:
    from chainlens.operators.catalogs import ITEMS_LOAD_SQL

    return f"""
WITH a AS ({STORED_ACTIONS_SQL}), i AS ({ITEMS_LOAD_SQL})
SELECT a.item_index, a.block_timestamp::DATE AS day, a.action_type, count(*) AS actions,
       count(DISTINCT a.entity_id) AS entities, any_value(i.name) AS item_name, any_value(i.type) AS item_type
FROM a LEFT JOIN i ON i.item_index = a.item_index WHERE a.item_index IS NOT NULL
GROUP BY 1, 2, 3
"""


ITEM_USAGE_SQL = _item_usage_sql()


# ------------------------------------------------------------------ leaderboards


def top_nodes(actions: DataFrame, as_of: str = LOG_AS_OF, days: int = 28, limit: int = 20) -> DataFrame:
    """Nodes by harvest starts in the window."""
    _check("days", days)
    _check("limit", limit, 1, 200)
    rows = _window(actions, as_of, days, extra=(F.col("action_type") == "harvest_start") & F.col("node_id").isNotNull())
    return rows.groupBy("node_id").agg(F.count(F.lit(1)).alias("starts")).orderBy(F.desc("starts"), F.asc("node_id")).limit(limit)


TOP_NODES_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1)
SELECT node_id, count(*) AS starts FROM a
WHERE action_type = 'harvest_start' AND node_id IS NOT NULL
  AND block_timestamp >= TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 28 DAY AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00'
GROUP BY node_id ORDER BY starts DESC, node_id LIMIT 20
"""


def harvest_leaderboard(actions: DataFrame, entities: DataFrame, as_of: str = LOG_AS_OF, days: int = 7, limit: int = 20) -> DataFrame:
    """Entities by gross harvest payout over the window, with name and owner.

    Only paying collects and stops count; unknown and NULL entities rank too. Labels are joined
    after the top-k, so the dimension join touches ``limit`` rows.
    """
    _check("limit", limit)
    rows = _window(
        actions, as_of, days, lo_inclusive=False,
        extra=F.col("action_type").isin(list(PAYOUT_TYPES)) & F.col("amount").isNotNull(),
    )
    board = (
        rows.groupBy("entity_id").agg(
            F.count_if(F.col("action_type") == "harvest_collect").alias("collects"),
            F.count_if(F.col("action_type") == "harvest_stop").alias("stops"),
            F.sum(money(F.col("amount"))).cast(MONEY).alias("payout"),
        )
        .orderBy(F.desc_nulls_last("payout"), F.asc_nulls_last("entity_id")).limit(limit)
    )
    labels = latest_entities(entities).select("entity_id", "name", "owner_address")
    return board.join(labels, "entity_id", "left").select(
        "entity_id", "name", "owner_address", "collects", "stops", "payout"
    )


HARVEST_LEADERBOARD_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1),
e AS (SELECT * FROM entities QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY last_refreshed_ts DESC) = 1),
b AS (SELECT entity_id, count(*) FILTER (WHERE action_type = 'harvest_collect') AS collects,
             count(*) FILTER (WHERE action_type = 'harvest_stop') AS stops,
             sum(amount::DECIMAL(38,0))::DECIMAL(38,0) AS payout
      FROM a WHERE action_type IN ('harvest_collect','harvest_stop') AND amount IS NOT NULL
        AND block_timestamp > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 7 DAY AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00'
      GROUP BY entity_id ORDER BY payout DESC, entity_id ASC NULLS LAST LIMIT 20)
SELECT b.entity_id, e.name, e.owner_address, b.collects, b.stops, b.payout FROM b LEFT JOIN e USING (entity_id)
"""


def top_earners(actions: DataFrame, entities: DataFrame, as_of: str = LOG_AS_OF, days: int = 7, limit: int = 20) -> DataFrame:
    """Known entities' (name, owner) by collect and stop payout, counting rows without an amount."""
    rows = _window(actions, as_of, days, lo_inclusive=False, extra=F.col("action_type").isin(list(PAYOUT_TYPES)))
    # summed per entity first, so that a busy entity sends one row per task to the join
    per_entity = rows.groupBy("entity_id").agg(
        F.count_if(F.col("action_type") == "harvest_collect").alias("collects"),
        F.count_if(F.col("action_type") == "harvest_stop").alias("stops"),
        F.sum(money(F.col("amount"))).alias("payout"),
    )
    known = latest_entities(entities).select("entity_id", "name", "owner_address")
    return (
        per_entity.join(known, "entity_id", "inner").groupBy("name", "owner_address").agg(
            F.sum("collects").alias("collects"), F.sum("stops").alias("stops"), F.sum("payout").cast(MONEY).alias("payout"),
        )
        .orderBy(F.desc_nulls_last("payout"), F.asc_nulls_last("name"), F.asc_nulls_last("owner_address")).limit(limit)
    )


TOP_EARNERS_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1),
e AS (SELECT * FROM entities QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY last_refreshed_ts DESC) = 1)
SELECT e.name, e.owner_address, count(*) FILTER (WHERE action_type = 'harvest_collect') AS collects,
       count(*) FILTER (WHERE action_type = 'harvest_stop') AS stops, sum(amount::DECIMAL(38,0))::DECIMAL(38,0) AS payout
FROM a JOIN e USING (entity_id)
WHERE action_type IN ('harvest_collect','harvest_stop')
  AND block_timestamp > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 7 DAY AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00'
GROUP BY e.name, e.owner_address ORDER BY payout DESC NULLS LAST, name ASC NULLS LAST, owner_address ASC NULLS LAST LIMIT 20
"""


def liquidation_leaderboard(actions: DataFrame, entities: DataFrame, as_of: str = LOG_AS_OF, days: int = 7, limit: int = 20) -> DataFrame:
    """Killers (by name) ranked by liquidations and payout taken."""
    rows = _window(actions, as_of, days, lo_inclusive=False, extra=F.col("action_type") == "harvest_liquidate")
    per_entity = rows.groupBy("entity_id").agg(F.count(F.lit(1)).alias("hits"), F.sum(money(F.col("amount"))).alias("taken"))
    known = latest_entities(entities).select("entity_id", "name")
    return (
        per_entity.join(known, "entity_id", "inner").groupBy("name").agg(
            F.sum("hits").alias("hits"), F.coalesce(F.sum("taken"), F.lit(0)).cast(MONEY).alias("taken"),
        )
        .orderBy(F.desc("hits"), F.desc("taken"), F.asc_nulls_last("name")).limit(limit)
    )


LIQUIDATION_LEADERBOARD_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1),
e AS (SELECT * FROM entities QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY last_refreshed_ts DESC) = 1)
SELECT e.name, count(*) AS hits, coalesce(sum(amount::DECIMAL(38,0)), 0)::DECIMAL(38,0) AS taken
FROM a JOIN e USING (entity_id)
WHERE action_type = 'harvest_liquidate'
  AND block_timestamp > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 7 DAY AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00'
GROUP BY e.name ORDER BY hits DESC, taken DESC, name ASC NULLS LAST LIMIT 20
"""


def operator_leaderboard(actions: DataFrame, as_of: str = LOG_AS_OF, days: int = 7, limit: int = 20) -> DataFrame:
    """Signers by paying stops and gross payout."""
    rows = _window(
        actions, as_of, days, lo_inclusive=False,
        extra=(F.col("action_type") == "harvest_stop") & F.col("amount").isNotNull(),
    )
    return (
        rows.groupBy(signer().alias("signer")).agg(
            F.count(F.lit(1)).alias("stops"), F.sum(money(F.col("amount"))).cast(MONEY).alias("payout")
        )
        .orderBy(F.desc_nulls_last("payout"), F.asc("signer")).limit(limit)
    )


OPERATOR_LEADERBOARD_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1)
SELECT lower(from_addr) AS signer, count(*) AS stops, sum(amount::DECIMAL(38,0))::DECIMAL(38,0) AS payout FROM a
WHERE action_type = 'harvest_stop' AND amount IS NOT NULL
  AND block_timestamp > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 7 DAY AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00'
GROUP BY 1 ORDER BY payout DESC, signer LIMIT 20
"""


def top_starters(actions: DataFrame, as_of: str = LOG_AS_OF, days: int = 7, limit: int = 5) -> DataFrame:
    """Entities by harvest starts."""
    rows = _window(
        actions, as_of, days, lo_inclusive=False,
        extra=(F.col("action_type") == "harvest_start") & F.col("entity_id").isNotNull(),
    )
    return rows.groupBy("entity_id").agg(F.count(F.lit(1)).alias("starts")).orderBy(F.desc("starts"), F.asc("entity_id")).limit(limit)


TOP_STARTERS_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1)
SELECT entity_id, count(*) AS starts FROM a
WHERE action_type = 'harvest_start' AND entity_id IS NOT NULL
  AND block_timestamp > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 7 DAY AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00'
GROUP BY 1 ORDER BY starts DESC, entity_id LIMIT 5
"""


def top_harvest_counts(actions: DataFrame, entities: DataFrame, as_of: str = LOG_AS_OF, days: int = 7, limit: int = 20) -> DataFrame:
    """Known entities by number of collects and stops."""
    rows = _window(actions, as_of, days, lo_inclusive=False, extra=F.col("action_type").isin(list(PAYOUT_TYPES)))
    counts = rows.groupBy("entity_id").agg(F.count(F.lit(1)).alias("harvests"))
    known = latest_entities(entities).select("entity_id", "name", "owner_address")
    return (
        counts.join(known, "entity_id", "inner")
        .orderBy(F.desc("harvests"), F.asc("entity_id")).limit(limit)
        .select("entity_id", "name", "owner_address", "harvests")
    )


TOP_HARVEST_COUNTS_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1),
e AS (SELECT * FROM entities QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY last_refreshed_ts DESC) = 1)
SELECT entity_id, e.name, e.owner_address, count(*) AS harvests FROM a JOIN e USING (entity_id)
WHERE action_type IN ('harvest_collect','harvest_stop')
  AND block_timestamp > TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 7 DAY AND block_timestamp <= TIMESTAMP '2026-10-01 00:00:00'
GROUP BY entity_id, e.name, e.owner_address ORDER BY harvests DESC, entity_id LIMIT 20
"""


# ------------------------------------------------------------------ coverage and trends


def null_coverage(actions: DataFrame) -> DataFrame:
    """Per type: rows and NULL counts of amount, entity and harvest id (repair progress)."""
    return stored_actions(actions).groupBy("action_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("entity_id").isNull()).alias("null_entity"),
        F.count_if(F.col("harvest_id").isNull()).alias("null_harvest_id"),
    )


NULL_COVERAGE_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1)
SELECT action_type, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE entity_id IS NULL) AS null_entity, count(*) FILTER (WHERE harvest_id IS NULL) AS null_harvest_id
FROM a GROUP BY 1
"""


def entity_universe(actions: DataFrame) -> DataFrame:
    """Every entity ever seen acting, of any type and status."""
    return actions.select("entity_id").filter(F.col("entity_id").isNotNull()).distinct()


ENTITY_UNIVERSE_SQL = "SELECT DISTINCT entity_id FROM actions WHERE entity_id IS NOT NULL"


def daily_activity(actions: DataFrame) -> DataFrame:
    """Per UTC day: actions, active entities and signers, harvest payout and reverted rows."""
    rows = stored_actions(actions)
    paying = F.col("action_type").isin(list(PAYOUT_TYPES))
    return rows.groupBy(F.to_date("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.countDistinct("entity_id").alias("entities"),
        F.countDistinct(signer()).alias("signers"),
        F.coalesce(F.sum(F.when(paying, money(F.col("amount")))), F.lit(0)).cast(MONEY).alias("payout"),
        F.count_if(F.col("status") == 0).alias("reverted"),
    )


DAILY_ACTIVITY_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY id ORDER BY inserted_at) = 1)
SELECT block_timestamp::DATE AS day, count(*) AS actions, count(DISTINCT entity_id) AS entities,
       count(DISTINCT lower(from_addr)) AS signers,
       coalesce(sum(CASE WHEN action_type IN ('harvest_collect','harvest_stop') THEN amount::DECIMAL(38,0) END), 0)::DECIMAL(38,0) AS payout,
       count(*) FILTER (WHERE status = 0) AS reverted
FROM a GROUP BY 1
"""


def daily_entities_approx(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact action count and HyperLogLog++ estimates of distinct entities and signers."""
    rows = stored_actions(actions)
    return rows.groupBy(F.to_date("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.approx_count_distinct("entity_id", rsd).alias("entities_est"),
        F.approx_count_distinct(signer(), rsd).alias("signers_est"),
    )


def payout_quantiles_approx(actions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate payout quantiles per payout type (rank error about 1/accuracy)."""
    rows = stored_actions(
        actions,
        F.col("action_type").isin("harvest_collect", "harvest_stop", "harvest_liquidate") & F.col("amount").isNotNull(),
    ).withColumn("amt", money(F.col("amount"))).filter(F.col("amt").isNotNull())
    agg = rows.groupBy("action_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amt", list(quantiles), accuracy).alias("vals"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        "action_type", "n", F.posexplode(qs).alias("i", "q"), "vals"
    ).select("action_type", "q", "n", F.col("vals")[F.col("i")].cast(MONEY).alias("value"))


def signer_sessions(actions: DataFrame) -> DataFrame:
    """Per signer: how many sessions it had and their exact median length in seconds.

    A gap of over 30 minutes starts a new session. Actions in the same half hour of the clock always
    belong together, so each half hour is summed up first; a busy signer then has at most 48 rows a day.
    """
    rows = stored_actions(actions).filter(F.col("block_timestamp").isNotNull())
    micros = micros_between(ts("1970-01-01 00:00:00"), F.col("block_timestamp"))
    half_hour = 1_800_000_000
    spans = rows.select(signer().alias("signer"), micros.alias("_at")).groupBy(
        "signer", F.floor(F.col("_at") / half_hour).alias("_slot")).agg(F.min("_at").alias("_from"), F.max("_at").alias("_to"))
    in_time = Window.partitionBy("signer").orderBy("_slot")
    opens = F.coalesce(F.col("_from") - F.lag("_to").over(in_time) > half_hour, F.lit(True))
    numbered = spans.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(in_time))
    lengths = numbered.groupBy("signer", "_session").agg((F.max("_to") - F.min("_from")).alias("_length"))
    return lengths.groupBy("signer").agg(
        F.count(F.lit(1)).alias("sessions"), (F.percentile("_length", F.lit(0.5)) / 1_000_000).alias("median_session_seconds"))


SIGNER_SESSIONS_SQL = f"""
WITH a AS (SELECT lower(from_addr) AS signer, block_timestamp AS t FROM ({STORED_ACTIONS_SQL}) WHERE block_timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY signer ORDER BY t) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM a),
s AS (SELECT signer, t, sum(opens) OVER (PARTITION BY signer ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM g),
l AS (SELECT signer, n, epoch_us(max(t)) - epoch_us(min(t)) AS us FROM s GROUP BY 1, 2)
SELECT signer, count(*) AS sessions, median(us) / 1e6 AS median_session_seconds FROM l GROUP BY 1
"""
