"""Queries over the entity dimension: audits, build views and population rankings.

The dimension holds one row per entity (plus the odd stale copy, resolved by
:func:`~chainlens.operators.actions.latest_entities`). It grows with the number of entities, not
with the action log; joins to the small catalogs are broadcast by Spark when their measured size
allows (no hint, so a shuffle join takes over beyond the threshold), and every aggregate is a plain
partial/final ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.common import seconds_half_up, micros_between, ts
from chainlens.operators.actions import LATEST_ENTITIES_SQL, latest_entities

DIM_AS_OF = "2026-10-07 00:00:00"
STALE_BUILD_SECONDS = 129_600  # a build older than 36 hours is stale
# The twelve modifier columns of the dimension and the effect code each one totals.
MODIFIERS = {
    "strain_boost": "SB", "harvest_fertility_boost": "HFB", "harvest_intensity_boost": "HIB",
    "harvest_bounty_boost": "HBB", "rest_recovery_boost": "RMB", "cooldown_shift": "CS",
    "attack_threshold_shift": "ATS", "attack_threshold_ratio": "ATR", "attack_spoils_ratio": "ASR",
    "defense_threshold_shift": "DTS", "defense_threshold_ratio": "DTR", "defense_salvage_ratio": "DSR",
}
# Modifiers that may legitimately be negative.
SIGNED_MODIFIERS = ("strain_boost", "cooldown_shift", "attack_threshold_shift", "defense_threshold_shift")
# The four affinities an entity's body or hand may have.
AFFINITIES = ("NORMAL", "EERIE", "SCRAP", "INSECT")


def modifier_audit(entities: DataFrame) -> DataFrame:
    """Per modifier: populated, negative, min, max, all-zero, and negatives where none may be."""
    e = latest_entities(entities)
    # One pass: all twelve columns aggregate together; the result is unpivoted to 12 rows.
    aggs = []
    for c in MODIFIERS:
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"{c}__populated"), F.count_if(col < 0).alias(f"{c}__negative"),
            F.min(col).alias(f"{c}__min"), F.max(col).alias(f"{c}__max"),
            F.count_if(col != 0).alias(f"{c}__nonzero"),
        ]
    wide = e.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("modifier"),
            F.col(f"{c}__populated").alias("populated"),
            F.col(f"{c}__negative").alias("negative"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
            ((F.col(f"{c}__populated") > 0) & (F.col(f"{c}__nonzero") == 0)).alias("all_zero"),
            (F.lit(c not in SIGNED_MODIFIERS) & (F.col(f"{c}__negative") > 0)).alias("bad_negative"),
        )
        for c in MODIFIERS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


MODIFIER_AUDIT_SQL = f"WITH e AS ({LATEST_ENTITIES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS modifier, count({c}) AS populated, count(*) FILTER (WHERE {c} < 0) AS negative, "
    f"min({c}) AS min, max({c}) AS max, count({c}) > 0 AND count(*) FILTER (WHERE {c} <> 0) = 0 AS all_zero, "
    f"{'false' if c in SIGNED_MODIFIERS else 'true'} AND count(*) FILTER (WHERE {c} < 0) > 0 AS bad_negative FROM e"
    for c in MODIFIERS
)


def build_audit(entities: DataFrame) -> DataFrame:
    """Counts of suspicious builds: health below base, partial builds, points unequal to level."""
    e = latest_entities(entities)
    skills_null, equip_null = F.col("skills").isNull(), F.col("equipment").isNull()
    partial = (skills_null != equip_null) | (
        F.col("build_refreshed_ts").isNull() & (~skills_null | ~equip_null)
    )
    points = F.aggregate("skills", F.lit(0).cast("bigint"), lambda acc, s: acc + F.coalesce(s["points"], F.lit(0)))
    return e.agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("total_health") < F.col("base_health")).alias("health_below_base"),
        F.count_if(partial).alias("partial"),
        F.count_if(~skills_null & (points != F.col("level"))).alias("points_ne_level"),
    )


BUILD_AUDIT_SQL = f"""
WITH e AS ({LATEST_ENTITIES_SQL})
SELECT count(*) AS entities,
       count(*) FILTER (WHERE total_health < base_health) AS health_below_base,
       count(*) FILTER (WHERE (skills IS NULL) <> (equipment IS NULL)
                          OR (build_refreshed_ts IS NULL AND (skills IS NOT NULL OR equipment IS NOT NULL))) AS partial,
       count(*) FILTER (WHERE skills IS NOT NULL
                          AND coalesce(list_sum(list_transform(skills, lambda s: coalesce(s.points, 0))), 0) <> level) AS points_ne_level
FROM e
"""


def column_coverage(entities: DataFrame) -> DataFrame:
    """Non-NULL count and share (half up, 2 places) of every dimension column."""
    from chainlens.functions.common import pct_half_up

    e = latest_entities(entities)
    cols = e.columns
    wide = e.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in cols]))
    long = wide.select("__rows", stack.alias("r")).select("__rows", "r.column_name", "r.non_null")
    return long.select(
        "column_name", "non_null", pct_half_up(F.col("non_null"), F.col("__rows")).alias("pct")
    )


def _column_coverage_sql() -> str:
    from chainlens.sources.tables import SCHEMAS

    pct = "(floor((count({c}) * 20000 + count(*)) / (2 * count(*))) / 100)::DECIMAL(5,2)"
    parts = [f"SELECT '{c}' AS column_name, count({c}) AS non_null, {pct.format(c=c)} AS pct FROM e"
             for c in SCHEMAS["entities"].fieldNames()]
    return f"WITH e AS ({LATEST_ENTITIES_SQL})\n" + "\nUNION ALL\n".join(parts)


COLUMN_COVERAGE_SQL = _column_coverage_sql()


def affinity_crosstab(entities: DataFrame) -> DataFrame:
    """Body, hand and body-by-hand affinity counts, flagging values outside the expected four."""
    e = latest_entities(entities).select("body_affinity", "hand_affinity")
    # GROUPING SETS: one shuffle for the three groupings.
    g = e.groupingSets(
        [["body_affinity"], ["hand_affinity"], ["body_affinity", "hand_affinity"]],
        "body_affinity", "hand_affinity",
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 1, "body").when(F.col("gid") == 2, "hand").otherwise("both")

    def odd(c):
        return F.coalesce(F.col(c).isNotNull() & ~F.col(c).isin(*AFFINITIES), F.lit(False))

    return g.select(
        level.alias("level"), "body_affinity", "hand_affinity", "n",
        (odd("body_affinity") | odd("hand_affinity")).alias("unexpected"),
    )


AFFINITY_CROSSTAB_SQL = f"""
WITH e AS ({LATEST_ENTITIES_SQL}),
g AS (SELECT 'body' AS level, body_affinity, NULL::VARCHAR AS hand_affinity, count(*) AS n FROM e GROUP BY body_affinity
      UNION ALL SELECT 'hand', NULL, hand_affinity, count(*) FROM e GROUP BY hand_affinity
      UNION ALL SELECT 'both', body_affinity, hand_affinity, count(*) FROM e GROUP BY body_affinity, hand_affinity)
SELECT level, body_affinity, hand_affinity, n,
       coalesce(body_affinity NOT IN ('NORMAL','EERIE','SCRAP','INSECT'), false)
       OR coalesce(hand_affinity NOT IN ('NORMAL','EERIE','SCRAP','INSECT'), false) AS unexpected
FROM g
"""


def trait_dependency_check(entities: DataFrame) -> DataFrame:
    """Body traits seen with more than one body affinity."""
    e = latest_entities(entities).filter(F.col("body_affinity").isNotNull())
    return (
        e.groupBy("body").agg(
            F.countDistinct("body_affinity").alias("affinities"), F.count(F.lit(1)).alias("entities")
        ).filter(F.col("affinities") > 1)
    )


TRAIT_DEPENDENCY_CHECK_SQL = f"""
WITH e AS ({LATEST_ENTITIES_SQL})
SELECT body, count(DISTINCT body_affinity) AS affinities, count(*) AS entities FROM e
WHERE body_affinity IS NOT NULL GROUP BY body HAVING count(DISTINCT body_affinity) > 1
"""


def stat_histogram(entities: DataFrame, column: str = "total_health", width: int = 20) -> DataFrame:
    """Buckets of ``width`` over a stat column with count and mean, plus overall min, max, mean."""
    if width <= 0:
        raise ValueError("width must be positive")
    e = latest_entities(entities).filter(F.col(column).isNotNull()).select(F.col(column).cast("bigint").alias("v"))
    buckets = e.groupBy((F.floor(F.col("v") / width) * width).cast("bigint").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("_s"), F.min("v").alias("_mn"), F.max("v").alias("_mx")
    )
    # Overall figures come from the (small) bucket table, not a second pass over the rows.
    overall = buckets.agg(
        F.min("_mn").alias("overall_min"), F.max("_mx").alias("overall_max"),
        (F.sum("_s") / F.sum("n")).alias("overall_mean"),
    )
    return buckets.select(
        "bucket", "n", (F.col("_s") / F.col("n")).alias("mean"),
        *[overall.select(c).scalar().alias(c) for c in ("overall_min", "overall_max", "overall_mean")],
    )


STAT_HISTOGRAM_SQL = f"""
WITH e AS ({LATEST_ENTITIES_SQL}), v AS (SELECT total_health::BIGINT AS v FROM e WHERE total_health IS NOT NULL)
SELECT (floor(v / 20) * 20)::BIGINT AS bucket, count(*) AS n, avg(v) AS mean,
       (SELECT min(v) FROM v) AS overall_min, (SELECT max(v) FROM v) AS overall_max, (SELECT avg(v) FROM v) AS overall_mean
FROM v GROUP BY 1
"""


def affinity_split(entities: DataFrame) -> DataFrame:
    """Body and hand affinity from a two-element affinity list; NULL for any other length."""
    e = latest_entities(entities)
    two = F.size("affinities") == 2
    return e.select(
        "entity_id",
        F.when(two, F.get("affinities", 0)).alias("body_affinity"),
        F.when(two, F.get("affinities", 1)).alias("hand_affinity"),
    )


AFFINITY_SPLIT_SQL = f"""
WITH e AS ({LATEST_ENTITIES_SQL})
SELECT entity_id, CASE WHEN len(affinities) = 2 THEN affinities[1] END AS body_affinity,
       CASE WHEN len(affinities) = 2 THEN affinities[2] END AS hand_affinity FROM e
"""


def top_sustain_builds(entities: DataFrame, limit: int = 20) -> DataFrame:
    """Entities with the most negative strain modifier."""
    e = latest_entities(entities).filter(F.col("strain_boost").isNotNull())
    return e.select("entity_id", "name", "strain_boost").orderBy(F.asc("strain_boost"), F.asc("entity_id")).limit(limit)


TOP_SUSTAIN_BUILDS_SQL = f"""
WITH e AS ({LATEST_ENTITIES_SQL})
SELECT entity_id, name, strain_boost FROM e WHERE strain_boost IS NOT NULL
ORDER BY strain_boost, entity_id LIMIT 20
"""


def top_accounts(entities: DataFrame, limit: int = 20) -> DataFrame:
    """Accounts by number of entities owned, with the account's name."""
    e = latest_entities(entities).filter(F.col("account_id").isNotNull() & (F.col("account_id") != "0"))
    return (
        e.groupBy("account_id").agg(
            F.max("account_name").alias("account_name"), F.countDistinct("entity_id").alias("entities")
        )
        .orderBy(F.desc("entities"), F.asc("account_id")).limit(limit)
    )


TOP_ACCOUNTS_SQL = f"""
WITH e AS ({LATEST_ENTITIES_SQL})
SELECT account_id, max(account_name) AS account_name, count(DISTINCT entity_id) AS entities FROM e
WHERE account_id IS NOT NULL AND account_id <> '0' GROUP BY account_id ORDER BY entities DESC, account_id LIMIT 20
"""


# ---------------------------------------------------------------- build views


def _freshness(as_of: str):
    age_us = micros_between(F.col("build_refreshed_ts"), ts(as_of))
    return (
        seconds_half_up(F.col("build_refreshed_ts"), ts(as_of)).alias("freshness_seconds"),
        (age_us > F.lit(STALE_BUILD_SECONDS * 1_000_000)).alias("is_stale"),
    )


def equipment_view(entities: DataFrame, items: DataFrame, as_of: str = DIM_AS_OF) -> DataFrame:
    """One row per equipped item per entity with catalog fields, build age and staleness."""
    e = latest_entities(entities)
    worn = e.select(
        "entity_id", "entity_index", "name", "account_name", "account_id", "build_refreshed_ts",
        F.posexplode("equipment").alias("pos", "item_index"),
    )
    cat = items.select("item_index", "slot_type", F.col("name").alias("item_name"), F.col("effect").alias("item_effect"))
    fresh, stale = _freshness(as_of)
    return worn.join(cat, "item_index", "left").select(
        "entity_id", "entity_index", "name", "account_name", F.col("pos").cast("int").alias("pos"),
        "item_index", "slot_type", "item_name", "item_effect", fresh, stale, "account_id",
    )


EQUIPMENT_VIEW_COLUMNS = (
    "entity_id", "entity_index", "name", "account_name", "pos", "item_index", "slot_type", "item_name",
    "item_effect", "freshness_seconds", "is_stale",
)


def skills_view(entities: DataFrame, skills: DataFrame, as_of: str = DIM_AS_OF) -> DataFrame:
    """One row per invested skill per entity with catalog fields, build age and staleness."""
    e = latest_entities(entities)
    inv = e.select("entity_id", "build_refreshed_ts", F.posexplode("skills").alias("pos", "s")).select(
        "entity_id", "build_refreshed_ts", F.col("pos").cast("int").alias("pos"),
        F.col("s.index").alias("skill_index"), F.col("s.points").alias("points"),
    )
    cat = skills.select(
        "skill_index", F.col("name").alias("skill_name"), "tree", "tier", "effect", "value", "units"
    )
    fresh, stale = _freshness(as_of)
    return inv.join(cat, "skill_index", "left").select(
        "entity_id", "pos", "skill_index", "points", "skill_name", "tree", "tier", "effect", "value", "units",
        fresh, stale,
    )


def top_equipped(entities: DataFrame, items: DataFrame, limit: int = 5) -> DataFrame:
    """Most equipped items across the population."""
    e = latest_entities(entities).select(F.explode("equipment").alias("item_index"))
    counts = e.groupBy("item_index").agg(F.count(F.lit(1)).alias("equipped"))
    top = counts.orderBy(F.desc("equipped"), F.asc_nulls_last("item_index")).limit(limit)
    names = items.select("item_index", F.col("name").alias("item_name"))
    return top.join(names, "item_index", "left").select("item_index", "item_name", "equipped")


def equipment_summary(view: DataFrame) -> DataFrame:
    """Per slot (NULL for unresolved or slotless items): rows, stale, fresh and oldest age."""
    return view.groupBy("slot_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_stale")).alias("stale"),
        F.count_if(~F.col("is_stale")).alias("fresh"),
        F.max("freshness_seconds").alias("max_age"),
    )


def skill_tree_totals(view: DataFrame) -> DataFrame:
    """Points invested per tree and the number of entities investing in it."""
    return view.groupBy("tree").agg(
        F.sum("points").cast("bigint").alias("points"), F.countDistinct("entity_id").alias("entities")
    )


def roster_equipment(view: DataFrame, entities: DataFrame, account: str | None = None,
                     slot: str = "Creature_Pet_Slot") -> DataFrame:
    """One account's equipped items in one slot (default: the account owning most entities)."""
    rows = view.filter(F.col("slot_type") == slot)
    if account is None:
        e = latest_entities(entities).filter(F.col("account_id").isNotNull())
        pick = (
            e.groupBy("account_id").agg(F.countDistinct("entity_id").alias("n"))
            .orderBy(F.desc("n"), F.asc("account_id")).limit(1).select("account_id")
        )
        rows = rows.join(F.broadcast(pick), "account_id", "left_semi")
    else:
        rows = rows.filter(F.col("account_id") == account)
    return rows.select("entity_id", "pos", "item_index", "item_name")


def skill_loadout(view: DataFrame, entity: str | None = None) -> DataFrame:
    """One entity's skills ordered by tree, tier, index and position (default: most skill rows)."""
    from pyspark.sql import Window

    if entity is None:
        pick = (
            view.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("entity_id")).limit(1).select("entity_id")
        )
        rows = view.join(F.broadcast(pick), "entity_id", "left_semi")
    else:
        rows = view.filter(F.col("entity_id") == entity)
    order = [F.asc_nulls_last(c) for c in ("tree", "tier", "skill_index", "pos")]
    # One entity's skills: a handful of rows in a single window partition.
    return rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "skill_index", "skill_name", "tree", "tier", "points",
    )


# ---------------------------------------------------------------- DuckDB statements of the build views


def _view_sql(as_of: str = DIM_AS_OF) -> tuple[str, str]:
    from chainlens.operators.catalogs import ITEMS_LOAD_SQL, SKILLS_LOAD_SQL

    age = f"(epoch_us(TIMESTAMP '{as_of}') - epoch_us(build_refreshed_ts))"
    fresh = f"CAST(floor(({age} + 500000) / 1000000) AS BIGINT) AS freshness_seconds, {age} > {STALE_BUILD_SECONDS * 1_000_000} AS is_stale"
    equipment = f"""
WITH e AS ({LATEST_ENTITIES_SQL}), i AS ({ITEMS_LOAD_SQL}),
w AS (SELECT e.*, CAST(p - 1 AS INTEGER) AS pos, equipment[p] AS item_index
      FROM e, range(1, len(equipment) + 1) r(p) WHERE equipment IS NOT NULL)
SELECT w.entity_id, w.entity_index, w.name, w.account_name, w.pos, w.item_index, i.slot_type,
       i.name AS item_name, i.effect AS item_effect, {fresh}, w.account_id
FROM w LEFT JOIN i ON i.item_index = w.item_index
"""
    skills = f"""
WITH e AS ({LATEST_ENTITIES_SQL}), s AS ({SKILLS_LOAD_SQL}),
w AS (SELECT e.entity_id, e.build_refreshed_ts, CAST(p - 1 AS INTEGER) AS pos, skills[p]."index" AS skill_index,
             skills[p].points AS points
      FROM e, range(1, len(skills) + 1) r(p) WHERE skills IS NOT NULL)
SELECT w.entity_id, w.pos, w.skill_index, w.points, s.name AS skill_name, s.tree, s.tier, s.effect, s.value, s.units,
       {fresh}
FROM w LEFT JOIN s ON s.skill_index = w.skill_index
"""
    return equipment, skills


_EQUIPMENT_VIEW, SKILLS_VIEW_SQL = _view_sql()
EQUIPMENT_VIEW_SQL = f"SELECT {', '.join(EQUIPMENT_VIEW_COLUMNS)} FROM ({_EQUIPMENT_VIEW})"
EQUIPMENT_SUMMARY_SQL = f"""
SELECT slot_type, count(*) AS rows, count(*) FILTER (WHERE is_stale) AS stale,
       count(*) FILTER (WHERE NOT is_stale) AS fresh, max(freshness_seconds) AS max_age
FROM ({_EQUIPMENT_VIEW}) GROUP BY slot_type
"""
SKILL_TREE_TOTALS_SQL = f"""
SELECT tree, sum(points)::BIGINT AS points, count(DISTINCT entity_id) AS entities FROM ({SKILLS_VIEW_SQL}) GROUP BY tree
"""
ROSTER_EQUIPMENT_SQL = f"""
WITH v AS ({_EQUIPMENT_VIEW}), e AS ({LATEST_ENTITIES_SQL}),
a AS (SELECT account_id FROM e WHERE account_id IS NOT NULL GROUP BY 1
      ORDER BY count(DISTINCT entity_id) DESC, account_id LIMIT 1)
SELECT entity_id, pos, item_index, item_name FROM v
WHERE slot_type = 'Creature_Pet_Slot' AND account_id = (SELECT account_id FROM a)
"""
SKILL_LOADOUT_SQL = f"""
WITH v AS ({SKILLS_VIEW_SQL}),
p AS (SELECT entity_id FROM v GROUP BY 1 ORDER BY count(*) DESC, entity_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY tree NULLS LAST, tier NULLS LAST, skill_index NULLS LAST, pos NULLS LAST) AS INTEGER) AS rank,
       skill_index, skill_name, tree, tier, points FROM v WHERE entity_id = (SELECT entity_id FROM p)
"""


def _top_equipped_sql() -> str:
    from chainlens.operators.catalogs import ITEMS_LOAD_SQL

    return f"""
WITH e AS ({LATEST_ENTITIES_SQL}), i AS ({ITEMS_LOAD_SQL}),
c AS (SELECT x AS item_index, count(*) AS equipped FROM (SELECT unnest(equipment) AS x FROM e) GROUP BY 1
      ORDER BY equipped DESC, item_index NULLS LAST LIMIT 5)
SELECT c.item_index, i.name AS item_name, c.equipped FROM c LEFT JOIN i USING (item_index)
"""


TOP_EQUIPPED_SQL = _top_equipped_sql()
