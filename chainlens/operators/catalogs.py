"""Game catalogs (items, skills, nodes): cleaning, effect tables, profiles and reloads.

Catalog files are a few hundred rows and never grow with the action log, so every job here is
cheap. Joins to them carry no broadcast hint: Spark broadcasts them when their measured size is
under the broadcast threshold (AQE re-checks at run time) and falls back to a shuffle join
beyond it, so a catalog that grows unexpectedly cannot exhaust executor memory. The cleaning rules are the ones
the catalog files need: cells padded with tabs and line breaks, blank cells, non-numeric indices,
repeated indices (the later row in file order wins) and free text with quotes and Unicode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An equipment effect token: key, optional sign, number, optional '%' or 'P' suffix.
EFFECT_TOKEN = r"^([A-Za-z_]+)([+-]?)([0-9]+(?:\.[0-9]+)?)([%P]?)$"
# Effect keys of equipment that reach a modifier column, and the modifier each one feeds.
ITEM_EFFECT_KEYS = {
    "E_BOUNTY": "HBB", "E_HBB": "HBB", "E_HFB": "HFB", "E_HIB": "HIB", "E_DTS": "DTS",
    "E_DSR": "DSR", "E_ATS": "ATS", "E_ASR": "ASR", "RMB": "RMB",
}
# Effects whose values are stored unscaled; every other effect is kept in thousandths (skills)
# or tenths of a percent (equipment).
UNSCALED_EFFECTS = ("HIB", "CS")
FILE_ORDER = "_file_order"


class EmptyCatalogError(ValueError):
    """A catalog load or reload was given no rows; the stored catalog is left as it was."""


def clean_text(col: Column) -> Column:
    """Trim spaces, tabs and line breaks at both ends; an empty result is NULL."""
    trimmed = F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.when(trimmed != "", trimmed)


def strict_int(col: Column) -> Column:
    """An integer cell (already trimmed) as INT; NULL when it is not a whole number in range."""
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def with_file_order(raw: DataFrame) -> DataFrame:
    """Tag each row with its position in file order (stable for a given set of files)."""
    return raw.withColumn(FILE_ORDER, F.monotonically_increasing_id())


def _last_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the row that comes last in file order for each key (a catalog-sized window)."""
    w = Window.partitionBy(key).orderBy(F.desc(FILE_ORDER))
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", FILE_ORDER)


def require_rows(raw: DataFrame, what: str) -> None:
    if raw is None or raw.isEmpty():
        raise EmptyCatalogError(f"refusing to load an empty {what} catalog")


def _ordered(raw: DataFrame) -> DataFrame:
    return raw if FILE_ORDER in raw.columns else with_file_order(raw)


def items_load(raw: DataFrame) -> DataFrame:
    """Cleaned item catalog keyed by ``item_index``; ``slot_type`` only for ``*_Slot``/``*_slot``."""
    require_rows(raw, "item")
    t = {c: clean_text(F.col(c)) for c in ("index", "name", "type", "rarity", "for_slot", "effects", "description")}
    rows = _ordered(raw).select(
        strict_int(t["index"]).alias("item_index"),
        t["name"].alias("name"),
        t["type"].alias("type"),
        t["rarity"].alias("rarity"),
        F.when(t["for_slot"].rlike("_[Ss]lot$"), t["for_slot"]).alias("slot_type"),
        t["effects"].alias("effect"),
        t["description"].alias("description"),
        FILE_ORDER,
    ).filter(F.col("item_index").isNotNull() & F.col("name").isNotNull())
    return _last_per_key(rows, "item_index")


def skills_load(raw: DataFrame) -> DataFrame:
    """Cleaned skill catalog keyed by ``skill_index``; ``value`` stays text."""
    require_rows(raw, "skill")
    t = {c: clean_text(F.col(c)) for c in (
        "index", "name", "tree", "tier", "tree_req", "max_rank", "cost", "effect", "value", "units", "exclusion")}
    rows = _ordered(raw).select(
        strict_int(t["index"]).alias("skill_index"),
        t["name"].alias("name"),
        t["tree"].alias("tree"),
        strict_int(t["tier"]).alias("tier"),
        strict_int(t["tree_req"]).alias("tree_req"),
        strict_int(t["max_rank"]).alias("max_rank"),
        strict_int(t["cost"]).alias("cost"),
        t["effect"].alias("effect"),
        t["value"].alias("value"),
        t["units"].alias("units"),
        t["exclusion"].alias("exclusion"),
        FILE_ORDER,
    ).filter(F.col("skill_index").isNotNull() & F.col("name").isNotNull() & F.col("tree").isNotNull())
    return _last_per_key(rows, "skill_index")


def nodes_load(raw: DataFrame) -> DataFrame:
    """Cleaned node catalog keyed by ``node_index``; each node's room has the same index."""
    require_rows(raw, "node")
    t = {c: clean_text(F.col(c)) for c in (
        "index", "name", "status", "drops", "affinity", "level_limit", "yield_index", "scav_cost")}
    rows = _ordered(raw).select(
        strict_int(t["index"]).alias("node_index"),
        t["name"].alias("name"),
        t["status"].alias("status"),
        t["drops"].alias("drops"),
        t["affinity"].alias("affinity"),
        strict_int(t["level_limit"]).alias("level_limit"),
        strict_int(t["yield_index"]).alias("yield_index"),
        strict_int(t["scav_cost"]).alias("scav_cost"),
        FILE_ORDER,
    ).filter(F.col("node_index").isNotNull() & F.col("name").isNotNull())
    return _last_per_key(rows, "node_index").withColumn("room_index", F.col("node_index"))


def stamp_loaded(rows: DataFrame, loaded_ts: Column | None = None) -> DataFrame:
    """Add the ``loaded_ts`` a stored catalog version carries."""
    return rows.withColumn("loaded_ts", loaded_ts if loaded_ts is not None else F.localtimestamp())


# ---------------------------------------------------------------- effect tables


def skill_effect_table(skills: DataFrame) -> DataFrame:
    """Integer effect per skill point: HIB and CS as given, every other effect in thousandths."""
    value = F.col("value")
    num = F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("decimal(38,10)"))
    scaled = F.when(F.col("effect").isin(*UNSCALED_EFFECTS), num).otherwise(num * 1000)
    return skills.filter(num.isNotNull()).select(
        "skill_index", "effect", F.bround(scaled, 0).cast("bigint").alias("per_point")
    )


def item_effect_table(items: DataFrame) -> DataFrame:
    """Equipment effect strings to (item, token position, modifier, integer value) rows."""
    keys = F.create_map(*[x for k, v in ITEM_EFFECT_KEYS.items() for x in (F.lit(k), F.lit(v))])
    tokens = items.filter(F.col("type") == "Equipment").select(
        "item_index", F.posexplode(F.split(F.col("effect"), ",")).alias("pos", "token")
    )
    parts = tokens.select(
        "item_index", F.col("pos").cast("int").alias("pos"),
        F.regexp_replace("token", r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("token"),
    ).filter(F.col("token").rlike(EFFECT_TOKEN))
    key = F.regexp_extract("token", EFFECT_TOKEN, 1)
    sign = F.regexp_extract("token", EFFECT_TOKEN, 2)
    number = F.regexp_extract("token", EFFECT_TOKEN, 3).cast("decimal(38,10)")
    suffix = F.regexp_extract("token", EFFECT_TOKEN, 4)
    effect = keys[key]
    signed = F.when(sign == "-", -number).otherwise(number)
    scaled = F.when((suffix == "%") & ~effect.isin(*UNSCALED_EFFECTS), signed * 10).otherwise(signed)
    return parts.select(
        "item_index", "pos", effect.alias("effect"), F.bround(scaled, 0).cast("bigint").alias("value")
    ).filter(F.col("effect").isNotNull())


# ---------------------------------------------------------------- profiles and checks


def catalog_profile(items: DataFrame, skills: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows per value of the descriptive columns of the three cleaned catalogs."""
    parts = [
        ("items", "slot_type", items), ("items", "type", items),
        ("skills", "tree", skills), ("skills", "effect", skills),
        ("nodes", "status", nodes),
    ]
    out = None
    for catalog, dim, df in parts:
        one = df.groupBy(F.col(dim).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(catalog).alias("catalog"), F.lit(dim).alias("dimension"), "value", "rows"
        )
        out = one if out is None else out.unionByName(one)
    return out


def node_room_check(nodes: DataFrame, rooms: DataFrame) -> DataFrame:
    """Nodes lacking a room of the same index and name, and rooms lacking such a node.

    ``rooms`` has ``room_index`` and ``name``; a room known only by its index (``name`` NULL)
    matches a node of that index. Case and outer spaces of names don't count. Both sides are catalog-sized, so Spark broadcasts them by measured size.
    """
    n = nodes.select(F.col("node_index").alias("n_idx"), F.col("name").alias("n_name"))
    r = rooms.select(F.col("room_index").alias("r_idx"), F.col("name").alias("r_name")).distinct()
    same = (F.col("n_idx") == F.col("r_idx")) & (
        F.col("r_name").isNull() | (F.lower(F.trim("n_name")) == F.lower(F.trim("r_name"))))
    no_room = n.join(r, same, "left_anti").select(
        F.lit("node_without_room").alias("issue"), F.col("n_idx").alias("index"), F.col("n_name").alias("name"))
    no_node = r.join(n, same, "left_anti").select(
        F.lit("room_without_node").alias("issue"), F.col("r_idx").alias("index"), F.col("r_name").alias("name"))
    return no_room.unionByName(no_node)


def catalog_reload(current: DataFrame | None, incoming: DataFrame | None, mode: str, key: str = "item_index") -> DataFrame:
    """The catalog to store after a reload in ``replace``, ``upsert`` or ``load_if_empty`` mode.

    An empty or missing ``incoming`` is refused with :class:`EmptyCatalogError` and the stored
    catalog stays; in ``upsert`` the incoming rows win over stored rows with the same key.
    """
    if mode not in ("replace", "upsert", "load_if_empty"):
        raise ValueError(f"unknown reload mode {mode!r}")
    if incoming is None or incoming.isEmpty():
        raise EmptyCatalogError("refusing to reload a catalog from an empty input")
    if mode == "replace" or current is None:
        return incoming
    if mode == "upsert":
        kept = current.join(incoming.select(key), key, "left_anti")
        return incoming.unionByName(kept.select(*incoming.columns))
    return incoming if current.isEmpty() else current


# ---------------------------------------------------------------- DuckDB statements of the same rules

_TRIM = "nullif(regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '')"
_INT = "CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END"


def _trimmed(cols: tuple[str, ...]) -> str:
    return ", ".join(f'{_TRIM.format(c=chr(34) + c + chr(34))} AS "{c}"' for c in cols)


ITEMS_LOAD_SQL = f"""
WITH t AS (SELECT {_trimmed(("index", "name", "type", "rarity", "for_slot", "effects", "description"))},
                  row_number() OVER () AS fo FROM item_catalog)
SELECT {_INT.format(c='"index"')} AS item_index, name, type, rarity,
       CASE WHEN regexp_matches(for_slot, '_[Ss]lot$') THEN for_slot END AS slot_type,
       effects AS effect, description
FROM t WHERE {_INT.format(c='"index"')} IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_INT.format(c='"index"')} ORDER BY fo DESC) = 1
"""

SKILLS_LOAD_SQL = f"""
WITH t AS (SELECT {_trimmed(("index", "name", "tree", "tier", "tree_req", "max_rank", "cost", "effect", "value",
                             "units", "exclusion"))},
                  row_number() OVER () AS fo FROM skill_catalog)
SELECT {_INT.format(c='"index"')} AS skill_index, name, tree, {_INT.format(c="tier")} AS tier,
       {_INT.format(c="tree_req")} AS tree_req, {_INT.format(c="max_rank")} AS max_rank,
       {_INT.format(c="cost")} AS cost, effect, value, units, exclusion
FROM t WHERE {_INT.format(c='"index"')} IS NOT NULL AND name IS NOT NULL AND tree IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_INT.format(c='"index"')} ORDER BY fo DESC) = 1
"""

NODES_LOAD_SQL = f"""
WITH t AS (SELECT {_trimmed(("index", "name", "status", "drops", "affinity", "level_limit", "yield_index",
                             "scav_cost"))},
                  row_number() OVER () AS fo FROM node_catalog)
SELECT {_INT.format(c='"index"')} AS node_index, name, status, drops, affinity,
       {_INT.format(c="level_limit")} AS level_limit, {_INT.format(c="yield_index")} AS yield_index,
       {_INT.format(c="scav_cost")} AS scav_cost, {_INT.format(c='"index"')} AS room_index
FROM t WHERE {_INT.format(c='"index"')} IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_INT.format(c='"index"')} ORDER BY fo DESC) = 1
"""

SKILL_EFFECT_TABLE_SQL = f"""
WITH s AS ({SKILLS_LOAD_SQL})
SELECT skill_index, effect,
       CAST(round_even(CASE WHEN effect IN ('HIB', 'CS') THEN CAST(value AS DECIMAL(38,10))
                            ELSE CAST(value AS DECIMAL(38,10)) * 1000 END, 0) AS BIGINT) AS per_point
FROM s WHERE regexp_matches(value, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
"""

ITEM_EFFECT_TABLE_SQL = f"""
WITH i AS ({ITEMS_LOAD_SQL}),
tok AS (SELECT item_index, CAST(p - 1 AS INTEGER) AS pos,
               regexp_replace(string_split(effect, ',')[p], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS token
        FROM i, range(1, len(string_split(effect, ',')) + 1) r(p) WHERE type = 'Equipment'),
m AS (SELECT item_index, pos, regexp_extract(token, '{EFFECT_TOKEN}', 1) AS k,
             regexp_extract(token, '{EFFECT_TOKEN}', 2) AS sgn,
             CAST(regexp_extract(token, '{EFFECT_TOKEN}', 3) AS DECIMAL(38,10)) AS num,
             regexp_extract(token, '{EFFECT_TOKEN}', 4) AS sfx
      FROM tok WHERE regexp_matches(token, '{EFFECT_TOKEN}')),
e AS (SELECT *, CASE k WHEN 'E_BOUNTY' THEN 'HBB' WHEN 'E_HBB' THEN 'HBB' WHEN 'E_HFB' THEN 'HFB'
                       WHEN 'E_HIB' THEN 'HIB' WHEN 'E_DTS' THEN 'DTS' WHEN 'E_DSR' THEN 'DSR'
                       WHEN 'E_ATS' THEN 'ATS' WHEN 'E_ASR' THEN 'ASR' WHEN 'RMB' THEN 'RMB' END AS effect FROM m)
SELECT item_index, pos, effect,
       CAST(round_even(CASE WHEN sgn = '-' THEN -num ELSE num END
                       * CASE WHEN sfx = '%' AND effect NOT IN ('HIB', 'CS') THEN 10 ELSE 1 END, 0) AS BIGINT) AS value
FROM e WHERE effect IS NOT NULL
"""

CATALOG_PROFILE_SQL = f"""
WITH i AS ({ITEMS_LOAD_SQL}), s AS ({SKILLS_LOAD_SQL}), n AS ({NODES_LOAD_SQL})
SELECT 'items' AS catalog, 'slot_type' AS dimension, slot_type AS value, count(*) AS rows FROM i GROUP BY 3
UNION ALL SELECT 'items', 'type', type, count(*) FROM i GROUP BY 3
UNION ALL SELECT 'skills', 'tree', tree, count(*) FROM s GROUP BY 3
UNION ALL SELECT 'skills', 'effect', effect, count(*) FROM s GROUP BY 3
UNION ALL SELECT 'nodes', 'status', status, count(*) FROM n GROUP BY 3
"""
