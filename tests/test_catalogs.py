"""Catalog cleaning, effect tables and dimension queries against DuckDB statements and known cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from chainlens.operators import catalogs as cat
from chainlens.operators import dimension as dim
from chainlens.session import scratch_path
from chainlens.sinks.catalogs import reload_stored_catalog
from chainlens.sinks.versions import complete_versions
from chainlens.sources.tables import Tables, read_catalog_csv


def _items(t):
    return cat.items_load(t.item_catalog)


def _skills(t):
    return cat.skills_load(t.skill_catalog)


CASES = {
    "items_load": (lambda t: _items(t), cat.ITEMS_LOAD_SQL),
    "skills_load": (lambda t: _skills(t), cat.SKILLS_LOAD_SQL),
    "nodes_load": (lambda t: cat.nodes_load(t.node_catalog), cat.NODES_LOAD_SQL),
    "skill_effect_table": (lambda t: cat.skill_effect_table(_skills(t)), cat.SKILL_EFFECT_TABLE_SQL),
    "item_effect_table": (lambda t: cat.item_effect_table(_items(t)), cat.ITEM_EFFECT_TABLE_SQL),
    "catalog_profile": (
        lambda t: cat.catalog_profile(_items(t), _skills(t), cat.nodes_load(t.node_catalog)), cat.CATALOG_PROFILE_SQL),
    "modifier_audit": (lambda t: dim.modifier_audit(t.entities), dim.MODIFIER_AUDIT_SQL),
    "column_coverage": (lambda t: dim.column_coverage(t.entities), dim.COLUMN_COVERAGE_SQL),
    "build_audit": (lambda t: dim.build_audit(t.entities), dim.BUILD_AUDIT_SQL),
    "affinity_crosstab": (lambda t: dim.affinity_crosstab(t.entities), dim.AFFINITY_CROSSTAB_SQL),
    "trait_dependency_check": (lambda t: dim.trait_dependency_check(t.entities), dim.TRAIT_DEPENDENCY_CHECK_SQL),
    "stat_histogram": (lambda t: dim.stat_histogram(t.entities), dim.STAT_HISTOGRAM_SQL),
    "affinity_split": (lambda t: dim.affinity_split(t.entities), dim.AFFINITY_SPLIT_SQL),
    "top_sustain_builds": (lambda t: dim.top_sustain_builds(t.entities), dim.TOP_SUSTAIN_BUILDS_SQL),
    "top_accounts": (lambda t: dim.top_accounts(t.entities), dim.TOP_ACCOUNTS_SQL),
    "top_equipped": (lambda t: dim.top_equipped(t.entities, _items(t)), dim.TOP_EQUIPPED_SQL),
    "equipment_view": (
        lambda t: dim.equipment_view(t.entities, _items(t)).select(*dim.EQUIPMENT_VIEW_COLUMNS), dim.EQUIPMENT_VIEW_SQL),
    "skills_view": (lambda t: dim.skills_view(t.entities, _skills(t)), dim.SKILLS_VIEW_SQL),
    "equipment_summary": (
        lambda t: dim.equipment_summary(dim.equipment_view(t.entities, _items(t))), dim.EQUIPMENT_SUMMARY_SQL),
    "skill_tree_totals": (
        lambda t: dim.skill_tree_totals(dim.skills_view(t.entities, _skills(t))), dim.SKILL_TREE_TOTALS_SQL),
    "roster_equipment": (
        lambda t: dim.roster_equipment(dim.equipment_view(t.entities, _items(t)), t.entities), dim.ROSTER_EQUIPMENT_SQL),
    "skill_loadout": (lambda t: dim.skill_loadout(dim.skills_view(t.entities, _skills(t))), dim.SKILL_LOADOUT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, table_root, name):
    build, sql = CASES[name]
    oracle.assert_same(build(Tables(spark, table_root)), table_root, sql)


def test_column_coverage_counts_every_column(spark, table_root):
    t = Tables(spark, table_root)
    got = {r.column_name: (r.non_null, float(r.pct)) for r in dim.column_coverage(t.entities).collect()}
    latest = [r.asDict() for r in dim.latest_entities(t.entities).collect()]
    assert set(got) == set(t.entities.columns)
    for col, (non_null, pct) in got.items():
        want = sum(1 for r in latest if r[col] is not None)
        assert non_null == want
        assert abs(pct - round(100 * want / len(latest) + 1e-9, 2)) < 0.006


def _raw_items(spark, rows):
    cols = ["index", "name", "type", "rarity", "for_slot", "flags", "effects", "requirements", "status", "description"]
    return spark.createDataFrame([dict(zip(cols, r + (None,) * (len(cols) - len(r)))) for r in rows],
                                 ", ".join(f"`{c}` string" for c in cols))


def test_item_cleaning_and_effects(spark):
    # Made-up catalog rows: padding, a bad index, a blank name, a repeated index and a slot suffix.
    raw = _raw_items(spark, [
        (" 1\t", " Band ", "Equipment", "Rare", "Pet_Slot", None, "E_ASR+6%, E_HIB+15P,junk, E_HEALTH+30"),
        ("abc", "Bad", "Equipment"),
        ("2", "  ", "Equipment"),
        ("3", "Old", "Equipment", None, "Body_slot", None, "RMB+15%"),
        ("3", "New", "Equipment", None, "Body_SLOT", None, "E_DTS-2.5%,E_BOUNTY+3"),
        ("4", "Food", "Food", None, "Creature", None, "E_HBB+10"),
    ])
    items = {r.item_index: r for r in cat.items_load(raw).collect()}
    assert sorted(items) == [1, 3, 4]
    assert items[1].name == "Band" and items[1].slot_type == "Pet_Slot"
    assert items[3].name == "New" and items[3].slot_type is None
    fx = sorted((r.item_index, r.pos, r.effect, r.value) for r in cat.item_effect_table(cat.items_load(raw)).collect())
    assert fx == [(1, 0, "ASR", 60), (1, 1, "HIB", 15), (3, 0, "DTS", -25), (3, 1, "HBB", 3)]


def test_empty_catalog_is_refused(spark):
    empty = _raw_items(spark, []).limit(0)
    with pytest.raises(cat.EmptyCatalogError):
        cat.items_load(empty)
    current = cat.items_load(_raw_items(spark, [("1", "A")]))
    with pytest.raises(cat.EmptyCatalogError):
        cat.catalog_reload(current, None, "replace")


def test_reload_modes(spark):
    current = cat.items_load(_raw_items(spark, [("1", "A"), ("2", "B")]))
    incoming = cat.items_load(_raw_items(spark, [("2", "B2"), ("3", "C")]))

    def names(df):
        return sorted((r.item_index, r.name) for r in df.collect())

    assert names(cat.catalog_reload(current, incoming, "replace")) == [(2, "B2"), (3, "C")]
    assert names(cat.catalog_reload(current, incoming, "upsert")) == [(1, "A"), (2, "B2"), (3, "C")]
    assert names(cat.catalog_reload(current, incoming, "load_if_empty")) == [(1, "A"), (2, "B")]
    assert names(cat.catalog_reload(current.limit(0), incoming, "load_if_empty")) == [(2, "B2"), (3, "C")]


def test_reload_stored_catalog_writes_a_stamped_version(spark):
    base = scratch_path(spark, "test-catalog")
    first = cat.items_load(_raw_items(spark, [("1", "A"), ("2", "B")]))
    stored = reload_stored_catalog(spark, base, first, "load_if_empty")
    assert sorted((r.item_index, r.name) for r in stored.collect()) == [(1, "A"), (2, "B")]
    assert "loaded_ts" in stored.columns
    incoming = cat.items_load(_raw_items(spark, [("2", "B2"), ("3", "C")]))
    stored = reload_stored_catalog(spark, base, incoming, "upsert")
    assert sorted((r.item_index, r.name) for r in stored.collect()) == [(1, "A"), (2, "B2"), (3, "C")]
    assert complete_versions(spark, base) == [1, 2]
    with pytest.raises(cat.EmptyCatalogError):
        reload_stored_catalog(spark, base, incoming.limit(0), "replace")
    assert complete_versions(spark, base) == [1, 2]


def test_skill_effect_rounding(spark):
    cols = ["bom_col", "index", "name", "tree", "tier", "tree_req", "max_rank", "cost", "effect", "value", "units",
            "exclusion", "description"]
    # Made-up skills: thousandths for ratios, HIB and CS unscaled, half-even rounding, a bad value.
    rows = [(None, "1", "a", "T", "1", None, None, None, "SB", "-0.025", None, None, None),
            (None, "2", "b", "T", "1", None, None, None, "HIB", "2.5", None, None, None),
            (None, "3", "c", "T", "1", None, None, None, "CS", "-50", None, None, None),
            (None, "4", "d", "T", "1", None, None, None, "DTS", "0.0005", None, None, None),
            (None, "5", "e", "T", "1", None, None, None, "DTS", "fifteen", None, None, None)]
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    got = {r.skill_index: r.per_point for r in cat.skill_effect_table(cat.skills_load(raw)).collect()}
    assert got == {1: -25, 2: 2, 3: -50, 4: 0}


def test_equipment_view_staleness(spark):
    # Made-up dimension rows: builds 40 h and 1 h old, an empty build and a missing one.
    ent = spark.createDataFrame(
        [("a", [30011], "2026-10-05 08:00:00"), ("b", [30031, 99], "2026-10-06 23:00:00"),
         ("c", [], "2026-10-06 23:00:00"), ("d", None, None)],
        "entity_id string, equipment array<int>, b string",
    ).select(
        "entity_id", F.lit(1).alias("entity_index"), F.lit("n").alias("name"), F.lit(None).cast("string").alias("account_name"),
        F.lit("7").alias("account_id"), "equipment", F.col("b").cast("timestamp_ntz").alias("build_refreshed_ts"),
        F.lit("2026-10-06 00:00:00").cast("timestamp_ntz").alias("last_refreshed_ts"),
        F.lit(None).cast("timestamp_ntz").alias("first_seen_ts"),
    )
    items = _raw_items(spark, [("30011", "Hat", "Equipment", None, "Head_Slot"), ("30031", "Boot", "Equipment")])
    rows = sorted((r.entity_id, r.pos, r.item_name, r.is_stale, r.freshness_seconds)
                  for r in dim.equipment_view(ent, cat.items_load(items)).collect())
    assert rows == [("a", 0, "Hat", True, 144000), ("b", 0, "Boot", False, 3600), ("b", 1, None, False, 3600)]


def test_catalog_csv_reader_keeps_quotes_tabs_and_line_breaks(spark):
    import os

    folder = scratch_path(spark, "test-csv")
    os.makedirs(folder)
    # Made-up item rows: a quoted comma list, doubled quotes, a padded index, a blank name,
    # a description spanning two lines, and a later row repeating index 2.
    text = (
        'Index,Name,Type,Rarity,For,Flags,Effects,Requirements,Status,Description\n'
        '1,Shell,Equipment,Common,Body_Slot,,"E_DTS+6%,RMB+15%",,In Game,"A ""hard"" shell"\n'
        '\t2 ,Claw,Equipment,Rare,Hand_Slot,,E_HIB+15P,,In Game,"Line one\nline two"\n'
        'x,Bad,Equipment,,,,,,,\n'
        '3,,Equipment,,,,,,,\n'
        '2,Claw II,Equipment,Rare,Hand_Slot,,E_HIB+20P,,In Game,later row wins\n'
    )
    with open(os.path.join(folder, "items.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    raw = read_catalog_csv(spark, folder, "item_catalog")
    assert raw.count() == 5
    got = {r.item_index: (r.name, r.slot_type, r.effect, r.description) for r in cat.items_load(raw).collect()}
    assert got == {
        1: ("Shell", "Body_Slot", "E_DTS+6%,RMB+15%", 'A "hard" shell'),
        2: ("Claw II", "Hand_Slot", "E_HIB+20P", "later row wins"),
    }
    with pytest.raises(ValueError):
        read_catalog_csv(spark, folder, "actions")


def test_nodes_and_rooms_match_by_index_and_name(spark):
    # Made-up places: one matches but for case and spaces, one was renamed, one room has no node.
    nodes = spark.createDataFrame([(1, "Misty Pond"), (2, "Old Gate"), (3, "Cave")], "node_index int, name string")
    rooms = spark.createDataFrame([(1, " MISTY POND"), (2, "New Gate"), (2, "New Gate"), (3, None), (4, "Attic")],
                                  "room_index bigint, name string")
    from chainlens.operators.catalogs import node_room_check

    assert sorted(tuple(r) for r in node_room_check(nodes, rooms).collect()) == [
        ("node_without_room", 2, "Old Gate"), ("room_without_node", 2, "New Gate"), ("room_without_node", 4, "Attic")]
