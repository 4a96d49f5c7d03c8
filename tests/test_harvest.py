"""Harvest state: SQL comparisons, known location cases, and brute-force checks of as-of queries."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

import oracle
from chainlens.functions.common import ts
from chainlens.operators import catalogs as cat
from chainlens.operators import harvest as op
from chainlens.sources.tables import Tables


def _nodes(t):
    return cat.nodes_load(t.node_catalog)


CASES = {
    "liquidation_victims": (lambda t: op.liquidation_victims(t.actions), op.LIQUIDATION_VICTIMS_SQL),
    "harvest_end_events": (lambda t: op.harvest_end_events(t.actions), op.HARVEST_END_EVENTS_SQL),
    "current_location": (lambda t: op.current_location(t.actions, t.entities, _nodes(t)), op.CURRENT_LOCATION_SQL),
    "location_summary": (
        lambda t: op.location_summary(op.current_location(t.actions, t.entities, _nodes(t)), _nodes(t)),
        op.LOCATION_SUMMARY_SQL),
    "location_lookup": (
        lambda t: op.location_lookup(op.current_location(t.actions, t.entities, _nodes(t))), op.LOCATION_LOOKUP_SQL),
    "liquidation_pairs": (lambda t: op.liquidation_pairs(t.actions), op.LIQUIDATION_PAIRS_SQL),
    "net_of_tax": (lambda t: op.net_of_tax(t.actions), op.NET_OF_TAX_SQL),
    "metadata_promote": (lambda t: op.metadata_promote(t.actions), op.METADATA_PROMOTE_SQL),
    "stale_entities": (lambda t: op.stale_entities(t.actions, t.entities), op.STALE_ENTITIES_SQL),
    "harvest_stays": (lambda t: op.harvest_stays(t.actions), op.HARVEST_STAYS_SQL),
    "node_contention": (lambda t: op.node_contention(op.harvest_stays(t.actions)), op.NODE_CONTENTION_SQL),
    "liquidation_matrix": (lambda t: op.liquidation_matrix(op.liquidation_pairs(t.actions), t.entities),
                           op.LIQUIDATION_MATRIX_SQL),
    "entity_profile": (lambda t: op.entity_profile(t.actions, t.entities, _nodes(t)), op.ENTITY_PROFILE_SQL),
    "resting_location": (
        lambda t: op.resting_location(op.current_location(t.actions, t.entities, _nodes(t)), t.entities,
                                      t.account_reads, t.actions),
        op.RESTING_LOCATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, table_root, name):
    build, sql = CASES[name]
    oracle.assert_same(build(Tables(spark, table_root)), table_root, sql)


ACTION_DDL = (
    "id string, tx_hash string, sub_index int, block_number long, block_timestamp timestamp_ntz, tx_index int, "
    "action_type string, system_id string, from_addr string, entity_id string, target_entity_id string, "
    "node_id string, amount string, item_index long, harvest_id string, metadata_json string, status int, "
    "inserted_at timestamp_ntz"
)


def make_actions(spark, rows):
    """Made-up actions: (id, block, seconds before 2026-10-01, type, entity, node, amount, harvest, meta)."""
    import datetime as dt

    base = dt.datetime(2026, 10, 1)
    out = []
    for i, (aid, block, ago, kind, ent, node, amount, hid, meta) in enumerate(rows):
        t = base - dt.timedelta(seconds=ago)
        out.append((aid, aid.split(":")[0], int(aid.split(":")[1]), block, t, 0, kind, "system.x", "0xabc", ent, None,
                    node, amount, None, hid, json.dumps(meta or {}, sort_keys=True), 1, t))
    return spark.createDataFrame(out, ACTION_DDL)


def make_entities(spark, ids):
    from chainlens.sources.tables import SCHEMAS
    import datetime as dt

    schema = SCHEMAS["entities"]
    rows = []
    for e in ids:
        r = {f.name: None for f in schema.fields}
        r.update(entity_id=e, entity_index=1, first_seen_ts=dt.datetime(2026, 9, 1), last_refreshed_ts=dt.datetime(2026, 9, 30))
        rows.append(r)
    return spark.createDataFrame(rows, schema)


def test_location_cases(spark):
    nodes = spark.createDataFrame([(35, 35), (86, 86), (60, 60), (73, 73)], "node_index int, room_index int")
    acts = make_actions(spark, [
        ("a1:0", 1, 1800, "harvest_start", "1001", "35", None, "h1001", None),
        ("a2:0", 2, 300, "harvest_start", "1001", "86", None, "h1001", None),
        ("b1:0", 1, 1800, "harvest_start", "1002", "86", None, "h1002", None),
        ("b2:0", 2, 300, "harvest_collect", "1002", None, "5", "h1002", None),
        ("c1:0", 1, 1800, "harvest_start", "1003", "35", None, "h1003", None),
        ("c2:0", 2, 300, "harvest_stop", "1003", None, "5", "h1003", None),
        ("d1:0", 1, 7200, "harvest_start", "1004", "60", None, "h1004", None),
        ("f1:0", 1, 600, "move", "1006", "12", None, None, None),
        ("g1:0", 1, 1800, "harvest_start", "1007", "73", None, "h1007", None),
        ("g2:0", 3, 60, "harvest_liquidate", "1008", None, "9", "h1007", None),
        ("h1:0", 2, 300, "harvest_start", "1008", "35", None, "h1008", None),
        ("i1:0", 2, 300, "harvest_start", "1009", "35", None, "h1009", None),
        ("i2:0", 2, 300, "harvest_stop", "1009", None, None, "h1009", None),
        ("j1:0", 2, 1800, "harvest_collect", "1010", None, None, "h1010", None),
    ])
    ents = make_entities(spark, [str(x) for x in range(1001, 1011)])
    got = {r.entity_id: (r.currently_harvesting, r.current_node_id, r.last_harvest_node_id, r.is_stale)
           for r in op.current_location(acts, ents, nodes).collect()}
    assert got == {
        "1001": (True, "86", "86", False),
        "1002": (True, "86", "86", False),
        "1003": (False, None, "35", None),
        "1004": (True, "60", "60", True),
        "1005": (False, None, None, None),
        "1006": (False, None, None, None),
        "1007": (False, None, "73", None),
        "1008": (True, "35", "35", False),
        "1009": (False, None, "35", None),  # start and stop in the same second
        "1010": (True, None, None, False),  # collects only: harvesting on an unknown node, age exactly 1800 s
    }


def test_net_of_tax_examples(spark):
    acts = make_actions(spark, [
        ("s1:0", 1, 900, "harvest_start", "1", "5", None, "h1", {"tax_amt": "600"}),
        ("c1:0", 2, 800, "harvest_collect", "1", None, "1001", "h1", None),
        ("s2:0", 3, 700, "harvest_start", "1", "5", None, "h1", {"tax_amt": "10000"}),
        ("c2:0", 4, 600, "harvest_stop", "1", None, "2079", "h1", None),
        ("c3:0", 5, 500, "harvest_collect", "2", None, "635", "h2", None),
    ])
    got = {r.id: (r.tax_bp, int(r.net)) for r in op.net_of_tax(acts).collect()}
    assert got == {"c1:0": (600, 941), "c2:0": (10000, 0), "c3:0": (0, 635)}


def test_harvest_key_vector(spark):
    acts = make_actions(spark, [("x:0", 1, 10, "feed", "99", None, None, None, None)])
    got = {r.entity_id: r.harvest_id for r in op.harvest_key_map(acts).collect()}
    assert got == {"99": "3152713718116068291850846292363592282784675493090322616117034406623212915688"}


def test_keys_are_hashed_from_one_scan_of_distinct_entities(spark, tmp_path):
    # Made-up log: repeated entities, ids that are no uint256, and rows without an entity, type or key.
    big = str(2**256)
    acts = make_actions(spark, [
        ("a:0", 1, 10, "feed", "99", None, None, None, None), ("a:0", 1, 10, "feed", "99", None, None, None, None),
        ("b:0", 2, 10, "harvest_start", "99", None, None, "h1", None), ("c:0", 3, 10, "harvest_start", "odd", None, None, "h2", None),
        ("d:0", 4, 10, "harvest_stop", "odd", None, None, "h3", None), ("e:0", 5, 10, "harvest_start", None, None, None, "h4", None),
        ("f:0", 6, 10, None, big, None, None, "h5", None), ("g:0", 7, 10, "harvest_start", "odd", None, None, None, None),
    ])
    acts.write.parquet(f"{tmp_path}/log")
    keys = op.resolve_keys(op.harvest_key_map(spark.read.parquet(f"{tmp_path}/log"))).where("harvest_id is not null")
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" in plan[plan.rindex("ArrowEvalPython"):]
    hashed = "3152713718116068291850846292363592282784675493090322616117034406623212915688"
    assert sorted(map(tuple, op.harvest_key_map(acts).collect())) == [(hashed, "99"), ("h1", "99"), ("h2", "odd")]
    assert op.harvest_key_map(acts.limit(0)).collect() == []


def _stored(t):
    rows = {}
    for r in t.actions.collect():
        if r.id not in rows or r.inserted_at < rows[r.id].inserted_at:
            rows[r.id] = r
    return list(rows.values())


def test_entity_stitch_brute_force(spark, table_root):
    t = Tables(spark, table_root)
    km = {}
    for r in op.harvest_key_map(t.actions).collect():
        km.setdefault(r.harvest_id, []).append(r.entity_id)
    got = {r.id: (r.entity_id, r.stitched) for r in op.entity_stitch(t.actions).collect()}
    rows = _stored(t)
    assert len(got) == len(rows)
    for r in rows:
        ent, stitched = r.entity_id, False
        if ent is None and r.action_type in ("harvest_stop", "harvest_collect"):
            key = r.harvest_id or json.loads(r.metadata_json).get("harvest_id")
            if key in km:
                ent, stitched = min(km[key], key=int), True
        assert got[r.id] == (ent, stitched), r.id
    assert sum(1 for _, s in got.values() if s) > 0


def test_harvest_stays_brute_force(spark, table_root):
    t = Tables(spark, table_root)
    rows = sorted(_stored(t), key=lambda r: (r.block_number, r.tx_index, r.sub_index))

    def meta(r):
        return json.loads(r.metadata_json)

    open_stay, stays = {}, {}
    for r in rows:
        if r.action_type == "harvest_start" and r.harvest_id and not r.entity_id:
            open_stay.pop(r.harvest_id, None)
        elif r.action_type == "harvest_start" and r.harvest_id:
            open_stay[r.harvest_id] = r.id
            stays[r.id] = dict(entity=r.entity_id, node=r.node_id, collects=0, pay=None, end=None)
        elif r.action_type in ("harvest_collect", "harvest_stop", "harvest_liquidate"):
            key = r.harvest_id or meta(r).get("victim_harvest_id" if r.action_type == "harvest_liquidate" else "harvest_id")
            sid = open_stay.get(key)
            if sid is None:
                continue
            s = stays[sid]
            amt = int(r.amount) if r.amount is not None else None
            if r.action_type == "harvest_collect":
                s["collects"] += 1
                if amt is not None:
                    s["pay"] = (s["pay"] or 0) + amt
            elif s["end"] is None:
                s["end"] = ("stop" if r.action_type == "harvest_stop" else "liquidated", r.block_timestamp)
                if amt is not None:
                    s["pay"] = (s["pay"] or 0) + amt
    got = {r.start_id: r for r in op.harvest_stays(t.actions).collect()}
    assert set(got) == set(stays)
    for sid, s in stays.items():
        g = got[sid]
        assert (g.entity_id, g.node_id, g.collects) == (s["entity"], s["node"], s["collects"]), sid
        assert (int(g.payout) if g.payout is not None else None) == s["pay"], sid
        assert (g.end_kind, g.ended_at) == (s["end"] or (None, None)), sid


def test_start_without_entity_ends_the_stay_before(spark):
    actions = make_actions(spark, [
        ("0x1:0", 1, 900, "harvest_start", "7", "3", None, "h", None),
        ("0x2:0", 2, 800, "harvest_collect", "7", "3", "10", "h", None),
        ("0x3:0", 3, 700, "harvest_start", None, "3", None, "h", None),
        ("0x4:0", 4, 600, "harvest_stop", "7", "3", "99", "h", None),
        ("0x5:0", 5, 500, "harvest_start", "7", "4", None, "h", None),
        ("0x6:0", 6, 400, "harvest_stop", "7", "4", "5", "h", None),
    ])
    got = {r.start_id: (r.collects, r.payout, r.end_kind) for r in op.harvest_stays(actions).collect()}
    assert got == {"0x1:0": (1, 10, None), "0x5:0": (0, 5, "stop")}


def test_node_stay_stats_brute_force(spark, table_root):
    import math
    from decimal import Decimal

    stays = op.harvest_stays(Tables(spark, table_root).actions)
    got = {r.node_id: r for r in op.node_stay_stats(stays).collect()}
    by_node = {}
    for r in stays.collect():
        by_node.setdefault(r.node_id, []).append(r)
    assert set(got) == set(by_node)
    for node, rows in by_node.items():
        g = got[node]
        ended = [r for r in rows if r.ended_at is not None]
        lengths = sorted(math.floor((r.ended_at - r.started_at).total_seconds()) for r in ended)
        assert (g.stays, g.ended, g.liquidated) == (len(rows), len(ended), sum(r.end_kind == "liquidated" for r in rows))
        pays = [r.payout for r in ended if r.payout is not None]
        assert g.ended_payout == (sum(pays, Decimal(0)) if pays else None)
        for q, minutes in ((0.5, g.median_minutes), (0.75, g.p75_minutes)):
            if not lengths:
                assert minutes is None
                continue
            valid = {v // 60 for v in lengths
                     if sum(x < v for x in lengths) <= q * len(lengths) <= sum(x <= v for x in lengths)}
            assert minutes in valid, (node, q, minutes, valid)
        secs = sum(lengths)
        if secs > 0 and pays:
            want = (sum(pays, Decimal(0)) * 3600 / secs).quantize(Decimal("0.01"))
            assert abs(g.payout_per_hour - want) <= Decimal("0.01")


def test_stitching_a_store_twice_changes_nothing(spark):
    from chainlens.sinks import facts

    # Made-up log: a start, then a stop and a collect whose entity is missing, on two days.
    acts = make_actions(spark, [
        ("s:0", 1, 200_000, "harvest_start", "7", "3", None, "h7", None),
        ("c:0", 2, 100_000, "harvest_collect", None, None, "5", "h7", None),
        ("p:0", 3, 10, "harvest_stop", None, None, "9", None, {"harvest_id": "h7"}),
        ("o:0", 4, 5, "harvest_stop", None, None, "1", "h_unknown", None),
    ])
    base = facts.store_actions(spark, acts, "test-stitch-store")
    first = op.entity_stitch(facts.read_facts(spark, base)).filter("stitched").select("id", "entity_id")
    want = sorted((r.id, r.entity_id) for r in first.collect())
    assert want == [("c:0", "7"), ("p:0", "7")]
    report = facts.update_facts(spark, base, first, ["entity_id"])
    assert report["rows_updated"] == 2 and report["dates_rewritten"] == 2
    stored = {r.id: r.entity_id for r in facts.read_facts(spark, base).collect()}
    assert stored == {"s:0": "7", "c:0": "7", "p:0": "7", "o:0": None}
    again = op.entity_stitch(facts.read_facts(spark, base)).filter("stitched").select("id", "entity_id")
    assert facts.update_facts(spark, base, again, ["entity_id"]) == {"rows_updated": 0, "dates_rewritten": 0, "dates": []}


def test_an_update_leaves_rows_alone_that_it_is_not_for(spark):
    from chainlens.sinks import facts

    # Made-up log: a stop that lacks its entity, a stop that has one, and a start, all on one day.
    acts = make_actions(spark, [
        ("a:0", 1, 30, "harvest_stop", None, None, "1", "h7", None),
        ("b:0", 2, 20, "harvest_stop", "8", None, "2", "h8", None),
        ("c:0", 3, 10, "harvest_start", None, "3", None, "h9", None),
    ])
    base = facts.store_actions(spark, acts, "test-update-among")
    new = spark.createDataFrame([("a:0", "7"), ("b:0", "7"), ("c:0", "7")], "id string, entity_id string")
    assert facts.update_facts(spark, base, new, ["entity_id"], among=op.lacks_entity())["rows_updated"] == 1
    assert sorted((r.id, r.entity_id, r.harvest_id) for r in facts.read_facts(spark, base).collect()) == [
        ("a:0", "7", "h7"), ("b:0", "8", "h8"), ("c:0", None, "h9")]


def test_build_yield_bands_add_up(spark, table_root):
    from decimal import Decimal

    from chainlens.operators.actions import latest_entities
    from chainlens.operators.dimension import MODIFIERS

    t = Tables(spark, table_root)
    stays = op.harvest_stays(t.actions)
    got = op.build_yield(stays, t.entities).collect()
    dim = latest_entities(t.entities).collect()
    ended = {}
    for r in stays.filter(F.col("ended_at").isNotNull()).collect():
        n, pay = ended.get(r.entity_id, (0, Decimal(0)))
        ended[r.entity_id] = (n + 1, pay + (r.payout or 0))
    for m in MODIFIERS:
        bands = sorted((r for r in got if r.modifier == m), key=lambda r: r.quartile)
        valued = [e for e in dim if e[m] is not None]
        assert sum(b.entities for b in bands) == len(valued)
        assert sum(b.stays for b in bands) == sum(ended.get(e.entity_id, (0, 0))[0] for e in valued)
        pays = [b.payout for b in bands if b.payout is not None]
        assert sum(pays, Decimal(0)) == sum((ended.get(e.entity_id, (0, Decimal(0)))[1] for e in valued), Decimal(0))
        for lower, upper in zip(bands, bands[1:]):
            assert lower.quartile < upper.quartile and lower.max_value < upper.min_value


def test_roster_location(spark, table_root):
    from chainlens.plans import harvest as plans

    everyone = plans.roster_location(spark, table_root)
    oracle.assert_same(everyone, table_root, op.ROSTER_LOCATION_SQL)
    rows = {r.entity_id: r for r in everyone.collect()}
    some = sorted(rows)[:5]
    assert {r.entity_id: r for r in plans.roster_location(spark, table_root, [*some, some[0], "nobody"]).collect()} == {e: rows[e] for e in some}


def test_long_ids_are_not_shuffle_keys(spark, sf001):
    """Stays are matched and put together by short fingerprints."""
    stays = op.harvest_stays(Tables(spark, sf001).log)
    keys = set(re.findall(r"hashpartitioning\((\w+)#", stays._jdf.queryExecution().executedPlan().toString()))
    assert keys and "start_id" not in keys


def test_picked_liquidations_keep_their_victims(spark, table_root):
    actions = Tables(spark, table_root).actions
    picked = F.col("block_timestamp") > ts("2026-09-20 00:00:00")
    want = sorted(map(repr, op.liquidation_pairs(actions).where(picked).collect()))
    assert want == sorted(map(repr, op.liquidation_pairs(actions, picked).collect()))


def test_an_update_read_from_the_table_needs_no_lookup(spark):
    from chainlens.sinks import facts

    # Made-up log: two stops that lack their entity, and one row without an id.
    acts = make_actions(spark, [
        ("a:0", 1, 200_000, "harvest_stop", None, None, "1", "h7", None), ("b:0", 2, 20, "harvest_stop", None, None, "2", "h8", None),
        ("none:0", 3, 10, "harvest_stop", None, None, "3", "h9", None),
    ]).withColumn("id", F.nullif("id", F.lit("none:0")))
    reports, tables = [], []
    for known in (False, True):
        base = facts.store_actions(spark, acts, "test-update-stored")
        new = facts.read_facts(spark, base).where("amount <> 2").select("id", facts.DATE, F.lit("7").alias("entity_id"))
        reports.append(facts.update_facts(spark, base, new, ["entity_id"], all_stored=known))
        tables.append(sorted((r.amount, r.entity_id) for r in facts.read_facts(spark, base).collect()))
    assert reports[0] == reports[1] and reports[0]["rows_updated"] == 1
    assert tables[0] == tables[1] == [("1", "7"), ("2", None), ("3", None)]
