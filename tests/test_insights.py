"""Nodes, accounts, gaps and gas: queries that combine several parts of the library."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import oracle
from chainlens.operators import accounts, gaps, nodes
from chainlens.operators.repair import repair_log
from chainlens.plans import decode, entities, harvest
from chainlens.sources.tables import SCHEMAS, Tables


@pytest.mark.parametrize(("query", "sql"), [
    (harvest.predator_scan, nodes.PREDATOR_SCAN_SQL), (harvest.node_rotation, nodes.NODE_ROTATION_SQL),
    (decode.fetch_worklist, gaps.FETCH_WORKLIST_SQL),
])
def test_matches_sql(spark, table_root, query, sql):
    oracle.assert_same(query(spark, table_root), table_root, sql)


def test_missing_blocks_across_ranges(spark):
    numbers = [5, 6, 9, 99_999, 100_000, 100_002, 350_000, 350_000]
    blocks = spark.createDataFrame([(n, 0, []) for n in numbers], SCHEMAS["blocks"])
    assert sorted(map(tuple, gaps.missing_blocks(blocks).collect())) == [(7, 8), (10, 99_998), (100_001, 100_001), (100_003, 349_999)]
    assert gaps.missing_blocks(blocks.limit(0)).collect() == []


def test_gas_efficiency_adds_up(spark, table_root):
    t = Tables(spark, table_root)
    log = repair_log(t.actions, t.receipts, decode.WORLD_ADDRESS).collect()
    gas = {r.transactionHash: r.gasUsed for r in t.receipts.collect() if r.gasUsed}
    sizes = Counter(r.tx_hash for r in log)
    used, paid = defaultdict(float), defaultdict(int)
    for r in log:
        if r.entity_id is not None and r.tx_hash in gas:
            used[r.entity_id] += gas[r.tx_hash] / sizes[r.tx_hash]
            if r.action_type in ("harvest_collect", "harvest_stop", "harvest_liquidate") and r.amount is not None:
                paid[r.entity_id] += int(r.amount)
    stats = {}
    for r in sorted(t.entities.collect(), key=lambda r: r.last_refreshed_ts):
        stats[r.entity_id] = [r.base_health, r.base_power, r.base_harmony, r.base_violence]
    want = defaultdict(lambda: [0, 0.0, 0])
    for e, g in used.items():
        group = want[tuple(None if v is None else v // 20 * 20 for v in stats.get(e, [None] * 4))]
        group[0], group[1], group[2] = group[0] + 1, group[1] + g, group[2] + paid[e]
    got = {tuple(r)[:4]: r for r in decode.gas_efficiency(spark, table_root).collect()}
    assert got.keys() == want.keys()
    for key, (n, g, pay) in want.items():
        assert (got[key].entities, int(got[key].payout)) == (n, pay)
        assert got[key].gas == pytest.approx(g) and got[key].payout_per_gas == pytest.approx(pay / g)
