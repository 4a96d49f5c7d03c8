"""Registry, chain scans, ABI selectors and dispatch: SQL comparisons, hash vectors and known cases."""

from __future__ import annotations

import hashlib
import os

import pytest

import oracle
from chainlens.functions.keccak import SHA3_PAD, keccak256, keccak256_many
from chainlens.operators import registry as op
from chainlens.sources.tables import Tables


def _split(t):
    return op.split_probes(t.registry_probes)


CASES = {
    "deployment_history": (lambda t: op.deployment_history(t.registry_probes), op.DEPLOYMENT_HISTORY_SQL),
    "deployment_merge": (
        lambda t: op.deployment_merge(op.deployment_history(_split(t)[0]), op.deployment_history(_split(t)[1])),
        op.DEPLOYMENT_MERGE_SQL),
    "current_deployment": (lambda t: op.current_deployment(op.deployment_history(t.registry_probes)), op.CURRENT_DEPLOYMENT_SQL),
    "new_deployments": (
        lambda t: op.new_deployments(op.deployment_history(_split(t)[0]), op.deployment_history(_split(t)[1])),
        op.NEW_DEPLOYMENTS_SQL),
    "registry_snapshot": (lambda t: op.registry_snapshot(op.deployment_history(t.registry_probes)), op.REGISTRY_SNAPSHOT_SQL),
    "block_range_scan": (lambda t: op.block_range_scan(t.blocks), op.BLOCK_RANGE_SCAN_SQL),
    "receipt_log_scan": (lambda t: op.receipt_log_scan(t.receipts), op.RECEIPT_LOG_SCAN_SQL),
    "contract_match": (
        lambda t: op.contract_match(t.blocks, t.registry_probes).selectExpr("hash AS tx_hash", "block_number", "to_addr", "system_id"),
        op.CONTRACT_MATCH_SQL),
    "receipt_enrich": (
        lambda t: op.receipt_enrich(op.contract_match(t.blocks, t.registry_probes), t.receipts).selectExpr(
            "hash AS tx_hash", "status", "gas_used", "has_receipt"), op.RECEIPT_ENRICH_SQL),
    "gas_costs": (lambda t: op.gas_costs(op.raw_tx_build(t.blocks, t.receipts, t.registry_probes)), op.GAS_COSTS_SQL),
    "raw_tx_build": (lambda t: op.raw_tx_build(t.blocks, t.receipts, t.registry_probes), op.RAW_TX_BUILD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, table_root, name):
    build, sql = CASES[name]
    oracle.assert_same(build(Tables(spark, table_root)), table_root, sql)


def test_keccak_permutation_against_sha3():
    msgs = [os.urandom(n) for n in (0, 1, 55, 135, 136, 137, 300, 1000)]
    assert keccak256_many(msgs, pad=SHA3_PAD) == [hashlib.sha3_256(m).digest() for m in msgs]


@pytest.mark.parametrize("text,prefix", [
    ("ComponentValueSet(uint256,address,uint256,bytes)", "6ac31c38682e0128240cf68316d7ae751020d8f74c614e2a30278afcec8a6073"),
    ("execute(bytes)", "09c5eabe"),
    ("executeTyped(uint32)", "09c90324"),
    ("executeTyped(uint256,uint256)", "915657fb"),
    ("executeBatched(uint256[])", "01929a9f"),
    ("executeBatchedAllowFailure(uint256[])", "b0fa4458"),
])
def test_keccak_vectors(text, prefix):
    assert keccak256(text.encode()).hex().startswith(prefix)


def test_component_id_vector():
    got = int.from_bytes(keccak256(b"component.value"), "big")
    assert got == 80678919686888423251211770875952264544944593537285580074425903087691541684961


def _probes(spark, rows):
    return spark.createDataFrame(rows, "block_number long, system_rank int, system_id string, abi_name string, addresses array<string>")


def test_redeploy_intervals(spark):
    # Made-up probes: one system moves a -> b -> c; another stays; a third claims b at a lower rank.
    rows = []
    for block, addr in ((1000, "0xA"), (2000, "0xb"), (3000, "0xB"), (4000, "0xc")):
        rows.append((block, 0, "system.x", "X", [addr]))
        rows.append((block, 1, "system.y", "Y", ["0xs", "0xextra"]))
    rows.append((None, 2, "system.z", "Z", ["0xb"]))
    rows.append((None, 0, "system.x", "X", ["0xc"]))
    rows.append((None, 3, "system.w", "W", []))
    h = {(r.system_id, r.address): (r.first_seen_block, r.last_seen_block, r.probes)
         for r in op.deployment_history(_probes(spark, rows)).collect()}
    assert h == {
        ("system.x", "0xa"): (1000, 1000, 1), ("system.x", "0xb"): (2000, 3000, 2), ("system.x", "0xc"): (4000, 4000, 2),
        ("system.y", "0xs"): (1000, 4000, 4), ("system.z", "0xb"): (None, None, 1),
    }
    cur = {r.system_id: r.address for r in op.current_deployment(op.deployment_history(_probes(spark, rows))).collect()}
    assert cur == {"system.x": "0xc", "system.y": "0xs", "system.z": "0xb"}


def test_merge_widens(spark):
    stored = spark.createDataFrame([("s", "0xa", 1000, 2000)], "system_id string, address string, first_seen_block long, last_seen_block long")
    incoming = spark.createDataFrame([("s", "0xa", 1500, 1500), ("s", "0xb", None, None)], stored.schema)
    got = {(r.address): (r.first_seen_block, r.last_seen_block, r.is_new)
           for r in op.deployment_merge(stored, incoming).collect()}
    assert got == {"0xa": (1000, 2000, False), "0xb": (None, None, True)}


def test_landed_json_reads_like_parquet(spark, sf001):
    from chainlens.session import scratch_path
    from chainlens.sources.tables import read_landed_json

    t = Tables(spark, sf001)
    folder = scratch_path(spark, "test-landed-json")
    t.blocks.write.json(folder)
    from_json = op.block_range_scan(read_landed_json(spark, folder, "blocks"))
    from_parquet = op.block_range_scan(t.blocks)
    got, want = sorted(map(tuple, from_json.collect()), key=str), sorted(map(tuple, from_parquet.collect()), key=str)
    assert got == want and len(got) > 0
