"""Decoding and payouts: round trips from made-up calls and receipts back to action rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from chainlens.functions.keccak import keccak256
from chainlens.operators import ingest, payouts
from chainlens.sources.tables import SCHEMAS, Tables

WORLD = "0x00000000000000000000000000000000000000aa"
START, STOP, FEED, CRAFT, LIST, BURN = (f"0x{n:040x}" for n in (1, 2, 3, 4, 5, 6))
GHOST = f"0x{9:040x}"


def sel(signature: str) -> bytes:
    return keccak256(signature.encode())[:4]


def abi_rows():
    # Made-up ABI entries for a handful of systems: typed calls, overlays, batches, an envelope.
    u, u32 = "uint256", "uint32"
    rows = [
        ("system.harvest.start", "abi", "executeTyped", [u, u]),
        ("system.harvest.start", "overlay", "executeTyped", [u, u32, u, u]),
        ("system.harvest.start", "overlay", "executeBatched", [u + "[]", u32, u, u]),
        ("system.harvest.stop", "abi", "execute", ["bytes"]),
        ("system.harvest.stop", "abi", "executeTyped", [u]),
        ("system.harvest.stop", "overlay", "executeBatched", [u + "[]"]),
        ("system.creature.use.item", "abi", "executeTyped", [u, u32]),
        ("system.craft", "abi", "executeTyped", [u, u32, u]),
        ("system.craft", "overlay", "executeTyped", [u32, u]),
        ("system.listing.buy", "abi", "executeTyped", [u32, u32 + "[]", u32 + "[]"]),
    ]
    out = []
    for system, source, fn, types in rows:
        names = ["arguments"] if types == ["bytes"] else [f"arg{i}" for i in range(len(types))]
        out.append((system, system, source, "function", fn, [{"name": n, "type": t} for n, t in zip(names, types)]))
    return out


def probe_rows():
    return [
        (100, 0, "system.harvest.start", "S", [START]), (100, 1, "system.harvest.stop", "T", [STOP.upper().replace("0X", "0x")]),
        (100, 2, "system.creature.use.item", "F", [FEED]), (100, 3, "system.craft", "C", [CRAFT]),
        (100, 4, "system.listing.buy", "L", [LIST]), (100, 5, "system.item.burn", "B", [BURN]),
    ]


def word(n: int) -> str:
    return f"{n:064x}"


def drain_log(i: int, entity: int, value: int, length: int = 32, address: str = WORLD, component: bytes | None = None):
    event = keccak256(b"ComponentValueSet(uint256,address,uint256,bytes)").hex()
    comp = (component or keccak256(b"component.value")).hex()
    return {"logIndex": i, "address": address, "topics": ["0x" + event, "0x" + comp, "0x" + word(7), "0x" + word(entity)],
            "data": "0x" + word(32) + word(length) + word(value)}


def harvest_id(entity: int) -> int:
    return int.from_bytes(keccak256(b"harvest" + entity.to_bytes(32, "big")), "big")


def _receipts(spark, logs_by_tx):
    return spark.createDataFrame(
        [{"transactionHash": tx, "status": 1, "gasUsed": 1, "logs": logs} for tx, logs in logs_by_tx.items()],
        SCHEMAS["receipts"],
    )


def test_drain_rules(spark):
    r = _receipts(spark, {
        "t1": [drain_log(0, 42, 1001), drain_log(1, 42, 0)],
        "t2": [drain_log(0, 11, 300), drain_log(1, 22, 500), drain_log(2, 11, 0), drain_log(3, 22, 0)],
        "t3": [drain_log(0, 42, 1665)],
        "t4": [drain_log(0, 42, 0)],
        "t5": [drain_log(0, 11, 1665), drain_log(1, 22, 300), drain_log(2, 22, 0)],
        "t6": [drain_log(0, 5, 9, address="0x" + "b" * 40), drain_log(1, 5, 0, address="0x" + "b" * 40)],
        "t7": [drain_log(0, 6, 9, length=64), drain_log(1, 6, 0, length=64)],
        "t8": [drain_log(0, 8, 9, component=b"\x01" * 32), drain_log(1, 8, 0, component=b"\x01" * 32)],
        "t9": [drain_log(0, 9, 2**200), drain_log(1, 9, 0), drain_log(2, 9, 2**70)],
    })
    got = sorted((d.tx_hash, d.entity_id, d.amount) for d in payouts.drain_detect(r, WORLD).collect())
    assert got == [("t1", "42", "1001"), ("t2", "11", "300"), ("t2", "22", "500"), ("t5", "22", "300"),
                   ("t9", "9", str(2**200))]
    writes = payouts.value_write_extract(r, WORLD).filter(F.col("tx_hash") == "t9").collect()
    assert sorted(w.value for w in writes) == sorted(["0", str(2**70), str(2**200)])


def test_payout_patch_only_fills_nulls(spark, sf001):
    from chainlens.plans.decode import WORLD_ADDRESS

    t = Tables(spark, sf001)
    got = payouts.payout_patch(t.actions, t.receipts, WORLD_ADDRESS).collect()
    stored = {r.id: r.amount for r in t.actions.collect()}
    patched = [r for r in got if r.patched]
    assert patched and all(stored[r.id] is None and r.amount not in (None, "0") for r in patched)
    assert all(r.amount == stored[r.id] for r in got if not r.patched)


def test_coverage_counts_the_run(spark, table_root):
    from collections import Counter

    from chainlens.operators import ingest
    from chainlens.operators import registry as reg
    from chainlens.plans.decode import WORLD_ADDRESS

    t = Tables(spark, table_root)
    run = ingest.ingest_batch(t.blocks, t.receipts, t.registry_probes, t.abi_functions, WORLD_ADDRESS, history=t.actions)
    got = {(r.section, r.label): r.n for r in ingest.decode_coverage(run).collect()}
    actions, failures = run.actions.collect(), run.dead_letters.unionByName(run.decode_failures).collect()
    want = {("volume", "blocks_delivered"): t.blocks.count(),
            ("volume", "transactions_delivered"): sum(len(r.transactions) for r in t.blocks.collect()),
            ("volume", "transactions_matched"): run.raw_tx.count(),
            ("volume", "transactions_decoded"): len({r.tx_hash for r in actions}), ("volume", "actions"): len(actions)}
    for section, labels in {"failure": [r.reason for r in failures], "action_type": [r.action_type for r in actions],
                            "system": [r.system_id for r in actions]}.items():
        want |= {(section, label): n for label, n in Counter(labels).items()}
    assert got == want
    summary = reg.unknown_selector_summary(run.dead_letters).collect()
    letters = Counter((r.system_id, r.selector, r.reason) for r in run.dead_letters.collect())
    assert {(r.system_id, r.selector, r.reason): r.failures for r in summary} == letters and letters


def test_leaderboard_from_blocks_adds_up_the_decoded_payouts(spark, sf001):
    from chainlens.plans import decode as plans

    paid = {}
    for r in plans.ingest_batch(spark, sf001).collect():
        if r.action_type in ("harvest_collect", "harvest_stop") and r.amount is not None:
            paid[r.entity_id] = paid.get(r.entity_id, 0) + int(r.amount)
    best = sorted(((-v, k is None, k) for k, v in paid.items()))[:20]
    board = plans.harvest_leaderboard_from_blocks(spark, sf001).collect()
    assert sorted((-int(r.payout), r.entity_id is None, r.entity_id) for r in board) == best
