"""Payout repair: later fetches of receipts, and the repair of the whole log, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from chainlens.operators.payouts import VALUE_COMPONENT, VALUE_SET_EVENT, drain_detect, payout_drift
from chainlens.plans.decode import WORLD_ADDRESS
from chainlens.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 9, 20, 12)


def writes(*values, key=7):
    """Logs of value writes on one harvest: the payout first, then zero."""
    return [(i, WORLD_ADDRESS, [VALUE_SET_EVENT, VALUE_COMPONENT, "0x0", hex(key)], "0x" + "00" * 32 + f"{32:064x}" + f"{v:064x}")
            for i, v in enumerate(values)]


def actions(spark, *rows):
    out = []
    for n, row in enumerate(rows):
        r = {f.name: None for f in SCHEMAS["actions"].fields}
        r.update(tx_hash=row["id"], sub_index=0, block_number=n, tx_index=0, system_id="s", from_addr="0x1", metadata_json="{}",
                 status=1, block_timestamp=NOON, inserted_at=NOON)
        out.append(r | row)
    return spark.createDataFrame(out, SCHEMAS["actions"])


def test_the_latest_later_fetch_with_a_value_decides(spark):
    stop = {"action_type": "harvest_stop", "harvest_id": "7"}
    log = actions(spark, {"id": "fills", **stop}, {"id": "changes", "amount": "10", **stop}, {"id": "early", **stop},
                  {"id": "same", "amount": "007", **stop}, {"id": "never", **stop},
                  {"id": "never", **stop, "inserted_at": NOON + dt.timedelta(hours=3)},
                  {"id": "moves", "action_type": "move"}, {"id": "other day", "amount": "1", **stop, "block_timestamp": NOON + dt.timedelta(1)})
    hour = dt.timedelta(hours=1)
    fetches = spark.createDataFrame([
        ("fills", 1, 0, writes(5, 0), NOON + hour), ("fills", 1, 0, writes(6, 0), NOON + 2 * hour), ("fills", 1, 0, [], NOON + 3 * hour),
        ("changes", 1, 0, writes(4, 0), NOON + hour), ("changes", 1, 0, writes(4, 0), NOON + hour),
        ("changes", 1, 0, writes(99), NOON + 2 * hour),  # no zero write: a retry, which pays nothing
        ("early", 1, 0, writes(5, 0), NOON), ("same", 1, 0, writes(7, 0), NOON + hour),
    ], SCHEMAS["receipt_refetches"])
    got = {(r.day.day, r.action_type): tuple(r)[2:] for r in payout_drift(log, fetches, WORLD_ADDRESS).collect()}
    assert got == {(20, "harvest_stop"): (5, 3, 1, 1, -6), (21, "harvest_stop"): (1, 0, 0, 0, 0)}


def test_logs_are_filtered_before_they_are_shuffled(spark, sf001):
    from chainlens.sources.tables import Tables
    plan = drain_detect(Tables(spark, sf001).receipts, WORLD_ADDRESS)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange"):]
    assert "Filter" in below and "Generate" in below


def gaps(spark, key):
    return actions(
        spark, {"id": "start", "action_type": "harvest_start", "entity_id": "5"},
        {"id": "odd start", "action_type": "harvest_start", "entity_id": "not a number"},
        {"id": "stop", "action_type": "harvest_stop", "metadata_json": f'{{"harvest_id": "{key}"}}'},
        {"id": "collect", "action_type": "harvest_collect", "harvest_id": key, "entity_id": "8", "amount": "3"},
        {"id": "orphan", "action_type": "harvest_stop", "harvest_id": "1"},
        {"id": "kill", "action_type": "harvest_liquidate", "metadata_json": f'{{"victim_harvest_id": "{key}"}}'},
        {"id": "feed", "action_type": "feed"}, {"id": "stop", "action_type": "harvest_stop", "inserted_at": NOON + dt.timedelta(1)})


def drained(spark, key):
    return spark.createDataFrame([(tx, 1, 0, writes(9, 0, key=int(key))) for tx in ("stop", "collect", "kill", "feed")], SCHEMAS["receipts"])
