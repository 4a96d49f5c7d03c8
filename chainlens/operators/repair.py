"""Repair of the stored action log: missing harvest ids, entities and payouts, filled in one pass.

The three repairs build on one another. A harvest id found for a stop names its entity, and both
lead to the payout in the transaction's receipt. Only nulls are ever filled, so a repaired log
comes out of a second repair unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.operators.actions import stored_actions
from chainlens.operators.decode import fill_start_keys
from chainlens.operators.harvest import harvest_key_map, promoted_harvest_id, stitch_entities
from chainlens.operators.payouts import PAYOUT_TYPES, attach_drains, drain_detect

REPAIRED_COLUMNS = ("harvest_id", "entity_id", "amount")


def has_gap() -> Column:
    """Rows that a repair may fill: starts without a harvest id, and payouts that lack any of the three values."""
    kind, missing = F.col("action_type"), {c: F.col(c).isNull() for c in REPAIRED_COLUMNS}
    start = (kind == "harvest_start") & missing["harvest_id"] & ~missing["entity_id"]
    return F.coalesce(start | kind.isin(*PAYOUT_TYPES) & F.greatest(*missing.values()), F.lit(False))


def repair_log(actions: DataFrame, receipts: DataFrame, world: str, only_gaps: bool = False) -> DataFrame:
    """Every stored action once, its gaps filled; ``repaired`` names the columns filled in each row.

    Only actions with a gap are looked up and shuffled. All others pass as they are, or are left out
    with ``only_gaps``.

    Starts get the harvest id that follows from their entity; stops, collects and liquidations the one in
    their metadata. Stops and collects get the entity of their harvest id. Payouts come from the
    drains in ``receipts``; where there is none, the amount stays null and never becomes 0.
    """
    log = stored_actions(actions, has_gap() if only_gaps else None)
    rows = log.where(has_gap()).withColumns({f"_old_{c}": F.col(c) for c in REPAIRED_COLUMNS})
    rows = fill_start_keys(rows.withColumn("harvest_id", promoted_harvest_id()))
    rows = stitch_entities(rows, harvest_key_map(actions)).drop("stitched")
    rows = attach_drains(rows, drain_detect(receipts, world)).drop("patched")
    filled = [F.when(F.col(f"_old_{c}").isNull() & F.col(c).isNotNull(), c) for c in REPAIRED_COLUMNS]
    rows = rows.withColumn("repaired", F.array_compact(F.array(*filled))).drop(*[f"_old_{c}" for c in REPAIRED_COLUMNS])
    if only_gaps:
        return rows
    return rows.unionByName(log.where(~has_gap()).withColumn("repaired", F.array().cast("array<string>")))
