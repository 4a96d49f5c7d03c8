"""Activity queries against DuckDB statements that state what each one returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from chainlens.operators import activity as op
from chainlens.operators import catalogs as cat
from chainlens.sources.tables import Tables

CASES = {
    "entity_summary": (lambda t: op.entity_summary(t.actions), op.ENTITY_SUMMARY_SQL),
    "operator_summary": (lambda t: op.operator_summary(t.actions), op.OPERATOR_SUMMARY_SQL),
    "action_mix": (lambda t: op.action_mix(t.actions), op.ACTION_MIX_SQL),
    "action_mix_compare": (lambda t: op.action_mix_compare(t.actions), op.ACTION_MIX_COMPARE_SQL),
    "latest_per_entity": (lambda t: op.latest_per_entity(t.actions), op.LATEST_PER_ENTITY_SQL),
    "action_gap_median": (lambda t: op.action_gap_median(t.actions), op.ACTION_GAP_MEDIAN_SQL),
    "examples_per_type": (lambda t: op.examples_per_type(t.actions), op.EXAMPLES_PER_TYPE_SQL),
    "recent_actions": (lambda t: op.recent_actions(t.actions), op.RECENT_ACTIONS_SQL),
    "entity_actions": (lambda t: op.entity_actions(t.actions), op.ENTITY_ACTIONS_SQL),
    "operator_timeline": (lambda t: op.operator_timeline(t.actions), op.OPERATOR_TIMELINE_SQL),
    "operator_profile": (lambda t: op.operator_profile(t.actions), op.OPERATOR_PROFILE_SQL),
    "operator_fleet": (lambda t: op.operator_fleet(t.actions), op.OPERATOR_FLEET_SQL),
    "entity_retention": (lambda t: op.entity_retention(t.actions), op.ENTITY_RETENTION_SQL),
    "account_payout_daily": (lambda t: op.account_payout_daily(t.actions, t.entities), op.ACCOUNT_PAYOUT_DAILY_SQL),
    "item_usage": (lambda t: op.item_usage(t.actions, cat.items_load(t.item_catalog)), op.ITEM_USAGE_SQL),
    "top_nodes": (lambda t: op.top_nodes(t.actions), op.TOP_NODES_SQL),
    "harvest_leaderboard": (lambda t: op.harvest_leaderboard(t.actions, t.entities), op.HARVEST_LEADERBOARD_SQL),
    "top_earners": (lambda t: op.top_earners(t.actions, t.entities), op.TOP_EARNERS_SQL),
    "liquidation_leaderboard": (lambda t: op.liquidation_leaderboard(t.actions, t.entities), op.LIQUIDATION_LEADERBOARD_SQL),
    "operator_leaderboard": (lambda t: op.operator_leaderboard(t.actions), op.OPERATOR_LEADERBOARD_SQL),
    "top_starters": (lambda t: op.top_starters(t.actions), op.TOP_STARTERS_SQL),
    "top_harvest_counts": (lambda t: op.top_harvest_counts(t.actions, t.entities), op.TOP_HARVEST_COUNTS_SQL),
    "null_coverage": (lambda t: op.null_coverage(t.actions), op.NULL_COVERAGE_SQL),
    "entity_universe": (lambda t: op.entity_universe(t.actions), op.ENTITY_UNIVERSE_SQL),
    "signer_sessions": (lambda t: op.signer_sessions(t.actions), op.SIGNER_SESSIONS_SQL),
    "daily_activity": (lambda t: op.daily_activity(t.actions), op.DAILY_ACTIVITY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, table_root, name):
    build, sql = CASES[name]
    oracle.assert_same(build(Tables(spark, table_root)), table_root, sql)


def _window_rows(spark):
    # Made-up actions for the test: two starts in one transaction, feeds 3 and 10 days back.
    rows = [
        ("t1:0", "t1", 0, 100, "2026-09-30 23:00:00", 0, "harvest_start", "42", "47", "0xAa", "2026-09-30 23:00:01"),
        ("t1:1", "t1", 1, 100, "2026-09-30 23:00:00", 0, "harvest_start", "43", "47", "0xAA", "2026-09-30 23:00:01"),
        ("t2:0", "t2", 0, 90, "2026-09-28 00:00:00", 0, "feed", "42", None, "0xbb", "2026-09-28 00:00:01"),
        ("t3:0", "t3", 0, 80, "2026-09-21 00:00:00", 0, "feed", "42", None, "0xaa", "2026-09-21 00:00:01"),
        ("t3:0", "t3", 0, 80, "2026-09-21 00:00:00", 0, "lvlup", "42", None, "0xaa", "2026-09-25 00:00:01"),
    ]
    df = spark.createDataFrame(
        rows,
        "id string, tx_hash string, sub_index int, block_number long, ts string, tx_index int, "
        "action_type string, entity_id string, node_id string, from_addr string, ins string",
    )
    from pyspark.sql import functions as F

    return df.select(
        "id", "tx_hash", "sub_index", "block_number",
        F.col("ts").cast("timestamp_ntz").alias("block_timestamp"), "tx_index", "action_type",
        F.lit("system.x").alias("system_id"), "from_addr", "entity_id", "node_id",
        F.lit(None).cast("string").alias("amount"), F.lit(None).cast("string").alias("harvest_id"),
        F.lit("{}").alias("metadata_json"), F.lit(1).alias("status"),
        F.col("ins").cast("timestamp_ntz").alias("inserted_at"),
    )


def test_windows_and_redelivery(spark):
    actions = _window_rows(spark)
    mix28 = {r.action_type: r.n for r in op.action_mix(actions, days=28).collect()}
    assert mix28 == {"harvest_start": 2, "feed": 2}  # the later copy of t3:0 is ignored
    mix7 = {r.action_type: r.n for r in op.action_mix(actions, days=7).collect()}
    assert mix7 == {"harvest_start": 2, "feed": 1}
    s = {(r.entity_id, r.action_type): r.total for r in op.entity_summary(actions, days=7).collect()}
    assert s[("42", "feed")] == 2 and s[("43", "harvest_start")] == 1
    ops = {(r.signer, r.action_type): (r.n, r.entities) for r in op.operator_summary(actions).collect()}
    assert ops[("0xaa", "harvest_start")] == (2, 2)
    assert ops[("0xaa", "feed")] == (1, 2)
    nodes = op.top_nodes(actions).collect()
    assert [(r.node_id, r.starts) for r in nodes] == [("47", 2)]


def test_bounds_are_checked(spark):
    actions = _window_rows(spark)
    with pytest.raises(ValueError):
        op.entity_summary(actions, days=29)
    with pytest.raises(ValueError):
        op.top_nodes(actions, limit=201)
    with pytest.raises(ValueError):
        op.recent_actions(actions, limit=0)


def test_long_windows_and_many_rows_are_served(spark):
    actions = _window_rows(spark)
    assert op.action_mix(actions, days=90).count() > 0
    assert op.recent_actions(actions, limit=5000).count() > 0


def test_gap_median_is_upper(spark):
    actions = _window_rows(spark)
    got = {r.entity_id: (r.gaps, r.median_gap_minutes) for r in op.action_gap_median(actions).collect()}
    # entity 42: times 09-21, 09-28, 09-30 23:00 -> gaps 7 d and 2 d 23 h; upper median is the larger
    assert got["42"] == (2, 7 * 24 * 60)
    assert "43" not in got


def test_approximate_counts_are_close(spark, sf001):
    t = Tables(spark, sf001)
    approx = {r.day: (r.entities_est, r.signers_est) for r in op.daily_entities_approx(t.actions).collect()}
    exact = {r.day: (r.entities, r.signers) for r in op.daily_activity(t.actions).collect()}
    assert approx.keys() == exact.keys()
    for day, (e, s) in exact.items():
        ae, as_ = approx[day]
        assert abs(ae - e) <= max(1, 0.05 * e) and abs(as_ - s) <= max(1, 0.05 * s)


def test_payout_quantiles_rank_error(spark, table_root):
    from decimal import Decimal, InvalidOperation

    actions = op.stored_actions(Tables(spark, table_root).actions)
    amounts = {}
    for r in actions.filter(F.col("action_type").isin("harvest_collect", "harvest_stop", "harvest_liquidate")).collect():
        try:
            v = Decimal(r.amount) if r.amount is not None else None
        except InvalidOperation:
            v = None
        if v is not None and len(str(v)) <= 38:
            amounts.setdefault(r.action_type, []).append(v)
    got = op.payout_quantiles_approx(Tables(spark, table_root).actions).collect()
    assert {(r.action_type, r.q) for r in got} == {(k, q) for k in amounts for q in (0.5, 0.9, 0.99)}
    for r in got:
        xs = sorted(amounts[r.action_type])
        n = len(xs)
        assert r.n == n
        lo = sum(x < r.value for x in xs)
        hi = sum(x <= r.value for x in xs)
        assert hi > lo, "the value must be one of the amounts"
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n, (r, lo, hi, n)


def test_amount_too_wide_to_sum_is_an_error(spark):
    from pyspark.sql import functions as F

    from chainlens.functions.common import money

    amounts = spark.createDataFrame([("9" * 38,), (None,), ("x" * 40,)], "amount string")
    assert [r[0] for r in amounts.select(money(F.col("amount"))).collect()] == [10**38 - 1, None, None]
    with pytest.raises(Exception, match="more than 38 digits"):
        spark.createDataFrame([("9" * 39,)], "amount string").select(money(F.col("amount"))).collect()
