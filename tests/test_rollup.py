"""Daily totals: stored by day, and equal to the log over any window."""

from __future__ import annotations

import datetime as dt

import pytest

import oracle
from chainlens.operators import activity, rollup
from chainlens.plans import activity as plans
from chainlens.session import scratch_path
from chainlens.sinks import facts
from chainlens.sinks.partitions import read_partitions
from chainlens.sources.tables import SCHEMAS, Tables


def test_totals_match_sql(spark, table_root):
    oracle.assert_same(plans.daily_rollup(spark, table_root).select(
        *rollup.KEYS, "actions", "paid", "payout", "first_seen", "last_seen"), table_root, rollup.DAILY_TOTALS_SQL)


@pytest.mark.parametrize(("as_of", "days"), [("2026-10-01 00:00:00", 28), ("2026-09-17 13:30:00", 3), ("2026-09-10 00:00:00", 1)])
def test_summaries_equal_those_of_the_log(spark, table_root, as_of, days):
    t = Tables(spark, table_root)
    totals = rollup.window_totals(t.log, t.daily_totals, as_of, days)
    later = rollup.window_totals(t.log, t.daily_totals, as_of, days, lo_inclusive=False)
    for name in ("action_mix", "entity_summary", "operator_summary"):
        got, want = getattr(rollup, name)(totals), getattr(activity, name)(t.actions, as_of, days)
        assert got.columns == want.columns and oracle.rows_of_spark(got) == oracle.rows_of_spark(want), name
    for got, want in ((rollup.most_starts(totals, "node_id", 20), activity.top_nodes),
                      (rollup.most_starts(later, "entity_id", 5), activity.top_starters),
                      (rollup.operator_leaderboard(later), activity.operator_leaderboard)):
        assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want(t.actions, as_of, days))


def action(name, day, amount):
    r = {f.name: None for f in SCHEMAS["actions"].fields}
    time = dt.datetime(2026, 9, day, 5)
    return r | {"id": name, "action_type": "harvest_stop", "from_addr": "0xA", "amount": amount, "block_timestamp": time, "inserted_at": time}


def test_late_actions_change_only_their_own_day(spark):
    log, base = scratch_path(spark, "test-log"), scratch_path(spark, "test-daily")

    def deliver(*rows):
        changed = facts.append_if_absent(spark, log, spark.createDataFrame(rows, SCHEMAS["actions"]))
        rollup.refresh_daily_totals(spark, facts.read_facts(spark, log), base, changed["dates"])
        daily = read_partitions(spark, base)
        return {r.day.day: (r.actions, int(r.payout)) for r in daily.collect()}, set(daily.inputFiles())

    first, files = deliver(action("a", 1, "5"), action("b", 2, None))
    assert first == {1: (1, 5), 2: (1, 0)}
    second, later = deliver(action("c", 2, "7"), action("a", 1, "5"))
    assert second == {1: (1, 5), 2: (2, 7)} and len(files & later) == 1
    assert deliver(action("c", 2, "7")) == (second, later)
