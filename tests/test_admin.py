"""Sinks and operations: idempotent appends, retention, export round trip, schema evolution, SQL, health."""

from __future__ import annotations

import datetime as dt

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import oracle
from chainlens.functions.common import unix_to_ts
from chainlens.operators import admin as op
from chainlens.plans import admin as plans
from chainlens.session import scratch_path
from chainlens.sinks import facts
from chainlens.sinks.partitions import read_partitions, write_partitions
from chainlens.sources.tables import SCHEMAS, TABLES, Tables


def test_ingest_health_matches_sql(spark, table_root):
    t = Tables(spark, table_root)
    oracle.assert_same(op.ingest_health(t.actions, t.blocks, t.entities, t.registry_probes), table_root, op.INGEST_HEALTH_SQL)


def _actions(spark, rows):
    base = dt.datetime(2026, 9, 20)
    out = []
    for aid, day, ins in rows:
        r = {f.name: None for f in SCHEMAS["actions"].fields}
        r.update(id=aid, tx_hash=aid, sub_index=0, block_number=1, tx_index=0, action_type="feed", system_id="s",
                 from_addr="0x1", metadata_json="{}", status=1,
                 block_timestamp=base + dt.timedelta(days=day), inserted_at=base + dt.timedelta(days=day, minutes=ins))
        out.append(r)
    return spark.createDataFrame(out, SCHEMAS["actions"])


def test_append_is_idempotent_and_first_write_wins(spark):
    base = scratch_path(spark, "test-append")
    first = _actions(spark, [("a", 0, 5), ("a", 0, 5), ("b", 1, 1)])
    assert facts.append_if_absent(spark, base, first)["rows_added"] == 2
    assert facts.append_if_absent(spark, base, first) == {"dates_rewritten": 0, "rows_added": 0, "dates": []}
    later = _actions(spark, [("a", 0, 9), ("c", 2, 1), ("b", 1, 0)])  # a: later copy; b: earlier copy; c: new
    report = facts.append_if_absent(spark, base, later)
    assert report["rows_added"] == 1 and report["dates_rewritten"] == 2
    assert sorted(str(d) for d in report["dates"]) == ["2026-09-21", "2026-09-22"]
    stored = {r.id: r.inserted_at.minute for r in facts.read_facts(spark, base).collect()}
    assert stored == {"a": 5, "b": 0, "c": 1}
    assert facts.append_if_absent(spark, base, later.limit(1)) == {"dates_rewritten": 0, "rows_added": 0, "dates": []}


def test_retention_dry_run_and_rerun(spark):
    acts = _actions(spark, [("old", 0, 1), ("new", 20, 1)]).withColumn(facts.DATE, F.to_date("block_timestamp"))
    blocks = spark.createDataFrame([(1, 1789000000, []), (2, 1791900000, [])], SCHEMAS["blocks"])
    a_base, b_base = scratch_path(spark, "test-ret-a"), scratch_path(spark, "test-ret-b")
    write_partitions(acts, a_base, facts.DATE)
    write_partitions(blocks.withColumn(facts.DATE, F.to_date(unix_to_ts(F.col("timestamp")))), b_base, facts.DATE)
    as_of = "2026-10-15 00:00:00"
    dry = {r.table_name: (r.deleted, r.kept) for r in facts.retention_prune(spark, a_base, b_base, as_of, 10, True).collect()}
    assert dry == {"actions": (1, 1), "blocks": (1, 1)}
    assert facts.read_facts(spark, a_base).count() == 2
    wet = {r.table_name: (r.deleted, r.kept) for r in facts.retention_prune(spark, a_base, b_base, as_of, 10).collect()}
    assert wet == dry
    again = {r.table_name: (r.deleted, r.kept) for r in facts.retention_prune(spark, a_base, b_base, as_of, 10).collect()}
    assert again == {"actions": (0, 1), "blocks": (0, 1)}


def test_retention_rewrites_only_the_day_of_the_cutoff(spark):
    base = facts.store_actions(spark, _actions(spark, [("a", 0, 1), ("b", 3, 1), ("c", 5, 1)]), "test-ret")
    later = _actions(spark, [("d", 3, 1)]).withColumn("block_timestamp", F.expr("block_timestamp + INTERVAL 9 HOURS"))
    facts.append_if_absent(spark, base, later)
    kept_day = _files(spark, base, "2026-09-25")
    cutoff = dt.datetime(2026, 9, 23, 6)
    assert facts.prune_facts(spark, base, cutoff, F.col("block_timestamp")) == (2, 2)
    assert {r.id for r in facts.read_facts(spark, base).collect()} == {"c", "d"}
    assert _files(spark, base, "2026-09-25") == kept_day and not _files(spark, base, "2026-09-20")


def test_export_round_trip(spark, sf001):
    t = Tables(spark, sf001)
    manifest = {r.table_name: r.rows for r in plans.snapshot_export(spark, sf001).collect()}
    assert set(manifest) == set(TABLES)
    for name in TABLES:
        assert manifest[name] == getattr(t, name).count()


def test_schema_evolve_reads_older_files_with_nulls(spark):
    base = scratch_path(spark, "test-evolve")
    old = spark.createDataFrame([("e1", 1)], "entity_id string, level int")
    new = spark.createDataFrame([("e2", 2, "n2")], "entity_id string, level int, name string")
    old.write.parquet(f"{base}/schema_version=1")
    new.write.parquet(f"{base}/schema_version=2")
    schema = T.StructType([T.StructField("entity_id", T.StringType()), T.StructField("level", T.IntegerType()),
                           T.StructField("name", T.StringType()), T.StructField("schema_version", T.IntegerType())])
    got = op.schema_evolve(spark, [base], schema)
    assert sorted(tuple(r) for r in got.collect()) == [("e1", 1, None, 1), ("e2", 2, "n2", 2)]


def test_adhoc_sql_cap_and_refusal(spark, sf001):
    t = Tables(spark, sf001)
    views = {"actions": t.actions}
    capped = op.adhoc_sql(spark, views, "SELECT id FROM actions", row_cap=5).collect()
    assert len(capped) == 5 and all(r.truncated for r in capped)
    whole = op.adhoc_sql(spark, views, "-- types\nSELECT DISTINCT action_type FROM actions", row_cap=1000).collect()
    assert whole and not any(r.truncated for r in whole)
    for bad in ("DROP TABLE actions", "SELECT 1; DROP TABLE actions", "CREATE TABLE x AS SELECT 1",
                "WITH x AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '/tmp/never-written' USING parquet SELECT * FROM x",
                "FROM actions INSERT OVERWRITE DIRECTORY '/tmp/never-written' USING parquet SELECT id", "SET a=b", "SHOW TABLES"):
        with pytest.raises(ValueError):
            op.adhoc_sql(spark, views, bad)
    with pytest.raises(ValueError):
        op.adhoc_sql(spark, views, "SELECT 1", row_cap=10_001)


@pytest.mark.parametrize("text", [
    "SELECT id FROM actions) INSERT OVERWRITE DIRECTORY '{path}' USING parquet OPTIONS (a 'b'",
    "SELECT TRANSFORM(id) USING 'tee {path}' AS (x string) FROM actions",
    "SELECT * FROM (FROM actions MAP id USING 'tee {path}' AS x)",
    "SELECT reflect('java.lang.System', 'setProperty', 'chainlens.trial', 'set')",
    "SELECT `java_method` /* a */ ('java.lang.System', 'setProperty', 'chainlens.trial', 'set')",
    "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'setProperty', 'chainlens.trial', 'set')",
])
def test_queries_cannot_write_or_start_anything(spark, tmp_path, text):
    views = {"actions": spark.createDataFrame([("a",)], "id string")}
    with pytest.raises(ValueError):
        op.adhoc_sql(spark, views, text.format(path=tmp_path / "out")).collect()
    assert not list(tmp_path.iterdir())
    assert spark.sql("SELECT reflect('java.lang.System', 'getProperty', 'chainlens.trial', 'unset')").collect()[0][0] == "unset"


def test_the_names_of_refused_functions_may_be_quoted(spark):
    text = "SELECT transform(array(1), x -> x + 1)[0] AS n, 'reflect' AS name"
    assert [tuple(r)[:2] for r in op.adhoc_sql(spark, {}, text).collect()] == [(2, "reflect")]


def test_view_index_counts_what_a_query_counts(spark, table_root):
    rows = {r.view_name: r for r in plans.sql_view_index(spark, table_root).collect()}
    assert len(rows) == 10
    for name, row in rows.items():
        got = plans.adhoc_sql(spark, table_root, f"SELECT count(*) AS n FROM {name}").collect()[0].n
        assert got == row.row_count and row.column_names
    assert rows["actions"].row_count == Tables(spark, table_root).actions.select("id").distinct().count()


def test_read_only_needs_nothing_but_the_sql_method(spark):
    session = SimpleNamespace(sql=spark.sql)
    for text in ("SELECT 'x;--y' AS a", "SELECT 'x;--y' AS a;", "SELECT 'x;--y' AS a; -- done", "WITH t AS (SELECT 'x;--y' AS a) SELECT * FROM t ORDER BY a"):
        assert [r.a for r in op.read_only(session, text).collect()] == ["x;--y"]


def test_adhoc_sql_leaves_literals_alone(spark):
    assert [r[0] for r in op.adhoc_sql(spark, {}, "SELECT 'a--b;/*c*/' -- a remark").collect()] == ["a--b;/*c*/"]


def _files(spark, base, day):
    return {f for f in facts.read_facts(spark, base).inputFiles() if f"={day}/" in f}


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    base = facts.store_actions(spark, _actions(spark, [("a", 0, 1), ("b", 1, 1)]), "test-crash")
    bad = _actions(spark, [("c", 0, 1), ("d", 1, 1)]).withColumn(
        "entity_id", F.when(F.col("id") == "d", F.raise_error(F.lit("lost"))).otherwise("e"))
    with pytest.raises(Exception, match="lost"):
        facts.append_if_absent(spark, base, bad)
    assert {r.id for r in facts.read_facts(spark, base).collect()} == {"a", "b"}
    assert facts.append_if_absent(spark, base, _actions(spark, [("c", 0, 1)]))["rows_added"] == 1
    assert {r.id for r in facts.read_facts(spark, base).collect()} == {"a", "b", "c"}


def test_new_columns_read_as_null_in_older_partitions(spark):
    base = scratch_path(spark, "test-columns")
    write_partitions(spark.createDataFrame([(1, "x")], "part int, a string"), base, "part")
    write_partitions(spark.createDataFrame([(2, "y", 5)], "part int, a string, b int"), base, "part")
    assert sorted(map(tuple, read_partitions(spark, base).select("part", "a", "b").collect())) == [(1, "x", None), (2, "y", 5)]
    write_partitions(spark.createDataFrame([], "part int, a string"), base, "part", drop=(1, 2))
    assert read_partitions(spark, base).collect() == []


def test_update_facts_rewrites_only_touched_dates(spark):
    acts = _actions(spark, [("a", 0, 1), ("b", 1, 1), ("c", 2, 1)])
    base = facts.store_actions(spark, acts, "test-update")
    before = [_files(spark, base, day) for day in ("2026-09-20", "2026-09-22")]
    updates = spark.createDataFrame([("b", "e9"), ("zz", "e0")], "id string, entity_id string")
    report = facts.update_facts(spark, base, updates, ["entity_id"])
    assert report["rows_updated"] == 1 and [str(d) for d in report["dates"]] == ["2026-09-21"]
    got = {r.id: r.entity_id for r in facts.read_facts(spark, base).collect()}
    assert got == {"a": None, "b": "e9", "c": None}
    assert all(before) and before == [_files(spark, base, day) for day in ("2026-09-20", "2026-09-22")]
    none = facts.update_facts(spark, base, updates.filter("id = 'zz'"), ["entity_id"])
    assert none == {"rows_updated": 0, "dates_rewritten": 0, "dates": []}


def test_a_busy_day_is_written_by_many_tasks(spark):
    day = spark.range(2000).select(F.col("id").cast("string").alias("id"), F.lit("2026-09-20").cast("date").alias(facts.DATE))
    # Adaptive execution would merge this tiny input into one partition; the check is about how
    # the rows are keyed, so coalescing is turned off for it and restored afterwards.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sizes = facts.spread_by_date(day).rdd.glom().map(len).collect()
    finally:
        spark.conf.set(key, before)
    assert sum(sizes) == 2000
    assert sum(1 for n in sizes if n) > 1


def test_stored_rows_are_shuffled_once_and_sorted_after_it(spark):
    rows = spark.range(10).select(F.col("id").cast("string"), F.lit(1).alias("inserted_at"), F.lit("2026-09-20").cast("date").alias(facts.DATE))
    plan = facts.spread_by_date(facts.first_delivery(rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort [" not in plan.split("Exchange hashpartitioning")[1]


def test_a_landed_log_is_stored_without_moving_rows_that_came_once(spark):
    days = [_actions(spark, [(f"{day}-{i}", day, 1) for i in range(5)]).coalesce(1) for day in range(3)]
    copies = _actions(spark, [("0-3", 0, 0), ("0-4", 0, 7), ("0-4", 0, 7)]).coalesce(1)
    base = facts.store_actions(spark, days[0].union(days[1]).union(days[2]).union(copies), "test-landed")
    stored = facts.read_facts(spark, base).withColumn("task", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1))
    rows = stored.collect()
    assert {r.id: r.inserted_at.minute for r in rows} == {f"{day}-{i}": 1 for day in range(3) for i in range(5)} | {"0-3": 0}
    assert len(rows) == 15
    assert len({r.task for r in rows if r.id in ("0-0", "1-0", "2-0")}) == 3  # each day landed in a partition of its own
