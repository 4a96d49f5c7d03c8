"""Operational jobs: pipeline health, reading tables across schema versions, and ad-hoc SQL."""

from __future__ import annotations

import contextlib
import io
import re
from functools import reduce

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.common import ts, ts_to_unix
from chainlens.operators.registry import deployment_history

HEALTH_AS_OF = "2026-10-07 00:00:00"
MAX_ROW_CAP = 10_000
CALLS_JAVA = re.compile(r"(?i)(?<!')\b(?:(?:try_)?reflect|java_method|identifier)\b|\b(?:(?:try_)?reflect|java_method|identifier)\b(?!')")
# A closing semicolon, and white space and remarks behind it.
CLOSING = re.compile(r";(?:[\s;]|--[^\n]*+|/\*(?:[^*]|\*(?!/))*+\*/)*+$")


def ingest_health(actions: DataFrame, blocks: DataFrame, entities: DataFrame, probes: DataFrame,
                  as_of: str = HEALTH_AS_OF) -> DataFrame:
    """One row: table sizes, last dimension refresh, registry size, last landed block and lag."""
    a = actions.agg(F.countDistinct("id").alias("actions"))
    b = blocks.agg(
        F.countDistinct("number").alias("raw_blocks"),
        F.max("number").alias("last_block"),
        F.max_by("timestamp", "number").alias("_last_ts"),
    )
    e = entities.agg(F.countDistinct("entity_id").alias("entities"), F.max("last_refreshed_ts").alias("last_refresh"))
    d = deployment_history(probes).agg(F.count(F.lit(1)).alias("deployments"))
    # Each figure is a one-row aggregate attached as a scalar subquery to the one-row action count.
    last_ts = b.select("_last_ts").scalar()
    lag = F.greatest(F.lit(0).cast("bigint"), (ts_to_unix(ts(as_of)) - last_ts).cast("bigint"))
    return a.select(
        "actions", b.select("raw_blocks").scalar().alias("raw_blocks"), e.select("entities").scalar().alias("entities"),
        e.select("last_refresh").scalar().alias("last_refresh"), d.select("deployments").scalar().alias("deployments"),
        b.select("last_block").scalar().alias("last_block"), lag.alias("lag_seconds"),
    )


def _ingest_health_sql(as_of: str = HEALTH_AS_OF) -> str:
    from chainlens.operators.registry import DEPLOYMENT_HISTORY_SQL

    return f"""
SELECT (SELECT count(DISTINCT id) FROM actions) AS actions, (SELECT count(DISTINCT number) FROM blocks) AS raw_blocks,
       (SELECT count(DISTINCT entity_id) FROM entities) AS entities, (SELECT max(last_refreshed_ts) FROM entities) AS last_refresh,
       (SELECT count(*) FROM ({DEPLOYMENT_HISTORY_SQL})) AS deployments, (SELECT max(number) FROM blocks) AS last_block,
       greatest(0, epoch(TIMESTAMP '{as_of}')::BIGINT - (SELECT arg_max(timestamp, number) FROM blocks))::BIGINT AS lag_seconds
"""


INGEST_HEALTH_SQL = _ingest_health_sql()


def schema_evolve(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read Parquet folders written under older schemas with today's schema: missing columns read NULL.

    Each folder is read with the declared schema (never inferred), so a column added later
    appears as NULL in older files and a removed or renamed column cannot slip in.
    """
    return spark.read.schema(schema).parquet(*paths)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def read_only(spark: SparkSession, text: str) -> DataFrame:
    """The result of one plain query. Inside two pairs of brackets Spark's grammar allows nothing else.

    A query can still call Java methods or start a program. The functions that do the former are refused by
    name, before Spark sees the text, since planning alone may call them; so is ``IDENTIFIER``, which could
    spell such a name. Either may appear as a whole quoted word. Programs show in the query's plan.
    """
    if CALLS_JAVA.search(text):
        raise ValueError("reflect, java_method and IDENTIFIER are not accepted in queries")
    ends = [m.start() for m in re.finditer(";", text) if CLOSING.match(text, m.start())]
    for end in [*ends[::-1], len(text)]:  # a literal may look like a semicolon with a remark
        try:
            found = spark.sql(f"SELECT * FROM (WITH asked AS (\n{text[:end]}\n) SELECT * FROM asked)")
        except ParseException as error:
            refused = error
            continue
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            found.explain("extended")
        if "ScriptTransformation" in plan.getvalue():
            raise ValueError("a query may not start programs")
        return found
    raise ValueError(f"only a single read-only query is accepted: {str(refused)[:200]}") from refused


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str, row_cap: int = 1000) -> DataFrame:
    """Run a user's read-only query over the given tables and views, capped at ``row_cap`` rows.

    The result carries ``truncated``: whether more rows existed. Only a single query that
    writes nothing is accepted; access control proper belongs to the storage layer.
    """
    if not 1 <= row_cap <= MAX_ROW_CAP:
        raise ValueError(f"row_cap must be within 1..{MAX_ROW_CAP}")
    register_views(spark, tables)
    result = read_only(spark, text).limit(row_cap + 1)
    w = Window.partitionBy()  # over at most row_cap + 1 rows
    marked = result.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_i", F.monotonically_increasing_id())
    return marked.withColumn("truncated", F.col("_n") > row_cap).orderBy("_i").limit(row_cap).drop("_n", "_i")


def sql_view_index(views: dict[str, DataFrame]) -> DataFrame:
    """One row per view that user SQL can read: the rows that ``count(*)`` gives, and its columns."""
    rows = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("view_name"), "row_count", F.array(*map(F.lit, df.columns)).alias("column_names")) for name, df in views.items()]
    return reduce(DataFrame.unionByName, rows)
