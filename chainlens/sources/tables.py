"""Typed readers for the landed and stored tables.

Every read names its schema explicitly so a missing or renamed column fails loudly instead of being
inferred, and so older files written before a column existed still read (the column is NULL).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STAT = T.StructType([T.StructField(n, T.IntegerType()) for n in ("base", "shift", "boost", "sync")])

SCHEMAS: dict[str, T.StructType] = {
    "actions": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("sub_index", T.IntegerType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampNTZType()),
        T.StructField("tx_index", T.IntegerType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("system_id", T.StringType()),
        T.StructField("from_addr", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("target_entity_id", T.StringType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("item_index", T.LongType()),
        T.StructField("harvest_id", T.StringType()),
        T.StructField("metadata_json", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]),
    "blocks": T.StructType([
        T.StructField("number", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("transactions", T.ArrayType(T.StructType([
            T.StructField("hash", T.StringType()),
            T.StructField("transactionIndex", T.IntegerType()),
            T.StructField("from", T.StringType()),
            T.StructField("to", T.StringType()),
            T.StructField("input", T.StringType()),
            T.StructField("gasPrice", T.LongType()),
        ]))),
    ]),
    "receipts": T.StructType([
        T.StructField("transactionHash", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("gasUsed", T.LongType()),
        T.StructField("logs", T.ArrayType(T.StructType([
            T.StructField("logIndex", T.IntegerType()),
            T.StructField("address", T.StringType()),
            T.StructField("topics", T.ArrayType(T.StringType())),
            T.StructField("data", T.StringType()),
        ]))),
    ]),
    "registry_probes": T.StructType([
        T.StructField("block_number", T.LongType()),
        T.StructField("system_rank", T.IntegerType()),
        T.StructField("system_id", T.StringType()),
        T.StructField("abi_name", T.StringType()),
        T.StructField("addresses", T.ArrayType(T.StringType())),
    ]),
    "abi_functions": T.StructType([
        T.StructField("system_id", T.StringType()),
        T.StructField("abi_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("fn_name", T.StringType()),
        T.StructField("inputs", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("type", T.StringType()),
        ]))),
    ]),
    "entities": T.StructType(
        [
            T.StructField("entity_id", T.StringType()),
            T.StructField("entity_index", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("owner_address", T.StringType()),
            T.StructField("account_id", T.StringType()),
            T.StructField("account_index", T.IntegerType()),
            T.StructField("account_name", T.StringType()),
        ]
        + [T.StructField(n, T.IntegerType()) for n in ("body", "hand", "face", "background", "color")]
        + [T.StructField("affinities", T.ArrayType(T.StringType()))]
        + [T.StructField(n, T.IntegerType()) for n in ("base_health", "base_power", "base_harmony", "base_violence", "level")]
        + [T.StructField("xp", T.LongType())]
        + [T.StructField(n, T.IntegerType()) for n in ("total_health", "total_power", "total_violence", "total_harmony", "total_slots")]
        + [
            T.StructField("skills", T.ArrayType(T.StructType([
                T.StructField("index", T.IntegerType()),
                T.StructField("points", T.IntegerType()),
            ]))),
            T.StructField("equipment", T.ArrayType(T.IntegerType())),
            T.StructField("build_refreshed_ts", T.TimestampNTZType()),
        ]
        + [T.StructField(n, T.IntegerType()) for n in (
            "strain_boost", "harvest_fertility_boost", "harvest_intensity_boost", "harvest_bounty_boost",
            "rest_recovery_boost", "cooldown_shift", "attack_threshold_shift", "attack_threshold_ratio",
            "attack_spoils_ratio", "defense_threshold_shift", "defense_threshold_ratio", "defense_salvage_ratio")]
        + [
            T.StructField("body_affinity", T.StringType()),
            T.StructField("hand_affinity", T.StringType()),
            T.StructField("first_seen_ts", T.TimestampNTZType()),
            T.StructField("last_refreshed_ts", T.TimestampNTZType()),
        ]
    ),
    "state_reads": T.StructType([
        T.StructField("entity_id", T.StringType()),
        T.StructField("entity_index", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("stats", T.StructType([T.StructField(n, _STAT) for n in ("health", "power", "harmony", "violence")])),
        T.StructField("slots", _STAT),
        T.StructField("traits", T.StructType([T.StructField(n, T.IntegerType()) for n in ("face", "hand", "body", "background", "color")])),
        T.StructField("affinities", T.ArrayType(T.StringType())),
        T.StructField("account_id", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("xp", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("read_ts", T.TimestampNTZType()),
    ]),
    "components": T.StructType([
        T.StructField("entity_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("index", T.IntegerType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("read_ok", T.BooleanType()),
        T.StructField("read_ts", T.TimestampNTZType()),
    ]),
    "account_reads": T.StructType([
        T.StructField("account_id", T.StringType()),
        T.StructField("account_index", T.IntegerType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("signer", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("balance", T.DecimalType(38, 0)),
    ]),
    "item_catalog": T.StructType([T.StructField(n, T.StringType()) for n in (
        "index", "name", "type", "rarity", "for_slot", "flags", "effects", "requirements", "status", "description")]),
    "skill_catalog": T.StructType([T.StructField(n, T.StringType()) for n in (
        "bom_col", "index", "name", "tree", "tier", "tree_req", "max_rank", "cost", "effect", "value", "units",
        "exclusion", "description")]),
    "node_catalog": T.StructType([T.StructField(n, T.StringType()) for n in (
        "index", "name", "status", "drops", "affinity", "level_limit", "yield_index", "scav_cost")]),
    "room_catalog": T.StructType([T.StructField("room_index", T.LongType()), T.StructField("name", T.StringType())]),
}

SCHEMAS["receipt_refetches"] = T.StructType([*SCHEMAS["receipts"], T.StructField("fetched_at", T.TimestampNTZType())])

#: The tables of an export. The list of rooms and the receipts fetched again come from outside and are only read.
TABLES = tuple(name for name in SCHEMAS if name not in ("room_catalog", "receipt_refetches"))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


CATALOGS = ("item_catalog", "skill_catalog", "node_catalog")


def read_catalog_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a catalog CSV file (or folder) with a header row into the catalog's all-text schema.

    Columns are taken by position, whatever the header calls them. Cells may be quoted, with
    doubled quotes inside, and quoted text may span lines. Every cell stays text, so the cleaning
    in :mod:`chainlens.operators.catalogs` decides what a bad index or a blank name is.
    """
    if name not in CATALOGS:
        raise ValueError(f"{name} is not a catalog: expected one of {CATALOGS}")
    return (
        spark.read.schema(SCHEMAS[name]).option("header", True).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_landed_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read landed records kept as JSON lines (one block, receipt or probe per line) with the
    table's declared schema, so the same jobs run on them as on the Parquet copies."""
    return spark.read.schema(SCHEMAS[name]).json(path)


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, root).actions``."""

    def __init__(self, spark: SparkSession, root: str):
        from chainlens.session import ship_package

        ship_package(spark)
        self.spark = spark
        self.root = root

    @property
    def log(self) -> DataFrame:
        """The action log as it is stored for queries: each action once, by day (:mod:`chainlens.sinks.log`)."""
        from chainlens.sinks.log import stored_log

        return stored_log(self.spark, table_path(self.root, "actions"), self.actions)

    @property
    def daily_totals(self) -> DataFrame:
        """Totals of the stored log by day, signer, type, entity and node (:mod:`chainlens.operators.rollup`)."""
        from chainlens.sinks.log import stored_daily_totals

        return stored_daily_totals(self.spark, table_path(self.root, "actions"), self.log)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
