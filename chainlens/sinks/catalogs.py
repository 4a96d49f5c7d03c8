"""Stored catalogs: reload a versioned catalog table from a freshly cleaned file.

A reload computes the catalog to keep (:func:`chainlens.operators.catalogs.catalog_reload`), stamps
it with ``loaded_ts`` and writes it as the next version of the table, so a failed write leaves
the previous catalog current. An empty or missing input is refused before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import catalogs as cat
from chainlens.sinks.versions import read_latest, write_version


def reload_stored_catalog(spark: SparkSession, base: str, incoming: DataFrame | None, mode: str,
                          key: str = "item_index") -> DataFrame:
    """Reload the catalog stored under ``base`` from ``incoming``; return the new stored version."""
    stored = read_latest(spark, base)
    current = stored.drop("loaded_ts") if stored is not None else None
    kept = cat.catalog_reload(current, incoming, mode, key)
    write_version(cat.stamp_loaded(kept), base)
    return read_latest(spark, base)


def store_catalog(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Store a freshly loaded catalog as the next version, stamped with ``loaded_ts``; return it."""
    write_version(cat.stamp_loaded(rows), base)
    return read_latest(spark, base)
