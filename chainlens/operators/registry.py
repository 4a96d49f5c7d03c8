"""System registry and landed chain records: deployments, contract matching, receipts, dispatch.

Registry probes and ABI entries are bounded by the number of game systems and their redeploys
(hundreds of rows), so the tables derived from them are broadcast into the block-sized jobs,
after a row-count check. Blocks and receipts grow with the chain; they are read with explicit
schemas, exploded, filtered by address before any decoding, and never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from chainlens.functions.common import unix_to_ts

SPLIT_BLOCK = 32_000_000
ADDRESS = r"^0x[0-9a-fA-F]{40}$"
LATEST_PROBE = -1  # grouping key of the probe taken at "latest" (no block number)


# ---------------------------------------------------------------- deployments


def probe_winners(probes: DataFrame) -> DataFrame:
    """(probe, system, address) after the in-probe rules: first address, lowest rank keeps it."""
    first = probes.select(
        "block_number", "system_rank", "system_id", F.lower(F.get("addresses", 0)).alias("address")
    ).filter(F.col("address").isNotNull()).distinct()
    probe = F.coalesce(F.col("block_number"), F.lit(LATEST_PROBE))
    return first.groupBy(probe.alias("_probe"), "address").agg(
        F.min_by(F.struct("system_id", "block_number"), F.struct("system_rank", "system_id")).alias("w")
    ).select("_probe", F.col("w.block_number").alias("block_number"), F.col("w.system_id").alias("system_id"), "address")


def deployment_history(probes: DataFrame) -> DataFrame:
    """Every (system, address) that won a probe, with first and last block and probe count."""
    w = probe_winners(probes)
    return w.groupBy("system_id", "address").agg(
        F.min("block_number").alias("first_seen_block"),
        F.max("block_number").alias("last_seen_block"),
        F.countDistinct("_probe").alias("probes"),
    )


def _history_sql(where: str = "true") -> str:
    return f"""
SELECT system_id, address, min(block_number) AS first_seen_block, max(block_number) AS last_seen_block,
       count(DISTINCT coalesce(block_number, {LATEST_PROBE})) AS probes
FROM (SELECT DISTINCT block_number, system_rank, system_id, lower(addresses[1]) AS address FROM registry_probes
      WHERE lower(addresses[1]) IS NOT NULL AND ({where})
      QUALIFY row_number() OVER (PARTITION BY coalesce(block_number, {LATEST_PROBE}), lower(addresses[1])
                                 ORDER BY system_rank, system_id) = 1)
GROUP BY system_id, address
"""


DEPLOYMENT_HISTORY_SQL = _history_sql()


def deployment_merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Widen stored (system, address) intervals with incoming ones; NULL bounds are ignored."""
    s = stored.select("system_id", "address", "first_seen_block", "last_seen_block", F.lit(True).alias("_stored"))
    i = incoming.select("system_id", "address", "first_seen_block", "last_seen_block", F.lit(False).alias("_stored"))
    return s.unionByName(i).groupBy("system_id", "address").agg(
        F.min("first_seen_block").alias("first_seen_block"),
        F.max("last_seen_block").alias("last_seen_block"),
        (~F.max("_stored")).alias("is_new"),
    )


def split_probes(probes: DataFrame, split: int = SPLIT_BLOCK) -> tuple[DataFrame, DataFrame]:
    old = F.col("block_number").isNotNull() & (F.col("block_number") <= split)
    return probes.filter(old), probes.filter(~old | F.col("block_number").isNull())


DEPLOYMENT_MERGE_SQL = f"""
WITH s AS ({_history_sql(f"block_number IS NOT NULL AND block_number <= {SPLIT_BLOCK}")}),
i AS ({_history_sql(f"block_number IS NULL OR block_number > {SPLIT_BLOCK}")}),
u AS (SELECT *, true AS st FROM s UNION ALL SELECT *, false FROM i)
SELECT system_id, address, min(first_seen_block) AS first_seen_block, max(last_seen_block) AS last_seen_block,
       NOT bool_or(st) AS is_new
FROM u GROUP BY system_id, address
"""


def current_deployment(history: DataFrame) -> DataFrame:
    """Per system, the address seen most recently (NULL last block counts as -1)."""
    w = Window.partitionBy("system_id").orderBy(
        F.desc(F.coalesce("last_seen_block", F.lit(-1))), F.desc(F.coalesce("first_seen_block", F.lit(-1))),
        F.asc("address"),
    )
    # The history has one row per deployment: a registry-sized window.
    return history.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "system_id", "address", "last_seen_block"
    )


CURRENT_DEPLOYMENT_SQL = f"""
SELECT system_id, address, last_seen_block FROM ({DEPLOYMENT_HISTORY_SQL})
QUALIFY row_number() OVER (PARTITION BY system_id ORDER BY coalesce(last_seen_block, -1) DESC,
                           coalesce(first_seen_block, -1) DESC, address) = 1
"""


def new_deployments(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh (system, address) pairs absent from the known ones."""
    return fresh.select("system_id", "address").subtract(known.select("system_id", "address"))


NEW_DEPLOYMENTS_SQL = f"""
SELECT system_id, address FROM ({_history_sql(f"block_number IS NULL OR block_number > {SPLIT_BLOCK}")})
EXCEPT
SELECT system_id, address FROM ({_history_sql(f"block_number IS NOT NULL AND block_number <= {SPLIT_BLOCK}")})
"""


def registry_snapshot(history: DataFrame) -> DataFrame:
    """Per system: addresses in order of first sighting, counts, redeploy flag, and registry totals."""
    per = history.groupBy("system_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.coalesce("first_seen_block", F.lit(2**62)).alias("o"), F.col("address").alias("a")
        ))).alias("_l"),
        F.count(F.lit(1)).alias("n_addresses"),
    )
    totals = history.agg(
        F.countDistinct("system_id").alias("total_systems"), F.countDistinct("address").alias("total_addresses")
    )
    return per.select(
        "system_id", F.transform("_l", lambda x: x["a"]).alias("addresses"), "n_addresses",
        (F.col("n_addresses") > 1).alias("redeployed"),
        totals.select("total_systems").scalar().alias("total_systems"),
        totals.select("total_addresses").scalar().alias("total_addresses"),
    )


REGISTRY_SNAPSHOT_SQL = f"""
WITH h AS ({DEPLOYMENT_HISTORY_SQL})
SELECT system_id, list(address ORDER BY first_seen_block NULLS LAST, address) AS addresses, count(*) AS n_addresses,
       count(*) > 1 AS redeployed, (SELECT count(DISTINCT system_id) FROM h) AS total_systems,
       (SELECT count(DISTINCT address) FROM h) AS total_addresses
FROM h GROUP BY system_id
"""


# ---------------------------------------------------------------- landed blocks and receipts


def block_range_scan(blocks: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Every landed transaction of blocks lo..hi (inclusive), once per (block, hash)."""
    return _landed_transactions(blocks, lo, hi).dropDuplicates(["block_number", "hash"])


def _landed_transactions(blocks: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    b = blocks
    if lo is not None:
        b = b.filter(F.col("number") >= lo)
    if hi is not None:
        b = b.filter(F.col("number") <= hi)
    tx = b.select("number", "timestamp", F.explode("transactions").alias("t"))
    return tx.select(
        F.col("number").alias("block_number"), unix_to_ts(F.col("timestamp")).alias("block_timestamp"),
        F.col("t.hash").alias("hash"), F.col("t.transactionIndex").alias("tx_index"),
        F.col("t.from").alias("from_addr"), F.col("t.to").alias("to_addr"), F.col("t.input").alias("input"),
        F.col("t.gasPrice").alias("gas_price"),
    )


BLOCK_RANGE_SCAN_SQL = """
SELECT DISTINCT ON (block_number, hash) * FROM (
  SELECT number AS block_number, make_timestamp(timestamp * 1000000) AS block_timestamp, t.hash AS hash,
         t.transactionIndex AS tx_index, t."from" AS from_addr, t."to" AS to_addr, t.input AS input, t.gasPrice AS gas_price
  FROM (SELECT number, timestamp, unnest(transactions) AS t FROM blocks))
"""


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """One receipt per transaction hash (repeated deliveries are identical)."""
    return receipts.dropDuplicates(["transactionHash"])


def _hex_data(col: Column) -> Column:
    low = F.lower(col)
    return F.when(low.startswith("0x"), low).otherwise(F.concat(F.lit("0x"), low))


def receipt_log_scan(receipts: DataFrame) -> DataFrame:
    """One row per receipt log with lower-cased address, topics and ``0x`` data."""
    logs = distinct_receipts(receipts).select(
        "transactionHash", "status", F.explode("logs").alias("l")
    )
    return logs.select(
        F.col("transactionHash").alias("tx_hash"), F.col("l.logIndex").alias("log_index"),
        F.lower("l.address").alias("address"), F.transform("l.topics", lambda x: F.lower(x)).alias("topics"),
        F.size("l.topics").alias("n_topics"), _hex_data(F.col("l.data")).alias("data"), "status",
    )


RECEIPT_LOG_SCAN_SQL = """
WITH r AS (SELECT DISTINCT ON (transactionHash) * FROM receipts),
l AS (SELECT transactionHash, status, unnest(logs) AS l FROM r)
SELECT transactionHash AS tx_hash, l.logIndex AS log_index, lower(l.address) AS address,
       list_transform(l.topics, lambda x: lower(x)) AS topics, CAST(len(l.topics) AS INTEGER) AS n_topics,
       CASE WHEN lower(l.data) LIKE '0x%' THEN lower(l.data) ELSE '0x' || lower(l.data) END AS data, status
FROM l
"""


def known_addresses(probes: DataFrame) -> DataFrame:
    """Every address any probe listed (any element, any height), with its lowest-rank system."""
    every = probes.select("system_rank", "system_id", F.explode("addresses").alias("a")).select(
        "system_rank", "system_id", F.lower("a").alias("address")
    ).filter(F.col("address").isNotNull())
    return every.groupBy("address").agg(
        F.min_by("system_id", F.struct("system_rank", "system_id")).alias("system_id")
    )


def contract_match(blocks: DataFrame, probes: DataFrame) -> DataFrame:
    """Landed transactions sent to any address ever reported for a system, once per hash."""
    # other contracts' traffic goes before repeated deliveries are removed, so it is never shuffled
    tx = _landed_transactions(blocks).filter(F.col("to_addr").rlike(ADDRESS))
    known = known_addresses(probes)
    return tx.join(known, F.lower(F.col("to_addr")) == F.col("address"), "inner").drop("address").dropDuplicates(["hash"])


def _known_sql() -> str:
    return """
SELECT address, arg_min(system_id, (system_rank, system_id)) AS system_id
FROM (SELECT system_rank, system_id, lower(unnest(addresses)) AS address FROM registry_probes) WHERE address IS NOT NULL
GROUP BY address
"""


CONTRACT_MATCH_SQL = f"""
WITH k AS ({_known_sql()}), t AS ({BLOCK_RANGE_SCAN_SQL})
SELECT DISTINCT ON (hash) hash AS tx_hash, block_number, to_addr, k.system_id
FROM t JOIN k ON lower(t.to_addr) = k.address WHERE regexp_matches(to_addr, '^0x[0-9a-fA-F]{{40}}$')
"""


def receipt_enrich(matched: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipt status and gas on matched transactions; no receipt means status 1, gas NULL."""
    r = distinct_receipts(receipts).select(
        F.col("transactionHash").alias("hash"), F.col("status").alias("_status"), F.col("gasUsed").alias("_gas"),
        F.lit(True).alias("_has"),
    )
    j = matched.join(r, "hash", "left")
    return j.withColumns({
        "status": F.coalesce("_status", F.lit(1)),
        "gas_used": F.when(F.col("_gas") != 0, F.col("_gas")),
        "has_receipt": F.coalesce("_has", F.lit(False)),
    }).drop("_status", "_gas", "_has")


RECEIPT_ENRICH_SQL = f"""
WITH m AS ({CONTRACT_MATCH_SQL}), r AS (SELECT DISTINCT ON (transactionHash) * FROM receipts)
SELECT m.tx_hash, coalesce(r.status, 1) AS status, nullif(r.gasUsed, 0) AS gas_used, r.transactionHash IS NOT NULL AS has_receipt
FROM m LEFT JOIN r ON r.transactionHash = m.tx_hash
"""


def calldata(input_hex: Column) -> Column:
    """Hex calldata (``0x`` optional, any case) as bytes."""
    body = F.regexp_replace(input_hex, "^0[xX]", "")
    return F.unhex(body)


def method_sig(raw: Column) -> Column:
    return F.when(F.length(raw) >= 4, F.concat(F.lit("0x"), F.lower(F.hex(F.substring(raw, 1, 4))))).otherwise(F.lit("0x"))


def raw_tx_build(blocks: DataFrame, receipts: DataFrame, probes: DataFrame) -> DataFrame:
    """Matched game transactions with decoded calldata bytes, selector, receipt status and gas."""
    m = receipt_enrich(contract_match(blocks, probes), receipts)
    raw = calldata(F.col("input"))
    return m.select(
        F.col("hash").alias("tx_hash"), "block_number", "block_timestamp", "tx_index", "from_addr", "to_addr",
        method_sig(raw).alias("method_sig"), "system_id", raw.alias("raw_calldata"), "status", "gas_used",
        F.col("gas_price").alias("gas_price_wei"),
    )


RAW_TX_BUILD_SQL = f"""
WITH k AS ({_known_sql()}), t AS ({BLOCK_RANGE_SCAN_SQL}), r AS (SELECT DISTINCT ON (transactionHash) * FROM receipts),
m AS (SELECT DISTINCT ON (hash) t.*, k.system_id FROM t JOIN k ON lower(t.to_addr) = k.address
      WHERE regexp_matches(to_addr, '^0x[0-9a-fA-F]{{40}}$')),
c AS (SELECT *, unhex(regexp_replace(input, '^0[xX]', '')) AS raw FROM m)
SELECT hash AS tx_hash, block_number, block_timestamp, tx_index, from_addr, to_addr,
       CASE WHEN octet_length(raw) >= 4 THEN '0x' || lower(hex(raw[1:4])) ELSE '0x' END AS method_sig,
       system_id, raw AS raw_calldata, coalesce(r.status, 1) AS status, nullif(r.gasUsed, 0) AS gas_used,
       gas_price AS gas_price_wei
FROM c LEFT JOIN r ON r.transactionHash = c.hash
"""


# ---------------------------------------------------------------- ABI function table and dispatch


ABI_FUNCTION_TABLE_COLUMNS = ("system_id", "selector", "signature", "fn_name", "arg_types", "source")


def selector_dispatch(raw_tx: DataFrame, functions: DataFrame) -> DataFrame:
    """Find each matched transaction's function, or why not: unknown system, short calldata, unknown selector."""
    systems = functions.select("system_id").distinct().withColumn("_sys_known", F.lit(True))
    fns = functions.select(
        F.col("system_id").alias("_fsys"), F.col("selector").alias("_sel"), "signature", "fn_name", "arg_types",
        "arg_names", "source",
    )
    sel = F.concat(F.lit("0x"), F.lower(F.hex(F.substring("raw_calldata", 1, 4))))
    j = raw_tx.join(systems, "system_id", "left").withColumn("selector", sel)
    j = j.join(
        fns, (F.col("system_id") == F.col("_fsys")) & (F.col("selector") == F.col("_sel")), "left"
    ).drop("_fsys")
    outcome = (
        F.when(F.col("_sys_known").isNull(), "unknown_system")
        .when(F.coalesce(F.length("raw_calldata"), F.lit(0)) < 4, "decode_error")
        .when(F.col("_sel").isNull(), "unknown_selector")
        .otherwise("ok")
    )
    return j.withColumn("outcome", outcome).drop("_sys_known", "_sel")


def decode_dead_letters(dispatched: DataFrame) -> DataFrame:
    """Transactions that could not be dispatched, with the reason."""
    return dispatched.filter(F.col("outcome") != "ok").select(
        "tx_hash", "to_addr", "system_id", "selector", F.col("outcome").alias("reason")
    )


def unknown_selector_summary(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.groupBy("system_id", "selector", "reason").agg(F.count(F.lit(1)).alias("failures"))


def gas_costs(raw_tx: DataFrame) -> DataFrame:
    """Per signer and system: transactions, how many were reverted or have no known fee, and fees in wei."""
    fee = F.col("gas_used").cast("decimal(19,0)") * F.col("gas_price_wei").cast("decimal(19,0)")
    rows = raw_tx.select(F.lower("from_addr").alias("signer"), "system_id", (F.col("status") == 0).alias("_reverted"), fee.alias("_fee"))
    nothing = F.lit(0).cast("decimal(38,0)")
    return rows.groupBy("signer", "system_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("_reverted").alias("reverted"),
        F.count_if(F.col("_fee").isNull()).alias("unpriced"),
        F.coalesce(F.sum("_fee").cast("decimal(38,0)"), nothing).alias("fee_wei"),
        F.coalesce(F.sum(F.when(F.col("_reverted"), F.col("_fee"))).cast("decimal(38,0)"), nothing).alias("reverted_fee_wei"),
    )


GAS_COSTS_SQL = f"""
WITH r AS (SELECT lower(from_addr) AS signer, system_id, status, gas_used::HUGEINT * gas_price_wei AS fee FROM ({RAW_TX_BUILD_SQL}))
SELECT signer, system_id, count(*) AS transactions, count(*) FILTER (status = 0) AS reverted,
       count(*) FILTER (fee IS NULL) AS unpriced, coalesce(sum(fee), 0)::DECIMAL(38,0) AS fee_wei,
       coalesce(sum(fee) FILTER (status = 0), 0)::DECIMAL(38,0) AS reverted_fee_wei
FROM r GROUP BY 1, 2
"""
