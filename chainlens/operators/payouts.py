"""Payouts from receipt logs: value writes, drains, and attaching or back-filling action amounts.

A harvest payout shows up in a transaction's receipt as value-component writes on the harvest's
entity: a positive write followed by a zero write (the drain). A positive write alone is a retry
and pays nothing; no drain means the amount stays NULL, never 0.

Values are 256-bit words. They are compared as 64-digit lower-case hex, whose text order is the
numeric order, so the aggregates run natively; only the surviving words are rendered as decimal
text, natively when they fit in 64 bits and through an Arrow-batched UDF otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.codec import hex_to_decimal
from chainlens.functions.common import MONEY, money
from chainlens.operators.actions import STORED_ACTIONS_SQL, latest_entities, stored_actions

# Keccak-256 of the ComponentValueSet(uint256,address,uint256,bytes) event signature.
VALUE_SET_EVENT = "0x6ac31c38682e0128240cf68316d7ae751020d8f74c614e2a30278afcec8a6073"
# Keccak-256 of "component.value": the id of the value component, as a 256-bit number in hex.
VALUE_COMPONENT = "0xb25ea67b55901db62e4b14311a8c1ab178fec3948b4b493a711970a50aa2a2e1"
PAYOUT_TYPES = ("harvest_collect", "harvest_stop", "harvest_liquidate")
ZERO_WORD = "0" * 64


def _word_hex(col: Column) -> Column:
    """A hex quantity (``0x`` optional, any case, any width up to 256 bits) as 64 lower-case digits."""
    body = F.lower(F.regexp_replace(col, "^0[xX]", ""))
    return F.when(F.length(body) <= 64, F.lpad(body, 64, "0"))


def words_to_decimal(df: DataFrame, word: str, out: str) -> DataFrame:
    """Render a 64-hex-digit column as unsigned decimal text.

    Words under 2^64 convert natively; the rest in the same Arrow-batched pass, so the input
    plan is evaluated once. Only surviving rows (writes, drains) reach this step.
    """
    narrow = F.substring(F.col(word), 1, 48) == F.lit("0" * 48)
    native = F.conv(F.substring(F.col(word), 49, 16), 16, 10)
    return df.withColumn(out, F.when(narrow, native).otherwise(hex_to_decimal(F.col(word))))


def value_writes_hex(receipts: DataFrame, world: str, event: str = VALUE_SET_EVENT,
                     component: str = VALUE_COMPONENT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Qualifying value writes as (tx_hash, log_index, entity word, value word), all in hex.

    Logs are filtered where they are read, so none but these few reaches a shuffle. A receipt that was
    delivered twice gives its writes twice. ``keep`` names further receipt columns to carry along.
    """
    logs = receipts.select("transactionHash", *keep, F.explode("logs").alias("l"))
    data = F.lower(F.regexp_replace(F.col("l.data"), "^0[xX]", ""))
    topics = F.col("l.topics")
    ok = (
        (F.lower(F.col("l.address")) == world.lower())
        & (F.size(topics) >= 4)
        & (F.lower(F.get(topics, 0)) == event.lower())
        & (_word_hex(F.get(topics, 1)) == _word_hex(F.lit(component)))
        & (F.length(data) >= 192)
        & (F.substring(data, 65, 64) == F.lpad(F.lit("20"), 64, "0"))
    )
    return logs.filter(ok).select(
        F.col("transactionHash").alias("tx_hash"), *keep, F.col("l.logIndex").alias("log_index"),
        _word_hex(F.get(topics, 3)).alias("entity_word"), F.substring(data, 129, 64).alias("value_word"),
    )


def value_write_extract(receipts: DataFrame, world: str) -> DataFrame:
    """Value-component writes of the world contract as (tx, log index, entity, value) decimal text."""
    w = value_writes_hex(receipts, world).dropDuplicates(["tx_hash", "log_index", "entity_word", "value_word"])
    w = words_to_decimal(w, "entity_word", "entity_id")
    w = words_to_decimal(w, "value_word", "value")
    return w.select("tx_hash", "log_index", "entity_id", "value")


def drain_detect(receipts: DataFrame, world: str, per: tuple[str, ...] = ()) -> DataFrame:
    """Per (tx, entity): the largest write, when the entity has both a zero and a positive write.

    Repeated deliveries change nothing. ``per`` names receipt columns that tell apart several
    receipts of one transaction; each is then judged by its own logs.
    """
    w = value_writes_hex(receipts, world, keep=per)
    d = w.groupBy("tx_hash", *per, "entity_word").agg(
        F.max("value_word").alias("amount_word"), F.min("value_word").alias("_min")
    ).filter((F.col("_min") == ZERO_WORD) & (F.col("amount_word") != ZERO_WORD))
    d = words_to_decimal(d, "entity_word", "entity_id")
    d = words_to_decimal(d, "amount_word", "amount")
    return d.select("tx_hash", *per, "entity_id", "amount")


def payout_key() -> Column:
    """Harvest key of a payout row: its harvest id, else metadata harvest id, else victim harvest id."""
    return F.coalesce(
        F.col("harvest_id"),
        F.get_json_object("metadata_json", "$.harvest_id"),
        F.get_json_object("metadata_json", "$.victim_harvest_id"),
    )


def attach_drains(rows: DataFrame, drains: DataFrame) -> DataFrame:
    """Fill NULL amounts of payout rows from the drain of the same (tx, harvest key).

    Adds ``patched``; non-payout rows and rows that already have an amount are unchanged.
    """
    d = drains.select(
        F.col("tx_hash").alias("_tx"), F.col("entity_id").alias("_key"), F.col("amount").alias("_drain")
    )
    needs = F.col("action_type").isin(*PAYOUT_TYPES) & F.col("amount").isNull()
    keyed = rows.withColumn("_key", F.when(needs, payout_key()))
    d = d.withColumnRenamed("_key", "_dkey")
    j = keyed.join(d, (F.col("tx_hash") == F.col("_tx")) & (F.col("_key") == F.col("_dkey")), "left")
    j = j.withColumn("patched", needs & F.col("_drain").isNotNull())
    return j.withColumn("amount", F.when(F.col("patched"), F.col("_drain")).otherwise(F.col("amount"))).drop(
        "_tx", "_key", "_dkey", "_drain"
    )


def payout_patch(actions: DataFrame, receipts: DataFrame, world: str) -> DataFrame:
    """Back-fill NULL payouts of stored payout rows from re-fetched receipts; never writes 0."""
    rows = stored_actions(actions, F.col("action_type").isin(*PAYOUT_TYPES))
    return attach_drains(rows, drain_detect(receipts, world))


def _plain(amount: Column) -> Column:
    """Decimal text without leading zeros, so that equal numbers are equal texts."""
    return F.regexp_replace(amount, "^0+(?=[0-9])", "")


def payout_drift(actions: DataFrame, refetches: DataFrame, world: str) -> DataFrame:
    """Per day and action type: stored payouts that a later fetch of their receipt fills or changes.

    ``refetches`` has receipts with the time ``fetched_at`` at which each was read again. The latest
    fetch that shows a payout's value decides, provided that it came after the row was stored.
    Whenever any later fetch has a value, the latest one with a value is later too. So one maximum
    per payout key does for the match, and no payout is compared with all of its fetches.
    """
    rows = stored_actions(actions, F.col("action_type").isin(*PAYOUT_TYPES)).withColumn("_key", payout_key())
    fetched = refetches.groupBy(F.col("transactionHash").alias("tx_hash")).agg(F.max("fetched_at").alias("_fetched"))
    values = drain_detect(refetches, world, per=("fetched_at",)).groupBy("tx_hash", F.col("entity_id").alias("_key")).agg(
        F.max("fetched_at").alias("_valued"), F.max_by("amount", "fetched_at").alias("_value"))
    value = F.when(F.col("_valued") > F.col("inserted_at"), F.col("_value"))
    j = rows.join(fetched, "tx_hash", "left").join(values, ["tx_hash", "_key"], "left").withColumn("_value", value)
    changed = _plain(F.col("amount")) != _plain(F.col("_value"))
    change = F.when(changed, money(F.col("_value")) - money(F.col("amount")))
    return j.groupBy(F.to_date("block_timestamp").alias("day"), "action_type").agg(
        F.count(F.lit(1)).alias("payouts"), F.count_if(F.col("_fetched") > F.col("inserted_at")).alias("refetched"),
        F.count_if(F.col("amount").isNull() & F.col("_value").isNotNull()).alias("filled"), F.count_if(changed).alias("changed"),
        F.coalesce(F.sum(change), F.lit(0)).cast(MONEY).alias("net_change"),
    )


def payout_reconcile(actions: DataFrame, entities: DataFrame, account_reads: DataFrame) -> DataFrame:
    """Payouts per (tx, account) against the account's balance change across the block.

    Balance change is balance(block) - balance(block - 1), a missing read counting as 0. The
    payout is gross of tax and the balance change is net of it, so both matches are reported,
    with the tax the difference implies.
    """
    from chainlens.operators.harvest import net_of_tax

    pay = stored_actions(actions, F.col("action_type").isin(*PAYOUT_TYPES) & F.col("amount").isNotNull())
    nets = net_of_tax(actions).select("id", F.col("net").alias("_net"))
    owners = latest_entities(entities).select("entity_id", "account_id").filter(
        F.col("account_id").isNotNull() & (F.col("account_id") != "0")
    )
    # summed per transaction and entity first, so that a busy entity is no hot key of the join with its owner
    per_entity = pay.join(nets, "id", "left").groupBy("tx_hash", "block_number", "entity_id").agg(
        F.sum(money(F.col("amount"))).alias("gross"), F.sum(F.coalesce(F.col("_net"), money(F.col("amount")))).alias("net"))
    per_tx = per_entity.join(owners, "entity_id", "inner").groupBy("tx_hash", "block_number", "account_id").agg(
        F.sum("gross").cast(MONEY).alias("gross"), F.sum("net").cast(MONEY).alias("net"))
    bal = account_reads.groupBy("account_id", "block_number").agg(F.max("balance").alias("balance"))
    now = bal.select("account_id", "block_number", F.col("balance").alias("_after"))
    before = bal.select("account_id", (F.col("block_number") + 1).alias("block_number"), F.col("balance").alias("_before"))
    j = per_tx.join(now, ["account_id", "block_number"], "left").join(before, ["account_id", "block_number"], "left")
    delta = (F.coalesce("_after", F.lit(0)) - F.coalesce("_before", F.lit(0))).cast(MONEY)
    return j.select(
        "tx_hash", "block_number", "account_id", "gross", "net", delta.alias("balance_delta"),
        (delta == F.col("gross")).alias("gross_match"), (delta == F.col("net")).alias("net_match"),
        (F.col("gross") - delta).cast(MONEY).alias("implied_tax"),
    )


PAYOUT_RECONCILE_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}),
e AS (SELECT * FROM entities QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY last_refreshed_ts DESC) = 1),
p AS (SELECT a.*, e.account_id FROM a JOIN e USING (entity_id)
      WHERE a.action_type IN ('harvest_collect','harvest_stop','harvest_liquidate') AND a.amount IS NOT NULL
        AND e.account_id IS NOT NULL AND e.account_id <> '0'),
s AS (SELECT * FROM a WHERE action_type = 'harvest_start'),
t AS (SELECT p.id, TRY_CAST(json_extract_string(s.metadata_json, '$.tax_amt') AS BIGINT) AS tax FROM p JOIN s
        ON p.action_type IN ('harvest_collect','harvest_stop') AND p.harvest_id IS NOT NULL AND s.harvest_id = p.harvest_id
       AND (s.block_number, s.tx_index, s.sub_index) < (p.block_number, p.tx_index, p.sub_index)
      QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY s.block_number DESC, s.tx_index DESC, s.sub_index DESC) = 1),
n AS (SELECT p.*, CAST(p.amount AS DECIMAL(38,0)) AS g,
             CASE WHEN p.action_type IN ('harvest_collect','harvest_stop') AND p.harvest_id IS NOT NULL
                  THEN CAST(p.amount AS DECIMAL(38,0)) - floor(CAST(p.amount AS DECIMAL(38,0)) * coalesce(t.tax, 0) / 10000)
                  ELSE CAST(p.amount AS DECIMAL(38,0)) END AS nt
      FROM p LEFT JOIN t USING (id)),
x AS (SELECT tx_hash, block_number, account_id, CAST(sum(g) AS DECIMAL(38,0)) AS gross, CAST(sum(nt) AS DECIMAL(38,0)) AS net
      FROM n GROUP BY ALL),
b AS (SELECT account_id, block_number, max(balance) AS balance FROM account_reads GROUP BY ALL),
j AS (SELECT x.*, CAST(coalesce(b1.balance, 0) - coalesce(b0.balance, 0) AS DECIMAL(38,0)) AS d FROM x
      LEFT JOIN b b1 ON b1.account_id = x.account_id AND b1.block_number = x.block_number
      LEFT JOIN b b0 ON b0.account_id = x.account_id AND b0.block_number = x.block_number - 1)
SELECT tx_hash, block_number, account_id, gross, net, d AS balance_delta, d = gross AS gross_match, d = net AS net_match,
       CAST(gross - d AS DECIMAL(38,0)) AS implied_tax FROM j
"""
