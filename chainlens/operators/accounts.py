"""The account table: who owns entities, through which wallet and operator, and where they were last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.codec import owner_from_account
from chainlens.operators.actions import LATEST_ENTITIES_SQL, STORED_ACTIONS_SQL, latest_entities, signer, stored_actions
from chainlens.operators.harvest import chain_order


def account_directory(actions: DataFrame, entities: DataFrame, account_reads: DataFrame) -> DataFrame:
    """One row per account that was read or owns an entity: names, wallet, operator, entities, last activity and room.

    Actions are summed up per signer and per entity before they meet the accounts, so busy operators and
    entities take one row each.
    """
    real = F.col("account_id").isNotNull() & (F.col("account_id") != "0")
    reads = account_reads.where(real).groupBy("account_id").agg(
        F.max(F.struct("block_number", "account_index"))["account_index"].alias("account_index"),
        F.max(F.when(F.col("account_name").isNotNull(), F.struct("block_number", "account_name")))["account_name"].alias("account_name"),
        F.max(F.struct("block_number", F.lower("signer").alias("signer")))["signer"].alias("signer"))
    log = stored_actions(actions)
    by_signer = log.groupBy(signer().alias("signer")).agg(
        F.max("block_timestamp").alias("_signed"),
        F.max_by("node_id", F.when(F.col("action_type") == "move", F.struct(*chain_order()))).alias("_room"))
    by_entity = log.where("entity_id is not null").groupBy("entity_id").agg(F.max("block_timestamp").alias("_acted"))
    owned = latest_entities(entities).where(real).select("account_id", "entity_id").join(by_entity, "entity_id", "left").groupBy(
        "account_id").agg(F.count(F.lit(1)).alias("entities"), F.max("_acted").alias("_acted"))
    return reads.join(owned, "account_id", "full").join(by_signer, "signer", "left").select(
        "account_id", "account_index", F.nullif("account_name", F.lit("")).alias("account_name"),
        owner_from_account(F.col("account_id")).alias("owner_address"), "signer",
        F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"), F.greatest("_signed", "_acted").alias("last_active_ts"),
        F.col("_room").try_cast("int").alias("room_index"))


#: All columns but ``owner_address``, which takes a hash that SQL lacks.
ACCOUNT_DIRECTORY_SQL = f"""
WITH a AS ({STORED_ACTIONS_SQL}), r AS (SELECT * FROM account_reads WHERE account_id <> '0'),
e AS (SELECT * FROM ({LATEST_ENTITIES_SQL}) WHERE account_id <> '0'),
i AS (SELECT account_id, account_index FROM r QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY block_number DESC, account_index DESC) = 1),
s AS (SELECT account_id, lower(signer) AS signer FROM r QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY block_number DESC, lower(signer) DESC) = 1),
n AS (SELECT account_id, nullif(account_name, '') AS account_name FROM r WHERE account_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY block_number DESC, account_name DESC) = 1),
k AS (SELECT account_id FROM r UNION SELECT account_id FROM e),
o AS (SELECT e.account_id, count(DISTINCT e.entity_id) AS entities, max(a.block_timestamp) AS t FROM e LEFT JOIN a USING (entity_id) GROUP BY 1),
g AS (SELECT lower(from_addr) AS signer, max(block_timestamp) AS t FROM a GROUP BY 1),
m AS (SELECT lower(from_addr) AS signer, TRY_CAST(node_id AS INTEGER) AS room_index FROM a WHERE action_type = 'move'
      QUALIFY row_number() OVER (PARTITION BY lower(from_addr) ORDER BY block_number DESC, tx_index DESC, sub_index DESC) = 1)
SELECT k.account_id, account_index, account_name, signer, coalesce(entities, 0) AS entities, greatest(g.t, o.t) AS last_active_ts, room_index
FROM k LEFT JOIN i USING (account_id) LEFT JOIN s USING (account_id) LEFT JOIN n USING (account_id) LEFT JOIN o USING (account_id)
     LEFT JOIN g USING (signer) LEFT JOIN m USING (signer)
"""
