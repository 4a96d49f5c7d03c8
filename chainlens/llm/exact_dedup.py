"""Exact document de-duplication with an extendible-hash index kept in shared files.

1. Every task reads its documents once, removes white space, and writes index entries: a 64-bit
   key, the normalised bytes, and the documents that carry them. Copies met in one Arrow batch
   share an entry, so a text that fills a third of the corpus arrives as a few entries per task.
2. The directory starts as one bucket. While a bucket holds more bytes than its capacity it is
   split on its next key bit, and the directory doubles when the bucket already uses all its bits.
3. Each owner task takes a range of buckets, reads its entries in key order, and compares the bytes
   of entries that share a key. Different texts on one key are chained and stay apart.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.common import shuffle_partitions, stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BUCKET_BYTES = 8 << 20
#: The directory never outgrows this many bits: beyond it, buckets get larger instead.
MAX_DEPTH = 14

_ENTRY = "key long, n_bytes long, body binary, members array<struct<doc_id: long, n_chars: int>>"
_MEMBER = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_chars", pa.int32())]))


def _index_entries(batches):
    for batch in batches:
        text = pc.fill_null(batch.column("text"), "")
        chars = pc.utf8_length(text).to_pylist()
        members: dict[bytes, list] = {}
        for doc_id, n, raw in zip(batch.column("doc_id").to_pylist(), chars, text.cast(pa.binary()).to_pylist()):
            members.setdefault(raw.translate(None, WHITE_SPACE), []).append({"doc_id": doc_id, "n_chars": n})
        keys = [int.from_bytes(hashlib.blake2b(b, digest_size=8).digest(), "big", signed=True) for b in members]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(map(len, members), pa.int64()),
             pa.array(members, pa.binary()), pa.array(members.values(), _MEMBER)],
            ["key", "n_bytes", "body", "members"],
        )


def split_directory(weights: list[int], capacity: int) -> list[int]:
    """Bucket number of every directory slot, from the bytes under each prefix of the deepest level.

    ``weights`` has 2**n entries. The result has 2**g entries, g <= n, the global depth reached:
    neighbouring slots that share a bucket number point to one bucket of lesser depth.
    """
    deepest = len(weights).bit_length() - 1
    below = [0, *accumulate(weights)]
    depth, directory, buckets = 0, [0], 1
    waiting = [(0, 0, 0)]  # bucket number, its key prefix, the bits of that prefix
    while waiting:
        bucket, prefix, bits = waiting.pop()
        width = deepest - bits
        if bits == deepest or below[(prefix + 1) << width] - below[prefix << width] <= capacity:
            continue
        if bits == depth:
            directory = [b for b in directory for _ in range(2)]
            depth += 1
        half = 1 << (depth - bits - 1)
        middle = (2 * prefix + 1) * half
        directory[middle:middle + half] = [buckets] * half
        waiting += [(bucket, 2 * prefix, bits + 1), (buckets, 2 * prefix + 1, bits + 1)]
        buckets += 1
    return directory


def _owners(entries: DataFrame, bucket_bytes: int, tasks: int) -> list[int]:
    """Owner task of every directory slot; owners take neighbouring buckets of about equal bytes."""
    found = dict(
        entries.groupBy(F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("prefix"))
        .agg(F.sum("n_bytes")).collect()  # at most 2**MAX_DEPTH rows
    )
    weights = [found.get(i, 0) for i in range(1 << MAX_DEPTH)]
    total = sum(weights)
    directory = split_directory(weights, max(bucket_bytes, 2 * total >> MAX_DEPTH, 1))
    width = len(weights) // len(directory)
    below, start, owners = 0, {}, []
    for i, bucket in enumerate(directory):
        owners.append(start.setdefault(bucket, min(tasks - 1, below * tasks // max(total, 1))))
        below += sum(weights[i * width:(i + 1) * width])
    return owners


def _chain(batches):
    """Number the different texts of each key; the entries arrive in key order."""
    key, texts = None, []
    for batch in batches:
        chain, digest = [], []
        for k, body in zip(batch.column("key").to_pylist(), batch.column("body").to_pylist()):
            if k != key:
                key, texts = k, []
            place = next((i for i, (other, _) in enumerate(texts) if other == body), len(texts))
            if place == len(texts):
                texts.append((body, hashlib.sha256(body).hexdigest()))
            chain.append(place)
            digest.append(texts[place][1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(chain, pa.int32()), pa.array(digest, pa.string()), batch.column("members")],
            ["key", "chain", "text_sha256", "members"],
        )


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same after removing ASCII white space. Of equal texts the
    longest original (in code points) stays, then the smallest ``doc_id``. A null text counts as
    empty; all empty texts form one group. A null ``doc_id`` ranks last. When a ``doc_id`` is
    repeated within a group, all its rows carry the same verdict. An empty table gives no rows.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    entries = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index_entries, _ENTRY), "index")
    tasks = shuffle_partitions(spark)
    owners = _owners(entries, bucket_bytes, tasks)
    depth = len(owners).bit_length() - 1
    slot = F.shiftrightunsigned("key", 64 - depth).cast("int") if depth else F.lit(0)
    table = F.expr(f"cast(split('{','.join(map(str, owners))}', ',') as array<int>)")
    chained = (
        entries.repartitionById(tasks, F.get(table, slot)).sortWithinPartitions("key")
        .select("key", "body", "members")
        .mapInArrow(_chain, "key long, chain int, text_sha256 string, members array<struct<doc_id: long, n_chars: int>>")
    )
    # the smallest of (shorter, id is null, id): the longest text, then the smallest id
    best = F.array_min(F.transform("members", lambda m: F.struct(
        (-m["n_chars"]).alias("shorter"), m["doc_id"].isNull().alias("unnamed"), m["doc_id"].alias("doc_id"))))
    group = Window.partitionBy("key", "chain")
    return (
        chained.withColumn("best", best)
        .select("members", "text_sha256", F.min("best").over(group)["doc_id"].alias("keep_id"),
                F.sum(F.size("members")).over(group).alias("group_size"))
        .select(F.explode("members").alias("m"), "keep_id", "group_size", "text_sha256")
        .select(F.col("m.doc_id").alias("doc_id"), "keep_id", "group_size",
                F.col("m.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies, all columns kept.

    Rows that share a ``doc_id`` stay together if any of them stays. Rows without one always stay,
    because no verdict can name them.
    """
    dropped = (
        exact_duplicates(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("dropped_id"))
        .agg(F.max("kept").alias("any_kept")).where("not any_kept").select("dropped_id")
    )
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
