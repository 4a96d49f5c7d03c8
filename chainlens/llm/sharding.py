"""Shards of near-equal bytes by histogram sort.

Every document gets a 64-bit key: the hash of its text in the high half, that of its id in the low
half, so copies lie next to each other and a very large group of copies can still be cut. The keys'
space is then probed: all partitions count the exact bytes and rows below a set of candidate
boundaries, and the probes close in on each target until a boundary is near enough. Only then are
the rows exchanged, once. The counts below the probes also give every row its place in its shard.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.common import stored

#: A row costs this many bytes besides its text.
ROW_BYTES = 16
LOW, HIGH, GROUP = -(1 << 63), 1 << 63, 1 << 32


def _count_below(keyed: DataFrame, probes: list[int]) -> list[tuple[int, int]]:
    """Exact (bytes, rows) with a key below each probe, counted in every partition."""
    edges = np.array(probes, dtype=np.int64)

    def count(batches):
        held = np.zeros((2, len(edges) + 1), dtype=np.int64)
        for batch in batches:
            place = np.searchsorted(edges, batch.column("key").to_numpy(), side="right")
            np.add.at(held[0], place, batch.column("size").to_numpy())
            np.add.at(held[1], place, 1)
        at = np.flatnonzero(held[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[0][at]), pa.array(held[1][at])], ["at", "size", "n"])

    found = (
        keyed.select("key", "size").mapInArrow(count, "at long, size long, n long")
        .groupBy("at").agg(F.sum("size"), F.sum("n")).collect()  # a row for each probe at most
    )
    held = np.zeros((2, len(edges) + 1), dtype=np.int64)
    for at, size, n in found:
        held[:, at] = size, n
    return [tuple(map(int, x)) for x in held.cumsum(axis=1)[:, :-1].T]


def _probes(low: int, high: int, n: int) -> list[int]:
    """Up to ``n`` keys strictly between two others, between groups of copies while there is room."""
    step = GROUP if high - low > 2 * GROUP else 1
    found = {(low + (high - low) * i // (n + 1)) // step * step for i in range(1, n + 1)}
    return [p for p in found if low < p < high]


def find_splitters(
    keyed: DataFrame, shards: int, tolerance: float, probes: int
) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """The ``shards - 1`` boundary keys, and the (bytes, rows) below every key that was probed."""
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    below = {LOW: (0, 0), HIGH: (total, rows)}
    targets = [total * i / shards for i in range(1, shards)]
    spread = [LOW + (HIGH - LOW) * i // (shards * probes) for i in range(1, shards * probes)]
    wanted = spread if rows else []
    while wanted:
        below |= zip(wanted, _count_below(keyed, wanted))
        known = sorted(below)
        sizes = [below[k][0] for k in known]
        splitters, more = [], set()
        for target in targets:
            right = min(bisect_right(sizes, target), len(known) - 1)
            low, high = known[right - 1], known[right]
            nearest = min(low, high, key=lambda k: abs(below[k][0] - target))
            splitters.append(nearest)
            if abs(below[nearest][0] - target) > tolerance * total / shards and below[high][1] - below[low][1] > 1:
                more.update(_probes(low, high, probes))
        wanted = sorted(more)
    return (splitters if rows else []), below


def shard_by_bytes(docs: DataFrame, shards: int = 40, tolerance: float = 0.002, probes: int = 32) -> DataFrame:
    """Give every row of ``docs`` a shard and a place in it.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is the text's
    UTF-8 length plus a fixed row cost; a null text has length 0 and the checksum of an empty one.
    Shards are numbered from 0 and differ from an equal share of the bytes by ``tolerance`` of a
    share, or by half a document where none ends closer. ``slot`` counts from 0 without gaps.
    ``grown_shard`` is null: adding a shard moves rows between all of them. Copies stay in one
    shard unless a boundary has to cut their group. Repeated rows are placed one by one, rows with
    a null ``doc_id`` too. An empty table gives no rows. Other columns are ignored.

    ``probes`` is the number of candidate boundaries per shard and step of the search. Raise it for
    very large tables: a task orders the rows between two of them.
    """
    text = F.coalesce("text", F.lit(""))
    doc = F.xxhash64("doc_id", F.lit(7))
    keyed = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32).bitwiseOR(doc.bitwiseAND(GROUP - 1)).alias("key"),
        ),
        "shard-keys",
    )
    splitters, below = find_splitters(keyed, shards, tolerance, probes)
    known = sorted(k for k in below if k < HIGH)
    first = [bisect_right(splitters, k) for k in known]  # the shard that starts at or holds each probe
    starts = [0, *(below[k][1] for k in splitters)]
    edges = np.array(known, dtype=np.int64)
    shard_of = np.array(first, dtype=np.int32)
    ahead = np.array([below[k][1] - starts[s] for k, s in zip(known, first)], dtype=np.int64)

    def place(batches):
        for batch in batches:
            at = np.searchsorted(edges, batch.column("key").to_numpy(), side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(at), pa.array(shard_of[at]), pa.array(ahead[at])],
                [*batch.schema.names, "range", "shard", "ahead"],
            )

    kind = keyed.schema["doc_id"].dataType.simpleString()
    placed = keyed.mapInArrow(
        place, f"doc_id {kind}, size long, text_crc32 long, key long, range long, shard int, ahead long")
    in_range = Window.partitionBy("range").orderBy("key", "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("ahead") + F.row_number().over(in_range) - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
