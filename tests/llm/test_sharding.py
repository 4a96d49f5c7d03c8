"""Shards by bytes: balance, gapless slots, copies together, and odd rows."""

import zlib
from collections import defaultdict

from chainlens.llm.sharding import shard_by_bytes

SCHEMA = "doc_id long, text string, shard string"


def check(rows, out, shards, tolerance):
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in out) == sorted(
        (d or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t, _ in rows)
    held, slots = defaultdict(int), defaultdict(list)
    for r in out:
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert r.law == "bytes" and r.grown_shard is None
    for s in slots.values():
        assert sorted(s) == list(range(len(s)))
    share, longest = sum(held.values()) / shards, max(r.size for r in out)
    assert set(held) <= set(range(shards))
    assert all(abs(held[s] - share) <= 2 * tolerance * share + longest for s in range(shards))


def test_balanced_and_gapless(spark):
    rows = [(i, "wörd " * (i % 90), "x") for i in range(3000)] + [(None, None, "x"), (5, "again", "x"), (5, "again", "x")]
    out = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), shards=7).collect()
    check(rows, out, 7, 0.002)


def test_large_group_of_copies_is_cut_and_small_ones_are_not(spark):
    rows = [(i, "copy " * 50, "x") for i in range(2000)] + [(5000 + i, f"text {i // 3} " * 20, "x") for i in range(3000)]
    out = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    check(rows, out, 8, 0.002)
    where = defaultdict(set)
    for r in out:
        where[r.text_crc32].add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) <= 7


def test_few_rows_and_none(spark):
    out = shard_by_bytes(spark.createDataFrame([(1, "a", "x"), (2, None, None)], SCHEMA)).collect()
    assert len(out) == 2 and all(0 <= r.shard < 40 and r.slot >= 0 for r in out)
    assert shard_by_bytes(spark.createDataFrame([], SCHEMA)).collect() == []
