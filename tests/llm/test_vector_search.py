"""Top-k search against all inner products."""

import random

import pytest
from pyspark.sql import functions as F

from chainlens.llm import vector_search
from chainlens.llm.vector_search import top_neighbours


@pytest.mark.parametrize("shard,block", [(1 << 16, 1 << 12), (100, 10)])
def test_matches_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    rng = random.Random(2)
    rows = [(i, [rng.randint(-9, 9) for _ in range(6)], 1) for i in range(2500)]
    rows += [(3000 + i, [3, 3, 3, 3, 3, 3], 1) for i in range(800)]  # one very common vector
    rows += [(5000, None, 1), (5020, [1, None, 1, 1, 1, 1], 1), (5040, [], None), (None, [1] * 6, 1), (5060, [4, 4], 1), (5061, [1, 1], 1)]
    out = top_neighbours(spark.createDataFrame(rows, "vec_id long, vector array<int>, score int"), F.col("vec_id") % 20 == 0, 7)
    valid = [(i, v) for i, v, _ in rows if i is not None and v and None not in v]
    want = []
    for q, a in valid:
        if q % 20 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in valid if i != q and len(a) == len(b))[:7]
            want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, out.collect())) == sorted(want)


def test_repeated_rows_and_empty_table(spark):
    schema = "vec_id long, vector array<int>"
    out = top_neighbours(spark.createDataFrame([(0, [1, 2]), (0, [1, 2]), (1, [2**20, 1]), (1, [2**20, 1])], schema), F.col("vec_id") == 0)
    assert list(map(tuple, out.collect())) == [(0, 1, 1, 2**20 + 2)]
    assert top_neighbours(spark.createDataFrame([], schema), F.lit(True)).collect() == []
