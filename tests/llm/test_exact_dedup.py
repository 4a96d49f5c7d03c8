"""Exact de-duplication against a plain Python grouping."""

import hashlib
import re
from collections import defaultdict

from chainlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, split_directory

SCHEMA = "doc_id long, text string, kept string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    out = []
    for body, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        sha = hashlib.sha256(body.encode()).hexdigest()
        out += [(d, keep, len(members), d == keep, sha) for d, _ in members]
    return sorted(out, key=str)


ODD = [
    (1, "a b\tc", "x"), (2, "abc", "x"), (3, "a  b c", None), (4, None, "x"), (5, "", "x"), (6, " \n", "x"),
    (7, "é a", "x"), (8, "éa", "x"), (9, "word " * 40_000, "x"), (10, "word" * 40_000, "x"),
    (None, "abc", "x"), (11, "solo", "x"), (12, "same", "x"), (12, "same", "x"), (None, "nameless", "x"),
] + [(100 + i, "hot  copy", "x") for i in range(500)]


def test_matches_plain_grouping(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    for bucket in (1, 8 << 20):
        assert sorted(map(tuple, exact_duplicates(df, bucket).collect()), key=str) == expected(ODD)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(df).collect() == []
    assert drop_exact_duplicates(df).collect() == []


def test_drop_keeps_columns_and_one_of_each(spark):
    out = drop_exact_duplicates(spark.createDataFrame(ODD, SCHEMA))
    assert out.columns == ["doc_id", "text", "kept"]
    rows = out.collect()
    assert sum(r.doc_id is None for r in rows) == 2 and sum(r.doc_id == 12 for r in rows) == 2
    assert {r.doc_id for r in rows} == {d for d, _, _, kept, _ in expected(ODD) if kept}


def test_directory_splits_only_what_is_overfull():
    weights = [0] * 16
    weights[5], weights[6], weights[12] = 40, 40, 10
    directory = split_directory(weights, 50)
    held = defaultdict(int)
    width = 16 // len(directory)
    for i, b in enumerate(directory):
        held[b] += sum(weights[i * width:(i + 1) * width])
    assert max(held.values()) <= 50 and len(set(directory[len(directory) // 2:])) == 1
    assert split_directory([90, 0, 0, 0], 50)[0] != split_directory([90, 0, 0, 0], 50)[-1]
