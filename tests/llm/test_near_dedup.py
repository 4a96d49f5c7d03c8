"""Near-duplicate components against all pairs of small tables."""

import random
import re

from chainlens.llm.components import connected_components
from chainlens.llm.near_dedup import drop_near_duplicates, near_duplicates


def expected(rows, words, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    top = {d: d for d in sets}

    def root(d):
        while top[d] != d:
            d = top[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                top[y] = x
    return sorted((d, len(s), root(d), root(d) == d) for d, s in sets.items())


def family(rng, start, n, length, edits):
    """Invented texts: each is a copy of an earlier one with a few words changed."""
    texts = [[f"w{rng.randrange(9000)}" for _ in range(length)]]
    for _ in range(n - 1):
        new = list(rng.choice(texts))
        for _ in range(rng.randint(0, edits)):
            new[rng.randrange(len(new))] = f"x{rng.randrange(9000)}"
        texts.append(new)
    return [(start + i, " ".join(t), 0) for i, t in enumerate(texts)]


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = family(rng, 0, 300, 120, 6) + family(rng, 1000, 60, 25, 2) + family(rng, 2000, 50, 400, 25)
    quoted = " ".join(f"q{i}" for i in range(70))
    rows += [(3000 + i, " ".join(f"u{rng.randrange(10**6)}" for _ in range(60)) + " " + quoted, 0) for i in range(80)]
    rows += [(4000, None, 0), (4001, "", 0), (4002, "One  two", 0), (4003, "one two", 0), (4004, "word " * 50_000, 0), (4005, " ", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    for words, percent in ((3, 85), (5, 80)):
        out = near_duplicates(df, words, percent / 100)
        assert sorted(map(tuple, out.collect())) == expected(rows, words, percent)


def test_odd_rows(spark):
    schema = "doc_id long, text string, node string"
    rows = [(None, "a b c d e f", "x"), (1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "a b c d e f", None), (None, None, "x")]
    out = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, out), key=str) == sorted(
        [(None, 2, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)], key=str)
    kept = drop_near_duplicates(spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "node"] and kept.count() == 4
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(400, 401), (401, 400), (5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {found[i] for i in range(100, 161)} == {100} and {found[i] for i in [7, *range(200, 400)]} == {7}
    assert found[401] == found[400] == 400
