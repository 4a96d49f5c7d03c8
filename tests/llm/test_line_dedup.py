"""Fuzzy lines against all pairs of small tables."""

import random
from collections import defaultdict

from chainlens.llm import line_dedup
from chainlens.llm.line_dedup import fuzzy_lines

SCHEMA = "doc_id long, text string, kept string"


def similar(a, b):
    x, y = ({line[i:i + 8] for i in range(max(1, len(line) - 7))} for line in (a, b))
    return 10 * len(x & y) >= 6 * len(x | y)


def test_matches_all_pairs(spark):
    rng = random.Random(6)
    base = [" ".join(f"word{rng.randrange(10**5)}" for _ in range(14)) for _ in range(40)]
    texts = [b[:rng.randrange(len(b))] + rng.choice("xyz ") + b[60:] if rng.random() < 0.5 else b for b in base * 6]
    texts = [b if rng.random() < 0.6 else b.replace("word", "Word", 1) for b in texts] + ["short", "short", "shorn", "", "  "]
    rng.shuffle(texts)
    rows = [(i, "\n".join(texts[i * 5:i * 5 + 5]), "x") for i in range(len(texts) // 5)] + [(900, None, "x"), (901, "x" * 70_000, None)]
    out = fuzzy_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    lines = {(d, n): t.strip(" ").lower() for d, text, _ in rows if text is not None for n, t in enumerate(text.split("\n"))}
    assert {(r.doc_id, r.line_no) for r in out} == set(lines) and len(out) == len(lines)
    top = {t: t for t in lines.values() if t}

    def root(t):
        while top[t] != t:
            t = top[t]
        return t

    for a in top:
        for b in top:
            if a < b and similar(a, b):
                top[root(a)] = root(b)
    want, got = defaultdict(set), defaultdict(set)
    for r in out:
        t = lines[r.doc_id, r.line_no]
        if not t:
            assert r.kept and r.component is None
            continue
        want[root(t)].add((r.doc_id, r.line_no))
        got[r.component].add((r.doc_id, r.line_no))
        assert r.kept == ((r.doc_id, r.line_no) == min(p for p, u in lines.items() if u and root(u) == root(t)))
    assert sorted(map(sorted, want.values())) == sorted(map(sorted, got.values()))


def test_one_changed_character_links_short_lines(spark):
    rng = random.Random(4)
    rows = []
    for i in range(62):
        line = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(38 + i % 31)).join("<>")
        at = rng.randrange(5, len(line) - 5)
        rows.append((i, f"{line}\n{line[:at]}7{line[at + 1:]}", None))
    out = fuzzy_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.line_no) for r in out if r.kept} == {(i, 0) for i in range(62)}


def test_lines_unlike_the_first_of_their_band_still_meet(spark, monkeypatch):
    """One band holds all lines; its first line is like one other, and blocks hold a few lines each."""
    monkeypatch.setattr(line_dedup, "BLOCK", 300)
    rng = random.Random(8)
    lines = []
    for _ in range(40):
        line = "".join(rng.choice("abcdefghijklmnop ") for _ in range(60))
        lines += [line, f"{line[:45]}7{line[46:]}"]
    texts = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(lines)], "id long, line string, chars int")
    tied = spark.createDataFrame([(5, i, 0) for i in range(1, 80)], "band long, key long, first long")
    known = spark.createDataFrame([(1, 0), (0, 0)], "node long, component long")
    found = line_dedup._with_all_lines(tied, known, texts, 0.6).collect()
    assert {(min(r), max(r)) for r in found} == {(i, i + 1) for i in range(2, 80, 2)}


def test_empty_table(spark):
    assert fuzzy_lines(spark.createDataFrame([], SCHEMA)).collect() == []
