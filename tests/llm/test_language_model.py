"""The language model: exact counts, a proper distribution, and better held-out scores."""

import math
import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainlens.llm import language_model
from chainlens.llm.language_model import EliasFano, SpellingModel, Trie, score_texts


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0, 7], list(range(300)), sorted(random.Random(1).choices(range(10**6), k=5000))])
def test_elias_fano_round_trip(values):
    coded = EliasFano(np.array(values, np.int64))
    assert coded[np.arange(len(values))].tolist() == values and coded.decoded().tolist() == values


def test_spellings_share_one_unit_of_probability(spark):
    words = [b"ab", b"aab", b"b", b"bba", b"abab", b"a"]
    model = SpellingModel(spark.createDataFrame([(w,) for w in words], "word binary"))
    total = sum((10 ** model.score([bytes(w) for w in product(b"ab", repeat=n)])).sum() for n in range(1, 9))
    assert 0.5 < total <= 1.001


def test_trie_keeps_every_ngram(spark):
    rng = random.Random(3)
    texts = [[rng.randrange(2000) for _ in range(3)] for _ in range(5000)] + [[7, 7, 7]] * 2_000_000
    grams = spark.createDataFrame(pa.table(dict(zip(("g0", "g1", "g2"), map(pa.array, zip(*texts))))))
    trie = Trie(grams, 3, "test-trie")
    for n, level in enumerate(trie.levels, 1):
        want = Counter(tuple(t[:n]) for t in texts)
        assert level.size == len(want) and level.count.values.tolist() == [want[g] for g in sorted(want)]


def test_ngrams_that_go_on_in_the_next_range(spark, monkeypatch):
    """Ranges of about 50 n-grams, while one word begins half of them and one pair a quarter."""
    monkeypatch.setattr(language_model, "_RANGE", 50)
    monkeypatch.setattr(language_model, "_BLOCK", 64)
    rng = random.Random(5)
    texts = [(7 if i % 2 else rng.randrange(300), 7 if i % 4 == 1 else rng.randrange(300), rng.randrange(70_000)) for i in range(3000)] + [(7, 7, 7)] * 70
    trie = Trie(spark.createDataFrame(pa.table(dict(zip(("g0", "g1", "g2"), map(pa.array, zip(*texts)))))), 3, "test-ranges")
    below = None
    for n, level in reversed([*enumerate(trie.levels, 1)]):
        want = Counter(tuple(t[:n]) for t in texts)
        grams, times = sorted(want), Counter(want.values())
        assert level.count.values.tolist() == [want[g] for g in grams] and level.last.values.tolist() == [g[-1] for g in grams]
        assert level.discount == (times[1] + 1) / (times[1] + 2 * times[2] + 2)
        if below:
            first, end = level.children(np.arange(len(grams)))
            assert [below[a][:n] for a in first] == grams and [*end[:-1], len(below)] == [*first[1:], end[-1]]
        below = grams


def test_words_depend_on_those_before_them(spark):
    rows = [(i, "the old cat sat on a red mat") for i in range(30)] + [(100, "the old cat sat on a red mat"), (101, "mat a cat on the red sat old")]
    out = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert math.isclose(out[100].base_score, out[101].base_score) and out[100].score > out[101].score + 3


def test_counts_and_base_score(spark):
    rows = [(i, t, 0) for i, t in enumerate(["The cat  sat", "the\tdog", None, "", "cat " * 9000, "a cat\n\n ran É é", "the cat"])]
    rows += [(3, "", 0), (None, "the", None)]
    held = F.col("doc_id") == 6
    out = score_texts(spark.createDataFrame(rows, "doc_id long, text string, score int"), held).collect()
    tokens = {}
    train = Counter()
    for d, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]
        tokens[d] = w
        if d != 6:
            train.update(w)
    n, v = sum(train.values()), len(train)
    assert len(out) == len(rows)
    for r in out:
        w = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(w), sum(x in train for x in w), n, r.doc_id == 6)
        assert math.isclose(r.base_score, sum(math.log10((train[x] + 1) / (n + v + 1)) for x in w), rel_tol=1e-9)
        assert r.score < 0
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).collect() == []


def test_better_than_the_base_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    score, base = score_texts(docs, held).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert base < score < 0
