"""Vector codes against plain k-means in Python integers."""

import numpy as np

from chainlens.llm.vector_codes import assign, compress_vectors

SCHEMA = "vec_id long, vector array<long>, label int, codes string"


def plain(vectors, parts, entries, rounds):
    """``{vec_id: (codes, errors)}`` and the codebooks, every distance computed."""
    width = len(vectors[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v in sorted(vectors)[:entries]] for p in range(parts)]

    def nearest(p, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), i) for i, e in enumerate(books[p]))

    for turn in range(rounds + 1):
        found = [[nearest(p, v[p * width:(p + 1) * width]) for p in range(parts)] for _, v in vectors]
        for p in range(parts if turn < rounds else 0):
            for i in range(len(books[p])):
                mine = [v[p * width:(p + 1) * width] for (_, v), f in zip(vectors, found) if f[p][1] == i]
                if mine:
                    books[p][i] = [sum(column) // len(mine) for column in zip(*mine)]
    return {vec_id: ([i for _, i in f], [d for d, _ in f]) for (vec_id, _), f in zip(vectors, found)}, books


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (9, 8))
    vectors = [(i, (centres[i % 9] + rng.integers(-9, 9, 8)).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[7][1]) for i in range(60)]  # equal vectors, hence ties
    df = spark.createDataFrame([(i, v, i % 3, None) for i, v in vectors], SCHEMA).repartition(5)
    for entries in (5, 70):
        got = compress_vectors(df, parts=2, entries=entries, rounds=4)
        codes, books = plain(vectors, 2, entries, 4)
        assert {r.vec_id: (r.codes, r.errors) for r in got.codes.collect()} == codes
        assert [b.tolist() for b in got.codebooks] == books


def test_bounds_spare_distances_and_keep_the_result():
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (256, 4)).astype(float)
    points = centres[rng.integers(0, 256, 2000)] + rng.integers(-20, 20, (2000, 4))
    history, codes = [centres], None
    bounds, stamps = np.zeros((2000, 8)), np.zeros((2000, 8), np.int64)
    for _ in range(4):
        codes, errors, measured = assign(points, history, codes, bounds, stamps)
        distances = ((points[:, None] - history[-1]) ** 2).sum(2)
        assert (codes == distances.argmin(1)).all() and (errors == distances.min(1)).all()
        history.append(history[-1] + rng.integers(-3, 4, centres.shape))
    assert measured < points.shape[0] * 256 / 2


def test_odd_rows(spark):
    rows = [(1, [1, 2, 3], 0, "x"), (2, None, 0, "x"), (3, [1, None, 3], 0, "x"), (4, [1, 2], None, "x"), (5, [], 0, "x"),
            (6, [2**40, 0, 0], 0, "x"), (7, [1, 2, 3], None, "x"), (7, [1, 2, 9], 0, "x"), (None, [0, 0, 0], 0, "x")]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=2, rounds=1)
    assert sorted((str(r.vec_id), r.codes) for r in got.codes.collect() if r.codes) == [
        ("1", [1, 0]), ("7", [1, 0]), ("7", [1, 0]), ("None", [0, 0])]
    assert sorted(r.vec_id for r in got.codes.collect() if r.codes is None) == [2, 3, 4, 5, 6]
    empty = compress_vectors(spark.createDataFrame(rows[1:3], SCHEMA))
    assert empty.codebooks == [] and empty.codes.count() == 2
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).codes.count() == 0
