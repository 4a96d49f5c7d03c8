"""Mixtures follow their targets to less than one block at every moment."""

from collections import Counter

import pytest

from chainlens.llm.mixing import mix_sources, schedule

SCHEMA = "doc_id long, text string, source string, slot string"


@pytest.mark.parametrize("weights", [
    [1], [5, 3, 2], [1, 1, 997], [i * i for i in range(1, 40)], [0.999] + [0.0001] * 10, [0.2029] + [0.7971 / 19] * 19])
def test_schedule_stays_within_one_block_of_the_exact_weights(weights):
    slots, total = 20_000, sum(weights)
    done = Counter()
    for now, (source, k, slot) in enumerate(zip(*schedule(weights, [slots] * len(weights))), 1):
        assert k == done[source] and slot == now - 1
        done[source] += 1
        assert all(abs(done[s] - now * w / total) < 1 + 1e-6 for s, w in enumerate(weights))
        if now == slots:
            break


def test_slots_of_a_source_that_ran_out_stay_empty():
    assert list(map(list, schedule([1, 1], [1, 3]))) == [[0, 1, 1, 1], [0, 0, 1, 2], [0, 1, 2, 4]]


def test_weight_is_the_exact_target(spark):
    weights = {"main": 0.999} | {f"s{i}": 0.0001 for i in range(10)}
    rows = [(i, "x", s, None) for i, s in enumerate(weights)]
    out = mix_sources(spark.createDataFrame(rows, SCHEMA), weights).collect()
    assert {r.source: r.weight for r in out} == pytest.approx({s: w / 1.0 for s, w in weights.items()}, rel=1e-9)


def test_every_row_once_and_in_proportion(spark):
    rows = [(i, "x" * 99, ("big", "big", "small", None)[i % 4], "?") for i in range(4000)]
    rows += [(7, None, "small", "?"), (7, None, "small", "?"), (None, "", "small", None)]
    out = mix_sources(spark.createDataFrame(rows, SCHEMA), {"big": 2, "small": 1, None: 1}, block_bytes=1000).collect()
    assert sorted(r.position for r in out) == list(range(len(rows)))
    assert sorted((str(r.doc_id), str(r.source)) for r in out) == sorted((str(d), str(s)) for d, _, s, _ in rows)
    out.sort(key=lambda r: r.position)
    assert [r.slot for r in out] == sorted(r.slot for r in out)
    for n in (400, 1000, 2500):
        assert abs(sum(r.source == "big" for r in out[:n]) - n / 2) <= 20  # documents of two blocks


def test_missing_weight_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a", "s", "?")], SCHEMA)
    with pytest.raises(ValueError):
        mix_sources(df, {"other": 1.0})
    assert mix_sources(df.limit(0)).collect() == []
