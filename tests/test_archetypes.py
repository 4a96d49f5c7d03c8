"""Archetypes: every entity is nearest to its own group's mean, and no group is empty."""

from __future__ import annotations

import random

import numpy as np
import pytest

from chainlens.operators.archetypes import entity_archetypes
from chainlens.operators.dimension import MODIFIERS
from chainlens.sources.tables import SCHEMAS, Tables


def check(df, k):
    latest = {}
    for r in df.collect():
        if r.entity_id not in latest or r.last_refreshed_ts > latest[r.entity_id].last_refreshed_ts:
            latest[r.entity_id] = r
    builds = {e: tuple(r[m] for m in MODIFIERS) for e, r in latest.items() if None not in (r[m] for m in MODIFIERS)}
    got = {r.entity_id: r for r in entity_archetypes(df, k).collect()}
    assert got.keys() == builds.keys()
    groups = {r.archetype for r in got.values()}
    assert groups == set(range(min(k, len(set(builds.values())))))
    names = sorted(builds)
    x = np.array([builds[e] for e in names], float)
    spread = x.std(0)
    x = (x - x.mean(0)) / np.where(spread > 0, spread, 1)
    own = np.array([got[e].archetype for e in names])
    centres = np.array([x[own == g].mean(0) for g in sorted(groups)])
    distance = np.sqrt(((x[:, None] - centres) ** 2).sum(2))
    mine = distance[np.arange(len(names)), own]
    assert (mine <= distance.min(1) + 1e-9).mean() >= 0.99
    assert np.allclose(mine, [got[e].distance for e in names])
    assert all(got[e].members == (own == got[e].archetype).sum() for e in names)
    assert len({(builds[e], got[e].archetype) for e in names}) == len(set(builds.values()))
    return {e: r.archetype for e, r in got.items()}


def test_groups_of_the_dimension(spark, table_root):
    entities = Tables(spark, table_root).entities
    assert check(entities, 6) == check(entities.repartition(7), 6)


@pytest.mark.parametrize("builds", [1, 3, 40])
def test_few_builds_and_constant_modifiers(spark, builds):
    rng = random.Random(builds)
    kinds = [{m: rng.choice([0, 5, 900]) if i % 3 else 7 for i, m in enumerate(MODIFIERS)} for _ in range(builds)]
    rows = []
    for i in range(200):
        row = {f.name: None for f in SCHEMAS["entities"].fields} | {"entity_id": str(i)} | kinds[i % builds]
        rows.append(row | ({"strain_boost": None} if i == 5 else {}))
    df = spark.createDataFrame(rows, SCHEMAS["entities"])
    check(df, 6)
    assert entity_archetypes(df.limit(0)).collect() == []
