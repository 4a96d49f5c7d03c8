"""Archetypes of entities: groups with similar skill and equipment modifiers.

k-means over the distinct builds, each weighted by the entities that share it, so the work shrinks
with the number of builds and equal builds never part. All sums are of whole numbers and the
start is chosen by distance alone. The same entities therefore give the same groups, however they
are spread over tasks. Only the sums of each group reach the driver.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.operators.actions import latest_entities
from chainlens.operators.dimension import MODIFIERS
from chainlens.session import cut_lineage

MAX_ROUNDS = 100
_EXACT = "decimal(38,0)"


def _distance(centre: tuple[float, ...], scales: list[float]) -> Column:
    """Squared distance to a centre, every modifier divided by its scale; constant ones don't count."""
    parts = [((F.col(m) - F.lit(c)) / F.lit(s)) ** 2 for m, c, s in zip(MODIFIERS, centre, scales) if s]
    return sum(parts, F.lit(0.0))


def _nearest(centres: list[tuple[float, ...]], scales: list[float]) -> Column:
    """struct<d, i>: squared distance to the nearest centre and its number, ties to the lower one."""
    return F.array_min(F.array(*[F.struct(_distance(c, scales).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]))


def _farthest(builds: DataFrame, centres: list[tuple[float, ...]], scales: list[float]) -> tuple[float, ...] | None:
    """The build farthest from all centres, None if every build is a centre."""
    rows = builds.select(_nearest(centres, scales)["d"].alias("d"), *MODIFIERS).where("d > 0")
    found = rows.agg(F.max(F.struct("d", *MODIFIERS)).alias("m")).select("m.*").collect()[0]
    return None if found[0] is None else tuple(map(float, found[1:]))


def entity_archetypes(entities: DataFrame, k: int = 6) -> DataFrame:
    """Split the entities with a full build into ``k`` archetypes, or as many as there are distinct builds.

    Each modifier is scaled to a standard deviation of 1 over these entities. One row per entity: its
    ``archetype``, the number of ``members`` in it, and the ``distance`` to its centre, the members' mean.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    full = latest_entities(entities).select("entity_id", *MODIFIERS).dropna(subset=list(MODIFIERS))
    builds = cut_lineage(full.groupBy(*MODIFIERS).agg(F.count(F.lit(1)).alias("weight")), "builds")
    weight = F.col("weight").cast(_EXACT)
    n, *sums = builds.agg(F.sum("weight"), *[F.sum(F.col(m) * weight).cast(_EXACT) for m in MODIFIERS],
                          *[F.sum(F.col(m).cast(_EXACT) * F.col(m) * weight).cast(_EXACT) for m in MODIFIERS]).collect()[0]
    if not n:
        return full.select("entity_id", F.lit(0).alias("archetype"), F.lit(0).cast("bigint").alias("members"), F.lit(0.0).alias("distance"))
    totals, squares = [int(s) for s in sums[:len(MODIFIERS)]], [int(s) for s in sums[len(MODIFIERS):]]
    scales = [sqrt(n * q - s * s) / n for s, q in zip(totals, squares)]
    # start at the build farthest from the mean, then always add the one farthest from those chosen
    centres: list[tuple[float, ...]] = []
    while len(centres) < k:
        seed = _farthest(builds, centres or [tuple(s / n for s in totals)], scales)
        if seed is None:
            break
        centres.append(seed)
    centres = centres or [tuple(s / n for s in totals)]
    for _ in range(MAX_ROUNDS):
        groups = builds.groupBy(_nearest(centres, scales)["i"].alias("i")).agg(
            F.sum("weight"), *[F.sum(F.col(m) * weight).cast(_EXACT) for m in MODIFIERS]).collect()  # k rows
        members = {i: count for i, count, *_ in groups}
        means = {i: tuple(int(s) / count for s in rest) for i, count, *rest in groups}
        moved = [means.get(i) for i in range(len(centres))]
        if None in moved:  # a centre that lost its last build starts again at the worst placed one
            moved[moved.index(None)] = _farthest(builds, list(means.values()), scales)
            moved = [c for c in moved if c is not None]
        if moved == centres:
            break
        centres = moved
    placed = full.withColumn("_near", _nearest(centres, scales))
    sizes = F.array(*[F.lit(members.get(i, 0)).cast("bigint") for i in range(len(centres))])
    return placed.select("entity_id", F.col("_near.i").alias("archetype"), F.get(sizes, F.col("_near.i")).alias("members"),
                         F.sqrt("_near.d").alias("distance"))
