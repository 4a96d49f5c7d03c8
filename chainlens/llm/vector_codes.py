"""Compressed vectors: each of their parts is replaced by the number of a similar codebook entry.

The codebooks are learned by k-means in whole numbers, so the result does not depend on how the
rows are spread. Every round is one pass over the vectors, each task returning its sums per entry.

Most distances are never computed. For each part of a vector and each group of entries, the distance
to the nearest of them is kept, together with the round in which it was measured. The driver keeps
the codebooks of all rounds, so an entry's true net displacement since that round is known. It is
at most the sum of its single steps. The kept distance less the largest net displacement in the
group bounds the present one from below, and a group is measured anew only if it may hold an entry
as near as the part's own.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chainlens.llm.common import RoundTable

#: Entries whose bounds are kept together.
GROUP = 32
#: Doubles hold whole numbers exactly up to this size.
EXACT = 2.0**53
#: Bounds are lowered by this share, far more than the rounding error of a square root.
MARGIN = 1e-6

_VECTOR = pa.schema([
    ("vec_id", pa.int64()), ("label", pa.string()), ("vector", pa.list_(pa.int64())), ("codes", pa.list_(pa.int32())),
    ("errors", pa.list_(pa.int64())), ("bounds", pa.list_(pa.float32())), ("stamps", pa.list_(pa.int8()))])
_TOTAL = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("count", pa.int64()), ("sums", pa.list_(pa.int64()))])
_STATE = pa.schema([*_VECTOR, *_TOTAL])


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries, both holding whole numbers."""
    return (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)


def assign(points: np.ndarray, history: list[np.ndarray], codes: np.ndarray | None, bounds: np.ndarray,
           stamps: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of the last codebook in ``history`` for each point, ties to the lower number.

    ``codes`` holds the entries found last time, None at first. ``bounds`` and ``stamps`` have a
    column for each group of entries and are brought up to date in place. Returns the codes, their
    squared distances, and how many distances were computed.
    """
    entries, now = history[-1], len(history) - 1
    groups = [slice(i, i + GROUP) for i in range(0, len(entries), GROUP)]
    if codes is None:
        best = np.full(len(points), np.inf)
        codes = np.zeros(len(points), np.int64)
        stale = np.ones((len(points), len(groups)), bool)
        measured = 0
    else:
        best = ((points - entries[codes]) ** 2).sum(1)
        moved = np.array([[np.sqrt(((entries[g] - old[g]) ** 2).sum(1).max()) for g in groups] for old in history])
        least = (bounds - np.take_along_axis(moved, stamps.astype(np.int64), 0)) * (1 - MARGIN) - MARGIN
        stale = least <= np.sqrt(best)[:, None]  # an equally near entry counts too, for the sake of ties
        measured = len(points)
    for k, group in enumerate(groups):
        rows = np.flatnonzero(stale[:, k])
        if not len(rows):
            continue
        found = _distances(points[rows], entries[group])
        nearest = found.argmin(1)
        distance = found[np.arange(len(rows)), nearest]
        bounds[rows, k], stamps[rows, k] = np.sqrt(distance), now
        nearest += group.start
        closer = (distance < best[rows]) | ((distance == best[rows]) & (nearest < codes[rows]))
        best[rows[closer]], codes[rows[closer]] = distance[closer], nearest[closer]
        measured += found.size
    return codes, best.astype(np.int64), measured


def _lists(table: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a table as an Arrow list column."""
    table = table.reshape(len(table), math.prod(table.shape[1:]))
    offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel(), kind.value_type))


def _round(history: list[np.ndarray]):
    """A pass over the vectors: each comes back with its new codes, followed by the sums per entry.

    ``history`` holds the codebooks of all rounds, each an array of parts, entries and components.
    """
    parts, entries, width = history[0].shape
    groups = -(-entries // GROUP)

    def table(batch, name, *shape):
        return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, parts, *shape).copy()

    def run(batches):
        sums, counts = np.zeros(history[0].shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            n, fresh = batch.num_rows, len(history) == 1
            points = table(batch, "vector", width).astype(float)
            codes = np.zeros((n, parts), np.int64) if fresh else table(batch, "codes").astype(np.int64)
            bounds = np.zeros((n, parts, groups)) if fresh else table(batch, "bounds", groups).astype(float)
            stamps = np.zeros((n, parts, groups), np.int64) if fresh else table(batch, "stamps", groups).astype(np.int64)
            errors = np.zeros((n, parts), np.int64)
            for p in range(parts):
                codes[:, p], errors[:, p], _ = assign(
                    points[:, p], [books[p] for books in history], None if fresh else codes[:, p], bounds[:, p], stamps[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                for i in range(width):
                    sums[p, :, i] += np.bincount(codes[:, p], points[:, p, i], entries).astype(np.int64)
            found = {"codes": codes, "errors": errors, "bounds": bounds, "stamps": stamps}
            yield pa.RecordBatch.from_arrays([
                *(_lists(found[f.name], f.type) if f.name in found else batch.column(f.name) for f in _VECTOR),
                *(pa.nulls(n, f.type) for f in _TOTAL)], schema=_STATE)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([
            *(pa.nulls(len(part), f.type) for f in _VECTOR), pa.array(part, pa.int32()), pa.array(entry, pa.int32()),
            pa.array(counts[part, entry]), _lists(sums[part, entry], pa.list_(pa.int64()))], schema=_STATE)

    return run


class VectorCodes(NamedTuple):
    """``codes``: one row per vector. ``codebooks``: for each part, its entries as rows of whole numbers."""

    codes: DataFrame
    codebooks: list[np.ndarray]


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> VectorCodes:
    """Learn a codebook for each of ``parts`` equal parts of the vectors and encode all of them.

    ``vectors`` has ``vec_id, vector, label``; ``vector`` is an array of whole numbers. The codebooks
    start as the parts of the vectors with the smallest ids and are refined ``rounds`` times; an entry
    becomes the mean of its parts, rounded down, and stays as it is when it has none.

    The codes have ``vec_id, label, codes, errors``: one entry number and one squared distance for each part.
    Both are null if a vector is null, holds a null, differs in length from the vector with the
    smallest id, or has components too large for exact distances (2**24 and more for parts of 16). If
    the length is no multiple of ``parts``, zeros are added, which changes no distance. Repeated ids
    are vectors of their own. Without any usable vector, no codebook is learned.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"),
                          F.col("vector").cast("array<long>").alias("vector"))
    filled = F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    model = rows.where(filled).orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).select(F.size("vector")).collect()
    length = model[0][0] if model else 0
    width = -(-length // parts)
    limit = int((EXACT / max(width, 1)) ** 0.5 / 2)
    usable = F.coalesce(filled & (F.size("vector") == length) & ~F.exists("vector", lambda x: F.abs(x) >= limit), F.lit(False))
    kept = rows.where(usable).withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width * parts - length)))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    unusable = rows.where(~usable).select(
        "vec_id", "label", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("array<long>").alias("errors"))
    if not first:
        return VectorCodes(unusable, [])
    history = [np.array(first, float).reshape(len(first), parts, width).transpose(1, 0, 2)]
    table, state, schema = RoundTable("vector-codes"), kept, from_arrow_schema(_STATE)
    for _ in range(rounds):
        written = table.write(state.mapInArrow(_round(history), schema))
        totals = written.where("part is not null").groupBy("part", "entry").agg(
            F.sum("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])).collect()  # a row per entry
        book = history[-1].copy()
        for part, entry, count, sums in totals:
            book[part, entry] = [total // count for total in sums]
        history.append(book)
        state = written.where("part is null").select(*_VECTOR.names)
    codes = table.write(state.mapInArrow(_round(history), schema)).where("part is null")
    return VectorCodes(codes.select("vec_id", "label", "codes", "errors").unionByName(unusable), list(history[-1].astype(np.int64)))
