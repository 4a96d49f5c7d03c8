"""Interleave sources by target weight with proportionate-fair scheduling.

Each source's documents are cut into blocks of about equal bytes. Time runs in slots of one block.
Block k of a source with weight w may not run before slot floor(k / w) and must run before slot
ceil((k + 1) / w). Taking the released block with the earliest deadline in every slot meets all
deadlines, so after any number of slots each source is less than one block away from its target.

Releases and deadlines come from the exact weights over the whole run, so no rounding adds up. The
timetable has one entry for each block, and a join gives each block its slot.
"""

from __future__ import annotations

import heapq
from array import array
from fractions import Fraction
from itertools import accumulate
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import running_totals, shuffle_partitions, stored

BLOCK_BYTES = 256 << 10


def schedule(weights: list[float], blocks: list[int]) -> tuple[array, array, array]:
    """Slots of all blocks of a run, in order: number of the source, of its block, and of the slot.

    Source i has ``blocks[i]`` blocks. Slots that only a source that has run out would use stay empty.
    """
    exact = [Fraction(w) for w in weights]
    unit = lcm(*(w.denominator for w in exact))
    parts = [int(w * unit) for w in exact]
    whole = sum(parts)
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]  # the next block of each source, by release
    ready: list[tuple[int, int, int]] = []  # by deadline
    found, now = (array("q"), array("q"), array("q")), 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * whole // parts[i]), i, k))
        _, i, k = heapq.heappop(ready)
        for column, value in zip(found, (i, k, now)):
            column.append(value)
        if k + 1 < blocks[i]:
            heapq.heappush(waiting, ((k + 1) * whole // parts[i], i, k + 1))
        now += 1
    return found


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The place of every row of ``docs`` in a mixture of its sources.

    Returns ``doc_id, source, weight, block, slot, position``: the source's target share, the number
    of the row's block within its source, the slot in which that block runs, and the row's place in
    the whole mixture, counted from 0 without gaps. No row is dropped or repeated. Once a source has
    run out its slots stay empty, and the others keep their proportions.

    ``weights`` gives a positive target for every source; by default a source weighs its bytes to
    the power ``temperature``. Documents follow a hash of their id within a source, and a document
    belongs to the block in which it starts. A null source is a source of its own. A null text
    counts as empty; repeated rows and null ids are placed one by one. An empty table gives no
    rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")  # an empty text takes room too
    rows = stored(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"),
                    F.xxhash64("doc_id").alias("shuffled"), F.monotonically_increasing_id().alias("row")),
        "mixture-rows",
    )
    supply = {s: n for s, n in rows.groupBy("source").agg(F.sum("size")).collect()}  # one row per source
    if weights is None:
        weights = {s: n ** temperature for s, n in supply.items()}
    elif missing := [s for s in supply if not weights.get(s, 0) > 0]:
        raise ValueError(f"no positive weight for the sources {missing[:5]}")
    placed = running_totals(rows, ["source", "shuffled", "row"], {"ahead": F.col("size")})
    order = sorted(supply, key=lambda s: (s is not None, s or ""))  # as Spark sorts them
    ahead = accumulate((supply[s] for s in order), initial=0)
    total = sum(weights[s] for s in order)
    sources = spark.createDataFrame(
        [(s, i, weights[s] / total, start) for i, (s, start) in enumerate(zip(order, ahead))],
        "s string, number int, weight double, start long")
    times = schedule([weights[s] for s in order], [-(-supply[s] // block_bytes) for s in order])
    timetable = spark.createDataFrame(pa.table([pa.array(memoryview(c), pa.int64()) for c in times], ["of", "k", "slot"]))
    blocks = (
        placed.join(sources, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("block", F.floor((F.col("ahead") - F.col("start")) / block_bytes))
    )
    timed = blocks.join(timetable, (F.col("number") == F.col("of")) & (F.col("block") == F.col("k"))).select(
        "doc_id", "source", "weight", "block", "slot", "shuffled", "row")
    return running_totals(timed, ["slot", "shuffled", "row"], {"position": F.lit(1)}).select(
        "doc_id", "source", "weight", "block", "slot", "position")


def in_mixture_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all rows and columns, sorted by their place in the mixture.

    Takes the options of :func:`mix_sources`. Written to files, the rows can be read in turn and
    follow the target weights from the first file on.
    """
    places = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("placed_id")).agg(F.min("position").alias("position"))
    columns = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    return (
        docs.join(places, docs["doc_id"].eqNullSafe(places["placed_id"]), "left").select(columns, places["position"])
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "position", F.xxhash64("doc.doc_id"))
        .sortWithinPartitions("position").select("doc.*")
    )
