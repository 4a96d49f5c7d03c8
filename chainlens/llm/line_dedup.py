"""Fuzzy line de-duplication by MinHash.

1. A line is the set of its character shingles. The smallest values of several hash functions over them
   form its signature, and lines that agree on a whole band of it become candidates.
2. Sorted by band, every candidate is compared with the first line of its band. What matches is connected
   through that line.
3. Where a band still holds lines of several components, those outside the first line's component are
   compared with all others. Bands are cut into blocks there, and a task holds two blocks at a time.
4. The exact Jaccard similarity of the shingle sets decides. Linked lines form components, found by a
   distributed union-find, and the first line of each component stays.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import shuffle_partitions, stored
from chainlens.llm.components import connected_components

#: Characters in a shingle. One changed character alters as many shingles, so from 39 characters on a line stays
#: within the default similarity of 0.6, and longer lines may differ in about one of 28 characters.
SIZE = 8
#: Lines of similarity 0.6 agree on a band with probability 0.22, so 2 in 100 such pairs miss all bands; at 0.7 it is 1 in 800.
BANDS, ROWS = 16, 3
#: Characters that a block of compared lines has on average.
BLOCK = 1 << 16

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_FACTORS = [np.uint32(random.Random(i).getrandbits(32) | 1) for i in range(BANDS * ROWS)]


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a * _A + b) * _B
    return h ^ h >> np.uint64(32)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the lines in a row, and where each line starts. A shorter line is one shingle."""
    lengths = np.array([max(len(t), SIZE) for t in lines])
    h = np.frombuffer("".join([t.ljust(SIZE, "\0") for t in lines]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    inside, ends = np.ones(len(h), bool), np.cumsum(lengths)
    for i in range(1, SIZE):
        inside[ends - i] = False
    step = 1
    while step < SIZE:
        h = _mix(h[:-step], h[step:])
        step *= 2
    counts = lengths - SIZE + 1
    return h[inside[:len(h)]], np.cumsum(counts) - counts


def _signatures(batches):
    """The hashed bands of each line's signature."""
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            hashes, starts = shingle_hashes(batch.column("line").to_pylist())
            hashes = (hashes >> np.uint64(32)).astype(np.uint32)
            bands = []
            for i in range(BANDS):
                band = np.full(len(starts), i, np.uint64)
                for factor in _FACTORS[i * ROWS:(i + 1) * ROWS]:
                    band = _mix(band, np.minimum.reduceat(hashes * factor, starts).astype(np.uint64))
                bands.append(pa.array(band.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *bands], ["key", *(f"b{i}" for i in range(BANDS))])


def _tied(batches):
    """Each line but the first of a band, with that first one; rows arrive sorted by band."""
    last, first = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        band, key = batch.column("band").to_numpy(), batch.column("key").to_numpy()
        new = np.concatenate([[last is None or band[0] != last], band[1:] != band[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(band)), -1))
        firsts = np.where(start < 0, first, key[start])
        last, first = band[-1], firsts[-1]
        yield pa.RecordBatch.from_arrays([pa.array(c[~new]) for c in (band, key, firsts)], ["band", "key", "first"])


def links_within(lines: list[str], asks: list[bool], threshold: float) -> list[tuple[int, int]]:
    """Links that connect each line that ``asks`` with all lines similar to it."""
    hashes, starts = shingle_hashes(lines)
    values, dense = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(lines)), np.diff(starts, append=len(hashes)))
    owner, dense = np.divmod(np.unique(owner * len(values) + dense), len(values))
    starts = np.searchsorted(owner, np.arange(len(lines) + 1))
    sizes, label, within, found = np.diff(starts), np.arange(len(lines)), np.zeros(len(values), np.int64), []
    for u in np.flatnonzero(asks):
        mine = dense[starts[u]:starts[u + 1]]
        within[mine] = 1
        both = np.add.reduceat(within[dense], starts[:-1])
        within[mine] = 0
        near = np.flatnonzero((both >= threshold * (sizes + sizes[u] - both) - 1e-9) & (label != label[u]))
        for v in near:
            if label[v] != label[u]:
                found.append((int(u), int(v)))
                label[label == label[v]] = label[u]
    return found


def _compare(cells: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Verified links ``(a, b)`` within cells; ``cells`` has ``cell, node, asks``."""

    def run(batches):
        cell, ids, asks, lines = None, [], [], []

        def close():
            found = links_within(lines, asks, threshold) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[e[i]] for e in found], pa.int64()) for i in range(2)], ["a", "b"])

        for batch in batches:
            for c, node, ask, line in zip(*(batch.column(n).to_pylist() for n in ("cell", "node", "asks", "line"))):
                if c != cell:
                    yield close()
                    cell, ids, asks, lines = c, [], [], []
                ids.append(node)
                asks.append(ask)
                lines.append(line)
        yield close()

    return (
        cells.join(texts, F.col("node") == F.col("id")).select("cell", "node", "asks", "line")
        .repartition(shuffle_partitions(cells.sparkSession), "cell").sortWithinPartitions("cell")
        .mapInArrow(run, "a long, b long")
    )


def _blocks(chars: str):
    return F.greatest(F.ceil(F.col(chars) / BLOCK), F.lit(1))


def _numbers(end: str):
    return F.sequence(F.lit(0).cast("long"), F.col(end) - 1)


def _with_first_lines(tied: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between lines and the first lines of their bands."""
    pairs = stored(tied.select("key", "first").distinct().join(texts.select("id", "chars"), F.col("key") == F.col("id"))
                   .select("key", "first", "chars"), "first-pairs")
    firsts = stored(pairs.groupBy(F.col("first").alias("f")).agg(F.sum("chars").alias("chars")).select("f", _blocks("chars").alias("blocks")), "first-lines")
    members = pairs.join(firsts, F.col("first") == F.col("f")).select(
        F.concat_ws(":", "f", F.pmod(F.xxhash64("key"), "blocks")).alias("cell"), F.col("key").alias("node"), F.lit(False).alias("asks"))
    leaders = firsts.select("f", F.explode(_numbers("blocks")).alias("block")).select(
        F.concat_ws(":", "f", "block").alias("cell"), F.col("f").alias("node"), F.lit(True).alias("asks"))
    return _compare(members.union(leaders), texts, threshold)


def _with_all_lines(tied: DataFrame, linked: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links of the lines that the first line of their band doesn't reach, with everything in that band."""
    of = linked.select(F.col("node").alias("n"), F.col("component").alias("c"))
    first_of = linked.select(F.col("node").alias("fn"), F.col("component").alias("fc"))
    placed = (
        tied.join(of, F.col("key") == F.col("n"), "left").join(first_of, F.col("first") == F.col("fn"), "left")
        .select("band", "key", "first", (F.coalesce("c", "key") != F.coalesce("fc", "first")).alias("apart")))
    # bands with the same lines are compared once
    open_bands = stored(
        placed.groupBy("band", "first").agg(F.max("apart").alias("open"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("mark"))
        .where("open").groupBy("first", "n", "mark").agg(F.min("band").alias("b")).select("b", F.col("first").alias("f")), "open-bands")
    members = (
        placed.join(open_bands, F.col("band") == F.col("b")).select("band", "key", "apart")
        .union(open_bands.select("b", "f", F.lit(False)))
        .join(texts.select("id", "chars"), F.col("key") == F.col("id")).select("band", "key", "apart", "chars"))
    members = stored(members, "open-lines")
    sizes = members.groupBy(F.col("band").alias("b")).agg(
        F.sum(F.when(~F.col("apart"), F.col("chars"))).alias("near"), F.sum(F.when(F.col("apart"), F.col("chars"))).alias("far")
    ).select("b", _blocks("near").alias("near"), _blocks("far").alias("far"))
    dealt = members.join(sizes, F.col("band") == F.col("b")).withColumn(
        "block", F.pmod(F.xxhash64("key"), F.when(F.col("apart"), F.col("far")).otherwise(F.col("near"))))
    node, asks = F.col("key").alias("node"), F.col("apart").alias("asks")
    across = dealt.withColumn("other", F.explode(F.when(F.col("apart"), _numbers("near")).otherwise(_numbers("far")))).select(
        F.when(F.col("apart"), F.concat_ws(":", "band", "other", "block")).otherwise(F.concat_ws(":", "band", "block", "other")).alias("cell"), node, asks)
    among = dealt.where("apart and far > 1").withColumn("other", F.explode(_numbers("far"))).where("other <> block").select(
        F.concat_ws(":", "band", F.lit("far"), F.least("block", "other"), F.greatest("block", "other")).alias("cell"), node, asks)
    return _compare(across.union(among), texts, threshold)


def _similar_lines(lines: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that connect all similar ``lines``; these have ``key`` and ``line`` and may repeat."""
    names = [f"b{i}" for i in range(BANDS)]
    signed = lines.mapInArrow(_signatures, ", ".join(f"{n} long" for n in ["key", *names]))
    banded = signed.groupBy("key").agg(*[F.min(n).alias(n) for n in names]).select("key", F.explode(F.array(*names)).alias("band"))
    tied = stored(banded.repartition(shuffle_partitions(lines.sparkSession), "band").sortWithinPartitions("band", "key")
                  .select("band", "key").mapInArrow(_tied, "band long, key long, first long"), "shared-bands")
    suspects = tied.select(F.explode(F.array("key", "first")).alias("id")).distinct()
    texts = stored(lines.join(suspects, F.col("key") == F.col("id")).dropDuplicates(["id"]).select("id", "line", F.length("line").alias("chars")), "candidate-lines")
    linked = stored(connected_components(_with_first_lines(tied, texts, threshold)), "first-components")
    return linked.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_with_all_lines(tied, linked, texts, threshold))


def fuzzy_lines(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """One row per line of ``docs``: ``doc_id, line_no, line_key, component, kept``.

    Lines are similar when their sets of 8-character shingles reach the Jaccard ``threshold``.

    Lines end at a line feed; case and outer spaces don't count. ``line_key`` is a hash of the
    line, ``component`` the smallest key it is linked to. Of each component the first line stays, by
    ``doc_id`` and then ``line_no`` (from 0), lines without a ``doc_id`` last. Blank lines belong to
    no component and always stay. Null texts have no lines; a document that is repeated in full
    repeats its verdicts. An empty table gives no rows, other columns are ignored.
    """
    split = docs.where("text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).withColumn(
        "line", F.lower(F.trim("line"))).withColumn("key", F.when(F.col("line") != "", F.xxhash64("line")))
    links = _similar_lines(split.where("key is not null").select("key", "line"), threshold)
    components = stored(connected_components(links), "line-components")
    placed = stored(
        split.select("doc_id", "line_no", F.col("key").alias("line_key"))
        .join(components, F.col("line_key") == F.col("node"), "left")
        .select("doc_id", "line_no", "line_key", F.coalesce("component", "line_key").alias("component")), "line-places")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("line_no").alias("no"))
    firsts = stored(placed.where("component is not null").groupBy(F.col("component").alias("c")).agg(F.min(place).alias("first")), "kept-lines")
    return placed.join(firsts, F.col("component") == F.col("c"), "left").select(
        "doc_id", "line_no", "line_key", "component", (F.col("c").isNull() | place.eqNullSafe(F.col("first"))).alias("kept"))
