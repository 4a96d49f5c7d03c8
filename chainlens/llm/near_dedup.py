"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its hashed word shingles; the k smallest hashes are its sketch.

1. Documents with the same set are one node from here on.
2. Sketches of similar sets overlap. Each retained value has an inverted list of the nodes that keep
   it, and nodes on a common list fall into one candidate group. A node is listed only under the
   rarest of its values, as many as a similar node cannot miss, so passages that many documents quote
   don't tie them together.
3. Within a group the union-sketch estimate rules most pairs out, and the exact Jaccard similarity of
   the full sets decides the others. Nodes already known to be connected are not compared again.
   Large groups are cut into blocks, and every pair of blocks is compared in a task of its own.
4. The verified links form components, of which the smallest ``doc_id`` stays.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.common import shuffle_partitions, stored
from chainlens.llm.components import connected_components

SKETCH = 32
#: Similar sets share at least half of their sketches: at 0.85, 27 of 32 values on average, and fewer
#: than 16 in less than one pair in a million.
LEAST_SHARED = 0.5
#: Pairs estimated below this share of the threshold are not verified (over five standard deviations).
SLACK = 0.55
BLOCK = 128

_A, _B, _C, _D = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93))


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text; A-Z count as a-z."""
    found = text.lower().split()  # on bytes, both touch ASCII only
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(h))
    mixed = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i:len(h) - size + 1 + i]) * _A
        mixed = (mixed ^ mixed >> np.uint64(29)) * _B
    mixed = (mixed ^ mixed >> np.uint64(32)) * _C
    return np.unique(mixed ^ mixed >> np.uint64(31))


def _sets(words: int):
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sets = [shingle_hashes(t or b"", words) for t in batch.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                     pa.array((hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() for s in sets), pa.string()),
                     pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "mark", "sketch"])

    return run


def links_within(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """A spanning forest of the pairs with a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    values, dense = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    # a missing sketch value stands above all others
    sketch = np.full((len(sets), SKETCH), len(values))
    for i, (a, n) in enumerate(zip(starts, sizes)):
        sketch[i, :min(n, SKETCH)] = dense[a:a + min(n, SKETCH)]
    last = np.where(sizes > SKETCH, sketch[:, -1], len(values) - 1)
    waiting, found = np.arange(len(sets)), []
    within = np.zeros(len(values) + 1, bool)
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            u = queue.pop()
            mine = dense[starts[u]:starts[u] + sizes[u]]
            within[mine] = True
            near = waiting[np.minimum(sizes[waiting], sizes[u]) >= threshold * np.maximum(sizes[waiting], sizes[u])]
            # the hashes up to the smaller sketch's end are a complete sample of both sets
            end = np.minimum(last[near], last[u])
            shared = within[sketch[near]].sum(axis=1)
            union = (sketch[near] <= end[:, None]).sum(axis=1) + np.searchsorted(sketch[u], end, side="right") - shared
            linked = []
            for v in near[shared >= SLACK * threshold / 0.85 * union]:
                both = int(within[dense[starts[v]:starts[v] + sizes[v]]].sum())
                if 100 * both >= round(100 * threshold) * int(sizes[u] + sizes[v] - both):
                    linked.append(v)
            within[mine] = False
            if linked:
                found += [(int(u), int(v)) for v in linked]
                queue += linked
                waiting = waiting[~np.isin(waiting, linked)]
    return found


def _verify(words: int, threshold: float):
    def close(ids, sets):
        return [(ids[a], ids[b]) for a, b in links_within(sets, threshold)] if len(ids) > 1 else []

    def run(batches):
        """Rows arrive sorted by cell; the sets of one cell are held at a time."""
        cell, ids, sets = None, [], []
        for batch in batches:
            found = []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for key, node, text in zip(batch.column("cell").to_pylist(), batch.column("node").to_pylist(), texts):
                if key != cell:
                    found += close(ids, sets)
                    cell, ids, sets = key, [], []
                ids.append(node)
                sets.append(shingle_hashes(text, words))
            yield _edges(found)
        yield _edges(close(ids, sets))

    return run


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([e[i] for e in found], pa.int64()) for i in range(2)], ["a", "b"])


def _candidate_groups(nodes: DataFrame, threshold: float) -> DataFrame:
    """``(node, component)``: groups that hold both ends of every similar pair."""
    kept = nodes.select("node", "n_shingles", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    shared = stored(kept.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
                    .select(F.col("value").alias("v"), "held"), "shared-values")
    rarest = Window.partitionBy("node").orderBy(F.coalesce("held", F.lit(1)), "value")
    # sets whose sizes allow the threshold are at most one band apart
    band = F.floor(F.log("n_shingles") / -math.log(threshold - 1e-6))
    listed = stored(
        kept.join(shared, F.col("value") == F.col("v"), "left")
        .withColumn("place", F.row_number().over(rarest))
        .where((F.col("place") <= F.col("k") - F.ceil(F.col("k") * LEAST_SHARED) + 1) & F.col("held").isNotNull())
        .select("node", "value", F.explode(F.array(band, band + 1)).alias("band")), "inverted-lists")
    leaders = stored(
        listed.groupBy(F.col("value").alias("v"), F.col("band").alias("b")).agg(F.min("node").alias("leader"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "list-leaders")
    return connected_components(
        listed.join(leaders, (F.col("value") == F.col("v")) & (F.col("band") == F.col("b")))
        .select(F.col("node").alias("a"), F.col("leader").alias("b")))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``threshold`` (in whole hundredths, compared exactly). ``component_id`` is the smallest
    ``doc_id`` reachable over links, and only that document is kept. A text of fewer words is one
    shingle. Null and empty texts have no shingles and stay by themselves, as do rows with a null
    ``doc_id``, whose component is null. Where a ``doc_id`` is repeated with other texts, it may tie their groups together. An empty
    table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    sets = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _sets(words), "doc_id long, n_shingles long, mark string, sketch array<long>"), "sketches")
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    marks = stored(usable.groupBy("mark").agg(F.min("doc_id").alias("node")), "distinct-sets")
    nodes = stored(
        usable.select("doc_id", "mark", "n_shingles", "sketch")
        .join(marks.withColumnRenamed("mark", "m"), (F.col("mark") == F.col("m")) & (F.col("doc_id") == F.col("node")))
        .dropDuplicates(["node", "mark"]).select("node", "n_shingles", "sketch"), "nodes")
    groups = stored(_candidate_groups(nodes, threshold), "candidate-groups")
    sizes = stored(groups.groupBy(F.col("component").alias("c")).agg(F.count("*").alias("size")), "group-sizes")
    per_block = F.greatest(F.lit(BLOCK), F.least(F.lit(32 * BLOCK), F.col("size") / 32))
    cells = (
        groups.join(sizes, F.col("component") == F.col("c"))
        .withColumn("blocks", F.ceil(F.col("size") / per_block))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.col("node").alias("n"),
                F.concat_ws(":", "component", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    )
    compared = (
        docs.select(F.col("doc_id").cast("long").alias("node"), "text").where("text is not null")
        .join(cells, F.col("node") == F.col("n"))
        .repartition(shuffle_partitions(spark), "cell").sortWithinPartitions("cell")
        .select("cell", "node", "text")
    )
    links = compared.mapInArrow(_verify(words, threshold), "a long, b long")
    linked = stored(connected_components(links), "components")
    named = stored(
        marks.select("mark", F.col("node").alias("n")).join(linked, F.col("n") == F.col("node"), "left")
        .select(F.col("mark").alias("m"), F.coalesce("component", "n").alias("component")), "named-sets")
    found = sets.select("doc_id", "n_shingles", "mark").join(
        named, (F.col("mark") == F.col("m")) & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, all columns kept.

    Rows that share a ``doc_id`` stay together if any of them stays; rows without one always stay.
    """
    dropped = (
        near_duplicates(docs, words, threshold).where("doc_id is not null").groupBy(F.col("doc_id").alias("dropped_id"))
        .agg(F.max("kept").alias("any_kept")).where("not any_kept").select("dropped_id")
    )
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
