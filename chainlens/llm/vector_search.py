"""Exact top-k inner-product search with one KD-tree per shard of the vectors.

A tree splits its shard at the median of the widest dimension, down to small leaves with tight
bounding boxes. The box bounds the score of everything inside it, so a query visits leaves from the
best bound down and stops once no bound reaches its k-th score. Each query first searches one shard;
the k-th score found there is carried to the others, which then skip what cannot matter.

Shards meet queries in blocks, so no task holds more than one shard and one block of queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.common import shuffle_partitions, stored

SHARD_ROWS, BLOCK_QUERIES = 1 << 16, 1 << 12
LEAST_SHARDS = 16
LEAF = 256
_NONE = np.iinfo(np.int64).min


class KDTree:
    """Leaves of a median-split tree over integer vectors, with their bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.leaves, waiting = [], [np.arange(len(ids))]
        while waiting:
            rows = waiting.pop()
            own = vectors[rows]
            low, high = own.min(axis=0), own.max(axis=0)
            if len(rows) <= LEAF or (low == high).all():
                self.leaves.append((ids[rows], own, low, high))
            else:
                order = np.argpartition(own[:, (high - low).argmax()], len(rows) // 2)
                waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        self.low, self.high = (np.stack([leaf[i] for leaf in self.leaves]) for i in (2, 3))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, k: int):
        """(query number, id, score) of up to k best rows of each query that score its bound or more."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        kth = bound.copy()
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        active = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaf = order[active, turn]
            useful = bounds[active, leaf] >= kth[active]  # the bounds only fall from here on
            active, leaf = active[useful], leaf[useful]
            if not len(active):
                break
            found = [best]
            for at in np.unique(leaf):
                q = active[leaf == at]
                ids, vectors, _, _ = self.leaves[at]
                scores = (queries[q] @ vectors.T).astype(np.int64)
                row, column = np.nonzero((scores >= kth[q][:, None]) & (ids != query_ids[q][:, None]))
                found.append((q[row], ids[column], scores[row, column]))
            q, ids, scores = (np.concatenate(x) for x in zip(*found))
            sort = np.lexsort((ids, -scores, q))
            q, ids, scores = q[sort], ids[sort], scores[sort]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            full = place == k - 1
            kth[q[full]] = scores[full]
            best = tuple(x[place < k] for x in (q, ids, scores))
        return best


def _search(k: int):
    def cell(rows: list) -> pa.RecordBatch:
        ids, bounds, is_query = (np.array([r[i] for r in rows]) for i in range(3))
        values = np.array([r[3] for r in rows], np.int64)
        # doubles hold the products exactly up to 2**53 and multiply much faster
        if float(np.abs(values).max(initial=0)) ** 2 * values.shape[1] < 2 ** 53:
            values = values.astype(np.float64)
        found = (np.zeros(0, np.int64),) * 3
        if is_query.any() and not is_query.all():
            tree = KDTree(ids[~is_query], values[~is_query])
            q, near, score = tree.search(ids[is_query], values[is_query], bounds[is_query], k)
            found = ids[is_query][q], near, score
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    def run(batches):
        """Rows arrive sorted by cell; one cell is held at a time."""
        held, rows = None, []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("cell", "vec_id", "bound", "is_query"))
            vectors = batch.column("vector")
            flat, offsets = vectors.values.to_numpy(), vectors.offsets.to_numpy()
            for i, (key, *row) in enumerate(zip(*columns)):
                if key != held:
                    if rows:
                        yield cell(rows)
                    held, rows = key, []
                rows.append((*row, flat[offsets[i]:offsets[i + 1]]))
        if rows:
            yield cell(rows)

    return run


def _in_cells(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search every query against the vectors that share its ``cell``."""
    columns = ["cell", "vec_id", "vector", "bound", "is_query"]
    rows = vectors.withColumns({"bound": F.lit(_NONE), "is_query": F.lit(False)}).select(columns).union(
        queries.withColumn("is_query", F.lit(True)).select(columns))
    return (
        rows.repartition(shuffle_partitions(vectors.sparkSession), "cell").sortWithinPartitions("cell")
        .mapInArrow(_search(k), "query_id long, vec_id long, score long")
    )


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``is_query`` picks the
    queries by ``vec_id``. Every row but the query's own is a candidate; ties go to the smaller
    ``vec_id``, and a query with fewer candidates returns them all. Vectors are compared with those
    of the same length. Rows with a null id, vector or component take no part. Of rows that repeat a
    ``vec_id`` the smallest vector counts. Scores must fit 64 bits. An empty table gives no rows.
    """
    rows = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
        .where(F.size("vector") > 0).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("is_query", is_query), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(LEAST_SHARDS, -(-n // SHARD_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))

    def cell(shard: Column, block: Column) -> Column:
        return F.concat_ws(":", F.size("vector"), shard, block)

    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    spread = rows.withColumn("b", F.explode(numbers)).withColumn("cell", cell(shard, F.col("b"))).select("cell", "vec_id", "vector")
    queries = rows.where("is_query").select("vec_id", "vector", shard.alias("home"), block.alias("b"))
    first = stored(
        _in_cells(spread, queries.withColumn("cell", cell(F.col("home"), F.col("b"))).withColumn("bound", F.lit(_NONE)), k),
        "first-neighbours")
    bounds = first.groupBy(F.col("query_id").alias("q")).agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(_NONE).alias("bound"))
    others = (
        queries.join(bounds, F.col("vec_id") == F.col("q"), "left").withColumn("bound", F.coalesce("bound", F.lit(_NONE)))
        .withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("s <> home")
        .withColumn("cell", cell(F.col("s"), F.col("b")))
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.union(_in_cells(spread, others, k)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
