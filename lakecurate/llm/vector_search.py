"""Exact top-k search by inner product with a KD-tree per shard.

Each task builds trees over its shard of the vectors: median splits, with the
tight bounding box of every node.  The largest inner product that a box allows
bounds what lies below a node.  Nodes are visited best bound first for a block
of queries at a time, and a query leaves a node out once its k-th best score so
far beats the bound; that score carries over from tree to tree.  Queries are
read in blocks from shared storage, so neither side has to fit in memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.llm.shared_files import open_file
from lakecurate.llm.tables import saved
from lakecurate.session import Tables

SCALE = 1024
NEIGHBOURS = 10
QUERY_EVERY = 100  # ids divisible by this are queries
LEAF_ROWS = 256
TREE_ROWS = 65_536
QUERY_BLOCK = 2048
NOTHING = np.iinfo(np.int64).min  # score of an empty place


class KdTree:
    """Boxes and row ranges of a binary tree over integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.low, self.high, self.range, self.below = [], [], [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            start, end, parent = waiting.pop()
            own = vectors[order[start:end]]
            low, high = own.min(axis=0), own.max(axis=0)
            node = len(self.range)
            self.low.append(low)
            self.high.append(high)
            self.range.append((start, end))
            self.below.append([])
            if parent is not None:
                self.below[parent].append(node)
            widest = int((high.astype(np.float64) - low).argmax()) if len(high) else 0
            if end - start > LEAF_ROWS and len(high) and high[widest] > low[widest]:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own[:, widest], middle)]
                waiting += [(start, start + middle, node), (start + middle, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.largest = float(np.abs(vectors).max()) if vectors.size else 0.0

    def search(self, queries: np.ndarray, own_ids: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Improve each query's best ``scores`` and the ids ``found`` with them, in place."""
        size = max(float(np.abs(queries).max()) if queries.size else 0.0, 1.0)
        exact = size * self.largest * max(1, queries.shape[1]) < 2**53  # then float arithmetic has no error
        numbers = queries.astype(np.float64)
        upward, downward = np.maximum(numbers, 0), np.minimum(numbers, 0)
        every = np.arange(len(queries))
        waiting = [(-np.inf, 0, every, np.full(len(queries), np.inf))]
        while waiting:
            _, node, rows, bounds = heapq.heappop(waiting)
            rows = rows[bounds >= scores[rows, -1]]  # equal scores may still win by a smaller id
            if not len(rows):
                continue
            if not self.below[node]:
                start, end = self.range[node]
                own = self.vectors[start:end]
                product = (numbers[rows] @ own.T.astype(np.float64)).astype(np.int64) if exact \
                    else queries[rows].astype(np.int64) @ own.T.astype(np.int64)
                self._merge(rows, product, self.ids[start:end], own_ids, scores, found)
                continue
            for child in self.below[node]:
                bound = upward[rows] @ self.high[child] + downward[rows] @ self.low[child] if exact \
                    else np.full(len(rows), np.inf)
                heapq.heappush(waiting, (-bound.max(), child, rows, bound))

    @staticmethod
    def _merge(rows: np.ndarray, product: np.ndarray, ids: np.ndarray, own_ids: np.ndarray, scores: np.ndarray,
               found: np.ndarray) -> None:
        product[own_ids[rows][:, None] == ids] = NOTHING
        better = (product >= scores[rows, -1][:, None]).any(axis=1)
        rows, product = rows[better], product[better]
        all_scores = np.hstack([scores[rows], product])
        all_ids = np.hstack([found[rows], np.broadcast_to(ids, product.shape)])
        best = np.lexsort((all_ids, ~all_scores))[:, :scores.shape[1]]  # ~x falls as x rises, and can't overflow
        scores[rows] = np.take_along_axis(all_scores, best, axis=1)
        found[rows] = np.take_along_axis(all_ids, best, axis=1)


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """Components as ``floor(scale * x)``; null where one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, for each length that its vectors have."""
    lists, ids = batch.column("vector"), batch.column("vec_id").to_numpy()
    values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    lengths = np.diff(ends, prepend=0)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        vectors = values[(ends[rows] - length)[:, None] + np.arange(length)]
        small = not vectors.size or np.abs(vectors).max() < 2**31
        yield ids[rows], vectors.astype(np.int32) if small else vectors


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of highest inner product with each query, itself left out.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.  Ties go
    to the smaller id.  Rows with a null id or vector take no part; vectors are
    compared with those of their own length; of query rows that share an id the
    one with the least vector counts, while every repeated candidate is listed.
    Products must fit 64 bits.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL"
    asked = saved(queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    files = asked.inputFiles()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict[int, list[KdTree]] = {}
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def plant(length: int) -> None:
            ids, own = (np.concatenate(parts) for parts in zip(*waiting.pop(length)))
            shard.setdefault(length, []).append(KdTree(ids, own))

        for batch in batches:
            for ids, own in _by_length(batch):
                waiting.setdefault(own.shape[1], []).append((ids, own))
                if sum(len(ids) for ids, _ in waiting[own.shape[1]]) >= TREE_ROWS:
                    plant(own.shape[1])
        for length in list(waiting):
            plant(length)
        for uri in files if shard else []:
            with open_file(uri) as stored:
                for block in pq.ParquetFile(stored).iter_batches(QUERY_BLOCK):
                    for own_ids, own in _by_length(block):
                        scores = np.full((len(own_ids), k), NOTHING)
                        found = np.full((len(own_ids), k), np.iinfo(np.int64).max)
                        for tree in shard.get(own.shape[1], []):
                            tree.search(own, own_ids, scores, found)
                        row, place = np.nonzero(scores != NOTHING)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own_ids[row]), pa.array(found[row, place]), pa.array(scores[row, place])],
                            ["query_id", "vec_id", "score"])

    best = vectors.where(usable).select("vec_id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest embeddings of every hundredth one."""
    vectors = Tables(spark, tables_dir).read("embeddings").select(
        F.col("vec_id").cast("long"), quantised(F.col("embedding")).alias("vector"))
    return top_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
