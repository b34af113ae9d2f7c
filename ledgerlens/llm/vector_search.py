"""Exact top-k search by inner product, pruned a block of vectors at a time.

Every component is a term.  Each block of a range of vectors keeps the largest and smallest weight
per term; summed against a query's weights they bound any score in the block.  A query visits
blocks in descending bound, scores them through the block's forward index (its vectors), and stops
at the first bound below its current k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import prepare_workers

QUERIES_PER_PASS = 4096
BLOCK_ROWS = 512
EXACT_DOUBLE = 2**53


def quantize(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) per component, or null for vectors that are null or hold null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of integers; shorter vectors count as padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if len(lengths) and (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))), dtype=np.int64)
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T as exact integers; doubles serve while every sum is exact in them."""
    peak = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if peak < EXACT_DOUBLE:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


class _Best:
    """The best k (score, id) per query so far; equal scores go to the smaller id."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.kth = k, floor.copy()
        self.rows = np.zeros((0, 3), dtype=np.int64)

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, score, ids], 1)])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        rank = np.arange(len(rows)) - first
        self.rows = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.kth[last[:, 0]] = np.maximum(self.kth[last[:, 0]], last[:, 1])


def _visit(best: _Best, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
    starts = range(0, len(vectors), BLOCK_ROWS)
    blocks = [(vectors[s:s + BLOCK_ROWS], ids[s:s + BLOCK_ROWS]) for s in starts]
    top, low = np.stack([b.max(0) for b, _ in blocks]), np.stack([b.min(0) for b, _ in blocks])
    bound = _product(np.maximum(queries, 0), top) + _product(np.minimum(queries, 0), low)
    order = np.argsort(-bound, axis=1, kind="stable")
    for turn in range(len(blocks)):
        chosen = order[:, turn]
        open_ = bound[np.arange(len(queries)), chosen] >= best.kth
        if not open_.any():
            break
        for b in np.unique(chosen[open_]):
            rows = np.nonzero(open_ & (chosen == b))[0]
            block, block_ids = blocks[b]
            scores = _product(queries[rows], block)
            q, d = np.nonzero((scores >= best.kth[rows, None]) & (query_ids[rows, None] != block_ids[None, :]))
            best.offer(rows[q], scores[q, d], block_ids[d])


def _searcher(query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(floor, k)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1), queries.shape[1])
                width = max(vectors.shape[1], queries.shape[1])
                pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m
                _visit(best, pad(queries), query_ids, pad(vectors), batch.column(0).to_numpy())
        q, score, ids = best.rows.T
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids), pa.array(score)], ["query_id", "id", "score"])

    return search


def _floor(query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """A lower bound of every query's k-th score: its k-th score among the pass's other queries, which are candidates too."""
    low = np.full(len(queries), np.iinfo(np.int64).min)
    if len(queries) > k:
        for s in range(0, len(queries), BLOCK_ROWS):
            scores = _product(queries[s:s + BLOCK_ROWS], queries)
            scores[query_ids[s:s + BLOCK_ROWS, None] == query_ids[None, :]] = np.iinfo(np.int64).min
            low[s:s + BLOCK_ROWS] = np.partition(scores, -k, axis=1)[:, -k]
    return low


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k best inner products of every query row against all other rows: ``query_id, rank, id, score``.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long, as from ``quantize``); rows with a
    null id or vector take no part.  Equal scores rank by the smaller id; rows sharing the query's
    id are not its candidates.  Vectors of different length compare as if padded with zeros.  An
    empty table, or one without queries, gives no rows.

    Queries run in passes of about ``QUERIES_PER_PASS``, which bounds what is sent to the
    executors; each pass reads all vectors once and shuffles at most k rows per query and task.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors = vectors.select("id", "vector").where("id is not null and vector is not null")
    queries = vectors.where(is_query)
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    found = None
    for i in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).distinct().toArrow()
        ids = part.column("id").to_numpy()
        column = part.column("vector").combine_chunks()
        matrix = _matrix(column if isinstance(column, pa.ListArray) else pa.concat_arrays(column.chunks), 0) if len(ids) else np.zeros((0, 0), np.int64)
        one = vectors.mapInArrow(_searcher(ids, matrix, _floor(ids, matrix, k), k), "query_id long, id long, score long") if len(ids) else None
        found = one if found is None else found.unionByName(one) if one is not None else found
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
