"""Centroid clustering (Lloyd's algorithm) on integer vectors, sharded by dimension.

Vectors are cut into column blocks, and each block is a shard with its own slice of all centroids.
In a round every shard computes exact partial distances to its slices; adding the shards' parts
gives the distances and the nearest centroid, and each shard then moves its own slice to the mean
of the vectors assigned to it.  Integers are used throughout, so results do not depend on how the
work is split.

Vectors are stored in chunks of rows, each chunk once per shard as a matrix.  A task holds one
matrix at a time, and what is shuffled is one matrix of partial distances per chunk and shard.  The
driver sees only the centroids and their sums: ``k`` times the vector's length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import prepare_workers
from ledgerlens.session import materialize

#: Columns of one shard, and vectors of one chunk at most.
SHARD_COLUMNS = 32
CHUNK_ROWS = 2000
#: Components up to this size keep squared distances of 4,096 columns within 64 bits.
LARGEST_COMPONENT = 2**24

CHUNKS = "chunk long, shard int, ids binary, cells binary"


def quantize(vector: str | Column, scale: int, length: int) -> Column:
    """Components as integers ``floor(scale * x)``; null for another length or a component that is null or not finite."""
    v = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when((F.size(v) == length) & finite, F.transform(v, lambda x: F.floor(x * F.lit(float(scale))).cast("long")))


def _to_chunks(length: int):
    """Rows of ``id, vector`` as one matrix per shard, with the ids beside the first shard's."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), CHUNK_ROWS):
                rows = batch.iloc[first : first + CHUNK_ROWS]
                cells = np.stack(rows["vector"].to_numpy()).astype(np.int64)
                if np.abs(cells).max() > LARGEST_COMPONENT:
                    raise ValueError(f"components above {LARGEST_COMPONENT} have no exact 64-bit distance")
                ids = rows["id"].to_numpy(np.int64)
                shards = range(0, length, SHARD_COLUMNS)
                yield pd.DataFrame({
                    "chunk": rows["row"].iloc[0],
                    "shard": [s // SHARD_COLUMNS for s in shards],
                    "ids": [ids.tobytes() if s == 0 else b"" for s in shards],
                    "cells": [np.ascontiguousarray(cells[:, s : s + SHARD_COLUMNS]).tobytes() for s in shards],
                })

    return cut


def _shard_cells(cells: bytes, shard: int, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One shard's matrix and its slice of the centroids."""
    slices = centroids[:, shard * SHARD_COLUMNS : (shard + 1) * SHARD_COLUMNS]
    return np.frombuffer(cells, np.int64).reshape(-1, slices.shape[1]), slices


def _partial_distances(centroids: np.ndarray):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                cells, slices = _shard_cells(row.cells, row.shard, centroids)
                parts = np.stack([((cells - c) ** 2).sum(axis=1) for c in slices], axis=1)
                yield pd.DataFrame({"chunk": [row.chunk], "ids": [row.ids], "parts": [parts.tobytes()]})

    return measure


def _nearest(k: int):
    """Add the shards' parts of one chunk and take the nearest centroid; equal distances go to the smaller number."""

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.int64).reshape(-1, k) for p in parts["parts"])
        cluster = total.argmin(axis=1)
        distance = total[np.arange(len(total)), cluster]
        return pd.DataFrame({
            "chunk": parts["chunk"].iloc[:1].to_numpy(), "ids": [b"".join(parts["ids"])],
            "clusters": [cluster.astype(np.int32).tobytes()], "distances": [distance.astype(np.int64).tobytes()],
        })

    return choose


def _shard_sums(k: int):
    """Each shard's sums of the vectors assigned to every centroid, added up over a task's chunks."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        counts = np.zeros(k, np.int64)
        for batch in batches:
            for row in batch.itertuples(index=False):
                clusters = np.frombuffer(row.clusters, np.int32)
                cells = np.frombuffer(row.cells, np.int64).reshape(len(clusters), -1)
                total = sums.setdefault(row.shard, np.zeros((k, cells.shape[1]), np.int64))
                for c in range(k):
                    total[c] += cells[clusters == c].sum(axis=0)
                if row.shard == 0:
                    counts += np.bincount(clusters, minlength=k)
        for shard, total in sums.items():
            rows = counts if shard == 0 else np.zeros(k, np.int64)
            yield pd.DataFrame({"cluster": range(k), "shard": shard, "rows": rows, "sums": total.tolist()})

    return add


def _assign(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    parts = chunks.mapInPandas(_partial_distances(centroids), "chunk long, ids binary, parts binary")
    return parts.groupBy("chunk").applyInPandas(_nearest(len(centroids)), "chunk long, ids binary, clusters binary, distances binary")


def _moved(chunks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the rounded-down mean of their vectors; one without vectors stays."""
    k, width = centroids.shape
    cells = chunks.select("chunk", "shard", "cells").join(assigned.select("chunk", "clusters"), "chunk")
    sums = cells.mapInPandas(_shard_sums(k), "cluster int, shard int, rows long, sums array<long>")
    column = F.posexplode("sums").alias("column", "value")
    totals = sums.select("cluster", "shard", "rows", column).groupBy("cluster", "shard", "column").agg(
        F.sum("value").alias("value"), F.sum("rows").alias("rows")
    )
    total, count = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
    for row in totals.collect():
        total[row["cluster"], row["shard"] * SHARD_COLUMNS + row["column"]] = row["value"]
        if row["shard"] == 0 and row["column"] == 0:
            count[row["cluster"]] = row["rows"]
    moved = total // np.maximum(count, 1)[:, None]
    return np.where(count[:, None] > 0, moved, centroids)


def _rows_of_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            yield pd.DataFrame({
                "id": np.frombuffer(row.ids, np.int64), "cluster": np.frombuffer(row.clusters, np.int32), "distance": np.frombuffer(row.distances, np.int64)
            })


def cluster(vectors: DataFrame, start: Sequence[Sequence[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to the nearest of the centroids that ``rounds`` rounds lead to.

    ``vectors`` has ``id`` (long) and ``vector`` (array of integers, as long as each start
    centroid).  Rows with a null in either are left out, other columns are ignored, and repeated
    rows count each time.  Returns ``id, cluster, distance`` (squared) and the final centroids; no
    vectors give no rows and the start centroids.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    centroids = np.array(start, np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "id long, cluster int, distance long"), centroids
    rows = vectors.where("id is not null and vector is not null").select(
        F.col("id").cast("long").alias("id"), "vector", F.monotonically_increasing_id().alias("row")
    )
    chunks = materialize(rows.mapInPandas(_to_chunks(centroids.shape[1]), CHUNKS), "vector-chunks")
    for _ in range(rounds):
        centroids = _moved(chunks, _assign(chunks, centroids), centroids)
    assigned = _assign(chunks, centroids).mapInPandas(_rows_of_chunks, "id long, cluster int, distance long")
    return assigned, centroids


def first_by_hash(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors whose ``seed:id`` has the smallest SHA-256, in that order: a repeatable random start."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    known = vectors.where("id is not null and vector is not null")
    return [list(r["vector"]) for r in known.select("vector", order.alias("order")).orderBy("order", "vector").limit(k).collect()]


def centroid_table(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    """``cluster`` and ``centroid`` (array of longs), one row per centroid."""
    return spark.createDataFrame([(i, [int(x) for x in c]) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
