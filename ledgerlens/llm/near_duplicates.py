"""Near-duplicate documents by MinHash with tensored bands, verified on full shingle sets.

Two small collections of bands are hashed per text, and every pair of a left and a right band keys
one table: ``bands`` squared tables for the MinHash work of twice ``bands``.  A band that no other
text shares rules out all its tables, so only shared bands are paired.  Texts that meet in a table
form candidate clusters; within a cluster the exact Jaccard similarity decides about links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import shingles as sh
from ledgerlens.llm.common import prepare_workers, sifted_joins
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import materialize

BLOCK_ROWS = 256
COLUMNS = 8192


@dataclass(frozen=True)
class Banding:
    """``bands`` bands of ``rows`` hashes on either side.

    The default finds a pair of similarity 0.75 with a chance of 0.9997, counting that pair alone.
    """

    bands: int = 16
    rows: int = 3

    def recall(self, similarity: float) -> float:
        return (1 - (1 - similarity**self.rows) ** self.bands) ** 2


def _sketcher(banding: Banding):
    functions = sh.multipliers(2 * banding.bands * banding.rows, seed=7)
    side = np.arange(1, 2 * banding.bands + 1, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sh.WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                s = sh.shingle_set(text.as_py(), known)
                low = sh.min_hashes(s, functions).reshape(-1, banding.rows)
                keys = side.copy()
                for c in range(banding.rows):
                    keys = sh.mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[:, c])
                rows.append((len(s), s.sum(dtype=np.uint64), sh.mix(s).sum(dtype=np.uint64), keys.view(np.int64) if len(s) else None))
            sizes, a, b, keys = zip(*rows) if rows else ((), (), (), ())
            long = lambda x: pa.array(np.array(x, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), long(a), long(b), pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "print_a", "print_b", "keys"])

    return sketch


def _candidates(texts: DataFrame, bands: int) -> DataFrame:
    """Links ``id, leader`` from every text to the smallest id of each table slot it shares."""
    rows = texts.select("id", F.posexplode("keys").alias("band", "key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    sides = rows.join(shared, "key").groupBy("id").agg(
        F.collect_list(F.when(F.col("band") < bands, F.col("key"))).alias("left"),
        F.collect_list(F.when(F.col("band") >= bands, F.col("key"))).alias("right"),
    )
    slots = materialize(
        sides.select("id", "right", F.explode("left").alias("l")).select("id", F.explode("right").alias("r"), "l")
        .select("id", F.xxhash64("l", "r").alias("slot")), "table-slots",
    )
    leaders = slots.groupBy("slot").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").select("slot", "leader")
    return slots.join(leaders, "slot").where("id <> leader").select("id", "leader").distinct()


def _intersections(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, by products of their incidence matrices."""
    values, inverse, count = np.unique(np.concatenate([*a, *b]), return_inverse=True, return_counts=True)
    # Shingles of one text alone cannot be shared.
    column = np.cumsum(count > 1) - 1
    column[count == 1] = -1
    column = column[inverse]
    row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(a), len(b)), dtype=np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + COLUMNS])
        cells = np.zeros((len(a) + len(b), min(COLUMNS, int(column[-1]) + 1 - first)), dtype=np.float32)
        cells[row[lo:hi], column[lo:hi] - first] = 1
        total += cells[: len(a)] @ cells[len(a):].T
    return total


def _linker(percent: int):
    def link(group: pa.Table) -> pa.Table:
        """Links of one pair of blocks, as a forest: each text to the smallest id it reaches here."""
        ids = group.column("id").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("shingles")]
        block = group.column("block").to_numpy()
        a = np.nonzero(block == block.min())[0]
        b = np.nonzero(block == block.max())[0]
        size = np.array([len(s) for s in sets])
        common = _intersections([sets[i] for i in a], [sets[i] for i in b])
        linked = 100 * common >= percent * (size[a][:, None] + size[b][None, :] - common)
        x, y = np.nonzero(linked)
        x, y = a[x], b[y]
        low = ids.copy()
        while True:
            new = low.copy()
            np.minimum.at(new, x, low[y])
            np.minimum.at(new, y, low[x])
            if (new == low).all():
                break
            low = new
        moved = low != ids
        return pa.table({"id": ids[moved], "leader": low[moved]})

    return link


def _verified(docs: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Exact links within candidate clusters, ``BLOCK_ROWS`` texts of a cluster against as many at a time."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sh.WordHashes()
        for batch in batches:
            found = pa.array([sh.shingle_set(t.as_py(), known).tobytes() for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "cluster", "blocks")), found], ["id", "cluster", "blocks", "shingles"])

    blocks = F.ceil(F.col("component_size") / BLOCK_ROWS).cast("int")
    members = clusters.where("component_size > 1").select(F.col("account").alias("id"), F.col("component_id").alias("cluster"), blocks.alias("blocks"))
    texts = docs.join(members, "id").select("id", "cluster", "blocks", "text").mapInArrow(sets, "id long, cluster long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = texts.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "shingles"
    )
    return pairs.groupBy("cluster", "low", "high").applyInArrow(_linker(percent), "id long, leader long")


def near_duplicates(docs: DataFrame, percent: int = 75, banding: Banding = Banding()) -> DataFrame:
    """Groups of documents linked by Jaccard similarity: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` has ``doc_id`` (long, one row each) and ``text``; other columns are ignored.  Shingles
    are runs of five lower-cased words; a shorter text is one shingle.  Documents are linked when
    100 * intersection >= ``percent`` * union, and ``component_id`` is the smallest ``doc_id``
    reachable over links.  Texts without words link with nothing.  Rows with a null ``doc_id`` form
    groups of their own with a null ``component_id`` unless a copy has an id.  An empty table gives
    no rows.

    Exact copies count once after a partial aggregate, so a group of copies of any size meets no
    single task.  Near copies are compared in blocks; the work, not the memory, grows with the
    square of a cluster of different near copies.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(
        docs.mapInArrow(_sketcher(banding), "id long, n_shingles long, print_a long, print_b long, keys array<long>"), "sketches"
    )
    identity = ["n_shingles", "print_a", "print_b"]
    worded = sketches.where("n_shingles > 0")
    distinct = materialize(worded.groupBy(*identity).agg(F.min("id").alias("id"), F.first("keys").alias("keys")), "distinct-texts")
    candidates = materialize(_candidates(distinct.where("id is not null"), banding.bands), "candidates")
    clusters = materialize(connected_components(candidates, "id", "leader"), "candidate-clusters")
    # Few documents have candidates; the texts of the others stay where they are.
    with sifted_joins(docs.sparkSession):
        links = materialize(_verified(docs, clusters, percent), "links")
    groups = connected_components(links, "id", "leader").select(F.col("account").alias("first"), "component_id")
    found = (
        worded.select("id", *identity).join(distinct.select(*identity, F.col("id").alias("first")), identity)
        .join(groups, "first", "left").select("id", "n_shingles", F.coalesce("component_id", "first").alias("component_id"))
    )
    wordless = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(wordless).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    )
