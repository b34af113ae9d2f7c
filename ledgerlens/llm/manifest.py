"""A Merkle manifest of a dataset: one root digest, and a witness for every row.

Rows are the leaves of one subtree per group (such as a language), and the subtrees' roots are the
leaves of the tree above them.  Every eight consecutive nodes become one; a last run may be shorter.
A row's witness holds its siblings on every level, so anyone who has the root can check the row
without the rest of the data.

Leaves are appended in order.  Each open run keeps the partial witnesses of the leaves below it, and
extends them when its last sibling arrives.  A task appends one aligned block of 4,096 leaves; the
roots of the blocks are then appended in the same way, block by block, until one node is left.  Only
digests are shuffled, and witnesses are built once the roots above a block are known.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerlens.llm.common import prepare_workers
from ledgerlens.session import materialize

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS

ROOTS = "part string, position long, size long, digest string"
STEPS = [
    StructField("before", ArrayType(StringType())),
    StructField("after", ArrayType(StringType())),
    StructField("subroot", StringType()),
    StructField("root", StringType()),
]


def digest_of(*columns: str | Column) -> Column:
    """SHA-256 over all columns: each as its UTF-8 length, a colon and its value, or ``-`` if null.

    The lengths keep neighbouring values apart, so different rows never hash the same bytes.
    """

    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def _joined(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class OpenSubtrees:
    """The runs that still wait for siblings, one per level, with the witnesses below each node."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self._runs: list[list[tuple[str, list]]] = [[]]
        self._made: list[int] = [0]

    def append(self, digest: str) -> None:
        """Add the next leaf; runs that it completes extend the witnesses of all leaves below them."""
        witness: list[tuple[str, str]] = []
        self.witnesses.append(witness)
        self._add(0, digest, [witness])

    def _add(self, level: int, digest: str, below: list) -> None:
        if level == len(self._runs):
            self._runs.append([])
            self._made.append(0)
        self._runs[level].append((digest, below))
        self._made[level] += 1
        if len(self._runs[level]) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self._runs[level] = self._runs[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for witness in below:
                witness.append(step)
        self._add(level + 1, _joined(digests), [w for _, below in run for w in below])

    def finish(self, levels: int | None = None) -> str:
        """Close what is open and return the root: after ``levels`` levels, or else of the whole tree."""
        level = 0
        while level < levels if levels is not None else self._made[level] > 1:
            if self._runs[level]:
                self._close(level)
            level += 1
        return self._runs[level][0][0]


def _append_block(block: pa.Table) -> tuple[pa.Table, OpenSubtrees, str]:
    block = block.sort_by("position")
    open_subtrees = OpenSubtrees()
    for digest in block["digest"].to_pylist():
        open_subtrees.append(digest)
    root = open_subtrees.finish(BLOCK_LEVELS if block["size"][0].as_py() > BLOCK else None)
    return block, open_subtrees, root


def _block_root(block: pa.Table) -> pa.Table:
    _, _, root = _append_block(block)
    part, number, size = (block[name][0].as_py() for name in ("part", "block", "size"))
    row = {"part": [part], "position": [number], "size": [-(-size // BLOCK)], "digest": [root]}
    return pa.table(row, schema=pa.schema([("part", pa.string()), ("position", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))


def _block_witnesses(block: pa.Table, above: pa.Table) -> pa.Table:
    block, open_subtrees, _ = _append_block(block)
    steps = above.to_pylist()[0]
    texts = pa.list_(pa.string())
    for i, name in enumerate(("before", "after")):
        rows = [[step[i] for step in witness] + steps[name] for witness in open_subtrees.witnesses]
        block = block.append_column(name, pa.array(rows, texts))
    for name in ("subroot", "root"):
        block = block.append_column(name, pa.array([steps[name]] * block.num_rows, pa.string()))
    return block


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """Add ``position``, counted from 0 in every part in the given order, and the part's ``size``.

    Rows are sorted by ranges, so that one large part is spread over many tasks; the rows before a
    task's share are known from one count per task and part.
    """
    placed = rows.repartitionByRange("part", order).sortWithinPartitions("part", order, "digest")
    placed = materialize(placed.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("task", F.shiftright("at", 33))
    part = Window.partitionBy("part")
    earlier = part.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = placed.groupBy("part", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        "part", "task", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("skipped"), F.sum("rows").over(part).alias("size")
    )
    position = F.col("at") - F.col("first") + F.col("skipped")
    return placed.join(shares, ["part", "task"]).withColumn("position", position).drop("at", "task", "first", "skipped")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Append blocks of nodes, then their roots, until every part has one node: all levels, and those nodes."""
    levels = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        nodes = nodes.withColumn("block", F.floor(F.col("position") / BLOCK).cast("long"))
        levels.append(nodes)
        nodes = materialize(nodes.select("part", "block", "position", "size", "digest").groupBy("part", "block").applyInArrow(_block_root, ROOTS), "manifest-roots")
        if largest <= BLOCK:
            return levels, nodes
        largest = -(-largest // BLOCK)


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give every node of the lowest level its witness, from the witnesses of the blocks above it."""
    for nodes in reversed(levels):
        schema = StructType(nodes.schema.fields + STEPS)
        higher = above.select("part", F.col("position").alias("block"), *[f.name for f in STEPS])
        above = nodes.groupBy("part", "block").cogroup(higher.groupBy("part", "block")).applyInArrow(_block_witnesses, schema)
    return above


def with_witnesses(rows: DataFrame, key: str = "doc_id", group: str = "lang", digest: str = "leaf", more: Sequence[str] = ()) -> DataFrame:
    """Every row's ``key``, ``group``, ``digest`` and ``more`` columns, with its witness and roots.

    Adds ``witness`` (array of ``before, after``: the digests to the left and right on each level,
    joined), ``subroot`` (of the row's group) and ``root``.  Within a group rows are ordered by key,
    nulls first; rows with equal keys by digest.  Groups are ordered by their UTF-8 bytes; a null group is one of its own
    and comes first.  Other columns are ignored, whatever their names; no rows give no rows.
    """
    prepare_workers(rows.sparkSession)
    part = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    kept = F.struct(key, group, *more)
    leaves = rows.select(part.alias("part"), F.col(key).alias("key"), F.col(digest).alias("digest"), kept.alias("row"))
    levels, subroots = _climb(_numbered(materialize(leaves, "manifest-leaves"), "key"))

    groups = subroots.select(F.lit("").alias("part"), F.col("part").alias("key"), "digest")
    upper_levels, root = _climb(_numbered(groups, "key"))
    none = F.array().cast("array<string>")
    top = root.select("part", "position", none.alias("before"), none.alias("after"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(upper_levels, top).select(
        F.col("key").alias("part"), F.lit(0).cast("long").alias("position"), "before", "after", F.col("digest").alias("subroot"), "root"
    )
    return _descend(levels, above).select(
        "row.*", F.col("digest").alias(digest), "subroot", "root", F.arrays_zip("before", "after").alias("witness")
    )


def fold(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a leaf and a witness lead to: the manifest's root only if the leaf is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: str | Column = "witness") -> Column:
    """One digest over all siblings of a witness, from the leaf's level upwards, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
