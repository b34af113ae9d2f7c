"""Near-identical passages across documents: paragraph MinHash banding, verified and clustered.

Copied passages start anywhere in a text, so paragraphs are cut where the content says so: at a
word run whose hash is the smallest within ``REACH`` runs on either side.  A copied passage of a few
dozen words then holds the same paragraphs wherever it stands.  Paragraphs that share a MinHash
band are compared by exact Jaccard similarity, and each cluster keeps its first paragraph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import shingles as sh
from ledgerlens.llm.common import prepare_workers, sifted_joins, texts_of
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import materialize

REACH = 8
MIN_WORDS = 9
PERCENT = 75
RECALL = 0.9997
BLOCK_KINDS = 4000
SETS_PER_PASS = 20_000
PAIRS_PER_PASS = 100_000
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def bands_for(similarity: float, recall: float) -> int:
    """Fewest one-hash bands that find a pair of this similarity with the wanted chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity) - 1e-9)


def paragraphs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of all paragraphs of a text, and the shingles that start at each word but the last four."""
    runs = sh.rolling(hashes)
    if len(hashes) < sh.WORDS + 1:
        return np.zeros(min(1, len(hashes)), dtype=np.int64), runs
    edge = np.full(REACH, np.iinfo(np.uint64).max)
    near = sh.sliding_min(np.concatenate([edge, runs, edge]), REACH)
    left, right = near[: len(runs)], near[REACH + 1:][: len(runs)]
    cuts = np.nonzero((runs < left) & (runs <= right))[0]
    return np.append(0, cuts[cuts > 0]), runs


def _described(data: bytes, hashes: np.ndarray, functions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and length of every paragraph of ``MIN_WORDS`` or more, a print of its shingles, and its bands' keys."""
    starts, runs = paragraphs(hashes)
    long = np.diff(np.append(starts, len(hashes))) >= MIN_WORDS
    if not long.any():
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, np.zeros((0, len(functions)), dtype=np.int64)
    # Shingles that run on into the next paragraph belong to neither.
    over = (starts[1:, None] - np.arange(1, sh.WORDS)).ravel()
    over = over[over >= 0]
    first = np.minimum(starts, len(runs) - 1)
    marks = sh.mix(runs)
    marks[over] = 0
    low = np.empty((int(long.sum()), len(functions)), dtype=np.uint64)
    for k, f in enumerate(functions):
        values = runs * f
        values[over] = np.iinfo(np.uint64).max
        low[:, k] = np.minimum.reduceat(values, first)[long]
    space = _SPACE[np.frombuffer(data, np.uint8)]
    begins = np.nonzero(~space & np.append(True, space[:-1]))[0]
    edges = np.append(begins[starts], len(data))
    keys = sh.mix(low + np.arange(len(functions), dtype=np.uint64)).view(np.int64)
    return edges[:-1][long], np.diff(edges)[long], np.add.reduceat(marks, first)[long].view(np.int64), keys


def _paragraph_rows(functions: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sh.WordHashes()
        for batch in batches:
            texts = [(text.as_py() or "").encode("utf-8", "replace") for text in batch.column("text")]
            found = [_described(data, known.of(data.lower().split()), functions) for data in texts]
            if found:
                start, length, mark, keys = (np.concatenate(x) for x in zip(*found))
                ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * len(functions)), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start), pa.array(length), pa.array(mark), lists], ["doc_id", "start", "length", "print", "keys"])

    return rows


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column ``passage`` as a shingle set."""
    known = sh.WordHashes()
    for batch in batches:
        sets = [np.unique(sh.rolling(known.of(p.lower().split()))).tobytes() for p in batch.column("passage").to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "length", "shared")), pa.array(sets, pa.binary())], ["doc_id", "start", "length", "shared", "shingles"])


def _similar_pairs(a: np.ndarray, b: np.ndarray, size: np.ndarray, first: np.ndarray, values: np.ndarray, cells: np.ndarray, width: int, percent: int) -> np.ndarray:
    """Which pairs of sets ``a[i], b[i]`` have the wanted similarity, by looking up every value of ``a`` in ``b``."""
    out = []
    for part in range(0, len(a), PAIRS_PER_PASS):
        x, y = a[part:part + PAIRS_PER_PASS], b[part:part + PAIRS_PER_PASS]
        x, y = np.where(size[x] <= size[y], x, y), np.where(size[x] <= size[y], y, x)
        ends = np.cumsum(size[x])
        at = np.arange(ends[-1]) + np.repeat(first[x] - ends + size[x], size[x])
        wanted = np.repeat(y, size[x]) * width + values[at]
        common = np.add.reduceat(cells[np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)] == wanted, ends - size[x], dtype=np.int64)
        out.append(100 * common >= percent * (size[x] + size[y] - common))
    return np.concatenate(out)


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after linking ``a[i]`` with ``b[i]``; a component is named by its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        to = np.arange(len(label))
        np.minimum.at(to, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (to[to] != to).any():
            to = to[to]
        label = to[label]


def linked_groups(band: np.ndarray, size: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """For every set, the first set it is connected to by similar sets of its own band.

    ``shingles`` holds all sets end to end.  Similar sets share one of their rarest shingles, so only
    those bring sets together; what a whole band has in common does not.  Sets that are connected
    already are not compared again.
    """
    row = np.repeat(np.arange(len(size)), size)
    _, value, count = np.unique(sh.mix(shingles + sh.mix(band.view(np.uint64))[row]), return_inverse=True, return_counts=True)
    value = value[np.lexsort((value, count[value], row))]
    first = np.cumsum(size) - size
    needed = -(-percent * size // 100)
    rare = (np.arange(len(row)) - first[row] <= (size - needed)[row]) & (count[value] > 1)
    cells = np.sort(row * len(count) + value)
    member, key = row[rare], value[rare]
    by = np.lexsort((member, key))
    member, key = member[by], key[by]
    label = np.arange(len(size))
    # In every pass the first set of each list meets the rest of it and then leaves.
    while len(member):
        head = np.nonzero(np.append(True, key[1:] != key[:-1]))[0]
        length = np.diff(np.append(head, len(key)))
        a = np.repeat(member[head], length)
        apart = label[a] != label[member]
        if apart.any():
            pairs = np.unique(a[apart] * len(size) + member[apart])
            a, b = pairs // len(size), pairs % len(size)
            similar = _similar_pairs(a, b, size, first, value, cells, len(count), percent)
            label = _joined(label, a[similar], b[similar])
        # A list that is one component has nothing left to decide.
        groups = label[member]
        open_lists = np.minimum.reduceat(groups, head) != np.maximum.reduceat(groups, head)
        keep = np.repeat(open_lists, length)
        keep[head] = False
        member, key = member[keep], key[keep]
    return label


def _linker(percent: int):
    def settle(table: pa.Table) -> pa.RecordBatch:
        places = [table.column(c).to_numpy() for c in ("doc_id", "start", "length")]
        data = table.column("shingles").to_pylist()
        size = np.array([len(d) // 8 for d in data], dtype=np.int64)
        label = linked_groups(table.column("band").to_numpy(), size, np.frombuffer(b"".join(data), np.uint64), percent)
        moved = np.nonzero(label != np.arange(len(label)))[0]
        columns = [p[moved] for p in places] + [p[label[moved]] for p in places]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "length", "to_doc", "to_start", "to_length"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive by band; whole bands are settled together, many small ones at a time."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= SETS_PER_PASS:
                table = pa.Table.from_batches(waiting)
                band = table.column("band").to_numpy()
                whole = int(np.searchsorted(band, band[-1]))
                if whole:
                    yield settle(table.slice(0, whole))
                    waiting = table.slice(whole).to_batches()
        if sum(b.num_rows for b in waiting):
            yield settle(pa.Table.from_batches(waiting))

    return link


def find_repeated_passages(docs: DataFrame, percent: int = PERCENT, recall: float = RECALL, block_kinds: int = BLOCK_KINDS) -> DataFrame:
    """Paragraphs that repeat an earlier one: ``doc_id, start, length, kept_doc_id, kept_start``.

    ``docs`` has ``doc_id`` (long, one row each) and ``text``; other columns are ignored.
    Paragraphs of ``MIN_WORDS`` words or more are linked where the Jaccard similarity of their
    five-word shingles reaches ``percent``; of every group of linked paragraphs the first by
    document and place is kept and each other one gives a row.  ``start`` and ``length`` are UTF-8
    bytes of the text.  A pair at the threshold is found with a chance of ``recall``, an exact copy
    always.  A task compares at most about twice ``block_kinds`` different paragraphs of a band with
    each other.  Null and empty texts and null ids have no paragraphs; an empty table gives no rows.
    """
    prepare_workers(docs.sparkSession)
    functions = sh.multipliers(bands_for(percent / 100, recall), seed=11)
    texts = texts_of(docs).where("doc_id is not null")
    found = materialize(texts.mapInArrow(_paragraph_rows(functions), "doc_id long, start long, length long, print long, keys array<long>"), "paragraphs")
    place = F.struct("doc_id", "start", "length")
    # Copies of a paragraph count once after a partial aggregate, however many there are.
    kinds = found.groupBy("print", "keys").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    kinds = materialize(kinds.withColumn("kind", F.monotonically_increasing_id()), "paragraph-kinds")
    # One row per band and kind: nothing but two numbers, since these rows are the most by far.
    bands = kinds.select("kind", F.explode("keys").alias("key"))
    # A band of very many kinds is dealt into blocks, and every two blocks meet in a task of their own.
    blocks = F.ceil(F.count(F.lit(1)) / block_kinds).cast("int").alias("blocks")
    shared = materialize(bands.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), blocks).where("kinds > 1"), "shared-bands").select("key", "blocks")
    meeting = bands.join(shared, "key").groupBy("kind").agg(F.collect_list(F.struct("key", "blocks")).alias("shared"))
    meeting = materialize(meeting, "meeting-kinds").where("size(shared) > 0")
    # From here on only paragraphs that share a band, and the texts that hold them, are shuffled.
    with sifted_joins(docs.sparkSession):
        candidates = materialize(kinds.select("kind", "first").join(meeting, "kind").select("first.*", "shared"), "passage-candidates").where("length > 0")
    passage = F.expr("substring(cast(text as binary), cast(start + 1 as int), cast(length as int))").alias("passage")
    sets = texts.join(candidates, "doc_id").select("doc_id", "start", "length", "shared", passage).mapInArrow(
        _shingled, "doc_id long, start long, length long, shared array<struct<key:long,blocks:int>>, shingles binary"
    )
    block = F.pmod(F.xxhash64("doc_id", "start"), F.col("blocks")).cast("int")
    rows = (
        sets.select(F.inline("shared"), "doc_id", "start", "length", "shingles").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("band"), "doc_id", "start", "length", "shingles")
    )
    links = rows.repartition("band").sortWithinPartitions("band", "doc_id", "start").mapInArrow(
        _linker(percent), "doc_id long, start long, length long, to_doc long, to_start long, to_length long"
    ).select(place.alias("passage"), F.struct(F.col("to_doc").alias("doc_id"), F.col("to_start").alias("start"), F.col("to_length").alias("length")).alias("earlier"))
    with sifted_joins(docs.sparkSession):
        links = materialize(links.distinct(), "passage-links")
    groups = connected_components(links, "passage", "earlier").select(F.col("account").alias("first"), "component_id")
    repeated = kinds.join(groups, "first", "left").withColumn("kept", F.coalesce("component_id", "first")).where("n > 1 or kept <> first")
    repeated = materialize(repeated.select("print", "keys", "kept", "n"), "repeated-kinds").where("n > 0").drop("n")
    with sifted_joins(docs.sparkSession):
        copies = materialize(found.join(repeated, ["print", "keys"]).where(place != F.col("kept")).drop("print", "keys"), "repeated-passages")
    return copies.select("doc_id", "start", "length", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text"), batch.column("__spans")):
            if spans.is_valid:
                data, at, parts = text.as_py().encode("utf-8", "replace"), 0, []
                for start, length in sorted(zip(spans.values.field("start").to_pylist(), spans.values.field("length").to_pylist())):
                    parts.append(data[at:start])
                    at = start + length
                texts.append(b"".join([*parts, data[at:]]).decode("utf-8", "replace"))
            else:
                texts.append(text.as_py())
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["__spans"])


def remove_repeated_passages(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with every repeated paragraph cut from ``text``; all rows and other columns stay."""
    found = find_repeated_passages(docs, percent).groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_list(F.struct("start", "length")).alias("__spans"))
    schema = docs.withColumn("text", F.col("text").cast("string")).schema
    return docs.join(found, docs["doc_id"] == F.col("__doc"), "left").drop("__doc").mapInArrow(_cut, schema)
