"""Exact repeated strings across all documents, by sorting suffixes where texts can repeat at all.

A string of the wanted length is anchored at the smallest hash among its short grams, so equal
strings have equal anchors wherever they stand.  Neighbouring strings with one anchor form a run,
which is known by its anchor and a hash of its text.  Runs meet in three steps:

1. Within a batch of texts, every run but the earliest of its kind is a repeat.  However often a
   passage occurs, one row per batch is left of it.
2. Across batches the same holds for the runs that are left, met by anchor.
3. Only where an anchor has runs of different texts can they still share some strings.  The text of
   one run of each kind is fetched, and a suffix sort finds the equal strings.  Anchors with too many
   kinds for one task are settled by an aggregate over string hashes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import prepare_workers, texts_of
from ledgerlens.llm.shingles import mix, sliding_min
from ledgerlens.llm.suffixes import equal_windows

LENGTH = 100
GRAM = 16
BATCH_BYTES = 8_000_000
FREQUENT = 20_000
WINDOWS_PER_SORT = 300_000
ROWS_PER_MATCH = 200_000
RUNS = "doc_id long, first long, last long"
# What is known of a run: all its strings are repeats, or it must be compared, by sorting or by hashes.
REPEAT, SORT, HASH = 0, 1, 2


def _grams(data: bytes) -> np.ndarray:
    """A 64-bit hash of the gram at every position."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n = len(data) - GRAM + 1
    code = words[:n]
    for k in range(8, GRAM, 8):
        code = mix(code * np.uint64(0x9E3779B97F4A7C15)) + words[k:k + n]
    return mix(code * np.uint64(0x9E3779B97F4A7C15))


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: (text, start of the first string, number of strings, anchor, hash of the run's text)."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    data = b"".join(texts)
    if len(data) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    code = _grams(data)
    # Position in the low half: equal hashes go to the leftmost, as in any other text.
    ranked = (code & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(code), dtype=np.uint64)
    anchor = (sliding_min(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(anchor)]
    at = np.arange(len(anchor))
    whole = at + length <= (begins + sizes)[text]
    fresh = np.ones(len(anchor), dtype=bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    head = np.nonzero(fresh & whole)[0]
    run = np.cumsum(fresh)[whole]
    count = np.unique(run, return_counts=True)[1]
    digest = xxhash.xxh3_64_intdigest
    kind = np.fromiter((digest(data[a:b]) for a, b in zip(head.tolist(), (head + count - 1 + length).tolist())), np.uint64, len(head))
    return text[head], head - begins[text[head]], count, code[anchor[head]].view(np.int64), kind.view(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    fresh = np.ones(len(columns[0]), dtype=bool)
    fresh[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return fresh


def _run_rows(length: int):
    """Runs of each batch: the earliest of each kind by anchor, and stretches of repeats under any key."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first, size = batch.column(0).to_numpy(), 0, 0
            texts: list[bytes] = []
            for k in range(batch.num_rows + 1):
                if texts and (k == batch.num_rows or size >= BATCH_BYTES):
                    text, start, count, key, kind = anchors(texts, length)
                    doc = ids[first + text]
                    by = np.lexsort((start, doc, kind, key))
                    earliest = np.zeros(len(by), dtype=bool)
                    earliest[by[_changes(key[by], kind[by])]] = True
                    place = start * 256 + count
                    again = np.nonzero(~earliest)[0]
                    # Runs lie in text order, so repeats that touch become one stretch.
                    head = np.ones(len(again), dtype=bool)
                    head[1:] = (text[again][1:] != text[again][:-1]) | (start[again][1:] != (start + count)[again][:-1])
                    tail = np.append(head[1:], True)[: len(again)]
                    a, b = again[head], again[tail]
                    spread = mix(doc[a].astype(np.uint64) + np.uint64(1)).view(np.int64)
                    columns = [
                        np.concatenate([key[earliest], spread]),
                        np.concatenate([kind[earliest], np.zeros(len(a), np.int64)]),
                        np.concatenate([doc[earliest], doc[a]]),
                        np.concatenate([place[earliest], start[a]]),
                        np.concatenate([np.full(int(earliest.sum()), -1), (start + count - 1)[b]]),
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "kind", "doc_id", "place", "last"])
                    texts, first, size = [], k, 0
                if k < batch.num_rows:
                    texts.append(batch.column(1)[k].as_py().encode("utf-8", "replace"))
                    size += len(texts[-1])

    return rows


def _matcher(frequent: int, rows_at_once: int):
    def match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tell repeated runs from those to compare: ``doc_id, key, first, last, state``.

        Rows arrive by key, kind, document and start.  Between batches only the kinds of the last key are
        held, and no more than ``frequent`` of them.
        """
        none = np.zeros((0, 4), dtype=np.int64)
        held, hot = none, None  # one row (key, kind, doc_id, place) per kind

        def result(rows: np.ndarray, state: np.ndarray | int) -> pa.RecordBatch:
            start, count = rows[:, 3] >> 8, rows[:, 3] & 255
            columns = [rows[:, 2], rows[:, 0], start, start + count - 1]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c) for c in columns), pa.array(np.broadcast_to(state, len(rows)).astype(np.int32))], ["doc_id", "key", "first", "last", "state"]
            )

        def match(rows: np.ndarray, final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, hot
            rows = np.concatenate([held, rows])
            if not len(rows):
                return
            fresh = _changes(rows[:, 0], rows[:, 1])
            yield result(rows[~fresh], REPEAT)
            rows = rows[fresh]
            head = np.nonzero(_changes(rows[:, 0]))[0]
            end = len(rows) if final else int(head[-1])
            size = np.diff(np.append(head, len(rows)))
            kinds = np.repeat(size, size)
            busy = kinds > frequent
            if hot is not None:
                busy |= rows[:, 0] == hot
            done = np.arange(len(rows)) < end
            if not final and busy[-1]:
                # The last row stays, to recognise more rows of its kind.
                done[:-1], hot = True, int(rows[-1, 0])
            compared = done & ((kinds > 1) | busy)
            yield result(rows[compared], np.where(busy[compared], HASH, SORT))
            held = rows[~done]

        waiting: list[np.ndarray] = []
        for batch in batches:
            last = batch.column("last").to_numpy()
            rows = np.stack([batch.column(c).to_numpy() for c in ("key", "kind", "doc_id", "place")], axis=1)
            settled = last >= 0
            if settled.any():
                known = rows[settled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known[:, 2]), pa.array(known[:, 0]), pa.array(known[:, 3]), pa.array(last[settled]), pa.array(np.full(len(known), REPEAT, np.int32))],
                    ["doc_id", "key", "first", "last", "state"],
                )
            waiting.append(rows[~settled])
            if sum(map(len, waiting)) >= rows_at_once:
                yield from match(np.concatenate(waiting), False)
                waiting = []
        yield from match(np.concatenate([none, *waiting]), True)

    return match_runs


def _contexts(length: int, state: int):
    """The text of every run to sort, or the hashes of all strings of runs with frequent anchors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, text, runs in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("runs")):
                parts = runs.values
                wanted = np.nonzero(parts.field("state").to_numpy() == state)[0]
                if not len(wanted):
                    continue
                data = text.as_py().encode("utf-8", "replace")
                for key, start, last in zip(*(parts.field(c).to_numpy()[wanted].tolist() for c in ("key", "first", "last"))):
                    if state == HASH:
                        out += [(key, doc, p, 1, hashlib.blake2b(data[p:p + length], digest_size=16).digest()) for p in range(start, last + 1)]
                    else:
                        out.append((key, doc, start, last - start + 1, data[start:last + length]))
            if out:
                columns = zip(("key", "doc_id", "start", "count"), list(zip(*out))[:4])
                yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.int64()) for n, c in columns} | {"context": pa.array([o[4] for o in out], pa.binary())})

    return rows


def _repeats(rows: list[tuple[int, int, int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """Runs of repeated strings (doc, first start, last start) among the different contexts of whole anchor groups."""
    sizes = np.array([len(c) for *_, c in rows])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    doc = np.array([r[1] for r in rows])[owner]
    start = np.array([r[2] for r in rows])[owner] + offset
    repeated = np.zeros(len(owner), dtype=bool)
    for windows, group in equal_windows(b"".join(c for *_, c in rows), (np.cumsum(sizes) - sizes)[owner] + offset, length):
        by = np.lexsort((start[windows], doc[windows], group))
        windows, group = windows[by], group[by]
        repeated[windows[1:][group[1:] == group[:-1]]] = True
    hit = np.nonzero(repeated)[0]
    if not len(hit):
        return []
    cut = np.nonzero((np.diff(hit) > 1) | (np.diff(owner[hit]) > 0))[0] + 1
    return [(int(doc[r[0]]), int(start[r[0]]), int(start[r[-1]])) for r in np.split(hit, cut)]


def _sorter(length: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        windows = 0

        def settle(part: list[tuple]) -> pa.RecordBatch:
            runs = _repeats(part, length)
            columns = np.array(runs, dtype=np.int64).reshape(-1, 3).T
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "first", "last"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "start", "count", "context"))):
                # Rows arrive by key, and equal strings share one, so groups are settled apart.
                if windows >= WINDOWS_PER_SORT and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, windows = [], 0
                rows.append(row)
                windows += row[3]
        if rows:
            yield settle(rows)

    return sort


def _cut(length: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, runs, more in zip(batch.column("text"), batch.column("runs"), batch.column("more")):
                data = (text.as_py() or "").encode("utf-8", "replace")
                sizes.append(len(data))
                spans.append([])
                if runs.is_valid:
                    edges = np.zeros(len(data) + 2, dtype=np.int64)
                    known = runs.values.field("state").to_numpy() == REPEAT
                    for part, chosen in ((runs, known), *([(more, slice(None))] if more.is_valid else [])):
                        np.add.at(edges, part.values.field("first").to_numpy()[chosen] + 1, 1)
                        np.add.at(edges, part.values.field("last").to_numpy()[chosen] + length + 1, -1)
                    covered = np.cumsum(edges) > 0
                    turn = np.nonzero(np.diff(covered))[0].tolist()
                    spans[-1] = [{"start": a, "length": b - a} for a, b in zip(turn[::2], turn[1::2])]
                    data = np.frombuffer(data, np.uint8)[~covered[1:-1]].tobytes()
                kept.append(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every string of ``length`` bytes that also starts earlier: ``doc_id, n_bytes, removed, kept``.

    ``docs`` has ``doc_id`` (long, one row each) and ``text``; other columns are ignored.  Earlier
    means a smaller ``doc_id``, or the same document and an earlier start; strings never cross
    documents and are judged on the input.  ``removed`` lists the maximal spans cut (``start``,
    ``length`` in UTF-8 bytes) and ``kept`` joins the bytes left, which may split a character.  Null
    texts are empty.  Rows with a null ``doc_id`` keep their text and do not count as earlier.
    ``length`` lies between 24 and 255.  Equal runs are told by two 64-bit hashes together.
    """
    prepare_workers(docs.sparkSession)
    docs = texts_of(docs)
    # Every join below takes its texts from this one frame, so a single shuffle of the texts serves all.
    texts = docs.where("doc_id is not null")
    found = texts.where(F.octet_length("text") >= length).mapInArrow(_run_rows(length), "key long, kind long, doc_id long, place long, last long")
    matched = found.repartition("key").sortWithinPartitions("key", "kind", "doc_id", "place").mapInArrow(
        _matcher(FREQUENT, ROWS_PER_MATCH), "doc_id long, key long, first long, last long, state int"
    )
    # One shuffle of the runs as well: every later step reads this whole column.
    runs = matched.groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "last", "state")).alias("runs"))
    context = "key long, doc_id long, start long, count long, context binary"
    with_runs = texts.join(runs, "doc_id")
    sorted_runs = with_runs.mapInArrow(_contexts(length, SORT), context).repartition("key").sortWithinPartitions("key").mapInArrow(_sorter(length), RUNS)
    hashed = with_runs.mapInArrow(_contexts(length, HASH), context)
    firsts = hashed.groupBy("context").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    hashed_runs = hashed.join(firsts, "context").where(F.struct("doc_id", "start") != F.col("earliest")).select(
        "doc_id", F.col("start").alias("first"), F.col("start").alias("last")
    )
    more = sorted_runs.unionByName(hashed_runs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("more"))
    every = texts.join(runs, "doc_id", "left").join(more, "doc_id", "left").select("doc_id", "text", "runs", "more")
    unnamed = docs.where("doc_id is null").select("doc_id", "text", *[F.lit(None).cast(every.schema[c].dataType).alias(c) for c in ("runs", "more")])
    return every.unionByName(unnamed).mapInArrow(_cut(length), "doc_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary")
