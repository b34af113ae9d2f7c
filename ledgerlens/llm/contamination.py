"""Find benchmark passages inside documents, allowing for small edits, by the q-gram lemma.

One edit destroys at most q of a passage's q-grams, so a region of a text that matches an item of
m characters within k edits shares at least m - q + 1 - k q of them, all on neighbouring diagonals
(position in the text less position in the item).  Shared q-grams are counted in diagonal bands
that overlap by half; bands that reach the bound are verified by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import prepare_workers

Q = 12
EDIT_RATE = 0.06
ITEM_CHARS_PER_PASS = 1_000_000
BATCH_BYTES = 4_000_000
# ASCII letters and digits stay, all other ASCII becomes a space, bytes above ASCII stay.
_KEPT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
MATCHES = "doc_id long, item_id long, start long, length long, edits int"


def normalize(text: str | None) -> bytes:
    """Lower-case UTF-8 with every run of punctuation and white space as one space."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_KEPT).split())


def _grams(data: bytes) -> np.ndarray:
    """A 64-bit hash of the q bytes from every position."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    code = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    code ^= words[Q - 8:Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    return code ^ (code >> np.uint64(29))


def edit_budget(length: int, rate: float) -> int:
    """Edits allowed for an item; fewer for short ones, so that some shared q-gram is always required."""
    return max(0, min(int(rate * length), (length - Q) // Q))


def banded_edits(item: bytes, region: bytes, most: int) -> tuple[int, int, int] | None:
    """Fewest edits (edits, start, end) turning the item into part of the region, or None above ``most``.

    Region positions are kept per row of the alignment within the region's own width.
    """
    at = region.find(item)
    if at >= 0:
        return 0, at, at + len(item)
    if most == 0:
        return None
    target = np.frombuffer(region, np.uint8)
    column = np.arange(len(target) + 1)
    width = len(region) - len(item) + most + 1
    cost, origin = np.zeros(len(column), dtype=np.int64), column.copy()
    for i, c in enumerate(item, 1):
        # Only diagonals inside the band can stay within the budget.
        low, high = max(0, i - most), min(len(target), i + width)
        if low > high:  # the text ends before the item can
            return None
        new = np.full(len(column), most + 1, dtype=np.int64)
        start = origin.copy()
        down = cost[low:high + 1] + 1
        slant = np.full(high + 1 - low, most + 1, dtype=np.int64)
        first = max(low, 1)
        slant[first - low:] = cost[first - 1:high] + (target[first - 1:high] != c)
        use = slant <= down
        step = np.where(use, slant, down)
        came = np.where(use, np.concatenate([[0], origin])[low:high + 1], origin[low:high + 1])
        # Skipped region characters: the cheapest earlier column plus its distance.
        lead = step - column[low:high + 1]
        reach = np.minimum.accumulate(lead)
        source = np.maximum.accumulate(np.where(lead == reach, np.arange(len(lead)), 0))
        new[low:high + 1] = reach + column[low:high + 1]
        start[low:high + 1] = came[source]
        cost, origin = np.minimum(new, most + 1), start
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return (int(cost[end]), int(origin[end]), end) if cost[end] <= most else None


@dataclass
class _Index:
    """The q-grams of one pass's items, sorted by hash."""

    ids: list[int | None]
    items: list[bytes]
    rate: float

    def __post_init__(self):
        grams = [_grams(x) for x in self.items]
        lengths = [len(g) for g in grams]
        self.code = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(self.code, kind="stable")
        self.code = self.code[order]
        self.item = np.repeat(np.arange(len(grams)), lengths)[order]
        self.at = np.concatenate([*(np.arange(n) for n in lengths), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.shift = np.uint64(64 - max(16, min(26, int(len(self.code)).bit_length() + 5)))
        self.present = np.zeros(1 << int(64 - int(self.shift)), dtype=bool)
        self.present[(self.code >> self.shift).astype(np.int64)] = True
        self.most = np.array([edit_budget(len(x), self.rate) for x in self.items], dtype=np.int64)
        size = np.array([len(x) for x in self.items], dtype=np.int64)
        self.least = np.maximum(1, size - Q + 1 - self.most * Q)
        self.width = 4 * self.most + 2
        self.short = [(i, x) for i, x in enumerate(self.items) if 0 < len(x) < Q]

    def find(self, data: bytes, starts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Matches (text, item, start, length, edits) in texts that begin at ``starts`` of ``data``."""
        code = _grams(data)
        at = np.nonzero(self.present[(code >> self.shift).astype(np.int64)])[0]
        low = np.searchsorted(self.code, code[at], "left")
        count = np.searchsorted(self.code, code[at], "right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        position = np.repeat(at, count)
        item = self.item[entry]
        text = np.searchsorted(starts, position, "right") - 1
        diagonal = position - self.at[entry] + len(data)
        found = []
        for half in (0, 1):
            band = (diagonal + half * self.width[item] // 2) // self.width[item]
            order = np.lexsort((position, band, item, text))
            t, i, b, p = text[order], item[order], band[order], position[order]
            fresh = np.ones(len(order), dtype=bool)
            fresh[1:] = (t[1:] != t[:-1]) | (i[1:] != i[:-1]) | (b[1:] != b[:-1])
            head = np.nonzero(fresh)[0]
            shared = np.diff(np.append(head, len(order)))
            for h in head[shared >= self.least[i[head]]]:
                found.append((int(t[h]), int(i[h]), int(b[h] * self.width[i[h]] - half * self.width[i[h]] // 2 - len(data))))
        ends = np.append(starts[1:], len(data) + 1) - 1
        matches: dict[tuple[int, int, int], tuple[int, int]] = {}
        for t, i, first in found:
            most = int(self.most[i])
            left = max(int(starts[t]), first - most)
            right = min(int(ends[t]), first + int(self.width[i]) + len(self.items[i]) + most)
            hit = banded_edits(self.items[i], data[left:right], most)
            if hit:
                key = (t, i, left + hit[1] - int(starts[t]))
                matches[key] = min(matches.get(key, (most + 1, 0)), (hit[0], hit[2] - hit[1]))
        for i, x in self.short:
            at = data.find(x)
            while at >= 0:
                t = int(np.searchsorted(starts, at, "right")) - 1
                matches[t, i, at - int(starts[t])] = (0, len(x))
                at = data.find(x, at + 1)
        return [(t, i, at, length, edits) for (t, i, at), (edits, length) in sorted(matches.items())]


def _finder(index: _Index):
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("edits", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, size, rows = batch.column(0).to_pylist(), [], 0, []
            for k in range(batch.num_rows + 1):
                if texts and (k == batch.num_rows or size >= BATCH_BYTES):
                    # A zero byte, which no item holds, keeps q-grams from crossing texts.
                    starts = np.cumsum([0, *(len(x) + 1 for x in texts[:-1])])
                    rows += [(docs[k - len(texts) + t], index.ids[i], *rest) for t, i, *rest in index.find(b"\0".join(texts) + b"\0" * 8, starts)]
                    texts, size = [], 0
                if k < batch.num_rows:
                    texts.append(normalize(batch.column(1)[k].as_py()))
                    size += len(texts[-1])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, start, length, edits``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are ignored.
    An item counts as found where the whole of it occurs within ``edit_rate`` edits per character,
    after lower-casing and reducing punctuation and white space to single spaces; ``start`` and
    ``length`` are bytes of that form.  Items below ``Q`` bytes must occur exactly.  Null and empty
    texts match nothing, and an empty table on either side gives no rows.

    Items are indexed in passes of about ``ITEM_CHARS_PER_PASS`` characters, which bounds what is
    sent to the executors; every pass reads all documents and shuffles nothing.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    passes = max(1, -(-int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS_PER_PASS))
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        one = texts.mapInArrow(_finder(_Index([r[0] for r in part], [normalize(r[1]) for r in part], edit_rate)), MATCHES)
        found = one if found is None else found.unionByName(one)
    return found
