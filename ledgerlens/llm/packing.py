"""Pack tokenized documents into fixed-length training sequences of balanced attention cost.

Full-length pieces of long documents fill sequences alone.  What is left of every document is
pooled and assigned in descending length, each to the sequence with the lowest estimated cost that
still has room; cost is linear in tokens plus quadratic in the length of each piece, since
attention stays within a piece.  A pool opens just enough sequences for its tokens, so pieces that
fit nowhere whole are cut over the remaining gaps and only one sequence per pool is padded.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlens.llm.common import prepare_workers

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# The vocabulary's rule for splitting text before merges.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
POOLED_PIECES = 4096
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@functools.lru_cache(maxsize=2)
def load_encoding(ranks_path: str):
    """The byte-level BPE vocabulary, read once per process."""
    import tiktoken

    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(encoding, text: str | None, end_id: int) -> np.ndarray:
    """A document's ids with the closing id; an absent text is an empty one."""
    text = text or ""
    ids = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
    ids.append(end_id)
    return np.array(ids, dtype="<u4")


def balance(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Assign pieces to ``ceil(total / capacity)`` sequences: (piece, start, length, sequence, offset).

    ``quadratic`` weighs squared piece length against length in the cost.
    """
    count = -(-int(lengths.sum()) // capacity)
    room = np.full(count, capacity, dtype=np.int64)
    cost = np.zeros(count)
    placed = []

    def put(piece: int, start: int, length: int, seq: int) -> None:
        placed.append((piece, start, length, seq, int(capacity - room[seq])))
        room[seq] -= length
        cost[seq] += length + quadratic * length * length

    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            if fits.any():
                part, seq = left, int(np.argmin(np.where(fits, cost, np.inf)))
            else:
                seq = int(np.argmax(room))
                part = int(room[seq])
            put(piece, start, part, seq)
            start, left = start + part, left - part
    return placed


def _packer(ranks_path: str, capacity: int, quadratic: float, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        # Ids of different partitions cannot meet, and a rerun of a task gives the same ones.
        sequence = TaskContext.get().partitionId() << 40
        pool: list[tuple[int | None, int, int, np.ndarray]] = []
        schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])

        def emit(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        def drain() -> list[tuple]:
            nonlocal sequence
            placed = balance(np.array([len(x[3]) for x in pool], dtype=np.int64), capacity, quadratic)
            rows = []
            for piece, start, length, seq, offset in placed:
                doc, first, tokens, ids = pool[piece]
                rows.append((doc, first + start, length, tokens, sequence + seq, offset, ids[start:start + length].tobytes()))
            sequence += 1 + max((p[3] for p in placed), default=-1)
            pool.clear()
            return rows

        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(encoding, text.as_py(), end_id)
                full = len(ids) // capacity * capacity
                for start in range(0, full, capacity):
                    rows.append((doc, start, capacity, len(ids), sequence, 0, ids[start:start + capacity].tobytes()))
                    sequence += 1
                if full < len(ids):
                    pool.append((doc, full, len(ids), ids[full:]))
                if len(pool) >= POOLED_PIECES:
                    rows += drain()
            if rows:
                yield emit(rows)
        if pool:
            yield emit(drain())

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, quadratic: float = 1 / 2048, end_id: int = 1
) -> DataFrame:
    """Pieces of packed sequences, one row each: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's, and ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers.  Null and empty texts give the closing id alone, null
    and repeated ids are packed like others, and an empty table gives no rows.  Packing needs no
    shuffle: each partition fills its own sequences.  ``tokenizer_dir`` defaults to
    ``TOKENIZER_DIR`` and must exist on every executor.
    """
    prepare_workers(docs.sparkSession)
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(_packer(ranks_path, capacity, quadratic, end_id), PIECES)
