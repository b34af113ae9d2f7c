"""Text quality classifier: logistic regression on hashed word n-grams.

Words split at white space give two hashed tokens each, the word itself and its edge (letter case
and attached punctuation).  A text is the sparse vector of its words, edges and pairs of neighbours of
either kind; its score is a sparse dot product with weights that follow-the-regularised-leader updates
have fitted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import bounded_sample, prepare_workers

BUCKETS = 1 << 18
MAX_TRAINING_ROWS = 12_000
CACHED_WORDS = 400_000
_EDGES = re.compile(r"^(\W*)(.*?)(\W*)$", re.S)


@dataclass(frozen=True)
class Ftrl:
    """Per-coordinate learning rate and penalties."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 1.0
    epochs: int = 6


class _Words(dict):
    """Word -> its two hashes packed in one integer; emptied when full, so memory stays bounded."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        lead, core, trail = _EDGES.match(word).groups()
        case = "U" if core.isupper() and len(core) > 1 else "T" if core.istitle() else "l" if core.islower() else "x"
        edge = f"{case}{lead[:4]}|{trail[:4]}"
        code = zlib.crc32(core.encode("utf-8", "replace")) << 31 | zlib.crc32(edge.encode("utf-8", "replace")) >> 1
        self[word] = code
        return code


def _features(text: str | None, words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted bucket numbers and weights of one text, of length 1; bucket 0 is the constant term."""
    split = (text or "").split()
    codes = np.fromiter(map(words.__getitem__, split), np.int64, len(split))
    core, edge = codes >> 31, codes & 0x7FFFFFFF
    pairs = (edge[:-1] * 31 + edge[1:]) * 0x9E3779B1 >> 7
    neighbours = (core[:-1] * 0x9E3779B1 + core[1:]) * 0x85EBCA6B >> 13
    every = np.concatenate([core * 2, edge * 2 + 1, pairs, neighbours]) % (BUCKETS - 1) + 1
    index, count = np.unique(every, return_counts=True)
    value = np.log1p(count)
    value /= max(1e-9, np.sqrt((value**2).sum()))
    return np.append(0, index).astype(np.int32), np.append(1.0, value).astype(np.float32)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = _Words()
    for batch in batches:
        rows = [_features(t.as_py(), words) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("label"), pa.array([i.tobytes() for i, _ in rows], pa.binary()), pa.array([v.tobytes() for _, v in rows], pa.binary())],
            ["key", "label", "index", "value"],
        )


def _fitter(settings: Ftrl):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (np.frombuffer(i.as_py(), np.int32), np.frombuffer(v.as_py(), np.float32), float(y))
            for b in batches for i, v, y in zip(b.column("index"), b.column("value"), b.column("label").to_pylist())
        ]
        z, n, s = np.zeros(BUCKETS), np.zeros(BUCKETS), settings

        def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            shrunk = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
            return -shrunk / ((s.beta + np.sqrt(n)) / s.alpha + s.l2)

        for _ in range(s.epochs):
            for index, value, label in rows:
                zi, ni = z[index], n[index]
                w = weights(zi, ni)
                gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
                grown = ni + gradient**2
                z[index] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / s.alpha * w
                n[index] = grown
        w = weights(z, n)
        kept = np.nonzero(w)[0]
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(w[kept])], ["bucket", "weight"])

    return fit


def train(docs: DataFrame, labels: DataFrame, settings: Ftrl = Ftrl(), max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit weights on ``labels`` (``doc_id``, ``label`` 0 or 1) joined to the texts of ``docs``.

    At most about ``max_rows`` labelled rows are used: the updates run one after another in a single
    task.  Rows with a null label are ignored; without any labelled text all weights are zero, so
    every score is one half.
    """
    prepare_workers(docs.sparkSession)
    known = labels.select(F.col("doc_id").alias("key"), F.col("label").cast("double").alias("label")).where("label is not null")
    sample = F.broadcast(bounded_sample(known, "key", max_rows))
    texts = docs.select(F.col("doc_id").alias("key"), F.col("text").cast("string").alias("text")).join(sample, "key")
    features = texts.select(F.xxhash64("key").alias("key"), "label", "text").mapInArrow(
        _featurize, "key long, label double, index binary, value binary"
    )
    fitted = features.repartition(1).sortWithinPartitions("key", "index").mapInArrow(_fitter(settings), "bucket int, weight double").toArrow()
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[fitted.column("bucket").to_numpy()] = fitted.column("weight").to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score``: the probability of label 1 for every row, whole text.

    Null and empty texts score by the constant term alone.  Repeated rows keep their own results.
    """
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            sums = np.array([weights[i] @ v for i, v in (_features(t.as_py(), words) for t in batch.column("text"))], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-sums)), pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
