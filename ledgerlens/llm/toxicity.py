"""Toxic passages: maximum-scoring segments over token log-odds.

Every word scores the log-odds that a text holding it is toxic, shrunk by a Dirichlet prior towards the
share of toxic texts, less a cost per word; words that do not lean to toxic texts pay only the cost.
One linear scan per text finds all maximal scoring segments.  By extreme-value theory a clean text of
n words holds about K n exp(-lambda S) segments scoring S or more, so all segments of a text together
tell how surprising it is; a logistic curve over that gives the chance that it is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import bounded_sample, prepare_workers

MAX_TRAINING_ROWS = 50_000
# Weights of the prior, in texts, and costs per word; training keeps the pair that predicts best.
PRIORS = (5.0, 10.0, 20.0, 40.0)
COSTS = (1.5, 2.0)
CACHED_WORDS = 400_000
_TRIM = re.compile(r"^\W+|\W+$")


def normal_word(word: str) -> str:
    return _TRIM.sub("", word).lower()


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the score of any other word, and how segment scores turn into chances."""

    words: dict[str, float]
    other: float
    decay: float = 1.0
    density: float = 1e-3
    slope: float = 1e-6
    intercept: float = -5.0

    def expected(self, score, n_words):
        """How many segments scoring this or more a clean text of ``n_words`` holds."""
        return self.density * np.maximum(n_words, 1) * np.exp(-self.decay * np.asarray(score, dtype=float))

    def surprise(self, scores, n_words: int) -> float:
        """How unlikely a clean text of ``n_words`` holds that many segments of such scores.

        For every r the Poisson chance of r segments as good as the r best ones counts, by its
        Chernoff bound; the least likely r decides.
        """
        if not len(scores):
            return 0.0
        rank = np.arange(1, len(scores) + 1)
        expected = np.maximum(self.expected(np.sort(scores)[::-1], n_words), 1e-300)
        return float(np.where(rank > expected, expected - rank + rank * np.log(rank / expected), 0.0).max())

    def chance(self, scores, n_words: int) -> float:
        """How likely a text whose segments have these scores is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.surprise(scores, n_words) + self.intercept, -30, 30))))


class _Scores(dict):
    """Raw word -> score; emptied when full, so memory stays bounded."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = score = self.model.words.get(normal_word(word), self.model.other)
        return score


def maximal_segments(positions: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text, in one linear scan.

    Only words at ``positions`` score above zero; every word between them scores ``other`` <= 0.
    """
    # First and last word, sum before and after, and the place of the nearest entry with a lower sum before it.
    stack: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for at, gain in zip(positions, scores):
        total += other * (at - before - 1)
        first, left, right = at, total, total + gain
        total, before = right, at
        while True:
            # The nearest earlier segment that starts lower; the links pass over those that cannot join this one.
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= left:
                k = stack[k][4]
            if k < 0 or stack[k][3] >= right:
                break
            first, left = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, at, left, right, k))
    return [(a, b, r - l) for a, b, l, r, _ in stack]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text"), batch.column("label").to_pylist()):
            # Once per text: a word that one text repeats says nothing about other texts.
            counts[toxic].update({normal_word(w) for w in set((text.as_py() or "").split())})
        merged: dict[str, list[int]] = {}
        for side in (0, 1):
            for word, n in counts[side].items():
                merged.setdefault(word, [0, 0])[side] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(merged), pa.string()), pa.array([c for c, _ in merged.values()], pa.int64()), pa.array([t for _, t in merged.values()], pa.int64())],
            ["word", "clean", "toxic"],
        )


def _segments(words: list[str], known: _Scores) -> list[tuple[int, int, float]]:
    scores = np.fromiter(map(known.__getitem__, words), float, len(words))
    at = np.nonzero(scores > 0)[0]
    return maximal_segments(at.tolist(), scores[at].tolist(), known.model.other)


def _tail(found: np.ndarray, n_words: int) -> tuple[float, float]:
    """Decay and density of the exponential tail that the segments of clean texts follow."""
    if len(found) < 2:
        return 1.0, 0.5 / max(1.0, float(n_words))
    level = float(np.median(found))
    above = found[found >= level]
    decay = 1 / max(1e-3, float((above - level).mean()) + 0.5 / len(above))
    return decay, len(above) / float(n_words) * float(np.exp(min(50.0, decay * level)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by a few ridge-damped Newton steps."""
    design = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.05 * np.eye(2)
        w -= np.linalg.solve(hessian, design.T @ (p - y) + 0.05 * w)
    return float(max(w[0], 1e-6)), float(w[1])


def _lean(clean, toxic, share: float, prior: float):
    """Log-odds of toxic texts among those with a word, against the log-odds among all texts."""
    return np.log((toxic + prior * share) / (clean + prior * (1 - share))) - np.log(share / (1 - share))


def _trials(ids: dict[str, float], tables: np.ndarray, costs: list[float]):
    """Segment scores of every training text under every setting; ``tables`` is indexed by setting, label and word."""
    lexicon = ToxicityModel(ids, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(lexicon)
        for batch in batches:
            rows = []
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                words = (text.as_py() or "").split()
                word = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                at = np.nonzero(word)[0]
                for k, cost in enumerate(costs):
                    scores = tables[k, label, word[at]]
                    up = scores > 0
                    rows.append((k, label, len(words), [s for *_, s in maximal_segments(at[up].tolist(), scores[up].tolist(), -cost)]))
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["setting", "label", "n_words", "scores"])

    return run


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn word scores from ``labels`` (``doc_id``, ``label`` 1 for toxic) joined to texts of ``docs``.

    About ``max_rows`` labelled rows are used at most, which bounds what is sent to executors.  Every
    training text is judged by word counts without itself, so rare words get no undue trust.  Without
    labelled texts of both kinds the lexicon is empty and nothing is toxic.
    """
    prepare_workers(docs.sparkSession)
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    sample = F.broadcast(bounded_sample(known, "doc_id", max_rows))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id").select("text", "label")
    counts = texts.mapInArrow(_count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, 0.0)
    share = sizes[1] / (sizes[0] + sizes[1])
    seen = counts.where("toxic > 0 and word <> ''").orderBy("word").toArrow()
    words, clean, toxic = seen.column("word").to_pylist(), seen.column("clean").to_numpy(), seen.column("toxic").to_numpy()
    settings = [(prior, cost) for prior in PRIORS for cost in COSTS]
    full = np.stack([_lean(clean, toxic, share, prior) - cost for prior, cost in settings])
    others = [[_lean(np.maximum(clean - 1, 0), toxic, share, prior) - cost, _lean(clean, toxic - 1, share, prior) - cost] for prior, cost in settings]
    useful = np.nonzero((np.array(others) > 0).any(axis=(0, 1)))[0]
    if not len(useful):
        return ToxicityModel({}, 0.0)
    tables = np.concatenate([np.zeros((len(settings), 2, 1)), np.array(others)[:, :, useful]], axis=2)
    ids = {words[i]: k + 1 for k, i in enumerate(useful)}
    tried = texts.mapInArrow(_trials(ids, tables, [c for _, c in settings]), "setting int, label int, n_words long, scores array<double>").toArrow()
    setting, label, n_words = (tried.column(c).to_numpy() for c in ("setting", "label", "n_words"))
    scores = tried.column("scores").to_pylist()
    best = None
    for k, (_, cost) in enumerate(settings):
        rows = np.nonzero(setting == k)[0]
        innocent = rows[label[rows] == 0]
        decay, density = _tail(np.array([s for i in innocent for s in scores[i]]), int(n_words[innocent].sum()))
        model = ToxicityModel({}, -cost, decay, density)
        surprise, y = np.array([model.surprise(scores[i], n_words[i]) for i in rows]), label[rows].astype(float)
        slope, intercept = _logistic(surprise, y)
        loss = float(np.logaddexp(0, (1 - 2 * y) * (slope * surprise + intercept)).mean())
        if best is None or loss < best[0]:
            best = loss, k, replace(model, slope=slope, intercept=intercept)
    _, k, model = best
    return replace(model, words={words[i]: float(full[k, i]) for i in useful if full[k, i] > 0})


SEGMENTS = "array<struct<first_word:long,last_word:long,score:double,expected:double>>"


def _scan(docs: DataFrame, model: ToxicityModel, max_expected: float) -> DataFrame:
    segment = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64()), ("expected", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(model)
        for batch in batches:
            lengths, chances, found = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").split()
                parts = [
                    {"first_word": a, "last_word": b, "score": s, "expected": float(model.expected(s, len(words)))} for a, b, s in _segments(words, known)
                ]
                lengths.append(len(words))
                chances.append(model.chance([p["score"] for p in parts], len(words)))
                found.append([p for p in parts if p["expected"] <= max_expected])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(chances, pa.float64()), pa.array(found, segment)],
                ["doc_id", "n_words", "score", "segments"],
            )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, score double, segments {SEGMENTS}")


def score(docs: DataFrame, model: ToxicityModel, max_expected: float = 0.01) -> DataFrame:
    """``doc_id, n_words, score, segments`` for every row, whole text.

    ``score`` is the chance that the text is toxic, given how rare all its passages together
    are in clean text of its length.  ``segments`` lists the significant passages: those of which a clean text
    would hold ``max_expected`` at most.  Null and empty texts score low and have no passages.
    """
    prepare_workers(docs.sparkSession)
    return _scan(docs, model, max_expected)


def drop_toxic(docs: DataFrame, model: ToxicityModel, at_least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``at_least``; all columns stay and nothing is shuffled."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(model)
        for batch in batches:
            keep = []
            for text in batch.column("text"):
                words = (text.as_py() or "").split()
                keep.append(model.chance([s for *_, s in _segments(words, known)], len(words)) < at_least)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
