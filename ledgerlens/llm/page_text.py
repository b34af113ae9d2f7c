"""The main text of web pages, without menus, adverts, notices, comments and the like.

A page is a chain of leaf blocks, each either main text or not.  A linear-chain conditional random
field weighs what surrounds a block (tags, and words in class, id and role names), the shape of its
text, and the label of the block before it, which counts for more if both lie in the same element.  It is trained on labelled pages; the best chain of
labels is then found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import bounded_sample, prepare_workers
from ledgerlens.llm.page_blocks import Block, leaf_blocks
from ledgerlens.llm.page_layouts import labelled_pages

#: Describing words seen on fewer labelled pages are left out.
LEAST_PAGES = 4
#: Strength of the pull of all weights towards 0, per labelled page.
SHRINKAGE = 0.0002
STEPS = 160

LENGTHS = (1, 2, 4, 8, 16, 32, 64)


@dataclass(frozen=True)
class PageModel:
    """Weights in favour of main text per feature, and the score of each pair of neighbouring labels.

    ``follows[s][a][b]`` is the score of label ``b`` after ``a``, where ``s`` tells whether both blocks
    lie in the same element.
    """

    weights: dict[str, float]
    follows: tuple[tuple[tuple[float, float], tuple[float, float]], tuple[tuple[float, float], tuple[float, float]]]


def _shape(block: Block, after_heading: bool) -> list[str]:
    """Features of a block's text and of its innermost tag."""
    text = block.text
    words = text.count(" ") + 1
    features = ["any", f"in {block.tag}", f"{sum(words > n for n in LENGTHS)} words", f"{round(block.linked * 3)} linked"]
    if text[-1] in ".!?\"”»…。":
        features.append("sentence")
    if "©" in text:
        features.append("copyright")
    if text.count(",") > 1:
        features.append("commas")
    if after_heading:
        features.append("after heading")
    return features


def _shapes(blocks: list[Block]) -> Iterator[list[str]]:
    seen = False
    for block in blocks:
        yield _shape(block, seen)
        seen = seen or block.tag == "h1"


def _siblings(blocks: list[Block]) -> list[int]:
    """Whether each block lies in the same element as the one before it."""
    return [0] + [int(a.parent == b.parent) for a, b in zip(blocks, blocks[1:])] if blocks else []


def _labelled_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features and labels of the blocks of labelled pages; a block is main text if it is a line of it."""
    bits: dict[str, int] = {}
    for batch in batches:
        features, labels, siblings = [], [], []
        for html, main_text in zip(batch["html"], batch["main_text"]):
            blocks = list(leaf_blocks(html, lambda word: 1 << bits.setdefault(word, len(bits))))
            words = list(bits)
            features.append([
                " ".join([f.replace(" ", "_") for f in shape] + [w for i, w in enumerate(words) if b.ancestors >> i & 1])
                for b, shape in zip(blocks, _shapes(blocks))
            ])
            marks = [0] * len(blocks)
            lines = [" ".join(line.split()) for line in main_text.split("\n")]
            for match in SequenceMatcher(None, [b.text for b in blocks], lines, autojunk=False).get_matching_blocks():
                marks[match.a : match.a + match.size] = [1] * match.size
            labels.append(marks)
            siblings.append(_siblings(blocks))
        yield pd.DataFrame({"features": features, "labels": labels, "siblings": siblings})


def _chain_gradient(
    scores: np.ndarray, follows: np.ndarray, labels: np.ndarray, siblings: np.ndarray, real: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus true counts, of main text per block and of each pair of labels, for padded pages at once."""
    pages, length = scores.shape
    unary = np.stack([np.zeros_like(scores), scores], axis=2)
    steps = follows[siblings]
    forward, backward = np.zeros((pages, length, 2)), np.zeros((pages, length, 2))
    forward[:, 0] = unary[:, 0]
    for t in range(1, length):
        pairs = forward[:, t - 1, :, None] + steps[:, t]
        forward[:, t] = np.where(real[:, t, None], np.logaddexp(pairs[:, 0], pairs[:, 1]) + unary[:, t], forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        pairs = steps[:, t + 1] + (unary[:, t + 1] + backward[:, t + 1])[:, None, :]
        backward[:, t] = np.where(real[:, t + 1, None], np.logaddexp(pairs[:, :, 0], pairs[:, :, 1]), 0.0)
    total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None]
    surplus = np.exp(forward[:, :, 1] + backward[:, :, 1] - total) * real - labels * real
    pairs = forward[:, :-1, :, None] + steps[:, 1:] + (unary[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, :, None, None]
    both = real[:, 1:]
    chances, kinds = np.exp(pairs[both]), siblings[:, 1:][both]
    counts = np.stack([chances[kinds == 0].sum(axis=0), chances[kinds == 1].sum(axis=0)])
    np.subtract.at(counts, (kinds, labels[:, :-1][both], labels[:, 1:][both]), 1)
    return surplus, counts


def _fit(pages: list[tuple[list[list[str]], list[int], list[int]]]) -> PageModel:
    """Maximise the likelihood of the labels by gradient steps of adaptive size."""
    seen = Counter(word for blocks, _, _ in pages for word in {w for b in blocks for w in b})
    names = sorted(w for w, n in seen.items() if n >= LEAST_PAGES)
    column = {w: i for i, w in enumerate(names)}
    length = max(len(labels) for _, labels, _ in pages)
    cells = np.zeros((len(pages), length, len(names)), np.float32)
    labels, siblings, real = (np.zeros((len(pages), length), kind) for kind in (int, int, bool))
    for p, (blocks, marks, same) in enumerate(pages):
        labels[p, : len(marks)], siblings[p, : len(marks)], real[p, : len(marks)] = marks, same, True
        for t, words in enumerate(blocks):
            cells[p, t, [column[w] for w in words if w in column]] = 1
    flat = cells.reshape(-1, len(names))
    values = np.zeros(len(names) + 8)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, follows = values[:-8], values[-8:].reshape(2, 2, 2)
        scores = (flat @ weights.astype(np.float32)).reshape(labels.shape).astype(float)
        block_part, pair_part = _chain_gradient(scores, follows, labels, siblings, real)
        slope = np.concatenate([flat.T @ block_part.reshape(-1).astype(np.float32), pair_part.reshape(-1)]) / len(pages) + SHRINKAGE * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return PageModel({w: float(v) for w, v in zip(names, values)}, values[-8:].reshape(2, 2, 2).tolist())


def train(labelled: DataFrame, max_pages: int = 3000) -> PageModel:
    """Learn from pages with ``html`` and ``main_text`` (its blocks as lines).

    At most about ``max_pages`` pages are used, chosen by a hash of their markup; only their features
    reach the driver.  Pages with a null in either column or without text are left out.
    """
    prepare_workers(labelled.sparkSession)
    known = labelled.where("html is not null and main_text is not null").select("html", "main_text")
    rows = bounded_sample(known, "html", max_pages).mapInPandas(_labelled_features, "features array<string>, labels array<int>, siblings array<int>")
    pages = [([f.split(" ") for f in r["features"]], r["labels"], r["siblings"]) for r in rows.collect() if r["labels"]]
    if not pages:
        raise ValueError("no labelled page holds text")
    return _fit(pages)


def default_model(spark: SparkSession) -> PageModel:
    """A model of common page layouts, for use where no labelled pages are at hand."""
    return train(spark.createDataFrame(labelled_pages(), "html string, main_text string"))


def _best_labels(scores: list[float], siblings: list[int], model: PageModel) -> list[bool]:
    """The most likely chain of labels; ties go to text that is not main."""
    other, main, back = 0.0, scores[0], []
    for score, same in zip(scores[1:], siblings[1:]):
        (oo, om), (mo, mm) = model.follows[same]
        back.append((main + mo > other + oo, main + mm > other + om))
        other, main = max(main + mo, other + oo), max(main + mm, other + om) + score
    labels = [main > other]
    for before_other, before_main in reversed(back):
        labels.append(before_main if labels[-1] else before_other)
    return labels[::-1]


def main_blocks(html: str, model: PageModel, bits: dict[str, int], known: dict[int, float]) -> list[str]:
    """The texts of the blocks that are main text.  ``known`` keeps the scores of ancestors between pages."""
    blocks = list(leaf_blocks(html, lambda word: bits.get(word, 0)))
    if not blocks:
        return []
    scores = []
    for block, shape in zip(blocks, _shapes(blocks)):
        if block.ancestors not in known:
            known[block.ancestors] = sum(model.weights[w] for w, bit in bits.items() if block.ancestors & bit)
        scores.append(known[block.ancestors] + sum(model.weights.get(f.replace(" ", "_"), 0.0) for f in shape))
    return [b.text for b, keep in zip(blocks, _best_labels(scores, _siblings(blocks), model)) if keep]


def with_main_text(pages: DataFrame, model: PageModel, html: str = "html", column: str = "text") -> DataFrame:
    """Add the main text of every page: its blocks in page order, one per line.

    A null or empty page, or one without main text, gives an empty text.  Other columns are kept; one
    named like the new column is replaced.
    """
    prepare_workers(pages.sparkSession)
    bits = {w: 1 << i for i, w in enumerate(w for w in model.weights)}

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[int, float] = {}
        for batch in batches:
            if len(known) > 100_000:
                known.clear()
            yield pd.Series(["\n".join(main_blocks(page or "", model, bits, known)) for page in batch])

    return pages.withColumn(column, extract(F.col(html)))
