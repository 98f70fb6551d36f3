"""A quality classifier: a linear support vector machine on Naive Bayes features.

A text is the set of n-grams it holds: its words, and one to three neighbouring word shapes (letters
as ``a``, digits as ``0``, marks as they are), which also fit words never seen before.  One more
indicator says how many of its three-word runs are repeats.  Each indicator is scaled by the log
ratio of its counts in good and bad texts, each text to unit length, and a hinge-loss model is
fitted by dual coordinate descent.

The model is fitted on at most ``SAMPLE`` labelled rows, chosen by a hash of their ids.  A null or
empty text has no n-gram but the one for its repeats, and gets a score like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that a model is fitted on.
SAMPLE = 8000
#: N-grams are hashed to this many indicators.
INDICATORS = 1 << 18
EPOCHS = 12
COST = 1.0

_SHAPES = bytes(97 if b >= 128 or 65 <= b <= 90 or 97 <= b <= 122 else 48 if 48 <= b <= 57 else b for b in range(256))


def indicators(text: bytes | None) -> np.ndarray:
    """The numbers of the n-grams that a UTF-8 text holds, each once."""
    text = text or b""
    words = text.lower().split()
    shapes = re.sub(rb"a+", b"a", re.sub(rb"0+", b"0", text.translate(_SHAPES))).split()
    grams = set(words)
    for size in (1, 2, 3):
        grams.update(b"\x00" + b" ".join(gram) for gram in set(zip(*(shapes[k:] for k in range(size)), strict=False)))
    runs = max(1, len(words) - 2)
    repeats = runs - len(set(zip(words, words[1:], words[2:], strict=False))) if len(words) > 2 else 0
    grams.add(b"\x01%d" % (10 * repeats // runs))
    return np.unique(np.fromiter((crc32(gram) % INDICATORS for gram in grams), np.int32, len(grams)))


@dataclass(frozen=True)
class Model:
    """``ratios`` scale the indicators; ``weights`` has one more, for the bias."""

    ratios: np.ndarray
    weights: np.ndarray

    def score(self, text: bytes | None) -> float:
        """From 0 to 1; 0.5 lies on the boundary."""
        held, values = _scaled(indicators(text), self.ratios)
        return float(1 / (1 + np.exp(-2 * (self.weights[held] @ values + self.weights[-1]))))


def _scaled(held: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = ratios[held]
    return held, values / max(float(np.sqrt(values @ values)), 1e-9)


def fit(texts: list[np.ndarray], good: list[bool]) -> Model:
    """Fit a model to indicator sets and their labels; without both labels it knows the share of
    good texts alone."""
    counts = {label: np.ones(INDICATORS) for label in (True, False)}
    for held, label in zip(texts, good, strict=True):
        counts[label][held] += 1
    ratios = np.log(counts[True] / counts[True].sum()) - np.log(counts[False] / counts[False].sum())
    ratios = ratios.astype(np.float32)
    weights = np.zeros(INDICATORS + 1, np.float32)
    if len(set(good)) < 2:
        weights[-1] = (1.0 if good[0] else -1.0) if good else 0.0
        return Model(ratios, weights)
    rows = [_scaled(held, ratios) for held in texts]
    signs = np.where(good, 1.0, -1.0)
    dual, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            held, values = rows[i]
            slope = signs[i] * (weights[held] @ values + weights[-1]) - 1
            # The diagonal of the kernel is 2: a unit vector and the bias.
            new = min(max(dual[i] - slope / 2, 0.0), COST)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[held] += step * values
                weights[-1] += step
                dual[i] = new
    return Model(ratios, weights)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit a model to the ``docs`` that ``labels`` marks 1 (good) or 0; other labels, null ids and
    ids without a document are left out."""

    @F.arrow_udf("array<int>")
    def held_by(texts: pa.Array) -> pa.Array:
        return pa.array([indicators(text.as_py()) for text in texts], pa.list_(pa.int32()))

    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    # At most SAMPLE rows of an id and a number, whatever the size of the table.
    chosen = marked.orderBy(F.xxhash64(id_col), label_col).select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).limit(SAMPLE)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    held = texts.join(F.broadcast(chosen), "id").select("id", "label", held_by("text").alias("held"))
    rows = sorted(held.toPandas().itertuples(index=False), key=lambda row: (row.id, row.label, len(row.held)))
    return fit([np.asarray(row.held, np.int32) for row in rows], [row.label == 1 for row in rows])


def scorer(model: Model):
    """A column function: the score of a binary UTF-8 text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return score


def with_score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``row`` (the input row) and ``score``."""
    text: Column = F.col(f"`{text_col}`").cast("binary")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), scorer(model)(text).alias("score"))
