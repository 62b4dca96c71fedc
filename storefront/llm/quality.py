"""Text quality learned from trusted good texts and unlabelled web text (positive-unlabelled learning).

No text is needed that someone judged bad. The unlabelled texts are a mixture of good and bad ones; the share of good ones
is estimated first, then a linear model minimises the non-negative unbiased risk: the loss on unlabelled texts as bad, less
what their good part is known to add, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.sampling import bounded_sample
from storefront.llm.words import run_starts, small_batches, split_words
from storefront.session import ship_with_tasks


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: how often each byte occurs, and what its words look like. Empty texts are all zero."""
    w = split_words(texts)
    n, counts = len(texts), np.maximum(np.diff(w.first), 1)
    byte_text = np.repeat(np.arange(n), np.diff(w.bounds))
    histogram = np.bincount(byte_text * 256 + w.data, minlength=n * 256).reshape(n, 256)
    text, size = w.text_of_word(), w.end - w.start
    first, last = w.data[w.start], w.data[w.end - 1]
    letter = lambda x: ((x | 32) >= 97) & ((x | 32) <= 122) | (x >= 128)
    share = lambda what: np.bincount(text, weights=what, minlength=n) / counts
    hashes = w.hashes()
    order = np.lexsort((hashes, text))
    distinct = np.bincount(text[order][run_starts(hashes[order], text[order])], minlength=n) / counts
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    shapes = [share(~letter(first)), share(~letter(last)), share((first >= 65) & (first <= 90)), share((last >= 65) & (last <= 90)), share(size) / 10,
              share(size == 1), share(size > 20), distinct, share(again), np.log1p(np.diff(w.first)) / 10]
    return np.hstack([np.sqrt(histogram / np.maximum(histogram.sum(1, keepdims=True), 1)), np.stack(shapes, 1)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600) -> np.ndarray:
    """Weights (the last is the bias) of least non-negative risk under the logistic loss, by Adam."""
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (positive, unlabelled))
    theta, m, v = np.zeros(p.shape[1]), 0, 0
    for step in range(1, steps + 1):
        good, all_ = sigmoid(p @ theta), sigmoid(u @ theta)
        as_bad = np.log1p(np.exp(np.clip(u @ theta, -40, 40))).mean() - prior * np.log1p(np.exp(np.clip(p @ theta, -40, 40))).mean()
        bad_gradient = all_ @ u / len(u) - prior * good @ p / len(p)
        # Below zero the bad part's risk is overfitted: step back out of it.
        gradient = prior * (good - 1) @ p / len(p) + bad_gradient if as_bad >= 0 else -bad_gradient
        gradient = gradient + 1e-3 * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta = theta - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return theta


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones.

    In any region the unlabelled texts hold at least the good ones that belong there, so their share of the region over
    the trusted texts' share bounds the prior from above; regions are cut by a plain classifier of the two samples.
    """
    theta = fit(positive[::2], unlabelled[::2], 0.5, 200)  # the other halves measure, or overfitting would part them
    p, u = positive[1::2] @ theta[:-1], unlabelled[1::2] @ theta[:-1]
    if not len(p) or not len(u):
        return 0.5
    cuts = np.quantile(p, np.linspace(0, 0.7, 15))
    shares = [(u >= c).mean() / (p >= c).mean() for c in cuts]
    return float(np.clip(min(shares), 0.05, 0.99))


def train(trusted: DataFrame, unlabelled: DataFrame, most: int = 6_000) -> QualityModel:
    """Learn from the ``text`` of about ``most`` trusted good rows and as many unlabelled ones.

    Without either kind there is nothing to learn: every text then scores 0.5.
    """
    ship()
    width = features(pa.array([""])).shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            rows = features(b["text"]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["x"])

    def sample(rows: DataFrame) -> np.ndarray:
        found = bounded_sample(rows.where("text is not null").select("text"), most, "text").mapInArrow(run, "x binary").toPandas()["x"]
        return np.frombuffer(b"".join(found), np.float32).reshape(len(found), width).astype(float)

    p, u = sample(trusted), sample(unlabelled)
    if not len(p) or not len(u):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    mean, scale = u.mean(0), u.std(0) + 0.01
    p, u = (np.clip((x - mean) / scale, -5, 5) for x in (p, u))
    prior = estimate_prior(p, u)
    return QualityModel(mean, scale, fit(p, u, prior), prior)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher: more likely good); null texts score as empty ones."""
    ship()
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "quality_score"]).alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            x = np.clip((features(b["text"]) - model.mean) / model.scale, -5, 5)
            yield pa.RecordBatch.from_arrays([b["row"], pa.array(sigmoid(x @ model.weights[:-1] + model.weights[-1]))], ["row", "quality_score"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, quality_score double").select("row.*", "quality_score")


def ship() -> None:
    for module in ("storefront.llm.words", __name__):
        ship_with_tasks(module)
