"""Text quality learnt from trusted examples and unlabelled text.

Positive-unlabelled learning needs no examples of bad text: it knows some good
documents, the mixture that the collection is, and the share of good text in
that mixture. A linear model on how a text is written minimises the non-negative
unbiased estimate of its risk, which sums the unlabelled part over every document.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.lineage import bounded_sample, cut_lineage

#: Words over which distinct ones are counted at a time, as their share falls with length.
_SPAN = 512
_SYMBOLS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n", dtype=np.uint8)


def _distinct_words(words: list[bytes]) -> float:
    """The mean share of distinct words over spans that cover the whole text; the last one ends with it."""
    ends = [*range(_SPAN, len(words), _SPAN), len(words)]
    spans = [words[max(0, end - _SPAN) : end] for end in ends]
    return sum(len(set(span)) / max(1, len(span)) for span in spans) / len(spans)


def _distinct_runs(words: list[bytes]) -> float:
    """The share of distinct runs of four words in the whole text: low where passages of any length recur."""
    if len(words) < 4:
        return 1.0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    runs = codes[:-3].copy()
    for step in (1, 2, 3):
        runs = runs * 1_000_003 + codes[step : len(codes) - 3 + step]
    return len(np.unique(runs)) / len(runs)


def style_features(text: str | None) -> np.ndarray:
    """How a text is written: shares of symbols, capitals and digits, repeated words, lengths."""
    data = (text or "").encode()
    words = data.split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) / max(1, len(data))
    shares = np.r_[counts[_SYMBOLS], counts[48:58].sum(), counts[65:91].sum(), counts[128:].sum()]
    repeats = sum(map(operator.eq, words, words[1:])) / n
    distinct = [_distinct_words(words), _distinct_runs(words)]
    lengths = np.log1p([len(data) / n, len(words)])
    return np.r_[np.sqrt(shares), repeats, distinct, lengths, float(not words)].astype(np.float32)


def features(docs: DataFrame) -> DataFrame:
    """``(doc_id, x)``: the style features of every text, written once for all passes over them."""

    @F.arrow_udf("array<float>")
    def styles(texts: pa.Array) -> pa.Array:
        return pa.array([style_features(t.as_py()) for t in texts], pa.list_(pa.float32()))

    return cut_lineage(docs.select("doc_id", styles("text").alias("x")))


def _rows(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(x), -1)


def total(table: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``table`` of what ``terms`` makes of a block of features, added up on Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [terms(_rows(batch.column("x"))) for batch in batches if batch.num_rows]
        if found:
            sums = np.sum(found, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["place", "value"])

    parts = table.select("x").mapInArrow(partial, "place int, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow()
    return sums.column("value").to_numpy()


@dataclass(frozen=True)
class QualityModel:
    """A linear model on standardised style features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is good; null and empty texts are scored as empty ones."""
        model = self

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            rows = np.array([style_features(t.as_py()) for t in texts], dtype=np.float64)
            return pa.array(1 / (1 + np.exp(-model.logits(rows)))) if len(rows) else pa.array([], pa.float64())

        return scored(text)


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def fit_quality(positives: DataFrame, unlabelled: DataFrame, prior: float, steps: int = 30, penalty: float = 1e-3) -> QualityModel:
    """Minimise the non-negative unbiased risk over two tables of ``features``.

    ``positives`` are trusted good texts, whose features go to the driver, so
    bound their number; ``unlabelled`` is the whole collection, whose part of the
    risk is summed on Spark at every step; ``prior`` is the share of good texts
    in it. With the logistic loss this risk is convex, so Newton steps lead to
    its minimum. They end where the bad class has a risk below zero, as further
    ones would only overfit. Without positives every text
    scores ``prior``.
    """
    width = len(style_features(""))
    prior = float(np.clip(prior, 1e-3, 1 - 1e-3))
    rows = positives.select("x").toArrow().column("x").combine_chunks()
    moments = total(unlabelled, lambda x: np.r_[len(x), x.sum(axis=0), (x**2).sum(axis=0)])
    if not len(rows) or not len(moments):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))))
    size, mean = moments[0], moments[1 : width + 1] / moments[0]
    scale = np.sqrt(np.maximum(moments[width + 1 :] / size - mean**2, 0)) + 1e-3
    scaled = lambda x: np.c_[np.clip((x - mean) / scale, -8, 8), np.ones(len(x))]
    good = scaled(_rows(rows))
    ridge = np.r_[np.full(width, penalty), 1e-9]

    def bad_part(theta: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """The loss of unlabelled rows as bad ones, with its slope and curvature."""

        def terms(x: np.ndarray) -> np.ndarray:
            x = scaled(x)
            z = x @ theta
            p = 1 / (1 + np.exp(-z))
            return np.r_[_softplus(z).sum(), x.T @ p, ((x * (p * (1 - p))[:, None]).T @ x).ravel()]

        return terms

    theta, step, best = np.zeros(width + 1), np.zeros(width + 1), np.inf
    for _ in range(steps):
        sums = total(unlabelled, bad_part(theta + step)) / size
        z = good @ (theta + step)
        # What the mixture loses as bad text, less what its good part accounts for.
        negative = sums[0] - prior * _softplus(z).mean()
        risk = prior * _softplus(-z).mean() + negative + 0.5 * (ridge * (theta + step) ** 2).sum()
        if risk > best + 1e-12:
            step = step / 2
            if np.abs(step).max() < 1e-4:
                break
            continue
        theta, gain, best = theta + step, best - risk, risk
        if gain < 1e-7 or negative < 0:
            break
        slope = sums[1 : width + 2] - prior * good.mean(axis=0) + ridge * theta
        curve = sums[width + 2 :].reshape(width + 1, width + 1) + np.diag(ridge + 1e-9)
        step = -np.linalg.solve(curve, slope)
    return QualityModel(mean, scale, theta[:-1], float(theta[-1]))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityModel:
    """Fit on ``docs`` ``(doc_id, text)`` with the good documents of ``labels`` ``(doc_id, quality)``.

    The labels serve as trusted positives and to estimate the class prior; the
    texts labelled as bad are not learnt from as such. About ``rows`` positives
    are used at most, and every text of ``docs`` as an unlabelled one.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    trusted = bounded_sample(known.where("quality = 1").select("doc_id"), rows, "doc_id")
    styles = features(docs)
    positives = styles.join(F.broadcast(trusted), "doc_id", "left_semi")
    return fit_quality(positives, styles, 0.5 if prior is None else prior)
