"""Toxic text by weak supervision: many weak voters, a label model, a linear classifier.

Lexicon voters hold words and word beginnings that go with toxic text in the
labelled examples; pattern voters look at how a text is written. A generative
model estimates how often each voter fires on toxic and on clean text and which
voters repeat each other, and turns their votes into posterior labels. A linear
classifier is trained on those posteriors and scores every text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.lineage import bounded_sample, cut_lineage

_COUNTS = {"term": "string", "toxic": "long", "clean": "long", "settings": "array<string>"}
_WORD = re.compile(r"[^\W\d_]+")
#: Ways of writing that may go with toxic text; the label model finds out how far they do.
PATTERNS = (r"!{2,}", r"\b[A-Z]{4,}\b", r"\?!|!\?", r"(?i)\byou (are|re) an?\b", r"[@#$%&*]{3,}")


def word_terms(word: str) -> tuple[str, ...]:
    """A word and its beginnings of four to six letters, marked ``*``."""
    return (word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) >= n))


def text_terms(text: str | None) -> set[str]:
    """Every term of the words of a text, in lower case."""
    return {term for word in set(_WORD.findall((text or "").lower())) for term in word_terms(word)}


def term_counts(labelled: DataFrame) -> DataFrame:
    """``(term, toxic, clean, settings)`` over ``(text, toxic)`` rows.

    ``toxic`` and ``clean`` count the documents that hold a term. ``settings``
    counts the different words that follow it in toxic ones: copies of one toxic
    document add nothing to it, so their other words stay out.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean, settings = Counter(), Counter(), defaultdict(set)
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                (toxic if label else clean).update(text_terms(text))
                if label:
                    words = _WORD.findall((text or "").lower())
                    for word, after in set(zip(words, [*words[1:], ""], strict=True)):
                        for term in word_terms(word):
                            settings[term].add(after)
            terms = list(toxic | clean)
            columns = [[side[t] for t in terms] for side in (toxic, clean)]
            after = pa.array([list(settings.get(t, ())) for t in terms], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array(c, pa.int64()) for c in columns), after], list(_COUNTS))

    parts = labelled.select("text", "toxic").mapInArrow(counted, ", ".join(f"{c} {t}" for c, t in _COUNTS.items()))
    return parts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.size(F.array_distinct(F.flatten(F.collect_list("settings")))).alias("settings"),
    )


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the positive label per row of a 0/1 matrix of fired voters.

    Expectation maximisation of a model in which a voter fires with one
    probability per label. Correlations between voters tell which of them repeat
    each other; those share one voter's weight.
    """
    posterior = np.where(votes.any(axis=1), 0.5 + 0.5 * votes.mean(axis=1), 0.5 * prior)

    def rates() -> tuple[np.ndarray, np.ndarray]:
        """How often each voter fires on either label; one made-up text keeps them off 0 and 1."""
        sides = (posterior, 0.5), (1 - posterior, 0.01)
        return tuple((side @ votes + fired) / (side.sum() + 1) for side, fired in sides)

    # Voters that nearly always fire together share the weight of one. Weaker ties follow from the label itself.
    apart = votes - votes.mean(axis=0)
    spread = np.sqrt((apart**2).mean(axis=0)) + 1e-6
    tied = apart.T @ apart / len(votes) / np.outer(spread, spread)
    np.fill_diagonal(tied, 1)
    share = 1 / np.where(tied > 0.9, tied, 0).sum(axis=1)
    for _ in range(rounds):
        on, off = rates()
        fired, silent = np.log(on / off), np.log((1 - on) / (1 - off))
        odds = np.log(prior / (1 - prior)) + votes @ (share * fired) + (1 - votes) @ (share * silent)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 1500, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels."""
    x = np.c_[x, np.ones(len(x))]
    theta, first, second = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-x @ theta)) - y) / len(x)
        slope[:-1] += penalty * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the terms that a text may hold."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; null and empty texts hold no terms."""
        weights, bias = self.weights, self.bias
        seen: dict[str, tuple[str, ...]] = {}

        def known(word: str) -> tuple[str, ...]:
            terms = seen.get(word)
            if terms is None:
                if len(seen) >= 100_000:
                    seen.clear()
                terms = seen[word] = tuple(term for term in word_terms(word) if term in weights)
            return terms

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            out = []
            for value in texts:
                words = set(_WORD.findall((value.as_py() or "").lower()))
                held = {term for word in words for term in known(word)}
                out.append(bias + sum(map(weights.__getitem__, sorted(held))))
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, dtype=np.float64), -30, 30))))

        return scored(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 10_000, terms: int = 2000, voters: int = 24) -> ToxicityModel:
    """Learn from ``docs`` ``(doc_id, text)`` and the rows of ``labels`` ``(doc_id, toxic)``.

    At most ``rows`` labelled texts are used, and the ``terms`` most telling of
    their terms, dealt to ``voters`` lexicons. Without toxic examples every text
    scores near 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = bounded_sample(known, rows, "doc_id")
    labelled = cut_lineage(docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    toxic, clean = (labelled.where(f"toxic = {side}").count() for side in (1, 0))
    if not toxic or not clean:
        return ToxicityModel({}, 6.0 if toxic else -6.0)
    prior = toxic / (toxic + clean)
    counts = cut_lineage(term_counts(labelled))
    # A term must occur in so many toxic settings that none of all terms would get there by chance.
    least = np.log(100 * max(1, counts.count())) / -np.log(prior)
    rate = (F.col("toxic") / toxic) / ((F.col("toxic") / toxic) + F.col("clean") / clean)
    telling = counts.where(F.col("settings") >= float(least)).withColumn("rate", rate).where("rate >= 0.9")
    lexicon = [row.term for row in telling.orderBy(F.desc(F.col("toxic") * F.col("rate")), "term").limit(terms).collect()]
    place = {term: i for i, term in enumerate(lexicon)}
    patterns = [re.compile(p) for p in PATTERNS]

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            found = [sorted(place[t] for t in text_terms(text) if t in place) for text in texts]
            fired = [[i for i, p in enumerate(patterns) if p.search(text or "")] for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(fired, pa.list_(pa.int32()))], ["terms", "patterns"])

    sample = labelled.select("text").mapInArrow(held, "terms array<int>, patterns array<int>").toArrow().to_pylist()
    features = np.zeros((len(sample), len(lexicon)), dtype=np.float32)
    votes = np.zeros((len(sample), voters + len(patterns)))
    for i, row in enumerate(sample):
        features[i, row["terms"]] = 1
        votes[i, [t % voters for t in row["terms"]]] = 1
        votes[i, [voters + p for p in row["patterns"]]] = 1
    posterior = label_posteriors(votes, prior)
    weights, bias = _fit_linear(features, posterior)
    return ToxicityModel(dict(zip(lexicon, weights.tolist(), strict=True)), bias)
