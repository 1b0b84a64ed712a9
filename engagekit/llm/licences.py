"""Licences of files: notices in their texts, and licence files of the folders above them.

Notices are found by the cosine between sparse TF-IDF vectors of a file's parts
and those of licence templates. A file without a notice of its own
takes the licence of the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.licence_texts import TEMPLATES

_TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"

#: What opens a line of a comment.
_MARKS = re.compile(r"(?im)^[^\S\n]*(?:#+|/{2,}|/?\*+/?|;+|--+|%+|<!--+|(?:dnl|rem)\b)[^\S\n]*")


def terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


class NoticeMatcher:
    """Licence templates as TF-IDF vectors; ``rarity`` weighs terms, ``unknown`` those of no template."""

    def __init__(self, templates: dict[str, list[str]], rarity: dict[str, float], unknown: float, least: float):
        self.rarity, self.unknown, self.least = rarity, unknown, least
        self.places = {term: i for i, term in enumerate(rarity)}
        self.weights = np.array([*rarity.values(), unknown])
        listed = [(name, terms(text)) for name, texts in templates.items() for text in texts]
        self.templates = [(name, len(words), self.vector(words)) for name, words in listed]
        self.cover = np.zeros((len(rarity), len(listed)))
        for i, (_, _, vector) in enumerate(self.templates):
            self.cover[[self.places[t] for t in vector], i] = [w * w for w in vector.values()]

    def vector(self, words: list[str]) -> dict[str, float]:
        """Term weights of unit length."""
        weights = {t: (1 + math.log(n)) * self.rarity.get(t, self.unknown) for t, n in Counter(words).items()}
        length = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / length for t, w in weights.items()}

    def within_reach(self, words: list[str]) -> list[int]:
        """The templates of which ``words`` hold enough for a cosine of ``least``, whatever else they hold."""
        held = [self.places[t] for t in set(words) if t in self.places]
        return np.flatnonzero(self.cover[held].sum(axis=0) >= self.least**2 - 1e-9).tolist()

    def window(self, words: list[str], codes: np.ndarray, template: int) -> list[str]:
        """The words, as many as the template has, that are most like it."""
        _, size, vector = self.templates[template]
        if len(words) <= size:
            return words
        apart = self.weights**2
        apart[[self.places[t] for t in vector]] = 0
        total = np.r_[0, np.cumsum(apart[codes])]
        length, shared = total[size:] - total[:-size], np.zeros(len(words) - size + 1)
        scale = np.r_[0, 1 + np.log(np.arange(1, size + 1))]
        for term, weight in vector.items():
            seen = np.r_[0, np.cumsum(codes == self.places[term])]
            own = scale[seen[size:] - seen[:-size]] * self.rarity[term]
            shared += weight * own
            length += own**2
        start = int(np.argmax(shared / np.sqrt(length + 1e-12)))
        return words[start : start + size]

    def best(self, text: str | None) -> tuple[str | None, float | None]:
        """The licence that a text names, and the cosine to its template, if any reaches ``least``.

        Lines, sentences, paragraphs and every window of a template's length are
        compared. Of several templates the one that shares most with the text wins,
        so a whole notice counts more than a licence mentioned in it.
        """
        words = terms(text or "")
        near = self.within_reach(words)
        if not near:
            return None, None
        codes = np.array([self.places.get(t, len(self.rarity)) for t in words])
        plain = _MARKS.sub("", text)
        paragraphs = re.split(r"\n\s*\n", plain)
        sentences = [s for p in paragraphs for s in re.split(r"(?<=[.!?])\s+", p)]
        parts = [terms(part) for part in dict.fromkeys([*plain.split("\n"), *paragraphs, *sentences])]
        pairs = [(part, i) for part in parts for i in self.within_reach(part)] + [(self.window(words, codes, i), i) for i in near]
        found = (None, None, 0.0)
        for part, i in pairs:
            name, _, vector = self.templates[i]
            own = self.vector(part)
            cosine = sum(w * own.get(t, 0.0) for t, w in vector.items())
            if cosine >= self.least:
                value = cosine * sum(self.rarity[t] ** 2 for t in vector if t in own)
                if value > found[2]:
                    found = (name, min(1.0, cosine), value)
        return found[:2]


def scan_licences(
    files: DataFrame, path: str = "path", text: str = "text", templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8
) -> DataFrame:
    """``(path, notice, cosine, licence, inherited_from)`` of every file.

    ``notice`` is the licence that the file's own text names, ``licence`` that or
    what it inherits, with the folder it comes from. Term weights count all
    ``files``. A null or empty text has no notice. Rows that repeat a path each
    keep their own notice; two licence files in one folder give it the licence
    that comes first by name. A row without a path inherits nothing.
    """
    known = sorted({term for texts in templates.values() for t in texts for term in terms(t)})
    rows = files.select(F.col(path).alias("path"), F.col(text).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, total, files_seen = set(known), Counter(), 0
        for batch in batches:
            for value in batch.column(0):
                total.update(vocabulary.intersection(terms(value.as_py() or "")))
            files_seen += batch.num_rows
        total[""] = files_seen
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["term", "files"])

    # One row per term of the templates.
    counts = dict(rows.select("text").mapInArrow(counted, "term string, files long").groupBy("term").agg(F.sum("files")).collect())
    everything = counts.pop("", 0)
    rarity = {term: math.log((1 + everything) / (1 + counts.get(term, 0))) + 1 for term in known}
    matcher = NoticeMatcher(templates, rarity, math.log(1 + everything) + 1, least)

    @F.arrow_udf("struct<notice: string, cosine: double>")
    def matched(texts: pa.Array) -> pa.Array:
        found = [matcher.best(t.as_py()) for t in texts]
        return pa.array([{"notice": n, "cosine": c} for n, c in found], pa.struct([("notice", pa.string()), ("cosine", pa.float64())]))

    scanned = rows.select("path", matched("text").alias("found")).select("path", "found.notice", "found.cosine")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    owners = (
        scanned.where(F.col("notice").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(folder.alias("owner"))
        .agg(F.min("notice").alias("inherited"))
    )
    # Folders are few beside files, so each folder's ancestors are looked up once.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        rows.select(folder.alias("folder")).where("folder is not null").distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("owner"))
        .join(owners, "owner")
        .groupBy("folder")
        .agg(F.max_by(F.struct("owner", "inherited"), F.length("owner")).alias("nearest"))
    )
    placed = scanned.withColumn("folder", folder).join(nearest, "folder", "left")
    return placed.select(
        "path", "notice", "cosine",
        F.coalesce("notice", "nearest.inherited").alias("licence"),
        F.when(F.col("notice").isNull(), F.col("nearest.owner")).alias("inherited_from"),
    )
