"""Spelling variants: frequent words and the rarer words that are one letter away from them.

Words one edit apart differ in at most two members of their letter multisets.
As a binary vector, with one place for every letter's first, second and further
occurrence, such a pair has a Hamming distance of two at most. With the places
dealt to four parts, at least two parts are therefore equal, so each choice of
two parts makes an exact signature. As an edit leaves the first or the last half
of a word as it is, a half is part of each signature. Words that share one are
joined and compared letter by letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm.lineage import cut_lineage
from engagekit.llm.text_batches import text_slices

#: Characters that words are made of: the letters of ASCII and of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
#: Parts that letter places are dealt to, and the choices of those that two differences leave equal.
_PARTS = 4
_EQUAL = tuple(combinations(range(_PARTS), _PARTS - 2))


def lower_ascii(text: str | None) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return (text or "").encode().lower().decode()


def word_counts(docs: DataFrame, letters: int) -> DataFrame:
    """``(word, n)`` for words of at least ``letters`` letters in a column ``text``."""
    word = re.compile(f"[{LETTERS}]{{{letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        flushed = lambda: pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
        for batch in text_slices(batches, 4 << 20):
            for text in batch.column("text"):
                found.update(word.findall(lower_ascii(text.as_py())))
            if len(found) > 500_000:
                yield flushed()
                found.clear()
        yield flushed()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_signatures(word: str) -> set[int]:
    """Signatures of which any two words one edit apart share at least one."""
    parts = [0] * _PARTS
    places: Counter = Counter()
    for letter in word:
        place = xxhash.xxh64_intdigest(f"{letter}{places[letter]}")
        places[letter] += 1
        parts[place % _PARTS] += place
    # The halves are those of the shorter word: this one, or one that lacks a letter of it.
    halves = {(side, word[:k] if side else word[-k:]) for k in (len(word) // 2, (len(word) - 1) // 2) for side in (0, 1)}
    return {xxhash.xxh64_intdigest(f"{i} {parts[i]} {j} {parts[j]} {side} {half}") - 2**63 for i, j in _EQUAL for side, half in halves}


@F.arrow_udf(T.ArrayType(T.LongType()))
def _signatures(words: pa.Array) -> pa.Array:
    return pa.array([list(word_signatures(w.as_py())) for w in words], pa.list_(pa.int64()))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of ``words`` ``(word, n)`` that are exactly one edit apart, both ways round."""
    signed = words.select(F.explode(_signatures("word")).alias("signature"), "word", "n")
    other = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    close = signed.join(other, "signature").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    once = close.groupBy("word", "near").agg(F.first("n").alias("n"), F.first("near_n").alias("near_n"))
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return once.select(F.inline(F.array(F.struct("word", "near", "near_n"), back)))


def last_forms(links: DataFrame, steps: int) -> DataFrame:
    """``(word, root)``: where the links ``(word, form)`` lead in the end, over at most ``steps`` of them."""
    roots = cut_lineage(links.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word: ``(word, form, root, n, n_near, form_n)``.

    Words are runs of at least ``letters`` Latin letters, with A-Z in lower case,
    that occur ``least`` times or more over all texts. ``n_near`` counts the words
    that differ by one inserted, deleted or replaced letter. The most frequent of
    them (of equals, the first in code-point order) is the word's ``form`` if it
    occurs at least ``ratio`` times as often, and ``root`` is where the forms lead
    in the end: the word itself if it has none. Null texts hold no words, repeated
    rows count again, and a table without such words gives no rows.
    """
    if letters < 2 or ratio < 2:
        raise ValueError("halves of words need two letters, and forms at least twice the count")
    words = cut_lineage(word_counts(docs.select(F.col(text).alias("text")), letters).where(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    form_n = -F.col("best.order")
    formed = form_n >= ratio * F.col("n")
    forms = cut_lineage(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(formed, F.col("best.near")).alias("form"), F.when(formed, form_n).alias("form_n")
        )
    )
    # Every link multiplies the count, which bounds their number.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = last_forms(forms.where("form is not null"), math.ceil(math.log(most, ratio)) + 1)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
