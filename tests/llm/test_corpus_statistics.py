"""N-gram scores, source divergence and spelling variants against brute force on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm import ngram_scores, source_divergence, spelling_variants


def _texts(rng: random.Random, n: int) -> list[str]:
    words = ["".join(rng.choice("aeinst") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(n)]


def _bigram_scores(texts: dict[int, str], learnt: set[int], frequent: int) -> dict[int, tuple]:
    """Scores by the plain formulas from exact counts."""
    tokens = {i: [*text.lower().split(), ""] for i, text in texts.items()}
    count = Counter(t for i in learnt for t in tokens[i])
    pairs = Counter(p for i in learnt for p in zip(["", *tokens[i]], tokens[i], strict=False))
    size = sum(count.values())
    single = lambda w: math.log10((count[w] + 0.1) / (size + 0.1 * (len(count) + 1)))
    steps = Counter(math.floor(math.log2(n) * 8) for n in count.values())
    bar = min((s for s in steps if sum(n for t, n in steps.items() if t >= s) <= frequent), default=math.inf)
    known = lambda w: count[w] if count[w] and math.floor(math.log2(count[w]) * 8) >= bar else 0
    kind = lambda w: known(w).bit_length()
    level = lambda n: sum(ngram_scores.LEVELS <= n) - 1
    kinds = Counter()
    for (first, second), n in pairs.items():
        kinds[(kind(first) * 64 + kind(second)) * len(ngram_scores.LEVELS) + level(n)] += n
    weights = ngram_scores.pair_weights(np.array(list(kinds)), np.array(list(kinds.values())), size)

    def term(first: str, word: str) -> float:
        n, weight = ngram_scores.LEVELS[level(pairs[first, word])] if pairs[first, word] else 0, weights[kind(first)]
        if not n:
            return math.log10(1 - weight) + single(word)
        space = size + 0.1 * (len(count) + 1)
        own = (1 - weight) * max((known(word) + 0.1) / space, n / space) if known(first) else 0
        return math.log10(weight * n / count[first] + own)

    return {
        i: (len(own), sum(count[w] > 0 for w in own), sum(map(single, own)), sum(map(term, ["", *own], own)))
        for i, own in tokens.items()
    }


@pytest.mark.parametrize(("frequent", "part_bytes"), [(1000, 1 << 20), (20, 1 << 20), (20, 500)])
def test_texts_are_scored_by_their_pairs(spark, frequent, part_bytes):
    texts = dict(enumerate(_texts(random.Random(3), 300)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = ngram_scores.score_texts(docs, F.col("doc_id") % 10 != 0, frequent=frequent, segment_words=700, part_bytes=part_bytes).collect()
    want = _bigram_scores(texts, {i for i in texts if i % 10}, frequent)
    assert {r.doc_id for r in got} == set(want) and len(got) == len(want)
    close = 0
    for r in got:
        tokens, known, base, score = want[r.doc_id]
        assert (r.n_tokens, r.n_known) == (tokens, known) and r.base_score == pytest.approx(base)
        close += r.score == pytest.approx(score)
    # The filter takes about one missing pair in 256 for a present one.
    assert close >= 0.85 * len(got)


def test_pairs_that_recur_are_learnt(spark):
    rng = random.Random(3)
    follow = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}

    def text() -> str:
        words = [rng.choice("abcdefghijklmnop")]
        while len(words) < 50:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    ordered = [(i, text()) for i in range(200)]
    mixed = [(i, " ".join(rng.sample(t.split(), 50))) for i, t in ordered]
    for rows, gain in ((ordered, 15), (mixed, -3)):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        held = ngram_scores.score_texts(docs, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").collect()
        gains = [r.score - r.base_score for r in held]
        assert min(gains) > gain, gains


def test_scores_of_odd_and_empty_tables(odd_docs, no_docs):
    rows = ngram_scores.score_texts(odd_docs, F.col("doc_id") != 2).collect()
    assert len(rows) == odd_docs.count() and all(math.isfinite(r.score) and r.base_score <= 0 for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[3].n_tokens == by_id[4].n_tokens == by_id[5].n_tokens == 1 and by_id[7].n_tokens == 30_001
    assert len({tuple(r) for r in rows if r.doc_id == 6}) == 1
    untaught = ngram_scores.score_texts(odd_docs, F.lit(None).cast("boolean")).collect()
    assert len(untaught) == odd_docs.count() and all(r.n_known == r.train_tokens == 0 and r.base_score == 0 for r in untaught)
    assert ngram_scores.score_texts(no_docs, F.lit(True)).count() == 0


def _divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = (text or "").lower().split()
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def price(c, kept=kept):
            size = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (size + 2 * len(kept)) for t in kept}

        priced, whole = {s: price(c) for s, c in own.items()}, price(sum(own.values(), Counter()))
        for s, p in priced.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in priced.items() if o != s)
            terms = sorted((-apart(p[t], whole[t]), t.encode()) for t in kept if own[s][t] and p[t] > whole[t])[:top]
            found |= {(lang, s, part, item.decode(), -v, i + 1) for part, x in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(x)}
    return found


def test_sources_differ_as_counted_term_by_term(spark):
    rng = random.Random(5)
    texts = _texts(rng, 400)
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["hot"] * 5 + ["a", "é", None]), t) for t in texts]
    rows += [("fr", "a", "seul"), ("fr", "b", None), ("de", "hot", "word " * 40_000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("n", F.lit(1)).withColumn("value", F.lit("x"))
    got = source_divergence.source_divergence(docs.repartition(5), least=4, top=3).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _divergence(rows, 4, 3)


def test_divergence_of_odd_and_empty_tables(odd_docs, no_docs):
    rows = source_divergence.source_divergence(odd_docs, lang="digest").collect()
    assert {(r.source, r.item) for r in rows} == {(a, b) for a in ("", "a", "b", "c") for b in ("", "a", "b", "c") if a != b}
    assert {r.value for r in rows} == {0} and source_divergence.source_divergence(no_docs, lang="digest").count() == 0


def test_joint_tables_of_many_levels_are_exact():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 10**12, (60, 40))
    sizes = counts.sum(axis=0).tolist()
    got = source_divergence.joint_divergences(counts, sizes, 60)
    p = [[1 + 10**9 * (int(n) + 2) // (size + 120) for n in column] for column, size in zip(counts.T, sizes, strict=True)]
    assert got.tolist() == [[sum((a - b) ** 2 // (a + b) for a, b in zip(x, y, strict=True)) for y in p] for x in p]


def _one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_words_find_their_more_frequent_spellings(spark):
    rng = random.Random(8)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 8))) for _ in range(150)]
    counts = Counter({w: int(rng.paretovariate(0.5)) % 3000 + 1 for w in stems})
    counts |= {"bababab": 1500, "bababaa": 200, "babbbaa": 20}
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    docs = spark.createDataFrame([(" ".join(words[i : i + 500]).upper().replace("É", "é"),) for i in range(0, len(words), 500)], "text string")
    kept = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [o for o in kept if _one_edit(w, o)] for w in kept}
    form = {w: min(o, key=lambda x: (-kept[x], x)) for w, o in near.items() if o}
    form = {w: f for w, f in form.items() if kept[f] >= 5 * kept[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    got = spelling_variants.spelling_variants(docs).collect()
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert len(got) == len(kept) and any(r.form and r.root != r.form for r in got)


def test_signatures_meet_for_every_edit():
    rng = random.Random(1)
    for _ in range(500):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(6, 12)))
        at = rng.randrange(len(word))
        for other in (word[:at] + word[at + 1 :], word[:at] + "é" + word[at + 1 :], word[:at] + "a" + word[at:]):
            assert spelling_variants.word_signatures(word) & spelling_variants.word_signatures(other)


def test_spellings_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    assert spelling_variants.spelling_variants(odd_docs).count() == spelling_variants.spelling_variants(no_docs).count() == 0
    long = spark.createDataFrame([("x" * 50_000 + " ",)] * 5 + [(None,), ("",)], "text string").withColumn("word", F.lit(1)).withColumn("n", F.lit("n"))
    assert [(len(r.word), r.n, r.n_near) for r in spelling_variants.spelling_variants(long).collect()] == [(50_000, 5, 0)]
