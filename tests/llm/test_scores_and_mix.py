"""Source mix, quality and toxicity on made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from engagekit.llm.lineage import bounded_sample, cut_lineage
from engagekit.llm.quality import learn_quality, style_features
from engagekit.llm.source_mix import mix_sources
from engagekit.llm.toxicity import label_posteriors, learn_toxicity


def expected_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    order = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = [s for s in order if s not in full]
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[t] for t in open_) for s in order}
        over = {s for s in open_ if target[s] > most * sizes[s] + 1e-6}
        if not over:
            return target
        full |= over


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    sources = ["hot"] * 6 + ["B", "a", "é", None, "tiny"]
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 20), rng.choice(sources)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets = expected_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {size} and abs(own[0].target - targets[source]) < 1e-3
        assert abs(sum(r.taken for r in own) - targets[source]) <= 0.01 * targets[source] + 20
    assert len(got) == len(rows) and all(r.taken == r.copies * r.size and r.copies <= 2 for r in got)
    again = mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again}


def test_documents_are_drawn_with_their_stated_odds(spark):
    rng = random.Random(8)
    rows = [(i, f"{i} " + "w " * (rng.choice([4, 40, 400]) - 1), rng.choice("aab")) for i in range(900)]
    docs = cut_lineage(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    runs = [mix_sources(docs, share=0.6, seed=seed).collect() for seed in range(8)]
    expected, copies = {}, {}
    for run in runs:
        for r in run:
            expected.setdefault((r.source, r.size), set()).add(r.expected)
            copies.setdefault((r.source, r.size), []).append(r.copies)
    for source in "ab":
        odds = [min(expected[source, size]) for size in (4, 40, 400)]
        assert odds == sorted(odds) and (odds[0] < odds[1] < odds[2] or odds[2] == 2)
    for group, (odds,) in expected.items():
        assert abs(np.mean(copies[group]) - odds) < 0.06, group


def test_mix_of_odd_and_empty_tables(odd_docs, no_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert mix_sources(no_docs).count() == 0


def _sentence(rng: random.Random) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 80))) + "."


def test_quality_separates_held_out_text(spark, odd_docs, no_docs):
    rng = random.Random(6)
    rows = []
    for i in range(1200):
        good = rng.random() < 0.8
        text = _sentence(rng)
        rows.append((i, text if good else rng.choice([text.upper() + "!!", " ".join(f"{w}$$%" for w in text.split()), text.split()[0] + " x" * 60]), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(docs.select("doc_id", "text"), docs.where("doc_id % 3 = 0").select("doc_id", "quality"))
    held = docs.where("doc_id % 3 <> 0").withColumn("score", model.score(F.col("text"))).collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in held]) > 0.97
    assert all(0 <= r.s <= 1 for r in odd_docs.select(model.score(F.col("text")).alias("s")).collect())
    assert no_docs.select(model.score(F.col("text"))).count() == 0
    blank = learn_quality(no_docs.select("doc_id", "text"), no_docs.selectExpr("doc_id", "1 AS quality"))
    assert {r.s for r in odd_docs.select(blank.score(F.col("text")).alias("s")).collect()} == {0.5}


def test_samples_do_not_depend_on_partitions(spark):
    table = spark.range(50_000).withColumnRenamed("id", "doc_id")
    one, other = ({r.doc_id for r in bounded_sample(t, 4000, "doc_id").collect()} for t in (table, table.repartition(17)))
    assert one == other and 3400 < len(one) <= 4000 and bounded_sample(table.limit(9), 9, "doc_id").count() == 9


def test_rare_bad_text_counts_in_full(spark):
    rng = random.Random(7)
    texts = [(i, _sentence(rng) if i % 40 else _sentence(rng).upper()) for i in range(2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.where("doc_id % 7 = 0").select("doc_id", (F.col("doc_id") % 40 != 0).cast("int").alias("quality"))
    tables = docs.repartition(9), docs.repartition(2, "doc_id")
    models = [learn_quality(table, labels) for table in tables]
    assert np.allclose(models[0].weights, models[1].weights, atol=1e-6) and np.allclose(models[0].mean, np.mean([style_features(t) for _, t in texts], axis=0), atol=1e-5)
    scores = docs.select((F.col("doc_id") % 40 != 0).alias("good"), models[0].score(F.col("text")).alias("score")).groupBy("good").agg(F.avg("score").alias("score"))
    by_side = {r.good: r.score for r in scores.collect()}
    assert by_side[True] > 0.8 and by_side[False] < 0.5


def test_quality_sees_repetition_anywhere_in_a_text():
    rng = random.Random(9)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    plain, start = style_features(" ".join(words)), " ".join(words[:512])
    for period in (7, 900):
        looped = style_features(f"{start} " + " ".join(words[600 : 600 + period] * (19_488 // period)))
        assert (looped[-5:-3] < 0.5 * plain[-5:-3]).any()
    assert np.allclose(style_features(start)[-5:-3], plain[-5:-3], atol=0.01)


def test_toxicity_generalises_to_held_out_text(spark, odd_docs, no_docs):
    # Made-up insults stand for real ones.
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        toxic = rng.random() < 0.2
        words = _sentence(rng).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgface", "quimbus", "grukking", "grukked", "grukker"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    held = docs.where("doc_id % 3 = 0").withColumn("score", model.score(F.col("text"))).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.97
    assert all(0 <= r.s < 0.5 for r in odd_docs.select(model.score(F.col("text")).alias("s")).collect())
    blank = learn_toxicity(no_docs.select("doc_id", "text"), no_docs.selectExpr("doc_id", "1 AS toxic"))
    assert blank.weights == {} and no_docs.select(blank.score(F.col("text"))).count() == 0


def test_toxicity_is_learnt_where_most_labelled_text_is_toxic(spark):
    # Made-up insults stand for real ones.
    rng = random.Random(10)
    rows = []
    for i in range(1500):
        toxic = rng.random() < 0.85
        words = _sentence(rng).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgface", "quimbus", "grukking"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    held = docs.where("doc_id % 3 = 0").withColumn("score", model.score(F.col("text"))).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.97


def test_the_label_model_discounts_voters_that_repeat_each_other():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    fires = lambda on, off: np.where(truth, rng.random(4000) < on, rng.random(4000) < off)
    weak = fires(0.5, 0.3)
    votes = np.c_[fires(0.8, 0.05), fires(0.7, 0.1), fires(0.75, 0.08), weak, weak, weak].astype(float)
    assert np.mean((label_posteriors(votes, 0.3) > 0.5) == truth) > 0.9
