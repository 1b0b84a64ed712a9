"""The stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from engagekit.llm.byte_bpe import decode
from engagekit.llm.reports import merge_ranks
from engagekit.llm.source_mix import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string"


def texts(docs) -> Counter:
    return Counter(r.text for r in docs.collect())


def test_one_row_of_every_text_survives_the_duplicate_stages(spark):
    # Made-up rows: id 1 has a copied and a unique text, id 5 is repeated, two rows have no id.
    copied, alone, twice, nameless = (f"{w} " * 3 + f"only {w} says so about {w[::-1]}" for w in ("harbour", "violin", "meadow", "copper"))
    rows = [(1, copied), (2, copied), (0, copied), (1, alone), (2, alone[::-1]), (5, twice), (5, twice), (None, nameless), (None, nameless)]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], SCHEMA)
    once = Counter({t for _, t in rows})
    for stage, kept in ((corpus_pipeline.drop_exact_copies, 2), (corpus_pipeline.drop_near_copies, 0)):
        got = stage(spark, docs, "")
        assert texts(got) == once and got.columns == docs.columns
        assert [r.doc_id for r in got.collect() if r.text == copied] == [kept]


def test_the_mix_takes_every_row_as_often_as_it_says(spark, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "'en' AS lang", "source")
    wanted: Counter = Counter()
    for r in mix_sources(docs).collect():
        wanted[r.doc_id, r.source] += r.copies
    got = Counter((r.doc_id, r.source) for r in corpus_pipeline.mix_by_source(spark, docs, "").collect())
    assert got == +wanted and got[None, "a"]


def test_stages_leave_further_columns_and_empty_tables_alone(spark, odd_docs, no_docs):
    names = ["copies", "row_key", "copy", "component_id", "kept"]
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_by_source):
        docs = odd_docs.withColumns({name: F.concat(F.lit(name), F.length("text")) for name in names})
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        rows = out.collect()
        assert rows and set(rows) <= set(docs.collect())
        assert stage(spark, no_docs, "").count() == 0


def test_a_run_keeps_whole_texts(spark, sf001):
    texts_of = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    encoded = corpus_pipeline.run(spark, sf001)
    back = encoded.select("doc_id", decode(F.col("ids"), merge_ranks()).alias("text")).collect()
    assert len({r.doc_id for r in back}) > len(texts_of) / 3
    assert all(bytes(r.text).decode() == texts_of[r.doc_id] for r in back)
