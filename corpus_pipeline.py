"""Prepares a document collection for training, stage by stage.

Bad text goes first, then exact copies, then near copies; what remains is mixed
to the target weights of its sources and encoded. Every stage reads what the one
before has written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import byte_bpe, exact_duplicates, reports, simhash, source_mix
from engagekit.sources.store import shared_root


def number_rows(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` written to the session's shared folder with a key for every row, and the name of the key's column.

    Ids may be missing or repeated, so what is decided about a row is found again by this key.
    Its name is one that no column of ``docs`` has.
    """
    key = "row_key"
    while key in {name.lower() for name in docs.columns}:
        key += "_"
    path = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    model = reports.quality_model(spark, data_dir, docs)
    return docs.where(model.score(F.col("text")) >= 0.7)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of equal texts, one with the largest id."""
    rows, key = number_rows(spark, docs)
    found = exact_duplicates.exact_duplicates(rows.select(F.struct("doc_id", key).alias("doc_id"), "text"))
    dropped = found.where("not kept").select(f"doc_id.{key}")
    return rows.join(dropped, key, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of near copies, one with the smallest id."""
    rows, key = number_rows(spark, docs)
    groups = simhash.near_duplicates(rows, doc_id=key).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select(f"first.{key}"), key, "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    rows, key = number_rows(spark, docs)
    mixed = source_mix.mix_sources(rows, carried=(key,)).where("copies > 0")
    taken = mixed.select(key, F.explode(F.sequence(F.lit(1), "copies")))
    return rows.join(taken.select(key), key).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document beside its id, language and source."""
    tokens = byte_bpe.encode(F.col("text"), reports.merge_ranks())
    return docs.select("doc_id", "lang", "source", tokens.alias("tokens")).select(
        "doc_id", "lang", "source", F.col("tokens.ids").alias("ids")
    )


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_source),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the session's shared folder and read again."""
    base = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = reports.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
