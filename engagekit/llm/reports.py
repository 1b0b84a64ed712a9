"""The operators applied to whole tables of a data folder, one function of ``(spark, data_dir)`` each.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and more. Labelled
rows are split by a checksum of their id: a model never learns from the labels
that its ``held_out`` rows are judged by.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import (
    byte_bpe,
    exact_duplicates,
    neighbours,
    ngram_scores,
    quality,
    repeated_passages,
    simhash,
    source_divergence,
    source_mix,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def hex_digest(data: Column) -> Column:
    """SHA-256 of text in UTF-8 or of bytes, in lower-case hexadecimal digits."""
    return F.sha2(data, 256)


def checksum_part(key: Column, parts: int) -> Column:
    """The remainder of an id's CRC-32, by which labelled rows are split."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the collection takes of every document."""
    mixed = source_mix.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "expected", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal document that stays and the size of their group."""
    found = exact_duplicates.exact_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> quality.QualityModel:
    """The quality model of a folder's labels, without the held-out quarter."""
    known = table(spark, data_dir, "labels").where(checksum_part(F.col("doc_id"), 4) != 2)
    return quality.learn_quality(docs.select("doc_id", "text"), known)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality from 0 to 1, and whether it passes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select(
        "doc_id",
        (checksum_part(F.col("doc_id"), 4) == 2).alias("held_out"),
        quality_model(spark, data_dir, docs).score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def merge_ranks() -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text that they decode to."""
    ranks = merge_ranks()
    ids = table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("tokens"))
    ids = ids.select("doc_id", F.col("tokens.ids").alias("ids"))
    return ids.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity from 0 to 1; the labels of the held-out fifth are not learnt from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    part = checksum_part(F.col("doc_id"), 5)
    model = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels").where(part != 0))
    scored = docs.select("doc_id", (part == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses and keeps when repeated passages of 200 bytes are removed."""
    cleaned = repeated_passages.remove_repeats(table(spark, data_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), hex_digest(F.col("kept")).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by a bigram model and by word frequencies; a tenth is not learnt from."""
    part = checksum_part(F.col("doc_id"), 10)
    scored = ngram_scores.score_texts(table(spark, data_dir, "documents"), part != 0)
    return scored.select("doc_id", (part == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one off."""
    return source_divergence.source_divergence(table(spark, data_dir, "documents"))
