"""Exact duplicates, with frequent texts settled apart from the ordinary shuffle.

A text that fills a large part of the collection would send all its rows to one
task. A Misra-Gries summary finds every such text in one pass and bounded
memory, exact counts verify them, and the few verified winners are broadcast, so
their copies are settled where they lie. All other texts are shuffled by digest
in groups that are small by construction.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.lineage import cut_lineage


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def frequent_values(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """``(value, estimate)`` of every value that may fill over ``1 / capacity`` of the rows.

    Each task keeps a Misra-Gries summary of at most ``capacity`` counters. An
    estimate is never above the true count and falls short of it by at most
    ``rows / (capacity + 1)``, over all tasks together.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict = {}
        for batch in batches:
            for entry in batch.column(0).value_counts():
                value = entry["values"].as_py()
                counters[value] = counters.get(value, 0) + entry["counts"].as_py()
            if len(counters) > capacity:
                spare = sorted(counters.values(), reverse=True)[capacity]
                counters = {v: n - spare for v, n in counters.items() if n > spare}
        yield pa.RecordBatch.from_arrays(
            [pa.array(counters.keys(), pa.binary()), pa.array(counters.values(), pa.int64())], ["value", "estimate"]
        )

    parts = df.select(column).mapInArrow(summaries, "value binary, estimate long")
    return parts.groupBy("value").agg(F.sum("estimate").alias("estimate"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 1000) -> DataFrame:
    """One row per document: ``(doc_id, keep_id, group_size, kept, digest)``.

    Texts are equal when they are identical after lower-casing A-Z. Of equal
    texts the document with the largest id is kept. A null text counts as empty;
    rows that repeat an id are kept or dropped together, and a row without an
    id is kept only if no equal text has one. ``digest`` is the binary SHA-256 of
    the lower-cased text. At most ``capacity`` + 1 digests are broadcast.
    """
    digests = cut_lineage(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.unhex(F.sha2(lower_ascii(F.coalesce(F.col(text), F.lit(""))), 256)).alias("digest"),
        )
    )
    least = max(2, digests.count() // (capacity + 1))
    # Estimates sum to the row count at most, so no more than capacity + 1 values reach the bar.
    suspects = frequent_values(digests, "digest", capacity).where(F.col("estimate") >= least).select(F.col("value").alias("digest"))
    group = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = cut_lineage(digests.join(F.broadcast(suspects), "digest", "left_semi").groupBy("digest").agg(*group))
    frequent = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest", "doc_id", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return frequent.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
