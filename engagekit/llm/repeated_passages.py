"""Passages that repeat across a collection, found by a radix sort that stops at a set depth.

All strings of ``length`` bytes are ordered by most-significant-digit passes and
no deeper than their length, so equal groups are exactly the repeated strings.
The first digit is a gram that each string holds at a place fixed by its own
bytes: neighbouring strings share it and pass as one run. Runs whose gram occurs
once drop out. Runs that are equal as a whole are settled together. Only where
runs share a gram but differ are single strings compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.lineage import cut_lineage
from engagekit.llm.window_runs import window_hashes, window_runs

_RUNS = "gram long, content long, text_key long, text_check int, first int, last int, settled boolean"


def _merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted intervals with both ends included, joined where they overlap or touch."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    begins = np.r_[True, first[1:] > last[:-1] + 1]
    return first[begins], last[np.r_[np.flatnonzero(begins)[1:] - 1, len(last) - 1]]


def _text_runs(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The runs of one text. Runs that repeat within it are settled here, and two of each kind stand for all."""
    gram, content, first, last = window_runs(data, length)
    settled = np.zeros(len(gram), dtype=bool)
    if len(gram):
        _, kind, count = np.unique(content, return_inverse=True, return_counts=True)
        again = count[kind] > 1
        if again.any():
            order = np.argsort(kind, kind="stable")
            place = np.empty(len(kind), dtype=np.int64)
            place[order] = np.arange(len(kind)) - np.repeat(np.cumsum(count) - count, count)
            begin, end = _merged(first[again], last[again])
            stay = place < 2
            # Settled rows match nothing: their gram only spreads them over the tasks.
            gram = np.r_[gram[stay], content[np.searchsorted(first, begin)]]
            content = np.r_[content[stay], begin.astype(np.uint64)]
            first, last = np.r_[first[stay], begin], np.r_[last[stay], end]
            settled = np.r_[np.zeros(stay.sum(), dtype=bool), np.ones(len(begin), dtype=bool)]
    return gram.view(np.int64), content.view(np.int64), first.astype(np.int32), last.astype(np.int32), settled


def _all_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _RUNS.split(", ")]
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            rows = []
            for text, key, check in zip(*(c.slice(at, 512) for c in batch.columns), strict=True):
                gram, content, *rest = _text_runs((text.as_py() or "").encode(), length)
                rows.append((gram, content, np.full(len(gram), key.as_py()), np.full(len(gram), check.as_py(), np.int32), *rest))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names)


def _text_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every single string of the runs that a text has to compare."""
    names = ["text_key", "text_check", "window", "digit", "start"]
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            rows = []
            for key, check, packed, size, runs, _ in zip(*(c.slice(at, 64) for c in batch.columns), strict=True):
                data = _unpacked(packed, size)
                for run in runs.as_py():
                    window = window_hashes(data, run["first"], run["last"], length)
                    rows.append((key.as_py(), check.as_py(), run["digit"], run["first"], window))
            *same, first, windows = zip(*rows, strict=True)
            many = np.array([len(w) for w in windows])
            key, check, digit = (np.repeat(np.array(x, t), many) for x, t in zip(same, (np.int64, np.int32, np.int32), strict=True))
            start = np.arange(many.sum()) + np.repeat(np.array(first) - (np.cumsum(many) - many), many)
            columns = (key, check, np.concatenate(windows).view(np.int64), digit, start.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _unpacked(packed: pa.BinaryScalar, size: pa.Int32Scalar) -> bytes:
    return pa.decompress(packed.as_buffer(), size.as_py(), codec="zstd", asbytes=True) if size.as_py() else b""


def repeated_starts(plain: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``(text_key, text_check, starts)``: where strings of ``length`` bytes start that also start elsewhere.

    ``plain`` holds every text as it is and ``texts`` as ``packed`` and ``size``,
    both beside the two hashes that identify it. ``starts`` holds ``(first, last)``
    intervals, both ends included.
    """
    key = ["text_key", "text_check"]
    runs = plain.mapInArrow(lambda batches: _all_runs(batches, length), _RUNS)
    same_gram, same_run = Window.partitionBy("gram"), Window.partitionBy("gram", "content")
    first_pass = runs.repartition("gram").select(
        *key, "first", "last", "settled", F.hash("gram").alias("digit"),
        F.row_number().over(same_run.orderBy("text_key", "first")).alias("copy"),
        F.count(F.lit(1)).over(same_run).alias("copies"),
        (F.min("content").over(same_gram) != F.max("content").over(same_gram)).alias("mixed"),
    )
    sure = F.col("settled") | (F.col("copies") > 1)
    compare = ~F.col("settled") & F.col("mixed") & (F.col("copy") == 1)

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def joined(intervals: pa.Array) -> pa.Array:
        return pa.array([_intervals(x) for x in intervals], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))

    known = cut_lineage(
        first_pass.where(sure | compare)
        .groupBy(*key)
        .agg(
            F.collect_set(F.when(sure, F.struct("first", "last"))).alias("sure"),
            F.collect_set(F.when(compare, F.struct("first", "last", "digit"))).alias("runs"),
        )
        .select(*key, joined("sure").alias("sure"), "runs")
    )
    # Equal texts would repeat each other's strings; one of them stands for all. The id is not needed here, but with
    # the same columns as in the last join the texts are shuffled once for both.
    asked = texts.join(known.where(F.size("runs") > 0), key).dropDuplicates(key).select(*key, "packed", "size", "runs", "doc_id")
    windows = asked.mapInArrow(
        lambda batches: _text_windows(batches, length), "text_key long, text_check int, window long, digit int, start int"
    )
    times = F.count(F.lit(1)).over(Window.partitionBy("window", "digit"))
    again = windows.withColumn("times", times).where("times > 1").groupBy(*key).agg(F.collect_list("start").alias("starts"))
    single = joined(F.transform("starts", lambda at: F.struct(at.alias("first"), at.alias("last"))))
    found = again.select(*key, single.alias("starts")).unionByName(known.select(*key, F.col("sure").alias("starts")))
    return found.groupBy(*key).agg(F.flatten(F.collect_list("starts")).alias("starts")).where(F.size("starts") > 0)


def _intervals(rows: pa.ListScalar) -> list[dict[str, int]]:
    """Joined intervals of a list of ``(first, last)``."""
    if not rows.is_valid or not len(rows.values):
        return []
    first, last = (rows.values.field(name).to_numpy() for name in ("first", "last"))
    return [{"first": a, "last": b} for a, b in zip(*(x.tolist() for x in _merged(first, last)), strict=True)]


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)``: every text without the bytes under repeated strings.

    A string of ``length`` bytes counts as repeated if it also starts anywhere
    else in the collection, the same text included. ``removed`` lists the maximal
    runs of removed bytes as ``(start, end)``, end excluded; ``kept`` holds the
    other bytes. Texts are read as UTF-8; a null text counts as empty, and texts
    shorter than ``length`` stay whole. Rows that repeat a text repeat each other.
    """

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", compression_level=9)
        return pa.array([codec.compress(t.as_py().encode(), asbytes=True) for t in texts], pa.binary())

    whole = F.coalesce(F.col(text), F.lit(""))
    # Texts are shuffled compressed; they weigh more than all that is found about them.
    texts = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(whole).alias("text_key"),
        F.hash(whole).alias("text_check"),
        F.octet_length(whole).alias("size"),
        pack(whole).alias("packed"),
    )
    plain = docs.select(whole.alias("text"), F.xxhash64(whole).alias("text_key"), F.hash(whole).alias("text_check"))

    @F.arrow_udf("struct<removed: array<struct<start: int, end: int>>, kept: binary>")
    def cut(packed: pa.Array, size: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for data, n, found in zip(packed, size, starts, strict=True):
            whole = _unpacked(data, n)
            # Bytes under a string reach length - 1 beyond its start.
            spans = [(x["first"], x["last"] + length) for x in _intervals(found)]
            removed, kept, at = [], [], 0
            for begin, end in spans:
                if removed and begin <= removed[-1]["end"]:
                    removed[-1]["end"] = end
                else:
                    removed.append({"start": begin, "end": end})
            for span in removed:
                kept.append(whole[at : span["start"]])
                at = span["end"]
            rows.append({"removed": removed, "kept": b"".join([*kept, whole[at:]])})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    starts = repeated_starts(plain, texts, length)
    found = texts.join(starts, ["text_key", "text_check"], "left")
    return found.select("doc_id", F.col("size").cast("long").alias("n_bytes"), cut("packed", "size", "starts").alias("cut")).select(
        "doc_id", "n_bytes", "cut.removed", "cut.kept"
    )
