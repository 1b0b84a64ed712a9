"""Texts scored by a bigram language model whose counts lie in a log-frequency Bloom filter.

Counts of word pairs are quantised to levels that grow by a constant factor, and
a pair enters the filter once for every level up to its own. Probing level after
level until one is missing gives the count back. The filter is built in segments
of bounded size by the pairs' hashes, broadcast to the workers, and probed for
every word of every text.

A word's probability is a weighted mean of its share in what followed the word
before it and of its own frequency. The weights are those that explain the
learnt pairs best when each occurrence is left out in turn. The counts of the
frequent words are broadcast. Where another word's count is needed, it stands in
a term of its own in the sum of logarithms and is joined later.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.lineage import cut_lineage
from engagekit.llm.text_batches import text_slices

#: Closes every text and stands before its first word. Words hold no white space, so none equals it.
_END = b"\n"
#: Probes for every level of a pair: one in 2**8 missing pairs is taken for a present one.
_PROBES = 8
#: Words are told apart by the size of their count in powers of two, with 0 for those that are not frequent.
_CLASSES = 64
#: The least count of every level. A level stands for that count, so shares never add up to more than one.
LEVELS = np.unique(np.ceil(1.5 ** np.arange(104)).astype(np.int64))


class _Words(dict):
    """Numbers words in order of appearance, with each one's code and its count if it is a frequent one."""

    def __init__(self, frequent: dict[int, int]):
        super().__init__()
        self.frequent, self.codes, self.counts = frequent, array("Q"), array("q")

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word)
        self.codes.append(code)
        self.counts.append(self.frequent.get(code, 0))
        self[word] = number = len(self.codes) - 1
        return number

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, with an end after each text, and the length of every text in words."""
        parts = []
        for text in texts.cast(pa.binary()):
            words = (text.as_py() or b"").lower().split()
            words.append(_END)
            parts.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        return np.concatenate(parts), np.array([len(p) for p in parts])


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with all their bits stirred."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pairs(first: np.ndarray, second: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of the pairs of two words by number: the classes of their counts, then 52 bits of their codes."""
    classes = np.frexp(counts.astype(np.float64))[1].astype(np.uint64)
    mixed = _mixed(codes[first] * np.uint64(0x9E3779B97F4A7C15) + codes[second])
    return (classes[first] << np.uint64(58)) | (classes[second] << np.uint64(52)) | (mixed >> np.uint64(12))


def _places(pairs: np.ndarray, level: int, probe: int, sizes: np.ndarray | int) -> np.ndarray:
    """Where a probe for a level of every pair looks in a segment of so many bits."""
    stirred = _mixed(pairs + np.uint64((level * 0x632BE59BD9B4E019 + probe * 0xD1342543DE82EF95) % 2**64))
    return ((stirred >> np.uint64(32)) * np.uint64(sizes) >> np.uint64(32)).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(code, n)``: how often every word, and the end of a text, occurs in a column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, totals = _Words({}), np.zeros(0, np.int64)

        def flushed() -> pa.RecordBatch:
            codes = np.array(words.codes, np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(totals)], ["code", "n"])

        for batch in text_slices(batches, 4 << 20):
            numbers, _ = words.read(batch.column("text"))
            found = np.bincount(numbers, minlength=len(words.codes))
            found[: len(totals)] += totals
            totals = found
            if len(totals) > 1 << 20:
                yield flushed()
                words, totals = _Words({}), np.zeros(0, np.int64)
        yield flushed()

    return texts.select("text").mapInArrow(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> dict[int, int]:
    """At most ``most`` words with the largest counts, by code: all whose count reaches a common bar."""
    step = F.floor(F.log2("n") * 8).alias("step")
    reached, bar = 0, None
    for row in counts.groupBy(step).count().orderBy(F.desc("step")).collect():
        reached += row["count"]
        if reached > most:
            break
        bar = row.step
    if bar is None:
        return {}
    table = counts.where(F.floor(F.log2("n") * 8) >= bar).toArrow()
    codes = table.column("code").to_numpy().view(np.uint64)
    return dict(zip(codes.tolist(), table.column("n").to_pylist(), strict=True))


def pair_filters(texts: DataFrame, frequent: dict[int, int], segments: int) -> DataFrame:
    """``(segment, bits, kinds, tokens)``: the pair counts of ``texts`` as ``segments`` log-frequency Bloom filters.

    ``tokens`` counts the occurrences of every kind of pair: classes of both words and level of the pair.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(known.value)
        for batch in text_slices(batches, 8 << 20):
            numbers, _ = words.read(batch.column("text"))
            before = np.r_[words[_END], numbers[:-1]]
            pairs, n = np.unique(_pairs(before, numbers, np.array(words.codes, np.uint64), np.array(words.counts)), return_counts=True)
            segment = (pairs % np.uint64(segments)).astype(np.int32)
            order = np.argsort(segment, kind="stable")
            own, starts = np.unique(segment[order], return_index=True)
            ends = [*starts[1:].tolist(), len(order)]
            packed = [(pairs[order[s:e]].tobytes(), n[order[s:e]].astype(np.uint32).tobytes()) for s, e in zip(starts, ends, strict=True)]
            columns = [pa.array(own), pa.array([p for p, _ in packed], pa.binary()), pa.array([c for _, c in packed], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["segment", "pairs", "n"])
            if len(words) > 1 << 20:
                words = _Words(known.value)

    def built(parts: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in parts.column(name)])
        pairs, n = joined("pairs", np.uint64), joined("n", np.uint32)
        order = np.argsort(pairs)
        pairs, n = pairs[order], n[order]
        starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
        pairs, n = pairs[starts], np.add.reduceat(n, starts, dtype=np.int64)
        levels = np.searchsorted(LEVELS, n, side="right")
        size = int(levels.sum() * _PROBES / np.log(2)) // 8 * 8 + 8
        bits = np.zeros(size, np.bool_)
        for level in range(1, int(levels.max()) + 1):
            held = pairs[levels >= level]
            for probe in range(_PROBES):
                bits[_places(held, level, probe, size)] = True
        kinds, place = np.unique((pairs >> np.uint64(52)).astype(np.int64) * len(LEVELS) + levels - 1, return_inverse=True)
        tokens = np.bincount(place, n).astype(np.int64)
        row = {"segment": [parts.column("segment")[0].as_py()], "bits": [np.packbits(bits).tobytes()], "kinds": [kinds.tolist()], "tokens": [tokens.tolist()]}
        return pa.table(row, pa.schema([("segment", pa.int32()), ("bits", pa.binary()), *((x, pa.list_(pa.int64())) for x in ("kinds", "tokens"))]))

    blocks = texts.select("text").mapInArrow(dealt, "segment int, pairs binary, n binary")
    return blocks.groupBy("segment").applyInArrow(built, "segment int, bits binary, kinds array<long>, tokens array<long>")


def pair_weights(kinds: np.ndarray, tokens: np.ndarray, size: int, rounds: int = 200) -> np.ndarray:
    """For every class of first words, the weight of what followed them against a word's own frequency.

    Expectation maximisation over all occurrences of pairs, each judged by the
    counts that remain without it.
    """
    classes, level = np.divmod(kinds, len(LEVELS))
    first, second = np.divmod(classes, _CLASSES)
    # A class stands for the middle of its counts; words below the frequent ones for few occurrences.
    count = np.r_[2.0, 0.75 * 2.0 ** np.arange(1, _CLASSES)]
    follows = (LEVELS[level] - 1) / np.maximum(count[first] - 1, LEVELS[level])
    single = count[second] / max(size, 1)
    weights = np.full(_CLASSES, 0.5)
    total = np.bincount(first, tokens, _CLASSES)
    for _ in range(rounds):
        own = weights[first] * follows
        explained = np.bincount(first, tokens * own / (own + (1 - weights[first]) * single), _CLASSES)
        weights = np.clip((explained + 0.5) / (total + 1), 0.0001, 0.9999)
    return weights


def _levels(pairs: np.ndarray, segment: np.ndarray, bits: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The level of every pair by repeated probes, 0 for pairs that the filter does not hold."""
    found = np.zeros(len(pairs), np.int64)
    left = np.arange(len(pairs))
    for level in range(1, len(LEVELS) + 1):
        for probe in range(_PROBES):
            at = starts[segment[left]] * 8 + _places(pairs[left], level, probe, sizes[segment[left]])
            left = left[(bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1]
        if not len(left):
            break
        found[left] = level
    return found


def score_texts(
    docs: DataFrame,
    learnt: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    frequent: int = 1 << 18,
    segment_words: int = 4_000_000,
    part_bytes: int = 128 << 20,
) -> DataFrame:
    """One row per document: ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``.

    The model learns from the rows where ``learnt`` holds. Tokens are the words of
    a text, split at ASCII white space with A-Z in lower case, and its end.
    ``base_score`` is the log10 probability of a text by exact word frequencies
    alone (a tenth added to every count, and one place for all unknown words),
    ``score`` that of the bigram model. ``n_known`` counts the tokens that were
    learnt. Null and empty texts consist of an end; rows that repeat an id and a
    text get equal rows. Without rows to learn from every score is 0.

    At most ``frequent`` word counts and ``part_bytes`` of the filter are with a
    worker at a time: a larger filter is broadcast in parts, each for one more
    pass over the texts that settles the pairs it holds.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"))
    training = rows.where("learnt")
    counts = cut_lineage(word_counts(training))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    space = size.tokens + 0.1 * (size.words + 1)
    known = frequent_words(counts, frequent)
    segments = max(1, -(-size.tokens // segment_words))
    filters = cut_lineage(pair_filters(training, known, segments))
    found = filters.select(F.inline(F.arrays_zip("kinds", "tokens"))).groupBy("kinds").agg(F.sum("tokens").alias("tokens")).toArrow()
    weights = pair_weights(*(found.column(c).to_numpy() for c in ("kinds", "tokens")), size.tokens)
    lengths = {r.segment: r.bytes for r in filters.select("segment", F.octet_length("bits").alias("bytes")).collect()}
    parts: list[list[int]] = [[]]
    for segment in range(segments):
        if parts[-1] and sum(lengths.get(s, 0) for s in parts[-1]) + lengths.get(segment, 0) > part_bytes:
            parts.append([])
        parts[-1].append(segment)
    shared = context.broadcast(known)

    def scored(part: list[int], first: bool) -> DataFrame:
        """What one part of the filter settles: sums by text, and words whose counts are still to be joined."""
        sizes = np.array([lengths.get(segment, 1) for segment in part], np.int64)
        starts = np.cumsum(sizes) - sizes
        bits = bytearray(int(sizes.sum()))
        for row in filters.where(F.col("segment").between(part[0], part[-1])).select("segment", "bits").toLocalIterator():
            start = int(starts[row.segment - part[0]])
            bits[start : start + len(row.bits)] = row.bits
        own = context.broadcast(bits)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.frombuffer(own.value, np.uint8)
            words = _Words(shared.value)
            for batch in text_slices(batches, 2 << 20):
                numbers, lengths = words.read(batch.column("text"))
                codes, frequency = np.array(words.codes, np.uint64), np.array(words.counts)
                doc = np.repeat(np.arange(len(lengths)), lengths)
                before = np.r_[words[_END], numbers[:-1]]
                pairs = _pairs(before, numbers, codes, frequency)
                segment = (pairs % np.uint64(segments)).astype(np.int64)
                mine = np.flatnonzero((segment >= part[0]) & (segment <= part[-1]))
                once, place = np.unique(pairs[mine], return_inverse=True)
                level = _levels(once, (once % np.uint64(segments)).astype(np.int64) - part[0], bits, starts, (sizes * 8).astype(np.uint64))[place]
                hit = level > 0
                weight = weights[(pairs >> np.uint64(58)).astype(np.int64)]
                follows, alone = mine[hit], mine[~hit]
                single = (frequency + 0.1) / space
                terms = np.zeros(len(numbers))
                # A pair occurs no more often than its second word, which bounds a count that is not at hand.
                n, leading = LEVELS[level[hit] - 1], frequency[before[follows]]
                word = np.where(leading > 0, (1 - weight[follows]) * np.maximum(single[numbers[follows]], n / space), 0)
                terms[follows] = np.log10(weight[follows] * n / np.maximum(leading, 1) + word)
                terms[alone] = np.log10(1 - weight[alone]) + np.where(frequency[numbers[alone]] > 0, np.log10(single[numbers[alone]]), 0)
                total = lambda values: np.bincount(doc, values, len(lengths))
                counted = (frequency[numbers] > 0) * int(first)
                # Words without a broadcast count, once per text: occurrences, those that stand alone, pairs they lead.
                rare = np.flatnonzero(frequency[numbers] == 0) if first else np.zeros(0, np.int64)
                lone = alone[frequency[numbers[alone]] == 0]
                leads = follows[frequency[before[follows]] == 0]
                width = len(codes)
                kinds = [doc[rare] * width + numbers[rare], doc[lone] * width + numbers[lone], doc[leads] * width + before[leads]]
                keys, place = np.unique(np.concatenate(kinds), return_inverse=True)
                ends = np.cumsum([len(k) for k in kinds])
                uses = [np.bincount(place[e - len(k) : e], minlength=len(keys)) for k, e in zip(kinds, ends, strict=True)]
                of = keys // width
                own_rows, none = np.arange(len(lengths)), np.zeros(len(keys), np.int64)
                digest = np.array([xxhash.xxh64_intdigest(t.as_py()) for t in batch.column("text").cast(pa.binary())], np.uint64).view(np.int64)
                spare = np.zeros(len(lengths), np.int64)
                frequent_words = total(counted).astype(np.int64)
                values = {
                    "digest": np.r_[digest, digest[of]],
                    "code": np.r_[digest, codes[keys % width].view(np.int64)],
                    "copies": np.r_[spare + int(first), none],
                    "tokens": np.r_[frequent_words, uses[0]],
                    "known": np.r_[frequent_words, none],
                    "alone": np.r_[spare, uses[1]],
                    "leads": np.r_[spare, uses[2]],
                    "base": np.r_[total(counted * np.log10(single[numbers])), np.zeros(len(keys))],
                    "score": np.r_[total(terms), np.zeros(len(keys))],
                }
                ids = batch.column("doc_id").take(pa.array(np.r_[own_rows, of]))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values.values())], ["doc_id", *values])
                if len(words) > 1 << 20:
                    words = _Words(shared.value)

        kinds = "digest long, code long, copies long, tokens long, known long, alone long, leads long, base double, score double"
        return rows.select("doc_id", "text").mapInArrow(partial, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {kinds}")

    found = scored(parts[0], True)
    for part in parts[1:]:
        found = found.unionByName(scored(part, False))
    n = F.coalesce("n", F.lit(0))
    single = F.log10((n + 0.1) / F.lit(space))
    joined = found.join(counts, "code", "left")
    sums = joined.groupBy("doc_id", "digest").agg(
        F.sum("copies").alias("copies"),
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("tokens")).otherwise(F.col("known"))).alias("n_known"),
        F.sum(F.col("base") + F.when(F.col("known") < F.col("tokens"), F.col("tokens") * single).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + F.col("alone") * single - F.col("leads") * F.log10(F.greatest(n, F.lit(1)))).alias("score"),
    )
    each = lambda name: (F.col(name) / F.col("copies")).alias(name)
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id",
        each("n_tokens").cast("long").alias("n_tokens"),
        each("n_known").cast("long").alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        each("base_score"),
        each("score"),
    )
