"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

Fingerprints within ``radius`` differing bits are linked. Cut into ``blocks`` bit
ranges, two such fingerprints agree in at least ``blocks - radius`` of them, so
each fingerprint is sent to one shard per choice of that many blocks and every
link is found in some shard. A shard is searched by a BK-tree. Its task emits one
row per fingerprint, to the smallest one that it reaches there, and never the
pairs themselves; connected components join what the shards found.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.lineage import cut_lineage
from engagekit.operators.graph import connected_components

_SEED = 42
#: For every byte value, its eight bits spread over the eight bytes of one integer.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64).ravel()


def fingerprint(text: str | None, size: int = 4) -> int:
    """The 64-bit SimHash of a text over shingles of ``size`` words; 0 for a text without words.

    A-Z count as lower case, words end at ASCII white space. A bit is set if it
    is set in over half of the shingles' hashes, repeated shingles included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *[end + 1 for end in ends[:-1]]]
    ends = ends[size - 1 :] or ends[-1:]
    hashed = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), 1 << 15):
        part = ends[at : at + (1 << 15)]
        hashes = np.fromiter((hashed(joined[a:b], _SEED) for a, b in zip(starts[at:], part, strict=False)), np.uint64, len(part))
        # Each integer holds eight counters of one byte, which 255 shingles cannot overflow.
        counters = np.add.reduceat(_SPREAD[hashes.view(np.uint8).reshape(-1, 8)], np.arange(0, len(part), 255), axis=0)
        set_bits += counters.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view(np.uint64)[0])


class BKForest:
    """One BK-tree per shard over distinct 64-bit fingerprints, built and searched a level at a time.

    ``shards`` numbers the shard of each fingerprint. A node's children are keyed
    by their Hamming distance to it; a search follows only the edges within
    ``radius`` of the distance between query and node.
    """

    def __init__(self, fingerprints: np.ndarray, shards: np.ndarray):
        self.fingerprints = fingerprints
        self.shards = shards
        below = np.zeros(len(fingerprints), dtype=np.int64)
        waiting, groups = np.arange(len(fingerprints)), shards.astype(np.int64)
        self.roots = np.unique(shards, return_index=True)
        top = True
        while len(waiting):
            _, first, group = np.unique(groups, return_index=True, return_inverse=True)
            node = waiting[first][group]
            if not top:
                below[waiting[first]] = groups[first]
            rest = waiting != node
            waiting, node = waiting[rest], node[rest]
            groups = (node + 1) * 65 + np.bitwise_count(fingerprints[waiting] ^ fingerprints[node])
            top = False
        self.children = np.argsort(below, kind="stable")
        self.edges = below[self.children]

    def links(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, other)`` of positions in one shard at most ``radius`` bits apart."""
        found = []
        shards, roots = self.roots
        node = roots[np.searchsorted(shards, self.shards[queries])]
        while len(queries):
            apart = np.bitwise_count(self.fingerprints[queries] ^ self.fingerprints[node]).astype(np.int64)
            near = (apart <= radius) & (queries != node)
            found.append((queries[near], node[near]))
            edge = (node + 1) * 65
            low = np.searchsorted(self.edges, edge + np.maximum(apart - radius, 1))
            many = np.searchsorted(self.edges, edge + np.minimum(apart + radius, 64), side="right") - low
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            node = self.children[np.repeat(low, many) + step]
            queries = np.repeat(queries, many)
        return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (queries, queries)


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` after joining each ``a`` with its ``b``; every entry points at its set's smallest position."""
    while True:
        x, y = parent[a], parent[b]
        if np.array_equal(x, y):
            return parent
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """``(u, v)`` for every node ``u`` of a shard that reaches a smaller position ``v``; rows come sorted by shard."""

    def solved(table: pa.Table) -> pa.RecordBatch:
        shard, bits, node = (table.column(i).to_numpy() for i in range(3))
        forest = BKForest(bits.view(np.uint64), shard)
        parent = np.arange(len(node))
        for at in range(0, len(node), 4096):
            parent = _join(parent, *forest.links(np.arange(at, min(at + 4096, len(node))), radius))
        own = parent != np.arange(len(node))
        return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[parent[own]])], ["u", "v"])

    open_shard: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = batch.column(0).to_numpy()
        cut = int(np.searchsorted(shard, shard[-1]))
        if cut or (open_shard and open_shard[-1].column(0)[0].as_py() != shard[0]):
            yield solved(pa.Table.from_batches([*open_shard, batch.slice(0, cut)]))
            open_shard = []
        open_shard.append(batch.slice(cut))
    if open_shard:
        yield solved(pa.Table.from_batches(open_shard))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, radius: int = 4, blocks: int = 6
) -> DataFrame:
    """One row per document: ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest id that links reach from the document, its
    own included. Null and empty texts and texts of white space have fingerprint 0
    and are linked like any other. Rows that repeat an id count as one document; a
    row without an id keeps the component of its fingerprint. More ``blocks`` make
    smaller shards, for collections of billions of distinct texts.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), size) for t in texts], dtype=np.uint64).view(np.int64))

    prints = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), hashed(F.col(text)).alias("fingerprint")))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(bounds)]
    signed = [sum(chosen) - (1 << 64) * (sum(chosen) >> 63) for chosen in itertools.combinations(masks, blocks - radius)]
    shard = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))
    links = (
        nodes.select(shard.alias("shard"), "fingerprint", "node")
        .repartition("shard")
        .sortWithinPartitions("shard", "node")
        .mapInArrow(lambda batches: _shard_links(batches, radius), "u long, v long")
    )
    components = connected_components(cut_lineage(links.distinct()))
    label = nodes.join(components, "node", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(label, F.col("fingerprint") == F.col("print"), "left").select("doc_id", "fingerprint", "component_id")
