"""Nearest neighbours by a hash-prefix forest.

Vectors are dealt to blocks of bounded size. A block keeps, for each of its
trees, the sorted array of its vectors' hash strings: the signs of their
projections on random directions. A query descends every tree to the vectors
that share the longest prefix with it, then ascends all trees together, one bit
at a time, until they offer enough candidates. The nearest of all blocks are
merged. Queries come in slices, so a task holds one block and one slice whatever
the sizes of both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 32


class PrefixForest:
    """Sorted arrays of hash strings over the rows of ``vectors``, one per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 5):
        self.vectors = vectors
        self.center = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], _BITS))
        hashes = [self._hash(vectors, tree) for tree in range(trees)]
        self.order = [np.argsort(h, kind="stable") for h in hashes]
        self.sorted = [h[o] for h, o in zip(hashes, self.order, strict=True)]

    def _hash(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        signs = (vectors - self.center) @ self.planes[tree] > 0
        return signs @ (1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, own: list[np.ndarray], least: int, distinct: int) -> list[np.ndarray]:
        """Per query the rows that share its longest prefixes, without its ``own`` ones.

        They are at least ``least`` counted over all trees and at least ``distinct``
        different rows, or else every other row.
        """
        hashes = [self._hash(queries, tree) for tree in range(len(self.order))]
        low = np.zeros((len(self.order), len(queries)), dtype=np.int64)
        high, open_ = low.copy(), np.ones(len(queries), dtype=bool)
        out = [np.empty(0, dtype=np.int64)] * len(queries)
        # A query's own rows are in reach of every tree, so they must not count towards what the trees offer.
        wanted = least + len(self.order) * np.array([len(rows) for rows in own], dtype=np.int64)
        for cut in range(_BITS + 1):
            for tree, keys in enumerate(self.sorted):
                first = hashes[tree][open_] >> cut << cut
                low[tree, open_] = np.searchsorted(keys, first)
                high[tree, open_] = np.searchsorted(keys, first + (1 << cut))
            for query in np.flatnonzero(open_ & (((high - low).sum(axis=0) >= wanted) | (cut == _BITS))):
                near = np.zeros(len(self.vectors), dtype=bool)
                for tree, order in enumerate(self.order):
                    near[order[low[tree, query] : high[tree, query]]] = True
                near[own[query]] = False
                out[query] = np.flatnonzero(near)
                open_[query] = len(out[query]) < distinct
            if not open_.any():
                break
        return out


def usable_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``(vec_id, vector)`` of the rows whose vector is finite, whole and not zero."""
    vector = F.col(embedding).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(vec_id).alias("vec_id"), vector.alias("vector")).where(
        sound & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    k: int = 10,
    trees: int = 48,
    offered: float = 1.5,
    block_rows: int = 8192,
    slice_rows: int = 2048,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` found nearest to each query.

    ``score`` is the Euclidean distance in double precision; equal distances go
    to the smaller id. A row is no neighbour of the query with its own id. Vectors
    that are null, empty or zero or hold a null or non-finite number take no part,
    and only vectors of the same length are compared. ``offered`` is the number of
    candidates, counted over all trees, as a multiple of a block's rows: more of
    them raise the recall, which does not depend on the number of blocks. Every
    block offers at least ``10 * k`` different rows, or all that it has.
    """
    data = usable_vectors(vectors, vec_id, embedding)
    asked = usable_vectors(queries, vec_id, embedding)
    blocks = -(-max(1, data.count()) // block_rows)
    slices = -(-max(1, asked.count()) // slice_rows)
    width = F.size("vector").alias("width")
    part = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = data.select("vec_id", "vector", width, part(blocks, 1).alias("block")).withColumn("slice", every(slices))
    sought = asked.select("vec_id", "vector", width, part(slices, 2).alias("slice")).withColumn("block", every(blocks))

    def searched(block: pa.Table, queried: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not block.num_rows or not queried.num_rows:
            return none
        ids, query_ids = block["vec_id"].to_numpy(), queried["vec_id"].to_numpy()
        x, q = (t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (block, queried))
        by_id = np.argsort(ids, kind="stable")
        first, last = (np.searchsorted(ids, query_ids, side, sorter=by_id) for side in ("left", "right"))
        own = [by_id[a:b] for a, b in zip(first, last, strict=True)]
        found = PrefixForest(x, trees).candidates(q, own, int(offered * len(x)), 10 * k)
        out = []
        for query, near in enumerate(found):
            apart = np.sqrt(((x[near] - q[query]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], apart))[:k]
            out.append((np.full(len(best), query_ids[query]), ids[near][best], apart[best]))
        return pa.table(dict(zip(none.column_names, map(np.concatenate, zip(*out, strict=True)), strict=True)))

    keys = ["width", "block", "slice"]
    pairs = held.groupBy(*keys).cogroup(sought.groupBy(*keys)).applyInArrow(searched, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
