"""Graph algorithms over edge DataFrames: components, rank, communities, two-hop reach.

Every algorithm is a loop of joins and aggregations that Spark partitions by
node. Each round's state is cut from its lineage with a reliable checkpoint in
the session's checkpoint folder, so plans stay small however many rounds run
and a lost executor costs at most one round. The driver only sees a few
numbers per round (row counts, a largest change), never node data.

Popular profiles give nodes with a very large degree. No algorithm here groups
all neighbours of one node into one task or emits the neighbour pairs of the
largest nodes; per-node work is an aggregate that Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Distinct undirected edges ``(u, v)`` with ``u < v``; self-loops and NULL ends dropped."""
    e = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    return e.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct()


def both_directions(e: DataFrame) -> DataFrame:
    """Each undirected edge ``(u, v)`` as the two directed rows ``(u, v)`` and ``(v, u)``."""
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's state in the checkpoint folder and drop its lineage."""
    return df.checkpoint(eager=True)


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    d = both_directions(e)
    m = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        d.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    d = both_directions(e).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u").select(F.col("v").alias("x"), "m")
    own = m.select(F.col("u").alias("x"), "m")
    return (
        linked.unionByName(own)
        .where(F.col("x") != F.col("m"))
        .select(F.col("x").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)``: each node of an undirected edge list with the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
    in a number of rounds logarithmic in the graph size rather than its
    diameter. Edges are kept as ``(u, v)`` with ``u > v``; at the fixpoint every
    component is a star around its smallest node.
    """
    e = _cut(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    for _ in range(max_rounds):
        nxt = _cut(_small_star(_large_star(e)))
        changed = nxt.join(e, ["u", "v"], "left_anti").limit(1).count() + e.join(nxt, ["u", "v"], "left_anti").limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    label = e.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return nodes.join(label, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def attention_rank(
    weighted: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 300,
) -> DataFrame:
    """``(node, rank)``: stationary rank over weighted directed edges ``(src, dst, weight)``.

    The rank solves ``rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/W(u) + D/N)``
    where ``W(u)`` is the outgoing weight of ``u`` and ``D`` the rank held by
    nodes without outgoing edges, spread evenly. Power iteration stops when no
    rank changes by more than ``tolerance`` of itself; since each round shrinks
    the error by ``d``, the remaining error is below ``tolerance * d / (1-d)``.
    """
    out_w = weighted.groupBy("src").agg(F.sum("weight").alias("W"))
    links = _cut(
        weighted.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("W")).alias("p"))
    )
    nodes = (
        weighted.select(F.col("src").alias("node"))
        .unionByName(weighted.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    n_nodes, n_dangling = nodes.agg(F.count(F.lit(1)), F.count(F.when(~F.col("has_out"), 1))).first()
    if n_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    rank = _cut(nodes.select("node", "has_out", F.lit(1.0 / n_nodes).alias("rank")))
    dangling = n_dangling / n_nodes
    for _ in range(max_rounds):
        contrib = (
            links.join(rank.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        nxt = _cut(
            rank.join(contrib, "node", "left").select(
                "node",
                "has_out",
                (
                    F.lit((1 - damping) / n_nodes)
                    + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n_nodes))
                ).alias("rank"),
                F.col("rank").alias("prev"),
            )
        )
        change, dangling = nxt.agg(
            F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("prev")),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        rank = nxt.drop("prev")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
    return rank.select("node", "rank")


def label_propagation(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, label)``: community labels by label propagation over undirected edges.

    Every node starts with its own id as label and moves to the label with the
    most votes among its neighbours and itself when that beats its present one
    (Raghavan, Albert and Kumara, Phys. Rev. E 76, 2007); the smaller label wins
    ties. The vote between two nodes weighs one over the product of their
    degrees, so a profile that contacted thousands does not pull them all into
    one community. As that weight is the same both ways, every single move
    raises the total weight inside communities, and the process ends. Only half
    of the nodes, drawn anew by a hash, may move in a round: neighbours that
    move together could swap labels for ever. Raises if labels still change
    after ``max_rounds``. Votes per node are aggregated, not collected, so a
    node with millions of neighbours is no harder than many nodes with few.
    """
    d = both_directions(edges)
    deg = d.groupBy("u").agg((1.0 / F.count(F.lit(1))).alias("w"))
    voters = _cut(d.join(deg.select(F.col("u").alias("v"), "w"), "v"))
    labels = _cut(deg.select(F.col("u").alias("node"), F.col("u").alias("label"), "w"))
    for number in range(max_rounds):
        votes = (
            voters.join(labels.select(F.col("node").alias("v"), "label"), "v")
            .select(F.col("u").alias("node"), "label", "w")
            .unionByName(labels.select("node", "label", "w"))
            .groupBy("node", "label")
            .agg(F.round(F.sum("w"), 9).alias("score"))
        )
        own = labels.select("node", "w", F.col("label").alias("present"))
        ranked = votes.join(own, "node").groupBy("node", "w", "present").agg(
            F.max(F.struct("score", (-F.col("label")).alias("neg"))).alias("best"),
            F.max(F.when(F.col("label") == F.col("present"), F.col("score"))).alias("held"),
        )
        better = F.col("best.score") > F.col("held")
        turn = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 0
        nxt = _cut(
            ranked.select(
                "node", F.when(better & turn, -F.col("best.neg")).otherwise(F.col("present")).alias("label"), "w",
                better.alias("unsettled"),
            )
        )
        labels = nxt.drop("unsettled")
        if nxt.where("unsettled").isEmpty():
            break
    else:
        raise RuntimeError(f"communities did not settle in {max_rounds} rounds")
    return labels.select("node", "label")


HUBS = 20
_DIGIT = 5


def nodes_apart(nodes: DataFrame, bits: int) -> DataFrame:
    """``(mask, apart)``: how many ``nodes`` have a ``mask`` without any bit of this one, for every mask that some have.

    A few bits at a time are replaced by all values that do not overlap them, so
    no mask ever meets all others.
    """
    digits = F.broadcast(nodes.sparkSession.range(1 << _DIGIT).select(F.col("id").cast("int").alias("digit")))
    counts = nodes.groupBy("mask").agg(F.count(F.lit(1)).alias("apart"))
    for low in range(0, bits, _DIGIT):
        own = F.shiftright("mask", low).bitwiseAND((1 << _DIGIT) - 1)
        free = counts.join(digits, own.bitwiseAND(F.col("digit")) == 0)
        moved = F.col("mask") - F.shiftleft(own, low) + F.shiftleft("digit", low)
        counts = free.groupBy(moved.alias("mask")).agg(F.sum("apart").alias("apart"))
    return counts.join(nodes.select("mask").distinct(), "mask", "left_semi")


def two_hop_reach(edges: DataFrame, hubs: int = HUBS) -> DataFrame:
    """``(node, degree, two_hop)`` over undirected edges ``(u, v)``.

    ``two_hop`` counts the nodes at distance exactly two. Most of them are
    reached through a few hubs, so every node carries a mask of the ``hubs``
    largest nodes that it is linked to: two nodes share a hub if their masks
    overlap, and counting nodes per mask tells how many do, without listing
    them (see ``nodes_apart``). Only pairs that share a smaller neighbour and no hub are listed. As
    one of the two always lacks the largest hub, the search starts from those.
    """
    d = _cut(both_directions(edges))
    top = d.groupBy("u").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "u").limit(hubs).collect()
    if not top:
        return d.select(F.col("u").alias("node"), *[F.lit(0).cast("long").alias(c) for c in ("degree", "two_hop")])
    hub = F.lit(0)
    for i, row in enumerate(top):
        hub = F.when(F.col("v") == row.u, 1 << i).otherwise(hub)
    nodes = _cut(d.groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("degree"), F.bit_or(hub).alias("mask")))

    overlap = F.col("mask").bitwiseAND(F.col("other")) != 0
    parts = int(d.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strangers = nodes_apart(nodes, hubs)

    marked = _cut(d.join(nodes.select(F.col("node").alias("u"), "mask"), "u"))
    linked = marked.where("u < v").join(nodes.select(F.col("node").alias("v"), F.col("mask").alias("other")), "v")
    linked = linked.select("u", "v", overlap.alias("shares"))
    ends = F.explode(F.array("u", "v")).alias("node")
    near = linked.where("shares").select(ends).groupBy("node").agg(F.count(F.lit(1)).alias("near"))

    via = marked.where(~F.col("v").isin([row.u for row in top])).repartition(parts, "v")
    lacks = via.where(F.col("mask").bitwiseAND(1) == 0)
    ways = lacks.join(via.select("v", F.col("u").alias("w"), F.col("mask").alias("other")), "v").where(
        ~overlap & ((F.col("other").bitwiseAND(1) != 0) | (F.col("u") < F.col("w")))
    )
    pairs = ways.select(F.least("u", "w").alias("u"), F.greatest("u", "w").alias("v"), F.lit(False).alias("direct"))
    pairs = pairs.unionByName(linked.where("NOT shares").select("u", "v", F.lit(True).alias("direct")))
    apart = pairs.groupBy("u", "v").agg(F.max("direct").alias("direct")).where("NOT direct")
    further = apart.select(ends).groupBy("node").agg(F.count(F.lit(1)).alias("further"))

    # A node with a hub shares it with itself and maybe with some of its neighbours.
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    through_hubs = F.when(F.col("mask") != 0, F.lit(nodes.count()) - known("apart") - 1 - known("near")).otherwise(0)
    found = nodes.join(strangers, "mask", "left").join(near, "node", "left").join(further, "node", "left")
    return found.select("node", "degree", (through_hubs + known("further")).alias("two_hop"))
