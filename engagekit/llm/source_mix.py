"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words, and every document a number of
copies to expect of it: more for long documents, which are rare and hold the long
contexts, and so many in all that they fill the target. The whole part of that
number is taken for certain. The fraction is a document's inclusion probability
in a sample: documents are ranked by random odds divided by the odds of their
inclusion, and taken in that order until the words are filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.lineage import cut_lineage, small_side

WORD = r"[^\x20\x09-\x0D]+"

#: Slices of the ranking whose sizes are summed before any document is sorted.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(rows: DataFrame, *within: str, tie: str) -> DataFrame:
    """``rows`` with ``share``: the ``total`` of each group ``within`` divided by ``weight``, none above its ``cap``.

    What a full row cannot take goes to the others by weight. A row without weight gets nothing.
    """
    group = Window.partitionBy(*within)
    filling = group.orderBy(F.try_divide("cap", "weight"), F.col(tie).asc_nulls_last())
    up_to = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # In order of cap per weight, a row is full if an even level over it and all later ones passes its cap.
    before = F.sum("cap").over(up_to) - F.col("cap")
    later = F.sum("weight").over(group) - F.sum("weight").over(up_to) + F.col("weight")
    levels = rows.withColumn("full", (F.col("total") - before) * F.col("weight") >= F.col("cap") * later)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(group), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(group)
    share = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.try_divide(left * F.col("weight"), open_weight)))
    return levels.withColumn("share", share).drop("full")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words divided by weight, none above ``most`` times its source.

    ``sizes`` has one row ``(source, source_size)`` per source. Sources take the
    ``weights`` in turn, in code-point order with a null source last. They are ranked
    together in one task: a table of sources is small whatever the documents hold.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.select(
        "source",
        "source_size",
        F.get(cycle, turn % len(weights)).alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("cap"),
        (F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))).alias("total"),
    )
    return share_out(ranked, tie="source").select("source", "source_size", F.col("share").alias("target"))


def expected_copies(classes: DataFrame, targets: DataFrame, lean: float, most: float) -> DataFrame:
    """``(of, length_class, source_size, target, expected, certain, inclusion, wanted)``, one row per source and length.

    ``classes`` has the ``words`` of each ``(source, length_class)``. ``wanted`` is
    what a source's sample has to hold beside the copies taken for certain.
    """
    rows = classes.join(small_side(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).select(
        "of",
        "length_class",
        "source_size",
        "target",
        "words",
        F.col("target").alias("total"),
        (F.col("words") * F.lit(float(most))).alias("cap"),
        (F.col("words") * F.pow(F.lit(2.0), F.col("length_class") * F.lit(float(lean)))).alias("weight"),
    )
    # Rounded, so that a whole number of copies is not missed by an error of the division.
    expected = F.round(F.try_divide("share", "words"), 9)
    whole_source = (F.col("source_size") > 0) & (F.col("target") >= F.col("source_size") - 1e-6)
    shared = share_out(rows, "of", tie="length_class").withColumn("expected", F.coalesce(expected, whole_source.cast("double")))
    certain = F.floor("expected")
    return shared.select(
        "of",
        "length_class",
        "source_size",
        "target",
        "expected",
        certain.alias("certain"),
        (F.col("expected") - certain).alias("inclusion"),
        (F.col("target") - F.sum(certain * F.col("words")).over(Window.partitionBy("of"))).alias("wanted"),
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: float = 2.0,
    lean: float = 0.25,
    seed: int = 1,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: ``(doc_id, source, size, source_size, target, expected, copies, taken)``.

    Columns of ``docs`` named in ``carried`` come after these; their names must be
    others than the operator's own.

    ``copies`` is how often the mix takes the whole document and ``taken`` the
    words that makes. ``expected`` is the mean of ``copies`` over all seeds, by which
    a weighted statistic of the mix can be divided. It grows by ``2 ** lean`` with each
    doubling of the size, in steps, up to ``most``; no ``lean`` gives all documents of
    a source the same. No document is taken more than ``ceil(most)`` times. One
    last document closes what is left of a source's target, so a source misses it
    by little however long its texts are. The sample depends on ids, texts and
    ``seed`` alone. Null and empty texts have size 0 and are taken once if their
    source is taken whole; rows that repeat an id and a text share one fate.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed)).alias("draw"),
        *carried,
    )
    binary_digits = F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)
    rows = cut_lineage(rows.withColumn("digits", binary_digits))
    classes = cut_lineage(rows.groupBy("source", F.col("digits").alias("length_class")).agg(F.sum("size").alias("words")))
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = cut_lineage(expected_copies(classes, cut_lineage(source_targets(sizes, weights, share, most)), lean, most))
    # Random odds over inclusion odds; x / (1 + x) keeps their order and lies in 0 to 1.
    chance = (F.pmod("draw", F.lit(1 << 40)) + 0.5) / float(1 << 40)
    odds = chance / (1 - chance) / (F.col("inclusion") / (1 - F.col("inclusion")))
    place = F.when(F.col("inclusion") > 0, odds / (1 + odds))
    ranked = (
        rows.join(small_side(plan), F.col("source").eqNullSafe(F.col("of")) & (F.col("digits") == F.col("length_class")))
        .withColumn("place", place)
        .withColumn("slice", F.least(F.floor(F.col("place") * SLICES), F.lit(SLICES - 1)))
    )
    # Sums by slice find the slice in which a source's target fills up; only that slice is sorted.
    slices = ranked.where("inclusion > 0").groupBy("of", "slice", "wanted").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        slices.withColumn("after", F.sum("words").over(running))
        .where("after > wanted")
        .groupBy("of")
        .agg(F.min_by(F.struct("slice", (F.col("after") - F.col("words")).alias("before")), "slice").alias("last"))
        .select(F.col("of").alias("last_of"), F.col("last.slice").alias("last_slice"), F.col("last.before").alias("before"))
    )
    placed = ranked.join(small_side(cut_lineage(last)), F.col("of").eqNullSafe(F.col("last_of")), "left")
    order = Window.partitionBy("of").orderBy("place", "doc_id", "size").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.col("before") + F.sum("size").over(order)
    filled = (
        placed.where("slice = last_slice")
        .select("of", "place", "wanted", "before", reach.alias("reach"))
        .groupBy("of")
        .agg(
            F.max(F.when(F.col("reach") <= F.col("wanted"), F.col("place"))).alias("last_place"),
            (F.max("wanted") - F.coalesce(F.max(F.when(F.col("reach") <= F.col("wanted"), F.col("reach"))), F.max("before"))).alias("gap"),
        )
        .withColumnRenamed("of", "filled_of")
    )
    sampled = (F.col("slice") < F.col("last_slice")) | (
        (F.col("slice") == F.col("last_slice")) & (F.col("place") <= F.coalesce("last_place", F.lit(-1.0)))
    )
    drawn = placed.join(small_side(cut_lineage(filled)), F.col("of").eqNullSafe(F.col("filled_of")), "left").withColumn(
        "sampled", F.coalesce(sampled, F.lit(False))
    )
    closing = (
        drawn.where("inclusion > 0 and not sampled and size > 0")
        .groupBy("of", "gap")
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("miss"), "doc_id", "draw")).alias("best"))
        .where("best.miss < gap")
        .select(F.col("of").alias("closing_of"), F.col("best.doc_id").alias("closing_id"), F.col("best.draw").alias("closing_draw"))
    )
    closes = F.col("doc_id").eqNullSafe(F.col("closing_id")) & (F.col("draw") == F.col("closing_draw"))
    taken = F.col("certain") + (F.col("sampled") | F.coalesce(closes, F.lit(False))).cast("int")
    return (
        drawn.join(small_side(cut_lineage(closing)), F.col("of").eqNullSafe(F.col("closing_of")), "left")
        .select("doc_id", "source", "size", "source_size", "target", "expected", taken.cast("int").alias("copies"), *carried)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "expected", "copies", "taken", *carried)
    )
