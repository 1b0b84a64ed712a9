"""How far the sources of each language differ in their words, and by which words.

Every source of a language gives each common term a price: its share there, in
thousand millionths, after adding two to all counts. Two sources differ by the
squared difference of their prices over the sum, added up over all terms.

That sum needs no pass over pairs of sources for every term. Terms with equal
counts have equal prices, so it is enough to know how many terms have count a in
one source and count b in the other. With one indicator column per source and
count level, the matrix of terms times its own transpose holds these joint
tables for all pairs of sources at once. It is computed in blocks of terms with
similar counts, which share few levels.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.lineage import cut_lineage
from engagekit.llm.text_batches import text_slices

#: Prices are whole numbers of this unit's parts.
UNIT = 1_000_000_000
#: Letters in lower case; every other ASCII character parts terms, all further characters belong to them.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Indicator columns that one product takes on either side.
_COLUMNS = 1024


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of every term and the documents that hold it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flushed() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, held) in found.items():
                columns = [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(list(n), pa.binary()).cast(pa.string())]
                counts = [pa.array(n.values(), pa.int64()), pa.array([held[term] for term in n], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + counts, ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in text_slices(batches, 4 << 20):
            for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text")), strict=True):
                terms = text.as_py().encode().translate(_LETTERS).split()
                n, held = found[lang.as_py(), source.as_py()]
                n.update(terms)
                held.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > 500_000:
                yield from flushed()
        yield from flushed()

    parts = docs.mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def prices(counts: np.ndarray, size: int, terms: int) -> np.ndarray:
    """The price of every count in a group of ``size`` occurrences, in whole numbers of any length."""
    return np.array([1 + UNIT * (n + 2) // (size + 2 * terms) for n in counts.tolist()], np.int64)


def joint_divergences(counts: np.ndarray, sizes: list[int], terms: int) -> np.ndarray:
    """What the rows of ``counts`` (term by source) add to the divergence of every pair of sources."""
    columns = [np.unique(counts[:, g], return_inverse=True) for g in range(counts.shape[1])]
    widths = np.array([len(levels) for levels, _ in columns])
    if widths.sum() > _COLUMNS and len(counts) > 1:
        half = len(counts) // 2
        return joint_divergences(counts[:half], sizes, terms) + joint_divergences(counts[half:], sizes, terms)
    part = np.cumsum(widths) // _COLUMNS
    blocks = []
    for own in (np.flatnonzero(part == p) for p in np.unique(part)):
        starts = np.cumsum(widths[own]) - widths[own]
        marks = np.zeros((len(counts), widths[own].sum()), np.float32)
        for g, start in zip(own, starts, strict=True):
            marks[np.arange(len(counts)), start + columns[g][1]] = 1
        blocks.append((own, starts, marks, np.concatenate([prices(columns[g][0], sizes[g], terms) for g in own])))
    total = np.zeros((len(widths), len(widths)), np.int64)
    for rows, row_starts, left, p in blocks:
        for across, starts, right, q in blocks:
            # Whole numbers below 2**24, which these products hold exactly.
            together = (left.T @ right).astype(np.int64)
            apart = p[:, None] - q[None, :]
            worth = together * (apart * apart // (p[:, None] + q[None, :]))
            total[np.ix_(rows, across)] = np.add.reduceat(np.add.reduceat(worth, row_starts, axis=0), starts, axis=1)
    return total


def _price(n: str, size: str) -> Column:
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * cast({n} + 2 as decimal(19, 0))) div cast({size} + 2 * terms as decimal(20, 0))")


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Rows of part ``pair`` name each other source of the language and how far the
    two are apart. Rows of part ``term`` name the ``top`` terms that are most
    over-represented against the language as a whole, and what each adds to the
    divergence from it. Terms are runs of letters with A-Z in lower case; those
    in at least ``least`` documents of a language count. A null text, language
    or source is an empty one; a source without terms differs by the added
    counts alone, and a language without common terms has divergences of 0.

    The table of sources is held by every worker and a matrix of all pairs of
    one language's sources by every task, as large as that part of the result.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    groups = rows.select("lang", "source").distinct()
    counts = term_counts(rows)
    kept = cut_lineage(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= least)
        .drop("docs")
    )
    single = kept.select("lang", "term", "all", F.inline("counts"))
    sizes = single.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("lang_size"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    known = cut_lineage(
        groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").select("lang", "source", zero("size"), zero("terms"), zero("lang_size"))
    )
    places: dict[str, dict[str, tuple[int, int]]] = defaultdict(dict)
    terms_of: dict[str, int] = {}
    for row in known.orderBy("lang", "source").toLocalIterator():
        places[row.lang][row.source] = len(places[row.lang]), row["size"]
        terms_of[row.lang] = row.terms
    shared = docs.sparkSession.sparkContext.broadcast((dict(places), terms_of))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, terms_of = shared.value
        current, total = None, None

        def finished() -> pa.RecordBatch:
            names = list(places[current])
            n = len(names)
            own, other = np.repeat(np.arange(n), n), np.tile(np.arange(n), n)
            columns = [pa.array([current] * n * n), pa.array(names).take(pa.array(own)), pa.array(names).take(pa.array(other)), pa.array(total.ravel())]
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                slice_ = defaultdict(list)
                for lang, held in zip(batch.column("lang").slice(start, 2048).to_pylist(), batch.column("counts").slice(start, 2048).to_pylist(), strict=True):
                    slice_[lang].append(held)
                for lang, terms in slice_.items():
                    own = places[lang]
                    if lang != current:
                        if current is not None:
                            yield finished()
                        current, total = lang, np.zeros((len(own), len(own)), np.int64)
                    matrix = np.zeros((len(terms), len(own)), np.int64)
                    for i, held in enumerate(terms):
                        for entry in held:
                            matrix[i, own[entry["source"]][0]] = entry["n"]
                    total += joint_divergences(matrix, [size for _, size in own.values()], terms_of[lang])
        if current is not None:
            yield finished()

    # Terms with similar counts lie together, so a block has few levels.
    near = kept.repartitionByRange("lang", "all").sortWithinPartitions("lang", "all").select("lang", "counts")
    values = near.mapInArrow(compared, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = known.select("lang", "source").join(known.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(values, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", zero("value"))
    priced = single.join(known, ["lang", "source"]).withColumn("p", _price("n", "size")).withColumn("q", _price("all", "lang_size"))
    over = priced.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(over.withColumn("rank", place).where(F.col("rank") <= top))
