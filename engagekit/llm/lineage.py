"""Materialising intermediate results where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there.

    The folder is the one in ``spark.checkpoint.dir``. Only where a session has
    none is one set, next to the SQL warehouse.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "-checkpoints")
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    For materialised tables only: the rows are counted.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def bounded_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows of ``df``, all of them if there are no more, chosen by a hash of ``keys`` alone.

    Every run and every partitioning gives the same rows. The hash is aimed four
    standard deviations below the bound, so keys without many repeats keep to it.
    """
    n, parts = df.count(), 1 << 40
    if n <= rows:
        return df
    wanted = int(parts * max(0.0, rows - 4 * rows**0.5) / n)
    return df.where(F.pmod(F.xxhash64(*keys, F.lit(7)), F.lit(parts)) < wanted)
