"""Nearest-in-time lookups between two feeds of the same key, exact under skew.

For every point, find the earliest target strictly after it (or the latest at
or before it) within the same key. Points and targets are unioned and scanned
in time order per (key, day); what a day cannot answer is carried in from the
other days through a per-(key, day) summary with one row per day. A key with a
third of all rows is therefore spread over as many tasks as it has days, and
no point is ever paired with every target of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def _prepare(points: DataFrame, targets: DataFrame, key: str, ts: str, payload: list[str]) -> DataFrame:
    p = points.select(
        F.col("_pid"), F.col(key).alias("_k"), F.col(ts).alias("_t"), F.lit(0).alias("_kind"),
        *[F.lit(None).cast(targets.schema[c].dataType).alias(c) for c in payload],
    )
    t = targets.select(
        F.lit(None).cast(points.schema["_pid"].dataType).alias("_pid"), F.col(key).alias("_k"), F.col(ts).alias("_t"),
        F.lit(1).alias("_kind"), *payload,
    )
    u = p.unionByName(t).withColumn("_day", F.to_date("_t")).withColumn("_us", _micros(F.col("_t")))
    return u


def earliest_after(
    points: DataFrame,
    targets: DataFrame,
    key: str,
    ts: str,
    payload: list[str],
    strict: bool = True,
) -> DataFrame:
    """For each row of ``points`` (which must carry a unique ``_pid``), the earliest
    target of the same key after its time (``>`` if ``strict``, else ``>=``).

    Returns ``_pid`` and ``hit`` = struct(``ts`` of the target, *payload) or NULL;
    ties on time go to the smallest payload.
    """
    u = _prepare(points.where(F.col(key).isNotNull() & F.col(ts).isNotNull()),
                 targets.where(F.col(key).isNotNull() & F.col(ts).isNotNull()), key, ts, payload)
    hit = F.when(F.col("_kind") == 1, F.struct(F.col("_t").alias("ts"), *[F.col(c) for c in payload]))
    u = u.withColumn("_hit", hit)
    lo = 1 if strict else 0
    # Latest first, so that the frame only ever grows and each row is visited once.
    within = Window.partitionBy("_k", "_day").orderBy(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, -lo)
    per_day = u.groupBy("_k", "_day").agg(F.min("_hit").alias("_dmin"))
    later = Window.partitionBy("_k").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("_k", "_day", F.min("_dmin").over(later).alias("_carry"))
    scanned = (
        u.join(carry, ["_k", "_day"])
        .withColumn("_in_day", F.min("_hit").over(within))
        .where(F.col("_kind") == 0)
    )
    return scanned.select("_pid", F.coalesce("_in_day", "_carry").alias("hit"))


def latest_before(
    points: DataFrame,
    targets: DataFrame,
    key: str,
    ts: str,
    payload: list[str],
    strict: bool = False,
) -> DataFrame:
    """For each point (unique ``_pid``), the latest target of the same key at or
    before its time (``<`` if ``strict``). Returns ``_pid`` and ``hit`` = struct(ts, *payload).
    """
    u = _prepare(points.where(F.col(key).isNotNull() & F.col(ts).isNotNull()),
                 targets.where(F.col(key).isNotNull() & F.col(ts).isNotNull()), key, ts, payload)
    hit = F.when(F.col("_kind") == 1, F.struct(F.col("_t").alias("ts"), *[F.col(c) for c in payload]))
    u = u.withColumn("_hit", hit)
    hi = -1 if strict else 0
    within = Window.partitionBy("_k", "_day").orderBy("_us").rangeBetween(Window.unboundedPreceding, hi)
    per_day = u.groupBy("_k", "_day").agg(F.max("_hit").alias("_dmax"))
    earlier = Window.partitionBy("_k").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("_k", "_day", F.max("_dmax").over(earlier).alias("_carry"))
    scanned = (
        u.join(carry, ["_k", "_day"])
        .withColumn("_in_day", F.max("_hit").over(within))
        .where(F.col("_kind") == 0)
    )
    return scanned.select("_pid", F.coalesce("_in_day", "_carry").alias("hit"))
