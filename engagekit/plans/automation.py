"""Profiles that behave like scripts or farms and distort attention, funnel and boost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.plans.common import delivered_events, use_utc
from engagekit.sources.tables import active_days


def automated_profile_detection(
    spark: SparkSession, data_dir: str, times_usual: float = 20.0, hours: int = 20, profiles: int = 5
) -> DataFrame:
    """Suspicious profiles with the figures that give them away, and the reasons.

    ``volume``: the busiest day holds over ``times_usual`` times the events of the
    median profile's busiest day. ``no_rest``: events in at least ``hours`` clock
    hours of one day. ``shared_device``: one of its devices was used by at least
    ``profiles`` profiles. Events are first deliveries, dated by their own time.
    """
    use_utc(spark)
    hourly = (
        delivered_events(spark, data_dir)
        .where(F.col("profile_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("profile_id", F.to_date("event_ts").alias("day"), F.hour("event_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    daily = hourly.groupBy("profile_id", "day").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("hours"))
    busiest = (
        daily.groupBy("profile_id")
        .agg(F.sum("n").alias("n_events"), F.max("n").alias("busiest_day"), F.max("hours").alias("most_hours"))
        .checkpoint(eager=True)
    )
    usual = busiest.agg(F.percentile_approx("busiest_day", 0.5)).first()[0] or 0
    used = active_days(spark, data_dir).select("device_id", "profile_id").distinct()
    crowded = used.groupBy("device_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= profiles)
    sharing = used.join(crowded, "device_id").groupBy("profile_id").agg(F.max("n").alias("device_profiles"))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("busiest_day") > times_usual * usual, "volume"),
            F.when(F.col("most_hours") >= hours, "no_rest"),
            F.when(F.col("device_profiles") >= profiles, "shared_device"),
        )
    )
    return busiest.join(sharing, "profile_id", "full").withColumn("reasons", reasons).where(F.size("reasons") > 0)
