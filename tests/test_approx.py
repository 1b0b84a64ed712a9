"""Approximate reports against exact counts and ranks computed over the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from engagekit.plans import activity, interactions
from engagekit.plans.common import events
from engagekit.sources.tables import active_days, day_range, event_day_range


def test_distinct_viewers_within_five_percent(spark, sf001):
    views = events(spark, sf001).where(
        (F.lower("event_name") == "profile_viewed")
        & F.col("profile_id").isNotNull()
        & F.col("target_profile_id").isNotNull()
        & event_day_range("event_ts", interactions.WEEK_START, interactions.WEEK_END)
    )
    exact = views.groupBy("target_profile_id", F.to_date("event_ts").alias("day")).agg(
        F.count_distinct("profile_id").alias("exact")
    )
    est = interactions.approx_distinct_viewers_daily(spark, sf001)
    joined = exact.join(est, ["target_profile_id", "day"], "full").collect()
    assert joined and all(r.exact is not None and r.est_viewers is not None for r in joined)
    assert all(abs(r.est_viewers - r.exact) <= 0.05 * r.exact for r in joined)


def test_daily_actives_within_two_percent(spark, sf001):
    rows = active_days(spark, sf001).where(day_range("ds", activity.SPAN_START, activity.SPAN_END))
    exact = rows.groupBy("ds", F.upper("country").alias("country")).agg(F.count_distinct("profile_id").alias("exact"))
    est = activity.approx_daily_actives_by_country(spark, sf001)
    joined = exact.join(est, [exact["ds"] == est["ds"], exact["country"].eqNullSafe(est["country"])], "full").collect()
    assert joined and all(r.exact is not None and r.est_profiles is not None for r in joined)
    assert all(abs(r.est_profiles - r.exact) <= 0.02 * r.exact for r in joined)
