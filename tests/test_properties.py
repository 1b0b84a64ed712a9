"""Properties of the report tables that hold for any input: keys, flags, labels, tags."""

from __future__ import annotations

from pyspark.sql import functions as F
from engagekit.plans import attribution, common


def _unique(df, *keys) -> bool:
    return df.groupBy(*keys).count().where(F.col("count") > 1).isEmpty()


def test_latest_boost_implies_boost_and_both_flags_occur(spark, sf001):
    inbound = attribution.boost_inbound_attribution(spark, sf001)
    assert inbound.where((F.col("is_latest_boost") == 1) & (F.col("is_boost") == 0)).isEmpty()
    assert {r[0] for r in inbound.select("is_boost").distinct().collect()} == {0, 1}


def test_longer_interval_never_clears_a_flag(spark, sf001):
    ev = common.events(spark, sf001)
    buyers = attribution.boost_purchaser_summary(spark, sf001)
    keys = ["actor_profile_id", "target_profile_id", "event_name", "event_ts"]
    short = attribution.inbound_attention(ev, buyers, attribution.DEFAULT_START, attribution.DEFAULT_END, 30)
    long = attribution.inbound_attention(ev, buyers, attribution.DEFAULT_START, attribution.DEFAULT_END, 120)
    lost = short.where(F.col("is_boost") == 1).select(*keys).join(
        long.where(F.col("is_boost") == 1).select(*keys), keys, "left_anti"
    )
    assert lost.isEmpty()
