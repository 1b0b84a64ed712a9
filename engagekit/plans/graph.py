"""Profile graphs from the event log: reach, components, attention rank and communities.

The interaction graph links two distinct profiles when either tapped or
chatted with the other, on any day. The attention graph weights each directed
pair by how many views, taps, chats and favourites one sent the other, each
event once however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import ci_isin
from engagekit.operators.graph import (
    attention_rank,
    connected_components,
    label_propagation,
    two_hop_reach as reach_counts,
    undirected,
)
from engagekit.plans.common import delivered_events, events, use_utc

CONTACT_NAMES = ("tap_sent", "chat_sent", "chat_new_thread")
ATTENTION_NAMES = ("profile_viewed", "tap_sent", "chat_sent", "chat_new_thread", "profile_favorited")


def contact_edges(ev: DataFrame) -> DataFrame:
    """Undirected ``(u, v)`` edges of profiles that tapped or chatted, ``u < v``."""
    rows = ev.where(ci_isin("event_name", CONTACT_NAMES)).select(
        F.col("profile_id").alias("src"), F.col("target_profile_id").alias("dst")
    )
    return undirected(rows)


def attention_edges(ev: DataFrame) -> DataFrame:
    """Directed ``(src, dst, weight)``: attention events one profile sent another.

    ``ev`` must hold first deliveries (``delivered_events``), so each event weighs once.
    """
    rows = ev.where(
        ci_isin("event_name", ATTENTION_NAMES)
        & F.col("profile_id").isNotNull()
        & F.col("target_profile_id").isNotNull()
        & (F.col("profile_id") != F.col("target_profile_id"))
    ).select(F.col("profile_id").alias("src"), F.col("target_profile_id").alias("dst"))
    return rows.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: distinct tap/chat partners, and profiles exactly two steps away."""
    use_utc(spark)
    counts = reach_counts(contact_edges(events(spark, data_dir)))
    return counts.select(F.col("node").alias("profile_id"), "degree", "two_hop")


def interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: its connected component (smallest member id) and the component's size."""
    use_utc(spark)
    labels = connected_components(contact_edges(events(spark, data_dir)))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("profile_id"), F.col("component").alias("component_id"), "component_size"
    )


def profile_attention_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Stationary rank of every profile in the attention graph (ranks sum to one)."""
    use_utc(spark)
    rank = attention_rank(attention_edges(delivered_events(spark, data_dir)), damping=damping)
    return rank.select(F.col("node").alias("profile_id"), "rank")


def interaction_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile of the tap/chat graph: a community label and the community's size.

    Communities come from label propagation; a community is named by the
    profile id whose label spread through it.
    """
    use_utc(spark)
    labels = label_propagation(contact_edges(events(spark, data_dir)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("profile_id"), F.col("label").alias("community_id"), "community_size"
    )
