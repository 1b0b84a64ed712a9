"""Boost purchase and attribution tables: buyers, inbound attention, outbound replies.

The three tables form a chain. The buyer table lists who bought a boost in the
range; the inbound table flags attention those buyers received while a boost
was running; the outbound table flags the buyers' own actions that answer such
boosted attention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import ci_equals, ci_isin, flag
from engagekit.operators.attribution import exposure_flags, interval_spans, response_flags
from engagekit.operators.features import cadence_aggregates, history_before_latest, mean_gap_minutes
from engagekit.plans.common import current_or_build, events, publish, run_key, use_utc
from engagekit.sources.tables import boost_sessions, day_range, event_day_range, midnight_range

DEFAULT_START = "2025-03-24"
DEFAULT_END = "2025-03-30"
BOOST_MINUTES = 60

INBOUND_NAMES = ("profile_viewed", "chat_sent", "tap_sent")
REPLY_NAMES = ("tap_sent", "chat_sent", "profile_blocked")
VIEWED_ME_CLICK = "viewed_me_profile_clicked"

ATTRIBUTION_COLUMNS = (
    "actor_profile_id",
    "target_profile_id",
    "event_name",
    "event_ts",
    "is_boost",
    "is_latest_boost",
)


def boost_purchases(ev: DataFrame) -> DataFrame:
    """Boost purchases: a completed purchase whose feature is ``boost``, ignoring case."""
    return ev.where(ci_equals("event_name", "purchase_completed") & ci_equals("feature", "boost"))


def summarize_purchasers(ev: DataFrame, sessions: DataFrame, start: str, end: str) -> DataFrame:
    """One row per buyer: purchases, cadence in hours, modal tier and platform, session results.

    Purchases are dated by ``ds``; repeated deliveries count separately. Sessions
    count when they start on or after ``start`` and end on or before ``end``;
    the ``_pred`` means hold out the latest one unless it is the only one.
    """
    purchases = boost_purchases(ev.where(day_range("ds", start, end)))
    buyers = (
        purchases.groupBy("profile_id")
        .agg(
            F.mode("app_category", True).alias("app_category"),
            F.mode("os_platform", True).alias("os_platform"),
            F.count(F.lit(1)).alias("n_purchases"),
            *cadence_aggregates("event_ts"),
        )
        .withColumn("n_hr_btw_purch_avg", mean_gap_minutes("profile_id") / 60.0)
    )
    in_range = sessions.where(
        (F.to_date("start_time") >= F.lit(start).cast("date"))
        & (F.to_date("end_time") <= F.lit(end).cast("date"))
    )
    results = history_before_latest(
        in_range,
        "profile_id",
        order=("start_time", "boost_session_id"),
        metrics=("views_count", "taps_count", "chats_count"),
    )
    return buyers.join(results, "profile_id", "left").select(
        "profile_id",
        "app_category",
        "os_platform",
        "n_purchases",
        "n_hr_btw_purch_avg",
        "views_count",
        "taps_count",
        "chats_count",
        "views_count_pred",
        "taps_count_pred",
        "chats_count_pred",
    )


def candidate_range(ts: str, start: str, end: str, whole_end_day: bool) -> F.Column:
    """Attention and reply times: up to ``end`` at midnight, or through all of ``end`` on request."""
    return event_day_range(ts, start, end) if whole_end_day else midnight_range(ts, start, end)


def inbound_attention(
    ev: DataFrame,
    buyers: DataFrame,
    start: str,
    end: str,
    minutes: int = BOOST_MINUTES,
    whole_end_day: bool = False,
) -> DataFrame:
    """Views, chats and taps received by buyers, flagged when inside a boost interval.

    Intervals open at each buyer purchase whose feature is exactly ``boost``,
    dated by its timestamp; candidates run from ``start`` to ``end`` at midnight,
    or to the end of that day with ``whole_end_day``. One row per distinct
    (actor, target, lower-cased name, time).
    """
    buyer_ids = buyers.where(F.col("profile_id").isNotNull()).select("profile_id").distinct()
    triggers = (
        ev.where(
            ci_equals("event_name", "purchase_completed")
            & (F.col("feature") == "boost")
            & event_day_range("event_ts", start, end)
        )
        .join(buyer_ids, "profile_id", "left_semi")
    )
    spans = interval_spans(triggers, "profile_id", "event_ts", minutes)
    candidates = (
        ev.where(ci_isin("event_name", INBOUND_NAMES) & candidate_range("event_ts", start, end, whole_end_day))
        .select(
            F.col("profile_id").alias("actor_profile_id"),
            F.col("target_profile_id"),
            F.lower("event_name").alias("event_name"),
            "event_ts",
        )
        .join(buyer_ids.withColumnRenamed("profile_id", "target_profile_id"), "target_profile_id", "left_semi")
    )
    flagged = exposure_flags(
        candidates,
        spans,
        key="target_profile_id",
        ts="event_ts",
        group_cols=("actor_profile_id", "target_profile_id", "event_name", "event_ts"),
        minutes=minutes,
    )
    return flagged.select(*ATTRIBUTION_COLUMNS)


def outbound_replies(
    ev: DataFrame, buyers: DataFrame, inbound: DataFrame, start: str, end: str, whole_end_day: bool = False
) -> DataFrame:
    """Buyers' own viewed-me clicks, taps, chats and blocks, flagged as boost replies.

    Clicks from the viewed-me list carry their own ``boost`` payload flag and keep
    repeats. Taps, chats and blocks are distinct rows flagged when the inbound
    table holds boosted attention from the same profile at or before them.
    """
    buyer_ids = buyers.where(F.col("profile_id").isNotNull()).select("profile_id").distinct()
    own = ev.where(candidate_range("event_ts", start, end, whole_end_day)).join(buyer_ids, "profile_id", "left_semi")
    clicks = own.where(F.col("event_name") == VIEWED_ME_CLICK).select(
        F.col("profile_id").alias("actor_profile_id"),
        "target_profile_id",
        "event_name",
        "event_ts",
        flag(F.col("boost") == "true").alias("is_boost"),
        F.lit(None).cast("int").alias("is_latest_boost"),
    )
    replies = (
        own.where(F.col("event_name").isin(list(REPLY_NAMES)))
        .select(
            F.col("profile_id").alias("actor_profile_id"),
            "target_profile_id",
            "event_name",
            "event_ts",
        )
        .distinct()
    )
    flagged = response_flags(replies, inbound)
    return clicks.unionByName(flagged.select(*ATTRIBUTION_COLUMNS))


# Jobs: read the sources, build the table, write it and return it read back.


def boost_purchaser_summary(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Build and write the buyer table for ``[start, end]``."""
    use_utc(spark)
    table = summarize_purchasers(events(spark, data_dir), boost_sessions(spark, data_dir), start, end)
    key = run_key("boost_purchaser_summary", data_dir=data_dir, start=start, end=end)
    return publish(spark, data_dir, "boost_purchaser_summary", table, key)


def _last_day(whole_end_day: bool) -> dict:
    """What the last-day option adds to a run key; nothing by default."""
    return {"whole_end_day": True} if whole_end_day else {}


def _buyers(spark, data_dir, start, end) -> DataFrame:
    key = run_key("boost_purchaser_summary", data_dir=data_dir, start=start, end=end)
    return current_or_build(
        spark, data_dir, "boost_purchaser_summary", key,
        lambda: boost_purchaser_summary(spark, data_dir, start, end),
    )


def boost_inbound_attribution(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    minutes: int = BOOST_MINUTES,
    whole_end_day: bool = False,
) -> DataFrame:
    """Build and write the inbound table from the buyer table of the same dates."""
    use_utc(spark)
    buyers = _buyers(spark, data_dir, start, end)
    table = inbound_attention(events(spark, data_dir), buyers, start, end, minutes, whole_end_day)
    key = run_key(
        "boost_inbound_attribution", data_dir=data_dir, start=start, end=end, minutes=minutes, **_last_day(whole_end_day)
    )
    return publish(spark, data_dir, "boost_inbound_attribution", table, key)


def inbound_table(spark, data_dir, start, end, minutes=BOOST_MINUTES, whole_end_day=False) -> DataFrame:
    """The inbound table of these dates, built first unless its current version is that very run's."""
    key = run_key(
        "boost_inbound_attribution", data_dir=data_dir, start=start, end=end, minutes=minutes, **_last_day(whole_end_day)
    )
    return current_or_build(
        spark, data_dir, "boost_inbound_attribution", key,
        lambda: boost_inbound_attribution(spark, data_dir, start, end, minutes, whole_end_day),
    )


def boost_outbound_attribution(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Build and write the outbound table from the buyer and inbound tables of the same dates."""
    use_utc(spark)
    buyers = _buyers(spark, data_dir, start, end)
    inbound = inbound_table(spark, data_dir, start, end, whole_end_day=whole_end_day)
    table = outbound_replies(events(spark, data_dir), buyers, inbound, start, end, whole_end_day)
    key = run_key("boost_outbound_attribution", data_dir=data_dir, start=start, end=end, **_last_day(whole_end_day))
    return publish(spark, data_dir, "boost_outbound_attribution", table, key)


def boost_attribution_chain(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Build buyer, inbound and outbound tables in order and return the outbound rows.

    Each table is written only after the table it reads is committed, and each
    is replaced atomically. A restarted chain skips the tables this run (same
    dates and sources) already committed, so it ends with the same three tables
    as an uninterrupted run.
    """
    use_utc(spark)
    _buyers(spark, data_dir, start, end)
    inbound_table(spark, data_dir, start, end)
    key = run_key("boost_outbound_attribution", data_dir=data_dir, start=start, end=end)
    return current_or_build(
        spark, data_dir, "boost_outbound_attribution", key,
        lambda: boost_outbound_attribution(spark, data_dir, start, end),
    )
