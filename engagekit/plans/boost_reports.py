"""Boost reports: session history, repurchase gaps, attention lift, reconciliation,
daily purchases, attributed share, response rate, weekly headline figures, returning
engagers and the lasting effect of a first boost."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import add_minutes, ci_equals, ci_isin, integer_id, minute_diff, parse_payload
from engagekit.operators.features import history_before_latest
from engagekit.operators.matching import match_within
from engagekit.operators.sequence import sequence_number, with_neighbour
from engagekit.plans import attribution
from engagekit.plans.common import delivered_events, events, use_utc
from engagekit.sources.store import TableStore
from engagekit.sources.tables import active_days, boost_sessions, day_range, days_around, event_day_range

WEEK_START = "2025-03-24"
WEEK_END = "2025-03-30"
SPAN_START = "2025-03-03"
SPAN_END = "2025-04-13"
ATTENTION_KINDS = {"profile_viewed": "views", "tap_sent": "taps", "chat_sent": "chats"}


def boost_purchase_events(ev: DataFrame) -> DataFrame:
    """Boost purchases with a known buyer and time, from first deliveries (``delivered_events``)."""
    purchases = attribution.boost_purchases(ev).where(
        F.col("profile_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    return purchases.select("event_id", "ds", "profile_id", "event_ts", "app_category", "os_platform")


def boost_session_history(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END
) -> DataFrame:
    """Per profile: session count, latest start, mean results, and means without the latest session."""
    sessions = boost_sessions(spark, data_dir).where(
        (F.to_date("start_time") >= F.lit(start).cast("date"))
        & (F.to_date("end_time") <= F.lit(end).cast("date"))
    )
    h = history_before_latest(
        sessions,
        "profile_id",
        order=("start_time", "boost_session_id"),
        metrics=("views_count", "taps_count", "chats_count"),
        all_suffix="_avg",
        hist_suffix="_hist",
        extra={"latest_start": F.max("start_time")},
    )
    return h.select(
        "profile_id",
        F.col("n_rows").alias("n_sessions"),
        "latest_start",
        *[F.col(f"{m}_count_avg").alias(f"{m}_avg") for m in ("views", "taps", "chats")],
        *[F.col(f"{m}_count_hist").alias(f"{m}_hist") for m in ("views", "taps", "chats")],
    )


def boost_repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boost purchase in the log: its place in the buyer's sequence and minutes to the next one."""
    use_utc(spark)
    purchases = boost_purchase_events(delivered_events(spark, data_dir))
    numbered = sequence_number(
        purchases,
        ["profile_id"],
        [F.col("event_ts"), F.col("event_id")],
        bucket=F.to_date("event_ts"),
        name="purchase_seq",
    )
    counts = purchases.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n_purchases"))
    nxt = with_neighbour(numbered, ["profile_id"], "purchase_seq", ["event_id", "event_ts"])
    return nxt.join(counts, "profile_id").select(
        "event_id",
        "profile_id",
        F.col("event_ts").alias("purchase_ts"),
        "purchase_seq",
        "n_purchases",
        "next_event_id",
        minute_diff(F.col("event_ts"), F.col("next_event_ts")).cast("bigint").alias("gap_minutes"),
    )


def attention_events(ev: DataFrame) -> DataFrame:
    """Views, taps and chats with an integer target, any date, from first deliveries (``delivered_events``)."""
    rows = ev.where(
        ci_isin("event_name", ATTENTION_KINDS) & F.col("target_profile_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    return rows.select("event_id", "ds", "target_profile_id", "event_ts", F.lower("event_name").alias("event_name"))


def count_in_windows(
    windows: DataFrame,
    points: DataFrame,
    window_key: str,
    point_key: str,
    lo: str,
    hi: str,
    point_ts: str,
    bucket_minutes: int,
    measures: dict,
) -> DataFrame:
    """Aggregate ``measures`` over the points of each window's key inside ``[lo, hi]``.

    An equi-join on (key, time bucket) with the range as a residual: each window
    is copied into the few buckets it overlaps, each point lies in one bucket,
    and a busy key is spread over its buckets. ``windows`` must hold a unique
    ``_wid``; windows with no point get the measures' empty values.
    """
    width = bucket_minutes * 60_000_000

    def b(c):
        return F.floor(F.unix_micros(F.col(c).cast("timestamp")) / F.lit(width))

    w = windows.withColumn("_b", F.explode(F.sequence(b(lo), b(hi))))
    p = points.withColumn("_b", b(point_ts)).withColumnRenamed(point_key, "_pkey")
    cond = (w[window_key] == p["_pkey"]) & (w["_b"] == p["_b"]) & p[point_ts].between(w[lo], w[hi])
    hits = w.join(p, cond).groupBy("_wid").agg(*[m.alias(n) for n, m in measures.items()])
    return windows.join(hits, "_wid", "left")


def boost_attention_lift(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END
) -> DataFrame:
    """Attention a buyer received during each 60-minute boost and in the 60 minutes before it."""
    use_utc(spark)
    ev = delivered_events(spark, data_dir)
    purchases = boost_purchase_events(ev).where(event_day_range("event_ts", start, end))
    windows = purchases.select(
        F.col("event_id").alias("_wid"),
        "profile_id",
        F.col("event_ts").alias("purchase_ts"),
        add_minutes(F.col("event_ts"), -60).alias("_lo"),
        add_minutes(F.col("event_ts"), 60).alias("_hi"),
    )
    att = attention_events(ev).where(days_around("event_ts", start, end, before=1, after=1)).select("target_profile_id", F.col("event_ts").alias("att_ts"), "event_name")
    measures = {}
    for name, label in ATTENTION_KINDS.items():
        kind = F.col("event_name") == name
        measures[f"{label}_during"] = F.count(F.when(kind & (F.col("att_ts") >= F.col("purchase_ts")), 1))
        measures[f"{label}_before"] = F.count(F.when(kind & (F.col("att_ts") < F.col("purchase_ts")), 1))
    counted = count_in_windows(
        windows, att, "profile_id", "target_profile_id", "_lo", "_hi", "att_ts", 60, measures
    )
    cols = [f"{label}_{when}" for when in ("during", "before") for label in ATTENTION_KINDS.values()]
    return counted.select(
        F.col("_wid").alias("event_id"),
        "profile_id",
        "purchase_ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
    )


def boost_session_reconciliation(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Purchases with no session within five minutes, and sessions with no such purchase."""
    use_utc(spark)
    purchases = boost_purchase_events(delivered_events(spark, data_dir))
    sessions = boost_sessions(spark, data_dir).select("boost_session_id", "profile_id", "start_time")
    matches = match_within(purchases.select("event_id", "profile_id", "event_ts"), sessions,
                           "profile_id", "event_ts", "start_time", 5)
    lonely_purchases = (
        purchases.where(event_day_range("event_ts", start, end))
        .join(matches.select("event_id").distinct(), "event_id", "left_anti")
        .select(
            F.lit("purchase_without_session").alias("kind"),
            F.col("event_id").alias("item_id"),
            "profile_id",
            F.col("event_ts").alias("ts"),
        )
    )
    lonely_sessions = (
        sessions.where(event_day_range("start_time", start, end))
        .join(matches.select("boost_session_id").distinct(), "boost_session_id", "left_anti")
        .select(
            F.lit("session_without_purchase").alias("kind"),
            F.col("boost_session_id").alias("item_id"),
            "profile_id",
            F.col("start_time").alias("ts"),
        )
    )
    return lonely_purchases.unionByName(lonely_sessions)


def boost_purchases_daily(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Daily boost purchases and distinct buyers by tier and platform (case folded)."""
    use_utc(spark)
    purchases = (
        attribution.boost_purchases(delivered_events(spark, data_dir))
        .where(F.col("event_ts").isNotNull())
        .select("event_id", "ds", "profile_id", "event_ts", "app_category", "os_platform")
        .where(event_day_range("event_ts", start, end))
    )
    return purchases.groupBy(
        F.to_date("event_ts").alias("day"),
        F.lower("app_category").alias("app_category"),
        F.lower("os_platform").alias("os_platform"),
    ).agg(F.count_distinct("event_id").alias("n_purchases"), F.count_distinct("profile_id").alias("n_buyers"))


def boost_attributed_share(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END
) -> DataFrame:
    """Per buyer: inbound rows, boosted rows, latest-boost rows and the boosted share."""
    inbound = attribution.inbound_table(spark, data_dir, start, end)
    agg = inbound.groupBy("target_profile_id").agg(
        F.count(F.lit(1)).alias("n_inbound"),
        F.count(F.when(F.col("is_boost") == 1, 1)).alias("n_boosted"),
        F.count(F.when(F.col("is_latest_boost") == 1, 1)).alias("n_latest"),
    )
    return agg.withColumn("boosted_share", F.col("n_boosted").cast("double") / F.col("n_inbound"))


def boost_response_rate(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END
) -> DataFrame:
    """Per buyer: profiles that engaged during a boost, and how many of them the buyer answered."""
    inbound = attribution.inbound_table(spark, data_dir, start, end)
    key = attribution.run_key("boost_outbound_attribution", data_dir=data_dir, start=start, end=end)
    outbound = attribution.current_or_build(
        spark, data_dir, "boost_outbound_attribution", key,
        lambda: attribution.boost_outbound_attribution(spark, data_dir, start, end),
    )
    boosted = inbound.where(F.col("is_boost") == 1)
    buyers = boosted.select(F.col("target_profile_id").alias("profile_id")).distinct()
    actors = boosted.where(F.col("actor_profile_id").isNotNull()).select(
        F.col("target_profile_id").alias("profile_id"), F.col("actor_profile_id").alias("other")
    ).distinct()
    answered = (
        outbound.where((F.col("is_boost") == 1) & F.col("event_name").isin(list(attribution.REPLY_NAMES)))
        .select(F.col("actor_profile_id").alias("profile_id"), F.col("target_profile_id").alias("other"))
        .distinct()
    )
    per_buyer = actors.join(answered.withColumn("_answered", F.lit(1)), ["profile_id", "other"], "left").groupBy(
        "profile_id"
    ).agg(F.count(F.lit(1)).alias("n_boost_actors"), F.count("_answered").alias("n_answered"))
    out = buyers.join(per_buyer, "profile_id", "left").select(
        "profile_id",
        F.coalesce("n_boost_actors", F.lit(0)).alias("n_boost_actors"),
        F.coalesce("n_answered", F.lit(0)).alias("n_answered"),
    )
    return out.withColumn(
        "answer_rate",
        F.when(F.col("n_boost_actors") > 0, F.col("n_answered").cast("double") / F.col("n_boost_actors")),
    )


def boost_revenue_by_sku(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Per day and sku: boost purchases, buyers, revenue and the attention the boosts earned.

    Purchases are first deliveries of boost purchases dated by their own time.
    ``revenue`` sums ``price_micros`` (integer text only) in currency units;
    ``views``, ``taps`` and ``chats`` count attention the buyer received in
    the 60 minutes from each purchase, summed over the day's purchases.
    """
    use_utc(spark)
    from engagekit.plans.event_logs import event_log_daily_upsert

    raw = event_log_daily_upsert(spark, data_dir).withColumn("_p", parse_payload("params"))
    purchases = raw.where(
        ci_equals("event_name", "purchase_completed")
        & ci_equals(F.col("_p.feature"), "boost")
        & event_day_range("timestamp", start, end)
    )
    windows = purchases.select(
        F.col("event_id").alias("_wid"),
        "profile_id",
        F.col("timestamp").alias("purchase_ts"),
        add_minutes(F.col("timestamp"), 60).alias("_hi"),
        F.col("_p.sku").alias("sku"),
        integer_id(F.col("_p.price_micros")).alias("price_micros"),
    )
    near = days_around("event_ts", start, end, before=1, after=1)
    att = attention_events(delivered_events(spark, data_dir)).where(near).select(
        "target_profile_id", F.col("event_ts").alias("att_ts"), "event_name"
    )
    measures = {
        label: F.count(F.when(F.col("event_name") == name, 1)) for name, label in ATTENTION_KINDS.items()
    }
    counted = count_in_windows(
        windows, att, "profile_id", "target_profile_id", "purchase_ts", "_hi", "att_ts", 60, measures
    )
    return counted.groupBy(F.to_date("purchase_ts").alias("day"), "sku").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("profile_id").alias("n_buyers"),
        (F.sum("price_micros") / F.lit(1_000_000.0)).alias("revenue"),
        *[F.sum(F.coalesce(label, F.lit(0))).cast("bigint").alias(label) for label in ATTENTION_KINDS.values()],
    )


def boost_engager_return(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END, days: int = 7
) -> DataFrame:
    """Profiles that viewed, tapped or chatted a boosted buyer: when they were next active, and if within ``days``.

    Activity on the day of the first engagement is no return. Profiles that
    never show up again stay, with ``returned`` 0.
    """
    use_utc(spark)
    boosted = attribution.inbound_table(spark, data_dir, start, end).where(
        (F.col("is_boost") == 1) & (F.col("actor_profile_id") != F.col("target_profile_id"))
    )
    engagers = boosted.groupBy(F.col("actor_profile_id").alias("profile_id")).agg(
        F.min("event_ts").alias("first_engaged_ts"), F.count_distinct("target_profile_id").alias("n_buyers")
    )
    first_day = F.to_date("first_engaged_ts")
    later = (
        active_days(spark, data_dir)
        .where(F.col("ds") > F.lit(start).cast("date"))
        .select("profile_id", "ds")
        .join(engagers, "profile_id")
        .where(F.col("ds") > first_day)
        .groupBy("profile_id")
        .agg(F.min("ds").alias("next_active_ds"))
    )
    back = F.col("next_active_ds") <= F.date_add(first_day, days)
    return engagers.join(later, "profile_id", "left").select(
        "profile_id", "first_engaged_ts", "n_buyers", "next_active_ds", F.when(back, 1).otherwise(0).alias("returned")
    )


def boost_weekly_scorecard(
    spark: SparkSession, data_dir: str, first: str = SPAN_START, last: str = SPAN_END
) -> DataFrame:
    """One row of boost headline figures per week from ``first`` (a Monday) to ``last``.

    Each week runs the attribution chain on its own, its last day included, and
    replaces only its own partition of the three ``weekly_*`` tables.
    """
    use_utc(spark)
    store = TableStore.for_dataset(spark, data_dir)
    ev, sessions = events(spark, data_dir), boost_sessions(spark, data_dir)

    def written(rows: DataFrame, name: str, week: str) -> DataFrame:
        tagged = rows.withColumn("week_start", F.lit(week).cast("date"))
        path = store.write_partitions(tagged, name, "week_start", partitions=[week])
        return tagged.limit(0) if path is None else spark.read.schema(tagged.schema).parquet(path)

    figures = []
    monday = date.fromisoformat(first)
    while monday <= date.fromisoformat(last):
        week, sunday = str(monday), str(monday + timedelta(days=6))
        buyers = written(attribution.summarize_purchasers(ev, sessions, week, sunday), "weekly_boost_purchasers", week)
        inbound = written(
            attribution.inbound_attention(ev, buyers, week, sunday, whole_end_day=True), "weekly_boost_inbound", week
        )
        outbound = written(
            attribution.outbound_replies(ev, buyers, inbound, week, sunday, whole_end_day=True),
            "weekly_boost_outbound", week,
        )
        known = F.col("profile_id").isNotNull()
        counted = [
            buyers.agg(
                F.count("profile_id").alias("n_buyers"),
                F.count(F.when(known & (F.col("n_purchases") > 1), 1)).alias("n_repeat_buyers"),
                F.sum("n_purchases").alias("n_purchases"),
            )
        ]
        for kind, rows in (("inbound", inbound), ("outbound", outbound)):
            boosted = F.count(F.when(F.col("is_boost") == 1, 1))
            counted.append(rows.agg(F.count(F.lit(1)).alias(f"n_{kind}"), boosted.alias(f"n_{kind}_boosted")))
        figures += [c.withColumn("week_start", F.lit(week).cast("date")) for c in counted]
        monday += timedelta(days=7)
    names = ("n_buyers", "n_repeat_buyers", "n_purchases", "n_inbound", "n_inbound_boosted", "n_outbound", "n_outbound_boosted")
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    weeks = every.groupBy("week_start").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    share = F.when(F.col("n_inbound") > 0, F.col("n_inbound_boosted") / F.col("n_inbound"))
    return weeks.withColumn("boosted_share", share)


def boost_after_effect(
    spark: SparkSession, data_dir: str, start: str = "2025-03-10", end: str = "2025-04-06", days: int = 7
) -> DataFrame:
    """Attention gained from the ``days`` before a first boost to the ``days`` after it, against profiles that never boosted.

    Controls share the buyer's country and tier on the day of the boost. Their
    change is summed once per day, country and tier, so no buyer is ever paired
    with its controls.
    """
    use_utc(spark)
    ev = delivered_events(spark, data_dir)
    buyers = (
        boost_purchase_events(ev)
        .groupBy("profile_id")
        .agg(F.to_date(F.min("event_ts")).alias("boost_day"))
        .checkpoint(eager=True)
    )
    received = (
        ev.where(
            ci_isin("event_name", ATTENTION_KINDS)
            & F.col("target_profile_id").isNotNull()
            & days_around("event_ts", start, end, before=days, after=days)
        )
        .groupBy(F.col("target_profile_id").alias("profile_id"), F.to_date("event_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Each day's attention counts for the boost days up to a week before it and against those after it.
    offsets = F.array(*[F.lit(n) for n in range(-days, days + 1) if n])
    change = (
        received.withColumn("offset", F.explode(offsets))
        .select("profile_id", F.date_sub("day", F.col("offset")).alias("ds"), (F.signum("offset") * F.col("n")).alias("n"))
        .where(day_range("ds", start, end))
        .groupBy("profile_id", "ds")
        .agg(F.sum("n").cast("long").alias("change"))
    )
    traits = (
        active_days(spark, data_dir)
        .where(day_range("ds", start, end))
        .groupBy("profile_id", "ds")
        .agg(F.min(F.upper("country")).alias("country"), F.min(F.lower("app_category")).alias("tier"))
    )
    controls = (
        traits.join(buyers, "profile_id", "left_anti")
        .join(change, ["profile_id", "ds"], "left")
        .groupBy("ds", "country", "tier")
        .agg(F.count(F.lit(1)).alias("n_controls"), F.avg(F.coalesce("change", F.lit(0))).alias("control_change"))
    )
    boosted = buyers.where(day_range("boost_day", start, end)).withColumnRenamed("boost_day", "ds")
    return (
        boosted.join(traits, ["profile_id", "ds"], "left")
        .join(change, ["profile_id", "ds"], "left")
        .join(controls, ["ds", "country", "tier"], "left")
        .select(
            "profile_id",
            F.col("ds").alias("boost_day"),
            F.coalesce("change", F.lit(0)).cast("long").alias("change"),
            F.coalesce("n_controls", F.lit(0)).cast("long").alias("n_controls"),
            "control_change",
            (F.coalesce("change", F.lit(0)) - F.col("control_change")).alias("lift"),
        )
    )
