"""Interaction reports between profiles: attention, funnels, replies, blocks, sessions.

Unless a report says otherwise, events are first deliveries (one row per event
id, from its earliest ingestion day) and names are compared lower-cased. Every
filter applies after that choice, since later copies of an event may differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import ci_isin, minute_diff
from engagekit.operators.asof import earliest_after, latest_before
from engagekit.operators.sequence import gap_sessions
from engagekit.plans.common import current_or_build, delivered_events, events, run_key, use_utc
from engagekit.sources.tables import active_days, day_range, days_around, event_day_range

WEEK_START = "2025-03-24"
WEEK_END = "2025-03-30"
BAND_HOURS = 168
CHAT_NAMES = ("chat_sent", "chat_new_thread")


def first_events(ev: DataFrame, names, cols=("profile_id", "target_profile_id", "event_ts", "event_name")) -> DataFrame:
    """Events of ``delivered_events`` whose lower-cased name is listed, with a lower-cased name."""
    return ev.where(ci_isin("event_name", names)).select(
        "event_id", "ds", *[F.lower(c).alias(c) if c == "event_name" else F.col(c) for c in cols]
    )


def inbound_attention_daily(spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Per profile and day: views, taps, chats and favourites received, and distinct senders."""
    use_utc(spark)
    names = ("profile_viewed", "tap_sent", "chat_sent", "chat_new_thread", "profile_favorited")
    rows = first_events(delivered_events(spark, data_dir), names).where(
        F.col("target_profile_id").isNotNull() & event_day_range("event_ts", start, end)
    )
    n = F.col("event_name")
    return rows.groupBy("target_profile_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.when(n == "profile_viewed", 1)).alias("views"),
        F.count(F.when(n == "tap_sent", 1)).alias("taps"),
        F.count(F.when(n.isin(list(CHAT_NAMES)), 1)).alias("chats"),
        F.count(F.when(n == "profile_favorited", 1)).alias("favorites"),
        F.count_distinct("profile_id").alias("distinct_actors"),
    )


def top_viewed_profiles_daily(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END, k: int = 10
) -> DataFrame:
    """The ``k`` most viewed profiles per day, by distinct viewers, then views, then id.

    ``row_number() <= k`` lets Spark keep only each partition's top rows per
    day before the shuffle, so a busy day does not send all its targets to one task.
    """
    use_utc(spark)
    views = first_events(delivered_events(spark, data_dir), ("profile_viewed",)).where(
        F.col("target_profile_id").isNotNull()
        & F.col("profile_id").isNotNull()
        & (F.col("profile_id") != F.col("target_profile_id"))
        & event_day_range("event_ts", start, end)
    )
    per_target = views.groupBy(F.to_date("event_ts").alias("day"), "target_profile_id").agg(
        F.count_distinct("profile_id").alias("n_viewers"), F.count(F.lit(1)).alias("n_views")
    )
    w = Window.partitionBy("day").orderBy(
        F.col("n_viewers").desc(), F.col("n_views").desc(), F.col("target_profile_id").asc()
    )
    return (
        per_target.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "target_profile_id", "n_viewers", "n_views")
    )


def viewed_me_click_through(spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Per profile and day: viewed-me list opens, profile clicks from it, and boosted clicks."""
    use_utc(spark)
    rows = first_events(
        delivered_events(spark, data_dir),
        ("viewed_me_list_viewed", "viewed_me_profile_clicked"),
        cols=("profile_id", "event_ts", "event_name", "boost"),
    ).where(F.col("profile_id").isNotNull() & event_day_range("event_ts", start, end))
    click = F.col("event_name") == "viewed_me_profile_clicked"
    return rows.groupBy("profile_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.when(F.col("event_name") == "viewed_me_list_viewed", 1)).alias("list_views"),
        F.count(F.when(click, 1)).alias("clicks"),
        F.count(F.when(click & (F.lower("boost") == "true"), 1)).alias("boosted_clicks"),
    )


def conversation_starter_tier_mix(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END
) -> DataFrame:
    """New chat threads by the starter's and the receiver's tier that day, with distinct pairs."""
    use_utc(spark)
    threads = first_events(delivered_events(spark, data_dir), ("chat_new_thread",)).where(
        day_range("ds", start, end) & F.col("profile_id").isNotNull() & F.col("target_profile_id").isNotNull()
    )
    tiers = (
        active_days(spark, data_dir)
        .where(day_range("ds", start, end) & F.col("app_category").isNotNull())
        .groupBy("profile_id", "ds")
        .agg(F.min(F.lower("app_category")).alias("tier"))
    )
    starter = tiers.withColumnRenamed("tier", "starter_tier")
    receiver = tiers.select(F.col("profile_id").alias("target_profile_id"), "ds", F.col("tier").alias("receiver_tier"))
    joined = threads.join(starter, ["profile_id", "ds"], "left").join(receiver, ["target_profile_id", "ds"], "left")
    return joined.groupBy(
        F.coalesce("starter_tier", F.lit("unknown")).alias("starter_tier"),
        F.coalesce("receiver_tier", F.lit("unknown")).alias("receiver_tier"),
    ).agg(
        F.count(F.lit(1)).alias("n_threads"),
        F.count_distinct(
            F.least("profile_id", "target_profile_id"), F.greatest("profile_id", "target_profile_id")
        ).alias("n_pairs"),
    )


ENGAGEMENT_KINDS = {
    "views": ("profile_viewed",),
    "taps": ("tap_sent",),
    "chats": CHAT_NAMES,
    "favorites": ("profile_favorited",),
    "blocks": ("profile_blocked",),
}


def profile_engagement_summary(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END
) -> DataFrame:
    """Per profile: views, taps, chats, favourites and blocks sent and received in the range."""
    use_utc(spark)
    names = [n for group in ENGAGEMENT_KINDS.values() for n in group]
    rows = first_events(delivered_events(spark, data_dir), names).where(event_day_range("event_ts", start, end))
    kind = None
    for label, group in ENGAGEMENT_KINDS.items():
        cond = F.col("event_name").isin(list(group))
        kind = F.when(cond, label) if kind is None else kind.when(cond, label)
    rows = rows.withColumn("kind", kind)
    sent = rows.where(F.col("profile_id").isNotNull()).select("profile_id", F.concat(F.lit("sent_"), "kind").alias("col"))
    received = rows.where(F.col("target_profile_id").isNotNull()).select(
        F.col("target_profile_id").alias("profile_id"), F.concat(F.lit("recv_"), "kind").alias("col")
    )
    cols = [f"{d}_{k}" for d in ("sent", "recv") for k in ENGAGEMENT_KINDS]
    both = sent.unionByName(received)
    return both.groupBy("profile_id").agg(*[F.count(F.when(F.col("col") == c, 1)).alias(c) for c in cols])


def pair_interaction_funnel(spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Per directed pair: first view, tap and chat, deepest stage, and whether they came in order."""
    use_utc(spark)
    names = ("profile_viewed", "tap_sent") + CHAT_NAMES
    rows = first_events(delivered_events(spark, data_dir), names).where(
        F.col("profile_id").isNotNull()
        & F.col("target_profile_id").isNotNull()
        & (F.col("profile_id") != F.col("target_profile_id"))
        & event_day_range("event_ts", start, end)
    )
    n = F.col("event_name")
    firsts = rows.groupBy(F.col("profile_id").alias("actor"), F.col("target_profile_id").alias("target")).agg(
        F.min(F.when(n == "profile_viewed", F.col("event_ts"))).alias("first_view_ts"),
        F.min(F.when(n == "tap_sent", F.col("event_ts"))).alias("first_tap_ts"),
        F.min(F.when(n.isin(list(CHAT_NAMES)), F.col("event_ts"))).alias("first_chat_ts"),
    )
    v, t, c = F.col("first_view_ts"), F.col("first_tap_ts"), F.col("first_chat_ts")

    def le(a, b):
        return a.isNull() | b.isNull() | (a <= b)

    stage = F.when(c.isNotNull(), "chat").when(t.isNotNull(), "tap").otherwise("view")
    return firsts.select(
        "actor", "target", "first_view_ts", "first_tap_ts", "first_chat_ts",
        stage.alias("stage"),
        (le(v, t) & le(t, c) & le(v, c)).cast("int").alias("in_order"),
    )


def _taps_in_range(ev: DataFrame, start: str, end: str) -> DataFrame:
    return first_events(ev, ("tap_sent",), cols=("profile_id", "target_profile_id", "event_ts", "event_name", "app_category")).where(
        F.col("profile_id").isNotNull()
        & F.col("target_profile_id").isNotNull()
        & (F.col("profile_id") != F.col("target_profile_id"))
        & event_day_range("event_ts", start, end)
    )


def mutual_tap_pairs(spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Unordered pairs who tapped each other in the range, with each side's first tap."""
    use_utc(spark)
    taps = _taps_in_range(delivered_events(spark, data_dir), start, end)
    directed = taps.groupBy(F.col("profile_id").alias("a"), F.col("target_profile_id").alias("b")).agg(
        F.min("event_ts").alias("first_ts"), F.count(F.lit(1)).alias("n")
    )
    fwd = directed.where(F.col("a") < F.col("b"))
    back = directed.where(F.col("a") > F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), F.col("first_ts").alias("first_ts_b"), F.col("n").alias("n_b")
    )
    pairs = fwd.join(back, ["a", "b"])
    return pairs.select(
        F.col("a").alias("profile_a"),
        F.col("b").alias("profile_b"),
        F.col("first_ts").alias("first_tap_a"),
        F.col("first_ts_b").alias("first_tap_b"),
        (F.col("n") + F.col("n_b")).alias("n_taps"),
        F.abs(minute_diff(F.col("first_ts"), F.col("first_ts_b"))).cast("bigint").alias("gap_minutes"),
    )


def _directed(a: str, b: str) -> F.Column:
    return F.concat(F.col(a).cast("string"), F.lit(">"), F.col(b).cast("string"))


def tap_replies(spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Every tap in the range: did the tapped profile answer with a tap or chat within 7 days, and how fast."""
    use_utc(spark)
    ev = delivered_events(spark, data_dir)
    taps = _taps_in_range(ev, start, end).withColumn("_pid", F.col("event_id")).withColumn(
        "reply_key", _directed("target_profile_id", "profile_id")
    )
    replies = first_events(ev, ("tap_sent",) + CHAT_NAMES).where(
        days_around("event_ts", start, end, after=BAND_HOURS // 24 + 1)
        & F.col("profile_id").isNotNull() & F.col("target_profile_id").isNotNull()
    ).select(_directed("profile_id", "target_profile_id").alias("reply_key"), "event_ts", F.col("event_id").alias("reply_id"))
    nearest = earliest_after(taps, replies, "reply_key", "event_ts", ["reply_id"], strict=True)
    joined = taps.join(nearest, "_pid", "left")
    in_band = F.col("hit.ts") <= F.col("event_ts") + F.expr(f"INTERVAL {BAND_HOURS} HOURS")
    reply_ts = F.when(in_band, F.col("hit.ts"))
    return joined.select(
        "event_id",
        F.col("profile_id").alias("actor"),
        F.col("target_profile_id").alias("target"),
        F.col("event_ts").alias("tap_ts"),
        F.col("app_category").alias("actor_tier"),
        reply_ts.isNotNull().cast("int").alias("replied"),
        minute_diff(F.col("event_ts"), reply_ts).cast("bigint").alias("reply_minutes"),
    )


CONTACT_KINDS = {"view": ("profile_viewed",), "tap": ("tap_sent",), "chat": CHAT_NAMES}


def block_after_interaction(spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Every block in the range: had the two profiles viewed, tapped or chatted in the 7 days before it."""
    use_utc(spark)
    ev = delivered_events(spark, data_dir)
    blocks = first_events(ev, ("profile_blocked",)).where(
        F.col("profile_id").isNotNull()
        & F.col("target_profile_id").isNotNull()
        & event_day_range("event_ts", start, end)
    )
    pair = F.concat(
        F.least("profile_id", "target_profile_id").cast("string"), F.lit(":"),
        F.greatest("profile_id", "target_profile_id").cast("string"),
    )
    kinds = F.array(*[F.lit(k) for k in CONTACT_KINDS])
    points = blocks.select(
        "event_id", "event_ts", F.explode(kinds).alias("kind"), pair.alias("pair")
    ).withColumn("key", F.concat("pair", F.lit("|"), "kind")).withColumn(
        "_pid", F.concat(F.col("event_id").cast("string"), F.lit("|"), "kind")
    )
    names = [n for group in CONTACT_KINDS.values() for n in group]
    kind_of = None
    for label, group in CONTACT_KINDS.items():
        cond = F.col("event_name").isin(list(group))
        kind_of = F.when(cond, label) if kind_of is None else kind_of.when(cond, label)
    contacts = first_events(ev, names).where(
        days_around("event_ts", start, end, before=BAND_HOURS // 24 + 1)
        & F.col("profile_id").isNotNull() & F.col("target_profile_id").isNotNull()
    ).select(F.concat(pair, F.lit("|"), kind_of).alias("key"), "event_ts", F.col("event_id").alias("contact_id"))
    latest = latest_before(points, contacts, "key", "event_ts", ["contact_id"], strict=False)
    hits = points.join(latest, "_pid", "left").withColumn(
        "_had",
        (F.col("hit.ts") >= F.col("event_ts") - F.expr(f"INTERVAL {BAND_HOURS} HOURS")).cast("int"),
    )
    flags = hits.groupBy("event_id").pivot("kind", list(CONTACT_KINDS)).agg(F.max(F.coalesce("_had", F.lit(0))))
    return blocks.join(flags, "event_id", "left").select(
        "event_id",
        F.col("profile_id").alias("blocker"),
        F.col("target_profile_id").alias("blocked"),
        F.col("event_ts").alias("block_ts"),
        *[F.coalesce(F.col(k), F.lit(0)).cast("int").alias(f"had_{k}") for k in CONTACT_KINDS],
    )


def app_sessions(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END, gap_minutes: int = 30
) -> DataFrame:
    """Each profile's events in the range split into sessions at gaps of more than ``gap_minutes``."""
    use_utc(spark)
    rows = (
        delivered_events(spark, data_dir)
        .where(F.col("profile_id").isNotNull() & event_day_range("event_ts", start, end))
        .select("profile_id", "event_ts", "event_name")
    )
    return gap_sessions(rows, "profile_id", "event_ts", "event_name", gap_minutes)


def approx_distinct_viewers_daily(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct viewers per viewed profile and day from HLL sketches.

    ``lg_config_k=14`` keeps the relative standard error under 1%; most groups
    are small and stay in the sketch's exact sparse modes, so thousands of
    groups cost little memory. Repeated deliveries cannot change a distinct
    count, so no de-duplication pass is needed.
    """
    use_utc(spark)
    views = events(spark, data_dir).where(
        (F.lower("event_name") == "profile_viewed")
        & F.col("profile_id").isNotNull()
        & F.col("target_profile_id").isNotNull()
        & event_day_range("event_ts", start, end)
    )
    sketches = views.groupBy("target_profile_id", F.to_date("event_ts").alias("day")).agg(
        F.hll_sketch_agg("profile_id", lg_config_k).alias("sketch")
    )
    return sketches.select("target_profile_id", "day", F.hll_sketch_estimate("sketch").cast("double").alias("est_viewers"))


def approx_heavy_targets(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Profiles receiving at least ``share`` of all profile views, with their view counts.

    Counts are exact: a grouped count combines map-side, so the shuffle carries
    one row per target and task, which is what a mergeable heavy-hitter sketch
    would carry too. The threshold needs only the grand total, a single number.
    """
    use_utc(spark)
    views = first_events(delivered_events(spark, data_dir), ("profile_viewed",), cols=("target_profile_id",)).where(
        F.col("target_profile_id").isNotNull()
    )
    counts = views.groupBy("target_profile_id").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c")).first()[0] or 0
    return counts.where(F.col("c") >= F.lit(share * total)).select(
        "target_profile_id", F.col("c").cast("double").alias("est_views")
    )


def approx_tap_to_chat_quantiles(
    spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of tap-to-chat lag per funnel outcome.

    ``percentile_approx`` with ``accuracy`` keeps the rank error under
    ``1/accuracy`` of the group size and returns values taken from the data.
    """
    from engagekit.plans.funnel import tap_chat_funnel

    key = run_key("tap_chat_funnel", data_dir=data_dir, start=start, end=end)
    funnel = current_or_build(spark, data_dir, "tap_chat_funnel", key, lambda: tap_chat_funnel(spark, data_dir, start, end))
    lags = funnel.where(F.col("tap_to_chat_mins").isNotNull())
    q = F.percentile_approx("tap_to_chat_mins", [0.5, 0.9], accuracy)
    return lags.groupBy("connection_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "connection_type", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def chat_source_mix(spark: SparkSession, data_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Per day, payload source and type (lower-cased): chats sent, new threads and their senders."""
    use_utc(spark)
    rows = first_events(
        delivered_events(spark, data_dir), CHAT_NAMES, cols=("profile_id", "event_ts", "event_name", "source", "type")
    ).where(event_day_range("event_ts", start, end))
    return rows.groupBy(
        F.to_date("event_ts").alias("day"), F.lower("source").alias("source"), F.lower("type").alias("type")
    ).agg(
        F.count(F.when(F.col("event_name") == "chat_sent", 1)).alias("chats"),
        F.count(F.when(F.col("event_name") == "chat_new_thread", 1)).alias("new_threads"),
        F.count_distinct("profile_id").alias("n_senders"),
    )
