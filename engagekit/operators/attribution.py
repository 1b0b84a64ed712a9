"""Attribution of events to time intervals and of replies to earlier attention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import add_minutes, flag


def _bucket(ts, width_minutes: int):
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(width_minutes * 60_000_000))


def interval_spans(triggers: DataFrame, key: str, ts: str, minutes: int) -> DataFrame:
    """Closed intervals ``[ts, ts + minutes]`` per key, with the latest-start flag.

    ``is_latest_span`` is 1 for intervals that start last among their key's
    intervals when the key has more than one; repeated triggers give repeated
    intervals.
    """
    spans = triggers.select(
        F.col(key).alias("span_key"),
        F.col(ts).alias("span_start"),
        add_minutes(F.col(ts), minutes).alias("span_end"),
    )
    per_key = spans.groupBy("span_key").agg(
        F.max("span_start").alias("_latest"), F.count(F.lit(1)).alias("_n")
    )
    return spans.join(per_key, "span_key").select(
        "span_key",
        "span_start",
        "span_end",
        flag((F.col("span_start") == F.col("_latest")) & (F.col("_n") > 1)).alias("is_latest_span"),
    )


def exposure_flags(
    points: DataFrame,
    spans: DataFrame,
    key: str,
    ts: str,
    group_cols: Sequence[str],
    minutes: int,
    boost_col: str = "is_boost",
    latest_col: str | None = "is_latest_boost",
) -> DataFrame:
    """Group ``points`` by ``group_cols`` and flag those inside a span of their key.

    The range join is an equi-join on (key, time bucket) with the closed range as
    a residual condition. Buckets are as wide as a span, so each span is copied
    into at most two buckets and a popular key's points spread over many join
    partitions instead of meeting every span of the key.
    """
    width = max(int(minutes), 1)
    span_b = spans.withColumn(
        "_b",
        F.explode(F.sequence(_bucket(F.col("span_start"), width), _bucket(F.col("span_end"), width))),
    )
    pts = points.withColumn("_b", _bucket(F.col(ts), width))
    cond = (
        (pts[key] == span_b["span_key"])
        & (pts["_b"] == span_b["_b"])
        & pts[ts].between(span_b["span_start"], span_b["span_end"])
    )
    joined = pts.join(span_b, cond, "left")
    aggs = [F.max(flag(F.col("span_key").isNotNull())).alias(boost_col)]
    if latest_col:
        aggs.append(F.max(F.coalesce(F.col("is_latest_span"), F.lit(0))).cast("int").alias(latest_col))
    return joined.groupBy(*[pts[c] for c in group_cols]).agg(*aggs)


def response_flags(
    responses: DataFrame,
    stimuli: DataFrame,
    actor: str = "actor_profile_id",
    target: str = "target_profile_id",
    ts: str = "event_ts",
) -> DataFrame:
    """Flag B -> A responses made at or after a boosted A -> B stimulus.

    ``is_boost`` is 1 when the stimuli hold a boosted row in the opposite
    direction at or before the response, with no expiry; ``is_latest_boost`` the
    same for rows flagged latest. The stimuli are reduced to their earliest time
    per directed pair and flag first, so the join is one-to-one instead of
    fanning out over every earlier stimulus.
    """
    firsts = (
        stimuli.where(F.col("is_boost") == 1)
        .groupBy(F.col(actor).alias("_s_actor"), F.col(target).alias("_s_target"))
        .agg(
            F.min(ts).alias("_first_boost"),
            F.min(F.when(F.col("is_latest_boost") == 1, F.col(ts))).alias("_first_latest"),
        )
    )
    cond = (responses[actor] == firsts["_s_target"]) & (responses[target] == firsts["_s_actor"])
    joined = responses.join(firsts, cond, "left")
    return joined.select(
        *[responses[c] for c in responses.columns],
        flag(F.col(ts) >= F.col("_first_boost")).alias("is_boost"),
        flag(F.col(ts) >= F.col("_first_latest")).alias("is_latest_boost"),
    )
