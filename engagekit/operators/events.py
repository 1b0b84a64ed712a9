"""Event log preparation: typed payload columns, first deliveries, daily activity lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import flag, integer_id, parse_payload, payload_is_object

NORMALIZED_COLUMNS = (
    "event_id",
    "profile_id",
    "event_ts",
    "ds",
    "event_name",
    "app_category",
    "os_platform",
    "params_ok",
    "target_text",
    "target_profile_id",
    "feature",
    "source",
    "type",
    "boost",
    "filter",
)


def normalize_events(log: DataFrame, *kept: str) -> DataFrame:
    """Raw event log to typed columns, parsing each payload once.

    Names, tiers and payload values keep their case; each job applies its own
    case rule. ``target_text`` is the target as delivered, ``target_profile_id``
    the same text read by the integer id rule. Columns of the log named in
    ``kept`` come last, as they are.
    """
    p = log.withColumn("_payload", parse_payload("params"))
    return p.select(
        "event_id",
        "profile_id",
        F.col("timestamp").alias("event_ts"),
        "ds",
        "event_name",
        "app_category",
        "os_platform",
        flag(payload_is_object("params")).alias("params_ok"),
        F.col("_payload.pii_target_profile_id").alias("target_text"),
        integer_id(F.col("_payload.pii_target_profile_id")).alias("target_profile_id"),
        F.col("_payload.feature").alias("feature"),
        F.col("_payload.source").alias("source"),
        F.col("_payload.type").alias("type"),
        F.col("_payload.boost").alias("boost"),
        F.col("_payload.filter").alias("filter"),
        *kept,
    )


def first_deliveries(df: DataFrame, id_col: str = "event_id", ds_col: str = "ds") -> DataFrame:
    """One row per event id: the copy from its earliest ingestion day.

    Copies with the same id and day are identical, so any of them will do. The
    ``row_number() == 1`` filter lets Spark cut each group to one row before the
    shuffle, so only the survivors of every map task cross the network.
    """
    w = Window.partitionBy(id_col).orderBy(F.col(ds_col).asc())
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def daily_activity(active: DataFrame, free_tier: str = "free") -> DataFrame:
    """Per (profile_id, ds): active rows, free-tier rows and the largest tier as stored.

    Jobs that multiply events by the matching activity rows use these counts as
    weights, which keeps the event side of the join one-to-one.
    """
    return active.groupBy("profile_id", "ds").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count(F.when(F.lower("app_category") == free_tier, 1)).alias("n_free"),
        F.max("app_category").alias("max_tier"),
    )
