"""Reports on the daily activity and profile snapshots.

Per-profile windows here run over one row per profile and day, so their size is
bounded by the calendar rather than by event volume.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.sources.changes import DayChanges, on_days
from engagekit.sources.store import TableStore
from engagekit.sources.tables import active_days, day_range, profile_days

SPAN_START = "2025-03-03"
SPAN_END = "2025-04-13"


def daily_active_profiles(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Distinct profiles and devices, and rows, per day, country (upper) and tier (lower)."""
    rows = active_days(spark, data_dir).where(day_range("ds", start, end))
    return rows.groupBy(
        "ds", F.upper("country").alias("country"), F.lower("app_category").alias("app_category")
    ).agg(
        F.count_distinct("profile_id").alias("n_profiles"),
        F.count_distinct("device_id").alias("n_devices"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_daily_actives_by_country(
    spark: SparkSession,
    data_dir: str,
    start: str = SPAN_START,
    end: str = SPAN_END,
    lg_config_k: int = 16,
) -> DataFrame:
    """Estimated distinct active profiles per day and country from mergeable HLL sketches.

    ``lg_config_k=16`` gives a relative standard error near 0.4%; small groups
    stay in the sketch's exact sparse modes. The per-group sketches could be
    kept and unioned across days or regions without rereading the rows.
    """
    rows = active_days(spark, data_dir).where(day_range("ds", start, end))
    sketches = rows.groupBy("ds", F.upper("country").alias("country")).agg(
        F.hll_sketch_agg("profile_id", lg_config_k).alias("sketch")
    )
    return sketches.select("ds", "country", F.hll_sketch_estimate("sketch").cast("double").alias("est_profiles"))


def device_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: profiles, days, first and last day, and the most profiles on one day."""
    rows = active_days(spark, data_dir)
    per_day = rows.groupBy("device_id", "ds").agg(F.count_distinct("profile_id").alias("_p"))
    per_device_days = per_day.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.max("_p").alias("max_profiles_per_day"),
    )
    profiles = rows.groupBy("device_id").agg(F.count_distinct("profile_id").alias("n_profiles"))
    return profiles.join(per_device_days, "device_id").select(
        "device_id", "n_profiles", "n_days", "first_ds", "last_ds", "max_profiles_per_day"
    )


def trailing_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each profile and active day, distinct active days in the trailing 7 and 28 days."""
    days = active_days(spark, data_dir).select("profile_id", "ds").distinct()
    day_no = F.datediff("ds", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("profile_id").orderBy(day_no)
    return days.select(
        "profile_id",
        "ds",
        F.count(F.lit(1)).over(w.rangeBetween(-6, 0)).cast("int").alias("l7"),
        F.count(F.lit(1)).over(w.rangeBetween(-27, 0)).cast("int").alias("l28"),
    )


def week_of(c) -> F.Column:
    """Monday on or before the date."""
    return F.date_trunc("week", c).cast("date")


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles grouped by first active week; how many are active in each later week."""
    rows = active_days(spark, data_dir).select("profile_id", week_of(F.col("ds")).alias("week")).distinct()
    first = rows.groupBy("profile_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        rows.join(first, "profile_id")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    last_week = rows.agg(F.max("week")).first()[0]
    grid = sizes.withColumn(
        "week_offset",
        F.explode(F.sequence(F.lit(0), (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))),
    )
    return grid.join(active, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
        (F.coalesce("n_active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"),
    )


def displayname_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a profile's display name was set, cleared or changed."""
    rows = profile_days(spark, data_dir).select("profile_id", "ds", "displayname").distinct()
    w = Window.partitionBy("profile_id").orderBy("ds")
    prev = rows.select(
        "profile_id",
        "ds",
        F.lag("displayname").over(w).alias("old_name"),
        F.col("displayname").alias("new_name"),
        F.row_number().over(w).alias("_n"),
    )
    changed = prev.where((F.col("_n") > 1) & ~F.col("old_name").eqNullSafe(F.col("new_name")))
    kind = (
        F.when(F.col("old_name").isNull(), "set").when(F.col("new_name").isNull(), "cleared").otherwise("renamed")
    )
    return changed.select("profile_id", "ds", "old_name", "new_name", kind.alias("change_kind"))


def profile_latest_state(spark: SparkSession, data_dir: str, days_per_load: int | None = None) -> DataFrame:
    """Current state per profile, upserted from the activity snapshots of new days; the latest day wins.

    Each profile's state is merged with what the new days say of it, so days may
    come in any order and more than once. Only when rows of a loaded day were
    changed is the table made again from all days, as a device or a day may be gone.
    """
    store = TableStore.for_dataset(spark, data_dir)
    name = "profile_latest_state"
    rows = active_days(spark, data_dir)
    changes = DayChanges(store, name, data_dir, "active_days")
    latest = store.latest_commit(name)
    loaded = set(json.loads(latest.run_key)) if latest else set()
    if loaded & set(changes.pending):
        changes.repeat(loaded)
        loaded = set()
    for days in changes.steps(days_per_load):
        new = profile_states(on_days(rows, days))
        merged = merge_states([store.read(name), new]) if loaded else new
        loaded |= set(days)
        store.write(merged, name, json.dumps(sorted(loaded)))
        changes.loaded(days)
    state = store.read(name) if loaded else profile_states(rows)
    return state.select(
        "profile_id", "first_ds", "last_ds", "last.country", "last.tier", "last.os_platform", F.size("devices").cast("long").alias("n_devices")
    )


def merge_states(states: list[DataFrame]) -> DataFrame:
    """One state per profile from several ``(profile_id, first_ds, last_ds, last, devices)``; of equal last days the later state counts."""
    ranked = reduce(DataFrame.unionByName, [state.withColumn("rank", F.lit(i)) for i, state in enumerate(states)])
    return ranked.groupBy("profile_id").agg(
        F.min("first_ds").alias("first_ds"),
        F.max("last_ds").alias("last_ds"),
        F.max_by("last", F.struct("last_ds", "rank")).alias("last"),
        F.array_distinct(F.flatten(F.collect_list("devices"))).alias("devices"),
    )


def profile_states(rows: DataFrame) -> DataFrame:
    """What some days of activity rows say of each profile: its span, its last day and its devices."""
    countries = rows.groupBy("profile_id", "ds", F.upper("country").alias("country")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.lower("app_category")).alias("tier"),
        F.min(F.lower("os_platform")).alias("os_platform"),
        F.collect_set("device_id").alias("devices"),
    )
    known = F.col("country").isNotNull()
    days = countries.groupBy("profile_id", "ds").agg(
        F.min(F.when(known, F.struct((-F.col("n")).alias("order"), "country"))).alias("country"),
        F.min("tier").alias("tier"),
        F.min("os_platform").alias("os_platform"),
        F.flatten(F.collect_list("devices")).alias("devices"),
    )
    return days.groupBy("profile_id").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.max_by(F.struct(F.col("country.country").alias("country"), "tier", "os_platform"), "ds").alias("last"),
        F.array_distinct(F.flatten(F.collect_list("devices"))).alias("devices"),
    )


def tier_days(active: DataFrame) -> DataFrame:
    """A profile's tier on a day: smallest lower-cased non-null tier; all-NULL days are skipped."""
    return (
        active.where(F.col("app_category").isNotNull())
        .groupBy("profile_id", "ds")
        .agg(F.min(F.lower("app_category")).alias("tier"))
    )


def tier_versions(days: DataFrame) -> DataFrame:
    """Type-2 versions from tier days: a new version whenever the tier changes."""
    w = Window.partitionBy("profile_id").orderBy("ds")
    starts = days.withColumn("_prev", F.lag("tier").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("tier"))
    )
    nxt = Window.partitionBy("profile_id").orderBy("ds")
    return starts.select(
        "profile_id",
        "tier",
        F.col("ds").alias("valid_from"),
        F.date_sub(F.lead("ds").over(nxt), 1).alias("valid_to"),
        F.when(F.lead("ds").over(nxt).isNull(), 1).otherwise(0).cast("int").alias("is_current"),
    )


def merge_tier_days(store: TableStore, new_rows: DataFrame, days: list[str]) -> DataFrame:
    """Merge activity rows of some days into the tier history kept in ``store``.

    The tier days of those days replace their earlier copies (so reloading a
    day changes nothing), then only the profiles that have or had rows on them
    get their versions rebuilt; every other profile keeps its rows. A load that
    stops before its commit leaves the previous history current.
    """
    name = "profile_tier_days"
    previous = store.latest_commit("profile_tier_history")
    stored = {} if previous is None else json.loads(previous.run_key)
    before = {day: stored[day] for day in days if day in stored}
    store.write_partitions(tier_days(new_rows), name, "ds", partitions=days)
    current = store.partition_versions(name)
    all_days = store.read_partitioned(name, "ds")
    states = [{day: current[day] for day in days}, before]
    touched = reduce(DataFrame.unionByName, [store.read_partitioned(name, "ds", state).select("profile_id") for state in states if state]).distinct()
    rebuilt = tier_versions(all_days.join(touched, "profile_id", "left_semi"))
    if previous is not None:
        kept = store.read("profile_tier_history").join(touched, "profile_id", "left_anti")
        rebuilt = kept.unionByName(rebuilt)
    return store.write(rebuilt, "profile_tier_history", json.dumps(current))


def profile_tier_history(spark: SparkSession, data_dir: str, days_per_load: int | None = None) -> DataFrame:
    """Type-2 tier history, merging every new or changed activity day in ascending order.

    ``days_per_load`` bounds how many days one merge takes (all pending days
    by default); loading them one at a time or together gives the same table.
    """
    store = TableStore.for_dataset(spark, data_dir)
    rows = active_days(spark, data_dir)
    changes = DayChanges(store, "profile_tier_history", data_dir, "active_days")
    for days in changes.steps(days_per_load):
        merge_tier_days(store, on_days(rows, days), days)
        changes.loaded(days)
    if store.latest_commit("profile_tier_history") is None:
        return tier_versions(tier_days(rows))
    return store.read("profile_tier_history")
