"""Event log hygiene: normalisation, de-duplication, daily upserts, audits and validation."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import integer_id, parse_payload, payload_is_object
from engagekit.operators.events import NORMALIZED_COLUMNS, first_deliveries, normalize_events
from engagekit.plans.common import use_utc
from engagekit.sources.changes import DayChanges
from engagekit.sources.event_store import EVENTS, EventStore
from engagekit.sources.schemas import EVENT_LOG
from engagekit.sources.store import TableStore
from engagekit.sources.tables import day_range, event_day_range, event_log, read_source

SPAN_START = "2025-03-03"
SPAN_END = "2025-04-13"
RAW_COLUMNS = [f.name for f in EVENT_LOG.fields]


def event_log_normalize(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    """Typed events written by ``ds``, with unparseable payloads quarantined.

    ``days`` limits the run to some ingestion days; a rerun replaces only the
    partitions of the days it covers. Rows whose payload is not a JSON object
    also go, with their raw text, to ``event_log_quarantine``.
    """
    use_utc(spark)
    raw = event_log(spark, data_dir)
    if days:
        raw = raw.where(F.col("ds").cast("string").isin(list(days)))
    else:
        # Days that the log no longer holds are replaced by nothing.
        earlier = TableStore.for_dataset(spark, data_dir).partition_versions("event_log_normalized")
        days = sorted({str(r[0]) for r in raw.select("ds").distinct().collect()} | set(earlier))
    normalized = normalize_events(raw)
    store = TableStore.for_dataset(spark, data_dir)
    store.write_partitions(normalized, "event_log_normalized", "ds", partitions=list(days))
    quarantine = raw.where(~payload_is_object("params")).select(
        "event_id", "ds", "event_name", "params"
    )
    store.write_partitions(quarantine, "event_log_quarantine", "ds", partitions=list(days))
    return store.read_partitioned("event_log_normalized", "ds").select(*NORMALIZED_COLUMNS)


def event_log_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id, the copy from its earliest ingestion day, all columns as stored."""
    table = first_deliveries(event_log(spark, data_dir)).select(*RAW_COLUMNS)
    return TableStore.for_dataset(spark, data_dir).write(table, "event_log_dedupe")


def loaded_events(spark: SparkSession, data_dir: str, days_per_load: int | None = None) -> DataFrame:
    """First deliveries with their typed columns and raw payload, after loading the days that changed in the log.

    ``days_per_load`` bounds the days merged per step (all pending days by
    default); the result is the same either way.
    """
    store = TableStore.for_dataset(spark, data_dir)
    events = EventStore(store)
    changes = DayChanges(store, EVENTS, data_dir, "event_log")
    for days in changes.steps(days_per_load):
        events.load(event_log(spark, data_dir), days)
        changes.loaded(days)
    rows = events.read()
    if rows is None:
        return normalize_events(event_log(spark, data_dir), "params").where(F.lit(False))
    return rows


def event_log_daily_upsert(spark: SparkSession, data_dir: str, days_per_load: int | None = None) -> DataFrame:
    """The deduplicated event store after merging every new or changed ingestion day, in ascending order.

    One row per event id, the copy of its earliest day, with the columns of the
    log. Loading a day again changes nothing, and a load that stopped goes on
    with the days that are left.
    """
    rows = loaded_events(spark, data_dir, days_per_load).withColumnRenamed("event_ts", "timestamp")
    return rows.select(*RAW_COLUMNS)


def event_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered event name with row, event and profile counts and its canonical form."""
    return (
        event_log(spark, data_dir)
        .groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("event_id").alias("n_events"),
            F.count_distinct("profile_id").alias("n_profiles"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .select(
            "event_name",
            "n_rows",
            "n_events",
            "n_profiles",
            F.lower("event_name").alias("canonical"),
            (F.col("event_name") == F.lower("event_name")).cast("int").alias("is_canonical"),
            "first_ts",
            "last_ts",
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and events per ingestion day by days between event date and ingestion day."""
    rows = event_log(spark, data_dir)
    return rows.groupBy(
        "ds", F.datediff("ds", F.to_date("timestamp")).cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_id").alias("n_events"))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once: copies, days, first and last day, name."""
    rows = event_log(spark, data_dir)
    return (
        rows.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("ds").alias("n_ds"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.min("event_name").alias("event_name"),
        )
        .where(F.col("n_copies") > 1)
    )


def hourly_counts(first_rows: DataFrame) -> DataFrame:
    """Events and distinct profiles per clock hour and lower-cased name, from first deliveries."""
    return first_rows.where(F.col("timestamp").isNotNull()).groupBy(
        F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"),
        F.lower("event_name").alias("event_name"),
    ).agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("profile_id").alias("n_profiles"))


def hourly_event_counts(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Events per clock hour and canonical name, over first deliveries dated in the range."""
    use_utc(spark)
    return hourly_counts(event_log_daily_upsert(spark, data_dir).where(event_day_range("timestamp", start, end)))


def _hour_key(c) -> F.Column:
    return F.date_format(F.date_trunc("hour", c), "yyyyMMddHH")


def refresh_hours(store: TableStore, result_name: str, seen: DataFrame, changed: DataFrame, run_key: str) -> None:
    """Recount only the hours that ``changed`` rows fall in, from all first deliveries ``seen``.

    The result table is partitioned by day: each touched day's partition is
    rewritten from its untouched hours, carried over as they were, plus the
    recounted hours.
    """
    touched = (
        changed.where(F.col("timestamp").isNotNull())
        .select(_hour_key(F.col("timestamp")).alias("hour_key"), F.to_date("timestamp").alias("day"))
        .distinct()
        .checkpoint(eager=True)
    )
    days = sorted(str(r[0]) for r in touched.select("day").distinct().collect())
    in_range = event_day_range("timestamp", days[0], days[-1]) if days else F.lit(False)
    recount = hourly_counts(
        seen.where(in_range).withColumn("hour_key", _hour_key(F.col("timestamp"))).join(touched, "hour_key", "left_semi")
    ).withColumn("day", F.to_date("hour"))
    previous = store.read_partitioned(result_name, "day")
    if previous is not None:
        carried = (
            previous.where(F.col("day").cast("string").isin(days))
            .withColumn("hour_key", _hour_key(F.col("hour")))
            .join(touched, "hour_key", "left_anti")
            .drop("hour_key")
        )
        recount = carried.unionByName(recount)
    store.write_partitions(recount, result_name, "day", run_key=run_key, partitions=days)


def late_row_report_refresh(spark: SparkSession, data_dir: str, days_per_load: int | None = None) -> DataFrame:
    """Hourly counts kept current day by day: each new or changed ingestion day recounts only its hours.

    Every refresh records which versions of the event store's days it has
    counted. Days whose version differs are taken in ascending order, and the
    hours of their rows, those before and those now, are counted again. A step
    that stops part-way is redone on the next run.
    """
    use_utc(spark)
    result_name = "hourly_refresh_counts"
    store = TableStore.for_dataset(spark, data_dir)
    seen = event_log_daily_upsert(spark, data_dir)
    current, counted = store.partition_versions(EVENTS), {}
    for c in sorted(store.commits(result_name), key=lambda c: c.version):
        counted |= json.loads(c.run_key)
    pending = sorted(day for day, version in current.items() if counted.get(day) != version)
    step = days_per_load or max(len(pending), 1)
    for i in range(0, len(pending), step):
        days = pending[i : i + step]
        states = [{d: versions[d] for d in days if d in versions} for versions in (counted, current)]
        rows = [store.read_partitioned(EVENTS, "ds", state).select(F.col("event_ts").alias("timestamp")) for state in states if state]
        refresh_hours(store, result_name, seen, reduce(DataFrame.unionByName, rows), json.dumps(states[1]))
    result = store.read_partitioned(result_name, "day")
    return (hourly_counts(seen) if result is None else result).select("hour", "event_name", "n_events", "n_profiles")


VALIDATION_RULES = {
    "event_log": [
        "event_id_repeated", "profile_id_null", "timestamp_null", "params_not_object",
        "ds_not_event_date", "event_name_not_lower", "target_not_integer",
    ],
    "active_days": ["row_repeated", "country_not_upper", "country_null"],
    "boost_sessions": ["end_null", "end_before_start", "count_null"],
    "media": ["extra_primary"],
    "secondary_images": ["position_null"],
    "profile_days": ["displayname_null"],
}


def _rule_counts(table: str, df: DataFrame, flags: dict, weight: str | None = None) -> DataFrame:
    """One aggregate pass: rows and rows breaking each rule (``weight`` counts copies)."""
    w = F.col(weight) if weight else F.lit(1)
    return _rule_sums(table, df, w, {rule: F.when(cond, w).otherwise(0) for rule, cond in flags.items()})


def _rule_sums(table: str, df: DataFrame, rows: F.Column, bad: dict) -> DataFrame:
    """One row per rule from rows that each stand for ``rows`` source rows, ``bad[rule]`` of them breaking it."""
    wide = df.agg(F.coalesce(F.sum(rows), F.lit(0)).alias("n_rows"), *[F.sum(n).alias(rule) for rule, n in bad.items()])
    stacked = ", ".join(f"'{rule}', `{rule}`" for rule in bad)
    return wide.select(
        F.lit(table).alias("table_name"),
        "n_rows",
        F.expr(f"stack({len(bad)}, {stacked}) as (rule, n_bad)"),
    ).select("table_name", "rule", F.col("n_rows").cast("bigint").alias("n_rows"), F.coalesce(F.col("n_bad"), F.lit(0)).cast("bigint").alias("n_bad"))


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and violation counts per source and rule; every rule appears, also with no violation."""
    use_utc(spark)
    ev = read_source(spark, data_dir, "event_log")
    target_text = F.when(payload_is_object("params"), F.col("_p.pii_target_profile_id"))
    row_rules = {
        "profile_id_null": F.col("profile_id").isNull(),
        "timestamp_null": F.col("timestamp").isNull(),
        "params_not_object": ~payload_is_object("params"),
        "ds_not_event_date": F.col("timestamp").isNotNull() & (F.to_date("timestamp") != F.col("ds")),
        "event_name_not_lower": F.col("event_name") != F.lower("event_name"),
        "target_not_integer": target_text.isNotNull() & integer_id(target_text).isNull(),
    }
    # Copies are counted with the other rules, one small row per event id.
    copies = (
        ev.withColumn("_p", parse_payload("params"))
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("_copies"), *[F.count(F.when(cond, 1)).alias(rule) for rule, cond in row_rules.items()])
    )
    repeated = F.when(F.col("_copies") > 1, F.col("_copies")).otherwise(0)
    event_report = _rule_sums(
        "event_log", copies, F.col("_copies"), {"event_id_repeated": repeated, **{rule: F.col(rule) for rule in row_rules}}
    )
    ad = read_source(spark, data_dir, "active_days")
    ad_copies = ad.groupBy(*ad.columns).agg(F.count(F.lit(1)).alias("_copies"))
    active_report = _rule_counts(
        "active_days",
        ad_copies,
        {
            "row_repeated": F.col("_copies") > 1,
            "country_not_upper": F.col("country").isNotNull() & ~F.col("country").rlike("^[A-Z]{3}$"),
            "country_null": F.col("country").isNull(),
        },
        weight="_copies",
    )
    bs = read_source(spark, data_dir, "boost_sessions")
    session_report = _rule_counts(
        "boost_sessions",
        bs,
        {
            "end_null": F.col("end_time").isNull(),
            "end_before_start": F.col("end_time") < F.col("start_time"),
            "count_null": F.col("views_count").isNull() | F.col("taps_count").isNull() | F.col("chats_count").isNull(),
        },
    )
    md = read_source(spark, data_dir, "media")
    primaries = md.where(F.col("isprimary") == 1).groupBy("profile_id").agg(F.count(F.lit(1)).alias("_np"))
    media_report = _rule_counts(
        "media",
        md.join(primaries, "profile_id", "left"),
        {"extra_primary": (F.col("isprimary") == 1) & (F.col("_np") > 1)},
    )
    si = read_source(spark, data_dir, "secondary_images")
    image_report = _rule_counts("secondary_images", si, {"position_null": F.col("position").isNull()})
    pd_ = read_source(spark, data_dir, "profile_days")
    profile_report = _rule_counts("profile_days", pd_, {"displayname_null": F.col("displayname").isNull()})
    report = (
        event_report.unionByName(active_report)
        .unionByName(session_report)
        .unionByName(media_report)
        .unionByName(image_report)
        .unionByName(profile_report)
    )
    return TableStore.for_dataset(spark, data_dir).write(report, "source_validation")
