"""Shared plumbing of the report jobs: session settings, inputs, run keys and writes."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from engagekit.operators.events import NORMALIZED_COLUMNS, normalize_events
from engagekit.sources.changes import source_mark
from engagekit.sources.schemas import SOURCE_SCHEMAS
from engagekit.sources.store import TableStore
from engagekit.sources.tables import event_log


def use_utc(spark: SparkSession) -> None:
    """Event times carry no zone and are read as UTC; clock arithmetic relies on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with typed payload columns (see ``normalize_events``), every delivery."""
    return normalize_events(event_log(spark, data_dir))


def delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed first deliveries: one row per event id, its copy from the earliest ingestion day.

    Copies of an event may differ, so the copy is chosen before any report
    filters on content. Reports read the deduplicated event store, which first
    loads the ingestion days it lacks; the shuffle by event id is paid once per
    day of data instead of once per report, payloads are parsed when they are
    loaded, and ``ds`` filters prune its folders.
    """
    from engagekit.plans.event_logs import loaded_events

    return loaded_events(spark, data_dir).select(*NORMALIZED_COLUMNS)


# Part of every run key: bump it when a job's logic changes, so tables written by
# an older release are rebuilt instead of reused.
LOGIC_VERSION = 1


def run_key(job: str, **params) -> str:
    """Identity of one run of a job: its name, parameters and logic version."""
    return json.dumps({"job": job, "logic": LOGIC_VERSION, **params}, sort_keys=True, default=str)


# The sources that each report table is made from, directly or through another report.
_EVENTS_AND_DAYS = ("event_log", "active_days")
REPORT_SOURCES = {
    "boost_purchaser_summary": ("event_log", "boost_sessions"),
    "boost_inbound_attribution": ("event_log", "boost_sessions"),
    "boost_outbound_attribution": ("event_log", "boost_sessions"),
    "repurchase_features": tuple(SOURCE_SCHEMAS),
    "tap_chat_funnel": _EVENTS_AND_DAYS,
    "filter_usage": _EVENTS_AND_DAYS,
    "cohort_blocks": _EVENTS_AND_DAYS,
    "cohort_engagement": _EVENTS_AND_DAYS,
    "cohort_boosted_views": _EVENTS_AND_DAYS,
    "free_tier_activity": _EVENTS_AND_DAYS,
}


def _covering(spark: SparkSession, data_dir: str, name: str, key: str) -> str:
    """``key`` with the state of the sources that table ``name`` is made from: a change in any other leaves it valid."""
    return f"{key} {source_mark(spark, data_dir, REPORT_SOURCES.get(name, tuple(SOURCE_SCHEMAS)))}"


def publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` as the current version of table ``name`` and return it read back."""
    return TableStore.for_dataset(spark, data_dir).write(df, name, run_key=_covering(spark, data_dir, name, key))


def current_or_build(spark: SparkSession, data_dir: str, name: str, key: str, build) -> DataFrame:
    """The current version of ``name`` if run ``key`` committed it from the sources as they are, otherwise ``build()``.

    ``build`` must write the table. This is how a job reads the table an
    upstream job wrote for the same parameters, and how a restarted chain skips
    the tables a stopped run had already completed.
    """
    store = TableStore.for_dataset(spark, data_dir)
    if store.has_run(name, _covering(spark, data_dir, name, key)):
        return store.read(name)
    return build()
