"""Removing profiles that asked for deletion from all six sources, also where others' payloads name them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from engagekit.plans.common import use_utc
from engagekit.sources.schemas import SOURCE_SCHEMAS
from engagekit.sources.store import TableStore
from engagekit.sources.tables import read_source


def numbers_in(text: Column) -> Column:
    """The whole numbers in a text, each once."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[0-9]+"), 0))


def requested_ids(log: DataFrame, requests: DataFrame) -> DataFrame:
    """``(event_id, ds, ids)`` of events sent by a requested profile or with its id as a whole number in the payload.

    Copies of an event under one ``ds`` are identical, so they share a row.
    """
    sender = F.array(F.col("profile_id").cast("string"))
    found = F.array_union(F.coalesce(numbers_in(F.col("params")), F.array().cast("array<string>")), sender)
    return (
        log.select("event_id", "ds", F.explode(found).alias("id"))
        .join(requests.select(F.col("profile_id").cast("string").alias("id")), "id", "left_semi")
        .groupBy("event_id", "ds")
        .agg(F.collect_set("id").alias("ids"))
    )


def without_ids(text: Column, ids: Column) -> Column:
    """``text`` without these numbers; a bare JSON number that holds one becomes ``null``, so the rest stays readable."""
    number = F.concat(F.lit("(?<![0-9])(?:"), F.array_join(ids, "|"), F.lit(")(?![0-9])"))
    bare = F.concat(F.lit(r"([:\[,]\s*)[-+.eE0-9]*"), number, F.lit(r"[-+.eE0-9]*(?=\s*[,}\]])"))
    return F.regexp_replace(F.regexp_replace(text, bare, F.lit("$1null")), number, F.lit(""))


def clean_events(log: DataFrame, requests: DataFrame) -> DataFrame:
    """The log without the events of requested profiles, and ``ids`` that others' payloads have lost.

    Whole rows move once, to meet the ids found in them.
    """
    found = requested_ids(log, requests).select(F.col("event_id").alias("_id"), F.col("ds").alias("_ds"), "ids")
    met = log.join(found, F.col("event_id").eqNullSafe(F.col("_id")) & F.col("ds").eqNullSafe(F.col("_ds")), "left")
    own = F.coalesce(F.array_contains("ids", F.col("profile_id").cast("string")), F.lit(False))
    text = F.when(F.col("ids").isNotNull(), without_ids(F.col("params"), F.col("ids"))).otherwise(F.col("params"))
    return met.where(~own).withColumn("params", text).select(*log.columns, "ids")


def erase_profiles(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Write a ``cleaned_<source>`` table per source and return ``(table_name, n_rows, n_removed, n_redacted)``.

    ``requests`` holds a ``profile_id`` column. Rows of requested profiles go;
    events of others that name one stay without the id. Raises if an id is left.
    Each table is replaced as a whole, so a run after a stop ends with the same tables.
    """
    use_utc(spark)
    requests = requests.select("profile_id").where(F.col("profile_id").isNotNull()).distinct().checkpoint(eager=True)
    store = TableStore.for_dataset(spark, data_dir)
    report = []
    for name in SOURCE_SCHEMAS:
        rows, redacted = read_source(spark, data_dir, name), 0
        if "params" in rows.columns:
            seen = Observation()
            kept = clean_events(rows, requests).observe(seen, F.count("ids").alias("redacted"))
            cleaned = store.write(kept.select(rows.columns), f"cleaned_{name}")
            redacted = seen.get["redacted"]
            left = cleaned.select(F.explode(numbers_in(F.col("params"))).alias("id")).distinct()
            if not left.join(requests.select(F.col("profile_id").cast("string").alias("id")), "id", "left_semi").isEmpty():
                raise RuntimeError("a payload still holds a requested id")
        else:
            cleaned = store.write(rows.join(requests, "profile_id", "left_anti").select(rows.columns), f"cleaned_{name}")
        n_rows = rows.count()
        report.append((name, n_rows, n_rows - cleaned.count(), redacted))
    return spark.createDataFrame(report, "table_name string, n_rows long, n_removed long, n_redacted long")
