"""Event data for people outside the team: profile ids hidden behind keys only the owner of a secret can make."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.plans.common import delivered_events, use_utc
from engagekit.sources.store import TableStore

EXPORT_COLUMNS = (
    "event_id", "actor_key", "target_key", "event_ts", "ds", "event_name", "app_category", "os_platform",
    "feature", "source", "type", "boost", "filter",
)


def hash_pads(spark: SparkSession, secret: str) -> DataFrame:
    """One row ``(inner, outer)`` of what HMAC-SHA256 mixes with a secret.

    Spark prints literals in query plans and writes those to its event log, but
    not the rows of a table, so the secret goes into a query as a table.
    """
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
    return spark.createDataFrame([pads], "inner binary, outer binary")


def keyed_hash(value: Column) -> Column:
    """HMAC-SHA256 of a value's text, in hex, in rows that carry ``hash_pads``; NULL for NULL."""
    inner = F.unhex(F.sha2(F.concat("inner", value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat("outer", inner), 256)


def pseudonymised_event_export(spark: SparkSession, data_dir: str, secret: str) -> DataFrame:
    """First deliveries with keys in place of profile ids and only the known payload fields, written by ``ds``.

    Equal ids have equal keys in both columns and in every export under the same
    secret. Without the secret a key cannot be worked out from an id, nor an id
    from a key.
    """
    use_utc(spark)
    if not secret:
        raise ValueError("an export needs a secret")
    rows = (
        delivered_events(spark, data_dir)
        .join(F.broadcast(hash_pads(spark, secret)))
        .withColumn("actor_key", keyed_hash(F.col("profile_id")))
        .withColumn("target_key", keyed_hash(F.col("target_profile_id")))
        .select(*EXPORT_COLUMNS)
    )
    store = TableStore.for_dataset(spark, data_dir)
    # Days that no longer have events, or keys under another secret, do not stay.
    store.write_partitions(rows, "pseudonymised_events", "ds", partitions=list(store.partition_versions("pseudonymised_events")))
    return store.read_partitioned("pseudonymised_events", "ds").select(*EXPORT_COLUMNS)
