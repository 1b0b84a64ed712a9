"""Event files as a log collector lands them: one folder per ingestion day, one JSON object per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.sources.schemas import EVENT_LOG
from engagekit.sources.store import TableStore

EVENTS, BROKEN = "landed_events", "landed_events_broken"
TICKS = {"seconds": 1, "milliseconds": 1_000, "microseconds": 1_000_000}

# Times land as whole numbers; text that is no JSON object goes to ``_broken``.
_LANDED = T.StructType(
    [T.StructField(f.name, T.LongType()) if f.name == "timestamp" else f for f in EVENT_LOG.fields]
    + [T.StructField("_broken", T.StringType())]
)


def epoch_time(ticks: Column, unit: str) -> Column:
    """A whole number of ``unit`` since 1970-01-01 00:00:00 UTC as a time without zone (session zone UTC)."""
    if unit not in TICKS:
        raise ValueError(f"unit must be one of {', '.join(TICKS)}, not {unit!r}")
    return F.timestamp_micros(ticks * F.lit(1_000_000 // TICKS[unit])).cast("timestamp_ntz")


def load_landed_events(
    spark: SparkSession, landing_dir: str, state_dir: str, unit: str, days: list[str] | None = None
) -> DataFrame:
    """Load landed files into the typed event log under ``state_dir`` and return the whole log.

    Day folders are named ``ds=<date>``. ``days`` limits the load to some of them;
    loading a day again replaces that day alone. Every whole line gives one row.
    Lines that break off go to a table of their own with the name of their file.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines = spark.read.schema(_LANDED).option("columnNameOfCorruptRecord", "_broken").json(landing_dir)
    if days is None:
        days = [str(r.ds) for r in spark.read.text(landing_dir).select("ds").distinct().collect()]
    lines = lines.where(F.col("ds").cast("string").isin(days))
    names = [f.name for f in EVENT_LOG.fields]
    whole = lines.where(F.col("_broken").isNull()).withColumn("timestamp", epoch_time(F.col("timestamp"), unit))
    broken = lines.where(F.col("_broken").isNotNull()).select(
        "ds", "event_id", F.col("_broken").alias("line"), F.col("_metadata.file_path").alias("file")
    )
    store = TableStore(spark, state_dir)
    store.write_partitions(broken, BROKEN, "ds", partitions=days)
    store.write_partitions(whole.select(names), EVENTS, "ds", partitions=days)
    loaded = store.read_partitioned(EVENTS, "ds")
    return spark.createDataFrame([], EVENT_LOG) if loaded is None else loaded.select(names)
