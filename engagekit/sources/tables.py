"""Readers for the six sources.

A data directory holds one Parquet dataset per source, named ``<source>.parquet``.
``catalog_dir(schema)`` stands for sources that are tables of a catalog schema.
Readers always apply the declared schema; filters and projections written after
the read are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.schemas import SOURCE_SCHEMAS


_CATALOG = "catalog:"


def catalog_dir(schema: str) -> str:
    """The data folder to give a job that reads its sources as ``<schema>.<source>``."""
    return _CATALOG + schema


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source under its declared schema."""
    if data_dir.startswith(_CATALOG):
        table = spark.table(f"`{data_dir.removeprefix(_CATALOG)}`.`{name}`")
        return table.select(*[F.col(c.name).cast(c.dataType) for c in SOURCE_SCHEMAS[name]])
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(data_dir, name))


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "event_log")


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "active_days")


def profile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "profile_days")


def boost_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "boost_sessions")


def media(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "media")


def secondary_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "secondary_images")


def day_range(col: str | Column, start: str, end: str) -> Column:
    """Closed range on a date column; on ``ds`` this prunes partitions and row groups."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def event_day_range(ts: str | Column, start: str, end: str) -> Column:
    """``date(ts)`` in ``[start, end]``, written as a half-open timestamp range.

    The half-open form is equivalent to comparing ``to_date(ts)`` and, unlike a
    function of the column, is pushed down to the Parquet reader as min/max
    statistics filters.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return (c >= lo) & (c < hi)


def days_around(ts: str | Column, start: str, end: str, before: int = 0, after: int = 0) -> Column:
    """``date(ts)`` in ``[start - before, end + after]``: the rows that a look-back or look-ahead can reach."""
    shifted = (date.fromisoformat(day) + timedelta(days=n) for day, n in ((start, -before), (end, after)))
    return event_day_range(ts, *map(str, shifted))


def midnight_range(ts: str | Column, start: str, end: str) -> Column:
    """``ts`` from ``start`` 00:00:00 to ``end`` 00:00:00, both inclusive.

    Comparing a timestamp with a bare end date stops at midnight at the start of
    the last day; the attribution tables keep that rule.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
