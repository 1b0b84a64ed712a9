"""First deliveries of the event log, kept by ingestion day with an index of all event ids.

An event belongs to the earliest day that delivered it. Loading some days reads
only those days of the log: their rows stay unless the index knows an earlier
delivery. The index is bucketed by event id, so that question shuffles the new
ids and never the stored ones. If an older day changes, the days that gain or
lose an event by it are written anew as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.events import first_deliveries, normalize_events
from engagekit.sources.changes import on_days
from engagekit.sources.store import CODEC, TableStore, _new_version

EVENTS = "event_log_store"
IDS = "event_log_ids"


def first_of_day(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """One row per event and day of ``rows``, without the ``(event_id, ds)`` in ``dropped``, in order of the days."""
    marks = dropped.withColumn("_kept", F.lit(False))
    met = rows.withColumn("_kept", F.lit(True)).unionByName(marks, allowMissingColumns=True).repartitionByRange("ds", "event_id")
    copy = F.row_number().over(Window.partitionBy("ds", "event_id").orderBy("_kept"))
    return met.withColumn("_copy", copy).where("_copy = 1 AND _kept").drop("_copy", "_kept")


class EventStore:
    """The two tables; ``buckets`` of the index should each fit a task at the size of the whole log."""

    def __init__(self, store: TableStore):
        self.store = store
        self.buckets = int(store.spark.conf.get("spark.engagekit.idBuckets", "64"))

    def read(self) -> DataFrame | None:
        return self.store.read_partitioned(EVENTS, "ds")

    @contextmanager
    def _ids(self) -> Iterator[list[tuple[DataFrame, set[str]]]]:
        """The parts of the index as bucketed tables, each with the days it is current for, newest first."""
        days: dict[str, set[str]] = {}
        for day, version in self.store.partition_versions(IDS).items():
            days.setdefault(version, set()).add(day)
        buckets = {c.version: c.run_key for c in self.store.commits(IDS)}
        spark, names, parts = self.store.spark, [], []
        try:
            for version in sorted(days, reverse=True):
                names.append(f"event_ids_{uuid.uuid4().hex}")
                spark.sql(
                    f"CREATE TABLE {names[-1]} (event_id BIGINT, ds DATE) USING parquet CLUSTERED BY (event_id) SORTED BY (event_id) "
                    f"INTO {buckets[version]} BUCKETS LOCATION '{self.store.version_path(IDS, version)}'"
                )
                parts.append((spark.table(names[-1]), days[version]))
            yield parts
        finally:
            # Only the catalog entries of this run go; the files stay.
            for name in names:
                spark.sql(f"DROP TABLE IF EXISTS {name}")

    @contextmanager
    def _new_ids(self, ids: DataFrame) -> Iterator[tuple[str, DataFrame]]:
        """Write a part of the index: its version, not yet committed, and the part as a bucketed table."""
        version, name = _new_version(), f"event_ids_{uuid.uuid4().hex}"
        written = ids.repartition(self.buckets, "event_id").distinct().write.bucketBy(self.buckets, "event_id").sortBy("event_id")
        written.option("compression", CODEC).option("path", self.store.version_path(IDS, version)).saveAsTable(name)
        try:
            yield version, self.store.spark.table(name)
        finally:
            self.store.spark.sql(f"DROP TABLE {name}")

    def first_rows(self, rows: DataFrame, others: list[DataFrame]) -> DataFrame:
        """First copies among ``rows`` that no part of the index delivers on an earlier day."""
        if others:
            rows = rows.repartition(self.buckets, "event_id")
        rows = first_deliveries(rows)
        for ids in others:
            earlier = ids.select(F.col("event_id").alias("_id"), F.col("ds").alias("_ds"))
            rows = rows.join(earlier, (F.col("event_id") == F.col("_id")) & (F.col("_ds") < F.col("ds")), "left_anti")
        return rows

    def load(self, log: DataFrame, days: list[str]) -> list[str]:
        """Bring ``days`` up to date with ``log`` and return all days that were written.

        Only ids are compared across days. Whole rows move once, to their day,
        where copies of one day and the marks of later copies meet.
        """
        changed = set(days)
        with self._ids() as parts:
            # Parts no larger than the new one are merged into it, so their number grows with the logarithm of the days.
            merged, covered = [on_days(log, changed).select("event_id", "ds")], set(changed)
            for ids, own in parts:
                if len(own - changed) > len(covered):
                    break
                if own - changed:
                    merged.append(on_days(ids, own - changed))
                    covered |= own
            with self._new_ids(reduce(DataFrame.unionByName, merged)) as (version, fresh):
                rewritten = changed | self._days_touched(on_days(fresh, changed), parts, changed)
                current = [(fresh, covered), *((ids, own - covered) for ids, own in parts if own - covered)]
                ids = reduce(DataFrame.unionByName, [on_days(ids, own & rewritten) for ids, own in current if own & rewritten])
                first = self.first_rows(ids, [on_days(ids, own - rewritten) for ids, own in current if own - rewritten])
                rows = first_of_day(on_days(log, rewritten), ids.join(first, ["event_id", "ds"], "left_anti"))
                self.store.write_partitions(normalize_events(rows, "params"), EVENTS, "ds", partitions=sorted(rewritten))
            # The index follows the rows: a load that stops in between is done again from the same index.
            self.store.commit(IDS, version, str(self.buckets), "ds", sorted(covered))
        return sorted(rewritten)

    def _days_touched(self, new: DataFrame, parts: list, changed: set[str]) -> set[str]:
        """Later days that hold copies of events which the changed days gained or lost."""
        later = [(ids, {day for day in own - changed if day > min(changed)}) for ids, own in parts] if changed else []
        if not any(own for _, own in later):
            return set()
        before = [on_days(ids, own & changed).select("event_id", "ds") for ids, own in parts if own & changed]
        old = reduce(DataFrame.unionByName, before, new.limit(0))
        # One row for each side that has an event on a day: events on one side alone came or went.
        sides = new.withColumn("side", F.lit(1)).unionByName(old.withColumn("side", F.lit(-1)))
        moved = sides.groupBy("event_id", "ds").agg(F.sum("side").alias("side")).where("side != 0").select("event_id").distinct()
        found = [on_days(ids, own).join(moved, "event_id", "left_semi").select("ds") for ids, own in later if own]
        return {str(row.ds) for row in reduce(DataFrame.unionByName, found).distinct().collect()}
