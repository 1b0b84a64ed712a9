"""Stored tables follow their sources: new, corrected and removed days, stops, and empty logs."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from engagekit.operators.events import first_deliveries
from engagekit.plans import activity, event_logs, interactions
from engagekit.sources import changes
from engagekit.sources.event_store import EventStore, first_of_day
from engagekit.sources.schemas import SOURCE_SCHEMAS
from engagekit.sources.store import TableStore
from rows import active, day, event


@pytest.fixture
def deliver(spark, tmp_path):
    """Puts a source's rows into the folder as one file per named delivery, replacing an earlier file of that name."""

    def put(source: str, name: str, rows: list | None) -> str:
        folder = f"{tmp_path}/data/{source}.parquet"
        os.makedirs(folder, exist_ok=True)
        if rows is None:
            os.rename(f"{folder}/{name}.parquet", f"{tmp_path}/{name}-gone")
            return f"{tmp_path}/data"
        made = f"{tmp_path}/made-{len(os.listdir(tmp_path))}"
        spark.createDataFrame(rows, SOURCE_SCHEMAS[source]).coalesce(1).write.parquet(made)
        os.replace(glob.glob(f"{made}/*.parquet")[0], f"{folder}/{name}.parquet")
        return f"{tmp_path}/data"

    return put


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _matches_the_log(spark, folder) -> None:
    log = spark.read.schema(SOURCE_SCHEMAS["event_log"]).parquet(f"{folder}/event_log.parquet")
    want = first_deliveries(log).select(*event_logs.RAW_COLUMNS)
    assert _rows(event_logs.event_log_daily_upsert(spark, folder)) == _rows(want)
    assert _rows(event_logs.late_row_report_refresh(spark, folder)) == _rows(event_logs.hourly_counts(want))


def test_only_new_and_changed_days_are_loaded(spark, deliver, monkeypatch):
    loads = []
    load = EventStore.load
    monkeypatch.setattr(EventStore, "load", lambda self, log, days: loads.append((days, load(self, log, days))) or loads[-1][1])
    names = [str(day(n)) for n in range(5)]
    opened = lambda number, n, minutes=0, profile=1: event(number, profile, "app_opened", 1440 * n + minutes, day(n))
    first = [opened(1, 0), opened(2, 0), opened(2, 0)]
    folder = deliver("event_log", "a", first)
    deliver("event_log", "b", [opened(3, 1), opened(4, 1), opened(2, 1, 7)])
    _matches_the_log(spark, folder)
    assert loads == [(names[:2], names[:2])]
    # A new day with re-deliveries alone is recorded, and loaded once.
    deliver("event_log", "c", [opened(1, 2, 9), opened(4, 2, 9)])
    _matches_the_log(spark, folder)
    _matches_the_log(spark, folder)
    assert loads[1:] == [([names[2]], [names[2]])]
    # An earlier copy turns up in an old day: the event moves there, and only the day that loses it is written too.
    deliver("event_log", "a", [*first, opened(4, 0, 3)])
    _matches_the_log(spark, folder)
    assert loads[2:] == [([names[0]], names[:3])]
    # Events go from an old day: later copies take their place.
    deliver("event_log", "a", [opened(2, 0)])
    _matches_the_log(spark, folder)
    deliver("event_log", "b", None)
    _matches_the_log(spark, folder)
    assert loads[-1][0] == [names[1]]
    # Other sources do not matter.
    deliver("media", "m", [(1, 1, 1)])
    before = len(loads)
    _matches_the_log(spark, folder)
    assert len(loads) == before


def test_days_loaded_singly_or_after_a_stop_end_as_one_load(spark, deliver, monkeypatch):
    rows = [event(i % 40, i % 7, "tap_sent", 1440 * (i // 20) + i, day(i // 20)) for i in range(120)]
    folder = ""
    for n in range(6):
        folder = deliver("event_log", f"d{n}", [r for r in rows if r[3] == day(n)])
    commit, left = TableStore.commit, [3]

    def stopping(self, *args, **kwargs):
        if not left[0]:
            raise InterruptedError
        left[0] -= 1
        commit(self, *args, **kwargs)

    monkeypatch.setattr(TableStore, "commit", stopping)
    for allowed in (3, 4, 5, 2, 6):
        left[0] = allowed
        with pytest.raises(InterruptedError):
            event_logs.event_log_daily_upsert(spark, folder, days_per_load=1)
    left[0] = 1000
    event_logs.event_log_daily_upsert(spark, folder, days_per_load=1)
    _matches_the_log(spark, folder)
    store = TableStore.for_dataset(spark, folder)
    assert len(set(store.partition_versions("event_log_ids").values())) <= 3


def test_new_days_meet_the_stored_ids_without_shuffling_them(spark, deliver):
    folder = deliver("event_log", "a", [event(i, 1, "app_opened", ds=day(0)) for i in range(50)])
    deliver("event_log", "b", [event(i, 1, "app_opened", ds=day(1)) for i in range(40, 60)])
    event_logs.event_log_daily_upsert(spark, folder)
    events = EventStore(TableStore.for_dataset(spark, folder))
    new = spark.createDataFrame([event(55, 1, "x", ds=day(2)), event(99, 1, "x", ds=day(2))], SOURCE_SCHEMAS["event_log"])
    # Tables as small as these would be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with events._ids() as parts:
        rows = events.first_rows(new, [ids for ids, _ in parts])
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert [r.event_id for r in rows.collect()] == [99]
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_whole_rows_move_once_to_their_day(spark):
    copies = [event(1, 7, "a", ds=day(0)), event(1, 7, "a", ds=day(0)), event(1, 7, "b", ds=day(1)), event(2, 7, "a", ds=day(1))]
    rows = spark.createDataFrame(copies, SOURCE_SCHEMAS["event_log"])
    later = spark.createDataFrame([(1, day(1))], "event_id bigint, ds date")
    kept = first_of_day(rows, later)
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert _rows(kept) == Counter(map(tuple, [copies[0], copies[3]]))


def test_stored_partitions_are_read_in_one_scan(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in range(12):
        store.write_partitions(spark.range(i).withColumn("part", F.lit(i % 10)), "t", "part", partitions=[str(i % 10)])
    table = store.read_partitioned("t", "part")
    assert table._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert table.groupBy("part").count().count() == 10 and table.where("part = 1").count() == 11
    assert store.read_partitioned("none", "part") is None


def test_an_empty_event_log_gives_empty_reports(spark, deliver):
    for source in SOURCE_SCHEMAS:
        folder = deliver(source, "empty", [])
    for job in (event_logs.event_log_normalize, event_logs.event_log_daily_upsert, event_logs.late_row_report_refresh, interactions.app_sessions):
        table = job(spark, folder)
        assert table.columns and table.count() == 0


def _states(spark, folder) -> tuple[Counter, Counter]:
    return _rows(activity.profile_latest_state(spark, folder)), _rows(activity.profile_tier_history(spark, folder))


def _fresh_states(spark, folder, monkeypatch, tmp_path) -> tuple[Counter, Counter]:
    """The same tables made from all days at once in a store of their own."""
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "for_dataset", classmethod(lambda cls, s, d: cls(s, f"{tmp_path}/fresh-{len(os.listdir(tmp_path))}")))
        return _states(spark, folder)


def test_profile_tables_merge_days_in_any_order(spark, deliver, monkeypatch, tmp_path):
    monday = [active(1, day(0), "a", None, "XTRA"), active(1, day(0), "b", "nzl", None), active(2, day(0), "a", "AUS", "free")]
    folder = deliver("active_days", "d2", [active(1, day(2), "c", "usa", "Free"), active(3, day(2), country=None, tier=None)])
    assert _states(spark, folder)[0] == Counter([(1, day(2), day(2), "USA", "free", "ios", 1), (3, day(2), day(2), None, None, "ios", 1)])
    deliver("active_days", "d0", monday)
    deliver("active_days", "d1", [active(2, day(1), "z", "aus", "Xtra"), active(2, day(1), "z", "nzl", None), active(2, day(1), "y", "NZL", "free")])
    states, tiers = _states(spark, folder)
    assert states == Counter(
        [(1, day(0), day(2), "USA", "free", "ios", 3), (2, day(0), day(1), "NZL", "free", "ios", 3), (3, day(2), day(2), None, None, "ios", 1)]
    )
    assert tiers == Counter([(1, "xtra", day(0), day(1), 0), (1, "free", day(2), None, 1), (2, "free", day(0), None, 1)])
    # The same day again changes nothing; a corrected day takes a device, a tier and a profile away.
    deliver("active_days", "d0", monday)
    assert _states(spark, folder) == (states, tiers)
    deliver("active_days", "d0", monday[1:2])
    assert _states(spark, folder) == _fresh_states(spark, folder, monkeypatch, tmp_path) != (states, tiers)


def test_files_in_day_folders_tell_their_days(spark, tmp_path):
    rows = spark.createDataFrame([event(1, 1, "a b", ds=day(0)), event(2, 1, "c", ds=day(1))], SOURCE_SCHEMAS["event_log"])
    rows.write.partitionBy("ds").parquet(f"{tmp_path}/a folder/event_log.parquet")
    files = changes.source_files(spark, f"{tmp_path}/a folder", "event_log")
    assert sorted(changes.days_in_files(spark, "event_log", list(files)).values()) == [[str(day(0))], [str(day(1))]]
    assert changes.source_files(spark, f"{tmp_path}/none", "event_log") == {}
