"""What leaves the team, what is deleted, what is loaded and what is named in the catalog."""

from __future__ import annotations

import hmac
import json
import re
from datetime import timedelta

from pyspark.sql import functions as F

from engagekit.plans import automation, catalog, erasure, sharing
from engagekit.sources.landing import load_landed_events
from engagekit.sources.tables import event_log
from rows import NOON, active, event


def test_keys_are_hmacs_and_hide_every_id(spark, tables):
    secret = "made up for this test " * 5
    folder = tables(event_log=[
        event(1, 7, "tap_sent", pii_target_profile_id=" 8", note="private"), event(1, 7, "tap_sent", pii_target_profile_id=" 8", note="private"),
        event(2, 8, "tap_sent", pii_target_profile_id="n/a"), event(3, None, "tap_sent", pii_target_profile_id=7),
    ])
    key = lambda n: hmac.new(secret.encode(), str(n).encode(), "sha256").hexdigest()
    got = sharing.pseudonymised_event_export(spark, folder, secret).collect()
    keyed = spark.range(1).join(sharing.hash_pads(spark, secret)).select(sharing.keyed_hash(F.col("id")))
    plan = keyed._jdf.queryExecution().toString().lower()
    pads = [bytes(pad).hex() for pad in sharing.hash_pads(spark, secret).first()]
    assert "inner" in plan and not any(pad[:16] in plan for pad in pads)
    assert sorted((r.event_id, r.actor_key, r.target_key) for r in got) == [(1, key(7), key(8)), (2, key(8), None), (3, None, key(7))]
    assert "private" not in str(got)


def test_erasure_takes_ids_out_and_leaves_the_rest(spark, tables):
    folder = tables(
        event_log=[
            event(1, 20, "tap_sent"), event(2, None, "tap_sent", pii_target_profile_id=20, source="grid", n=120),
            event(3, 1, "tap_sent", pii_target_profile_id=" 20.0", ids=[20, 40, 41]), event(4, 1, "tap_sent", pii_target_profile_id="201"),
            event(5, 1, "tap_sent", price=1.20), (6, 1, NOON, NOON.date(), "tap_sent", "Free", "ios", '{"cut": "20'), (7, 1, NOON, NOON.date(), "x", None, None, None),
        ],
        active_days=[active(20), active(20), active(1)],
    )
    requests = spark.createDataFrame([(20,), (20,), (40,), (None,)], "profile_id long")
    got = {r.table_name: tuple(r)[1:] for r in erasure.erase_profiles(spark, folder, requests).collect()}
    assert got["event_log"] == (7, 1, 3) and got["active_days"] == (3, 2, 0) and got["media"] == (0, 0, 0)
    texts = {r.event_id: r.params for r in erasure.TableStore.for_dataset(spark, folder).read("cleaned_event_log").collect()}
    assert json.loads(texts[2]) == {"pii_target_profile_id": None, "source": "grid", "n": 120}
    assert json.loads(texts[3]) == {"pii_target_profile_id": " .0", "ids": [None, None, 41]}
    assert json.loads(texts[4]) == {"pii_target_profile_id": "201"} and texts[6] == '{"cut": "' and texts[7] is None


def test_erasure_moves_whole_events_once(spark, tables, capsys):
    rows = [event(1, 20, "tap_sent"), event(2, 1, "tap_sent", pii_target_profile_id=20), event(3, None, "tap_sent", n=5)]
    log = event_log(spark, tables(event_log=rows + rows[1:]))
    requests = spark.createDataFrame([(20,)], "profile_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = erasure.clean_events(log, requests)
        kept.explain("formatted")
        assert sorted((r.event_id, r.ids) for r in kept.select("event_id", "ids").collect()) == [(2, ["20"]), (2, ["20"]), (3, None), (3, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[[^\]]*params#", capsys.readouterr().out)) == 1


def test_landed_files_load_by_day_and_broken_lines_stand_apart(spark, tmp_path):
    def land(ds, *lines):
        (tmp_path / f"in/ds={ds}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"in/ds={ds}/part.json").write_text("\n".join(lines))

    line = json.dumps({"event_id": 1, "timestamp": 1742472000123, "event_name": "Tap ", "params": '{"a": "é\\n"}', "os_platform": ""})
    land("2025-03-20", line, line, '{"event_id": 2, "params": "made up and cut o')
    land("2025-03-21", line)
    load = lambda **k: load_landed_events(spark, f"{tmp_path}/in", f"{tmp_path}/log", "milliseconds", **k).collect()
    got = load()
    assert len(got) == 3 and {tuple(r)[:3] for r in got} == {(1, None, NOON + timedelta(milliseconds=123))}
    assert {tuple(r)[4:] for r in got} == {("Tap ", None, "", '{"a": "é\\n"}')}
    land("2025-03-20", line)
    land("2025-03-21", line, line, line)
    assert len(load(days=["2025-03-20"])) == 2


def test_scripts_and_farms_are_found(spark, tables):
    people = [event(n, n, "app_opened") for n in range(1, 8)]
    script = [event(100 + n, 50, "app_opened", 30 * n - 700) for n in range(46)]
    folder = tables(event_log=people + script, active_days=[active(n, device="farm" if n > 2 else f"d{n}") for n in range(1, 8)])
    got = {r.profile_id: r.reasons for r in automation.automated_profile_detection(spark, folder).collect()}
    assert got == {50: ["volume", "no_rest"], **{n: ["shared_device"] for n in range(3, 8)}}
