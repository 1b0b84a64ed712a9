"""Jobs on small made-up tables, with the rows that their rules give."""

from __future__ import annotations

import json
from datetime import date

from engagekit.plans import attribution, boost_reports, event_logs
from rows import NOON, active, day, event

def test_intervals_are_closed_and_the_latest_one_needs_an_earlier_one(spark, tables):
    boost = {"feature": "boost"}
    folder = tables(
        event_log=[
            event(1, 7, "purchase_completed", 0, **boost), event(2, 7, "purchase_completed", 120, **boost),
            event(3, 8, "purchase_completed", 0, **boost),
            event(4, 1, "profile_viewed", -1, pii_target_profile_id="7"), event(5, 1, "PROFILE_VIEWED", 0, pii_target_profile_id=7),
            event(6, 1, "tap_sent", 60, pii_target_profile_id=" 7"), event(7, 1, "chat_sent", 61, pii_target_profile_id="7"),
            event(8, 1, "chat_sent", 180, pii_target_profile_id="7"), event(8, 1, "chat_sent", 180, pii_target_profile_id="7"),
            event(9, None, "tap_sent", 5, pii_target_profile_id="8"), event(10, 1, "tap_sent", 5, pii_target_profile_id="n/a"),
            event(11, 1, "tap_sent", 5, pii_target_profile_id="9"),
        ],
        boost_sessions=[(1, 7, NOON, None, 1, 1, 1), (2, 8, NOON, None, 1, 1, 1)],
    )
    got = attribution.boost_inbound_attribution(spark, folder, start="2025-03-18", end="2025-03-22").collect()
    minute = lambda r: int((r.event_ts - NOON).total_seconds() // 60)
    assert sorted((r.target_profile_id, minute(r), r.event_name, r.is_boost, r.is_latest_boost) for r in got) == [
        (7, -1, "profile_viewed", 0, 0), (7, 0, "profile_viewed", 1, 0), (7, 60, "tap_sent", 1, 0), (7, 61, "chat_sent", 0, 0),
        (7, 180, "chat_sent", 1, 1), (8, 5, "tap_sent", 1, 0),
    ]


def test_rows_added_to_a_loaded_day_are_read(spark, tables):
    boost = {"feature": "boost"}
    view = event(2, 1, "profile_viewed", 5, pii_target_profile_id="7")
    folder = tables(event_log=[event(1, 7, "purchase_completed", 0, **boost), view], boost_sessions=[(1, 7, NOON, None, 1, 1, 1)])
    days = {"start": "2025-03-18", "end": "2025-03-22"}
    assert event_logs.event_log_daily_upsert(spark, folder).count() == 2
    assert attribution.boost_inbound_attribution(spark, folder, **days).count() == 1
    tables(
        event_log=[event(3, 8, "purchase_completed", 0, **boost), event(4, 1, "tap_sent", 5, pii_target_profile_id="8")],
        boost_sessions=[(2, 8, NOON, None, 1, 1, 1)],
    )
    assert event_logs.event_log_daily_upsert(spark, folder).count() == 4
    assert attribution.boost_inbound_attribution(spark, folder, **days).count() == 2


def test_engagers_return_within_a_week_or_not(spark, tables):
    seen = lambda number, profile, minutes, target=7: event(number, profile, "profile_viewed", minutes, pii_target_profile_id=str(target))
    folder = tables(
        event_log=[
            event(1, 7, "purchase_completed", 0, feature="boost"), event(2, 8, "purchase_completed", 0, feature="boost"),
            seen(3, 1, 5), seen(4, 1, 9, 8), seen(5, 2, 5), seen(6, 3, 5), seen(7, 4, 90), seen(8, 7, 5), seen(9, None, 5), seen(10, 5, 5),
        ],
        active_days=[
            active(1), active(1, day(7)), active(1, day(7), "e"), active(1, day(9)), active(2, day(8)), active(3), active(4, day(1)),
        ],
        boost_sessions=[(1, 7, NOON, None, 1, 1, 1)],
    )
    got = boost_reports.boost_engager_return(spark, folder, "2025-03-18", "2025-03-22").collect()
    assert sorted((r.profile_id, r.n_buyers, str(r.next_active_ds), r.returned) for r in got) == [
        (1, 2, str(day(7)), 1), (2, 1, str(day(8)), 0), (3, 1, "None", 0), (5, 1, "None", 0),
    ]


def test_weekly_figures_are_independent_and_whole(spark, tables):
    week = 7 * 24 * 60
    view = lambda number, minutes: event(number, 1, "profile_viewed", minutes, pii_target_profile_id="7")
    sunday_evening = (3 * 24 + 8) * 60
    folder = tables(
        event_log=[
            event(1, 7, "purchase_completed", 0, feature="boost"), event(2, 7, "purchase_completed", 60, feature="boost"),
            event(3, None, "purchase_completed", 0, feature="boost"),
            event(4, 7, "purchase_completed", 2 * week, day(14), feature="boost"),
            view(5, 5), view(6, sunday_evening), view(7, week), view(8, 2 * week + 61),
            event(9, 7, "tap_sent", 10, pii_target_profile_id="1"), event(10, 7, "tap_sent", 1, pii_target_profile_id="1"),
        ],
        boost_sessions=[(1, 7, NOON, None, 1, 1, 1)],
    )
    got = boost_reports.boost_weekly_scorecard(spark, folder, "2025-03-17", "2025-04-06").orderBy("week_start").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 3, 2, 1, 2, 1, 0.5), (0, 0, 0, 0, 0, 0, 0, None), (1, 0, 1, 1, 0, 0, 0, 0.0)]


def test_change_after_a_first_boost_against_like_profiles(spark, tables):
    tap = lambda number, target, days: event(number, 9, "tap_sent", days * 24 * 60, day(days), pii_target_profile_id=str(target))
    folder = tables(
        event_log=[
            event(1, 7, "purchase_completed", 0, feature="Boost"), event(2, 7, "purchase_completed", 3000, feature="boost"),
            event(3, 8, "purchase_completed", 0, feature="boost"),
            tap(4, 7, 1), tap(5, 7, 7), tap(5, 7, 7), tap(6, 7, 8), tap(7, 7, 0), tap(8, 7, -7), tap(9, 7, -8),
            tap(10, 1, 2), tap(11, 1, 3), tap(12, 1, 4), tap(13, 3, 4), tap(14, 8, 2),
        ],
        active_days=[active(7), active(8, country=None), active(1), active(2, tier="xtra"), active(2, device="e"), active(3, country="NZL"), active(4, day(1))],
    )
    got = boost_reports.boost_after_effect(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == [(7, NOON.date(), 1, 2, 1.5, -0.5), (8, NOON.date(), 1, 0, None, None)]
