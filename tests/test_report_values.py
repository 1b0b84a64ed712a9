"""Report tables on small made-up sources, with the values that their rules give."""

from __future__ import annotations

from datetime import timedelta

import pytest

from engagekit.plans import attribution, boost_reports
from rows import NOON, event

DATES = {"start": "2025-03-18", "end": "2025-03-22"}
AT = lambda minutes: NOON + timedelta(minutes=minutes)
to = lambda target: {"pii_target_profile_id": target}


def _sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def boosts(tables) -> str:
    bought = lambda number, profile, minutes, feature="boost", tier="Free": event(number, profile, "purchase_completed", minutes, tier=tier, feature=feature)
    return tables(
        event_log=[
            bought(1, 7, 0), bought(1, 7, 0), bought(2, 7, 130, tier="XTRA"), bought(3, 7, 900, "boost "), bought(4, None, 0, "Boost", "XTRA"),
            event(10, 1, "profile_viewed", 5, **to("7")), event(11, 3, "chat_sent", 100, **to("7")), event(12, 2, "tap_sent", 140, **to(7)),
            event(20, 7, "viewed_me_profile_clicked", 6, boost=True, **to("1")), event(20, 7, "viewed_me_profile_clicked", 6, boost=True, **to("1")),
            event(21, 7, "viewed_me_profile_clicked", 7, boost="True", **to("1")),
            event(22, 7, "tap_sent", 4, **to("1")), event(23, 7, "tap_sent", 5, **to("1")), event(23, 7, "tap_sent", 5, **to("1")),
            event(24, 7, "Tap_Sent", 8, **to("1")), event(25, 7, "chat_sent", 200, **to("2")), event(26, 7, "profile_blocked", 201, **to("3")),
            event(27, 7, "chat_sent", 202, **to("n/a")), event(28, 9, "tap_sent", 203, **to("7")),
        ],
        boost_sessions=[
            (1, 7, AT(0), AT(60), 10, None, 1), (2, 7, AT(130), AT(190), 20, 4, None), (3, 7, AT(0), None, 99, 99, 99), (4, 8, AT(0), AT(60), 5, 5, 5),
        ],
    )


def test_buyers_have_their_cadence_mode_and_sessions(spark, boosts):
    assert _sorted(attribution.boost_purchaser_summary(spark, boosts, **DATES)) == [
        (7, "Free", "ios", 3, 65 / 60, 15.0, 4.0, 1.0, 10.0, None, 1.0),
        (None, "XTRA", "ios", 1, None, None, None, None, None, None, None),
    ]


def test_replies_answer_earlier_boosted_attention(spark, boosts):
    replies = [
        (7, 1, "tap_sent", AT(4), 0, 0), (7, 1, "tap_sent", AT(5), 1, 0), (7, 2, "chat_sent", AT(200), 1, 1),
        (7, 3, "profile_blocked", AT(201), 0, 0), (7, None, "chat_sent", AT(202), 0, 0),
    ]
    clicks = [(7, 1, "viewed_me_profile_clicked", AT(6), 1, None)] * 2 + [(7, 1, "viewed_me_profile_clicked", AT(7), 0, None)]
    assert _sorted(attribution.boost_outbound_attribution(spark, boosts, **DATES)) == sorted(replies + clicks, key=repr)
    assert _sorted(attribution.boost_attribution_chain(spark, boosts, **DATES)) == sorted(replies + clicks, key=repr)
    assert _sorted(boost_reports.boost_attributed_share(spark, boosts, **DATES)) == [(7, 4, 2, 1, 0.5)]
    assert _sorted(boost_reports.boost_response_rate(spark, boosts, **DATES)) == [(7, 2, 2, 1.0)]
