"""Made-up rows of the sources for tests: one moment, and events and active days around it."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

NOON = datetime(2025, 3, 20, 12)


def event(number, profile, name, minutes=0, ds=NOON.date(), tier="Free", **params):
    return (number, profile, NOON + timedelta(minutes=minutes), ds, name, tier, "ios", json.dumps(params))


def active(profile, ds=NOON.date(), device="d", country="AUS", tier="XTRA"):
    return (profile, ds, device, country, tier, "ios")


def day(n) -> date:
    return NOON.date() + timedelta(days=n)
