"""Sources and sinks: declared schemas, table readers and the versioned result store."""

from engagekit.sources.schemas import SOURCE_SCHEMAS
from engagekit.sources.store import TableStore, shared_root
from engagekit.sources.tables import (
    active_days,
    boost_sessions,
    day_range,
    event_day_range,
    event_log,
    media,
    midnight_range,
    profile_days,
    read_source,
    secondary_images,
)

__all__ = [
    "SOURCE_SCHEMAS",
    "TableStore",
    "shared_root",
    "active_days",
    "boost_sessions",
    "day_range",
    "event_day_range",
    "event_log",
    "media",
    "midnight_range",
    "profile_days",
    "read_source",
    "secondary_images",
]
