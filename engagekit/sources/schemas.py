"""Declared schemas of the six sources.

Every reader applies these schemas instead of trusting what a file says about
itself, so a file with a drifted type fails loudly at read time rather than
silently changing a join key.
"""

from pyspark.sql import types as T

EVENT_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("ds", T.DateType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("app_category", T.StringType()),
        T.StructField("os_platform", T.StringType()),
        T.StructField("params", T.StringType()),
    ]
)

ACTIVE_DAYS = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("app_category", T.StringType()),
        T.StructField("os_platform", T.StringType()),
    ]
)

PROFILE_DAYS = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("displayname", T.StringType()),
    ]
)

BOOST_SESSIONS = T.StructType(
    [
        T.StructField("boost_session_id", T.LongType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("views_count", T.LongType()),
        T.StructField("taps_count", T.LongType()),
        T.StructField("chats_count", T.LongType()),
    ]
)

MEDIA = T.StructType(
    [
        T.StructField("media_id", T.LongType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("isprimary", T.IntegerType()),
    ]
)

SECONDARY_IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)

SOURCE_SCHEMAS = {
    "event_log": EVENT_LOG,
    "active_days": ACTIVE_DAYS,
    "profile_days": PROFILE_DAYS,
    "boost_sessions": BOOST_SESSIONS,
    "media": MEDIA,
    "secondary_images": SECONDARY_IMAGES,
}
