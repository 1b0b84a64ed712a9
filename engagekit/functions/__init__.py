"""Column expressions: payload fields, the id rule, clock arithmetic, flags and tags."""

from engagekit.functions.columns import (
    PAYLOAD_KEYS,
    add_minutes,
    any_flag,
    ci_equals,
    ci_isin,
    count_when,
    flag,
    hour_diff,
    hour_index,
    integer_id,
    minute_diff,
    minute_index,
    pair_key,
    parse_payload,
    payload_is_object,
)

__all__ = [
    "PAYLOAD_KEYS",
    "add_minutes",
    "any_flag",
    "ci_equals",
    "ci_isin",
    "count_when",
    "flag",
    "hour_diff",
    "hour_index",
    "integer_id",
    "minute_diff",
    "minute_index",
    "pair_key",
    "parse_payload",
    "payload_is_object",
]
