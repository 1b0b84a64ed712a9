"""Column expressions shared by the jobs.

Payload fields are read once from the JSON text of ``params``; ids follow one
integer rule; clock differences count crossed minute or hour boundaries. All of
them are native Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload keys the jobs read, and the struct they are parsed into. Every value is
# kept as text: strings unquoted, numbers and booleans as written.
PAYLOAD_KEYS = ("pii_target_profile_id", "feature", "source", "type", "boost", "filter", "sku", "price_micros")
PAYLOAD_SCHEMA = ", ".join(f"`{k}` string" for k in PAYLOAD_KEYS)

# An id is an optional minus sign and digits, after trimming blanks.
_INTEGER_TEXT = r"^-?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_is_object(params: str | Column) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or broken text)."""
    return F.json_object_keys(_col(params)).isNotNull()


def parse_payload(params: str | Column) -> Column:
    """Struct of the payload keys as text, parsed once.

    Broken text, arrays, scalars and empty text leave every field NULL; keys are
    case-sensitive. Catalyst prunes the struct to the fields a job reads.
    """
    return F.from_json(_col(params), PAYLOAD_SCHEMA)


def integer_id(text: str | Column) -> Column:
    """Text that is an integer after trimming blanks, as a bigint; otherwise NULL.

    ``'123.0'``, ``'+5'``, ``'n/a'`` and ``''`` are not ids, and out-of-range digits give NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def minute_index(ts: str | Column) -> Column:
    """Whole minutes since the epoch of a timestamp truncated to the minute (session zone UTC)."""
    return F.floor(F.unix_micros(_col(ts).cast("timestamp")) / F.lit(60_000_000))


def hour_index(ts: str | Column) -> Column:
    return F.floor(F.unix_micros(_col(ts).cast("timestamp")) / F.lit(3_600_000_000))


def minute_diff(start: str | Column, end: str | Column) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the minute first, so 10:59:59 to 11:00:01 is one
    minute, as a calendar ``datediff`` counts it.
    """
    return minute_index(end) - minute_index(start)


def hour_diff(start: str | Column, end: str | Column) -> Column:
    """Signed number of hour boundaries crossed from ``start`` to ``end``."""
    return hour_index(end) - hour_index(start)


def add_minutes(ts: str | Column, minutes: int) -> Column:
    return _col(ts) + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def flag(pred: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0)).cast("int")


def any_flag(pred: Column) -> Column:
    """Aggregate: 1 if any row satisfies ``pred``, else 0."""
    return F.max(flag(pred)).cast("int")


def count_when(pred: Column) -> Column:
    """Aggregate: number of rows satisfying ``pred``."""
    return F.count(F.when(pred, F.lit(1)))


def ci_equals(c: str | Column, value: str) -> Column:
    """Case-insensitive comparison, as the reports fold names and tiers."""
    return F.lower(_col(c)) == F.lit(value.lower())


def ci_isin(c: str | Column, values) -> Column:
    return F.lower(_col(c)).isin([v.lower() for v in values])


def pair_key(a: str | Column, b: str | Column, sep: str = ":") -> Column:
    """Order-free key of two ids, ``least<sep>greatest``; NULL when either id is NULL.

    ``least`` and ``greatest`` skip NULLs in Spark, which would invent a
    self-pair, so the NULL case is guarded explicitly.
    """
    x, y = _col(a), _col(b)
    key = F.concat(
        F.least(x, y).cast("string"), F.lit(sep), F.greatest(x, y).cast("string")
    )
    return F.when(x.isNotNull() & y.isNotNull(), key)
