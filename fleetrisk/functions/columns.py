"""Column expressions shared by the fleet safety operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Dates are derived from the UTC instant directly,
so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000

UTC = dt.timezone.utc


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def ts_literal(value: dt.datetime) -> Column:
    """Timestamp literal for an instant; naive datetimes are read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def midnight_utc(date_col: str | Column) -> Column:
    """Midnight UTC of a date as a timestamp."""
    return F.timestamp_micros(F.unix_date(col(date_col)).cast("long") * MICROS_PER_DAY)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero (may be negative)."""
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.when(diff >= 0, F.floor(diff / MICROS_PER_SECOND)).otherwise(
        F.ceil(diff / MICROS_PER_SECOND)
    )


def whole_hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from start to end, truncated toward zero."""
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.when(diff >= 0, F.floor(diff / MICROS_PER_HOUR)).otherwise(
        F.ceil(diff / MICROS_PER_HOUR)
    )


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from start to end."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / MICROS_PER_HOUR


def rare_flag(event_type: str | Column = "event_type", fault_code: str | Column = "fault_code") -> Column:
    """Three-valued rare-event flag.

    True when the type starts with RARE or the fault code is RARE_FAULT; false when
    neither holds and the fault code is known; null otherwise (SQL OR semantics).
    """
    return col(event_type).startswith("RARE") | (col(fault_code) == F.lit("RARE_FAULT"))


def safety_score(critical: str | Column, total: str | Column) -> Column:
    """max(0, 100 - 20 * critical - 2 * total) as a double: a critical event costs 22."""
    raw = F.lit(100) - F.lit(20) * col(critical) - F.lit(2) * col(total)
    return F.when(raw > 0, raw).otherwise(F.lit(0)).cast("double")


def sunday_week(date_col: str | Column) -> Column:
    """Week of the year starting on Sunday, 0-53; days before the first Sunday are week 0."""
    d = col(date_col)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / 7).cast("long")


def iso_weekday(date_col: str | Column) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(col(date_col)).cast("long")


def portable_hash(value: str | Column) -> Column:
    """Non-negative 60-bit hash from the md5 text digest.

    The same value is produced by any engine with md5 and hex parsing, so
    placeholder attributes can be recomputed outside Spark.
    """
    return F.conv(F.substring(F.md5(col(value).cast("string")), 1, 15), 16, 10).cast("long")


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero (Spark's ROUND uses HALF_UP on decimals)."""
    return F.round(col(c), digits)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is null or zero."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when den is zero."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def run_id(prefix: str, run_timestamp: dt.datetime) -> str:
    """Run identifier such as CP_20250602_000000 (UTC)."""
    ts = run_timestamp if run_timestamp.tzinfo else run_timestamp.replace(tzinfo=UTC)
    return prefix + ts.astimezone(UTC).strftime("%Y%m%d_%H%M%S")


def as_utc(value: dt.datetime) -> dt.datetime:
    return value if value.tzinfo else value.replace(tzinfo=UTC)
