"""Column expressions shared by the models, controls and reports.

All helpers are built from JVM-side Spark functions, so they stay inside
whole-stage code generation. Dates are derived from the epoch instant, which
makes them UTC whatever the session time zone is.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000

# Enum prefixes removed from codes before they reach a report.
STATUS_PREFIX = "STATUS_"
MARKET_PREFIX = "TG_MARKET_"
PRODUCT_TYPE_PREFIX = "PRODUCT_TYPE_"
PLAN_TYPE_PREFIX = "TYPE_"
PERIOD_PREFIX = "PERIOD_"
PROVIDER_PREFIX = "PAYMENT_PROVIDER_"
TRANSACTION_TYPE_PREFIX = "PAYMENT_TRANSACTION_TYPE_"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_ts(value: str | datetime | date) -> datetime:
    """A parameter as an aware UTC datetime; strings use ISO format."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)
    return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)


def ts_lit(value: str | datetime | date) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(utc_ts(value))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(col_or(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: str | Column) -> Column:
    """Instant of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(col_or(d)).cast("long") * F.lit(MICROS_PER_DAY))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 of an instant in UTC."""
    return (F.pmod(F.unix_micros(col_or(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_month(ts: str | Column) -> Column:
    """'yyyy-MM' of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_text(ts: str | Column) -> Column:
    """'HH' of an instant in UTC."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def whole_units_between(start: str | Column, end: str | Column, micros_per_unit: int) -> Column:
    """Whole units from start to end, truncated toward zero."""
    diff = F.unix_micros(col_or(end)) - F.unix_micros(col_or(start))
    return _int_div(diff, micros_per_unit)


def _int_div(value: Column, divisor: int) -> Column:
    # Integral division that truncates toward zero, like SQL `div`.
    return F.when(value >= 0, F.floor(value / F.lit(divisor))).otherwise(-F.floor(-value / F.lit(divisor))).cast("long")


def months_between_utc(end: str | Column, start: str | Column) -> Column:
    """Months from start to end, in UTC, rounded to 8 decimals.

    Whole months from the year and month difference; unless both days of month
    are equal or both are the last day of their month, the difference in day of
    month and time of day is added as a fraction of a 31-day month.
    """
    e, s = col_or(end), col_or(start)
    ed, sd = utc_date(e), utc_date(s)
    whole = (F.year(ed) * 12 + F.month(ed)) - (F.year(sd) * 12 + F.month(sd))
    e_sec = F.pmod(F.unix_micros(e), F.lit(MICROS_PER_DAY)) / F.lit(1_000_000.0)
    s_sec = F.pmod(F.unix_micros(s), F.lit(MICROS_PER_DAY)) / F.lit(1_000_000.0)
    same_day = F.dayofmonth(ed) == F.dayofmonth(sd)
    both_last = (F.last_day(ed) == ed) & (F.last_day(sd) == sd)
    frac = ((F.dayofmonth(ed) - F.dayofmonth(sd)) * F.lit(86_400.0) + (e_sec - s_sec)) / F.lit(31 * 86_400.0)
    months = F.when(same_day | both_last, whole.cast("double")).otherwise(whole + frac)
    return F.round(months, 8)


def strip(c: str | Column, prefix: str) -> Column:
    """Remove every occurrence of a code prefix."""
    return F.replace(col_or(c), F.lit(prefix), F.lit(""))


def minor_to_major(amount: str | Column, decimals: str | Column) -> Column:
    """Minor units to major units, rounded half up to cents in exact decimal
    arithmetic; a null amount or null decimals count as 0."""
    a = F.coalesce(col_or(amount), F.lit(0)).cast("decimal(38,0)")
    scale = F.pow(F.lit(10), F.coalesce(col_or(decimals), F.lit(0))).cast("decimal(38,0)")
    return F.round(a / scale, 2).cast("double")


def first_of(arr: str | Column) -> Column:
    """Element 0 of an array, null for a null or empty array."""
    return F.get(col_or(arr), 0)
