"""Small column helpers shared by the jobs: time, integer money and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,0)"


def ts(value: str) -> Column:
    """A wall-clock UTC literal; all stored times are zone-less UTC."""
    return F.lit(value).cast("timestamp_ntz")


def days_before(as_of: str, days: int) -> Column:
    return F.expr(f"timestampadd(DAY, {-int(days)}, TIMESTAMP_NTZ'{as_of}')")


def hours_before(as_of: str, hours: int) -> Column:
    return F.expr(f"timestampadd(HOUR, {-int(hours)}, TIMESTAMP_NTZ'{as_of}')")


def unix_to_ts(col: Column) -> Column:
    """Unix seconds to a zone-less UTC timestamp, independent of the session time zone."""
    return F.timestamp_add("SECOND", col, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ts_to_unix(col: Column) -> Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_floor(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, floored."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def seconds_half_up(start: Column, end: Column) -> Column:
    """Seconds from start to end rounded half up to a whole number (exact integer arithmetic)."""
    return F.floor((micros_between(start, end) + F.lit(500_000)) / F.lit(1_000_000)).cast("bigint")


def fingerprint(col: Column) -> Column:
    """Sixteen bytes of SHA-256 that stand for a long text id in shuffles; null stays null."""
    return F.unhex(F.substring(F.sha2(col, 256), 1, 32))


def money(col: Column) -> Column:
    """A decimal uint text as an exact integer; NULL when absent or not a number.

    A number of more than 38 digits fits no exact type. It is an error, since leaving it out would make
    totals too low without a sign.
    """
    value = col.try_cast(MONEY)
    too_wide = value.isNull() & (F.length(col) > 38) & col.rlike("^[0-9]+$")
    return F.when(too_wide, F.raise_error(F.concat(F.lit("amount of more than 38 digits: "), col)).cast(MONEY)).otherwise(value)


def pct_half_up(n: Column, total: Column) -> Column:
    """100·n/total rounded half up to two places, as decimal(5,2), with exact integer arithmetic."""
    hundredths = F.floor((n.cast("decimal(38,0)") * 20000 + total) / (total * 2))
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
