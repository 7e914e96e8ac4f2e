"""Calendar expressions on epoch seconds and dates, rendered in UTC.

All helpers compute from epoch arithmetic, so their output does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(epoch_s: Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(SECONDS_PER_DAY)).cast("int"))


def day_key(epoch_s: Column) -> Column:
    """``yyyyMMdd`` of epoch seconds in UTC."""
    return F.date_format(utc_date(epoch_s), "yyyyMMdd")


def minute_key(epoch_s: Column) -> Column:
    """``yyyyMMddHHmm`` of epoch seconds in UTC."""
    sod = F.pmod(epoch_s, F.lit(SECONDS_PER_DAY))
    hh = F.lpad(F.floor(sod / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("string"), 2, "0")
    return F.concat(day_key(epoch_s), hh, mm)


def bucket_start(epoch_s: Column, seconds: int) -> Column:
    """Start of the fixed bucket holding epoch seconds, e.g. 300 for five minutes."""
    return (F.floor(epoch_s / F.lit(seconds)) * F.lit(seconds)).cast("bigint")


def weekday_sunday0(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def week_end_sunday(d: Column) -> Column:
    """The last Sunday on or before the date (end of its reporting week)."""
    return F.date_sub(d, weekday_sunday0(d))


def week_number(d: Column) -> Column:
    """Week number where weeks run Monday to Sunday and week 1 holds 1 January.

    It is the day of year of the Sunday that ends the date's Monday-to-Sunday
    week, minus one, divided by seven, plus one. This is not the ISO week.
    """
    sunday_after = F.date_add(d, (F.lit(6) - F.weekday(d)).cast("int"))
    return (F.floor((F.dayofyear(sunday_after) - 1) / 7) + 1).cast("int")


def month_bounds(d: Column) -> dict[str, Column]:
    """First and last day and first and last instant (UTC) of the date's month."""
    first = F.trunc(d, "month")
    last = F.last_day(d)
    first_instant = F.timestamp_seconds(F.unix_date(first).cast("bigint") * SECONDS_PER_DAY)
    last_instant = F.timestamp_seconds(F.unix_date(last).cast("bigint") * SECONDS_PER_DAY + SECONDS_PER_DAY - 1)
    return {"month_start": first, "month_end": last,
            "first_instant": first_instant, "last_instant": last_instant}


def nth_day_of_month(d: Column, n: int) -> Column:
    return F.make_date(F.year(d), F.month(d), F.lit(n))


def lookback_periods(end: Column, back: int = 29) -> dict[str, Column]:
    """Current period ``[end-back, end]`` and the equally long one before it."""
    return {"current_start": F.date_sub(end, back), "current_end": end,
            "previous_start": F.date_sub(end, 2 * back + 1), "previous_end": F.date_sub(end, back + 1)}


def parse_time_text(text_col: Column, fmt: str) -> Column:
    """Text in a pattern such as ``yyyy-MM-dd HH:mm:ss`` to a timestamp; null when unparsable."""
    return F.try_to_timestamp(text_col, F.lit(fmt))


def reformat_day(text_col: Column, from_fmt: str = "yyyyMMdd", to_fmt: str = "yyyy-MM-dd") -> Column:
    """Re-render day text, e.g. ``20260302`` to ``2026-03-02``."""
    return F.date_format(F.try_to_timestamp(text_col, F.lit(from_fmt)), to_fmt)


def parse_delimited_events(lines: Column, schema: str = "key STRING, ts_ms BIGINT", sep: str = ",") -> Column:
    """``key,epoch_ms`` text lines to a typed struct; malformed lines give null fields."""
    return F.from_csv(lines, schema, {"sep": sep, "mode": "PERMISSIVE"})


def seconds_into_current_minute(seconds: Column, now: Column | None = None) -> Column:
    """A timestamp at the given second of the current (or given) minute."""
    base = F.date_trunc("minute", now if now is not None else F.current_timestamp())
    return base + F.make_interval(secs=seconds)
