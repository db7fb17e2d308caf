"""Time bucketing from epoch microseconds.

Buckets are computed arithmetically on ``unix_micros`` so that they do not
depend on the session time zone and stay inside whole-stage code generation.
Local dates use a fixed UTC offset given as ``'UTC+7'``, ``'+07:00'`` or
``'UTC'``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_STEP_WORDS = {
    "second": MICROS_PER_SECOND, "minute": MICROS_PER_MINUTE,
    "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY,
}


def step_micros(step: str | int) -> int:
    """Length of a bucket: micros as int, or text like '1 minute', '5 minutes'."""
    if isinstance(step, int):
        return step
    match = re.fullmatch(r"\s*(\d+)?\s*(second|minute|hour|day)s?\s*", step)
    if not match:
        raise ValueError(f"unsupported bucket step: {step!r}")
    return int(match.group(1) or 1) * _STEP_WORDS[match.group(2)]


def offset_minutes(tz: str | int | None) -> int:
    """Minutes east of UTC for a fixed-offset zone such as 'UTC+7' or '+07:00'."""
    if tz is None:
        return 0
    if isinstance(tz, int):
        return tz
    text = tz.strip().upper()
    if text in ("UTC", "Z", "GMT"):
        return 0
    match = re.fullmatch(r"(?:UTC|GMT)?\s*([+-])(\d{1,2})(?::?(\d{2}))?", text)
    if not match:
        raise ValueError(f"unsupported time zone offset: {tz!r}")
    sign = -1 if match.group(1) == "-" else 1
    return sign * (int(match.group(2)) * 60 + int(match.group(3) or 0))


def floor_micros(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))


def bucket(ts: Column | str, step: str | int = "1 minute") -> Column:
    """Start of the bucket holding ``ts`` (a timestamp)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(floor_micros(micros, step_micros(step)))


def local_date(ts: Column | str, tz: str | int | None = None) -> Column:
    """Calendar date of ``ts`` at a fixed UTC offset (UTC by default)."""
    shift = offset_minutes(tz) * MICROS_PER_MINUTE
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) + F.lit(shift)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_clock(ts: Column | str, tz: str | int | None = None) -> Column:
    """``HH:mm:ss`` wall-clock text of ``ts`` at a fixed UTC offset."""
    shift = offset_minutes(tz) * MICROS_PER_MINUTE
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) + F.lit(shift)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    secs = ((of_day - F.pmod(of_day, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                           (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
                           F.pmod(secs, F.lit(60)).cast("int"))


def week_ending_monday(day: Column) -> Column:
    """The first Monday on or after ``day``: weeks run Tuesday to Monday."""
    return F.next_day(F.date_sub(day, 1), "Mon")


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    # Integral division of longs truncates toward zero.
    return ((diff - diff % F.lit(1000)) / F.lit(1000)).cast("long")
