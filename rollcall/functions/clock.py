"""Time-of-day arithmetic and formatting on wall-clock (TIMESTAMP_NTZ) columns.

Tap times are school wall-clock times stored without a zone, so every expression
here works on the wall clock directly and gives the same answer under any
session time zone.  Durations are exact integer microseconds and are truncated to
whole seconds only when formatted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian month names, January to December, used in report titles and file names
MONTH_NAMES = [
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
]

# the school's wall clock is Asia/Jakarta, a fixed UTC+7 zone without daylight saving
SCHOOL_ZONE = "Asia/Jakarta"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_of_day(ts) -> Column:
    """Microseconds since midnight of a wall-clock timestamp, fraction kept."""
    ts = col(ts)
    return (
        (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60) * 1_000_000
        + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )


def seconds_of_day(ts) -> Column:
    """Whole seconds since midnight (fraction dropped)."""
    ts = col(ts)
    return F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60 + F.second(ts).cast("long")


def diff_micros(start, end) -> Column:
    """``end - start`` in microseconds for two wall-clock timestamps.

    Computed from the calendar days and times of day, so no session time zone (and no
    daylight-saving shift in it) enters the difference."""
    start, end = col(start), col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * 86_400_000_000 + micros_of_day(end) - micros_of_day(start)


def hms_of_duration(micros) -> Column:
    """Format a non-negative duration in microseconds as HH:mm:ss, fraction truncated."""
    s = F.floor(col(micros) / F.lit(1_000_000)).cast("long")
    return F.format_string(
        "%02d:%02d:%02d", F.floor(s / 3600).cast("long"), F.floor((s % 3600) / 60).cast("long"), s % 60
    )


def hms(ts) -> Column:
    """HH:mm:ss of a wall-clock timestamp, fraction truncated.

    Built from the time-of-day fields rather than ``date_format``, which would pass the
    value through the session time zone and shift times inside a daylight-saving gap."""
    ts = col(ts)
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts)))


def hm(ts) -> Column:
    """HH:mm of a wall-clock timestamp."""
    ts = col(ts)
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d", F.hour(ts), F.minute(ts)))


def wall_text(ts) -> Column:
    """yyyy-MM-dd HH:mm:ss of a wall-clock timestamp, fraction truncated."""
    ts = col(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts),
                                                  F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def instant_literal(value) -> Column:
    """A TIMESTAMP (instant) literal; a value without a zone is read as UTC."""
    return F.timestamp_micros(F.lit(_utc_micros(value)))


def _utc_micros(value) -> int:
    d = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    if d.tzinfo is None:
        d = d.replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp()) * 1_000_000 + d.microsecond


def instant_micros(ts) -> Column:
    """Microseconds since the epoch of an instant (TIMESTAMP) column."""
    return F.unix_micros(col(ts))


def local_date(instant, zone: str = SCHOOL_ZONE) -> Column:
    """Calendar date of an instant on the wall clock of ``zone``, independent of the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), col(instant)))


def utc_hour(instant) -> Column:
    """An instant truncated to the whole hour in UTC, independent of the session zone."""
    m = F.unix_micros(col(instant))
    return F.timestamp_micros(F.floor(m / F.lit(3_600_000_000)).cast("long") * 3_600_000_000)


def rolled_date(year, month, day_of_month) -> Column:
    """First day of (year, month) plus ``day_of_month - 1`` days; day 0 and overflow roll over."""
    first = F.make_date(col(year), F.lit(1), F.lit(1))
    return F.date_add(F.add_months(first, col(month) - 1), col(day_of_month) - 1)


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next month."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month // 12), month % 12 + 1, 1)
    return first, nxt


def month_name(month: int) -> str:
    return MONTH_NAMES[month - 1] if 1 <= month <= 12 else ""


def in_day_range(ts, start: dt.date, end_exclusive: dt.date) -> Column:
    """``start <= ts < end_exclusive`` for a wall-clock timestamp, written as a range so it
    reaches the Parquet scan as pushed filters."""
    ts = col(ts)
    return (ts >= ntz_literal(dt.datetime.combine(start, dt.time()))) & (
        ts < ntz_literal(dt.datetime.combine(end_exclusive, dt.time()))
    )
