"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values.

Spark's ``date_trunc`` and ``timestampdiff`` interpret these values in the session time zone and shift any that fall in
a DST gap. These functions use integer microseconds instead, so results don't depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from tallybook.functions.expressions import Sql, literal

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
UNIX_EPOCH = datetime(1970, 1, 1)
UNIX_EPOCH_OFFSET = UNIX_EPOCH - datetime.min


def to_local_micros(timestamp: Sql, zone: str = "UTC") -> Sql:
    """Convert a UTC ``timestamp`` to local time in ``zone``, as microseconds since 0001-01-01.

    The result is never negative, so integer division rounds it down. The conversion uses ``from_utc_timestamp``, which
    resolves the time zone once; ``convert_timezone`` resolves it for every row and is several times slower.
    """
    if zone == "UTC":
        return _micros_since(datetime.min, timestamp)
    local_ts = f"from_utc_timestamp(timestamp_micros({_micros_since(UNIX_EPOCH, timestamp)}), {literal(zone)})"
    return f"(unix_micros({local_ts}) + {UNIX_EPOCH_OFFSET // MICROSECOND})"


def _micros_since(epoch: datetime, timestamp: Sql) -> Sql:
    return f"(({timestamp} - {literal(epoch)}) div {literal(MICROSECOND)})"


def slot(timestamp: Sql, duration: timedelta, zone: str = "UTC") -> Sql:
    """Return the index of the fixed-duration time bucket containing ``timestamp``."""
    return f"({to_local_micros(timestamp, zone)} div {duration // MICROSECOND})"


def to_local_date(timestamp: Sql, zone: str) -> Sql:
    """Convert a UTC ``timestamp`` to the local date in ``zone``."""
    return f"date_from_unix_date(CAST({slot(timestamp, DAY, zone)} - {UNIX_EPOCH_OFFSET.days} AS int))"


def first_day(timestamp: Sql, unit: str) -> Sql:
    """Truncate a date or timestamp to the first date of its ``day``, ``week`` (starting Monday) or ``month``."""
    date_expr = f"CAST({timestamp} AS date)"
    return date_expr if unit == "day" else f"trunc({date_expr}, {literal(unit)})"


def period_start(timestamp: Sql, unit: str) -> Sql:
    """Return ``first_day`` as a timestamp at midnight."""
    return f"CAST({first_day(timestamp, unit)} AS timestamp_ntz)"


def elapsed(start: Sql, end: Sql, unit: timedelta, zone: str = "UTC") -> Sql:
    """Count whole units of wall-clock time elapsed in ``zone``: 10:00:59 to 10:01:01 is 0 minutes."""
    return f"(({to_local_micros(end, zone)} - {to_local_micros(start, zone)}) div {unit // MICROSECOND})"


def boundaries(start: Sql, end: Sql, unit: timedelta, zone: str = "UTC") -> Sql:
    """Count wall-clock unit boundaries crossed in ``zone``: 10:00:59 to 10:01:01 is 1 minute."""
    return f"({slot(end, unit, zone)} - {slot(start, unit, zone)})"
