"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Accepted formats for a report's start and end bounds.
_BOUND_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%d",
)

# Timestamp format in text feeds: a date, then an optional time with up to nine fractional digits.
_FEED_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?\z"
)

# The Gregorian calendar repeats every 400 years, so any date has an equivalent in 2000-2399.
_CYCLE_START = date(2000, 1, 1)
_CYCLE_YEARS = 400
_CYCLE_DAYS = 146_097


class Day(int):
    """A date as days since the Unix epoch. Unlike ``date``, it covers Spark's full year range.

    A timestamp written in the wrong unit upstream can fall far beyond the year 9999.
    """

    @classmethod
    def of(cls, value: date) -> Day:
        """Convert a date or datetime to an epoch day."""
        return cls(value.toordinal() - date(1970, 1, 1).toordinal())

    @classmethod
    def parse(cls, text: str) -> Day:
        """Parse a ``year-month-day`` string."""
        year, month, day = map(int, text.rsplit("-", 2))
        cycles, years = divmod(year - _CYCLE_START.year, _CYCLE_YEARS)
        return cls(
            cls.of(date(_CYCLE_START.year + years, month, day)) + cycles * _CYCLE_DAYS
        )

    def __repr__(self) -> str:
        """Format the date as Spark does, with a sign on years outside 0000-9999."""
        cycles, days = divmod(self - Day.of(_CYCLE_START), _CYCLE_DAYS)
        cycle_date = _CYCLE_START + days * DAY
        year = cycle_date.year + cycles * _CYCLE_YEARS
        return f"{year:{'04' if 0 <= year <= 9999 else '+05'}}-{cycle_date:%m-%d}"


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def time_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``F.lit(datetime)`` would be timezone-aware."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def _epoch() -> Column:
    return time_literal(datetime(1970, 1, 1))


def steps_between(end: Column, start: Column, step: timedelta) -> Column:
    """Return the number of whole steps from ``start`` to ``end``."""
    return F.call_function("div", end - start, interval(step))


def elapsed_seconds(end: Column, start: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return steps_between(end, start, MICROSECOND) / 1e6


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + interval(MICROSECOND) * micros


def micros_into_period(time: Column, period: timedelta) -> Column:
    """Return a timestamp's offset from the start of its period, in microseconds."""
    return F.pmod(
        steps_between(time, _epoch(), MICROSECOND), F.lit(period // MICROSECOND)
    )


def period_window(time: Column, period: timedelta) -> Column:
    """Return the tumbling window ``(start, end)`` containing a timestamp, or null for null input.

    Spark allows only one window expression per ``select`` or ``groupBy``.
    """
    # Coalesce first because F.window drops rows with a null timestamp.
    bounds = F.window(
        F.coalesce(time, _epoch()), f"{period // MICROSECOND} microseconds"
    )
    return F.when(time.isNotNull(), bounds)


def period_start(time: str, period: timedelta) -> Column:
    """Truncate the named timestamp column to the start of its period."""
    return period_window(F.col(time), period)["start"]


def hour_start(time: str) -> Column:
    """Truncate the named timestamp column to the hour."""
    return period_start(time, HOUR)


def hour_ceiling(time: str) -> Column:
    """Round the named timestamp column up to the hour, leaving whole hours unchanged."""
    timestamp = F.col(time)
    hour = period_window(timestamp, HOUR)
    return F.when(hour["start"] == timestamp, timestamp).otherwise(hour["end"])


def epoch_hour_sql(time: str) -> str:
    """Build SQL that converts the named timestamp column to whole hours since the Unix epoch."""
    return f"unix_date(date(`{time}`)) * 24L + hour(`{time}`)"


def add_lookback_days(days: Iterable[Day], lookback_days: int) -> list[Day]:
    """Return the given days and the ``lookback_days`` before each, deduplicated and sorted."""
    return sorted(
        {Day(day - offset) for day in days for offset in range(lookback_days + 1)}
    )


def on_days(time: str, days: Iterable[Day]) -> Column:
    """Build a predicate for whether the named timestamp or date column falls on one of ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(
        f"CAST(`{time}` AS DATE) IN ({date_literals})" if date_literals else "false"
    )


def parse_feed_time(text: Column) -> Column:
    """Parse an ISO-like feed timestamp, truncated to microseconds. Return null if it is invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_FEED_TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))


def parse_bound(bound: str | datetime) -> datetime:
    """Parse a report's start or end bound. Zero-padding of months and days is optional."""
    if isinstance(bound, datetime):
        if bound.tzinfo is not None:
            raise ValueError(f"times are zoneless, but {bound} has a zone")
        return bound
    for fmt in _BOUND_FORMATS:
        try:
            return datetime.strptime(bound.strip().replace("T", " "), fmt)
        except ValueError:
            continue
    raise ValueError(f"cannot read {bound!r} as a time such as '2021-11-20 09:00:00'")
