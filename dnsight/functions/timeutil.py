"""Time handling that never depends on the session time zone.

Log times are epoch seconds. Analyses work on local wall-clock time
(a ``timestamp_ntz``) in a named zone, so clocks that skip or repeat an
hour at a daylight-saving change do so in the results too.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Chicago"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# No zone on Earth is more than 14 hours from UTC; a day of slack also
# covers a daylight-saving shift.
_ZONE_SLACK_SECONDS = 86400

# Clocks change by a few hours at most.
_CLOCK_CHANGE = _dt.timedelta(hours=4)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.expr(_EPOCH_NTZ)


def utc_wall_time(epoch_seconds) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(epoch_seconds), epoch_ntz())


def local_time(epoch_seconds, tz: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``tz`` of an epoch second, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_time(epoch_seconds))


def wall_seconds(ntz) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock time (no zone involved)."""
    return F.timestamp_diff("SECOND", epoch_ntz(), _col(ntz))


def hour_start(ntz) -> Column:
    """Start of the wall-clock hour; ``date_trunc`` would go through a zoned type."""
    t = _col(ntz)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def day_of_week(ntz) -> Column:
    """Sunday 0 to Saturday 6 (Spark's ``dayofweek`` starts at 1)."""
    return (F.dayofweek(_col(ntz)) - 1).cast("int")


def week_start(date) -> Column:
    """Monday on or before ``date`` (weeks run Monday to Sunday)."""
    d = _col(date)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def local_date(ntz) -> Column:
    return _col(ntz).cast("date")


def utc_date(epoch_seconds) -> Column:
    """UTC calendar date of an epoch second, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / 86400).cast("int"))


def parse_wall(text: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(text)


def ntz_literal(text: str) -> Column:
    """A wall-clock literal such as ``2026-03-01 00:00:00``."""
    return F.expr(f"TIMESTAMP_NTZ'{parse_wall(text).isoformat(sep=' ')}'")


def date_literal(text: str) -> Column:
    return F.expr(f"DATE'{_dt.date.fromisoformat(str(text)).isoformat()}'")


def epoch_second(text: str, tz: str = DEFAULT_ZONE) -> int | None:
    """The epoch second of a wall-clock time in ``tz``; None if clocks change around it.

    A query is at or after the wall-clock time exactly if its epoch second is.
    Where an hour is skipped or repeated nearby, that may not hold.
    """
    wall, zone = parse_wall(text), ZoneInfo(tz)
    at = [(wall + shift).replace(tzinfo=zone) for shift in (-_CLOCK_CHANGE, _dt.timedelta(0), _CLOCK_CHANGE)]
    if len({moment.utcoffset() for moment in at}) > 1 or wall.microsecond:
        return None
    return int(at[1].timestamp())


def epoch_bounds(start: str | None, end: str | None, tz: str = DEFAULT_ZONE) -> tuple[int | None, int | None]:
    """Epoch seconds that enclose a local wall-clock range, exactly where ``epoch_second`` can tell.

    They are plain literals, so Catalyst pushes them to the Parquet scan.
    """
    bounds = []
    for text, slack in ((start, -_ZONE_SLACK_SECONDS), (end, _ZONE_SLACK_SECONDS)):
        exact = None if text is None else epoch_second(text, tz)
        if text is not None and exact is None:
            exact = int(parse_wall(text).replace(tzinfo=_dt.timezone.utc).timestamp()) + slack
        bounds.append(exact)
    return bounds[0], bounds[1]
