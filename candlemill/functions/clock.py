"""The Tokyo exchange's clock and timetable. Nothing here depends on the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokyo is nine hours ahead of UTC all year.
UTC_OFFSET_SECONDS = 9 * 3600

BAR_MINUTES = 15
# Start of the first and of the last bar, in the morning and in the afternoon.
TRADING_HOURS = ((dt.time(9, 0), dt.time(11, 30)), (dt.time(12, 30), dt.time(15, 15)))

_SECONDS_PER_DAY = 86400
_EPOCH = dt.date(1970, 1, 1)


def exchange_today() -> dt.date:
    """Today's date in Tokyo."""
    return dt.datetime.now(dt.timezone(dt.timedelta(seconds=UTC_OFFSET_SECONDS))).date()


def exchange_date(instant: Column) -> Column:
    """The date in Tokyo at an instant."""
    days = F.floor((F.unix_seconds(instant) + UTC_OFFSET_SECONDS) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def exchange_time(instant: Column) -> Column:
    """The wall-clock time in Tokyo at an instant, in whole seconds."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_add(
        "SECOND", F.unix_seconds(instant) + UTC_OFFSET_SECONDS, epoch
    )


def day_start(day: Column) -> Column:
    """The instant at which a Tokyo date begins."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY - UTC_OFFSET_SECONDS
    )


def hour_start(instant: Column) -> Column:
    """The first instant of the clock hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def second_of_day(wall_time: Column) -> Column:
    """Whole seconds from midnight to a wall-clock time."""
    return (wall_time - _midnight(wall_time)).cast("bigint")


def whole_seconds(wall_time: Column) -> Column:
    """A wall-clock time without its fraction of a second."""
    return F.timestamp_add("SECOND", second_of_day(wall_time), _midnight(wall_time))


def seconds_from_midnight(time: dt.time) -> int:
    """A time of day on the scale of :func:`second_of_day`."""
    return time.hour * 3600 + time.minute * 60 + time.second


def session_slots() -> dict[int, str]:
    """The start of every bar of a full session, as second of the day and as ``HH:mm``."""
    slots = {}
    for first, last in TRADING_HOURS:
        start = seconds_from_midnight(first)
        end = seconds_from_midnight(last)
        for second in range(start, end + 1, BAR_MINUTES * 60):
            slots[second] = f"{second // 3600:02d}:{second // 60 % 60:02d}"
    return slots


def _midnight(wall_time: Column) -> Column:
    return wall_time.cast("date").cast("timestamp_ntz")
