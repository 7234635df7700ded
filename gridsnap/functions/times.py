"""Date and time arithmetic on local timestamps.

All timestamps are `timestamp_ntz`. Spark's `date_trunc`, `date_format` and `timestampdiff` convert
them through the session time zone, which shifts values that fall in a daylight saving gap. These
expressions avoid those functions and return the same result in every time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def local_time_literal(local_time: datetime) -> Column:
    """Create a `timestamp_ntz` literal from a naive datetime."""
    if local_time.tzinfo is not None:
        raise ValueError(f"expected a local time without a zone, got {local_time}")
    return F.lit(local_time.isoformat(" ")).cast("timestamp_ntz")


def to_utc(instant: Column | str) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), local_time_literal(EPOCH)
    )


def minutes_interval(count: Column | int) -> Column:
    """Return an interval of `count` minutes."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(count))


def days(count: int) -> Column:
    """Return an interval of `count` days."""
    return F.make_dt_interval(F.lit(count))


def day_of(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(ts).cast("date")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before it starts on {start_date}"
        )
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def minute_of_day(ts: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(ts) * 60 + F.minute(ts)


def at_minute(day: Column | str, minute: Column) -> Column:
    """Return the timestamp `minute` minutes after the start of `day`."""
    return _to_column(day).cast("timestamp_ntz") + minutes_interval(minute)


def floor_minutes(ts: Column | str, step: int) -> Column:
    """Round a timestamp down to its `step`-minute bucket. Buckets restart at midnight."""
    minute = minute_of_day(ts)
    return at_minute(day_of(ts), minute - minute % step)


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return at_minute(day_of(ts), F.hour(ts) * 60)


def truncate_to_second(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds, the precision that identifies a snapshot."""
    since_midnight = F.make_dt_interval(
        F.lit(0), F.hour(ts), F.minute(ts), F.second(ts)
    )
    return day_of(ts).cast("timestamp_ntz") + since_midnight


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def format_cut_off(ts: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, dropping fractional seconds."""
    return F.substring_index(_to_column(ts).cast("string"), ".", 1)


def format_log_time(ts: Column | str) -> Column:
    """Format a timestamp for text logs, with six fractional digits unless the fraction is zero."""
    fraction = F.regexp_extract(_to_column(ts).cast("string"), r"\.\d+$", 0)
    padded = F.when(fraction == "", "").otherwise(F.rpad(fraction, 7, "0"))
    return F.concat(format_cut_off(ts), padded)


def in_active_hours(
    ts: Column | str, start_hour: int = 7, end_hour: int = 17
) -> Column:
    """Check whether a timestamp falls within the working hours `[start_hour, end_hour)`."""
    return (F.hour(ts) >= start_hour) & (F.hour(ts) < end_hour)
