"""Date and time expressions that are independent of the session and system time zones.

`from_utc_timestamp` and `date_format` both depend on the session time zone. These expressions use
epoch offsets and `timestamp_ntz` instead, so daylight saving time is correct wherever the job runs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    right,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

LOCAL_ZONE = "America/Sao_Paulo"

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def to_local_timestamp(timestamp: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in `zone`, as a `timestamp_ntz`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return convert_timezone(lit("UTC"), lit(zone), utc)


def to_local_date(timestamp: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to its calendar date in `zone`."""
    return to_local_timestamp(timestamp, zone).cast("date")


def format_local_time(timestamp: Column, zone: str = LOCAL_ZONE) -> Column:
    """Format the time of day in `zone`, e.g. `23:30:00`."""
    return right(_format_local_timestamp(timestamp, zone), lit(8))


def run_stamp(timestamp: Column, zone: str = LOCAL_ZONE) -> Column:
    """Format a start timestamp as a default run id, e.g. `20190131_233000`."""
    return translate(_format_local_timestamp(timestamp, zone), " -:", "_")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 UTC with second precision, e.g. `2019-02-01T01:30:00Z`."""
    return concat(
        translate(_format_local_timestamp(timestamp, "UTC"), " ", "T"), lit("Z")
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))


def truncate_to_utc_week(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    epoch_days = floor(unix_seconds(timestamp) / (24 * 60 * 60)).cast("int")
    return trunc(date_from_unix_date(epoch_days), "week")


def truncate_to_month(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed fractional seconds, negative if `end` is before `start`."""
    return micros_between(start, end) / MICROS_PER_SECOND


def format_duration(start: Column, end: Column) -> Column:
    """Format elapsed time as `HH:MM:SS`, or null if `end` is before `start`. Hours do not wrap."""
    seconds = call_function("div", micros_between(start, end), lit(MICROS_PER_SECOND))
    formatted = format_string(
        "%02d:%02d:%02d", floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    )
    return when(end >= start, formatted)


def _format_local_timestamp(timestamp: Column, zone: str) -> Column:
    return substring_index(to_local_timestamp(timestamp, zone).cast("string"), ".", 1)
