"""UTC timestamp arithmetic and formatting based on epoch microseconds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    lit,
    lpad,
    make_date,
    monthname,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
)

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Inclusive epoch-millisecond bounds for the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# The common pattern matches the ISO-8601 format that collectors emit. The full pattern matches a
# calendar or week date and an optional, possibly partial time of day, with or without separators.
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_COMMON_ISO_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_UTC_OFFSET_PATTERN})\z"
)
_FULL_ISO_PATTERN = (
    r"\A(?<year>\d{4})(?<dash>-?)(?:(?<month>\d\d)\k<dash>(?<day>\d\d)|W(?<week>\d\d)\k<dash>(?<weekday>[1-7]))"
    r"(?:[T ](?<hour>\d\d)(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    rf"(?<offset>{_UTC_OFFSET_PATTERN})?)?\z"
)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def midpoint(start: datetime, end: datetime) -> datetime:
    """Return the midpoint of two timestamps, rounded up to a whole microsecond."""
    return end - (end - start) // timedelta(microseconds=2) * timedelta(microseconds=1)


def floor_time(time: Column | str, seconds: Column | int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned window of length ``seconds``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, _seconds_to_micros(seconds)))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(time) + _seconds_to_micros(seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def utc_day(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / DAY_SECONDS).cast("int"))


def second_of_day(time: Column | str) -> Column:
    return pmod(unix_seconds(time), lit(DAY_SECONDS)).cast("int")


def parse_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset; null for invalid input.

    A plain cast would also accept "2024" or "12:30" and interpret them in the session time zone.
    """

    def extract_group(name: str, default: str = "") -> Column:
        value = regexp_replace(text, _FULL_ISO_PATTERN, f"${{{name}}}")
        return when(value == "", default).otherwise(value) if default else value

    year, week, weekday = (
        extract_group(name).try_cast("int") for name in ("year", "week", "weekday")
    )
    week_date = date_add(
        trunc(make_date(year, lit(1), lit(4)), "week"), 7 * week + weekday - 8
    )
    calendar_date = regexp_replace(text, _FULL_ISO_PATTERN, "${year}-${month}-${day}")
    date = when(~text.contains("W"), calendar_date).when(
        weekofyear(week_date) == week, week_date.cast("string")
    )
    time_of_day = concat_ws(
        ":", *(extract_group(name, "00") for name in ("hour", "minute", "second"))
    )
    normalized = concat(
        date,
        lit("T"),
        time_of_day,
        lit("."),
        extract_group("fraction", "0"),
        extract_group("offset", "Z"),
    )
    return (
        when(text.rlike(_COMMON_ISO_PATTERN), text)
        .when(text.rlike(_FULL_ISO_PATTERN), normalized)
        .try_cast("timestamp")
    )


def format_iso(time: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, e.g. ``2024-03-05T09:07:01.250000+00:00``."""
    micros = unix_micros(time)
    return concat(
        utc_day(time).cast("string"),
        lit("T"),
        clock_label(time),
        lit(":"),
        _zero_pad(second_of_day(time) % 60, 2),
        lit("."),
        _zero_pad(pmod(micros, lit(MICROS_PER_SECOND)), 6),
        lit("+00:00"),
    )


def clock_label(time: Column | str) -> Column:
    """Format the UTC time of day, e.g. ``09:07``."""
    minute_of_day = floor(second_of_day(time) / 60)
    return concat(
        _zero_pad(floor(minute_of_day / 60), 2),
        lit(":"),
        _zero_pad(minute_of_day % 60, 2),
    )


def date_label(time: Column | str) -> Column:
    """Format the UTC date and time, e.g. ``Mar 5, 09:07``."""
    day = utc_day(time)
    return format_string(
        "%s %d, %s", monthname(day), dayofmonth(day), clock_label(time)
    )


def _seconds_to_micros(seconds: Column | int) -> Column:
    return lit(seconds).cast("long") * MICROS_PER_SECOND


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
