"""Conversions between epoch seconds, timestamps and their string formats.

Instants are represented as epoch seconds and wall-clock times as ``timestamp_ntz``. Nothing here casts, parses or
formats a timezone-aware timestamp, so results don't depend on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    expr,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_seconds,
    to_date,
    to_utc_timestamp,
    trim,
    unix_seconds,
    when,
)

from inkledger.runs import HOUR

# Time zone and timestamp formats used in landed batches and archive keys.
ARCHIVE_ZONE = "US/Pacific"
BATCH_TIME_FORMAT = "MM-dd-yyyy HH:mm:ss"
KEY_TIME_FORMAT = "MM-dd-yyyyTHH-mm-ss"
LOAD_DATE_FORMAT = "yyyyMMdd"

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_BATCH_TIME = rf"\A\d\d-\d\d-{_YEAR} {_HOUR_MINUTE}:[0-5]\d\z"
_SNAPSHOT_TIME = rf"\A{_YEAR}-\d\d-\d\d {_HOUR_MINUTE}:[0-5]\d([+-]{_HOUR_MINUTE})?\z"
_ISO_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def timestamp_ntz_literal(time: datetime) -> Column:
    """Return a datetime as a ``timestamp_ntz`` literal."""
    return lit(time.isoformat(" ")).cast("timestamp_ntz")


def _seconds_to_timestamp_ntz(seconds: Column) -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + seconds_interval(seconds)


def epoch_to_utc_ntz(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``, or null outside the years 1 to 9999."""
    return when(
        epoch.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        _seconds_to_timestamp_ntz(epoch),
    )


def epoch_seconds(time: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch seconds, rounding down."""
    return (time - timestamp_ntz_literal(datetime.min)).cast(
        "bigint"
    ) + _MIN_EPOCH_SECONDS


def _epoch_to_pacific_seconds(epoch: Column) -> Column:
    """Convert epoch seconds to Pacific local time, expressed as wall-clock seconds since 1970-01-01.

    Unlike ``convert_timezone``, this resolves the time zone once rather than per row.
    """
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch), ARCHIVE_ZONE))


def _pacific_seconds_to_epoch(local_seconds: Column) -> Column:
    return unix_seconds(
        to_utc_timestamp(timestamp_seconds(local_seconds), ARCHIVE_ZONE)
    )


def pacific_to_utc(time: Column) -> Column:
    """Convert Pacific local time to UTC. Times in a DST gap or overlap use the offset from before the transition."""
    local_seconds = epoch_seconds(time)
    return time + seconds_interval(
        _pacific_seconds_to_epoch(local_seconds) - local_seconds
    )


def epoch_to_pacific_ntz(epoch: Column) -> Column:
    """Convert epoch seconds to a Pacific ``timestamp_ntz``. The result is ambiguous during the autumn DST overlap."""
    return when(
        epoch.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        _seconds_to_timestamp_ntz(_epoch_to_pacific_seconds(epoch)),
    )


def clock_change_kind(pacific: Column) -> Column:
    """Classify a Pacific local time as ``skipped`` (DST gap), ``repeated`` (DST overlap) or ``plain``."""
    local_seconds = epoch_seconds(pacific)
    epoch = _pacific_seconds_to_epoch(local_seconds)
    return (
        when(_epoch_to_pacific_seconds(epoch) != local_seconds, "skipped")
        .when(_epoch_to_pacific_seconds(epoch + HOUR) == local_seconds, "repeated")
        .when(pacific.isNotNull(), "plain")
    )


def format_timestamp_ntz(time: Column, pattern: str) -> Column:
    """Format a ``timestamp_ntz`` using a pattern of yyyy, MM, dd, HH, mm and ss fields.

    ``date_format`` would first convert the value to the session time zone, shifting it if it falls in a DST gap.
    """
    for group, field in enumerate(_ISO_FIELDS, start=1):
        pattern = pattern.replace(field, f"${group}")
    return regexp_replace(
        time.cast("string"), r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+).*", pattern
    )


def format_month(time: Column) -> Column:
    """Format a ``timestamp_ntz`` as yyyy-MM."""
    return substring(time.cast("date").cast("string"), 1, 7)


def batch_time_text(epoch: Column) -> Column:
    """An epoch second as batches hold it: Pacific wall clock without a zone, like 05-01-2024 10:11:12."""
    return format_timestamp_ntz(epoch_to_pacific_ntz(epoch), BATCH_TIME_FORMAT)


def parse_batch_time(text: Column) -> Column:
    """Parse a batch timestamp without time zone conversion. Return null unless it is valid and in the exact format."""
    iso = concat(text.substr(7, 4), lit("-"), text.substr(1, 5), text.substr(11, 9))
    return when(text.rlike(_BATCH_TIME), iso.try_cast("timestamp_ntz"))


def snapshot_time_text(epoch: Column) -> Column:
    """An epoch second as snapshots hold it: Pacific time with its offset, like 2024-05-01 10:11:12-07:00."""
    local_time = epoch_to_pacific_ntz(epoch)
    offset_hours = ((epoch_seconds(local_time) - epoch) / HOUR).cast("int")
    return concat(local_time.cast("string"), format_string("%+03d:00", offset_hours))


def parse_snapshot_time(text: Column) -> Column:
    """Parse a snapshot timestamp to a UTC ``timestamp_ntz``, or null if invalid. A missing offset means UTC."""
    text = trim(text)
    offset = (
        text.substr(21, 2).try_cast("int") * HOUR
        + text.substr(24, 2).try_cast("int") * 60
    )
    signed_offset = (
        when(text.substr(20, 1) == "+", offset)
        .when(text.substr(20, 1) == "-", -offset)
        .otherwise(0)
    )
    return when(
        text.rlike(_SNAPSHOT_TIME),
        text.substr(1, 19).try_cast("timestamp_ntz") - seconds_interval(signed_offset),
    )


def format_load_date(day: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as a yyyyMMdd load date."""
    return date_format(day.cast("date"), LOAD_DATE_FORMAT)


def parse_load_date(text: Column) -> Column:
    """Parse a yyyyMMdd load date string to a date."""
    return to_date(text, LOAD_DATE_FORMAT)
