"""Time expressions. Timestamps are UTC ``TIMESTAMP_NTZ``, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    get_json_object,
    isnotnull,
    lit,
    octet_length,
    pmod,
    timestamp_add,
    to_json,
    to_timestamp_ntz,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampType

from barolake.functions.columns import ColumnOrName, column

HOUR = 3600
DAY = 24 * HOUR

DATE_PATTERN = "yyyy-MM-dd"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
CALENDAR_SECONDS = (-62135596800, 253402300799)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_time(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return timestamp_add("SECOND", seconds, _epoch())


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp or date (at midnight) to epoch seconds."""
    # Avoid ``timestamp_diff``, which is affected by DST gaps in the session time zone.
    elapsed = column(timestamp).cast("timestamp_ntz") - _epoch()
    return elapsed.cast("interval second").cast("bigint")


def utc_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(column(seconds) / DAY))


def zoned_day(seconds: ColumnOrName, zone: str) -> Column:
    """Convert epoch seconds to the local date in ``zone``, accounting for DST."""
    return convert_timezone(lit("UTC"), lit(zone), utc_time(seconds)).cast("date")


def zoned_midnight(day: ColumnOrName, zone: str) -> Column:
    """Return the start of ``day`` in ``zone`` as epoch seconds."""
    return epoch_seconds(convert_timezone(lit(zone), lit("UTC"), day_start(day)))


def epoch_hour(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to whole hours since the epoch."""
    return floor(column(seconds) / HOUR)


def hour_start(hour: ColumnOrName) -> Column:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return utc_time(column(hour) * HOUR)


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(epoch_hour(seconds), lit(24)).cast("int")


def count_distinct_hours(seconds: ColumnOrName) -> Column:
    """Count the distinct epoch hours in a group, which must span at most 64 hours.

    Hours are aggregated into a 64-bit bitmask to avoid the extra shuffle that a distinct count
    requires.
    """
    hour_bit = call_function(
        "shiftleft", expr("1L"), pmod(epoch_hour(seconds), lit(64))
    )
    return coalesce(bit_count(bit_or(hour_bit)), expr("0L"))


def day_start(timestamp: ColumnOrName) -> Column:
    """Return 00:00:00 on the day of a timestamp or date."""
    return column(timestamp).cast("date").cast("timestamp_ntz")


def day_end(timestamp: ColumnOrName) -> Column:
    """Return 23:59:59, with no fractional seconds, on the day of a timestamp or date."""
    return shift(day_start(timestamp), DAY - 1)


def shift(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp_add("SECOND", lit(seconds), timestamp)


def build_period_filters(
    timestamp: ColumnOrName, cutoffs: Sequence[date]
) -> list[Column]:
    """Build timestamp or ISO string filters for before, between and after ascending ``cutoffs``."""
    text = column(timestamp).cast("string")
    on_or_after = [lit(True), *(text >= str(cutoff) for cutoff in cutoffs), lit(False)]
    return [started & ~ended for started, ended in pairwise(on_or_after)]


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with optional fractional seconds; null if invalid."""
    has_full_date = octet_length(text) >= len(DATE_PATTERN)
    return when(has_full_date, column(text).try_cast("timestamp_ntz"))


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    text = column(text)
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def parse_bound(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` or epoch seconds as a timestamp, else null."""
    text = column(text)
    is_epoch = text.rlike(r"^\d{1,10}\z")
    is_datetime = text.rlike(rf"^{_DATE}( \d\d:\d\d:\d\d)?\z")
    return when(is_epoch, utc_time(text.try_cast("bigint"))).when(
        is_datetime, text.try_cast("timestamp_ntz")
    )


def to_time(
    value: ColumnOrName, value_type: DataType, pattern: str = TIME_PATTERN
) -> Column:
    """Convert a ``pattern`` string, epoch seconds, date (at midnight) or timestamp to UTC NTZ."""
    if isinstance(value_type, StringType):
        return to_timestamp_ntz(value, lit(pattern))
    if isinstance(value_type, IntegralType):
        return utc_time(value)
    if isinstance(value_type, TimestampType):
        return timestamp_add("MICROSECOND", unix_micros(value), _epoch())
    return column(value).cast("timestamp_ntz")


def format_time(timestamp: ColumnOrName, pattern: str = TIME_PATTERN) -> Column:
    """Format a timestamp using any Spark datetime pattern.

    ``date_format`` converts through the session time zone, which shifts timestamps that fall in a
    DST gap. The JSON writer formats ``TIMESTAMP_NTZ`` values without conversion.
    """
    as_json = to_json(array(timestamp), {"timestampNTZFormat": pattern})
    return when(isnotnull(timestamp), get_json_object(as_json, "$[0]"))
