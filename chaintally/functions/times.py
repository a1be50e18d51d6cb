"""UTC calendar keys and lenient timestamp parsing, independent of the session time zone.

The calendar functions accept a column name or any other SQL expression.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring, unix_date, when

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH_SECONDS = r"\A[0-9]{9,10}\z"
_HOURS_MINUTES = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"[T ]{_HOURS_MINUTES}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOURS_MINUTES})?\z"
)


def unix_time(dt: datetime) -> int:
    """Convert a datetime to epoch seconds, rounded down. Naive datetimes are treated as UTC."""
    return int(dt.replace(microsecond=0, tzinfo=dt.tzinfo or timezone.utc).timestamp())


def _day_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY})))"


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp}) / {HOUR}) * {HOUR})"
    )


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(_day_sql(timestamp))


def utc_week(timestamp: str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return expr(f"trunc({_day_sql(timestamp)}, 'week')")


def month_of_day(date: str) -> Column:
    """Return the month of a date as `year * 100 + month`, the table partition key."""
    return expr(f"year({date}) * 100 + month({date})")


def utc_month(timestamp: str) -> Column:
    """Return the UTC month of a timestamp as `year * 100 + month`."""
    return month_of_day(_day_sql(timestamp))


def parse_unix_time(text: Column) -> Column:
    """Parse a 9- or 10-digit Unix timestamp or an ISO 8601 datetime to epoch seconds, rounded down.

    The separator can be `T` or a space, and the time zone defaults to UTC. Any other input returns null.
    """

    def parse_field(position: int) -> Column:
        return substring(text, position, 2).try_cast("long")

    date_seconds = unix_date(substring(text, 1, 10).try_cast("date")).cast("long") * DAY
    time_seconds = parse_field(12) * HOUR + parse_field(15) * 60 + parse_field(18)
    offset_sign = substring(text, -6, 1)
    offset_seconds = parse_field(-5) * HOUR + parse_field(-2) * 60
    utc_offset = (
        when(offset_sign == "+", offset_seconds)
        .when(offset_sign == "-", -offset_seconds)
        .otherwise(0)
    )
    epoch_seconds = when(text.rlike(_EPOCH_SECONDS), text.try_cast("long"))
    return epoch_seconds.when(
        text.rlike(_ISO_TIME), date_seconds + time_seconds - utc_offset
    )
