"""Feed timestamp parsing and durations. All results are independent of the session time zone.

The feed format is ``yyyy-MM-dd[THH:mm:ss[.fraction][Z|+hh:mm|-hh:mm]]``. Reports by calendar day use the local
time as written (``parse_local_time``), while comparisons between instants apply the offset (``parse_utc_time``).
Other formats and invalid dates parse to null.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from wayfeed.functions import raise_if_unparsed_sql

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
# Spark's cast is more lenient than the feed format, so validate with a regex first.
_FEED_TIME_PATTERN = rf"^ *(?!0000)(\d{{4}}-\d\d-\d\d(?:T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?|(?= *\z)))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})? *\z"
_FILE_TIME_PATTERN = r"(?s)^.*_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.\w+\z"

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_local_time_sql(text: str, strict: bool = False) -> str:
    """Return ``parse_local_time`` as a SQL string, for use in view definitions."""
    parsed = (
        f"try_cast(regexp_extract({text}, r'{_FEED_TIME_PATTERN}', 1) AS TIMESTAMP_NTZ)"
    )
    return raise_if_unparsed_sql(parsed, text, "time") if strict else parsed


def parse_local_time(text: str, strict: bool = False) -> Column:
    """Parse a feed timestamp as TIMESTAMP_NTZ, ignoring any offset. Invalid input raises if ``strict`` is set."""
    return expr(parse_local_time_sql(text, strict))


def _parse_utc_time_sql(text: str) -> str:
    suffix = f"right(rtrim({text}), 6)"
    offset = f"IF({suffix} LIKE ANY ('+__:__', '-__:__'), try_cast({suffix} AS INTERVAL HOUR TO MINUTE), INTERVAL 0 HOURS)"
    return f"({parse_local_time_sql(text)} - IF(endswith({text}, 'Z'), INTERVAL 0 HOURS, {offset}))"


def parse_utc_time(text: str) -> Column:
    """Parse a feed timestamp as TIMESTAMP_NTZ converted to UTC. Values without an offset are assumed to be UTC."""
    return expr(_parse_utc_time_sql(text))


def parse_instant(text: str) -> Column:
    """Return the same instant as ``parse_utc_time``, as a timezone-aware timestamp."""
    return expr(
        f"timestamp_seconds({seconds_between_sql(EPOCH, _parse_utc_time_sql(text))})"
    )


def seconds_between_sql(start: str, end: str) -> str:
    """Return ``seconds_between`` as a SQL string."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def seconds_between(start: str, end: str) -> Column:
    """Return signed seconds between TIMESTAMP_NTZ values, as a decimal so that sums don't depend on row order."""
    return expr(seconds_between_sql(start, end))


def hours_between(start: str, end: str) -> Column:
    """Return signed, fractional hours between TIMESTAMP_NTZ values."""
    return expr(f"double({seconds_between_sql(start, end)}) / 3600")


def truncate_to_month(time: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the first day of its month, as a date."""
    return expr(f"trunc(CAST({time} AS DATE), 'month')")


def snapshot_name(time: str) -> Column:
    """Format a TIMESTAMP_NTZ as ``yyyyMMdd_HHmmss``.

    Avoids ``date_format``, which shifts times that fall in a DST gap of the session time zone.
    """
    return expr(f"translate(left(CAST({time} AS STRING), 19), ' -:', '_')")


def parse_file_time(path: str) -> Column:
    """Parse the ``_yyyyMMdd_HHmmss`` suffix before a file extension, returning null if it is missing or invalid."""
    iso_timestamp = f"IF({path} RLIKE r'{_FILE_TIME_PATTERN}', regexp_replace({path}, r'{_FILE_TIME_PATTERN}', '$1-$2-$3T$4:$5:$6'), NULL)"
    return parse_local_time(iso_timestamp)


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a timezone-aware UTC datetime. Naive values are assumed to be UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime | None) -> str:
    """Return a TIMESTAMP_NTZ SQL literal for ``timestamp`` in UTC."""
    if timestamp is None:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    return f"TIMESTAMP_NTZ'{as_utc(timestamp).replace(tzinfo=None).isoformat()}'"


def audit_timestamp(now: datetime | None = None) -> Column:
    """Return one timezone-aware timestamp for all rows of a load, stable across task retries and repeated actions."""
    return lit(as_utc(now) if now else datetime.now(UTC))
