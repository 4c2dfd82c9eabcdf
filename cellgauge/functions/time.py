"""Time buckets and date parts in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    format_string,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from cellgauge.schema import INGEST_COLUMNS

MINUTE = 60
HOUR = 3600
DAY = 86400

_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or a UTC offset; return null otherwise."""
    local_time, offset = (
        nullif(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    offset_minutes = (
        coalesce(offset, lit("00:00")).cast("interval hour to minute").cast("bigint")
    )
    local_as_utc = concat(local_time, lit("Z")).try_cast("timestamp")
    return timestamp_micros(
        unix_micros(local_as_utc) - offset_minutes * MINUTE * 1_000_000
    )


def time_bucket_index(at: Column, seconds: int) -> Column:
    """Return the number of full buckets of length ``seconds`` from the Unix epoch to ``at``."""
    return floor(unix_seconds(at) / seconds)


def time_bucket_start(at: Column, seconds: int) -> Column:
    """Return the start of the half-open bucket of length ``seconds`` that contains ``at``."""
    return timestamp_seconds(time_bucket_index(at, seconds) * seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def utc_date(at: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(at, DAY).cast("int"))


def utc_hour(at: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket_index(at, HOUR), lit(24)).cast("int")


def week_start(at: Column) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    day = utc_date(at)
    return date_sub(day, weekday(day))


def ingest_partition_columns(at: Column) -> dict[str, Column]:
    """Return the year, month, day and hour partition columns for a timestamp."""
    day = utc_date(at)
    return dict(
        zip(INGEST_COLUMNS, (F.year(day), F.month(day), dayofmonth(day), utc_hour(at)))
    )


def padded_ingest_partition_columns(at: Column | None = None) -> dict[str, Column]:
    """Return the ingest columns zero-padded to 4, 2, 2 and 2 digits, as in partition paths.

    Values are derived from ``at`` if given, otherwise from the row's existing ingest columns.
    """
    partition_values = (
        {name: col(name) for name in INGEST_COLUMNS}
        if at is None
        else ingest_partition_columns(at)
    )
    padded = {}
    for (name, value), width in zip(partition_values.items(), (4, 2, 2, 2)):
        text = value.cast("string")
        fits_width = value.between(0, 10**width - 1)
        padded[name] = when(fits_width, lpad(text, width, "0")).otherwise(text)
    return padded


def ingest_folder(at: Column) -> Column:
    """Return the hourly partition path for a timestamp, with a trailing slash."""
    template = "ingest_year=%04d/ingest_month=%02d/ingest_day=%02d/ingest_hour=%02d/"
    return format_string(template, *ingest_partition_columns(at).values())


def ingest_hour_start() -> Column:
    """Return the start of a row's ingest hour, or null if invalid or outside years 1 to 9999."""
    year, month, day, hour = (col(name) for name in INGEST_COLUMNS)
    start = try_make_timestamp(year, month, day, hour, lit(0), lit(0), lit("UTC"))
    return when(year.between(1, 9999), start)
