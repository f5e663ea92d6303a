"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ZONED_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"
_MINUTES_PER_DAY = 24 * 60


def utc_now() -> datetime:
    """Return the current UTC time. Call once per job and pass the result to every step."""
    return datetime.now(UTC)


def checked_date(text: str) -> str:
    """Return the string if it is a valid YYYY-MM-DD date, otherwise raise ``ValueError``."""
    if date.fromisoformat(text).isoformat() != text:
        raise ValueError(f"{text!r} is not a YYYY-MM-DD date")
    return text


def add_days(iso_date: str, days: int) -> str:
    """Add ``days``, which may be negative, to a YYYY-MM-DD date string."""
    return (date.fromisoformat(iso_date) + timedelta(days)).isoformat()


def format_iso_timestamp(timestamp: Column, date_only: bool = False) -> Column:
    """Format a timestamp in UTC as YYYY-MM-DDTHH:MM:SS.ffffff, or as YYYY-MM-DD if ``date_only`` is set."""
    micros = F.unix_micros(timestamp)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("MICROSECOND", micros, epoch).cast("string")
    date_part = F.substring(utc_string, 1, 10)
    if date_only:
        return date_part
    fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(
        date_part, F.lit("T"), F.substring(utc_string, 12, 8), F.lit("."), fraction
    )


def parse_utc(text: Column) -> Column:
    """Parse an ISO timestamp string that has no offset as UTC."""
    return F.concat(text, F.lit("Z")).cast("timestamp")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def parse_date_prefix(text: Column) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}"), F.substring(text, 1, 10).try_cast("date")
    )


def parse_utc_date(text: Column) -> Column:
    """Return the UTC date of a valid YYYY-MM-DDTHH:MM:SS timestamp ending in Z or an offset, otherwise null."""

    def parse_minutes_at(position: int) -> Column:
        hours, minutes = (
            F.substring(text, start, 2).try_cast("int")
            for start in (position, position + 3)
        )
        return hours * 60 + minutes

    offset_sign = F.substring(text, 20, 1)
    offset_minutes = (
        F.when(offset_sign == "+", parse_minutes_at(21))
        .when(offset_sign == "-", -parse_minutes_at(21))
        .otherwise(0)
    )
    day_shift = F.floor(
        (parse_minutes_at(12) - offset_minutes) / _MINUTES_PER_DAY
    ).cast("int")
    return F.when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN),
        F.date_add(parse_date_prefix(text), day_shift),
    )


def format_year_month(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring(date_col.cast("string"), 1, 7)


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date_col, F.weekday(date_col))
