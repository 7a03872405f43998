"""UTC date and time functions. They use epoch offsets, so results do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Publication date formats used by retailers, keyed by regex and tried in order.
PUBLISH_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d\d?/\d\d?/\d{4}": "d/M/yyyy",
    r"\d\d?/\d{4}": "M/yyyy",
    r"(?<=^Tháng )\d\d? \d{4}": "M yyyy",
    r"(?<!\d)\d{4}(?!\d)": "yyyy",
}


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    return F.lit(as_utc(moment))


def format_run_timestamp(run_at: datetime) -> str:
    """Format a run timestamp as a sortable, path-safe string."""
    return f"{as_utc(run_at):%Y%m%dT%H%M%S%f}"


def period_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the fixed-length interval containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / interval.total_seconds())


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(period_index(timestamp, HOUR) * HOUR.seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def format_display_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for display, e.g. ``March 05, 2025 - 18:07 UTC``."""
    hour = F.pmod(period_index(timestamp, HOUR), F.lit(24))
    minute = F.pmod(period_index(timestamp, timedelta(minutes=1)), F.lit(60))
    return F.concat(
        F.date_format(utc_day(timestamp), "MMMM dd, yyyy"),
        F.format_string(" - %02d:%02d UTC", hour, minute),
    )


def publication_date(text: Column | str) -> Column:
    """Parse a publication date from free-form text, or return null. A missing day or month defaults to 1."""
    return F.coalesce(
        *[
            F.try_to_date(F.regexp_substr(text, F.lit(pattern)), fmt)
            for pattern, fmt in PUBLISH_DATE_FORMATS.items()
        ]
    )
