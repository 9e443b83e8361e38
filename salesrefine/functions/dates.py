"""Date and timestamp parsing. All results are independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
SLASH_DATE = "dd/MM/yyyy"
# Date formats used in the ERP extracts.
ERP_DATES = ("yyyyMMdd", "dd.MM.yyyy", ISO_DATE)

UNDATED = "undated"
GRAINS = DAY, MONTH = "day", "month"
SECONDS_PER_DAY = 86_400

_YEAR = "(?!0000)[0-9]{4}"
_OFFSET = "[+-][0-9]{2}:[0-9]{2}"
_WALL_CLOCK = _YEAR + r"-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"


def _to_iso_date_string(text: Column, fmt: str) -> Column:
    pattern = re.sub("MM|dd", "[0-9]{2}", re.escape(fmt)).replace("yyyy", _YEAR)
    parts = [
        F.substring(text, fmt.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    return F.when(
        text.rlike(rf"^{pattern}\z"),
        text if fmt == ISO_DATE else F.concat_ws("-", *parts),
    )


def parse_date(text: Column, forms: Sequence[str] = ERP_DATES) -> Column:
    """Parse a valid date that exactly matches a format in ``forms``. Formats may use yyyy, MM, dd and separators.

    The format is selected by regex and the value is cast once. Trying date parsers in sequence would
    throw and catch an exception for every value that does not match the first format.
    """
    return F.coalesce(*[_to_iso_date_string(text, fmt) for fmt in forms]).try_cast(
        "date"
    )


def has_utc_offset(text: Column) -> Column:
    """Return whether a timestamp string ends in ``+HH:MM`` or ``-HH:MM``."""
    return text.rlike(rf"{_OFFSET}\z")


def has_timezone(text: Column) -> Column:
    """Return whether a timestamp string ends in a UTC offset or ``Z``."""
    return text.endswith("Z") | has_utc_offset(text)


def parse_iso_timestamp(text: Column, default_offset: str = "Z") -> Column:
    """Parse an ISO 8601 timestamp with seconds, assuming ``default_offset`` if it has no time zone."""
    with_offset = F.when(text.rlike(rf"^{_WALL_CLOCK}(?:Z|{_OFFSET})\z"), text).when(
        text.rlike(rf"^{_WALL_CLOCK}\z"), F.concat(text, F.lit(default_offset))
    )
    return with_offset.try_cast("timestamp_ltz")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hour_start(timestamp: Column, offset_minutes: int) -> Column:
    """Truncate a timestamp to the hour in a time zone ``offset_minutes`` ahead of UTC."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds + offset_minutes * 60, F.lit(3600))
    )


def period_label(date: Column, grain: str) -> Column:
    """Return a non-null partition value: ``yyyy-MM-dd`` or ``yyyy-MM`` by grain, or ``undated`` for a null date."""
    text = date.cast("string")
    return F.coalesce(
        F.substring(text, 1, 7) if grain == MONTH else text, F.lit(UNDATED)
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")
