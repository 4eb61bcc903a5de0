"""Date parsing and formatting, independent of the system clock and the session time zone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    unix_seconds,
    when,
)

from flatlake.functions.text import SPACE

_SECONDS_PER_DAY = 86_400
_ISO_TIME = r"(?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:[.,]\d+)?)?)?"
_ISO_INSTANT = (
    rf"^(\d{{4}})-?(\d\d)-?(\d\d)(?:[T ]{_ISO_TIME}(?:Z|[+-]{_ISO_TIME})?)?\z"
)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date. Return null for other formats and invalid dates."""
    return regexp_substr(text, lit(r"^(?!0000)\d{4}-\d\d-\d\d\z")).try_cast("date")


def written_iso_date(text: Column) -> Column:
    """Extract the date from an ISO date or timestamp without time zone conversion. Return null for other text."""
    return parse_iso_date(
        when(text.rlike(_ISO_INSTANT), regexp_replace(text, _ISO_INSTANT, "$1-$2-$3"))
    )


def parse_day_first(text: Column) -> Column:
    """Parse a strict ``DD/MM/YYYY`` date. Return null for other formats and invalid dates."""
    pattern = r"^(\d\d)/(\d\d)/(?!0000)(\d{4})\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$3-$2-$1")
    ).try_cast("date")


def format_day_first(date: Column) -> Column:
    """Format a date as ``DD/MM/YYYY``."""
    return regexp_replace(date.cast("string"), r"^(.+)-(\d\d)-(\d\d)$", "$3/$2/$1")


def normalize_text_date(
    text: Column, month_pattern: str, parse_month: Callable[[Column], Column]
) -> Column:
    """Format the first "day month-name year" match as ``DD/MM/YYYY``, without validating the date.

    Return null if there is no match or ``parse_month`` returns null for the month name.
    """
    pattern = rf"(\d{{1,2}}){SPACE}+({month_pattern}){SPACE}+(\d{{4}})"
    day, month, year = (regexp_extract(text, pattern, group) for group in (1, 2, 3))
    formatted = concat(
        lpad(day, 2, "0"), lit("/"), lpad(parse_month(month), 2, "0"), lit("/"), year
    )
    return when(text.rlike(pattern), formatted)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
