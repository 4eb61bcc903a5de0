"""Rounding and numeric parsing. Non-numeric text returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    lit,
    log1p,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    rint,
    signum,
    translate,
    try_divide,
    when,
)

from flatlake.functions.arrays import bind
from flatlake.functions.text import SPACE

_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_YEAR = r"(?<![\p{L}\d_])(?:19|20)\d\d(?![\p{L}\d_])"


def round_half_even(number: Column, digits: int) -> Column:
    """Round half to even by scaling, rounding and rescaling in double precision, matching NumPy.

    Spark's ``bround`` rounds the decimal representation instead, so its last digit occasionally differs.
    """
    scale = 10.0**digits
    return rint(number * scale) / scale


def percent(part: Column | str, total: Column | str, digits: int) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return round_half_even(try_divide(part, total) * 100, digits)


def signed_log(number: Column) -> Column:
    """Apply a signed log transform, which increases monotonically over all values, including zero and negatives."""
    return signum(number) * log1p(F.abs(number))


def to_double(text: Column) -> Column:
    """Parse a single finite decimal number. A plain cast would also accept ``NaN``, ``1f`` or ``0x1p3``."""
    return bind(
        regexp_substr(text, lit(_NUMBER)).cast("double"),
        lambda number: when(F.abs(number) < float("inf"), number),
    )


def to_int(text: Column) -> Column:
    """Parse a single integer, accepting both ``3`` and ``3.0``."""
    return bind(
        to_double(text),
        lambda number: when(number == rint(number), number.try_cast("int")),
    )


def parse_localized_number(text: Column) -> Column:
    """Read a number written with plain spaces between digit groups and a decimal comma or dot."""
    return to_double(translate(text, ", ", "."))


def first_int(text: Column) -> Column:
    """Extract the first digit sequence as an int, returning null on overflow."""
    return regexp_substr(text, lit(r"\d+")).try_cast("int")


def first_decimal(text: Column) -> Column:
    """Parse the first sequence of digits, dots and commas: ``54,5 м²`` returns 54.5."""
    return parse_localized_number(regexp_extract(text, r"[\d.,]+", 0))


def first_grouped_number(text: Column) -> Column:
    """Extract the first number, allowing digit grouping: ``1 250 000`` parses, but the ambiguous ``1.250.000`` does not."""
    return parse_localized_number(
        regexp_extract(text, rf"\d++(?:[{SPACE}.,]\d++)*+", 0)
    )


def latest_year(text: Column) -> Column:
    """Extract the latest standalone year from 1900 to 2099: ``1985-2010`` returns 2010."""
    return array_max(regexp_extract_all(text, lit(_YEAR), 0)).cast("int")
