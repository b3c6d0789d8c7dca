"""Parsing and validation rules for raw ride fields. Invalid input yields null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, when

from kerbside.schema import MEASURE_COLUMNS

# Required input formats for measures, dates and times. More than 308 digits would overflow a double.
NUMBER_PATTERN = r"0*[0-9]{1,308}(\.[0-9]+)?"
DATE_FORMAT = "dd-MM-yyyy"
DATE_PATTERN = r"[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A{pattern}\z")


def null_unless_match(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    return when(is_full_match(text, pattern), text)


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return when(F.abs(number) < float("inf"), number)


def plain_number(text: Column) -> Column:
    """Parse an unsigned decimal as a double. Signs, exponents and digit separators yield null."""
    return null_unless_match(text, NUMBER_PATTERN).cast("double")


def real_date(text: Column) -> Column:
    """Parse a strict dd-MM-yyyy string as a date. Malformed or nonexistent dates yield null."""
    # Casting yyyy-MM-dd is faster than parsing with a format, and is unaffected by legacy parser settings.
    iso_date = concat(text.substr(7, 4), text.substr(3, 4), text.substr(1, 2))
    return when(is_full_match(text, DATE_PATTERN), iso_date.try_cast("date"))


def real_time(text: Column) -> Column:
    """Return the string if it is a valid time in strict HH:mm:ss format, otherwise null."""
    return null_unless_match(text, TIME_PATTERN)


FIELD_RULES: dict[str, Callable[[Column], Column]] = {
    "date": real_date,
    "time": real_time,
    **dict.fromkeys(MEASURE_COLUMNS, plain_number),
}
