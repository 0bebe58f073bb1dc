"""Lenient number parsing. Invalid values become null whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    substring,
    substring_index,
    when,
)

INTEGER = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


def to_double(text: Column) -> Column:
    """Parse a double with optional sign, exponent and surrounding whitespace. ``NaN`` and ``1,234`` become null."""
    return when(is_full_match(text, rf"\s*{DECIMAL_PATTERN}\s*"), text).try_cast(
        "double"
    )


def to_int(text: Column, data_type: str = "int") -> Column:
    """Parse a decimal number and truncate it toward zero. Return null if it is invalid or overflows ``data_type``."""
    # Truncating the string is exact, whereas a double would round 0.99999999999999999 to 1.
    integer_part = when(
        is_full_match(text, rf"\s*{INTEGER}(\.\d*+)?\s*"), substring_index(text, ".", 1)
    )
    without_exponent = integer_part.when(is_full_match(text, r"\s*[+-]?\.\d++\s*"), "0")
    with_exponent = to_double(text).try_cast("decimal(38, 18)")
    candidates = (
        when(_looks_like_bare_digits(text), text),
        without_exponent,
        with_exponent,
    )
    return coalesce(*(candidate.try_cast(data_type) for candidate in candidates))


def strip_thousands_separators(text: Column) -> Column:
    """Rewrite ``1,234`` as ``1234``. Keep commas unless they delimit three-digit groups: ``1,5`` may be a decimal."""
    has_separators = is_full_match(text, r" *[+-]?[1-9]\d{0,2}(,\d{3})++(\.\d*+)? *")
    return when(has_separators, replace(text, lit(","))).otherwise(text)


def narrow_to_int(value: Column) -> Column:
    """Downcast an integer to 32 bits, returning null on overflow."""
    return when(value.between(-(2**31), 2**31 - 1), value).cast("int")


def starts_with_digit(text: Column) -> Column:
    """Check for a leading digit. String comparison is cheaper than a regex, and ``:`` follows ``9`` in ASCII."""
    return (text >= "0") & (text < ":")


def _looks_like_bare_digits(text: Column) -> Column:
    """Cheaply detect plain integers (nearly all counts) and reject other common formats. The cast checks the rest."""
    is_unpadded = starts_with_digit(text) & (substring(text, -1, 1) >= "0")
    return is_unpadded & ~text.contains(".") & ~text.contains(",")
