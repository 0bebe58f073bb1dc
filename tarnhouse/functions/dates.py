"""Strict date parsing and calendar arithmetic that does not depend on the session's time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_sub,
    floor,
    instr,
    lit,
    lower,
    make_date,
    octet_length,
    regexp_extract,
    regexp_replace,
    str_to_map,
    substring,
    translate,
    trim,
    try_to_date,
    when,
)

ISO_DATE = "yyyy-MM-dd"
NUMBERED_MONTH = "MM/yyyy"
FULL_MONTH = "MMMM yyyy"
SHORT_MONTH = "MMM yyyy"

# Date formats accepted in crossing uploads, in order of precedence.
CROSSING_DATE_FORMATS = (NUMBERED_MONTH, FULL_MONTH, ISO_DATE)

MONTH_NAMES = "january february march april may june july august september october november december".split()

SECONDS_PER_DAY = 86_400

_UTC_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse ``text`` strictly as ``date_format``, or return null. A missing day defaults to the first of the month.

    Spark's pattern parser throws and catches an exception for every string that does not match, which
    dominates the run time when a column mixes formats. Common formats are therefore detected by their
    structure and rewritten as ISO dates for the much cheaper cast, which validates the digits and the date.
    """
    if date_format == ISO_DATE:
        return try_to_date(_is_strict_iso_date(text))
    if date_format == NUMBERED_MONTH:
        return try_to_date(_numbered_month_as_iso(text))
    if date_format == FULL_MONTH:
        return try_to_date(_named_month_as_iso(text, MONTH_NAMES))
    if date_format == SHORT_MONTH:
        return try_to_date(
            _named_month_as_iso(text, [name[:3] for name in MONTH_NAMES])
        )
    return try_to_date(text, date_format)


def parse_date_any(
    text: Column, date_formats: Sequence[str] = CROSSING_DATE_FORMATS
) -> Column:
    """Parse ``text`` with the first matching format in ``date_formats``, or return null."""
    return coalesce(*(parse_date(text, date_format) for date_format in date_formats))


def normalize_date_string(text: Column) -> Column:
    """Trim a date string, strip its time component and zero-pad the day and month."""
    date_part = regexp_replace(trim(text), r"[ T]\d\d:\d\d(:\d\d)?\z", "")
    return regexp_replace(date_part, r"(?<!\d)(\d)(?!\d)", "0$1")


def parse_partition_date(path: Column) -> Column:
    """Parse the date from the leading ``yyyy/MM/dd`` directories of a relative path, or return null."""
    return parse_date(
        translate(regexp_extract(path, r"^(\d{4}/\d\d/\d\d)/", 1), "/", "-")
    )


def month_index(date: Column) -> Column:
    """Return a sequential calendar month index, for month arithmetic and window range frames."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return make_date(floor(index / 12), index % 12 + 1, lit(1))


def lookback_bounds(as_of: Column, days: int) -> tuple[Column, Column]:
    """Return the start and end dates of the lookback window that extends ``days`` back from ``as_of``."""
    return date_sub(as_of, days), as_of


def in_lookback(date: Column, as_of: Column, days: int) -> Column:
    """Check whether ``date`` falls within the lookback window. Both bounds are inclusive."""
    return date.between(*lookback_bounds(as_of, days))


def lookback_label(as_of: Column, days: int) -> Column:
    """Format the lookback window as a string, such as ``2025-09-01 to 2025-10-01``."""
    return concat_ws(
        " to ", *(bound.cast("string") for bound in lookback_bounds(as_of, days))
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-ddTHH:mm:ssZ`` into a UTC ``timestamp_ntz``, or return null."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), substring(text, 1, 19)).try_cast(
        "timestamp_ntz"
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, as an exact decimal with microsecond precision."""
    return (timestamp - _epoch()).cast("decimal(18, 6)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``timestamp_ntz``."""
    return _epoch() + seconds.cast("interval second")


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _is_strict_iso_date(text: Column) -> Column:
    """Return ``text``, nulling out lenient forms the cast accepts: padding, a time, a sign, one-digit parts, year 0."""
    has_dashes = (instr(text, "-") == 5) & (substring(text, 8, 1) == "-")
    matches_format = (
        (octet_length(text) == 10)
        & has_dashes
        & substring(text, 10, 1).between("0", "9")
    )
    return when(matches_format & (text >= "0001"), text)


def _numbered_month_as_iso(text: Column) -> Column:
    """Rewrite a numeric month such as ``03/2020`` as ``2020-03-01``."""
    matches_format = (
        (octet_length(text) == 7) & (instr(text, "/") == 3) & ~text.endswith("0000")
    )
    month = substring(text, 1, 2)
    year = substring(text, 4, 4)
    return when(matches_format, concat(year, lit("-"), month, lit("-01")))


def _named_month_as_iso(text: Column, month_names: Sequence[str]) -> Column:
    """Rewrite a named month such as ``March 2020`` as ``2020-03-01``, given twelve lowercase ``month_names``."""
    suffix_by_month = str_to_map(
        lit(
            ",".join(
                f"{name} :-{month:02d}-01" for month, name in enumerate(month_names, 1)
            )
        )
    )
    month_prefix = substring(text, 1, octet_length(text) - 4)
    year = substring(text, -4, 4)
    is_candidate = (text >= "A") & ~text.endswith("0000")
    return when(is_candidate, concat(year, suffix_by_month[lower(month_prefix)]))
