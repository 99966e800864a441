"""Native column expressions for conforming and measuring plays.

Everything here returns a ``Column`` and stays inside whole-stage codegen; no
Python runs per row.  Time helpers work on epoch milliseconds and never depend
on the session time zone, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss"

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: Column | str) -> Column:
    """A missing value reads as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def utc_millis(c: Column | str, what: str, timezone: str = "UTC") -> Column:
    """Date text ``yyyy-MM-dd HH:mm:ss`` in ``timezone`` to epoch milliseconds.

    "" becomes 0.  Any other text that is not exactly a valid date of that
    pattern (padding, trailing text and impossible dates included) fails the
    job with a message naming the field.
    """
    c = _col(c)
    parsed = F.unix_millis(
        F.try_to_timestamp(F.concat(c, F.lit(" " + timezone)), F.lit(DATE_TEXT_PATTERN + " VV"))
    )
    failure = F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), c, F.lit("'"))).cast("bigint")
    return F.when(c == "", F.lit(0).cast("bigint")).otherwise(F.coalesce(parsed, failure))


def digits_to_long(c: Column | str, what: str) -> Column:
    """Decimal digits (optionally signed) to a long; "" becomes 0; anything else fails the job."""
    c = _col(c)
    value = F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))
    failure = F.raise_error(F.concat(F.lit(f"non-numeric {what}: '"), c, F.lit("'"))).cast("bigint")
    return F.when(c == "", F.lit(0).cast("bigint")).otherwise(F.coalesce(value, failure))


def default_flag(c: Column | str) -> Column:
    """A blank like or dislike reads as '0'."""
    c = _col(c)
    return F.when(c == "", F.lit("0")).otherwise(c)


def strip_trailing(c: Column | str, delimiter: str) -> Column:
    """Remove every trailing ``delimiter`` (a final line break or space is kept)."""
    return F.rtrim(_col(c), F.lit(delimiter))


def field_count(c: Column | str, delimiter: str = ",") -> Column:
    """Fields of a delimited line once trailing delimiters are removed; "" has one field.

    Counts delimiters rather than splitting, so no array is built per line.
    """
    stripped = strip_trailing(c, delimiter)
    return F.length(stripped) - F.length(F.replace(stripped, F.lit(delimiter), F.lit(""))) + 1


def cut_key(c: Column | str) -> Column:
    """A lookup key up to its first space (the whole key when it has none)."""
    return F.substring_index(_col(c), " ", 1)


def follow_list(c: Column | str) -> Column:
    """An ``&``-joined artist list as an array, trailing empty pieces dropped.

    "" (or a list of separators only) is the empty array; NULL stays NULL.
    """
    stripped = strip_trailing(c, "&")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, "&", -1))


def list_contains(arr: Column | str, item: Column | str) -> Column:
    """Exact membership of ``item`` in an artist array; a missing array is false."""
    return F.coalesce(F.array_contains(_col(arr), _col(item)), F.lit(False))


def clamped_duration(start: Column | str, end: Column | str) -> Column:
    """``end - start`` when positive, else 0."""
    start, end = _col(start), _col(end)
    return F.when(end > start, end - start).otherwise(F.lit(0).cast("bigint"))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(F.floor(_col(ms) / MS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ms: Column | str) -> Column:
    """Start of the UTC hour holding epoch milliseconds, as a timestamp."""
    return F.timestamp_millis(F.floor(_col(ms) / MS_PER_HOUR) * MS_PER_HOUR)


def utc_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (an instant; display follows the session zone)."""
    return F.timestamp_millis(_col(ms))


def utc_week_monday(ms: Column | str) -> Column:
    """Monday of the UTC week holding epoch milliseconds."""
    return F.trunc(utc_date(ms), "week")
