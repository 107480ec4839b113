"""Date and duration expressions.

All functions are native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.util import as_col

# Day/month/year text: one or two digit day and month, four digit year.
DMY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
COMPACT_DATE_PATTERN = r"^\d{8}$"
ISO_UTC_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
BLANK_PATTERN = r"^\s*$"

# A Monday, used as day zero when counting business days.
_MONDAY = "1970-01-05"


def is_blank(text) -> Column:
    """True for null, empty or whitespace-only text."""
    c = as_col(text)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def parse_dmy_date(text) -> Column:
    """Strict day/month/year text to a date; anything else, including
    impossible dates such as 31/02/2013, gives null."""
    c = as_col(text)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def dmy_date_is_bad(text) -> Column:
    """True when the text is present (not null or blank) but is not a real
    day/month/year date."""
    c = as_col(text)
    return (~is_blank(c)) & parse_dmy_date(c).isNull()


def parse_dmy_date_strict(text, column_name: str) -> Column:
    """Like :func:`parse_dmy_date`, but a present value that is not a real date
    fails the job with an error naming the column."""
    c = as_col(text)
    return F.when(
        dmy_date_is_bad(c),
        F.raise_error(F.concat(F.lit(f"invalid day/month/year date in column {column_name}: "), c)),
    ).otherwise(parse_dmy_date(c)).cast("date")


def parse_iso_date(text) -> Column:
    """``yyyy-MM-dd`` or ``yyyyMMdd`` text that is a real calendar date; else null.

    Week dates, ``TBA``, empty text and impossible dates give null.
    """
    c = as_col(text)
    return (
        F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))
    )


def parse_iso_utc_timestamp(text) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text to a timestamp; anything else gives null."""
    c = as_col(text)
    return F.when(
        c.rlike(ISO_UTC_TIMESTAMP_PATTERN),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def age_years(dob, at) -> Column:
    """Completed years from ``dob`` to ``at``, truncated toward zero.

    Matches calendar arithmetic where a 29 February birthday is reached on
    28 February in common years. Null in, null out.
    """
    d, e = as_col(dob), as_col(at)
    years = F.year(e) - F.year(d)
    anniversary = F.add_months(d, years * 12)
    return (
        years
        - F.when((d <= e) & (anniversary > e), 1).otherwise(0)
        + F.when((d > e) & (anniversary < e), 1).otherwise(0)
    ).cast("int")


def age_band(age, cut_points: list[int], labels: list[str], null_label: str) -> Column:
    """Label ages by ascending cut points: ``age < cut_points[i]`` gets
    ``labels[i]``; ages at or above the last cut point get ``labels[-1]``;
    a null age gets ``null_label``. Negative ages fall in the first band."""
    if len(labels) != len(cut_points) + 1:
        raise ValueError("age_band needs exactly one more label than cut points")
    a = as_col(age)
    expr = F.when(a.isNull(), F.lit(null_label))
    for cut, label in zip(cut_points, labels):
        expr = expr.when(a < cut, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def days_between(start, end) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(as_col(end), as_col(start))


def _weekdays_before(day: Column) -> Column:
    """Monday-to-Friday days from the reference Monday up to, not including, ``day``."""
    n = F.datediff(day, F.lit(_MONDAY).cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days(start, end) -> Column:
    """Signed Monday-to-Friday count between two dates, no holidays.

    When ``end >= start`` it counts days d with start <= d < end; otherwise it is
    minus the count of days d with end < d <= start. Null when either is null.
    """
    s, e = as_col(start), as_col(end)
    forward = _weekdays_before(e) - _weekdays_before(s)
    backward = _weekdays_before(F.date_add(e, 1)) - _weekdays_before(F.date_add(s, 1))
    return F.when(s.isNull() | e.isNull(), F.lit(None)).when(e >= s, forward).otherwise(backward).cast("int")
