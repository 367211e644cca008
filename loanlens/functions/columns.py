"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates tokens: space, tab, line feed, carriage return, form feed.
TOKEN_SEPARATORS = "[ \t\n\r\f]+"
# First run of ASCII digits, as in a job-tenure text such as "10+ years".
DIGIT_RUN = "[0-9]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """Not null, not NaN and not infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_missing(c: str | Column) -> Column:
    """Null or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def bucket_lower(c: str | Column, width: int) -> Column:
    """Lower bound of the fixed-width bucket holding ``c``: floor(c / width) * width."""
    return (F.floor(col(c) / F.lit(float(width))) * F.lit(width)).cast("long")


def first_digit_run(c: str | Column) -> Column:
    """The first run of ASCII digits in a text, or null when there is none."""
    digits = F.regexp_extract(col(c), DIGIT_RUN, 0)
    return F.when(digits != "", digits)


def number_exceeds(digits: str | Column, limit: int) -> Column:
    """Whether a run of digits, however long, is a number above ``limit``."""
    value = F.regexp_replace(col(digits), "^0+", "")
    size = len(str(limit))
    return (F.length(value) > size) | ((F.length(value) == size) & (value > str(limit)))


def tenure_years(c: str | Column) -> Column:
    """The first digit run of a tenure text read as a whole number."""
    return first_digit_run(c).try_cast("int")


def float32(c: str | Column) -> Column:
    """Round a number to the nearest 32-bit float, kept as a double."""
    return col(c).cast("float").cast("double")


def interest_owed(years: str | Column = "year_of_loan",
                  payment: str | Column = "monthly_payment",
                  principal: str | Column = "total_loan") -> Column:
    """years * monthly payment * 12 - principal, in double precision, unrounded."""
    return col(years).cast("double") * col(payment).cast("double") * F.lit(12.0) - col(principal).cast("double")


def is_positive(label: str | Column) -> Column:
    """Positive class: label 1. Any other non-null label is negative."""
    return col(label) == 1


def uniform_hash(c: str | Column, seed: int) -> Column:
    """A repeatable number in [0, 1) that depends on the value of ``c`` alone."""
    scale = 1 << 53
    return F.pmod(F.xxhash64(col(c), F.lit(seed)), F.lit(scale)).cast("double") / F.lit(float(scale))


def utc_date(timestamp: str | Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(col(timestamp)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))
