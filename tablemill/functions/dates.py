"""Date helpers and national id parsing.

A national id consists of a birth date (``yymmdd`` or ``yyyymmdd``), an optional hyphen and four digits.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, column

# Reports that compute ages take an as-of date so that reruns are reproducible.
DEFAULT_AS_OF = date(2026, 6, 1)

LONG_ID_LENGTH = 12


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-mm-dd`` date, returning null for anything else."""
    text = column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def year_diff(start: ColumnOrName, as_of: date) -> Column:
    """Return the difference in calendar years from ``start`` to ``as_of``, ignoring month and day."""
    return as_of.year - F.year(column(start))


def gender_from_national_id(national_id: ColumnOrName) -> Column:
    """Return 'Female' if the second-to-last character is an even digit, otherwise 'Male' (including for null)."""
    return F.when(
        F.rtrim(column(national_id)).rlike(r"(?s)[02468].\z"), "Female"
    ).otherwise("Male")


def birth_year_from_national_id(national_id: ColumnOrName, as_of: date) -> Column:
    """Extract the birth year, returning null if the id does not start with one.

    A two-digit year resolves to the latest matching year that is not after the year of ``as_of``.
    """
    text = F.rtrim(column(national_id))
    four_digit_year = F.regexp_extract(text, r"\A[0-9]{4}", 0).try_cast("int")
    two_digit_year = F.regexp_extract(text, r"\A[0-9]{2}", 0).try_cast("int")
    inferred_year = as_of.year - F.pmod(as_of.year - two_digit_year, 100)
    return F.when(F.length(text) >= LONG_ID_LENGTH, four_digit_year).otherwise(
        inferred_year
    )
