"""Numbers written the Brazilian way, and ages from birth-year text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lablake.functions._util import as_column
from lablake.functions.text import strip_whitespace

# A result number: digits, optionally one ',' or '.' and more digits.
RESULT_NUMBER = r"^[0-9]+([,.][0-9]+)?$"
# A '.' followed by exactly three final digits is a thousands mark: '1.500' is 1500.
THOUSANDS_ONLY = r"^[0-9]+\.[0-9]{3}$"
# Range numbers may also carry several '.ddd' groups and a ',' decimal part.
GROUPED_NUMBER = r"^[0-9]+(\.[0-9]{3})+(,[0-9]+)?$"
# A plain decimal number, for birth years.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_result_number(c: Column | str) -> Column:
    """True when the (cleaned) result is a number as labs write it; never NULL."""
    return F.coalesce(as_column(c).rlike(RESULT_NUMBER), F.lit(False))


def _result_value(c: Column) -> Column:
    plain = F.when(c.rlike(THOUSANDS_ONLY), F.replace(c, F.lit("."), F.lit(""))).otherwise(
        F.replace(c, F.lit(","), F.lit("."))
    )
    return plain.try_cast("double")


def result_number(c: Column | str) -> Column:
    """The value of a numeric result as a double; NULL when not numeric."""
    c = as_column(c)
    return F.when(c.rlike(RESULT_NUMBER), _result_value(c))


def _range_number(c: Column) -> Column:
    grouped = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return (
        F.when(c.rlike(RESULT_NUMBER), _result_value(c))
        .when(c.rlike(GROUPED_NUMBER), grouped.try_cast("double"))
    )


def range_bounds(c: Column | str) -> tuple[Column, Column]:
    """(low, high) of a reference range written '<number> a <number>'.

    Surrounding whitespace is ignored; both are NULL when the text has another shape.
    """
    t = strip_whitespace(as_column(c))
    pattern = r"^([0-9.,]+) a ([0-9.,]+)$"
    ok = t.rlike(pattern)
    low = _range_number(F.regexp_extract(t, pattern, 1))
    high = _range_number(F.regexp_extract(t, pattern, 2))
    both = ok & low.isNotNull() & high.isNotNull()
    return F.when(both, low), F.when(both, high)


def age_from_year(c: Column | str, as_of: dt.date) -> Column:
    """Age in years at ``as_of``: the run year minus the birth year, as a double.

    Surrounding whitespace is ignored; anything that is not a decimal number
    (NULL, '', the mask 'AAAA') gives NULL. There is no range check.
    """
    t = strip_whitespace(as_column(c))
    year = F.when(t.rlike(DECIMAL), t.try_cast("double"))
    return F.lit(float(as_of.year)) - year


def age_band(age: Column | str) -> Column:
    """Ten-year band of an age as an integer: 44 gives 40, -7 gives -10, NULL stays NULL."""
    return (F.floor(as_column(age) / 10) * 10).cast("int")
