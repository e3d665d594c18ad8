"""Column expressions used by the lake's rules and reports.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation and never cross into Python.
"""

from lablake.functions.dates import collection_date, collection_date_format
from lablake.functions.numbers import (
    age_band,
    age_from_year,
    is_result_number,
    range_bounds,
    result_number,
)
from lablake.functions.text import (
    QUALITATIVE_LETTERS,
    WHITESPACE,
    all_present,
    has_text,
    is_qualitative,
    normalize_text,
    relabel,
    strip_whitespace,
)

__all__ = [
    "QUALITATIVE_LETTERS",
    "WHITESPACE",
    "age_band",
    "age_from_year",
    "all_present",
    "collection_date",
    "collection_date_format",
    "has_text",
    "is_qualitative",
    "is_result_number",
    "normalize_text",
    "range_bounds",
    "relabel",
    "result_number",
    "strip_whitespace",
]
