"""Pipe-separated text lines to header-named fields, with Spark expressions.

The rules match Spark's own CSV reader with header, separator and encoding
set: a field wrapped in double quotes may hold the separator and loses its
quotes, empty fields are NULL, missing trailing fields are NULL, surplus
fields are dropped and spaces are kept. Doing it per line (rather than with
``spark.read.csv``) lets each file keep its own header, so files whose
columns come in another order still bind every value to the right name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lablake.functions._util import as_column

SEPARATOR = "|"
# One field after its separator: wrapped in quotes as a whole, or all up to the next separator.
_FIELD = r'\|("[^"]*+"(?=\||\z)|[^|]*+)'
_QUOTED = r'^"([^"]*+)"\z'


def raw_fields(line: Column | str) -> Column:
    """Fields of a line, quotes still on. Only quotes around a whole field protect a '|'."""
    return F.regexp_extract_all(F.concat(F.lit(SEPARATOR), as_column(line)), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Drop the double quotes wrapping a whole field."""
    return F.when(field.rlike(_QUOTED), F.regexp_extract(field, _QUOTED, 1)).otherwise(field)


def field_values(raw: Column | str) -> Column:
    """Values of a line's raw fields: unquoted, '' as NULL."""
    return F.transform(as_column(raw), lambda f: F.nullif(unquote(f), F.lit("")))


def header_names(header: Column | str) -> Column:
    """Column names of a header line."""
    return F.transform(raw_fields(header), unquote)


def named_values(names: Column | str, values: Column | str) -> Column:
    """Header name to value: short lines padded with NULL, long lines cut.

    A name repeated in the header keeps the value of its first column. Both
    arrays are read again for every name, so pass columns that hold them.
    """
    names, values = as_column(names), as_column(values)
    entries = F.transform(names, lambda n, i: F.struct(n.alias("k"), F.get(values, i).alias("v"), i.alias("i")))
    first = F.filter(entries, lambda e: F.array_position(names, e["k"]) == e["i"] + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(e["k"].alias("k"), e["v"].alias("v"))))


def field_map(header: Column | str, line: Column | str) -> Column:
    """Header name to value for one line; see :func:`named_values`."""
    return named_values(header_names(header), field_values(raw_fields(line)))


def plain_header_names(header: Column | str) -> Column:
    """Header names split on every '|' (for checking headers as delivered)."""
    return F.split(as_column(header), r"\|", -1)


def is_csv_name(name: Column | str) -> Column:
    """Names ending in '.csv' (case-sensitive)."""
    return as_column(name).endswith(".csv")


def route(name: Column | str) -> Column:
    """Raw table a CSV file feeds: the second '_' token of its stem, lower-cased.

    'X_Exames_2.csv' feeds 'exames'; a stem without '_' gives NULL.
    """
    stem = F.regexp_replace(as_column(name), r"\.csv$", "")
    return F.lower(F.get(F.split(stem, "_", -1), 1))
