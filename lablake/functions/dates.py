"""Collection dates written as text in a few known shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lablake.functions._util import as_column

DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DMY_HM = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]\z"
DMY_ANY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}( ([01][0-9]|2[0-3]):[0-5][0-9])?\z"
YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _dmy(c: Column) -> Column:
    """The date in the first ten characters, 'dd/mm/yyyy'."""
    # try_cast returns NULL for dates missing from the calendar (2021-02-30).
    return F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2)).try_cast("date")


def collection_date(c: Column | str) -> Column:
    """Date of 'dd/mm/yyyy', 'dd/mm/yyyy HH:MM' or 'yyyy-mm-dd' text; NULL otherwise."""
    c = as_column(c)
    return F.when(c.rlike(DMY_ANY), _dmy(c)).when(c.rlike(YMD), c.try_cast("date"))


def collection_date_format(c: Column | str) -> Column:
    """Name the shape of a collection-date text.

    'nulo', 'vazio', 'dd/mm/yyyy', 'dd/mm/yyyy HH:MM', 'yyyy-mm-dd', or
    'invalido' when the shape is unknown or the date is not in the calendar.
    """
    c = as_column(c)
    return (
        F.when(c.isNull(), "nulo")
        .when(c == "", "vazio")
        .when(c.rlike(DMY) & _dmy(c).isNotNull(), "dd/mm/yyyy")
        .when(c.rlike(DMY_HM) & _dmy(c).isNotNull(), "dd/mm/yyyy HH:MM")
        .when(c.rlike(YMD) & c.try_cast("date").isNotNull(), "yyyy-mm-dd")
        .otherwise("invalido")
    )
