"""Text rules: whitespace cleaning, marker relabelling, presence and the qualitative test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lablake.functions._util import as_column

# The 29 code points Python's str.split() treats as whitespace, written as the
# body of a regex character class that Java (Spark) and RE2 (DuckDB) both read:
# tab to carriage return, U+001C to U+001F, space, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Characters a qualitative (text) result may hold besides whitespace: ASCII
# letters, the lower-case Portuguese letters a-acute, e-acute, i-acute,
# o-acute, u-acute, a-tilde, o-tilde, c-cedilla, and the signs - + * ~.
QUALITATIVE_LETTERS = r"a-zA-Záéíóúãõç\-+*~"


def normalize_text(c: Column | str) -> Column:
    """Lower-case, trim and collapse whitespace runs to one space.

    NULL and '' give NULL; text made only of whitespace gives ''. Matches
    Python's ``" ".join(s.lower().split())`` for the lake's alphabet.
    """
    c = as_column(c)
    collapsed = F.trim(F.regexp_replace(F.lower(c), f"[{WHITESPACE}]+", " "))
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(collapsed)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (all 29 code points)."""
    return F.regexp_replace(as_column(c), f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")


def relabel(c: Column | str, marker: str, label: str = "HIDEN") -> Column:
    """Replace every occurrence of ``marker`` (case-sensitive, substrings too) by ``label``."""
    return F.replace(as_column(c), F.lit(marker), F.lit(label))


def all_present(*cols: Column | str) -> Column:
    """True when every column is non-NULL and not ''. Never NULL itself."""
    cond = F.lit(True)
    for c in cols:
        c = as_column(c)
        cond = cond & c.isNotNull() & (c != "")
    return cond


def is_qualitative(c: Column | str, letters: str = QUALITATIVE_LETTERS) -> Column:
    """True when the text is non-empty and made only of ``letters`` and whitespace.

    NULL gives false. ``letters`` is a regex character-class body.
    """
    c = as_column(c)
    return F.coalesce(c.rlike(f"^[{letters}{WHITESPACE}]+$"), F.lit(False))


def has_text(c: Column | str) -> Column:
    """True when the text holds a non-whitespace character (so it cleans to a non-empty value)."""
    return F.coalesce(as_column(c).rlike(f"[^{WHITESPACE}]"), F.lit(False))
