"""Words and word shingles of a text, as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java regular expression for one separator: a blank, or one of the code points 9 to 13.
SPACE = r"[\x20\x09-\x0D]"
WORD_CHAR = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression inside a lambda is evaluated for every element; binding it to
    a lambda variable first keeps array work linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def window_hashes(items: Column, n: int) -> Column:
    """64-bit hashes of all runs of ``n`` neighbouring items; empty when there are fewer.

    Longer runs are hashed from two overlapping shorter ones, so a run costs
    log2(n) small hashes instead of one over n items.
    """

    def longer(shorter: Column, step: int) -> Column:
        return let(shorter, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + F.lit(step)))))

    hashes, length = items, 1
    while length < n:
        step = min(length, n - length)
        hashes = longer(hashes, step)
        length += step
    return let(hashes, lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - F.lit(n - 1), F.lit(0))))


def shingle_hashes(items: Column, n: int) -> Column:
    """Distinct hashes of the ``n``-word shingles; a shorter text is one shingle, no words give none."""
    short = F.when(F.size(items) > 0, F.array(F.xxhash64(items)))
    return F.when(F.size(items) >= n, F.array_distinct(window_hashes(items, n))).otherwise(
        F.coalesce(short, F.array().cast("array<bigint>"))
    )


def page_text(html: Column) -> Column:
    """The visible text of a page, roughly: without scripts, styles, tags and entities."""
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    return F.regexp_replace(visible, r"<[^>]*>|&#?\w+;", " ")
