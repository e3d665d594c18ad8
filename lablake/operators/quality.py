"""Declarative quality rules: clean some columns, then split valid from rejected rows.

A table's rules are data (a :class:`Rules` value), so the same operator curates
any table. Cleaning runs before the split, so rejected rows carry cleaned values.
Valid rows keep their repeats; rejected rows are made distinct, because the lake
keeps one copy of each bad row for inspection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablake.functions import all_present


@dataclass(frozen=True)
class Rules:
    """Cleaning expressions per column, and the columns that must be present.

    ``present_when`` may give, for a cleaned required column, a test on the
    raw value that is true exactly when the cleaned value is present. It lets
    the split run before cleaning, so the cleaning expression is evaluated
    once per row, in the projection only.
    """

    required: Sequence[str]
    cleaners: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    present_when: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    def check(self, df: DataFrame, table: str = "table") -> None:
        missing = [c for c in list(self.required) + list(self.cleaners) if c not in df.columns]
        if missing:
            raise ValueError(f"{table} lacks columns its rules need: {missing}")

    def clean(self, df: DataFrame) -> DataFrame:
        if not self.cleaners:
            return df
        return df.withColumns({c: fn(F.col(c)) for c, fn in self.cleaners.items()})

    def is_valid(self) -> Column:
        """Validity of a cleaned row."""
        return all_present(*self.required)

    def is_valid_raw(self) -> Column:
        """Validity of a raw row, equal to :meth:`is_valid` on its cleaned form."""
        cond = F.lit(True)
        for c in self.required:
            if c in self.present_when:
                cond = cond & F.coalesce(self.present_when[c](F.col(c)), F.lit(False))
            elif c in self.cleaners:
                cond = cond & all_present(self.cleaners[c](F.col(c)))
            else:
                cond = cond & all_present(c)
        return cond

    def valid(self, df: DataFrame) -> DataFrame:
        """Valid rows of a raw frame, cleaned."""
        return self.clean(df.where(self.is_valid_raw()))


def curate(df: DataFrame, rules: Rules, table: str = "table") -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, rejected)`` for ``df`` under ``rules``.

    ``rejected`` equals ``cleaned EXCEPT DISTINCT valid``; because the validity
    predicate is deterministic and never NULL it is written as a filter plus a
    distinct, which plans as a partial and a final hash aggregate, not a join.
    """
    rules.check(df, table)
    ok = rules.is_valid_raw()
    return rules.clean(df.where(ok)), rules.clean(df.where(~ok)).distinct()


def tag_split(valid: DataFrame, rejected: DataFrame, column: str = "situacao") -> DataFrame:
    """One frame holding both sides, tagged 'hot' and 'rejected'."""
    return valid.withColumn(column, F.lit("hot")).unionByName(
        rejected.withColumn(column, F.lit("rejected"))
    )


def rule_failures(df: DataFrame, rules: Rules, table: str) -> DataFrame:
    """Per required field, raw rows where it is NULL and where it is '' (after cleaning).

    One pass over the table: all counts come out of a single aggregate, then a
    stack turns the one wide row into (tabela, campo, nulos, vazios) rows.
    """
    rules.check(df, table)
    cleaned = rules.clean(df)
    aggs = []
    for c in rules.required:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_if(F.col(c) == "").alias(f"e_{c}"))
    wide = cleaned.agg(*aggs)
    pairs = ", ".join(f"'{c}', `n_{c}`, `e_{c}`" for c in rules.required)
    return wide.selectExpr(
        f"'{table}' AS tabela",
        f"stack({len(rules.required)}, {pairs}) AS (campo, nulos, vazios)",
    )
