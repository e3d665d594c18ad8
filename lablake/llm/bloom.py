"""Bloom filters built and tested with column functions."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablake.llm.order import stored


class BloomFilter:
    """A set of ``n`` keys that accepts all of them, and others at the rate ``error``.

    ``keys`` has one column ``key``. The bits lie in a one-row table and reach
    the tasks as a scalar subquery. With ``most_bytes`` the filter stays within
    that size, at the price of accepting more others. Filters of different
    ``seed`` make different mistakes.
    """

    def __init__(self, keys: DataFrame, n: int, error: float = 0.01, seed: int = 0, most_bytes: int | None = None):
        self.seed, self.hashes = seed, max(1, round(math.log2(1 / error)))
        length = max(1, math.ceil(n * self.hashes / math.log(2) / 64))
        length = length if most_bytes is None else min(length, most_bytes // 8)
        self.size = 64 * length
        bits = keys.select(F.explode(F.array(*self._bits(F.col("key")))).alias("bit"))
        one = F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")
        blank = keys.sparkSession.range(length).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("word"))
        filled = bits.select(F.floor(F.col("bit") / 64).alias("at"), one.alias("word")).union(blank)
        packed = filled.groupBy("at").agg(F.bit_or("word").alias("word"))
        pairs = F.array_sort(F.collect_list(F.struct("at", "word")))
        self.table = stored(packed.agg(F.transform(pairs, lambda p: p["word"]).alias("words")), "bloom-filter")

    def _bits(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.seed), F.lit(i), key), F.lit(self.size)) for i in range(self.hashes)]

    def accepts(self, key: Column) -> Column:
        words = self.table.scalar()
        tests = [F.getbit(F.get(words, F.floor(b / 64).cast("int")), b % 64) == 1 for b in self._bits(key)]
        return reduce(lambda a, b: a & b, tests)
