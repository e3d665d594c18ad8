"""Small learners built from Spark aggregates and MLlib.

``fit_vote`` / ``predict_vote`` learn the most frequent label for each
combination of categorical features, at several levels from specific to
general, and predict with the most specific level that has seen the
combination (back-off). Fitting counts the rows once and sums those counts per level;
predicting is one equi-join per level on a single string key, so both scale
with the data and never gather a group in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablake.functions import is_qualitative, is_result_number, result_number
from lablake.operators.joins import written


def feature_key(cols: Sequence[str]) -> Column:
    """One string per feature combination; NULLs stay distinct from any value."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def result_kind(c: Column | str) -> Column:
    """Coarse shape of a cleaned result: order of magnitude, text or other."""
    c = F.col(c) if isinstance(c, str) else c
    v = result_number(c)
    magnitude = F.when(v == 0, F.lit("num:0")).otherwise(
        F.concat(F.lit("num:"), F.floor(F.log10(F.abs(v))).cast("int").cast("string"))
    )
    return (
        F.when(is_result_number(c), magnitude)
        .when(is_qualitative(c), F.lit("texto"))
        .when(c.isNull() | (c == ""), F.lit("vazio"))
        .otherwise(F.lit("outro"))
    )


def fit_vote(df: DataFrame, label: str, levels: Sequence[Sequence[str]], copies: str | None = None) -> list[DataFrame]:
    """Per level, the majority label of each feature combination, its share and support.

    Rows are counted once, by all features together; each level adds up those counts.
    With ``copies``, a row counts as often as that column says.
    """
    features = list(dict.fromkeys(f for feats in levels for f in feats))
    times = F.lit(1) if copies is None else F.col(copies)
    examples = df.select(*features, F.col(label).alias("_y"), times.alias("_times")).groupBy(*features, "_y").agg(F.sum("_times").alias("_rows"))
    examples = written(examples, "vote-examples")
    model = []
    for i, feats in enumerate(levels):
        counts = examples.groupBy(feature_key(feats).alias("_k"), "_y").agg(F.sum("_rows").alias("_n"))
        best = counts.groupBy("_k").agg(
            F.max(F.struct("_n", "_y")).alias("_b"), F.sum("_n").alias("_t")
        )
        model.append(
            best.select(
                F.col("_k").alias(f"_k{i}"),
                F.col("_b._y").alias(f"_p{i}"),
                (F.col("_b._n") / F.col("_t")).alias(f"_c{i}"),
            )
        )
    return model


def predict_vote(
    df: DataFrame, model: list[DataFrame], levels: Sequence[Sequence[str]], out: str
) -> DataFrame:
    """Add ``out`` (prediction), ``<out>_confianca`` and ``<out>_nivel`` (0 = most specific)."""
    cur = df
    for i, (feats, table) in enumerate(zip(levels, model)):
        cur = cur.withColumn(f"_k{i}", feature_key(feats)).join(table, f"_k{i}", "left")
    n = len(levels)
    pred = F.coalesce(*[F.col(f"_p{i}") for i in range(n)])
    conf = F.coalesce(*[F.when(F.col(f"_p{i}").isNotNull(), F.col(f"_c{i}")) for i in range(n)])
    level = F.coalesce(*[F.when(F.col(f"_p{i}").isNotNull(), F.lit(i)) for i in range(n)])
    tmp = [c for i in range(n) for c in (f"_k{i}", f"_p{i}", f"_c{i}")]
    return cur.select(
        *df.columns, pred.alias(out), conf.alias(f"{out}_confianca"), level.alias(f"{out}_nivel")
    ).drop(*[c for c in tmp if c in df.columns])


def holdout_split(df: DataFrame, folds: int = 5, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split by a hash of the whole row (test = one fold)."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(folds))
    return df.where(h != 0), df.where(h == 0)
