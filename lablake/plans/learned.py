"""Learned repairs and interpretations of exam rows.

* Unit inference: learn the unit from exam, analyte, reference range and the
  shape of the value, then fill rows delivered without a unit.
* Analyte imputation: learn the analyte from exam, unit, range and value
  shape, then recover rows delivered without an analyte.
* Result interpretation: label free-text results as positivo, negativo,
  inconclusivo or recoleta across spellings; canonical spellings are labelled
  by rule and a character-trigram Naive Bayes model generalises to variants.

Each job has a held-out evaluation that trains on four fifths of the labelled
rows and reports accuracy on the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.functions import vector_to_array

from lablake.functions import normalize_text
from lablake.operators.joins import written
from lablake.operators.learning import feature_key, fit_vote, holdout_split, predict_vote, result_kind
from lablake.plans.clinical import EXAMS
from lablake.sources import read_table

UNIT_LEVELS = [
    ["DE_EXAME", "DE_ANALITO", "DE_VALOR_REFERENCIA", "_tipo"],
    ["DE_EXAME", "DE_ANALITO", "_tipo"],
    ["DE_ANALITO", "_tipo"],
    ["DE_EXAME", "_tipo"],
    ["_tipo"],
]
ANALYTE_LEVELS = [
    ["DE_EXAME", "DE_UNIDADE", "DE_VALOR_REFERENCIA", "_tipo"],
    ["DE_EXAME", "DE_VALOR_REFERENCIA", "_tipo"],
    ["DE_EXAME", "DE_UNIDADE", "_tipo"],
    ["DE_EXAME", "_tipo"],
    ["DE_EXAME"],
]


def _typed(exams: DataFrame) -> DataFrame:
    return exams.withColumn("_tipo", result_kind(normalize_text("DE_RESULTADO")))


def _fit(exams: DataFrame, label: str, levels) -> list[DataFrame]:
    """Learn ``label`` from raw exams, counted by their raw values first: a result that comes often is then cleaned once."""
    raw = [c for c in levels[0] if c != "_tipo"]  # the most specific level has all features
    counts = exams.groupBy(*raw, label, "DE_RESULTADO").agg(F.count(F.lit(1)).alias("_copias"))
    return fit_vote(_typed(counts), label, levels, copies="_copias")


def _accuracy(labelled: DataFrame, label: str, levels, out: str) -> DataFrame:
    train, test = holdout_split(labelled)
    model = fit_vote(train, label, levels)
    scored = predict_vote(test, model, levels, out)
    return scored.agg(
        F.count(F.lit(1)).alias("avaliadas"),
        F.avg((F.col(out).eqNullSafe(F.col(label))).cast("double")).alias("acuracia"),
    )


def unit_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw exam row with its unit, filled by the learned model where it was NULL.

    Rows with a unit pass straight through. Of the others, each combination of
    features is looked up in the model once, and the answers are joined back.
    """
    raw = read_table(spark, tables_dir, EXAMS)
    exams = _typed(raw)
    known, missing = (exams.where(c) for c in (F.col("DE_UNIDADE").isNotNull(), F.col("DE_UNIDADE").isNull()))
    model = _fit(raw.where(F.col("DE_UNIDADE").isNotNull()), "DE_UNIDADE", UNIT_LEVELS)
    features = UNIT_LEVELS[0]  # the most specific level has all of them
    answers = predict_vote(missing.select(*features).distinct(), model, UNIT_LEVELS, "_unidade").select(
        feature_key(features).alias("_combinacao"), "_unidade", F.col("_unidade_confianca").alias("_confianca")
    )
    filled = missing.withColumn("_combinacao", feature_key(features)).join(written(answers, "unit-answers"), "_combinacao")
    columns = raw.columns
    whole = known.select(
        *columns, F.col("DE_UNIDADE").alias("DE_UNIDADE_INFERIDA"), F.lit(False).alias("inferida"), F.lit(None).cast("double").alias("confianca")
    )
    return whole.unionByName(
        filled.select(*columns, F.col("_unidade").alias("DE_UNIDADE_INFERIDA"), F.lit(True).alias("inferida"), F.col("_confianca").alias("confianca"))
    )


def unit_inference_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of unit inference on rows whose unit is known."""
    exams = _typed(read_table(spark, tables_dir, EXAMS)).where(F.col("DE_UNIDADE").isNotNull())
    return _accuracy(exams, "DE_UNIDADE", UNIT_LEVELS, "_unidade")


def _missing_analyte():
    return F.col("DE_ANALITO").isNull() | (F.col("DE_ANALITO") == "")


def analyte_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exam rows without an analyte, with the analyte the learned model proposes."""
    exams = read_table(spark, tables_dir, EXAMS)
    model = _fit(exams.where(~_missing_analyte()), "DE_ANALITO", ANALYTE_LEVELS)
    scored = predict_vote(_typed(exams.where(_missing_analyte())), model, ANALYTE_LEVELS, "_analito")
    return scored.select(
        *exams.columns,
        F.col("_analito").alias("DE_ANALITO_INFERIDO"),
        F.col("_analito_confianca").alias("confianca"),
        F.col("_analito_nivel").alias("nivel"),
    )


def analyte_imputation_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of analyte imputation on rows whose analyte is known."""
    exams = _typed(read_table(spark, tables_dir, EXAMS)).where(~_missing_analyte())
    return _accuracy(exams, "DE_ANALITO", ANALYTE_LEVELS, "_analito")


# Canonical spellings (accents folded, one final '.' dropped) and their meaning.
SEED_LABELS = {
    "detectado": "positivo",
    "reagente": "positivo",
    "positivo": "positivo",
    "positiva": "positivo",
    "nao detectado": "negativo",
    "nao reagente": "negativo",
    "negativo": "negativo",
    "negativa": "negativo",
    "inconclusivo": "inconclusivo",
    "indeterminado": "inconclusivo",
    "nova coleta": "recoleta",
    "ausente": "negativo",
    "presente": "positivo",
}
# Accented letters of Portuguese and their plain forms, in matching order.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
PLAIN = "aaaaaeeeeiiiiooooouuuuc"
CLASSES = ["positivo", "negativo", "inconclusivo", "recoleta"]
OTHER = "outro"
# Words that turn a finding round, and the beginning of 'indetectavel'.
NEGATION = r"\b(?:nao|sem|nem|ausencia de)\b|\bin(?=detect)"
# Words that agree in this many first letters are taken for forms of one word.
STEM_LETTERS = 5


def fold(c) -> F.Column:
    """Cleaned result with accents folded and one trailing '.' removed."""
    return F.regexp_replace(F.translate(c, ACCENTED, PLAIN), r"\.$", "")


def _turned(label: F.Column, negated: F.Column) -> F.Column:
    """A reading under negation. 'Not negative' is no proof of a positive result."""
    return F.when(negated & (label == "positivo"), "negativo").when(negated & (label == "negativo"), "inconclusivo").otherwise(label)


def _stems(text: F.Column) -> F.Column:
    return F.transform(F.regexp_extract_all(text, F.lit(r"([a-z]{4,})"), 1), lambda w: F.substring(w, 1, STEM_LETTERS))


def _readable(results: DataFrame) -> DataFrame:
    """Add the finding without its negation, as ``_achado``, and whether it was negated."""
    return results.withColumns(
        {"_negado": F.col("_texto").rlike(NEGATION), "_achado": F.trim(F.regexp_replace("_texto", NEGATION, " "))}
    )


def _as_examples(labelled: DataFrame) -> DataFrame:
    """Labelled spellings as findings: 'nao detectado' teaches that 'detectado' is positive."""
    return _readable(labelled).withColumn("_alvo", F.when(F.col("_negado"), "positivo").otherwise(F.col("_regra")))


def _distinct_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = read_table(spark, tables_dir, EXAMS)
    cleaned = exams.select(normalize_text("DE_RESULTADO").alias("DE_RESULTADO")).where(
        F.col("DE_RESULTADO").isNotNull() & (F.col("DE_RESULTADO") != "")
    )
    counts = cleaned.groupBy("DE_RESULTADO").agg(F.count(F.lit(1)).alias("linhas"))
    seed = F.create_map(*[x for k, v in SEED_LABELS.items() for x in (F.lit(k), F.lit(v))])
    texts = counts.withColumn("_texto", fold(F.col("DE_RESULTADO")))
    return _readable(texts).withColumn("_regra", F.element_at(seed, F.col("_texto")))


def read_results(labelled: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``_lido`` and ``_prob``: what a model learned from ``labelled`` makes of each finding.

    Letter trigrams and words are weighed by naive Bayes. A text that shares no
    word stem with any labelled spelling carries no reading and is 'outro'.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexerModel

    known = sorted({s for r in labelled.select(_stems(F.col("_achado")).alias("s")).collect() for s in r["s"]})
    is_known = F.arrays_overlap(_stems(F.col("_achado")), F.array(*[F.lit(s) for s in known]))
    # Only the words that resemble labelled ones are weighed, so a long remark around them does not drown them.
    words = F.filter(
        F.split("_achado", r"[^a-z]+"), lambda w: F.substring(w, 1, STEM_LETTERS).isin(known)
    )
    weighed = lambda df: df.withColumn("_palavras", F.array_join(words, " "))
    stages = [
        RegexTokenizer(inputCol="_palavras", outputCol="_chars", pattern=".", gaps=False, minTokenLength=1),
        NGram(n=3, inputCol="_chars", outputCol="_grams"),
        RegexTokenizer(inputCol="_palavras", outputCol="_words", pattern=" ", minTokenLength=1),
        SQLTransformer(statement="SELECT *, concat(_grams, _words) AS _tokens FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="features", numFeatures=1 << 14),
    ]
    features = Pipeline(stages=stages).fit(weighed(labelled))
    indexer = StringIndexerModel.from_labels(CLASSES, inputCol="_alvo", outputCol="label")
    model = NaiveBayes(smoothing=0.1, modelType="multinomial").fit(indexer.transform(features.transform(weighed(labelled))))
    read = model.transform(features.transform(weighed(results)))
    label = F.element_at(F.array(*[F.lit(c) for c in CLASSES]), F.col("prediction").cast("int") + 1)
    return read.select(
        *results.columns,
        F.when(is_known, _turned(label, F.col("_negado"))).otherwise(OTHER).alias("_lido"),
        F.when(is_known, F.array_max(vector_to_array("probability"))).otherwise(1.0).alias("_prob"),
    )


def result_interpretation(spark: SparkSession, tables_dir: str, min_probability: float = 0.7) -> DataFrame:
    """Each distinct cleaned result with its interpretation and where it came from.

    Labelled spellings keep their label. Other texts take the model's reading
    when its probability reaches ``min_probability``; the rest are 'outro'
    (descriptions, numbers, remarks). A negated positive reads as negative.
    """
    labelled = spark.createDataFrame(list(SEED_LABELS.items()), "_texto string, _regra string")
    read = read_results(_as_examples(labelled), _distinct_results(spark, tables_dir))
    by_rule = F.col("_regra").isNotNull()
    learned = F.when(F.col("_prob") >= min_probability, F.col("_lido")).otherwise(OTHER)
    return read.select(
        "DE_RESULTADO",
        "linhas",
        F.coalesce(F.col("_regra"), learned).alias("interpretacao"),
        F.when(by_rule, 1.0).otherwise(F.col("_prob")).alias("probabilidade"),
        F.when(by_rule, "regra").otherwise("modelo").alias("origem"),
    )


def result_interpretation_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on labelled spellings of the data when a fourth of all texts is held out of training."""
    target = F.coalesce("_regra", F.lit(OTHER)).alias("_alvo")
    results = _distinct_results(spark, tables_dir).select("DE_RESULTADO", "linhas", "_texto", "_regra", target)
    train, test = (part.where("_regra IS NOT NULL") for part in holdout_split(results, folds=4))
    return read_results(_as_examples(train), _readable(test)).agg(
        F.count("*").alias("avaliadas"), F.avg((F.col("_lido") == F.col("_regra")).cast("double")).alias("acuracia")
    )
