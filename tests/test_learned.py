"""Learned repairs measured by accuracy on rows held out of training."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lablake.plans import learned


def test_unit_inference_generalises(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    r = learned.unit_inference_accuracy(spark, folder).first()
    assert r.avaliadas > 1000 and r.acuracia >= 0.95
    filled = learned.unit_inference(spark, folder)
    raw = spark.read.parquet(os.path.join(folder, "exames.parquet"))
    assert filled.count() == raw.count()
    assert filled.where(F.col("DE_UNIDADE_INFERIDA").isNull()).count() == 0
    kept = filled.where(~F.col("inferida"))
    assert kept.where(F.col("DE_UNIDADE_INFERIDA") != F.col("DE_UNIDADE")).count() == 0


def test_analyte_imputation_generalises(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    r = learned.analyte_imputation_accuracy(spark, folder).first()
    assert r.avaliadas > 1000 and r.acuracia >= 0.95
    rows = learned.analyte_imputation(spark, folder)
    raw = spark.read.parquet(os.path.join(folder, "exames.parquet"))
    missing = raw.where(F.col("DE_ANALITO").isNull() | (F.col("DE_ANALITO") == "")).count()
    assert rows.count() == missing
    assert rows.where(F.col("DE_ANALITO_INFERIDO").isNull()).count() == 0


def test_result_interpretation_labels_held_out_spellings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    r = learned.result_interpretation_accuracy(spark, folder).first()
    assert r.avaliadas >= 4 and r.acuracia >= 0.75
    out = {row.DE_RESULTADO: row.interpretacao for row in learned.result_interpretation(spark, folder).collect()}
    assert out["não detectado"] == "negativo" and out["detectado."] == "positivo"
    assert out["nova coleta"] == "recoleta"
    assert all(v == "outro" for k, v in out.items() if not any(ch.isalpha() for ch in k))


def test_unseen_spellings_and_negations(spark, tmp_dir):
    # Spellings made up for this test; none is among the labelled ones.
    want = {
        "indetectável": "negativo",
        "não detectável": "negativo",
        "detectável": "positivo",
        "resultado positivo": "positivo",
        "não reagente (confirmado)": "negativo",
        "reagentes": "positivo",
        "resultado inconclusivo, repetir": "inconclusivo",
        "não negativo": "inconclusivo",
        "solicitada nova coleta": "recoleta",
        "límpido": "outro",
        "12,5": "outro",
    }
    rows = [("1", "01/01/2021", "LAB", "E", "A", text, "", "", dt.date(2021, 1, 2)) for text in want]
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "exames.parquet")).schema
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_dir, "exames.parquet"))
    assert {r.DE_RESULTADO: r.interpretacao for r in learned.result_interpretation(spark, tmp_dir).collect()} == want
