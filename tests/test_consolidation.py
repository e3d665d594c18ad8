"""One mart from many deliveries. All patients, exams and archives below are made up for the test."""

import pytest
from pyspark.sql import functions as F

from lablake.plans import consolidation, pipeline
from lablake.plans.layout import Lake

from .test_deliveries import EXAM, EXAMS, PATIENTS, PERSON, _deliveries, _zip


def _made_up_archives():
    moved = PERSON.format("P1").replace("SANTOS", "CAMPINAS")
    return [
        ("a.zip", _zip(L_Exames_1=EXAMS + EXAM.format("P1", "1") + EXAM.format("P2", "2") * 2)),
        ("p.zip", _zip(L_Pacientes_1=PATIENTS + PERSON.format("P1") + PERSON.format("P2"))),
        # Sent again: one exam corrected, one without a result, one of an unknown patient.
        ("a.zip", _zip(L_Exames_1=EXAMS + EXAM.format("P1", "10") * 2 + EXAM.format("P1", " ") + EXAM.format("P9", "3"))),
        ("a.zip", b"no archive"),
        ("q.zip", _zip(L_Pacientes_1=PATIENTS + moved)),
        ("b.zip", _zip(L_Exames_1=EXAMS + EXAM.format("P2", "Reagente"), L_Laudos_1="X\n1\n")),
        ("c.zip", _zip(L_Exames_1=EXAMS + EXAM.format("P2", "Reagente"))),
    ]


def test_the_latest_readable_sending_of_a_name_counts(spark, tmp_dir):
    _deliveries(spark, tmp_dir, _made_up_archives())
    mart = consolidation.consolidated_mart(spark, tmp_dir).collect()
    rows = sorted((r.ID_ENTREGA, r.ID_PACIENTE, r.DE_RESULTADO, r.CD_MUNICIPIO, r.VL_IDADE) for r in mart)
    # All loads arrive on one day, so P1 has the details that come first in order.
    assert rows == [(3, "P1", "10", "CAMPINAS", 53.0)] * 2 + [(7, "P2", "reagente", "SANTOS", 53.0)]


def test_every_exam_line_is_accounted_for(spark, tmp_dir):
    _deliveries(spark, tmp_dir, _made_up_archives())
    account = {r[0]: tuple(r[1:]) for r in consolidation.delivery_reconciliation(spark, tmp_dir).collect()}
    assert account == {
        1: (None, 3, 3, 0, 0, 0),
        2: (None, 0, 0, 0, 0, 0),
        3: (None, 4, 0, 1, 1, 2),
        4: ("danificado", 0, 0, 0, 0, 0),
        5: (None, 0, 0, 0, 0, 0),
        6: ("sem_regras", 0, 0, 0, 0, 0),
        7: (None, 1, 0, 0, 0, 1),
    }


def test_no_delivery_gives_no_rows(spark, tmp_dir):
    _deliveries(spark, tmp_dir, [("a.zip", b"no archive")])
    assert consolidation.consolidated_mart(spark, tmp_dir).count() == 0


def test_a_stored_table_without_rules_fails_before_any_write(spark, tmp_dir):
    _deliveries(spark, tmp_dir, _made_up_archives()[:2])
    lake = Lake(f"{tmp_dir}/lake")
    spark.range(1).write.parquet(lake.raw("laudos"))
    files = pipeline.delivered_files(spark, tmp_dir, lake)
    with pytest.raises(ValueError, match="laudos"):
        consolidation.consolidate(spark, files, lake)
    assert set(pipeline.stored_tables(spark, lake)) == {"laudos"}


def test_account_adds_up_to_the_mart(spark, sf_small):
    lake = Lake(consolidation.new_run_dir(spark, "account"))
    state = consolidation.consolidate(spark, pipeline.delivered_files(spark, sf_small, lake), lake)
    account = consolidation.line_account(state)
    parts = F.expr("substituidas + rejeitadas + sem_paciente + publicadas")
    assert account.where(parts != F.col("linhas")).count() == 0
    assert account.agg(F.sum("publicadas")).first()[0] == state.mart.count() > 0
