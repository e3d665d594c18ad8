"""Clinical studies and case notices on small cases worked out by hand. All patients and results are made up."""

import datetime as dt

import pytest

from lablake.plans import studies
from lablake.plans.cohorts import VIRUS_TEST
from lablake.plans.layout import Lake
from lablake.streaming import notifications

PATIENT = "ID_PACIENTE string, IC_SEXO string, AA_NASCIMENTO string, CD_PAIS string, CD_UF string, CD_MUNICIPIO string, CD_CEPREDUZIDO string, DT_CARGA date"
EXAM = "ID_PACIENTE string, DT_COLETA string, DE_ORIGEM string, DE_EXAME string, DE_ANALITO string, DE_RESULTADO string, DE_UNIDADE string, DE_VALOR_REFERENCIA string, DT_CARGA date"


def _patient(name, born="1980"):
    return name, "F", born, "BR", "SP", "CITY", "01000", dt.date(2021, 1, 1)


def _exam(name, day, analyte=VIRUS_TEST, result="Detectado", site="LAB", load=30):
    return name, f"{day:02}/01/2021", site, "exam", analyte, result, "u", None, dt.date(2021, 1, load)


@pytest.fixture()
def tables(spark, tmp_dir):
    def write(patients, exams):
        spark.createDataFrame(patients, PATIENT).write.parquet(f"{tmp_dir}/pacientes.parquet")
        spark.createDataFrame(exams, EXAM).write.parquet(f"{tmp_dir}/exames.parquet")
        return tmp_dir

    return write


def test_patients_out_of_sight_leave_the_risk_set(spark, tables):
    exams = [_exam(p, 1) for p in "abcd"]
    exams += [_exam("a", 3, "x", "1", "UTI"), _exam("b", 4, "x", "1"), _exam("c", 6, "x", "1", "UTI"), _exam("d", 9, "x", "1")]
    folder = tables([_patient(p) for p in "abcd"], exams)
    got = [tuple(r) for r in studies.time_to_intensive_care(spark, folder).orderBy("dia").collect()]
    assert got == [(40, 2, 4, 1, 0.75), (40, 5, 2, 1, 0.375)]


def test_control_rules_name_what_went_wrong(spark, tables):
    values = [10, 10.1] * 8 + [10] * 2 + [20]
    exams = [_exam("control", i + 1, "k", str(v)) for i, v in enumerate(values)] + [_exam("control", i, "same", "0,1") for i in range(1, 15) for _ in range(i % 3 + 1)]
    got = studies.lab_control_chart(spark, tables([], [*exams, _exam("other", 1, "k", "99")])).orderBy("dia").collect()
    rules = {r.dia.day: r.regras for r in got if r.DE_ANALITO == "k"}
    assert rules[19] == ["1_3s"] and rules[9] == [] and all(rules[i] == ["10_x"] for i in range(10, 19))
    assert all(r.regras == [] for r in got if r.DE_ANALITO == "same")


def test_the_nearest_marker_counts_and_the_earlier_of_two(spark, tables):
    exams = [_exam("a", 10), _exam("a", 10, result="negativo"), _exam("a", 20, result="não detectado"), _exam("gone", 10)]
    exams += [_exam("a", 8, "x", "1"), _exam("a", 12, "x", "3"), _exam("a", 13, "y", "4"), _exam("a", 13, "y", "6"), _exam("a", 14, "z", "7")]
    got = studies.marker_panel(spark, tables([_patient("a")], exams)).orderBy("dia").collect()
    assert [(r.dia.day, r.positivo, r.VL_IDADE, r.marcadores) for r in got] == [(10, True, 44.0, {"x": 1.0, "y": 5.0}), (20, False, 44.0, {})]


def test_each_case_is_notified_once_and_corrected_by_a_late_load(spark, tmp_dir):
    lake, inbox = Lake(f"{tmp_dir}/lake"), f"{tmp_dir}/inbox"
    patients = spark.createDataFrame([_patient("a")], PATIENT)

    def deliver(*exams):
        spark.createDataFrame(exams, EXAM).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(EXAM).option("maxFilesPerTrigger", 1).parquet(inbox)
        notifications.start_case_notifications(stream, patients, lake).awaitTermination()
        return sorted((r.ID_PACIENTE, r.DT_CARGA.day, r.dia_coleta.day, r.correcao) for r in notifications.sent_notices(spark, lake).collect())

    first = [("a", 20, 5, False), ("b", 20, 6, False)]
    assert deliver(_exam("a", 5, load=20), _exam("a", 5, load=20), _exam("b", 6, load=20), _exam("c", 6, result="negativo")) == first
    assert deliver(_exam("a", 4, load=25), _exam("b", 6, load=20)) == first
    assert deliver(_exam("a", 9, load=15)) == [("a", 15, 9, True), *first]
    got = sorted(tuple(r) for r in notifications.current_notices(spark, lake).collect())
    assert got == [("a", dt.date(2021, 1, 15), dt.date(2021, 1, 9), 6, "SP"), ("b", dt.date(2021, 1, 20), dt.date(2021, 1, 6), 14, None)]
