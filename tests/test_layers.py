"""Lake layers: load stamps, rules for every table, failures that reach the caller."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from lablake.plans import curation, pipeline
from lablake.plans.layout import Lake
from lablake.sources import read_table, stamp_load_date


def test_stamp_load_date_adds_or_replaces(spark):
    sites = spark.createDataFrame([("UTI", 7), ("AMB", 40), (None, 1)], "site string, beds int")
    first, second = dt.date(2020, 12, 31), dt.date(2021, 1, 1)
    stamped = stamp_load_date(sites, first)
    assert stamped.where(stamped.DT_CARGA == first).count() == 3
    again = stamp_load_date(stamped, second)
    assert again.columns == ["site", "beds", "DT_CARGA"]
    assert again.where(again.DT_CARGA == second).count() == 3


def test_unknown_table_fails_before_any_write(spark, sf_small, tmp_dir):
    lake = Lake(tmp_dir)
    raw = {
        "pacientes": read_table(spark, sf_small, "pacientes"),
        "exames": read_table(spark, sf_small, "exames"),
        "observacoes": spark.createDataFrame([("x",)], "a string"),
    }
    with pytest.raises(ValueError, match="observacoes"):
        curation.curate_tables(spark, raw, lake)
    assert not os.path.exists(os.path.join(tmp_dir, "curated"))


def test_table_missing_a_rule_column_fails(spark, tmp_dir):
    raw = {"pacientes": spark.createDataFrame([("1",)], "ID_PACIENTE string")}
    with pytest.raises(ValueError, match="AA_NASCIMENTO"):
        curation.curate_tables(spark, raw, Lake(tmp_dir))


def test_missing_input_reaches_the_caller(spark, tmp_dir):
    with pytest.raises(AnalysisException):
        read_table(spark, os.path.join(tmp_dir, "nowhere"), "remessas")


def test_lake_fails_when_a_raw_table_is_never_written(spark, tmp_dir):
    import io
    import zipfile

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        # Made-up delivery holding patients only.
        zf.writestr("X_Pacientes_1.csv", "ID_PACIENTE|IC_SEXO|AA_NASCIMENTO|CD_PAIS|CD_UF|CD_MUNICIPIO|CD_CEPREDUZIDO\n1|F|1980|BR|SP|A|B\n")
    archives = spark.createDataFrame(
        [(1, "X_1.zip", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), bytearray(buf.getvalue()))],
        "ID_REMESSA long, NM_ARQUIVO string, DT_RECEBIMENTO timestamp, CONTEUDO binary",
    )
    with pytest.raises(ValueError, match="exames"):
        pipeline.run_lake(spark, archives, Lake(tmp_dir))
    assert os.path.exists(os.path.join(tmp_dir, "history"))
    assert not os.path.exists(os.path.join(tmp_dir, "curated"))


def test_rerun_of_curation_replaces_outputs(spark, sf_small, tmp_dir):
    lake = Lake(tmp_dir)
    raw = {"pacientes": read_table(spark, sf_small, "pacientes")}
    first = curation.curate_tables(spark, raw, lake)["pacientes"][0].count()
    again = curation.curate_tables(spark, raw, lake)["pacientes"][0].count()
    assert first == again > 0


def test_ranked_counts_break_ties_by_key_and_drop_null(spark):
    from lablake.operators.ranking import value_counts

    # Made-up analytes: two tied counts, a NULL group and a key that sorts first by code point.
    rows = [("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,), ("Á",), ("Z",)]
    df = spark.createDataFrame(rows, "DE_ANALITO string")
    got = [tuple(r) for r in value_counts(df, "DE_ANALITO").orderBy("posicao").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("Z", 1, 3), ("Á", 1, 4)]


def test_unknown_columns_reach_the_mart(spark, tmp_dir):
    import io
    import zipfile

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        # Made-up delivery: the unit column under its other name, plus a remark column.
        zf.writestr("X_Pacientes_1.csv", "ID_PACIENTE|IC_SEXO|AA_NASCIMENTO|CD_PAIS|CD_UF|CD_MUNICIPIO|CD_CEPREDUZIDO\n1|F|1980|BR|SP|MMMM|CCCC\n2|M|AAAA|BR||X|Y\n")
        zf.writestr(
            "X_Exames_1.csv",
            "ID_PACIENTE|DT_COLETA|DE_ORIGEM|DE_EXAME|DE_ANALITO|DE_RESULTADO|CD_UNIDADE|DE_VALOR_REFERENCIA|DE_OBSERVACAO\n"
            "1|01/05/2020|LAB|PCR|Vírus|Não  Detectado||Não detectado|nota\n"
            "2|01/05/2020|LAB|Sódio|Sódio|140|mEq/L|135 a 145|\n",
        )
    archives = spark.createDataFrame(
        [(1, "X_1.zip", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), bytearray(buf.getvalue()))],
        "ID_REMESSA long, NM_ARQUIVO string, DT_RECEBIMENTO timestamp, CONTEUDO binary",
    )
    lake = Lake(tmp_dir)
    report = pipeline.run_lake(spark, archives, lake, dt.date(2024, 10, 22))
    assert [tuple(r) for r in report.collect()] == [("Vírus", 1, 1)]
    mart = spark.read.parquet(lake.mart)
    assert {"CD_UNIDADE", "DE_OBSERVACAO", "DE_UNIDADE"} <= set(mart.columns)
    rows = {r.ID_PACIENTE: r for r in mart.collect()}
    assert rows["1"].CD_MUNICIPIO == "HIDEN" and rows["1"].VL_IDADE == 44.0 and rows["1"].DE_OBSERVACAO == "nota"
    assert rows["2"].CD_UNIDADE == "mEq/L" and rows["2"].VL_IDADE is None and rows["2"].CD_UF is None


def test_address_history_merges_loads_in_any_order(spark, data_root, tmp_dir):
    from lablake.plans import patients
    from lablake.plans.curation import valid_patients
    from tests.oracle import assert_same

    folder = os.path.join(data_root, "odd")
    valid = valid_patients(spark, folder)
    lake = Lake(tmp_dir)
    # Later loads first, then the earlier ones: every version must still close right.
    cutoff = valid.selectExpr("percentile_approx(DT_CARGA, 0.5)").first()[0]
    patients.merge_address_loads(spark, valid.where(valid.DT_CARGA > cutoff), lake)
    again = patients.merge_address_loads(spark, valid.where(valid.DT_CARGA <= cutoff), lake)
    assert_same(again, folder, patients.PATIENT_ADDRESS_HISTORY_SQL)


def test_mart_has_ages_partitions_and_extract(spark, tmp_dir):
    from lablake.plans import service

    # Made-up people from three states and their exams, one without a patient.
    patients = spark.createDataFrame(
        [("a", "I", "2000", "SP", "SANTOS", "11010", "BR"), ("b", "F", "1933", "AM", "HIDEN", "HIDEN", "BR"),
         ("c", "M", "AAAA", "SP", "HIDEN", "13010", "BR")],
        "ID_PACIENTE string, IC_SEXO string, AA_NASCIMENTO string, CD_UF string, CD_MUNICIPIO string, "
        "CD_CEPREDUZIDO string, CD_PAIS string",
    ).selectExpr("*", "DATE'2021-02-02' AS DT_CARGA")
    exam = lambda who, result: (who, "15/01/2021", "AMB", "Sorologia", "IgG", result, "", "Não reagente", dt.date(2021, 2, 3))
    exams = spark.createDataFrame(
        [exam("a", "reagente"), exam("a", "não reagente"), exam("b", "reagente"), exam("c", "1,7"), exam("z", "reagente")],
        "ID_PACIENTE string, DT_COLETA string, DE_ORIGEM string, DE_EXAME string, DE_ANALITO string, "
        "DE_RESULTADO string, DE_UNIDADE string, DE_VALOR_REFERENCIA string, DT_CARGA date",
    )
    lake = Lake(tmp_dir)
    mart, extract = service.publish_mart(spark, exams, patients, lake, dt.date(2021, 6, 30))
    assert sorted((r.ID_PACIENTE, r.VL_IDADE) for r in mart.collect()) == [("a", 21.0), ("a", 21.0), ("b", 88.0), ("c", None)]
    assert sorted(os.listdir(os.path.join(lake.mart, "CD_PAIS=BR"))) == ["CD_UF=AM", "CD_UF=SP"]
    assert sorted(r.ID_PACIENTE for r in extract.collect()) == ["a", "a", "c"]
    assert [tuple(r) for r in service.qualitative_counts(extract).collect()] == [("IgG", 2, 1)]
