"""Deliveries that are damaged, oddly named or partial, and tables kept as folders. All contents are made up."""

import datetime as dt
import io
import os
import zipfile

from lablake.plans import pipeline
from lablake.plans.curation import curate_exams
from lablake.plans.ingestion import ingest_archives
from lablake.plans.layout import Lake
from lablake.sources import read_table
from lablake.sources.archives import damaged_archives

PATIENTS = "ID_PACIENTE|IC_SEXO|AA_NASCIMENTO|CD_PAIS|CD_UF|CD_MUNICIPIO|CD_CEPREDUZIDO|Ic_Sexo\n7|F|1980|BR|SP|A|B|x\n"
EXAMS = (
    "ID_PACIENTE|DT_COLETA|DE_ORIGEM|DE_EXAME|DE_ANALITO|DE_RESULTADO|DE_UNIDADE|DE_VALOR_REFERENCIA\n"
    "7|01/05/2020|LAB|PCR|Vírus|detectado||\n"
)


def _zip(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name + ".csv", text)
    return out.getvalue()


def _deliveries(spark, *contents):
    rows = [(i, f"X_{i}.zip", dt.datetime(2024, 1, 1 + i), bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "ID_REMESSA long, NM_ARQUIVO string, DT_RECEBIMENTO timestamp, CONTEUDO binary")


def _with_wrong_checksum(data):
    at = data.index(b"PK\x01\x02") + 16  # the checksum in the list of members
    return data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :]


def test_damaged_archives_are_named_and_land_nothing(spark, tmp_dir):
    good = _zip(X_Exames_1=EXAMS)
    rows = _deliveries(spark, good, _with_wrong_checksum(good), good[:-30])
    found = {r.origem_id: (r.motivo, r.membros) for r in damaged_archives(rows).collect()}
    assert found == {1: ("membro_danificado", ["X_Exames_1.csv"]), 2: ("ilegivel", [])}
    landing = ingest_archives(spark, rows, Lake(tmp_dir))
    assert {r.ID_REMESSA: r.motivo for r in landing.failures.collect()} == {1: "danificado", 2: "danificado"}
    assert {r.ID_REMESSA for r in landing.lines.collect()} == {0}


def test_odd_table_names_leave_other_raw_tables_alone(spark, tmp_dir):
    lake = Lake(tmp_dir)
    ingest_archives(spark, _deliveries(spark, _zip(X_Pacientes_1=PATIENTS)), lake)
    ingest_archives(spark, _deliveries(spark, _zip(I__2="a\n1\n", **{"I_.._3": "a\n2\n"})), lake)
    stored = spark.read.parquet(lake.raw("pacientes"))
    assert stored.count() == 1 and "Ic_Sexo_2" in stored.columns
    assert sorted(os.listdir(os.path.join(tmp_dir, "raw"))) == ["-", "-2e--2e-", "pacientes"]


def test_exams_alone_meet_the_patients_of_an_earlier_run(spark, tmp_dir):
    lake = Lake(tmp_dir)
    ingest_archives(spark, _deliveries(spark, _zip(X_Pacientes_1=PATIENTS)), lake)
    report = pipeline.run_lake(spark, _deliveries(spark, _zip(X_Exames_1=EXAMS)), lake)
    assert [tuple(r) for r in report.collect()] == [("Vírus", 1, 1)]
