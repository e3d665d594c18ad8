"""Successive deliveries to one lake, and what a re-sent archive changes.

All patients, exams and archives below are made up for the test.
"""

import datetime as dt
import io
import os
import zipfile

from lablake.plans import ingestion, pipeline

PATIENTS = "ID_PACIENTE|IC_SEXO|AA_NASCIMENTO|CD_PAIS|CD_UF|CD_MUNICIPIO|CD_CEPREDUZIDO\n"
EXAMS = "ID_PACIENTE|DT_COLETA|DE_ORIGEM|DE_EXAME|DE_ANALITO|DE_RESULTADO|DE_UNIDADE|DE_VALOR_REFERENCIA\n"
PERSON = "{}|F|1971|BR|SP|SANTOS|11010\n"
EXAM = "{}|07/03/2021|LAB|IgG|Sorologia|{}||neg\n"


def _zip(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.csv", text)
    return out.getvalue()


def _deliveries(spark, folder, archives):
    start = dt.datetime(2021, 3, 8, 6, tzinfo=dt.timezone.utc)
    rows = [(i, name, start + dt.timedelta(hours=i), bytearray(data)) for i, (name, data) in enumerate(archives, 1)]
    schema = "ID_ENTREGA long, NM_ARQUIVO string, DT_RECEBIMENTO timestamp, CONTEUDO binary"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "entregas.parquet"))


def test_runs_build_on_the_tables_of_earlier_runs(spark, tmp_dir):
    people = PATIENTS + PERSON.format("P1") + PERSON.format("P2")
    exams = EXAMS + EXAM.format("P1", "Reagente") + EXAM.format("P2", "12,5") + EXAM.format("P9", "Reagente")
    damaged = bytearray(_zip(L_Exames_2=EXAMS))
    damaged[damaged.index(b"ID_PACIENTE")] ^= 1
    _deliveries(
        spark,
        tmp_dir,
        [
            ("a.zip", _zip(L_Pacientes_1=people)),
            ("b.zip", damaged),
            ("c.zip", _zip(L_Exames_1=exams)),
            ("d.zip", _zip(L_Pacientes_2=PATIENTS, L_Laudos_1="X\n1\n")),
        ],
    )
    log = {r[0]: tuple(r[1:]) for r in pipeline.lake_over_runs(spark, tmp_dir).collect()}
    assert log == {
        1: ("tabela_ausente", 2, 0, 0, 0),
        2: ("danificado", 2, 0, 0, 0),
        3: (None, 2, 3, 2, 1),
        4: ("sem_regras", 2, 3, 2, 1),
    }


def test_all_runs_share_one_pass_over_each_layer(spark, tmp_dir, monkeypatch):
    both = {"L_Pacientes_1": PATIENTS + PERSON.format("P1") + PERSON.format("P2"), "L_Exames_1": EXAMS + EXAM.format("P1", "Reagente") * 2}
    _deliveries(
        spark,
        tmp_dir,
        [
            ("a.zip", _zip(**both)),
            ("b.zip", _zip(L_Pacientes_2=PATIENTS + PERSON.format("P2"))),
            ("c.zip", b"no archive"),
            ("d.zip", _zip(L_Exames_2=EXAMS + EXAM.format("P1", "Reagente") + EXAM.format("P2", "Reagente"))),
            ("e.zip", _zip(L_Exames_3=EXAMS)),
        ],
    )
    calls = []
    for name in ("ingest_archives", "curate_tables", "publish_mart"):
        stage = getattr(pipeline, name)
        monkeypatch.setattr(pipeline, name, lambda *a, _name=name, _stage=stage, **k: calls.append(_name) or _stage(*a, **k))
    log = {r[0]: tuple(r[1:]) for r in pipeline.lake_over_runs(spark, tmp_dir).collect()}
    assert log == {
        1: (None, 2, 2, 2, 2),
        2: (None, 1, 2, 0, 0),
        3: ("danificado", 1, 2, 0, 0),
        4: (None, 1, 2, 1, 1),
        5: (None, 1, 0, 0, 0),
    }
    assert calls == ["ingest_archives", "curate_tables", "publish_mart"]


def test_resend_shows_corrected_and_withdrawn_records(spark, tmp_dir):
    first = EXAMS + EXAM.format("P1", "1") + EXAM.format("P2", "2") * 2 + EXAM.format("P3", "3")
    reordered = EXAMS + EXAM.format("P3", "3") + EXAM.format("P2", "2") * 2 + EXAM.format("P1", "1")
    corrected = EXAMS + EXAM.format("P1", "10") + EXAM.format("P2", "2") + EXAM.format("P3", "3")
    _deliveries(
        spark,
        tmp_dir,
        [
            ("a.zip", _zip(L_Exames_1=first)),
            ("a.zip", _zip(L_Exames_7=reordered)),
            ("other.zip", _zip(L_Exames_1=first)),
            ("a.zip", b"no archive"),
            ("a.zip", _zip(L_Exames_1=corrected)),
        ],
    )
    changes = ingestion.resend_changes(spark, tmp_dir).collect()
    got = {(r.ID_ENTREGA, r.ID_ANTERIOR, r.tabela, r.valores["ID_PACIENTE"], r.valores["DE_RESULTADO"], r.antes, r.depois) for r in changes}
    assert got == {(5, 2, "exames", "P1", "1", 1, 0), (5, 2, "exames", "P1", "10", 0, 1), (5, 2, "exames", "P2", "2", 2, 1)}
    assert all("DE_UNIDADE" not in r.valores for r in changes)
