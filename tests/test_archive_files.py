"""Archives read from their paths, members of one name, and lakes with tables nobody has rules for.

All patients, exams and archives below are made up for the test.
"""

import datetime as dt
import io
import os
import zipfile
from collections import Counter

import pytest
from pyarrow import fs

from lablake.plans import ingestion, pipeline
from lablake.plans.layout import Lake
from lablake.sources import zip_files
from lablake.sources.members import STEP_BYTES, chunks_of

PATIENTS = "ID_PACIENTE|IC_SEXO|AA_NASCIMENTO|CD_PAIS|CD_UF|CD_MUNICIPIO|CD_CEPREDUZIDO\n"
EXAMS = "ID_PACIENTE|DT_COLETA|DE_ORIGEM|DE_EXAME|DE_ANALITO|DE_RESULTADO|DE_UNIDADE|DE_VALOR_REFERENCIA\n"
PERSON, EXAM = "{}|F|1971|BR|SP|SANTOS|11010\n", "{}|07/03/2021|LAB|IgG|Sorologia|{}||neg\n"
NOON = dt.datetime(2021, 3, 8, 12, tzinfo=dt.timezone.utc)
TABLE = "ID_REMESSA long, NM_ARQUIVO string, DT_RECEBIMENTO timestamp, CONTEUDO binary"


def _zip(*members, method=zipfile.ZIP_DEFLATED):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as archive:
        for name, text in members:
            archive.writestr(name, text)
    return out.getvalue()


def _stored(folder, name, data):
    path = os.path.join(folder, name)
    with open(path, "wb") as file:
        file.write(data)
    return path


def _damaged(data):
    """The archive with one byte of its last member's data changed."""
    at = data.rindex(b"PK\x03\x04") + 60
    return data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :]


@pytest.fixture()
def sent():
    people, exams = PATIENTS + PERSON.format("P1") * 50, EXAMS + "".join(EXAM.format("P1", i) for i in range(300))
    whole = _zip(("L_Pacientes_1.csv", people), ("L_Exames_1.csv", exams), ("leiame.txt", "x"), ("d/L_Exames_2.csv", exams))
    return {
        "a[1] 100%25.zip": whole,
        "packed.zip": _zip(("L_Exames_1.csv", exams), method=zipfile.ZIP_BZIP2),
        "plain.zip": _zip(("L_Exames_1.csv", exams), ("L_Exames_3.csv", ""), method=zipfile.ZIP_STORED),
        "damaged.zip": _damaged(whole),
        "short.zip": whole[: len(whole) // 2],
        "none.zip": _zip(),
    }


def test_archives_land_alike_from_paths_and_from_a_table(spark, tmp_dir, sent):
    files = [zip_files.ArchiveFile(i, n, NOON, _stored(tmp_dir, n, data)) for i, (n, data) in enumerate(sent.items())]
    table = spark.createDataFrame([(i, n, NOON, bytearray(data)) for i, (n, data) in enumerate(sent.items())], TABLE)
    found = []
    for name, archives in (("paths", files), ("table", table)):
        lake = Lake(os.path.join(tmp_dir, name))
        landing = ingestion.ingest_archives(spark, archives, lake, chunk_bytes=500)
        history = ingestion.history_summary(ingestion.read_history(spark, lake.history + "/remessas"), "id", "nome")
        parts = (landing.lines.select(*ingestion.LINE_COLUMNS), landing.failures, history)
        found.append([Counter(str(r) for r in part.collect()) for part in parts])
        assert {r.ID_REMESSA: r.motivo for r in landing.failures.collect()} == {3: "danificado", 4: "danificado", 5: "sem_csv"}
        assert landing.lines.count() == 50 + 3 * 300
    assert found[0] == found[1]


def test_a_task_reads_only_its_members_bytes(tmp_dir, sent, monkeypatch):
    path = _stored(tmp_dir, "a.zip", sent["a[1] 100%25.zip"])
    reader = zip_files.MemberReader({"archives": f'[[1, "a.zip", 0, "{path}"]]', "chunkBytes": "1000"})
    members = reader.partitions()
    assert [m.info.filename for m in members] == ["L_Pacientes_1.csv", "L_Exames_1.csv", "leiame.txt", "d/L_Exames_2.csv"]
    touched = []

    class Watched(io.FileIO):
        def read(self, size=-1):
            touched.append((self.tell(), self.tell() + size))
            return super().read(size)

    monkeypatch.setattr(zip_files, "open_file", Watched)
    starts = [m.info.header_offset for m in members] + [os.path.getsize(path)]
    for member, start, end in zip(members, starts, starts[1:]):
        touched.clear()
        rows = [r for batch in reader.read(member) for r in batch.to_pylist()]
        assert rows[-1]["intacto"] and touched and all(start <= a <= b <= end for a, b in touched)


def test_archives_in_other_stores_open_alike(tmp_dir, sent):
    for name, data in sent.items():
        path = _stored(tmp_dir, name, data)
        listings = []
        for file in (zip_files.open_file(path), zip_files._Remote(fs.LocalFileSystem().open_input_file(path))):
            with file:
                listings.append([i.filename for i in zipfile.ZipFile(file).infolist()] if name != "short.zip" else None)
        assert listings[0] == listings[1]


@pytest.mark.parametrize("range_bytes", [1, 13, 100, 1 << 20])
def test_plain_files_split_anywhere_give_the_same_lines(spark, tmp_dir, range_bytes):
    texts = {
        "L_Exames_1.csv": "\ufeff\r\n" + EXAMS + "\n\r\n" + "".join(EXAM.format(f"É{i}", i) + "\n" * (i % 3) for i in range(9)) + "P|last",
        "L_Exames_2.csv": EXAMS.strip(),
        "L_Pacientes_1.csv": "",
    }
    rows = [(i, n, NOON, bytearray(t.encode())) for i, (n, t) in enumerate(texts.items())]
    table = spark.createDataFrame(rows, TABLE.replace("ID_REMESSA", "ID_ARQUIVO"))
    files = [zip_files.ArchiveFile(i, n, NOON, _stored(tmp_dir, n, bytes(data))) for i, n, _, data in rows]
    landed = [
        Counter(str(r) for r in ingestion.ingest_files(spark, sent, Lake(os.path.join(tmp_dir, name)), range_bytes).lines.collect())
        for name, sent in (("table", table), ("paths", files))
    ]
    assert landed[0] == landed[1] and sum(landed[0].values()) == 10


def test_of_members_with_one_name_the_last_one_lands(spark, tmp_dir):
    twice = _zip(("L_Exames_1.csv", EXAMS + EXAM.format("OLD", 1)), ("L_Exames_1.csv", EXAMS + EXAM.format("NEW", 2) * 2))
    archives = spark.createDataFrame([(1, "a.zip", NOON, bytearray(twice))], TABLE)
    landing = ingestion.ingest_archives(spark, archives, Lake(tmp_dir))
    assert [r.valores["ID_PACIENTE"] for r in landing.lines.collect()] == ["NEW", "NEW"]


def test_members_inflate_in_bounded_steps():
    text = b"0" * (20 * STEP_BYTES) + b"\nend"
    with zipfile.ZipFile(io.BytesIO(_zip(("a", text)))) as archive:
        info = archive.getinfo("a")
        archive.fp.seek(info.header_offset + 30 + 1)
        packed = archive.fp.read(info.compress_size)
    assert len(packed) < STEP_BYTES / 10
    rows = list(chunks_of([packed], 8, len(text), info.CRC, True, STEP_BYTES))
    assert b"".join(r["dados"] for r in rows) == text and [r["ultima"] for r in rows] == [False, True]
    assert not list(chunks_of([packed], 8, len(text) - 1, info.CRC, True, STEP_BYTES))[-1]["intacto"]
    assert not list(chunks_of([packed[:-3]], 8, len(text), info.CRC, False, STEP_BYTES))[-1]["intacto"]


def test_the_lake_runs_on_a_path_and_refuses_tables_without_rules(spark, tmp_dir):
    lake = Lake(os.path.join(tmp_dir, "lake"))
    people, exams = PATIENTS + PERSON.format("P1"), EXAMS + EXAM.format("P1", "Reagente")
    good = _stored(tmp_dir, "good.zip", _zip(("L_Pacientes_1.csv", people), ("L_Exames_1.csv", exams)))
    assert [tuple(r) for r in pipeline.run_lake(spark, good, lake).collect()] == [("Sorologia", 1, 1)]
    unknown = _stored(tmp_dir, "unknown.zip", _zip(("L_Laudos_1.csv", "X\n1\n")))
    for path in (unknown, good):  # the table stays in the lake, so later runs fail too
        with pytest.raises(ValueError, match="laudos"):
            pipeline.run_lake(spark, path, lake)


def test_only_changed_tables_are_curated_again(spark, tmp_dir):
    lake, fresh = Lake(os.path.join(tmp_dir, "lake")), Lake(os.path.join(tmp_dir, "fresh"))
    exams = EXAMS + EXAM.format("P1", "Reagente") + EXAM.format("P2", "Reagente") + EXAM.format("", "1")
    both = _stored(tmp_dir, "a.zip", _zip(("L_Pacientes_1.csv", PATIENTS + PERSON.format("P1")), ("L_Exames_1.csv", exams)))
    people = _stored(tmp_dir, "b.zip", _zip(("L_Pacientes_2.csv", PATIENTS + PERSON.format("P1") + PERSON.format("P2"))))
    files = lambda table: {f: os.stat(os.path.join(lake.hot(table), f)).st_mtime_ns for f in os.listdir(lake.hot(table))}
    pipeline.run_lake(spark, both, lake)
    exams_before, people_before = files("exames"), files("pacientes")
    report = [tuple(r) for r in pipeline.run_lake(spark, people, lake).collect()]
    assert files("exames") == exams_before and not files("pacientes").keys() & people_before.keys() - {"_SUCCESS", "._SUCCESS.crc"}
    # A lake that curates everything anew comes to the same tables and report.
    exams_again = _stored(tmp_dir, "c.zip", _zip(("L_Pacientes_2.csv", PATIENTS + PERSON.format("P1") + PERSON.format("P2")), ("L_Exames_1.csv", exams)))
    assert report == [tuple(r) for r in pipeline.run_lake(spark, exams_again, fresh).collect()] == [("Sorologia", 2, 1)]
    for path in (Lake.hot, Lake.rejected):
        tables = [spark.read.parquet(path(each, "exames")).collect() for each in (lake, fresh)]
        assert sorted(map(str, tables[0])) == sorted(map(str, tables[1]))


def test_bytes_sent_again_are_kept_once(spark, tmp_dir):
    lake, path = Lake(tmp_dir), os.path.join(tmp_dir, "history", "remessas")
    exams, other = EXAMS + EXAM.format("P1", 1) * 40, EXAMS + EXAM.format("P2", 2)
    sent = [("a.zip", [("L_Exames_1.csv", exams), ("copia.txt", exams)]), ("b.zip", [("L_Exames_2.csv", exams)]), ("c.zip", [("L_Exames_1.csv", other)])]
    for number, (name, members) in enumerate(sent):
        archive = [(number, name, NOON + dt.timedelta(days=number), bytearray(_zip(*members)))]
        for _ in range(2):  # a run that is repeated changes nothing
            ingestion.ingest_archives(spark, spark.createDataFrame(archive, TABLE), lake, chunk_bytes=200, run=f"carga-{number}")
    rows = {(r.origem_id, r.membro): r.conteudo for r in ingestion.read_history(spark, path).collect()}
    assert list(map(len, (rows, set(rows.values())))) == [4, 2]
    parts = {}
    for r in ingestion.history_content(spark, path).orderBy("conteudo", "parte").collect():
        parts[r.conteudo] = parts.get(r.conteudo, b"") + r.dados
    assert {key: parts[content].decode() for key, content in rows.items()} == {
        (i, member): text for i, (_, members) in enumerate(sent) for member, text in members
    }
    assert spark.read.parquet(os.path.join(path, "conteudo", "lote=carga-1")).isEmpty()
