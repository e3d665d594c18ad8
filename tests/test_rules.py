"""Column rules against plain Python. Every patient and exam row here is made up for the test."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lablake.functions import (
    age_from_year,
    collection_date,
    collection_date_format,
    has_text,
    is_qualitative,
    normalize_text,
    relabel,
    result_number,
)
from lablake.operators.quality import curate
from lablake.plans.clinical import EXAM_RULES, PATIENT_RULES
from lablake.sources.delimited import raw_fields
from tests.bruteforce import split_fields

PY_WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whitespace_class_is_pythons():
    assert len(PY_WS) == 29


def test_normalize_matches_python_split(spark):
    values = [None, "", "  ", " A  B ", "A B", "NOVA COLETA.", "x　\ty", "\u0085a ", "Ç Ã"]
    want = [" ".join(v.lower().split()) if v else None for v in values]
    assert _one(spark, values, normalize_text) == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aAbç ÃÉ.-+") + list(PY_WS)), max_size=12), min_size=1, max_size=20))
def test_normalize_property(spark, values):
    got = _one(spark, values, normalize_text)
    assert got == [" ".join(v.lower().split()) if v else None for v in values]
    # Cleaning a non-empty cleaned text again changes nothing ('' cleans to NULL by the
    # rule); presence on the raw text agrees with the cleaned text.
    again = _one(spark, got, normalize_text)
    assert [a for a, g in zip(again, got) if g] == [g for g in got if g]
    assert _one(spark, values, has_text) == [bool(g) for g in got]


def test_relabel_is_case_sensitive_substring(spark):
    assert _one(spark, ["MMMM", "xMMMMy", "mmmm", None, "MMMMMMMM"], lambda c: relabel(c, "MMMM")) == [
        "HIDEN", "xHIDENy", "mmmm", None, "HIDENHIDEN",
    ]


def test_age_from_year(spark):
    got = _one(spark, ["1980", " 1980 ", "AAAA", "2030", None, "", "1980.5"], lambda c: age_from_year(c, dt.date(2024, 1, 1)))
    assert got == [44.0, 44.0, None, -6.0, None, None, 43.5]


def test_qualitative_alphabet(spark):
    values = ["não detectado", "+++", "-", "ausência", "positivo.", "NÃO", "134", "<0,5", "", None, "a b"]
    assert _one(spark, values, is_qualitative) == [True, True, True, False, False, False, False, False, False, False, True]


def test_result_numbers(spark):
    values = ["134", "4,5", "4.5", "1.500", "12.50", "<0,5", ">1000", "1,2,3", " 7", None]
    assert _one(spark, values, result_number) == [134.0, 4.5, 4.5, 1500.0, 12.5, None, None, None, None, None]


def test_collection_dates(spark):
    values = ["04/06/2020", "04/06/2020 13:45", "2020-06-04", "31/02/2021", "04/06/202", "04/06/2020 24:00", "", None]
    assert _one(spark, values, collection_date) == [dt.date(2020, 6, 4)] * 3 + [None] * 5
    assert _one(spark, values, collection_date_format) == [
        "dd/mm/yyyy", "dd/mm/yyyy HH:MM", "yyyy-mm-dd", "invalido", "invalido", "invalido", "vazio", "nulo",
    ]


PATIENT_SCHEMA = (
    "ID_PACIENTE string, IC_SEXO string, AA_NASCIMENTO string, CD_PAIS string, CD_UF string, "
    "CD_MUNICIPIO string, CD_CEPREDUZIDO string, DT_CARGA date"
)
EXAM_SCHEMA = (
    "ID_PACIENTE string, DT_COLETA string, DE_ORIGEM string, DE_EXAME string, DE_ANALITO string, "
    "DE_RESULTADO string, DE_UNIDADE string, DE_VALOR_REFERENCIA string, DT_CARGA date"
)


def test_patients_need_id_year_place(spark):
    # Made-up patients: one complete, then one for each way to lack a required field.
    day = dt.date(2021, 3, 1)
    rows = [
        ("p1", "I", "1971", "BR", "CE", "SOBRAL", "62010", day),
        ("p2", "F", "1999", "BR", "PA", "MMMM", "CCCC", day),
        (None, "F", "2001", "BR", "RS", "CANOAS", "92010", day),
        ("p4", "M", "", "BR", "RS", "CANOAS", "92010", day),
        ("p5", "M", "1964", None, "RS", "CANOAS", "92010", day),
        ("p6", "M", "1964", "BR", "RS", "", "92010", day),
    ]
    valid, rejected = curate(spark.createDataFrame(rows, PATIENT_SCHEMA), PATIENT_RULES)
    kept = {r.ID_PACIENTE: r.CD_CEPREDUZIDO for r in valid.collect()}
    assert kept == {"p1": "62010", "p2": "HIDEN"}
    assert {r.ID_PACIENTE for r in rejected.collect()} == {None, "p4", "p5", "p6"}


def test_exams_keep_copies_and_reject_each_fault_once(spark):
    # Made-up exams: valid copies stay, rejected ones that clean to the same text become one.
    day = dt.date(2021, 3, 1)
    row = lambda who, when, site, result: (who, when, site, "Ferritina sérica", "Ferritina", result, "ng/mL", "20 a 250", day)
    rows = [
        row("e1", "07/02/2021", "LAB", "88"),
        row("e1", "07/02/2021", "LAB", "88"),
        row("e2", "07/02/2021", "PS", "Amostra   Coagulada"),
        row("e3", None, "LAB", "91"),
        row("e4", "07/02/2021", "", "91"),
        row("", "07/02/2021", "LAB", "Sem  Valor"),
        row("", "07/02/2021", "LAB", "sem valor"),
    ]
    valid, rejected = curate(spark.createDataFrame(rows, EXAM_SCHEMA), EXAM_RULES)
    assert sorted((r.ID_PACIENTE, r.DE_RESULTADO) for r in valid.collect()) == [
        ("e1", "88"), ("e1", "88"), ("e2", "amostra coagulada"),
    ]
    assert sorted((r.ID_PACIENTE, r.DE_RESULTADO) for r in rejected.collect()) == [
        ("", "sem valor"), ("e3", "91"), ("e4", "91"),
    ]


def test_only_whole_quotes_protect_a_separator(spark):
    lines = ['A|B 5"|C', '"x|y"|z', '|a||', '"a"b|c', '""|"', "|".join(['"q"'] * 10_000)]
    got = _one(spark, lines, lambda c: F.to_json(raw_fields(c)))
    want = [["A", 'B 5"', "C"], ['"x|y"', "z"], ["", "a", "", ""], ['"a"b', "c"], ['""', '"'], ['"q"'] * 10_000]
    assert [json.loads(g) for g in got] == want
    assert [split_fields(x) for x in lines] == want


def test_dates_end_where_the_text_ends(spark):
    texts = ["04/06/2020\r", "04/06/2020\n", "2020-06-04\n", "04/06/2020"]
    assert _one(spark, texts, collection_date_format) == ["invalido"] * 3 + ["dd/mm/yyyy"]


_FIELD = st.sampled_from([None, "", " ", "A", "b", "MMMM", "xMMMMy", "Não  Detectado", " \t"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[_FIELD] * 8), min_size=1, max_size=25))
def test_split_is_a_partition_of_the_cleaned_rows(spark, rows):
    # Made-up exam rows drawn from a small alphabet of awkward values.
    d = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(*r, d) for r in rows], EXAM_SCHEMA)
    valid, rejected = curate(df, EXAM_RULES)
    v = [tuple(r) for r in valid.collect()]
    j = [tuple(r) for r in rejected.collect()]
    cleaned = [tuple(r) for r in EXAM_RULES.clean(df).collect()]
    ok = [
        r for r in cleaned
        if all(x is not None and x != "" for x in (r[0], r[1], r[2], r[3], r[5]))
    ]
    assert sorted(v, key=repr) == sorted(ok, key=repr)
    assert len(j) == len(set(j))
    assert not set(v) & set(j)
    assert set(v) | set(j) == set(cleaned)
    # A rerun gives the same split.
    v2, j2 = curate(df, EXAM_RULES)
    assert sorted(map(tuple, v2.collect()), key=repr) == sorted(v, key=repr)
    assert set(map(tuple, j2.collect())) == set(j)
