"""Reference SQL (DuckDB dialect) for the lake's rules, used to cross-check the jobs.

Each constant states, in plain SQL over the raw tables ``pacientes`` and
``exames``, what one job returns. They are independent restatements of the
rules, so a test can run both and compare.
"""

from __future__ import annotations

from lablake.functions.text import QUALITATIVE_LETTERS, WHITESPACE

WS = WHITESPACE


def clean_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL "
        f"ELSE trim(regexp_replace(lower({c}), '[{WS}]+', ' ', 'g')) END"
    )


def present_sql(*cols: str) -> str:
    return " AND ".join(f"({c} IS NOT NULL AND {c} <> '')" for c in cols)


def qualitative_sql(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '^[{QUALITATIVE_LETTERS}{WS}]+$'), false)"


def age_sql(c: str, year: int) -> str:
    t = f"regexp_replace({c}, '^[{WS}]+|[{WS}]+$', '', 'g')"
    return (
        f"({year}::DOUBLE - CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def number_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]+([,.][0-9]+)?$') THEN "
        f"CASE WHEN regexp_matches({c}, '^[0-9]+\\.[0-9]{{3}}$') THEN CAST(replace({c}, '.', '') AS DOUBLE) "
        f"ELSE CAST(replace({c}, ',', '.') AS DOUBLE) END END"
    )


PATIENTS_CLEAN_SQL = """
SELECT ID_PACIENTE, IC_SEXO, AA_NASCIMENTO, CD_PAIS, CD_UF,
       replace(CD_MUNICIPIO, 'MMMM', 'HIDEN') AS CD_MUNICIPIO,
       replace(CD_CEPREDUZIDO, 'CCCC', 'HIDEN') AS CD_CEPREDUZIDO, DT_CARGA
FROM pacientes
"""

EXAMS_CLEAN_SQL = f"""
SELECT ID_PACIENTE, DT_COLETA, DE_ORIGEM, DE_EXAME, DE_ANALITO,
       {clean_sql('DE_RESULTADO')} AS DE_RESULTADO, DE_UNIDADE, DE_VALOR_REFERENCIA, DT_CARGA
FROM exames
"""

PATIENT_OK = present_sql("ID_PACIENTE", "AA_NASCIMENTO", "CD_PAIS", "CD_MUNICIPIO")
EXAM_OK = present_sql("ID_PACIENTE", "DT_COLETA", "DE_ORIGEM", "DE_EXAME", "DE_RESULTADO")

VALID_PATIENTS_SQL = f"SELECT * FROM ({PATIENTS_CLEAN_SQL}) WHERE {PATIENT_OK}"
VALID_EXAMS_SQL = f"SELECT * FROM ({EXAMS_CLEAN_SQL}) WHERE {EXAM_OK}"


def mart_sql(year: int = 2024, patients: str = VALID_PATIENTS_SQL, exams: str = VALID_EXAMS_SQL) -> str:
    return f"""
SELECT e.ID_PACIENTE, e.DT_COLETA, e.DE_ORIGEM, e.DE_EXAME, e.DE_ANALITO, e.DE_RESULTADO,
       e.DE_UNIDADE, e.DE_VALOR_REFERENCIA, p.IC_SEXO, p.CD_MUNICIPIO, p.CD_CEPREDUZIDO,
       {age_sql('p.AA_NASCIMENTO', year)} AS VL_IDADE,
       nullif(p.CD_PAIS, '') AS CD_PAIS, nullif(p.CD_UF, '') AS CD_UF
FROM ({exams}) e JOIN ({patients}) p ON e.ID_PACIENTE = p.ID_PACIENTE
"""


MART_SQL = mart_sql()
