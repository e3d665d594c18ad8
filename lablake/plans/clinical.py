"""The lake's first configuration: patients and their lab-exam results.

Names follow the institutions' delivery schemas (upper-case Portuguese column
names); the rules say which fields must be present and how text is cleaned.
"""

from __future__ import annotations

import datetime as dt

from lablake.functions import all_present, has_text, normalize_text, relabel
from lablake.operators.quality import Rules

# Run date the published reports are pinned to.
AS_OF = dt.date(2024, 10, 22)

PATIENTS = "pacientes"
EXAMS = "exames"

PATIENT_COLUMNS = [
    "ID_PACIENTE", "IC_SEXO", "AA_NASCIMENTO", "CD_PAIS", "CD_UF",
    "CD_MUNICIPIO", "CD_CEPREDUZIDO", "DT_CARGA",
]
EXAM_COLUMNS = [
    "ID_PACIENTE", "DT_COLETA", "DE_ORIGEM", "DE_EXAME", "DE_ANALITO",
    "DE_RESULTADO", "DE_UNIDADE", "DE_VALOR_REFERENCIA", "DT_CARGA",
]

# Anonymisation masks in the delivered data and the label the lake shows instead.
CITY_MASK = "MMMM"
POSTCODE_MASK = "CCCC"
YEAR_MASK = "AAAA"
MASK_LABEL = "HIDEN"

PATIENT_RULES = Rules(
    required=["ID_PACIENTE", "AA_NASCIMENTO", "CD_PAIS", "CD_MUNICIPIO"],
    cleaners={
        "CD_MUNICIPIO": lambda c: relabel(c, CITY_MASK, MASK_LABEL),
        "CD_CEPREDUZIDO": lambda c: relabel(c, POSTCODE_MASK, MASK_LABEL),
    },
    # Relabelling keeps NULL as NULL and '' as '', so presence is the raw value's.
    present_when={"CD_MUNICIPIO": all_present},
)
EXAM_RULES = Rules(
    required=["ID_PACIENTE", "DT_COLETA", "DE_ORIGEM", "DE_EXAME", "DE_RESULTADO"],
    cleaners={"DE_RESULTADO": normalize_text},
    # Cleaning gives NULL or '' exactly when the raw text has no visible character.
    present_when={"DE_RESULTADO": has_text},
)
TABLE_RULES = {PATIENTS: PATIENT_RULES, EXAMS: EXAM_RULES}

# The mart: exams joined to patients, partitioned by country then state.
JOIN_KEY = "ID_PACIENTE"
PARTITION_COLUMNS = ["CD_PAIS", "CD_UF"]
PATIENT_DROPPED = ["AA_NASCIMENTO", "DT_CARGA"]
EXAM_DROPPED = ["DT_CARGA"]
MART_COLUMNS = [
    "ID_PACIENTE", "DT_COLETA", "DE_ORIGEM", "DE_EXAME", "DE_ANALITO", "DE_RESULTADO",
    "DE_UNIDADE", "DE_VALOR_REFERENCIA", "IC_SEXO", "CD_MUNICIPIO", "CD_CEPREDUZIDO",
    "VL_IDADE", "CD_PAIS", "CD_UF",
]
EXTRACT_STATE = "SP"
