"""Ten hand-written students through Silver and Gold, with every count worked out by hand.

The rows pin the tricky rules: a duplicate hidden by white space, absent
students in the denominator, a zero denominator, unknown flags, codes,
municipalities and years without a target column.
"""

from __future__ import annotations

import pytest

from cartilha import model
from cartilha.plans import gold, silver

MUNICIPIOS = [("3550308", "São Paulo", "SP"), ("3509502", "Campinas", "SP"), ("3304557", "Rio de Janeiro", "RJ")]
STATES = [(35, "SP", "São Paulo", "Sudeste"), (33, "RJ", "Rio de Janeiro", "Sudeste")]

# (ano, id_municipio, id_aluno, rede, presenca, preenchimento_caderno, alfabetizado)
STUDENTS = [
    (2024, "3550308", "a1", "3", "1", "1", "1"),
    (2024, "3550308", "\ta1\n", "3", "1", "1", "1"),
    (2024, "3550308", "a2", "3", "1", "1", "0"),
    (2024, "3550308", "a3", "3", "0", "0", "0"),
    (2024, "3509502", "a4", "3", "1", "1", "1"),
    (2024, "3304557", None, "2", "1", "1", "1"),
    (2023, "3550308", "a5", "3", "1", "0", "9"),
    (2024, "9999999", "a6", "3", "1", "1", "1"),
    (2024, "3550308", "a7", "9", "1", "1", "1"),
    (2024, "3304557", "a8", "3", "1", "1", "1"),
]


def _students(spark):
    rows = [(a, m, "ESC-1", i, "CAD-A", "2", r, p, c, 250.0, 1.0, f) for a, m, i, r, p, c, f in STUDENTS]
    return spark.createDataFrame(rows, model.ALUNOS_SCHEMA)


def _targets(spark, key_cols: str, keys: list[tuple]):
    schema = f"ano bigint, {key_cols}, rede string, " + ", ".join(f"{c} double" for c in model.TARGET_COLUMNS)
    rows = []
    for key, first in keys:
        for ano in (2023, 2024):
            rows.append((ano, *key, "Municipal", first, *([99.0] * 6)))
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def star(spark):
    municipios = spark.createDataFrame(MUNICIPIOS, "municipio_id string, Municipio string, UF string")
    states = spark.createDataFrame(STATES, "id_uf bigint, sigla string, nome string, regiao string")
    no_events = spark.createDataFrame([], model.ALUNOS_SCHEMA)
    students = silver.silver_alunos(_students(spark), no_events, municipios)
    base = gold.base_aggregate(students)
    meta_mun = silver.silver_meta_municipio(_targets(spark, "id_municipio string", [(("3550308",), 60.0)]), municipios)
    meta_uf = silver.silver_meta_uf(_targets(spark, "sigla_uf string", [(("SP",), 58.0)]), states)
    meta_br = silver.silver_meta_brasil(_targets(spark, "pais string", [((None,), 55.0)]).drop("pais"))
    return {"silver": students, **gold.star_schema(base, meta_mun, meta_uf, meta_br)}


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


FACT_VALUES = ["alunos_avaliados", "alunos_alfabetizados", "alunos_presentes", "provas_preenchidas",
               "taxa_alfabetizacao", "taxa_presenca", "taxa_preenchimento", "meta"]


def test_silver_keeps_nine_rows(star):
    assert star["silver"].count() == 9


def test_dimensions(star):
    assert star["dim_municipio"].count() == 4
    assert sorted(star["dim_rede"].collect(), key=lambda r: (r.ID_Rede is None, r.ID_Rede or 0)) == [
        (2, "Estadual"), (3, "Municipal"), (None, None)
    ]
    assert [r.ano for r in star["dim_tempo"].collect()] == [2023, 2024]
    assert [r.UF for r in star["dim_uf"].collect()] == ["RJ", "SP", None]
    names = [r.Municipio for r in star["dim_municipio"].collect()]
    assert names == ["Campinas", "Rio de Janeiro", "São Paulo", None]


def test_municipal_fact(star):
    got = _rows(star["fato_alfabetizacao_municipio"], ["ano", "id_municipio", "ID_Rede", *FACT_VALUES])
    assert got == [
        (2023, "3550308", 3, 1, 0, 1, 0, 0.0, 100.0, 0.0, None),
        (2024, "3304557", 2, 0, 1, 1, 1, None, None, None, None),
        (2024, "3304557", 3, 1, 1, 1, 1, 100.0, 100.0, 100.0, None),
        (2024, "3509502", 3, 1, 1, 1, 1, 100.0, 100.0, 100.0, None),
        (2024, "3550308", 3, 3, 1, 2, 2, 33.33, 66.67, 66.67, 60.0),
    ]


def test_state_fact(star):
    got = _rows(star["fato_alfabetizacao_uf"], ["ano", "UF", "ID_Rede", *FACT_VALUES])
    assert got == [
        (2023, "SP", 3, 1, 0, 1, 0, 0.0, 100.0, 0.0, None),
        (2024, "RJ", 2, 0, 1, 1, 1, None, None, None, None),
        (2024, "RJ", 3, 1, 1, 1, 1, 100.0, 100.0, 100.0, None),
        (2024, "SP", 3, 4, 2, 3, 3, 50.0, 75.0, 75.0, 58.0),
    ]


def test_national_fact(star):
    got = _rows(star["fato_alfabetizacao_brasil"], ["ano", "ID_Rede", *FACT_VALUES])
    assert got == [
        (2023, 3, 1, 0, 1, 0, 0.0, 100.0, 0.0, None),
        (2024, 2, 0, 1, 1, 1, None, None, None, None),
        (2024, 3, 5, 3, 4, 4, 60.0, 80.0, 80.0, 55.0),
    ]
