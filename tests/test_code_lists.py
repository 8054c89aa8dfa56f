"""Decoding by code lists given as data: new codes, unknown codes and lists with repeats."""

from __future__ import annotations

import pytest

from cartilha import model
from cartilha.operators.code_lists import CODE_LIST_SCHEMA, CodeLists, code_list_path, read_code_lists
from cartilha.operators.lookups import DuplicateKeyError
from cartilha.plans import silver
from cartilha.sources.tables import write_csv_mapping

LISTS = {
    "rede": [("3", "Municipal"), ("9", "Comunitária, rural")],
    "presenca": [("0", "Ausente"), ("1", "Presente"), ("2", "Dispensado")],
    "alfabetizado": [("1", "Aluno alfabetizado")],
    "preenchimento_caderno": [("1", "Prova preenchida")],
}


def _write(spark, folder: str, lists: dict) -> None:
    for name, rows in lists.items():
        write_csv_mapping(spark.createDataFrame(rows, CODE_LIST_SCHEMA), code_list_path(folder, name))


def _student(**values) -> tuple:
    base = dict.fromkeys(model.STUDENT_COLUMNS) | {"ano": 2025, "id_municipio": "1", "presenca": "1"}
    return tuple((base | values).values())


def test_a_new_line_in_a_list_reaches_silver(spark, scratch):
    _write(spark, scratch, LISTS)
    alunos = spark.createDataFrame([_student(id_aluno="a", rede=" 9 ", presenca="2"), _student(id_aluno="b", rede="09", presenca="9"), _student(id_aluno="c", rede="9.0")], model.ALUNOS_SCHEMA)
    events = spark.createDataFrame([_student(id_aluno="a", rede=" Comunitária, rural", presenca="2"), _student(id_aluno="d", rede="comunitária, rural")], model.ALUNOS_SCHEMA)
    municipios = spark.createDataFrame([("1", "Cidade", "SP")], "municipio_id string, Municipio string, UF string")
    found = silver.silver_alunos_from_lists(alunos, events, municipios, read_code_lists(spark, scratch))
    rows = {(r.id_aluno, r.ID_Rede, r.Rede, r.presenca, r.UF) for r in found.collect()}
    assert rows == {("a", 9, "Comunitária, rural", "Dispensado", "SP"), ("b", None, None, None, "SP"), ("c", None, None, "Presente", "SP"), ("d", None, None, "Presente", "SP")}
    assert found.count() == 4  # the streamed copy of "a" is one row with the batch's


@pytest.mark.parametrize("column, extra", [("presenca", ("1", "Outro")), ("rede", ("3", "Outra")), ("rede", ("7", "Municipal"))])
def test_a_repeated_code_or_network_label_is_an_error(spark, scratch, column, extra):
    _write(spark, scratch, LISTS | {column: [*LISTS[column], extra]})
    with pytest.raises(DuplicateKeyError):
        read_code_lists(spark, scratch)


def test_two_flag_codes_may_share_a_label(spark):
    def codes(*rows):
        return spark.createDataFrame(rows, CODE_LIST_SCHEMA)

    CodeLists(codes(("1", "Federal")), {"presenca": codes(("1", "Presente"), ("S", "Presente"))}).check()
