"""Cleaning, lookup, quality and metrics operators on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartilha.operators import cleaning, lookups, quality
from cartilha.operators.metrics import run_summary, stage_metrics_frame


def test_standardize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a b` int")
    with pytest.raises(ValueError, match="collide"):
        cleaning.standardize_column_names(df)


def test_dedup_treats_nulls_and_nan_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan")), (1, None, None), (1, "x", 1.0), (1, "x ", 1.0)], "a int, b string, c double"
    )
    out = cleaning.dedup_rows(cleaning.nan_to_null_columns(df))
    assert out.count() == 3


def test_clean_table_dedups_after_trimming(spark):
    df = spark.createDataFrame([(" a", 1), ("a ", 1), ("b", 2)], "`Col A` string, n int")
    out = cleaning.clean_table(df)
    assert out.columns == ["col_a", "n"]
    assert sorted(out.collect()) == [("a", 1), ("b", 2)]


def test_lookup_rejects_repeated_keys(spark):
    df = spark.createDataFrame([("1",)], "k string")
    mapping = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "code int, label string")
    with pytest.raises(lookups.DuplicateKeyError, match="1"):
        lookups.lookup_enrich(df, mapping, ["k"], ["code"], "mapa")


def test_lookup_matches_text_keys_and_keeps_rows(spark):
    df = spark.createDataFrame([("1",), ("3",), (None,), ("1",)], "k string")
    mapping = spark.createDataFrame([(1, "x"), (2, "z")], "code int, label string")
    out = lookups.lookup_enrich(df, mapping, ["k"], ["code"], "mapa")
    assert sorted(out.collect(), key=str) == sorted([("1", "x"), ("3", None), (None, None), ("1", "x")], key=str)


def test_network_encoding_is_exact(spark):
    df = spark.createDataFrame([("Pública",), ("Municipal",), ("MUNICIPAL",), (None,)], "rede string")
    out = lookups.encode_network(df).collect()
    assert [(r.Rede, r.ID_Rede) for r in out] == [("Pública", None), ("Municipal", 3), ("MUNICIPAL", None), (None, None)]


def test_network_decoding_is_exact_text(spark):
    df = spark.createDataFrame([("3",), ("3.0",), ("02",), ("9",), ("Municipal",), ("0",)], "rede string")
    out = [(r.ID_Rede, r.Rede) for r in lookups.decode_network(df).collect()]
    assert out[0] == (3, "Municipal")
    assert out[1:5] == [(None, None)] * 4
    assert out[5] == (0, "Total (Federal, Estadual, Municipal, Privada)")


def test_flag_decoding(spark):
    df = spark.createDataFrame([("0", "1", "1"), ("1", "0", "9"), ("", None, "sim")], "presenca string, alfabetizado string, preenchimento_caderno string")
    out = lookups.decode_flags(df).collect()
    assert tuple(out[0]) == ("Ausente", "Aluno alfabetizado", "Prova preenchida")
    assert tuple(out[1]) == ("Presente", "Aluno não-alfabetizado", None)
    assert tuple(out[2]) == (None, None, None)


def test_profile_counts_nulls_distincts_and_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, None), (2, "a")], "x int, y string")
    prof = {r.coluna: r for r in quality.profile_table("t", df).collect()}
    assert (prof["x"].nulos, prof["y"].nulos) == (1, 3)
    assert (prof["x"].distintos, prof["y"].distintos) == (3, 2)
    assert prof["x"].duplicadas == 1 and prof["x"].linhas == 4 and prof["x"].colunas == 2
    assert prof["y"].pct_nulos == 75.0


def test_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "x int, y double")
    rows = quality.profile_table("vazia", df).orderBy("coluna").collect()
    assert [(r.coluna, r.linhas, r.nulos, r.pct_nulos, r.distintos, r.duplicadas) for r in rows] == [
        ("x", 0, 0, None, 0, 0),
        ("y", 0, 0, None, 0, 0),
    ]


def test_key_overlap_matches_null_to_null(spark):
    streamed = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "id string")
    batch = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    row = quality.key_overlap(streamed, batch, "id").first()
    assert (row.streamed_rows, row.overlapping_rows) == (4, 3)


def test_repeated_keys_skip_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a"), (2, "b")], "k int, j string")
    rows = quality.repeated_keys("m", df, [F.col("k"), F.col("j")]).collect()
    assert [(r.mapa, r.chave, r.linhas) for r in rows] == [("m", "1|a", 2)]


def test_stage_metric_formulas_and_zero_divisors(spark):
    base = {"execucao": "r", "status": "ok", "linhas_entrada": 10, "colunas": 3}
    rows = [
        {**base, "camada": "silver", "tabela": "a", "linhas_saida": 8, "segundos": 2.0, "bytes_antes": 200, "bytes_depois": 150},
        {**base, "camada": "silver", "tabela": "b", "linhas_saida": 5, "segundos": 0.0, "bytes_antes": 0, "bytes_depois": 10},
        {"execucao": "r", "camada": "gold", "tabela": "c", "status": "failed"},
    ]
    m = {r.tabela: r for r in stage_metrics_frame(spark, rows).collect()}
    assert m["a"].linhas_por_segundo == 4.0 and m["a"].variacao_pct == -25.0
    assert m["b"].linhas_por_segundo is None and m["b"].variacao_pct is None
    summary = {r.camada: r for r in run_summary(stage_metrics_frame(spark, rows)).collect()}
    assert summary["silver"].tabelas == 2 and summary["silver"].linhas == 13
    assert summary["silver"].variacao_pct == pytest.approx(100.0 * (160 - 200) / 200)
    assert summary["gold"].tabelas == 0 and summary["gold"].linhas is None and summary["gold"].variacao_pct is None
    assert summary["bronze"].tabelas == 0
