"""Scalar expressions: trimming, names, rounding, flags and JSON field typing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cartilha.functions.json_fields import json_document_status, json_field, parse_json_document
from cartilha.functions.numeric import coerce_nullable_long, nan_to_null, percentage, threshold_flag
from cartilha.functions.text import UNICODE_WHITESPACE, standard_name, strip_unicode


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_whitespace_set_is_pythons():
    assert set(UNICODE_WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


@pytest.mark.parametrize(
    "raw, want",
    [(" CAD-A ", "CAD-A"), ("   ", ""), (None, None), ("\t a b \n", "a b"), (" x　", "x"), ("", "")],
)
def test_strip_unicode(spark, raw, want):
    assert _one(spark, strip_unicode, raw, "string") == want


def test_strip_is_idempotent(spark):
    df = spark.createDataFrame([("   x \t",), ("y",), (None,)], "v string")
    once = df.select(strip_unicode("v").alias("v"))
    twice = once.select(strip_unicode("v").alias("v"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize("raw, want", [(" Id Aluno ", "id_aluno"), ("A  B", "a__b"), ("Município", "município")])
def test_standard_name(raw, want):
    assert standard_name(raw) == want


@pytest.mark.parametrize("n, d, want", [(1, 32, 3.12), (23, 4000, 0.57), (1, 0, None), (1, 3, 33.33), (2, 3, 66.67)])
def test_percentage_rounds_half_even(spark, n, d, want):
    got = spark.createDataFrame([(n, d)], "n bigint, d bigint").select(percentage("n", "d").alias("r")).first()["r"]
    assert got == want


@pytest.mark.parametrize("score, want", [(199.99, 0), (200.0, 1), (None, None), (float("nan"), None), (350.0, 1)])
def test_threshold_flag(spark, score, want):
    assert _one(spark, lambda c: threshold_flag(c, 200.0), score, "double") == want


@pytest.mark.parametrize("raw, want", [("2", 2), ("2.0", 2), ("2.5", None), ("x", None), (None, None)])
def test_coerce_nullable_long(spark, raw, want):
    assert _one(spark, coerce_nullable_long, raw, "string") == want


def test_nan_to_null(spark):
    assert _one(spark, nan_to_null, float("nan"), "double") is None
    assert _one(spark, nan_to_null, 1.5, "double") == 1.5


# Made-up event texts for the test: field values of every JSON type.
DOC = '{"s": "07", "i": 7, "f": 7.5, "b": true, "n": null, "o": {"k": 1}, "a": [1], "big": 12345678901234567890, "e": 1e3}'


@pytest.mark.parametrize(
    "name, kind, want",
    [
        ("s", "string", "07"),
        ("i", "string", "7"),
        ("f", "string", None),
        ("b", "string", None),
        ("n", "string", None),
        ("o", "string", None),
        ("a", "string", None),
        ("missing", "string", None),
        ("big", "string", "12345678901234567890"),
        ("i", "bigint", 7),
        ("f", "bigint", None),
        ("s", "bigint", None),
        ("i", "double", 7.0),
        ("f", "double", 7.5),
        ("e", "double", 1000.0),
        ("s", "double", None),
        ("b", "double", None),
    ],
)
def test_json_field_typing(spark, name, kind, want):
    df = spark.createDataFrame([(DOC,)], "conteudo string")
    got = df.select(json_field(parse_json_document("conteudo"), name, kind).alias("r")).first()["r"]
    assert got == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("", "empty"),
        (" \n\t ", "empty"),
        ('{"ano": 2025', "invalid_json"),
        ('{"ano": 2025 "rede": 1}', "invalid_json"),
        ('[{"ano": 1}, {"ano": 2}]', "not_object"),
        ('"texto"', "not_object"),
        ("42", "not_object"),
        ('{"ano": 1}{"ano": 2}', "invalid_json"),
        ('{"ano": 1} x', "invalid_json"),
        ('{"ano": 1}]', "invalid_json"),
        ('{"ano": 1}]}', "invalid_json"),
        ('{"ano": 1}}', "invalid_json"),
        ('{"ano": 1}, "b": 2', "invalid_json"),
        ('{"ano": 1}, 5', "invalid_json"),
        ('  {"ano": [1, {"x": "}]"}]}  ', "ok"),
        ('{"ano": NaN}', "invalid_json"),
        ('{\n    "ano": 2025\n}\n', "ok"),
        ("{}", "ok"),
    ],
)
def test_json_document_status(spark, text, want):
    assert _one(spark, json_document_status, text, "string") == want


def test_percentage_matches_python_round_on_many_ratios(spark):
    pairs = [(n, d) for d in range(1, 120) for n in range(0, d + 3)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint").select("n", "d", percentage("n", "d").alias("r"))
    for r in df.collect():
        x = 100 * r.n / r.d
        assert math.isclose(r.r, round(x * 100) / 100, abs_tol=0) or r.r == round(x, 2), (r.n, r.d, r.r)
