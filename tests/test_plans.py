"""Plan shape: no Python evaluation, broadcast lookups, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from cartilha.plans import catalog


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["silver_alunos", "fact_municipality", "profile_layer", "union_batch_stream"])
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(catalog, "_silver_students" if name == "silver_alunos" else name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_municipality_lookup_is_broadcast(spark, data_root):
    plan = _plan(catalog._silver_students(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Arguments: hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(catalog.threshold_flag(spark, f"{data_root}/sf0.001"))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("id_aluno" in s and "rede" not in s for s in read_schema)


def test_filters_reach_the_scan(spark, data_root):
    df = catalog.source_table_scan(spark, f"{data_root}/sf0.001").where(F.col("ano") == 2024)
    assert "PushedFilters: [IsNotNull(ano), EqualTo(ano,2024)]" in _plan(df)
