"""Approximate jobs against brute-force exact answers computed from the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from cartilha.plans import catalog


def test_distinct_estimates_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r.tabela, r.coluna): r.distintos_aprox for r in catalog.profile_distinct_approx(spark, folder).collect()}
    tables = {"alunos": catalog._table(spark, folder, "alunos"), "eventos_alunos": catalog._events(spark, folder)}
    for name, df in tables.items():
        for f in df.schema.fields:
            c = F.col(f.name)
            if f.dataType.simpleString() == "double":
                c = F.nanvl(c, F.lit(None).cast("double"))
            exact = df.select(c.alias("v")).where(F.col("v").isNotNull()).distinct().count()
            assert abs(got[(name, f.name)] - exact) <= max(1, 0.05 * exact), (name, f.name, got[(name, f.name)], exact)


def test_quantiles_within_one_percent_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = catalog.proficiency_quantiles_approx(spark, folder).collect()
    scores = defaultdict(list)
    for r in catalog._silver_students(spark, folder).select("ano", "UF", "proficiencia").collect():
        if r.ano is not None and r.UF is not None and r.proficiencia is not None and not math.isnan(r.proficiencia):
            scores[(r.ano, r.UF)].append(r.proficiencia)
    assert {(r.ano, r.UF) for r in got} == set(scores)
    for r in got:
        values = sorted(scores[(r.ano, r.UF)])
        n = len(values)
        assert r.notas == n
        for q, v in ((0.5, r.mediana), (0.9, r.p90)):
            at_or_below = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert v in values
            assert below / n - 0.01 <= q <= at_or_below / n + 0.01, (r.ano, r.UF, q, v)
