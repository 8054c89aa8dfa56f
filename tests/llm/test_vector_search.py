"""Nearest vectors against a comparison with all vectors."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from cartilha.llm import vector_search
from cartilha.llm.vector_search import NEAREST, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, shard string"


def neighbours(rows: dict, asked: list) -> dict:
    """(vec_id, score) of the nearest vectors of each query, by comparing all."""
    usable = {i: np.array(v) for i, v in rows.items() if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    found = {}
    for q in asked:
        if q in usable:
            near = sorted((-float((usable[q] * v).sum()), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:NEAREST]
            if near:
                found[q] = [(i, -s) for s, i in near]
    return found


def searched(spark, rows: dict, asked: list) -> dict:
    df = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], SCHEMA)
    found = defaultdict(list)
    for r in nearest_vectors(df, df.where(df.vec_id.isin(asked))).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r.query_id]) + 1
        found[r.query_id].append((r.vec_id, r.score))
    return found


def test_most_of_the_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 700)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24)) * rng.choice([0.02, 0.5, 2.0], (3000, 1))
    vectors[:40] *= 50  # a few are much longer than the others, and so near to many
    rows, asked = {i: v.tolist() for i, v in enumerate(vectors)}, list(range(0, 3000, 20))
    found, wanted = searched(spark, rows, asked), neighbours(rows, asked)
    assert found.keys() == wanted.keys()
    shared = [len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) / NEAREST for q in asked]
    assert np.mean(shared) >= 0.95
    for q in asked:
        for i, score in found[q]:
            assert math.isclose(score, float(vectors[q] @ vectors[i]), rel_tol=1e-9, abs_tol=1e-9)


def test_copies_ties_and_unusable_vectors(spark):
    rows = {i: [1.0, 2.0, 3.0] for i in range(100)}  # more copies than a search returns
    rows |= {200: None, 201: [], 202: [0.0, 0.0, 0.0], 203: [1.0, None, 1.0], 204: [1.0, math.nan, 1.0], 205: [math.inf, 1.0, 1.0]}
    rows |= {300: [1.0, 1.0], 301: [-1.0, 1.0], 302: [5.0], 400: [-3.0, 0.0, 1.0], 401: [3.0, 0.0, -1.0]}
    asked = [0, 60, 200, 202, 204, 300, 302, 400]
    assert searched(spark, rows, asked) == neighbours(rows, asked)


def test_tables_without_vectors(spark):
    some = spark.createDataFrame([(1, [1.0, 2.0], "x"), (1, [1.0, 2.0], "x")], SCHEMA)
    assert nearest_vectors(some.limit(0), some).count() == 0
    assert nearest_vectors(some, some.limit(0)).count() == 0
    assert nearest_vectors(some, some).count() == 0
