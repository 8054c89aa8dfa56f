"""Merkle proofs against a plain tree built in memory, on small tables with odd rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from cartilha.llm.manifest import SUPERBLOCK, document_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top, and for each node the siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 8
            path.append((nodes[first:i], nodes[i + 1 : first + 8]))
        at, nodes = [i // 8 for i in at], [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def proofs(rows, claim) -> list[tuple]:
    languages = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.doc_id):
        languages[row.lang].append(row)
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf(r, r.text) for r in languages[lang]]) for lang in order]
    root, above = tree([top for top, _ in trees])
    found = []
    for lang, (top, paths), up in zip(order, trees, above):
        for row, path in zip(languages[lang], paths):
            folded = leaf(row, claim(row))
            for before, after in path + up:
                folded = digest(*before, folded, *after)
            siblings = [x for before, after in path + up for x in before + after]
            found.append((row.doc_id, leaf(row, row.text), top, root, digest(*siblings), folded, folded == root))
    return sorted(found)


def test_proofs_equal_a_plain_tree(spark):
    languages = ["zz", None, "é", "", "en"]  # the last has several superblocks
    rows = [(i * 7 % 2003, f"Text {i} é" if i % 5 else None, languages[min(i % 19, 4)], None if i % 4 else "web", i) for i in range(2000)]
    assert sum(r[2] == "en" for r in rows) > 2 * SUPERBLOCK
    rows += [(9000, "", "one", "", None), (9001, "x" * 300_000, "two", "-", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = document_proofs(docs.withColumns({"digest": F.lit(1), "tree": F.lit("x")}), changed)
    assert sorted(map(tuple, found.collect())) == proofs(docs.collect(), lambda r: r.text.lower() if r.text and r.doc_id % 3 == 0 else r.text)


def test_untouched_rows_are_verified_and_repeats_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1)] * 3 + [(None, None, None, None, None)], SCHEMA)
    found = document_proofs(docs).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1


def test_no_rows_and_a_single_one(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1)], SCHEMA)
    assert document_proofs(docs.limit(0)).count() == 0
    only = document_proofs(docs).first()
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == digest()
