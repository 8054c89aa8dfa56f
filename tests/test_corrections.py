"""Exact rounding, JSON rules, drain metrics, lookups as files and repeated register keys."""

from __future__ import annotations

import json

import pytest

from cartilha import model
from cartilha.functions.numeric import percentage
from cartilha.operators import quality
from cartilha.plans import catalog
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import scan_event_documents, stream_event_files
from cartilha.sources.tables import read_csv_mapping, write_csv_mapping
from cartilha.streaming import ingest, monitors


@pytest.mark.parametrize("n,d,want", [(23, 160, 14.38), (1, 32, 3.12), (1, 0, None)])
def test_percentage_multiplies_before_it_divides(spark, n, d, want):
    assert spark.createDataFrame([(n, d)], "n long, d long").select(percentage("n", "d")).first()[0] == want


def test_json_repeated_keys_and_whole_fractions(spark):
    # Made-up event texts that probe the rules for JSON values.
    texts = {
        "repeated": '{"serie": "2", "serie": "3"}',
        "nested": '{"serie": "3", "x": {"a": 1, "a": 2}}',
        "fraction": '{"serie": 2.0}',
        "hundreds": '{"serie": 200.0}',
        "wide": '{"serie": 12345678901234567890}',
    }
    records = spark.createDataFrame([(k, v) for k, v in texts.items()], "arquivo string, conteudo string")
    got = {r.arquivo: (r.valido, r.serie) for r in scan_event_documents(records).collect()}
    want = {"repeated": (True, "3"), "nested": (True, "3"), "fraction": (True, None), "hundreds": (True, None), "wide": (True, "12345678901234567890")}
    assert got == want


def test_every_micro_batch_has_one_row_with_its_seconds(spark, scratch):
    import os

    lake, inbox = Lakehouse(f"{scratch}/lake"), f"{scratch}/inbox"
    os.makedirs(inbox)
    for i in range(6):  # made-up events, one file each
        with open(f"{inbox}/aluno_{i}.json", "w", encoding="utf-8") as f:
            json.dump({"ano": 2025, "id_aluno": str(i)}, f)
    ingest.record_drains(spark, lake, ingest.drain(stream_event_files(spark, inbox, max_files_per_trigger=1), lake))
    rows = monitors.drain_metrics(ingest.read_event_log(spark, lake), ingest.read_drains(spark, lake)).collect()
    assert len(rows) == 6 and sum(r.arquivos for r in rows) == 6
    assert len({r.lote for r in rows}) == 6 and all(r.segundos > 0 for r in rows)

    with open(f"{inbox}/aluno_6.json", "w", encoding="utf-8") as f:
        json.dump({"ano": 2025, "id_aluno": "6"}, f)
    ingest.drain(stream_event_files(spark, inbox, max_files_per_trigger=1), lake)  # as if it stopped before its progress was recorded
    last = max(monitors.drain_metrics(ingest.read_event_log(spark, lake), ingest.read_drains(spark, lake)).collect(), key=lambda r: r.ingerido_em)
    assert (last.arquivos, last.lote, last.segundos) == (1, None, None)


def test_csv_lookup_keeps_every_value(spark, scratch):
    values = [(1, " AB "), (2, ""), (3, None), (4, 'line\nbreak, "quoted"')]
    df = spark.createDataFrame(values, "id long, name string")
    write_csv_mapping(df, f"{scratch}/lookup")
    assert sorted(map(tuple, read_csv_mapping(spark, f"{scratch}/lookup", df.schema).collect())) == values


def test_repeated_register_keys_are_reported(spark, scratch, data_root):
    for t in (*model.TARGET_TABLES, "uf", "municipio"):
        df = spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet")
        if t == "uf":
            df = df.union(df.limit(1))
        if t == "municipio":
            first = df.limit(1)
            df = df.union(first.withColumn("municipio_id", first.municipio_id.substr(1, 7)))
        df.write.parquet(f"{scratch}/{t}.parquet")
    found = [(r.mapa, r.linhas) for r in catalog.mapping_key_check(spark, scratch).collect()]
    assert sorted(found) == [("municipio", 2), ("uf", 2)]


def test_preview_reads_without_a_shuffle(spark, data_root):
    df = catalog.limit_rows(spark, f"{data_root}/sf0.01")
    assert df.count() == 1000
    assert "RoundRobin" not in df._jdf.queryExecution().toString()


def test_profiles_do_not_copy_rows_per_column(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/alunos.parquet")
    assert "Expand" not in quality.profile_table("alunos", table)._jdf.queryExecution().toString()
