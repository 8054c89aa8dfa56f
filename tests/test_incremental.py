"""The municipal fact kept up to date per micro-batch equals a full rebuild, also after a crash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartilha import model
from cartilha.plans import catalog, silver
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import read_event_records, stream_event_records, valid_event_rows
from cartilha.sources.tables import read_table, table_path
from cartilha.streaming import incremental, ingest
from tests.helpers import normalized


def test_interrupted_and_repeated_batches_count_once(spark, data_root, scratch, monkeypatch):
    src, lake = f"{data_root}/sf0.001", Lakehouse(f"{scratch}/lake")
    municipios = read_table(spark, src, "municipio")
    targets = silver.silver_meta_municipio(read_table(spark, src, "meta_alfabetizacao_municipio"), municipios)
    incremental.initialize(spark, lake, read_table(spark, src, "alunos", model.ALUNOS_SCHEMA), municipios, targets)
    events = valid_event_rows(read_event_records(spark, table_path(src, model.EVENT_TABLE)))
    half = F.xxhash64("arquivo") % 2 == 0
    first, second = (events.where(part).select(*model.STUDENT_COLUMNS) for part in (half, ~half))

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_publish_years", stop)
        with pytest.raises(InterruptedError):
            incremental.apply_batch(spark, lake, first, 0, municipios, targets)
    for _ in range(2):
        incremental.apply_batch(spark, lake, first, 0, municipios, targets)
    incremental.apply_batch(spark, lake, second, 1, municipios, targets)

    found, expected = incremental.read_fact(spark, lake), catalog.fact_municipality(spark, src)
    assert found.dtypes == expected.dtypes
    assert normalized(found.collect()) == normalized(expected.collect())


def test_initialize_after_streaming_counts_every_student_once(spark, data_root, scratch):
    src, lake = f"{data_root}/sf0.001", Lakehouse(f"{scratch}/lake")
    municipios = read_table(spark, src, "municipio")
    targets = silver.silver_meta_municipio(read_table(spark, src, "meta_alfabetizacao_municipio"), municipios)
    alunos = read_table(spark, src, "alunos", model.ALUNOS_SCHEMA)
    incremental.initialize(spark, lake, alunos, municipios, targets)
    ingest.drain(stream_event_records(spark, f"{src}/{model.EVENT_TABLE}.parque[t]"), lake)  # a stream reads a folder or a glob
    incremental.start_incremental_refresh(spark, lake, municipios, targets).awaitTermination()
    expected = normalized(catalog.fact_municipality(spark, src).collect())
    streamed = ingest.streamed_students(ingest.read_event_log(spark, lake))
    for batch in (alunos, silver.union_batch_stream(alunos, streamed)):  # the second one holds the streamed students too
        incremental.initialize(spark, lake, batch, municipios, targets)
        assert normalized(incremental.read_fact(spark, lake).collect()) == expected
    incremental.apply_batch(spark, lake, streamed.select(*model.STUDENT_COLUMNS), 0, municipios, targets)
    assert normalized(incremental.read_fact(spark, lake).collect()) == expected


def test_counted_rows_are_compared_by_fingerprints_alone(spark, scratch):
    lake = Lakehouse(f"{scratch}/lake")
    values = {"ano": 2024, "id_municipio": "1", "id_aluno": "a", "proficiencia": 0.0}
    row = spark.createDataFrame([tuple(values.get(c) for c in model.STUDENT_COLUMNS)], model.ALUNOS_SCHEMA)
    incremental._write_lot(lake, incremental.COUNTED, row, 0, partition_by=("ano",))
    again = row.withColumn("proficiencia", F.lit(-0.0))
    history = incremental._counted_history(spark, lake, again, 1)
    assert history.dtypes == [(name, "bigint") for name in incremental.PRINT]
    assert history.collect() == again.select(*incremental._fingerprint()).collect()
    moved = again.withColumns({"id_escola": F.lit("a"), "id_aluno": F.lit(None).cast("string")})
    assert history.collect() != moved.select(*incremental._fingerprint()).collect()
