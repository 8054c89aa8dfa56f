"""Gold versions that readers switch to at once, and Silver extended wave by wave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartilha import model
from cartilha.plans import catalog, jobs, versions
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import read_event_records, valid_event_rows
from cartilha.sources.tables import read_table, table_path
from cartilha.streaming import incremental_silver
from tests.helpers import normalized


def _stop(*args, **kwargs):
    raise InterruptedError


def test_an_unfinished_run_leaves_readers_on_the_old_version(spark, data_root, scratch, monkeypatch):
    lake = Lakehouse(f"{scratch}/lake", bronze_batch_root=f"{data_root}/sf0.001")
    assert versions.published_version(spark, lake) is None
    jobs.silver_load(spark, lake, jobs.RunLog())
    assert versions.publish_gold(spark, lake) == 1
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "gold_load", _stop)
        with pytest.raises(InterruptedError):
            versions.publish_gold(spark, lake)
    assert versions.published_version(spark, lake) == 1
    assert versions.publish_gold(spark, lake) == 3 == versions.published_version(spark, lake)
    for table in model.GOLD_TABLES:
        old, new = (normalized(versions.read_gold(spark, lake, table, v).collect()) for v in (1, 3))
        assert old == new != []


def test_waves_add_up_to_the_full_silver_table(spark, data_root, scratch, monkeypatch):
    src, lake = f"{data_root}/sf0.001", Lakehouse(f"{scratch}/lake")
    municipios = read_table(spark, src, "municipio")
    incremental_silver.initialize(lake, read_table(spark, src, "alunos", model.ALUNOS_SCHEMA), municipios)
    first = set(incremental_silver.read_students(spark, lake).inputFiles())
    events = valid_event_rows(read_event_records(spark, table_path(src, model.EVENT_TABLE)))
    half = F.xxhash64("arquivo") % 2 == 0
    with monkeypatch.context() as patched:
        patched.setattr(incremental_silver, "_store", _stop)
        with pytest.raises(InterruptedError):
            incremental_silver.add_wave(spark, lake, events.where(half), 1, municipios)
    for wave, part in ((1, half), (2, ~half), (1, half), (3, F.lit(True))):
        incremental_silver.add_wave(spark, lake, events.where(part), wave, municipios)
    students = incremental_silver.read_students(spark, lake)
    assert first <= set(students.inputFiles())  # nothing stored was written again
    assert normalized(students.collect()) == normalized(catalog.silver_alunos(spark, src).collect())
    assert {r.onda for r in incremental_silver.growth(spark, lake).collect()} == {1, 2}
