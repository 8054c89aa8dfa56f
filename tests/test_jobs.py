"""Layer jobs: per-table failure isolation, skipping of dependants, reruns."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartilha import model
from cartilha.plans import catalog, jobs
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import read_event_records, stream_event_records
from cartilha.sources.tables import table_path
from tests.helpers import normalized


def _source_folder(spark, data_root, scratch, leave_out=()):
    folder = f"{scratch}/fonte"
    for t in model.BATCH_TABLES:
        if t not in leave_out:
            spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_failed_table_is_isolated_and_dependants_skipped(spark, data_root, scratch):
    src = _source_folder(spark, data_root, scratch, leave_out=("uf",))
    log = jobs.batch_run(spark, src, Lakehouse(f"{scratch}/lake"))
    status = {(o.camada, o.tabela): o.status for o in log.outcomes}
    assert status[("bronze", "uf")] == "failed"
    assert status[("bronze", "alunos")] == "ok"
    assert status[("silver", "uf")] == "skipped"
    assert status[("silver", "meta_alfabetizacao_uf")] == "skipped"
    assert status[("silver", "alunos")] == "ok"
    assert not any(c == "gold" for c, _ in status)


def test_rerun_gives_identical_tables(spark, data_root, scratch):
    src = _source_folder(spark, data_root, scratch)
    lake = Lakehouse(f"{scratch}/lake")
    first = jobs.batch_run(spark, src, lake)
    assert all(o.status == "ok" for o in first.outcomes)
    snapshot = {t: sorted(map(tuple, spark.read.parquet(lake.gold(t)).collect()), key=str) for t in model.GOLD_TABLES}
    jobs.batch_run(spark, src, lake)
    for t in model.GOLD_TABLES:
        assert sorted(map(tuple, spark.read.parquet(lake.gold(t)).collect()), key=str) == snapshot[t]
    metrics = spark.read.parquet(lake.metrics)
    assert metrics.select("execucao").distinct().count() == 2


def test_streaming_runs_add_new_students_and_keep_written_files(spark, data_root, scratch):
    src, lake, inbox = f"{data_root}/sf0.001", Lakehouse(f"{scratch}/lake"), f"{scratch}/inbox"
    jobs.batch_run(spark, src, lake)
    records = read_event_records(spark, table_path(src, model.EVENT_TABLE))
    half = F.xxhash64("arquivo") % 2 == 0
    sent_again = records.where(half).withColumn("arquivo", F.concat(F.lit("de-novo-"), "arquivo"))

    def students():
        return jobs.read_silver(spark, lake, "alunos")

    def run(wave):
        before = set(students().inputFiles())
        wave.write.mode("append").parquet(inbox)
        jobs.streaming_run(spark, stream_event_records(spark, inbox), lake)
        return before, set(students().inputFiles())

    before, after = run(records.where(half))
    assert before < after
    before, after = run(sent_again)
    assert students().count() == students().distinct().count()
    assert before <= after

    students().limit(5).write.mode("append").parquet(lake.silver("alunos"))  # as an interrupted addition would leave it
    before, after = run(records.where(~half))
    assert not before & after  # written again as a whole
    expected = catalog.silver_alunos(spark, src)
    assert students().dtypes == expected.dtypes
    assert normalized(students().collect()) == normalized(expected.collect())
