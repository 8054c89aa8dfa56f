"""Jobs that remember earlier arrivals: alerts on repeated texts and the growing profile."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from cartilha import model
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import stream_event_records, valid_event_rows
from cartilha.streaming import ingest, resent_files, stream_profile
from tests.helpers import normalized

START = datetime(2025, 9, 1, 23, 0, tzinfo=timezone.utc)
SENT, OTHER, BROKEN = '{"ano": 2025, "id_aluno": ""}', '{"ano": 2025,  "id_aluno": ""}', '{"ano": 2025'


def _after(days: float, micros: int = 0) -> datetime:
    return START + timedelta(days=days, microseconds=micros)


# Made-up files in three deliveries: repeats after a week exactly and a microsecond more, ties, and a broken text.
DELIVERIES = [
    [("b", _after(0), SENT), ("a", _after(0), SENT), ("c", _after(0), BROKEN), ("d", _after(1), OTHER)],
    [("f", _after(7, 1), SENT), ("e", _after(7), SENT), ("g", _after(7), BROKEN), ("h", _after(8, 1), OTHER)],
    [("j", _after(40), SENT), ("k", _after(41), SENT), ("i", _after(15, 0), OTHER)],
]


def _deliver(spark, inbox: str, files: list) -> None:
    spark.createDataFrame(files, model.EVENT_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def _repeats_by_hand(files: list, within: timedelta) -> list[tuple]:
    found, last = [], {}
    for name, arrived, text in sorted(files, key=lambda f: (f[1], f[0])):
        if text == BROKEN:
            continue
        if text in last and arrived - last[text][1] <= within:
            found.append((name, arrived, *last[text]))
        last[text] = (name, arrived)
    return found


def test_each_repeated_text_gives_one_alert_across_restarts(spark, scratch):
    inbox = f"{scratch}/inbox"
    lakes = Lakehouse(f"{scratch}/in-turn"), Lakehouse(f"{scratch}/at-once")

    def run(lake: Lakehouse) -> None:
        resent_files.start_resent_alerts(stream_event_records(spark, inbox), lake).awaitTermination()

    for files in DELIVERIES:
        _deliver(spark, inbox, files)
        run(lakes[0])
        run(lakes[0])  # a run without new files adds nothing
    run(lakes[1])
    want = normalized(_repeats_by_hand(sum(DELIVERIES, []), timedelta(days=7)))
    assert [w[0] for w in want] == ["b", "e", "f", "i", "k"]
    for lake in lakes:
        assert normalized(resent_files.read_resent_alerts(spark, lake).collect()) == want


def test_interrupted_alerts_run_again_without_work_per_text(spark, scratch, monkeypatch):
    inbox, lake = f"{scratch}/inbox", Lakehouse(f"{scratch}/lake")
    write, plans = resent_files.write_table, []

    def stop(df, path: str) -> None:
        plans.append(df._jdf.queryExecution().toString())
        if "lote=1" in path:
            raise InterruptedError
        write(df, path)

    for i, files in enumerate(DELIVERIES):
        _deliver(spark, inbox, files)
        if i == 1:
            with monkeypatch.context() as patched:  # stopped when the memory is stored, but not the alerts
                patched.setattr(resent_files, "write_table", stop)
                with pytest.raises(StreamingQueryException):
                    resent_files.start_resent_alerts(stream_event_records(spark, inbox), lake).awaitTermination()
        resent_files.start_resent_alerts(stream_event_records(spark, inbox), lake).awaitTermination()
    assert plans and not any("Pandas" in p or "Python" in p for p in plans)
    assert sorted(r.arquivo for r in resent_files.read_resent_alerts(spark, lake).collect()) == ["b", "e", "f", "i", "k"]


def test_profile_adds_each_micro_batch_once(spark, scratch):
    inbox, lake = f"{scratch}/inbox", Lakehouse(f"{scratch}/lake")
    for files in DELIVERIES:
        _deliver(spark, inbox, files)
        ingest.drain(stream_event_records(spark, inbox), lake)
        stream_profile.start_profile_update(spark, lake).awaitTermination()
        stream_profile.start_profile_update(spark, lake).awaitTermination()
    got = {(str(r.dia), r.coluna): (r.linhas, r.nulos, r.distintos_aprox) for r in stream_profile.read_profile(spark, lake).collect()}
    assert len(got) == 7 * len(stream_profile.PROFILED_COLUMNS)  # arrivals at 23:00 UTC on seven days
    assert got["2025-09-01", "arquivo"] == (2, 0, 2)
    assert got["2025-09-08", "arquivo"] == (5, 0, 5)
    assert got["2025-10-12", "arquivo"] == (9, 0, 9)
    assert got["2025-10-12", "id_aluno"] == (9, 0, 1)  # the empty text is a value
    assert got["2025-10-12", "proficiencia"] == (9, 9, 0)


def test_profile_of_no_rows_is_empty(spark, scratch, data_root):
    assert stream_profile.read_profile(spark, Lakehouse(scratch)).count() == 0
    none = valid_event_rows(spark.read.schema(model.EVENT_RECORD_SCHEMA).parquet(f"{data_root}/sf0.001/eventos_alunos.parquet").limit(0))
    assert stream_profile.daily_records(none.selectExpr("*", "timestamp'2025-01-01' AS chegada")).count() == 0
