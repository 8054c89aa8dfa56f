"""Raw inbox folders with empty files, and merging the event log's files while it grows."""

from __future__ import annotations

import pytest

from cartilha.plans.layout import Lakehouse
from cartilha.streaming import compaction, inbox, ingest
from tests.test_streaming import _drain, _event, _write


def _places(spark, folder: str, lake: Lakehouse) -> dict:
    rows = inbox.account_for_files(spark, folder, lake).collect()
    assert len({r.arquivo for r in rows}) == len(rows)
    return {r.arquivo: (r.bytes, r.destino) for r in rows}


def test_every_file_ends_up_in_one_place(spark, scratch, monkeypatch):
    folder, lake = f"{scratch}/inbox", Lakehouse(f"{scratch}/lake")
    _write(folder, "a.json", "{}")
    _write(folder, "b c%20.json", "")
    _write(folder, "d.json", "{")
    inbox.drain_folder(spark, folder, lake)
    first = {"a.json": (2, "bronze"), "b c%20.json": (0, "quarentena"), "d.json": (1, "quarentena")}
    assert _places(spark, folder, lake) == first

    _write(folder, "e.json", "")
    _write(folder, "f.json", "{}")

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:  # stopped after the drain, before empty files are recorded
        patched.setattr(inbox, "record_drains", stop)
        with pytest.raises(InterruptedError):
            inbox.drain_folder(spark, folder, lake)
    for _ in range(2):
        inbox.drain_folder(spark, folder, lake)
    assert _places(spark, folder, lake) == first | {"e.json": (0, "quarentena"), "f.json": (2, "bronze")}
    assert sorted(r.status for r in inbox.read_quarantine(spark, lake).collect()) == ["empty", "empty", "invalid_json"]


def test_subfolders_are_packed_into_few_files(spark, scratch):
    folder, lake = f"{scratch}/inbox", Lakehouse(f"{scratch}/lake")
    want = {f"{i}.json": (2 * (i % 2), "bronze" if i % 2 else "quarentena") for i in range(60)}
    for i, (name, (size, _)) in enumerate(want.items()):
        _write(f"{folder}/{i % 3}" if i % 4 else folder, name, "{}" if size else "")
    _write(f"{folder}/1", "_hidden.json", "{}")
    _write(folder, "other.txt", "{}")
    for _ in range(2):
        inbox.drain_folder(spark, folder, lake)
    assert _places(spark, folder, lake) == want
    # The ingestion, whose source keeps file names on the driver, sees the landing table alone.
    assert len(spark.read.parquet(lake.packed_files).inputFiles()) <= 2 * spark.sparkContext.defaultParallelism < len(want)


def test_compaction_keeps_rows_while_files_arrive(spark, scratch, monkeypatch):
    folder, lake = f"{scratch}/inbox", Lakehouse(f"{scratch}/lake")
    schema = ingest.EVENT_LOG_SCHEMA
    assert compaction.compact(spark, lake, schema) == 0

    def drain(*numbers: int) -> None:
        for i in numbers:
            _write(folder, f"{i}.json", _event(i % 3, rede=" Estadual ", caderno="") if i % 2 else "[]")
            _drain(spark, folder, lake)

    def rows() -> list:
        return sorted(ingest.read_event_log(spark, lake).collect(), key=lambda r: r.arquivo)

    def files() -> int:
        return len(ingest.read_event_log(spark, lake).inputFiles())

    drain(1, 2, 3, 4)
    before, many = rows(), files()

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:  # merged files are written, but not announced
        patched.setattr(compaction, "_publish", stop)
        with pytest.raises(InterruptedError):
            compaction.compact(spark, lake, schema)
    assert rows() == before and files() == many
    assert compaction.compact(spark, lake, schema) == 1 == files() < many
    assert rows() == before
    assert compaction.compact(spark, lake, schema) == 1 and rows() == before

    drain(5, 6)
    assert files() == 3 and [r.arquivo for r in rows()] == [f"{i}.json" for i in range(1, 7)]
    last = rows()
    assert compaction.compact(spark, lake, schema) == 1 and rows() == last
    drain(7)
    assert len(rows()) == 7
