"""Ingestion of a raw JSON-file inbox: drains, restarts, quarantine and monitors."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import functions as F

from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import read_event_files, stream_event_files, valid_event_rows
from cartilha.streaming import ingest, monitors


def _event(i: int, **extra) -> str:
    # Made-up student event for the test.
    doc = {
        "ano": 2025,
        "id_municipio": 7000000 + i,
        "id_escola": f"ESC-{100 + i}",
        "id_aluno": f"aluno-{i}",
        "caderno": "CAD-A",
        "serie": 2,
        "rede": "Municipal",
        "presenca": 1,
        "preenchimento_caderno": 1,
        "proficiencia": 180.5 + i,
        "peso_aluno": 1.0,
        "alfabetizado": 0,
    }
    doc.update(extra)
    return json.dumps(doc, indent=4, ensure_ascii=False)


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, "." + name + ".tmp")
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.replace(tmp, os.path.join(folder, name))


def _drain(spark, inbox, lake, **kw):
    return ingest.drain(stream_event_files(spark, inbox, **kw), lake)


def test_drains_are_exactly_once_and_quarantine_bad_files(spark, scratch):
    inbox, lake = f"{scratch}/inbox", Lakehouse(f"{scratch}/lake")
    _write(inbox, "aluno_1.json", _event(1))
    _write(inbox, "aluno_2.json", _event(2, rede=" Estadual ", serie="3", observacao="x" * 5000))
    _write(inbox, "aluno_3.json", _event(3)[:40])  # truncated on purpose
    _drain(spark, inbox, lake)
    log = ingest.read_event_log(spark, lake)
    assert log.count() == 3
    assert ingest.streamed_students(log).count() == 2
    assert [tuple(r) for r in ingest.quarantined_files(log).select("arquivo", "status").collect()] == [
        ("aluno_3.json", "invalid_json")
    ]

    _drain(spark, inbox, lake)
    assert ingest.read_event_log(spark, lake).count() == 3

    _write(inbox, "aluno_4.json", _event(1))
    _write(inbox, "aluno_5.json", "[" + _event(5) + ", " + _event(6) + "]")
    _write(inbox, "aluno_6.json", "  \n")
    _write(inbox, "aluno_7.json", "")  # zero bytes: file sources make no split for it
    _drain(spark, inbox, lake)
    log = ingest.read_event_log(spark, lake)
    assert log.count() == 6
    streamed = ingest.streamed_students(log)
    assert sorted(r.arquivo for r in streamed.collect()) == ["aluno_1.json", "aluno_2.json", "aluno_4.json"]
    assert sorted(r.status for r in ingest.quarantined_files(log).collect()) == ["empty", "invalid_json", "not_object"]

    batch = valid_event_rows(read_event_files(spark, inbox))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    row2 = streamed.where(F.col("arquivo") == "aluno_2.json").first()
    assert (row2.rede, row2.serie, row2.id_municipio) == (" Estadual ", "3", "7000002")


def test_restart_after_stop_loses_and_repeats_nothing(spark, scratch):
    inbox, lake = f"{scratch}/inbox", Lakehouse(f"{scratch}/lake")
    for i in range(6):
        _write(inbox, f"aluno_{i}.json", _event(i))
    query = ingest.start_ingest(stream_event_files(spark, inbox, max_files_per_trigger=1), lake, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not (query.lastProgress and query.lastProgress["numInputRows"] > 0):
        time.sleep(0.2)
    query.stop()
    _drain(spark, inbox, lake)
    for i in range(6, 8):
        _write(inbox, f"aluno_{i}.json", _event(i))
    _drain(spark, inbox, lake)
    _drain(spark, inbox, lake)
    names = [r.arquivo for r in ingest.read_event_log(spark, lake).collect()]
    assert sorted(names) == sorted(f"aluno_{i}.json" for i in range(8))


def test_stateful_counts_survive_restarts(spark, scratch):
    inbox, lake = f"{scratch}/inbox", Lakehouse(f"{scratch}/lake")
    _write(inbox, "a.json", _event(1))
    _write(inbox, "b.json", _event(1, alfabetizado=1))
    first = monitors.run_literacy_counts(spark, stream_event_files(spark, inbox), lake).collect()
    assert [(r.rede, r.eventos, r.alfabetizados) for r in first] == [("3", 2, 1)]
    _write(inbox, "c.json", _event(1, presenca=0))
    _write(inbox, "d.json", "{}")
    final = monitors.run_literacy_counts(spark, stream_event_files(spark, inbox), lake).collect()
    got = sorted(((r.ano, r.id_municipio, r.rede, r.eventos, r.presentes, r.alfabetizados) for r in final), key=str)
    assert got == sorted([(2025, "7000001", "3", 3, 2, 1), (None, None, None, 1, 0, 0)], key=str)
