"""Laws the jobs must keep whatever the data: grains agree, partitioning does not matter."""

from __future__ import annotations

from cartilha import model
from cartilha.plans import catalog, gold, silver
from cartilha.sources.events import valid_event_rows


def test_counts_agree_at_all_grains(spark, data_root):
    rows = catalog.rollup_consistency_check(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(r.confere for r in rows)


def test_union_keeps_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    alunos = catalog._table(spark, folder, "alunos")
    events = valid_event_rows(catalog._events(spark, folder))
    assert catalog.union_batch_stream(spark, folder).count() == alunos.count() + events.count()


def test_reconciliation_difference_is_removed_duplicates(spark, data_root):
    folder = f"{data_root}/odd"
    r = catalog.reconcile_row_counts(spark, folder).first()
    distinct = silver.silver_clean(catalog._union(spark, folder)).count()
    assert r.diferenca == r.linhas_batch + r.linhas_stream - distinct


def test_fact_does_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.01"
    municipios = catalog._table(spark, folder, "municipio")
    targets = catalog._silver_target(spark, folder, "meta_alfabetizacao_municipio")
    streamed = catalog._streamed(spark, folder)
    alunos = catalog._table(spark, folder, "alunos")
    facts = []
    for df in (alunos, alunos.repartition(3, "id_aluno"), alunos.coalesce(1)):
        base = gold.base_aggregate(silver.silver_alunos(df, streamed, municipios))
        facts.append(sorted(map(tuple, gold.fact_municipality(base, targets).collect()), key=str))
    assert facts[0] == facts[1] == facts[2]


def test_cleaning_is_idempotent(spark, data_root):
    once = silver.silver_clean(catalog._union(spark, f"{data_root}/odd"))
    twice = silver.silver_clean(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_student_columns_and_types(spark, data_root):
    df = catalog.silver_alunos(spark, f"{data_root}/sf0.001")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        *[(f.name, f.dataType.simpleString()) for f in model.ALUNOS_SCHEMA.fields if f.name != "rede"],
        ("ID_Rede", "bigint"),
        ("Rede", "string"),
        ("Municipio", "string"),
        ("UF", "string"),
    ]
