"""Silver layer: cleaned, deduplicated and enriched tables built from Bronze.

Every function takes DataFrames and returns a DataFrame; reading and
writing belong to the jobs in :mod:`cartilha.plans.jobs`.

Plan shape for students: one scan per source, a projection that trims and
types every column (fused with the scan), one shuffle for whole-row
deduplication (with a map-side partial aggregate) and lookup joins to the
municipality register.  Flag and network decoding are map lookups inside
the same generated-code stage, not joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha import model
from cartilha.operators.cleaning import clean_table
from cartilha.operators.code_lists import CodeLists, decode_listed, network_labels_to_codes
from cartilha.operators.lookups import (
    decode_flags,
    decode_network,
    encode_network,
    enrich_municipality,
    enrich_state,
    network_label_to_code_text,
)

PRINT = ("impressao_1", "impressao_2")


def streamed_as_batch_rows(streamed: DataFrame) -> DataFrame:
    """Streamed students under the batch schema.

    Events carry the network as a label; a label that matches the code list
    becomes its code text so that both sources decode alike (and deduplicate
    against each other).  Other values pass through as parsed.
    """
    return streamed.select(
        *[
            (network_label_to_code_text(F.col(f.name)) if f.name == "rede" else F.col(f.name))
            .cast(f.dataType)
            .alias(f.name)
            for f in model.ALUNOS_SCHEMA.fields
        ]
    )


def union_batch_stream(alunos: DataFrame, streamed: DataFrame) -> DataFrame:
    """Batch students followed by streamed students, repeats kept."""
    batch = alunos.select(*[F.col(f.name).cast(f.dataType) for f in model.ALUNOS_SCHEMA.fields])
    return batch.unionByName(streamed_as_batch_rows(streamed))


def silver_clean(df: DataFrame) -> DataFrame:
    """Standard names, trimmed strings, NaN as null, then whole-row dedup."""
    return clean_table(df)


def fingerprint() -> list[Column]:
    """Two 64-bit hashes of a cleaned student row.  A hash passes over nulls, so it also takes in which values are null."""
    values = [F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in model.ALUNOS_SCHEMA.fields]
    nulls = [F.col(c).isNull() for c in model.STUDENT_COLUMNS]
    return [F.xxhash64(F.lit(i), *values, *nulls).alias(name) for i, name in enumerate(PRINT)]


def silver_enrich(
    df: DataFrame,
    table_name: str,
    municipios: DataFrame | None = None,
    states: DataFrame | None = None,
) -> DataFrame:
    """Decode and enrich cleaned rows, each rule applied when its column is present.

    Network code decoded (students) or network label encoded (targets),
    flags decoded, state abbreviation enriched, municipality attached.
    """
    if "rede" in df.columns:
        df = encode_network(df) if table_name in model.TARGET_TABLES else decode_network(df)
    df = decode_flags(df)
    if "sigla_uf" in df.columns:
        if states is None:
            raise ValueError(f"{table_name}: the state register is needed to enrich sigla_uf")
        df = enrich_state(df, states)
    if "id_municipio" in df.columns and municipios is not None:
        df = enrich_municipality(df, municipios)
    return df


def silver_transform(
    df: DataFrame,
    table_name: str,
    municipios: DataFrame | None = None,
    states: DataFrame | None = None,
) -> DataFrame:
    """The Silver rules: clean and deduplicate first, then decode and enrich.

    Deduplication comes before decoding, so rows equal only after decoding
    (two unknown codes that both become null) both stay.
    """
    return silver_enrich(silver_clean(df), table_name, municipios, states)


def silver_alunos(alunos: DataFrame, streamed: DataFrame, municipios: DataFrame) -> DataFrame:
    """Silver students: batch plus every streamed student, cleaned and enriched."""
    return silver_transform(union_batch_stream(alunos, streamed), "alunos", municipios=municipios)


def silver_alunos_from_lists(alunos: DataFrame, streamed: DataFrame, municipios: DataFrame, lists: CodeLists) -> DataFrame:
    """Silver students with the given lists as the only source of codes and labels.

    Streamed network labels become codes before repeated rows are removed, as
    in :func:`union_batch_stream`.
    """
    events = network_labels_to_codes(streamed.select(*model.STUDENT_COLUMNS), lists)
    cleaned = silver_clean(alunos.select(*model.STUDENT_COLUMNS).unionByName(events))
    return enrich_municipality(decode_listed(cleaned, lists), municipios)


def silver_meta_municipio(targets: DataFrame, municipios: DataFrame) -> DataFrame:
    return silver_transform(targets, "meta_alfabetizacao_municipio", municipios=municipios)


def silver_meta_uf(targets: DataFrame, states: DataFrame) -> DataFrame:
    return silver_transform(targets, "meta_alfabetizacao_uf", states=states)


def silver_meta_brasil(targets: DataFrame) -> DataFrame:
    return silver_transform(targets, "meta_alfabetizacao_brasil")


def silver_municipio(municipios: DataFrame) -> DataFrame:
    return silver_transform(municipios, "municipio")


def silver_uf(states: DataFrame) -> DataFrame:
    return silver_transform(states, "uf")
