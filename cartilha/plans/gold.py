"""Gold layer: the literacy star schema (four dimensions, three facts).

Silver students are scanned once into a *base aggregate* keyed by year,
municipality (code, name, state) and network, with null keys kept.  Its size
is bounded by municipalities x years x networks, whatever the number of
students, so everything downstream of it is small:

* dimensions are distinct projections of the base aggregate;
* the municipal fact drops groups with a null key, then state and national
  facts are sums of the finer counts (rates from the sums, never averaged);
* targets join only after the roll-up, so a target can never inflate a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import model
from cartilha.operators.indicators import (
    attach_target,
    fact_columns,
    literacy_counts,
    rollup_counts,
    with_rates,
)

BASE_GRAIN = ("ano", "id_municipio", "Municipio", "UF", "ID_Rede", "Rede")
FACT_REQUIRED = ("ano", "id_municipio", "UF", "ID_Rede", "Rede")


def base_aggregate(silver_students: DataFrame) -> DataFrame:
    """Counts per (year, municipality, name, state, network), nulls kept."""
    return literacy_counts(silver_students, BASE_GRAIN)


def dim_municipality(base: DataFrame) -> DataFrame:
    return base.select("id_municipio", "Municipio", "UF").distinct().orderBy(F.col("Municipio").asc_nulls_last())


def dim_network(base: DataFrame) -> DataFrame:
    return base.select("ID_Rede", "Rede").distinct().orderBy(F.col("ID_Rede").asc_nulls_last())


def dim_year(base: DataFrame) -> DataFrame:
    return base.select("ano").distinct().orderBy(F.col("ano").asc_nulls_last())


def dim_state(base: DataFrame) -> DataFrame:
    return base.select("UF").distinct().orderBy(F.col("UF").asc_nulls_last())


def municipal_counts(base: DataFrame) -> DataFrame:
    """Counts per (year, municipality, state, network) of rows with every key known."""
    known = base.dropna(subset=list(FACT_REQUIRED))
    return rollup_counts(known, ("ano", "id_municipio", "UF", "ID_Rede"))


def fact_municipality(base: DataFrame, targets: DataFrame) -> DataFrame:
    counts = municipal_counts(base).drop("UF")
    fact = attach_target(with_rates(counts), targets, model.MUNICIPAL_GRAIN, "meta_municipio")
    return fact.select(*fact_columns(model.MUNICIPAL_GRAIN))


def state_counts(base: DataFrame) -> DataFrame:
    return rollup_counts(municipal_counts(base), model.STATE_GRAIN)


def fact_state(base: DataFrame, targets: DataFrame) -> DataFrame:
    fact = attach_target(with_rates(state_counts(base)), targets, model.STATE_GRAIN, "meta_uf")
    return fact.select(*fact_columns(model.STATE_GRAIN))


def national_counts(base: DataFrame) -> DataFrame:
    return rollup_counts(state_counts(base), model.NATIONAL_GRAIN)


def fact_national(base: DataFrame, targets: DataFrame) -> DataFrame:
    fact = attach_target(with_rates(national_counts(base)), targets, model.NATIONAL_GRAIN, "meta_brasil")
    return fact.select(*fact_columns(model.NATIONAL_GRAIN))


def star_schema(base: DataFrame, meta_municipio: DataFrame, meta_uf: DataFrame, meta_brasil: DataFrame) -> dict[str, DataFrame]:
    """All seven Gold tables, by their table name, in writing order."""
    return {
        "dim_municipio": dim_municipality(base),
        "dim_rede": dim_network(base),
        "dim_tempo": dim_year(base),
        "dim_uf": dim_state(base),
        "fato_alfabetizacao_municipio": fact_municipality(base, meta_municipio),
        "fato_alfabetizacao_uf": fact_state(base, meta_uf),
        "fato_alfabetizacao_brasil": fact_national(base, meta_brasil),
    }
