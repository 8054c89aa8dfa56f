"""Profiling, validation and reconciliation of tables and layers.

Statistics of a table are computed in one aggregate pass and then unpivoted
into one row per column with ``inline``, so the result stays a lazy
DataFrame: nothing is collected to the driver except the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha.functions.numeric import nan_to_null, percentage
from cartilha.functions.text import strip_unicode
from cartilha.operators.cleaning import standard_names


def type_name(dt: T.DataType) -> str:
    """Type name as written in table descriptions: bigint, string, double, ..."""
    return dt.simpleString()


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _value(df: DataFrame, f: T.StructField) -> Column:
    """Column with NaN turned into null (floating point only)."""
    return nan_to_null(df[f.name]) if _is_float(f.dataType) else df[f.name]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def standardized_names_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column as given, standardised name); a name collision raises."""
    rows = []
    for name, df in tables.items():
        for original, new in zip(df.columns, standard_names(df.columns)):
            rows.append((name, original, new))
    return spark.createDataFrame(rows, "tabela string, coluna string, padrao string")


def _column_statistics(df: DataFrame) -> DataFrame:
    """Per column number: nulls (NaN included) and distinct values, null as one value.

    Columns become (column, value) pairs that are counted once with a map-side
    partial aggregate; several distinct counts in one aggregate would copy
    every whole row once per column instead.
    """
    fields = df.schema.fields
    values = [F.struct(F.lit(i).alias("i"), _as_text(_value(df, f), f.dataType).alias("v")) for i, f in enumerate(fields)]
    per_value = df.select(F.inline(F.array(*values))).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("i").agg(F.count(F.lit(1)).alias("distintos"), F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulos"))


def _as_text(value: Column, kind: T.DataType) -> Column:
    """A value as text that equals another's only if the values are equal; 0.0 and -0.0 are equal."""
    return (value + F.lit(0.0) if _is_float(kind) else value).cast("string")


def _row_statistics(df: DataFrame) -> DataFrame:
    """Rows and distinct whole rows, nulls and NaN equal to themselves."""
    named = df.select(*[_value(df, f).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    per_row = named.groupBy(*named.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("linhas"), F.count(F.lit(1)).alias("distinct_rows"))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Shape and per-column statistics of one table, one row per column.

    nulos counts null (and NaN); distintos counts distinct values with null
    as one value; duplicadas is rows minus distinct whole rows.
    """
    fields = df.schema.fields
    columns = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(f.name).alias("coluna"), F.lit(type_name(f.dataType)).alias("tipo")) for i, f in enumerate(fields)])
    shape = _row_statistics(df).select("linhas", (F.col("linhas") - F.col("distinct_rows")).alias("duplicadas"), F.inline(columns))
    nulls = F.coalesce("nulos", F.lit(0))
    return shape.join(_column_statistics(df), "i", "left").select(
        F.lit(name).alias("tabela"),
        "linhas",
        F.lit(len(fields)).cast("int").alias("colunas"),
        "coluna",
        "tipo",
        nulls.alias("nulos"),
        percentage(nulls, "linhas").alias("pct_nulos"),
        F.coalesce("distintos", F.lit(0)).alias("distintos"),
        "duplicadas",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([profile_table(name, df) for name, df in tables.items()])


def validate_table(name: str, df: DataFrame) -> DataFrame:
    """Per column: type, null count and null share."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("linhas"), *[F.count_if(_value(df, f).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    per_column = F.array(
        *[
            F.struct(F.lit(f.name).alias("coluna"), F.lit(type_name(f.dataType)).alias("tipo"), F.col(f"n{i}").alias("nulos"))
            for i, f in enumerate(fields)
        ]
    )
    return stats.select(F.lit(name).alias("tabela"), "linhas", F.inline(per_column)).select(
        "tabela", "linhas", "coluna", "tipo", "nulos", percentage("nulos", "linhas").alias("pct_nulos")
    )


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([validate_table(name, df) for name, df in tables.items()])


def non_null_counts(df: DataFrame, value_name: str) -> DataFrame:
    """(column, non-null count) rows, NaN counting as null."""
    fields = df.schema.fields
    stats = df.agg(*[F.count(_value(df, f)).alias(f"c{i}") for i, f in enumerate(fields)])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("coluna"), F.col(f"c{i}").alias(value_name)) for i, f in enumerate(fields)])
    return stats.select(F.inline(pairs))


def compare_non_null_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Non-null counts per column before and after a transform (null where absent)."""
    b = non_null_counts(before, "nao_nulos_antes")
    a = non_null_counts(after, "nao_nulos_depois")
    return b.join(a, "coluna", "full").select("coluna", "nao_nulos_antes", "nao_nulos_depois")


def _row_count(name: str, df: DataFrame, side: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("linhas")).select(
        F.lit(name).alias("tabela"), F.lit(side).alias("lado"), "linhas"
    )


def compare_shapes(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type before and after (null where absent) and row counts."""
    type_rows = []
    for name in before:
        b_types = {f.name: type_name(f.dataType) for f in before[name].schema.fields}
        a_types = {f.name: type_name(f.dataType) for f in after[name].schema.fields}
        for col in list(b_types) + [c for c in a_types if c not in b_types]:
            type_rows.append((name, col, b_types.get(col), a_types.get(col)))
    types = spark.createDataFrame(type_rows, "tabela string, coluna string, tipo_antes string, tipo_depois string")
    counts = _union_all(
        [_row_count(n, before[n], "antes") for n in before] + [_row_count(n, after[n], "depois") for n in after]
    )
    per_table = counts.groupBy("tabela").agg(
        F.sum(F.when(F.col("lado") == "antes", F.col("linhas"))).cast("bigint").alias("linhas_antes"),
        F.sum(F.when(F.col("lado") == "depois", F.col("linhas"))).cast("bigint").alias("linhas_depois"),
    )
    return types.join(F.broadcast(per_table), "tabela", "left").select(
        "tabela", "coluna", "tipo_antes", "tipo_depois", "linhas_antes", "linhas_depois"
    )


def reconcile_row_counts(batch: DataFrame, streamed: DataFrame, silver: DataFrame) -> DataFrame:
    """Batch plus streamed rows against Silver rows: the difference and a verdict."""
    tagged = _union_all(
        [
            batch.select(F.lit(1).alias("origem")),
            streamed.select(F.lit(2).alias("origem")),
            silver.select(F.lit(3).alias("origem")),
        ]
    )
    counts = tagged.agg(
        F.count_if(F.col("origem") == 1).alias("linhas_batch"),
        F.count_if(F.col("origem") == 2).alias("linhas_stream"),
        F.count_if(F.col("origem") == 3).alias("linhas_silver"),
    )
    diff = F.col("linhas_batch") + F.col("linhas_stream") - F.col("linhas_silver")
    return counts.select("*", diff.alias("diferenca")).withColumn("confere", F.col("diferenca") == 0)


def key_overlap(streamed: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Streamed rows, and those whose key appears in the batch (null matches null).

    Streamed rows are first counted per key, so neither a hot key nor the null
    key reaches the join more than once, and batch keys are deduplicated.
    """
    per_key = streamed.groupBy(F.col(key).alias("__s")).agg(F.count(F.lit(1)).alias("n"))
    known = batch.select(F.col(key).alias("__b"), F.lit(True).alias("__hit")).distinct()
    joined = per_key.join(known, F.col("__s").eqNullSafe(F.col("__b")), "left")
    total, hits = F.sum("n"), F.sum(F.when(F.col("__hit"), F.col("n")))
    return joined.agg(F.coalesce(total, F.lit(0)).alias("streamed_rows"), F.coalesce(hits, F.lit(0)).alias("overlapping_rows"))


def repeated_keys(name: str, df: DataFrame, keys: list[Column]) -> DataFrame:
    """Keys (joined as text by '|') held by two or more rows; null keys skipped."""
    named = df.select(*[k.cast("string").alias(f"k{i}") for i, k in enumerate(keys)])
    named = named.dropna()
    per_key = named.groupBy(*named.columns).agg(F.count(F.lit(1)).alias("linhas"))
    return per_key.where(F.col("linhas") > 1).select(
        F.lit(name).alias("mapa"), F.concat_ws("|", *[F.col(c) for c in named.columns]).alias("chave"), "linhas"
    )


def mapping_key_report(
    municipios: DataFrame, states: DataFrame, meta_mun: DataFrame, meta_uf: DataFrame, meta_br: DataFrame
) -> DataFrame:
    """Every repeated key of the lookups and of the target tables.

    Targets come cleaned and with their network encoded, not yet joined to the
    registers: those joins refuse the very repeats that are reported here.
    """
    known = states.select(F.col("sigla").alias("sigla_uf")).distinct()
    return _union_all(
        [
            repeated_keys("municipio", municipios, [strip_unicode("municipio_id")]),
            repeated_keys("uf", states, [F.col("sigla")]),
            repeated_keys("meta_municipio", meta_mun, [F.col("ano"), F.col("id_municipio"), F.col("ID_Rede")]),
            repeated_keys("meta_uf", meta_uf.join(known, "sigla_uf", "left_semi"), [F.col("ano"), F.col("sigla_uf"), F.col("ID_Rede")]),
            repeated_keys("meta_brasil", meta_br, [F.col("ano"), F.col("ID_Rede")]),
        ]
    )


def _sketchable(df: DataFrame, f: T.StructField) -> Column:
    """The column in a type the HLL sketch accepts; doubles and timestamps as text."""
    if isinstance(f.dataType, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return df[f.name]
    return _value(df, f).cast("string")


def approx_distinct_profile(tables: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per column, one pass per table.

    Each column keeps one DataSketches HLL sketch of 2^lg_config_k registers
    (relative error about 1.04 / 2^(lg_config_k / 2), 0.8 % by default),
    merged across partitions; memory does not grow with the data, and small
    cardinalities are counted exactly.  NaN counts as null.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        stats = df.agg(*[F.hll_sketch_agg(_sketchable(df, f), lg_config_k).alias(f"a{i}") for i, f in enumerate(fields)])
        pairs = F.array(
            *[
                F.struct(F.lit(f.name).alias("coluna"), F.hll_sketch_estimate(F.col(f"a{i}")).alias("distintos_aprox"))
                for i, f in enumerate(fields)
            ]
        )
        parts.append(stats.select(F.lit(name).alias("tabela"), F.inline(pairs)))
    return _union_all(parts)


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of every table."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("linhas")).select(
                F.lit(name).alias("tabela"), "linhas", F.lit(len(df.columns)).cast("int").alias("colunas")
            )
            for name, df in tables.items()
        ]
    )


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls (NaN included) and their share per column of every table."""
    return validate_tables(tables).select("tabela", "coluna", "nulos", "pct_nulos")


def profile_distinct(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct values per column of every table, null (and NaN) counted as one value."""
    return _union_all([profile_table(name, df).select("tabela", "coluna", "distintos") for name, df in tables.items()])


def profile_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that repeat an earlier row (whole-row equality, nulls and NaN equal)."""
    shapes = {name: _row_statistics(df) for name, df in tables.items()}
    return _union_all([s.select(F.lit(name).alias("tabela"), (F.col("linhas") - F.col("distinct_rows")).alias("duplicadas")) for name, s in shapes.items()])


def key_cardinality(name: str, df: DataFrame, keys: list[Column]) -> DataFrame:
    """Rows, distinct keys and the largest repeat of a lookup's key, with a verdict."""
    named = df.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)])
    per_key = named.groupBy(*named.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("linhas"),
        F.count(F.lit(1)).alias("chaves"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("maior_repeticao"),
    ).select(F.lit(name).alias("mapa"), "*", (F.col("maior_repeticao") <= 1).alias("valida"))
