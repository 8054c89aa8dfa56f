"""Generic cleaning operators: names, white space, NaN and whole-row repeats."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha.functions.numeric import nan_to_null
from cartilha.functions.text import standard_name, strip_unicode


def standard_names(columns: list[str]) -> list[str]:
    """Standardised names; names that collide after renaming are an error."""
    new = [standard_name(c) for c in columns]
    clashes = sorted(n for n, k in Counter(new).items() if k > 1)
    if clashes:
        raise ValueError(f"column names collide after standardisation: {clashes}")
    return new


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case and trim every column name, turning spaces into ``_``."""
    return df.toDF(*standard_names(df.columns))


def strip_string_columns(df: DataFrame) -> DataFrame:
    """Trim Unicode white space at both ends of every string value.

    One projection over all columns, so Spark fuses it with the scan in a
    single generated-code stage.  Empty strings stay empty; nulls stay null.
    """
    cols = [
        strip_unicode(df[f.name]).alias(f.name) if isinstance(f.dataType, T.StringType) else df[f.name]
        for f in df.schema.fields
    ]
    return df.select(*cols)


def nan_to_null_columns(df: DataFrame) -> DataFrame:
    """Turn NaN into null in floating-point columns, so it counts as missing."""
    cols = [
        nan_to_null(df[f.name]).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else df[f.name]
        for f in df.schema.fields
    ]
    return df.select(*cols)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct whole row; nulls compare equal.

    Planned as a hash aggregate on all columns, with a map-side partial
    aggregate, so a row repeated many times collapses before the shuffle.
    """
    return df.dropDuplicates()


def drop_columns_by_prefix(df: DataFrame, prefix: str, also: tuple[str, ...] = ()) -> DataFrame:
    """Drop every column whose name starts with ``prefix``, plus ``also`` when present."""
    return df.drop(*[c for c in df.columns if c.startswith(prefix) or c in also])


def clean_values(df: DataFrame) -> DataFrame:
    """Standard names, trimmed strings and NaN as null; every row stays."""
    return nan_to_null_columns(strip_string_columns(standardize_column_names(df)))


def clean_table(df: DataFrame) -> DataFrame:
    """Standard names, trimmed strings, NaN as null, then whole-row dedup."""
    return dedup_rows(clean_values(df))
