"""Literacy indicators: conditional counts, rates, roll-ups and yearly targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha import model
from cartilha.functions.numeric import percentage
from cartilha.operators.lookups import check_unique_keys


def count_expressions() -> list[Column]:
    """The four counts of a literacy fact, as aggregate expressions.

    The denominator counts rows with a student id (not distinct, absentees
    included); the numerators count labelled rows whatever the id.
    """
    exprs = []
    for name, source, label in model.COUNT_MEASURES:
        if label is None:
            exprs.append(F.count(F.col(source)).alias(name))
        else:
            exprs.append(F.count_if(F.col(source) == F.lit(label)).alias(name))
    return exprs


def literacy_counts(students: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Counts per group of Silver students; null keys form their own groups."""
    return students.groupBy(*grain).agg(*count_expressions())


def rollup_counts(counts: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Sum finer counts to a coarser grain (rates are never averaged)."""
    return counts.groupBy(*grain).agg(*[F.sum(c).cast("bigint").alias(c) for c in model.COUNT_COLUMNS])


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the three percentage rates, rounded half-even; null on no assessed students."""
    return counts.withColumns(
        {rate: percentage(F.col(num), F.col(model.DENOMINATOR)) for rate, num in model.RATE_MEASURES}
    )


def target_for_year(year: Column | str = "ano") -> Column:
    """The value of column ``meta_alfabetizacao_<year>``; null for other years."""
    y = F.col(year) if isinstance(year, str) else year
    pairs = []
    for ty, column in zip(model.TARGET_YEARS, model.TARGET_COLUMNS):
        pairs += [F.lit(ty).cast("bigint"), F.col(column).cast("double")]
    return F.try_element_at(F.create_map(*pairs), y.cast("bigint"))


def attach_target(facts: DataFrame, targets: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Left join each fact row to its target row and keep that year's target as ``meta``.

    Target keys with a null part can never match and are ignored; a repeated
    non-null key is an error, so a target can neither duplicate nor inflate
    fact rows.  Only the key and the seven target columns enter the join.
    """
    slim = targets.select(*keys, *model.TARGET_COLUMNS).dropna(subset=list(keys))
    check_unique_keys(slim, list(keys), name)
    joined = facts.join(slim, list(keys), "left")
    return joined.select(*facts.columns, target_for_year(F.col("ano")).alias("meta"))


def fact_columns(grain: Sequence[str]) -> list[str]:
    return [*grain, *model.COUNT_COLUMNS, *model.RATE_COLUMNS, "meta"]
