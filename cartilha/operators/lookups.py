"""Lookup operators: validated enrichment joins and code/label decoding.

Two kinds of lookup are used.  Fixed code lists of a handful of entries (the
school networks, the attendance, literacy and completion flags) are applied
as literal map expressions: no join, no shuffle, evaluated inside the scan's
generated code.  Registers that arrive as tables (municipalities, states,
yearly targets) are joined; their keys are validated first, and Spark
chooses the join by the size that it measures.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha import model
from cartilha.functions.text import strip_unicode


class DuplicateKeyError(ValueError):
    """A lookup or target table holds a key more than once."""


@dataclass(frozen=True)
class KeyCheck:
    rows: int
    max_repeat: int


def check_unique_keys(
    mapping: DataFrame,
    keys: Sequence[str],
    name: str,
    skip_null_keys: bool = True,
    sample: int = 10,
) -> KeyCheck:
    """Fail when a key repeats in ``mapping``; return its row count.

    One aggregate over the (small) lookup table gives both the row count and
    the largest repeat; only when a key repeats is a second, capped query run
    to name the offending keys in the error.
    """
    rows = mapping
    if skip_null_keys:
        rows = rows.dropna(subset=list(keys))
    per_key = rows.groupBy(*keys).count()
    summary = per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("count"), F.lit(0)).alias("max_repeat"),
    ).first()
    check = KeyCheck(int(summary["rows"]), int(summary["max_repeat"]))
    if check.max_repeat > 1:
        offenders = per_key.where(F.col("count") > 1).limit(sample).collect()
        shown = ", ".join("|".join(str(r[k]) for k in keys) + f" ({r['count']}x)" for r in offenders)
        raise DuplicateKeyError(f"{name}: key ({', '.join(keys)}) repeats: {shown}")
    return check


def lookup_enrich(
    df: DataFrame,
    mapping: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    name: str,
    drop_columns: Sequence[str] = (),
    as_text: bool = True,
) -> DataFrame:
    """Left join ``df`` to a many-to-one ``mapping``; misses get nulls.

    Keys are compared as text when ``as_text`` so that ``1`` matches ``'1'``.
    A key repeated in the mapping raises :class:`DuplicateKeyError` before any
    row is joined, whether or not it would match.  Mapping key columns and
    ``drop_columns`` are left out of the result.
    """
    keyed = mapping
    key_names = [f"__key{i}" for i in range(len(right_on))]
    for k, r in zip(key_names, right_on):
        rc = mapping[r].cast("string") if as_text else mapping[r]
        keyed = keyed.withColumn(k, rc)
    check_unique_keys(keyed, key_names, name)
    payload = [c for c in mapping.columns if c not in right_on and c not in drop_columns]
    right = keyed.select(*key_names, *payload)
    cond = None
    for k, left in zip(key_names, left_on):
        lc = df[left].cast("string") if as_text else df[left]
        term = lc == right[k]
        cond = term if cond is None else cond & term
    joined = df.join(right, cond, "left")
    keep = [df[c] for c in df.columns if c not in drop_columns] + [right[c] for c in payload]
    return joined.select(*keep)


def _literal_map(pairs: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def network_code_to_label() -> dict[str, str]:
    return {str(k): v for k, v in model.NETWORK_LABELS.items()}


def decode_network(df: DataFrame, column: str = "rede") -> DataFrame:
    """Replace a network code (exact text '0'-'6') by ``ID_Rede`` and ``Rede``.

    Both come from the code list, so an unknown code ('9', '3.0', '02', a
    label) gives null for both.
    """
    if column not in df.columns:
        return df
    labels = network_code_to_label()
    ids = {k: int(k) for k in labels}
    code = df[column]
    rest = [df[c] for c in df.columns if c != column]
    return df.select(
        *rest,
        F.try_element_at(_literal_map(ids), code).cast("bigint").alias("ID_Rede"),
        F.try_element_at(_literal_map(labels), code).alias("Rede"),
    )


def encode_network(df: DataFrame, column: str = "rede") -> DataFrame:
    """Keep the network label as ``Rede`` and add its code as ``ID_Rede``.

    Labels match exactly and case-sensitively; anything else gets a null code.
    """
    if column not in df.columns:
        return df
    codes = {v: k for k, v in model.NETWORK_LABELS.items()}
    renamed = [df[c].alias("Rede") if c == column else df[c] for c in df.columns]
    return df.select(
        *renamed,
        F.try_element_at(_literal_map(codes), df[column]).cast("bigint").alias("ID_Rede"),
    )


def network_label_to_code_text(col: Column) -> Column:
    """A value that, trimmed, is exactly a network label becomes its code text.

    Other values are returned unchanged, so codes already given as numbers
    pass through.
    """
    codes = {v: str(k) for k, v in model.NETWORK_LABELS.items()}
    return F.coalesce(F.try_element_at(_literal_map(codes), strip_unicode(col)), col)


def decode_flags(df: DataFrame, flags: dict[str, dict[str, str]] = model.FLAG_LABELS) -> DataFrame:
    """Replace 0/1 flag codes by their labels in place; other values become null."""
    present = {c: m for c, m in flags.items() if c in df.columns}
    if not present:
        return df
    cols = [
        F.try_element_at(_literal_map(present[c]), df[c]).alias(c) if c in present else df[c]
        for c in df.columns
    ]
    return df.select(*cols)


def enrich_state(df: DataFrame, states: DataFrame, column: str = "sigla_uf") -> DataFrame:
    """Replace a state abbreviation by ``id_uf, UF, Nome_UF, regiao``.

    The match is exact; a miss gives nulls in all four columns.
    """
    if column not in df.columns:
        return df
    register = states.select(
        F.col("sigla").alias("__sigla"),
        F.col("id_uf").cast("bigint").alias("id_uf"),
        F.col("sigla").alias("UF"),
        F.col("nome").alias("Nome_UF"),
        F.col("regiao").alias("regiao"),
    )
    check_unique_keys(register, ["__sigla"], "uf")
    right = register
    joined = df.join(right, df[column] == right["__sigla"], "left")
    keep = [df[c] for c in df.columns if c != column]
    return joined.select(*keep, right["id_uf"], right["UF"], right["Nome_UF"], right["regiao"])


def municipality_register(municipios: DataFrame) -> DataFrame:
    """Municipality lookup keyed by the trimmed code, with name and state as given."""
    return municipios.select(
        strip_unicode("municipio_id").alias("__municipio_id"),
        F.col("Municipio"),
        F.col("UF"),
    )


def enrich_municipality(df: DataFrame, municipios: DataFrame, column: str = "id_municipio") -> DataFrame:
    """Add ``Municipio`` and ``UF`` from the register; the code column stays.

    The code is compared as trimmed text on both sides.  A code repeated in
    the register is an error.
    """
    if column not in df.columns:
        return df
    register = municipality_register(municipios)
    check_unique_keys(register, ["__municipio_id"], "municipio")
    right = register
    joined = df.join(right, strip_unicode(df[column].cast("string")) == right["__municipio_id"], "left")
    return joined.select(*[df[c] for c in df.columns], right["Municipio"], right["UF"])
