"""Decoding driven by code lists that are supplied as data.

A code list is a CSV file with the columns ``codigo`` and ``rotulo``.  A new
code needs a new line there and no change of code.  Every list is checked
before it is joined: a code that repeats, or a network label that does, would
multiply or mix up students.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha import model
from cartilha.functions.text import strip_unicode
from cartilha.operators.lookups import check_unique_keys, lookup_enrich
from cartilha.sources.tables import read_csv_mapping

CODE_LIST_SCHEMA = T.StructType([T.StructField("codigo", T.StringType()), T.StructField("rotulo", T.StringType())])
NETWORK = "rede"


@dataclass(frozen=True)
class CodeLists:
    """Codes and labels of the network and of each flag column, all as exact text."""

    network: DataFrame
    flags: dict[str, DataFrame]

    def check(self) -> None:
        """Fail on a code that repeats within its list and on a repeated network label."""
        for name, codes in {NETWORK: self.network, **self.flags}.items():
            check_unique_keys(codes, ["codigo"], name)
        check_unique_keys(self.network, ["rotulo"], NETWORK)


def code_list_path(folder: str, column: str) -> str:
    return f"{folder.rstrip('/')}/{column}.csv"


def read_code_lists(spark: SparkSession, folder: str) -> CodeLists:
    """The lists ``rede.csv``, ``presenca.csv``, ``alfabetizado.csv`` and ``preenchimento_caderno.csv`` of a folder, checked."""
    lists = {column: read_csv_mapping(spark, code_list_path(folder, column), CODE_LIST_SCHEMA) for column in (NETWORK, *model.FLAG_LABELS)}
    found = CodeLists(lists.pop(NETWORK), lists)
    found.check()
    return found


def network_labels_to_codes(df: DataFrame, lists: CodeLists) -> DataFrame:
    """Replace network values that, trimmed, are a listed label by its code; others stay as they are."""
    codes = lists.network.select(F.col("rotulo").alias("__rotulo"), F.col("codigo").alias("__codigo"))
    keyed = df.withColumn("__rede", strip_unicode(NETWORK))
    found = lookup_enrich(keyed, codes, ["__rede"], ["__rotulo"], NETWORK)
    return found.withColumn(NETWORK, F.coalesce("__codigo", NETWORK)).select(*df.columns)


def decode_listed(df: DataFrame, lists: CodeLists) -> DataFrame:
    """Flag codes become their labels in place; the network code becomes ``ID_Rede`` and ``Rede``.

    A value missing from its list gives null, for the network in both columns.
    """
    rest = [c for c in df.columns if c != NETWORK]
    for column, codes in lists.flags.items():
        df = lookup_enrich(df, codes.withColumnRenamed("rotulo", f"__{column}"), [column], ["codigo"], column)
    networks = lists.network.select("codigo", F.col("codigo").try_cast("bigint").alias("ID_Rede"), F.col("rotulo").alias("Rede"))
    df = lookup_enrich(df, networks, [NETWORK], ["codigo"], NETWORK, drop_columns=[NETWORK])
    return df.select(*[F.col(f"__{c}").alias(c) if c in lists.flags else F.col(c) for c in rest], "ID_Rede", "Rede")
