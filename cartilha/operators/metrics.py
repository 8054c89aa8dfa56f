"""Run metrics: one row per stage and table, and the per-layer summary.

Durations and stored sizes are measured by the jobs; the derived figures
are Spark expressions so that a zero divisor yields null, never an error.
Sizes stay in bytes; rounding is left to whoever displays them.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha.functions.numeric import safe_ratio

STAGE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("execucao", T.StringType()),
        T.StructField("camada", T.StringType()),
        T.StructField("tabela", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("linhas_entrada", T.LongType()),
        T.StructField("linhas_saida", T.LongType()),
        T.StructField("colunas", T.IntegerType()),
        T.StructField("segundos", T.DoubleType()),
        T.StructField("bytes_antes", T.LongType()),
        T.StructField("bytes_depois", T.LongType()),
        T.StructField("erro", T.StringType()),
    ]
)

STAGE_COLUMNS = (
    "camada",
    "tabela",
    "linhas_entrada",
    "linhas_saida",
    "colunas",
    "segundos",
    "bytes_antes",
    "bytes_depois",
    "linhas_por_segundo",
    "variacao_pct",
)


def size_change_pct(before, after):
    """``100 * (after - before) / before``; null when ``before`` is zero."""
    return safe_ratio((F.col(after) - F.col(before)).cast("double") * F.lit(100.0), F.col(before))


def with_derived_metrics(stages: DataFrame) -> DataFrame:
    """Add throughput (rows written per second) and size change in percent."""
    return stages.withColumns(
        {
            "linhas_por_segundo": safe_ratio(F.col("linhas_saida"), F.col("segundos")),
            "variacao_pct": size_change_pct("bytes_antes", "bytes_depois"),
        }
    )


def stage_metrics_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Metrics rows (a handful per run, measured by the jobs) as a DataFrame."""
    return with_derived_metrics(spark.createDataFrame(rows, STAGE_ROW_SCHEMA))


def run_summary(stages: DataFrame, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
    """Per layer: successful tables, rows written, seconds, sizes and size change.

    Only tables with status 'ok' count.  A layer without a successful table
    gets zero tables and null sums.
    """
    ok = F.col("status") == F.lit("ok")

    def ok_sum(c: str, kind: str):
        return F.sum(F.when(ok, F.col(c))).cast(kind).alias(c)

    layer_list = stages.sparkSession.createDataFrame([(x,) for x in layers], "camada string")
    per_layer = stages.groupBy("camada").agg(
        F.count_if(ok).alias("tabelas"),
        ok_sum("linhas_saida", "bigint").alias("linhas"),
        ok_sum("segundos", "double"),
        ok_sum("bytes_antes", "bigint"),
        ok_sum("bytes_depois", "bigint"),
    )
    summary = layer_list.join(per_layer, "camada", "left").select(
        "camada",
        F.coalesce(F.col("tabelas"), F.lit(0)).cast("bigint").alias("tabelas"),
        "linhas",
        "segundos",
        "bytes_antes",
        "bytes_depois",
    )
    return summary.withColumn("variacao_pct", size_change_pct("bytes_antes", "bytes_depois"))


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(path: str) -> str:
    return re.sub(_SCHEME, "", path).rstrip("/")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path`` (0 when it does not exist)."""
    return stored_bytes_many(spark, [path])[path]


def stored_bytes_many(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Total size of the data files under each path, measured in one listing job.

    Only file lengths are read: the binary-file source skips file contents
    when the ``content`` column is not selected.  Hidden files (commit logs,
    checksums) are not counted.  A path that does not exist counts 0 bytes.
    """
    wanted = sorted({p for p in paths if p})
    sizes = {p: 0 for p in wanted}
    if not wanted:
        return sizes
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(wanted)
    except AnalysisException:
        if len(wanted) == 1:
            return sizes
        for p in wanted:
            sizes[p] = stored_bytes_many(spark, [p])[p]
        return sizes
    plain = files.select(F.regexp_replace("path", _SCHEME, "").alias("p"), "length")
    per_file_or_folder = plain.groupBy(
        F.when(F.col("p").isin(*[_strip_scheme(w) for w in wanted]), F.col("p"))
        .otherwise(F.regexp_extract("p", r"^(.*)/[^/]+$", 1))
        .alias("where"),
    ).agg(F.sum("length").alias("bytes"))
    totals = [(r["where"], int(r["bytes"])) for r in per_file_or_folder.collect()]
    for p in wanted:
        root = _strip_scheme(p)
        sizes[p] = sum(b for w, b in totals if w == root or w.startswith(root + "/"))
    return sizes
