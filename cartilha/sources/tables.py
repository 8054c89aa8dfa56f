"""Table sources and sinks: source scans, previews, CSV lookups and Parquet layers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Values come back as they were written: outer white space stays, and an empty
# text differs from null.
CSV_VALUES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}


def table_path(root: str, name: str) -> str:
    """Location of a source table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole source table with any Spark data source.

    With a declared schema, the reader checks names and types instead of
    inferring them, and returns the columns in the declared order.  Filters and
    projections applied afterwards are pushed into the scan by the optimizer.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None, spread: bool = False
) -> DataFrame:
    """Read the source table ``name`` from a folder of ``<name>.parquet`` tables.

    ``spread`` applies :func:`spread_thin_scan`, for large tables whose rows
    feed CPU-heavy per-row work (parsing, trimming, wide aggregates).
    """
    df = read_source(spark, table_path(root, name), schema)
    return spread_thin_scan(df) if spread else df


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan has too few splits.

    Parquet splits at row-group boundaries, so a table written as a few large
    row groups scans in a few tasks and leaves most cores idle for the
    per-row work fused into the scan.  Only then are rows spread, at the
    price of one shuffle of the raw rows; a scan that already has at least
    half as many splits as the cluster has cores is returned unchanged, so
    on a large, well-split table this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def preview_rows(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows of ``df``, any of them; ``n = 0`` keeps the schema only."""
    if n < 0:
        raise ValueError("the row cap must be zero or positive")
    return df.limit(n)


def read_parquet_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every Parquet file of a folder as one table.

    Micro-batch files written over time may carry a subset of the columns, so
    schemas are merged.  A missing or empty folder is not an error: it yields
    an empty table with the declared schema.
    """
    try:
        df = spark.read.schema(schema).option("mergeSchema", "true").parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.name for f in schema.fields])


def read_csv_mapping(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lookup table stored as UTF-8 CSV with a header line.

    Quoted fields may hold commas and accents; the declared schema gives the
    column types, so no inference pass is made over the file.  A malformed
    line fails the read instead of turning into nulls.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .options(**CSV_VALUES)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv_mapping(df: DataFrame, path: str) -> None:
    """Write a small lookup table as one UTF-8 CSV file with a header line."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .options(**CSV_VALUES)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing any earlier version.

    The folder is created when missing.  Spark's commit protocol only moves
    the new files into place once every task succeeded, so a failed write
    never leaves a half-written table next to the old one's files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
