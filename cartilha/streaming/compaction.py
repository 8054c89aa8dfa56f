"""Merging the many small files that repeated drains leave in the event log.

The file sink that writes the log keeps its own record of files, and streams
may be reading them, so they stay where they are.  A compaction writes their
rows into a folder of fewer, larger files and then adds one file to a record:
the names of the small files that the folder stands for.  Readers take the
folder named last and the small files that no compaction has covered yet.

The record is written last and in one step.  A compaction that stops before
leaves a folder that nobody reads, and can simply be run again.  One
compaction runs at a time; ingestion may go on meanwhile.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha.plans.layout import Lakehouse
from cartilha.sources.tables import read_parquet_folder

FILE_BYTES = 128 << 20
RECORD_SCHEMA = T.StructType([T.StructField("compactacao", T.IntegerType()), T.StructField("pasta", T.StringType()), T.StructField("arquivo", T.StringType())])


def read_files(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """Parquet files given one by one, as one table."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*files)


def _files_of(spark: SparkSession, folder: str, schema: T.StructType) -> list[str]:
    """Committed data files of a folder; none if it doesn't exist."""
    try:
        return [unquote(f) for f in spark.read.schema(schema).parquet(folder).inputFiles()]
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _record_path(lake: Lakehouse) -> str:
    return f"{lake.merged_event_log}/_registro"


def _recorded(spark: SparkSession, lake: Lakehouse) -> tuple[int, str | None, set[str]]:
    """Number and folder of the last compaction, and the log files that compactions have covered."""
    rows = read_parquet_folder(spark, _record_path(lake), RECORD_SCHEMA).collect()
    last = max(rows, key=lambda r: r.compactacao, default=None)
    return (last.compactacao, last.pasta, {r.arquivo for r in rows}) if last else (0, None, set())


def _name(file: str) -> str:
    return file.rsplit("/", 1)[-1]


def live_files(spark: SparkSession, lake: Lakehouse, schema: T.StructType) -> list[str]:
    """The files that hold the compacted log; none if it was never compacted."""
    _, folder, covered = _recorded(spark, lake)
    if folder is None:
        return []
    return _files_of(spark, f"{lake.merged_event_log}/{folder}", schema) + [f for f in _files_of(spark, lake.event_log, schema) if _name(f) not in covered]


def compact(spark: SparkSession, lake: Lakehouse, schema: T.StructType, file_bytes: int = FILE_BYTES) -> int:
    """Merge the log's files into files of about ``file_bytes``; returns how many files readers now open.

    Rows and values stay as they are.  Nothing is written when merging would
    not reduce the number of files.
    """
    number, _, covered = _recorded(spark, lake)
    small = [f for f in _files_of(spark, lake.event_log, schema) if _name(f) not in covered]
    files = live_files(spark, lake, schema) or small
    if not files:
        return 0
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(files).agg(F.sum("length")).first()[0]
    parts = -(-stored // file_bytes)
    if parts >= len(files):
        return len(files)
    folder = f"{number + 1}-{uuid.uuid4().hex[:12]}"
    read_files(spark, files, schema).repartition(parts).write.parquet(f"{lake.merged_event_log}/{folder}")
    _publish(spark, lake, number + 1, folder, [_name(f) for f in small])
    return len(live_files(spark, lake, schema))


def _publish(spark: SparkSession, lake: Lakehouse, number: int, folder: str, covered: list[str]) -> None:
    """Add the compaction to the record as a single file, which appears as a whole or not at all."""
    rows = spark.createDataFrame([(number, folder, f) for f in covered or [""]], RECORD_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(_record_path(lake))
