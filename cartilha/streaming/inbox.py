"""Inbox folders of raw event files, with every file accounted for.

Spark's file source keeps the name of every file on the driver, which limits
an inbox to as many as fit there, and it delivers no row for a file without a
byte.  Here tasks list the inbox and pack its new files, empty ones included,
as records into a landing table of a few files.  The ingestion drains that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha import model
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import EVENT_STATUS_OK, list_event_files, read_listed_files, stream_event_records
from cartilha.sources.tables import read_parquet_folder
from cartilha.streaming.ingest import drain, quarantined_files, read_event_log, record_drains


def pack_new_files(spark: SparkSession, folder: str, lake: Lakehouse, glob: str = "*.json") -> None:
    """Append the files of ``folder`` that are neither packed nor in the event log to the landing table.

    What an interrupted run has packed is skipped by the next one.
    """
    packed = read_parquet_folder(spark, lake.packed_files, model.EVENT_RECORD_SCHEMA).select("arquivo")
    known = packed.union(read_event_log(spark, lake).select("arquivo"))
    new = list_event_files(spark, folder, glob).join(known, "arquivo", "left_anti")
    spread = new.repartition(spark.sparkContext.defaultParallelism)  # few bytes of names stand for many files to open
    read_listed_files(spread, folder).write.mode("append").parquet(lake.packed_files)


def drain_folder(spark: SparkSession, folder: str, lake: Lakehouse, glob: str = "*.json", max_files_per_trigger: int | None = None) -> None:
    """Take in the files of ``folder`` and its subfolders that no earlier drain did.

    A drain that stops halfway can be repeated.  ``max_files_per_trigger``
    limits the landing table's files in one micro-batch.
    """
    pack_new_files(spark, folder, lake, glob)
    record_drains(spark, lake, drain(stream_event_records(spark, lake.packed_files, max_files_per_trigger), lake))


def read_quarantine(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Files that could not be ingested, empty ones included, with arrival and reason."""
    return quarantined_files(read_event_log(spark, lake))


def account_for_files(spark: SparkSession, folder: str, lake: Lakehouse, glob: str = "*.json") -> DataFrame:
    """Where each file of the inbox went, with its size: ``bronze`` or ``quarentena``."""
    place = F.when(F.col("status") == EVENT_STATUS_OK, F.lit("bronze")).otherwise(F.lit("quarentena"))
    places = read_event_log(spark, lake).select("arquivo", place.alias("destino"))
    sized = places.join(list_event_files(spark, folder, glob).select("arquivo", "bytes"), "arquivo", "left")
    return sized.select("arquivo", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"), "destino")
