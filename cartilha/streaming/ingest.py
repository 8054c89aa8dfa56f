"""Exactly-once ingestion of student event files into Bronze.

One Structured Streaming query reads the inbox, parses every file once and
appends one row per file to an append-only *event log* through Spark's file
sink.  The sink's commit log makes each micro-batch visible exactly once,
even when a drain is stopped and restarted, and the source checkpoint makes
a restart skip files already consumed.  From the log:

* the Bronze stream table is the rows with status 'ok' (one per valid file);
* the quarantine is every other row: file name, arrival and the reason.

Each row carries ``ingerido_em``, the micro-batch timestamp, which is the
same for every file of one drain and is stored in the offset log, so a
replayed micro-batch gets the same value.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartilha import model
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import EVENT_STATUS_OK, parse_event_records
from cartilha.sources.tables import read_parquet_folder
from cartilha.streaming.compaction import live_files, read_files

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("chegada", T.TimestampType()),
        *model.ALUNOS_SCHEMA.fields,
        T.StructField("status", T.StringType()),
        T.StructField("ingerido_em", T.TimestampType()),
    ]
)

DRAIN_SCHEMA = T.StructType(
    [
        T.StructField("lote", T.LongType()),
        T.StructField("inicio", T.TimestampType()),
        T.StructField("arquivos", T.LongType()),
        T.StructField("segundos", T.DoubleType()),
    ]
)


def event_log_rows(records: DataFrame) -> DataFrame:
    """Parsed log rows for a (streaming or batch) frame of file records."""
    parsed = parse_event_records(records, keep=("arquivo", "chegada"))
    return parsed.withColumn("ingerido_em", F.current_timestamp())


def start_ingest(
    records: DataFrame, lake: Lakehouse, query_name: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start draining ``records`` (a streaming frame) into the event log.

    The ``availableNow`` trigger processes every file present at start (in
    as many micro-batches as the source's rate limit asks for) and stops;
    otherwise the query keeps polling the inbox until it is stopped.
    """
    writer = (
        event_log_rows(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", lake.checkpoint("ingestao"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(lake.event_log)


# Far less than the time in which a query can finish the 100 micro-batches that Spark remembers.
PROGRESS_SECONDS = 1


@dataclass
class DrainReport:
    batches: list[dict]
    seconds: float


def drain(records: DataFrame, lake: Lakehouse) -> DrainReport:
    """Run one drain to completion and return the per-micro-batch progress."""
    started = time.perf_counter()
    query = start_ingest(records, lake)
    progress = {}
    done = False
    while not done:  # Spark keeps the last updates only, so they are read while the drain runs
        done = query.awaitTermination(PROGRESS_SECONDS)
        progress.update((p["batchId"], p) for p in query.recentProgress if p.get("numInputRows", 0) > 0)
    elapsed = time.perf_counter() - started
    batches = [
        {
            "lote": int(p["batchId"]),
            "inicio": datetime.fromisoformat(p["timestamp"].replace("Z", "+00:00")),
            "arquivos": int(p["numInputRows"]),
            "segundos": float(p["durationMs"].get("triggerExecution", 0)) / 1000.0,
        }
        for p in progress.values()
    ]
    return DrainReport(batches, elapsed)


def record_drains(spark: SparkSession, lake: Lakehouse, report: DrainReport) -> None:
    """Append the drain's micro-batch progress (a few rows) to its monitor table."""
    if report.batches:
        spark.createDataFrame(report.batches, DRAIN_SCHEMA).write.mode("append").parquet(lake.state("drenagens"))


def read_drains(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return read_parquet_folder(spark, lake.state("drenagens"), DRAIN_SCHEMA)


def read_event_log(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Every committed log row; an empty frame before the first drain.

    Once the log was compacted, merged files stand for the small ones they hold.
    """
    files = live_files(spark, lake, EVENT_LOG_SCHEMA)
    return read_files(spark, files, EVENT_LOG_SCHEMA) if files else read_parquet_folder(spark, lake.event_log, EVENT_LOG_SCHEMA)


def streamed_students(log: DataFrame) -> DataFrame:
    """The Bronze stream table: one row per valid file, with its name."""
    return log.where(F.col("status") == F.lit(EVENT_STATUS_OK)).select("arquivo", *model.STUDENT_COLUMNS)


def quarantined_files(log: DataFrame) -> DataFrame:
    """Files that could not be ingested, with their arrival and reason."""
    return log.where(F.col("status") != F.lit(EVENT_STATUS_OK)).select("arquivo", "chegada", "status")
