"""Silver refresh driven by new rows in the Bronze event log.

A checkpointed stream over the event log (the file sink's commit log makes
only complete micro-batches visible) triggers a Silver student refresh for
each micro-batch of new valid rows.  The refresh rebuilds Silver students
from Bronze batch plus every committed event row, so it is idempotent; the
stream commits its offsets only after ``foreachBatch`` returns, i.e. after
Silver is written.  A crash in between replays the micro-batch, which
rewrites the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.plans import jobs
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import EVENT_STATUS_OK
from cartilha.streaming.ingest import EVENT_LOG_SCHEMA


def stream_event_log(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """New valid rows of the event log, as a stream."""
    log = spark.readStream.schema(EVENT_LOG_SCHEMA).parquet(lake.event_log)
    return log.where(F.col("status") == F.lit(EVENT_STATUS_OK))


def start_silver_handoff(spark: SparkSession, lake: Lakehouse) -> StreamingQuery:
    """Refresh Silver students once per micro-batch of new streamed rows."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        log = jobs.RunLog()
        outcome = jobs.silver_load(spark, lake, log, tables=("alunos",))[0]
        if outcome.status != jobs.OK:
            raise RuntimeError(f"Silver refresh failed for micro-batch {batch_id}: {outcome.erro}")
        jobs.save_metrics(spark, lake, log)

    return (
        stream_event_log(spark, lake)
        .writeStream.foreachBatch(refresh)
        .option("checkpointLocation", lake.checkpoint("silver_handoff"))
        .trigger(availableNow=True)
        .start()
    )


def run_silver_handoff(spark: SparkSession, lake: Lakehouse) -> None:
    start_silver_handoff(spark, lake).awaitTermination()
