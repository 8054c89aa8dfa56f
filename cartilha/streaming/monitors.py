"""Streaming monitors over the event inbox, and per-drain metrics.

Each monitor is a Structured Streaming aggregation whose state (bounded by
years x municipalities x networks, or by days) lives in the checkpoint, so
it survives restarts.  After every micro-batch the complete result replaces
the monitor table, which keeps the write idempotent when a micro-batch is
replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha import model
from cartilha.functions.json_fields import accept_repeated_keys, json_document_status
from cartilha.operators.lookups import network_label_to_code_text
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import EVENT_STATUS_OK, keep_valid, parse_event_records
from cartilha.sources.tables import read_parquet_folder, write_table

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.LongType()),
        T.StructField("id_municipio", T.StringType()),
        T.StructField("rede", T.StringType()),
        T.StructField("eventos", T.LongType()),
        T.StructField("presentes", T.LongType()),
        T.StructField("alfabetizados", T.LongType()),
    ]
)
ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("dia", T.DateType()),
        T.StructField("arquivos", T.LongType()),
        T.StructField("validos", T.LongType()),
        T.StructField("invalidos", T.LongType()),
    ]
)
LATE_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.LongType()),
        T.StructField("eventos", T.LongType()),
        T.StructField("primeira_chegada", T.TimestampType()),
        T.StructField("ultima_chegada", T.TimestampType()),
    ]
)


def utc_day(ts: Column | str) -> Column:
    """Calendar day in UTC, computed from epoch seconds (no session time zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_day(ts))


def _valid_rows(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    parsed = parse_event_records(records, keep=keep)
    return keep_valid(parsed, (*keep, *model.STUDENT_COLUMNS))


def event_counts(records: DataFrame) -> DataFrame:
    """Valid events per (year, municipality, network code); nulls form groups."""
    valid = _valid_rows(records, ("arquivo",))
    keyed = valid.withColumn("rede", network_label_to_code_text(F.col("rede")))
    return keyed.groupBy("ano", "id_municipio", "rede").agg(
        F.count(F.lit(1)).alias("eventos"),
        F.count_if(F.col("presenca") == F.lit("1")).alias("presentes"),
        F.count_if(F.col("alfabetizado") == F.lit("1")).alias("alfabetizados"),
    )


def arrivals_by_day(records: DataFrame) -> DataFrame:
    """Files per UTC arrival day, split by whether they can be ingested."""
    accept_repeated_keys(records)
    ok = json_document_status("conteudo") == F.lit(EVENT_STATUS_OK)
    return records.groupBy(utc_day("chegada").alias("dia")).agg(
        F.count(F.lit(1)).alias("arquivos"),
        F.count_if(ok).alias("validos"),
        F.count_if(~ok).alias("invalidos"),
    )


def late_events(records: DataFrame) -> DataFrame:
    """Valid events whose year is before their UTC arrival year, per year."""
    valid = _valid_rows(records, ("arquivo", "chegada"))
    late = valid.where(F.col("ano").isNotNull() & (F.col("ano") < utc_year("chegada")))
    return late.groupBy("ano").agg(
        F.count(F.lit(1)).alias("eventos"),
        F.min("chegada").alias("primeira_chegada"),
        F.max("chegada").alias("ultima_chegada"),
    )


def duplicate_files(records: DataFrame) -> DataFrame:
    """Texts held by two or more files: first file (by arrival, then name) and span.

    Files are grouped by the SHA-256 digest and length of their exact bytes
    rather than by the text itself, so the shuffle carries 32 bytes per file
    instead of whole documents; a map-side partial aggregate keeps one
    running (first file, count, span) per text and partition.
    """
    keyed = records.select(
        F.sha2("conteudo", 256).alias("digest"),
        F.octet_length("conteudo").alias("bytes"),
        "arquivo",
        "chegada",
    )
    groups = keyed.groupBy("digest", "bytes").agg(
        F.min_by("arquivo", F.struct("chegada", "arquivo")).alias("primeiro_arquivo"),
        F.count(F.lit(1)).alias("arquivos"),
        F.min("chegada").alias("primeira_chegada"),
        F.max("chegada").alias("ultima_chegada"),
    )
    return groups.where(F.col("arquivos") >= 2).drop("digest", "bytes")


def repaired_files(inbox: DataFrame, resent: DataFrame) -> DataFrame:
    """Quarantined files of ``inbox`` with the earliest valid file sent in their place, and the delay.

    A resent file names the one it replaces in ``arquivo_original``.  It is a
    repair if its text is valid, its name is another and it arrived later;
    of several with the same arrival the smallest name counts.  Only names and
    arrivals are joined, never texts.
    """
    accept_repeated_keys(inbox)
    ok = json_document_status("conteudo") == F.lit(EVENT_STATUS_OK)
    bad = inbox.where(~ok).select("arquivo", "chegada")
    sent = resent.where(ok & F.col("arquivo_original").isNotNull())
    repairs = sent.select("arquivo_original", F.col("arquivo").alias("arquivo_reenvio"), F.col("chegada").alias("chegada_reenvio"))
    later = (F.col("arquivo") == F.col("arquivo_original")) & (F.col("arquivo_reenvio") != F.col("arquivo")) & (F.col("chegada_reenvio") > F.col("chegada"))
    first = bad.join(repairs, later).groupBy("arquivo", "chegada").agg(F.min(F.struct("chegada_reenvio", "arquivo_reenvio")).alias("reenvio"))
    delay = F.unix_micros("reenvio.chegada_reenvio") - F.unix_micros("chegada")
    return first.select("arquivo", "chegada", "reenvio.arquivo_reenvio", "reenvio.chegada_reenvio", (delay / F.lit(1_000_000)).alias("atraso_segundos"))


def run_complete_mode(agg: DataFrame, lake: Lakehouse, name: str) -> None:
    """Drain the source once, publishing the full aggregate after each micro-batch."""
    target = lake.state(name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, target)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", lake.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_literacy_counts(spark: SparkSession, records: DataFrame, lake: Lakehouse) -> DataFrame:
    run_complete_mode(event_counts(records), lake, "contagem_eventos")
    return read_parquet_folder(spark, lake.state("contagem_eventos"), COUNTS_SCHEMA)


def run_arrivals_by_day(spark: SparkSession, records: DataFrame, lake: Lakehouse) -> DataFrame:
    run_complete_mode(arrivals_by_day(records), lake, "chegadas_por_dia")
    return read_parquet_folder(spark, lake.state("chegadas_por_dia"), ARRIVALS_SCHEMA)


def run_late_events(spark: SparkSession, records: DataFrame, lake: Lakehouse) -> DataFrame:
    run_complete_mode(late_events(records), lake, "eventos_atrasados")
    return read_parquet_folder(spark, lake.state("eventos_atrasados"), LATE_SCHEMA)


def drain_metrics(log: DataFrame, drains: DataFrame) -> DataFrame:
    """Per micro-batch of the ingestion: files, valid rows, quarantined files, seconds.

    File and row counts come from the event log, grouped by the micro-batch
    timestamp every row carries.  Seconds come from the streaming progress
    recorded after each drain: a micro-batch's timestamp is taken while its
    trigger runs, so it belongs to the last start before it.  A drain that was
    stopped records no progress: number and seconds of its micro-batches are null.
    """
    per_batch = log.groupBy("ingerido_em").agg(
        F.count(F.lit(1)).alias("arquivos"),
        F.count_if(F.col("status") == F.lit(EVENT_STATUS_OK)).alias("linhas"),
        F.count_if(F.col("status") != F.lit(EVENT_STATUS_OK)).alias("quarentena"),
    )
    # In time order every group of files follows the start of its own micro-batch.
    # The window sorts one row per micro-batch and one per start, not files.
    starts = drains.select(F.col("inicio").alias("quando"), F.lit(0).alias("tipo"), F.struct("lote", "segundos", "inicio").alias("lote_"))
    events = per_batch.select(F.col("ingerido_em").alias("quando"), F.lit(1).alias("tipo"), "arquivos", "linhas", "quarentena")
    ordered = Window.orderBy("quando", "tipo").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = starts.unionByName(events, allowMissingColumns=True).withColumn("lote_", F.last("lote_", ignorenulls=True).over(ordered))
    own = F.unix_micros("quando") <= F.unix_micros("lote_.inicio") + F.col("lote_.segundos") * 1_000_000
    return matched.where("tipo = 1").select(
        F.when(own, F.col("lote_.lote")).alias("lote"), F.col("quando").alias("ingerido_em"), "arquivos", "linhas", "quarentena",
        F.when(own, F.col("lote_.segundos")).alias("segundos"),
    )
