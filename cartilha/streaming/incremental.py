"""Incremental maintenance of the municipal literacy fact.

Instead of rebuilding the fact from all of Silver, each micro-batch of new
event rows rewrites only the years of the Gold table that it touches:

1. the batch's rows are cleaned as Silver cleans them (trimmed, NaN as
   null, deduplicated);
2. rows already counted (batch students or earlier events) are removed with
   an anti-join against the counted-rows table.  That table is partitioned
   by year; only years between the batch's first and last are read, then
   restricted to the batch's (year, municipality) pairs.  Rows are compared by
   two hashes of 64 bits, so no whole counted row is shuffled;
3. the new rows are stored as lot ``batch_id + 1`` of the counted-rows
   table, and their counts per key as the same lot of the counts table;
4. the touched years of the fact are summed from the counts of all lots and
   replace these years' partitions; other years are left alone.

Every lot replaces itself, step 2 ignores the batch's own lot, and step 4
never reads the fact.  A micro-batch replayed after a crash at any point thus
leaves the same lots and the same fact: exactly once across restarts.  A full
Gold load replaces the table as a whole; call :func:`initialize` after it.  It
starts all lots afresh and counts what the event log holds by then, so that
micro-batches seen before or after it add nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartilha import model
from cartilha.operators.indicators import attach_target, fact_columns, rollup_counts, with_rates
from cartilha.plans import gold, silver
from cartilha.plans.layout import Lakehouse
from cartilha.plans.silver import PRINT
from cartilha.plans.silver import fingerprint as _fingerprint
from cartilha.sources.tables import write_table
from cartilha.streaming.handoff import stream_event_log
from cartilha.streaming.ingest import read_event_log, streamed_students

COUNTED = "linhas_contadas"
COUNTS = "contagens_municipio"
FACT = "fato_alfabetizacao_municipio"

COUNTED_SCHEMA = T.StructType([*model.ALUNOS_SCHEMA.fields, T.StructField("lote", T.IntegerType())])
_KEY_FIELDS = [T.StructField("ano", T.LongType()), T.StructField("id_municipio", T.StringType()), T.StructField("ID_Rede", T.LongType())]
_COUNT_FIELDS = [T.StructField(c, T.LongType()) for c in model.COUNT_COLUMNS]
COUNTS_SCHEMA = T.StructType([*_KEY_FIELDS, *_COUNT_FIELDS, T.StructField("lote", T.IntegerType())])
FACT_SCHEMA = T.StructType([*_KEY_FIELDS, *_COUNT_FIELDS, *(T.StructField(c, T.DoubleType()) for c in (*model.RATE_COLUMNS, "meta"))])


def _write_lot(lake: Lakehouse, table: str, rows: DataFrame, lot: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace one lot of a table; lot 0 replaces all lots."""
    if lot:
        write_table(rows, f"{lake.state(table)}/lote={lot}", partition_by=list(partition_by))
    else:
        writer = rows.withColumn("lote", F.lit(0)).write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("lote", *partition_by).parquet(lake.state(table))


def _counted_history(spark: SparkSession, lake: Lakehouse, cleaned: DataFrame, lot: int) -> DataFrame:
    """Fingerprints of other lots' counted rows in the (year, municipality) pairs of ``cleaned``."""
    span = cleaned.agg(F.min("ano").alias("first"), F.max("ano").alias("last")).first()
    rows = spark.read.schema(COUNTED_SCHEMA).parquet(lake.state(COUNTED)).where(F.col("lote") != lot)
    rows = rows.where(F.col("ano").between(span["first"], span["last"]) | F.col("ano").isNull())
    places = cleaned.select("ano", "id_municipio").distinct()
    same_place = rows["ano"].eqNullSafe(places["ano"]) & rows["id_municipio"].eqNullSafe(places["id_municipio"])
    return rows.join(places, same_place, "left_semi").select(*_fingerprint())


def _store_lot(spark: SparkSession, lake: Lakehouse, rows: DataFrame, lot: int, municipios: DataFrame) -> None:
    """Write a lot's new rows, then their counts per key of the fact."""
    _write_lot(lake, COUNTED, rows, lot, partition_by=("ano",))
    stored = spark.read.schema(COUNTED_SCHEMA).parquet(lake.state(COUNTED)).where(F.col("lote") == lot)
    enriched = silver.silver_enrich(stored.select(*model.STUDENT_COLUMNS), "alunos", municipios=municipios)
    _write_lot(lake, COUNTS, gold.municipal_counts(gold.base_aggregate(enriched)).drop("UF"), lot)


def _publish_years(spark: SparkSession, lake: Lakehouse, lot: int, targets: DataFrame) -> None:
    """Replace the fact's years that a lot touches by the sums over all lots."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(lake.state(COUNTS))
    years = counts.where(F.col("lote") == lot).select("ano").distinct()
    summed = rollup_counts(counts.join(years, "ano", "left_semi"), model.MUNICIPAL_GRAIN)
    fact = attach_target(with_rates(summed), targets, model.MUNICIPAL_GRAIN, "meta_municipio")
    writer = fact.select(*fact_columns(model.MUNICIPAL_GRAIN)).write.mode("overwrite").partitionBy("ano")
    # Lot 0 starts the table afresh; later lots leave the other years as they are.
    writer.option("partitionOverwriteMode", "dynamic" if lot else "static").parquet(lake.gold(FACT))


def initialize(
    spark: SparkSession, lake: Lakehouse, alunos: DataFrame, municipios: DataFrame, targets: DataFrame
) -> None:
    """Count the batch students and those streamed so far once, as lot 0, and publish their fact."""
    streamed = streamed_students(read_event_log(spark, lake))
    _store_lot(spark, lake, silver.silver_clean(silver.union_batch_stream(alunos, streamed)), 0, municipios)
    _publish_years(spark, lake, 0, targets)


def read_fact(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The current municipal fact."""
    return spark.read.schema(FACT_SCHEMA).parquet(lake.gold(FACT)).select(*fact_columns(model.MUNICIPAL_GRAIN))


def apply_batch(
    spark: SparkSession,
    lake: Lakehouse,
    streamed: DataFrame,
    batch_id: int,
    municipios: DataFrame,
    targets: DataFrame,
) -> None:
    """Count a micro-batch's new rows and bring the years they touch up to date."""
    lot = batch_id + 1
    cleaned = silver.silver_clean(silver.streamed_as_batch_rows(streamed)).persist()
    history = _counted_history(spark, lake, cleaned, lot)
    new = cleaned.select("*", *_fingerprint()).join(history, list(PRINT), "left_anti").drop(*PRINT)
    _store_lot(spark, lake, new, lot, municipios)
    cleaned.unpersist()
    _publish_years(spark, lake, lot, targets)


def start_incremental_refresh(
    spark: SparkSession, lake: Lakehouse, municipios: DataFrame, targets: DataFrame
) -> StreamingQuery:
    """Apply every new micro-batch of the event log to the fact, exactly once."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, lake, batch.select(*model.STUDENT_COLUMNS), batch_id, municipios, targets)

    return (
        stream_event_log(spark, lake)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", lake.checkpoint("fato_incremental"))
        .trigger(availableNow=True)
        .start()
    )
