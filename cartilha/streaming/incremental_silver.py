"""Silver students kept up to date by adding each wave's new rows to the years they belong to.

The table is kept as lots: lot 0 holds the batch students, every wave adds one.
Each lot is partitioned by year, so stored data of other years, and of earlier
lots, is never written again.  With its decoded values every row carries a
fingerprint of its cleaned ones.  A wave's rows are compared with the
fingerprints of its years alone, so a whole row is read only to be used.

A lot replaces itself and is never compared with itself: a wave that was
interrupted, or runs again, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartilha import model
from cartilha.plans import silver
from cartilha.plans.layout import Lakehouse
from cartilha.sources.tables import write_table
from cartilha.streaming.handoff import stream_event_log

PRINT = "impressao"
SILVER_COLUMNS = (*(c for c in model.STUDENT_COLUMNS if c != "rede"), "ID_Rede", "Rede", "Municipio", "UF")
LOTS_SCHEMA = T.StructType(
    [
        *(T.StructField(f.name, f.dataType) for f in model.ALUNOS_SCHEMA.fields if f.name != "rede"),
        T.StructField("ID_Rede", T.LongType()),
        *(T.StructField(c, T.StringType()) for c in ("Rede", "Municipio", "UF", PRINT)),
        T.StructField("lote", T.IntegerType()),
    ]
)


def _fingerprint() -> Column:
    """A digest of the cleaned row in which null differs from every text, and values can't run together."""
    values = [F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in model.ALUNOS_SCHEMA.fields]
    texts = [v.cast("string") for v in values]
    return F.md5(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _lots(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return spark.read.schema(LOTS_SCHEMA).parquet(lake.silver_lots)


def read_students(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The current Silver students."""
    return _lots(spark, lake).select(*SILVER_COLUMNS)


def _store(lake: Lakehouse, cleaned: DataFrame, lot: int, municipios: DataFrame) -> None:
    students = silver.silver_enrich(cleaned, "alunos", municipios=municipios)
    write_table(students.select(*SILVER_COLUMNS, PRINT), f"{lake.silver_lots}/lote={lot}", partition_by=["ano"])


def initialize(lake: Lakehouse, alunos: DataFrame, municipios: DataFrame) -> None:
    """Start the table with the batch students, before the first wave."""
    cleaned = silver.silver_clean(silver.union_batch_stream(alunos, alunos.limit(0)))
    _store(lake, cleaned.withColumn(PRINT, _fingerprint()), 0, municipios)


def add_wave(spark: SparkSession, lake: Lakehouse, streamed: DataFrame, wave: int, municipios: DataFrame) -> None:
    """Add the rows of wave 1, 2, ... that Silver doesn't hold yet."""
    cleaned = silver.silver_clean(silver.streamed_as_batch_rows(streamed)).withColumn(PRINT, _fingerprint())
    span = cleaned.agg(F.min("ano").alias("first"), F.max("ano").alias("last")).first()
    years = F.col("ano").isNull() | F.col("ano").between(span["first"], span["last"])
    held = _lots(spark, lake).where((F.col("lote") != wave) & years).select(PRINT)
    _store(lake, cleaned.join(held, PRINT, "left_anti"), wave, municipios)


def growth(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Silver rows before and after each wave, for the years in which it added any."""
    counts = _lots(spark, lake).groupBy("lote", "ano").agg(F.count("*").alias("n"))
    earlier = counts.select(F.col("lote").alias("outro"), F.col("ano").alias("ano_"), F.col("n").alias("antes"))
    same = F.col("ano").eqNullSafe(F.col("ano_")) & (F.col("outro") < F.col("lote"))
    before = counts.where("lote > 0").join(earlier, same, "left").groupBy("lote", "ano", "n").agg(F.coalesce(F.sum("antes"), F.lit(0)).alias("linhas_antes"))
    return before.select(F.col("lote").alias("onda"), "ano", "linhas_antes", (F.col("linhas_antes") + F.col("n")).alias("linhas_depois"))


def start_incremental_silver(spark: SparkSession, lake: Lakehouse, municipios: DataFrame) -> StreamingQuery:
    """Add every new micro-batch of the event log to Silver, exactly once."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_wave(spark, lake, batch.select(*model.STUDENT_COLUMNS), batch_id + 1, municipios)

    stream = stream_event_log(spark, lake).writeStream.foreachBatch(on_batch)
    return stream.option("checkpointLocation", lake.checkpoint("silver_incremental")).trigger(availableNow=True).start()
