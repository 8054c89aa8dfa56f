"""A profile of the streamed students that grows with every micro-batch.

Each micro-batch of the event log is reduced to one small record per arrival
day and column: rows, nulls and a sketch of the distinct values.  Records of
different micro-batches add up, so the profile of any day comes from records
alone and stored students are never read again.  A micro-batch that is
replayed after a failure replaces its own records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartilha import model
from cartilha.plans.layout import Lakehouse
from cartilha.sources.tables import read_parquet_folder, write_table
from cartilha.streaming.handoff import stream_event_log
from cartilha.streaming.monitors import utc_day

PROFILED_COLUMNS = ("arquivo", *model.STUDENT_COLUMNS)
SKETCH_BITS = 14  # a sketch takes 16 KiB at most; its standard error is 0.8 %
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("dia", T.DateType()),
        T.StructField("coluna", T.StringType()),
        T.StructField("linhas", T.LongType()),
        T.StructField("nulos", T.LongType()),
        T.StructField("valores", T.BinaryType()),
    ]
)


def _column_record(column: str) -> Column:
    # Values are hashed first, because a sketch takes no fractions and skips empty texts.
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.struct(
        F.lit(column).alias("coluna"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col(column).isNull()).alias("nulos"),
        F.hll_sketch_agg(value, SKETCH_BITS).alias("valores"),
    )


def daily_records(students: DataFrame) -> DataFrame:
    """One record per UTC arrival day and column of streamed students with their ``chegada``."""
    days = students.groupBy(utc_day("chegada").alias("dia")).agg(F.array(*[_column_record(c) for c in PROFILED_COLUMNS]).alias("colunas"))
    return days.select("dia", F.inline("colunas"))


def start_profile_update(spark: SparkSession, lake: Lakehouse) -> StreamingQuery:
    """Add the event log's new rows to the stored profile, each exactly once."""

    def add(batch: DataFrame, batch_id: int) -> None:
        write_table(daily_records(batch), f"{lake.state('perfil')}/lote={batch_id}")

    stream = stream_event_log(spark, lake).writeStream.foreachBatch(add)
    return stream.option("checkpointLocation", lake.checkpoint("perfil")).trigger(availableNow=True).start()


def read_profile(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Per arrival day and column: rows, nulls and about how many distinct values had arrived by its end.

    Null is not a value.  Rows without an arrival time come before every day,
    under a null day.
    """
    records = read_parquet_folder(spark, lake.state("perfil"), RECORD_SCHEMA)
    days = records.groupBy("dia", "coluna").agg(F.sum("linhas").alias("linhas"), F.sum("nulos").alias("nulos"), F.hll_union_agg("valores").alias("valores"))
    so_far = Window.partitionBy("coluna").orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "dia",
        "coluna",
        F.sum("linhas").over(so_far).alias("linhas"),
        F.sum("nulos").over(so_far).alias("nulos"),
        F.hll_sketch_estimate(F.hll_union_agg("valores").over(so_far)).alias("distintos_aprox"),
    )
