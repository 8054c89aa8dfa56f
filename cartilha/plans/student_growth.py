"""Silver students extended by what was streamed since they were written.

When an event log grows from run to run, most students in Silver stay as they
are.  Only rows of new files that the table doesn't hold yet are added.  As in
a rebuild, rows are compared as cleaned and before they are decoded: their
fingerprints are held against those of the Bronze rows that are in the table
already, of the same years and municipalities.

A record names the files that the table and its batch inputs had, and how far
the event log was taken in.  An addition that was interrupted, or another job
that wrote one of these tables, leaves other files than the record names.  Then
the table has to be rebuilt.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha import model
from cartilha.operators.cleaning import clean_values
from cartilha.plans import silver
from cartilha.plans.layout import Lakehouse
from cartilha.sources.tables import read_parquet_folder

RECORD = "alunos_silver"
RECORD_SCHEMA = T.StructType([T.StructField("arquivos", T.StringType()), T.StructField("ate", T.LongType()), T.StructField("registros", T.LongType())])


def ingested() -> Column:
    """When a log record was taken in, in microseconds; the same for all records of a micro-batch."""
    return F.unix_micros("ingerido_em")


def _files(spark: SparkSession, lake: Lakehouse) -> str:
    """A digest of the file names of Silver students and their batch inputs; every write makes new names."""
    folders = lake.bronze("alunos"), lake.bronze("municipio"), lake.silver("alunos")
    names = sorted(f for folder in folders for f in read_parquet_folder(spark, folder, model.ALUNOS_SCHEMA).inputFiles())
    return sha256("\n".join(names).encode()).hexdigest()


def record(spark: SparkSession, lake: Lakehouse, events: DataFrame) -> None:
    """Note that Silver students hold the whole Bronze batch and all of ``events``, the log."""
    reached = events.agg(F.coalesce(F.max(ingested()), F.lit(0)), F.count("*")).first()
    spark.createDataFrame([(_files(spark, lake), *reached)], RECORD_SCHEMA).write.mode("append").parquet(lake.state(RECORD))


def held_until(spark: SparkSession, lake: Lakehouse, events: DataFrame) -> int | None:
    """The time up to which Silver students hold the log; None if they have to be rebuilt."""
    records = read_parquet_folder(spark, lake.state(RECORD), RECORD_SCHEMA)
    last = records.where(F.col("arquivos") == _files(spark, lake)).orderBy(F.desc("registros")).first()
    if last is None or events.where(ingested() <= last.ate).count() != last.registros:
        return None
    return last.ate


def new_students(batch: DataFrame, held: DataFrame, arrived: DataFrame, municipios: DataFrame) -> DataFrame:
    """Silver rows of the ``arrived`` students that neither ``batch`` nor the streamed students in ``held`` have."""
    rows = silver.streamed_as_batch_rows(arrived)
    places = clean_values(rows).select("ano", "id_municipio").distinct()
    earlier = clean_values(silver.union_batch_stream(batch, held))
    same_place = earlier["ano"].eqNullSafe(places["ano"]) & earlier["id_municipio"].eqNullSafe(places["id_municipio"])
    prints = earlier.join(F.broadcast(places), same_place, "left_semi").select(*silver.fingerprint())
    new = silver.silver_clean(rows).select("*", *silver.fingerprint()).join(prints, list(silver.PRINT), "left_anti")
    return silver.silver_enrich(new.drop(*silver.PRINT), "alunos", municipios=municipios)
