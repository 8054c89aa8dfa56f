"""Alerts on event files that repeat a text sent shortly before.

Each micro-batch is compared with the last file of every text that arrived
lately, as the micro-batch before it left them.  That memory survives restarts;
a text is given up once no file that can still come would be near enough.
Texts are compared by their SHA-256 digest, so neither the shuffle nor the
memory holds documents.

Two copies of the memory take turns: a micro-batch reads one and replaces the
other.  If it is interrupted and runs again, it finds what it found the first
time, and stores the same alerts in place of the earlier ones.

Micro-batches must follow one another by arrival, as those of an inbox do;
inside one, files may come in any order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartilha.functions.json_fields import accept_repeated_keys, json_document_status
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import EVENT_STATUS_OK
from cartilha.sources.tables import read_parquet_folder, write_table

REPEAT_WITHIN = timedelta(days=7)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("chegada", T.TimestampType()),
        T.StructField("arquivo_anterior", T.StringType()),
        T.StructField("chegada_anterior", T.TimestampType()),
    ]
)
# ultimo: the last file of its text so far; repetido: a new file near the one before it.
COMPARED_SCHEMA = T.StructType([T.StructField("texto", T.StringType()), *ALERT_SCHEMA.fields, T.StructField("ultimo", T.BooleanType()), T.StructField("repetido", T.BooleanType())])


def valid_texts(records: DataFrame) -> DataFrame:
    """Digest, name and arrival of the valid files; those without an arrival time are left out."""
    accept_repeated_keys(records)
    valid = records.where((json_document_status("conteudo") == F.lit(EVENT_STATUS_OK)) & F.col("chegada").isNotNull())
    return valid.select(F.sha2("conteudo", 256).alias("texto"), "arquivo", "chegada")


def compare_files(files: DataFrame, remembered: DataFrame, within: timedelta = REPEAT_WITHIN) -> DataFrame:
    """New and remembered files that matter from now on: repeated ones, and the last of each text.

    Files follow one another by arrival, then name.
    """
    both = files.withColumn("novo", F.lit(True)).unionByName(remembered.withColumn("novo", F.lit(False)))
    order = Window.partitionBy("texto").orderBy("chegada", "arquivo")
    linked = both.select(
        "*",
        F.lag("arquivo").over(order).alias("arquivo_anterior"),
        F.lag("chegada").over(order).alias("chegada_anterior"),
        F.lead("chegada").over(order).isNull().alias("ultimo"),
    )
    elapsed = F.unix_micros("chegada") - F.unix_micros("chegada_anterior")
    near = F.col("novo") & F.coalesce(elapsed <= within // timedelta(microseconds=1), F.lit(False))
    return linked.withColumn("repetido", near).where("ultimo OR repetido").select(*COMPARED_SCHEMA.names)


def _remembered(spark: SparkSession, path: str, within: timedelta) -> DataFrame:
    """Last files of the texts in ``path`` that a file yet to come may repeat, even one that comes a whole span late."""
    last = read_parquet_folder(spark, path, COMPARED_SCHEMA).where("ultimo").select("texto", "arquivo", "chegada")
    newest = last.agg(F.max(F.unix_micros("chegada"))).first()[0]
    return last.where(F.unix_micros("chegada") >= F.lit((newest or 0) - 2 * (within // timedelta(microseconds=1))))


def start_resent_alerts(records: DataFrame, lake: Lakehouse, within: timedelta = REPEAT_WITHIN) -> StreamingQuery:
    """Check the files that have arrived since the last run, and store an alert for each repeated one."""

    def on_batch(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        before, after = (f"{lake.state('textos_recentes')}/{(batch_id + turn) % 2}" for turn in (1, 0))
        remembered = _remembered(spark, before, within) if batch_id else files.limit(0)
        write_table(compare_files(files, remembered, within), after)
        alerts = read_parquet_folder(spark, after, COMPARED_SCHEMA).where("repetido").select(*ALERT_SCHEMA.names)
        write_table(alerts, f"{lake.state('alertas_reenvio')}/lote={batch_id}")

    stream = valid_texts(records).writeStream.foreachBatch(on_batch)
    return stream.option("checkpointLocation", lake.checkpoint("alertas_reenvio")).trigger(availableNow=True).start()


def read_resent_alerts(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return read_parquet_folder(spark, lake.state("alertas_reenvio"), ALERT_SCHEMA)
