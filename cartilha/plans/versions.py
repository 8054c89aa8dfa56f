"""Gold published as versions: readers see all seven tables of one run, or all of an earlier one.

Each run writes its tables into a folder of its own.  When the last is
complete, one small file names the run as published; that file is the only
thing that readers look up, so they switch to all tables in one step.  A run
that stops before leaves the published version as it was.  Earlier versions
stay readable.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha.plans import jobs
from cartilha.plans.layout import Lakehouse
from cartilha.sources.tables import read_parquet_folder

NUMBER_SCHEMA = T.StructType([T.StructField("versao", T.IntegerType())])
STARTED, PUBLISHED = "_iniciadas", "_publicadas"


def _last(spark: SparkSession, lake: Lakehouse, record: str) -> int | None:
    return read_parquet_folder(spark, f"{lake.gold_versions}/{record}", NUMBER_SCHEMA).agg(F.max("versao")).first()[0]


def _add(spark: SparkSession, lake: Lakehouse, record: str, number: int) -> None:
    spark.createDataFrame([(number,)], NUMBER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{lake.gold_versions}/{record}")


def version_of(lake: Lakehouse, number: int) -> Lakehouse:
    """The lakehouse with the Gold tables of one version."""
    return replace(lake, gold_root=f"{lake.gold_versions}/{number}")


def start_version(spark: SparkSession, lake: Lakehouse) -> int:
    """Take the next number; numbers of runs that never published are not used again."""
    number = (_last(spark, lake, STARTED) or 0) + 1
    _add(spark, lake, STARTED, number)
    return number


def publish_gold(spark: SparkSession, lake: Lakehouse, log: jobs.RunLog | None = None) -> int:
    """Build all Gold tables from Silver as a new version and switch readers to it; returns its number."""
    number = start_version(spark, lake)
    jobs.gold_load(spark, version_of(lake, number), log or jobs.RunLog())
    _add(spark, lake, PUBLISHED, number)
    return number


def published_version(spark: SparkSession, lake: Lakehouse) -> int | None:
    """The version that readers use now; None before the first."""
    return _last(spark, lake, PUBLISHED)


def read_gold(spark: SparkSession, lake: Lakehouse, table: str, version: int) -> DataFrame:
    """A Gold table of one version; look the version up once to read several tables that belong together."""
    return spark.read.parquet(version_of(lake, version).gold(table))
