"""Small helpers that the operators share: input columns, work tables and readers of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.session import new_work_dir


def stored(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    Cuts the lineage: lost executors cost a re-read, never a recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):  # few rows at a time exist twice
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))


def in_turns(found: Iterator[tuple], most: int) -> Iterator[list[tuple]]:
    """Rows (key, value) in lists whose values have about ``most`` characters or bytes together."""
    held, size = [], 0
    for row in found:
        held.append(row)
        size += len(row[1]) + 100
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def batches_of(names: list[str], types: list[pa.DataType], found: Iterator[tuple], size: int = 20_000, weigh=None, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of at most ``size`` rows and, by ``weigh``, about ``most`` bytes."""
    schema = pa.schema(list(zip(names, types)))
    held, weight = [], 0
    for row in found:
        held.append(row)
        weight += weigh(row) if weigh else 0
        if len(held) >= size or weight >= most:
            yield _batch(schema, held)
            held, weight = [], 0
    if held:
        yield _batch(schema, held)


def _batch(schema: pa.Schema, held: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
