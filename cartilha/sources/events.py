"""Student event files: parsing, validation and the inbox readers.

An event file is one UTF-8 JSON object describing an assessed student.  The
inbox can be a folder of raw ``*.json`` files or a landing table with one
record per file (``arquivo``, ``chegada``, ``conteudo``); both readers return
the same record shape, so parsing and ingestion do not care which one is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import translate

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha import model
from cartilha.functions.json_fields import accept_repeated_keys, json_document_status, json_field, parse_json_document

EVENT_STATUS_OK = "ok"
LISTED_AT_ONCE = 10_000  # names in one Arrow batch
READ_AT_ONCE = 8 << 20  # bytes of file contents in one Arrow batch

# The fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _declared_fields() -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in model.ALUNOS_SCHEMA.fields]


def parse_event_records(records: DataFrame, keep: tuple[str, ...] = ("arquivo",)) -> DataFrame:
    """Parse every file record into the student columns plus ``status``.

    ``keep`` lists record columns carried through (file name, arrival time).
    Fields of a file whose status is not 'ok' are all null.  Keys outside the
    declared schema are ignored and nothing is trimmed or mapped.
    """
    accept_repeated_keys(records)
    staged = records.select(
        *keep,
        parse_json_document("conteudo").alias("_doc"),
        json_document_status("conteudo").alias("status"),
    )
    ok = F.col("status") == F.lit(EVENT_STATUS_OK)
    doc = F.col("_doc")
    fields = [F.when(ok, json_field(doc, name, kind)).alias(name) for name, kind in _declared_fields()]
    return staged.select(*keep, *fields, "status")


def scan_event_documents(records: DataFrame) -> DataFrame:
    """One row per file: the parsed fields and ``valido`` (the file is one JSON object)."""
    parsed = parse_event_records(records, keep=("arquivo",))
    return parsed.select(
        "arquivo",
        *model.STUDENT_COLUMNS,
        (F.col("status") == F.lit(EVENT_STATUS_OK)).alias("valido"),
    )


def classify_event_files(records: DataFrame) -> DataFrame:
    """One row per file with its ingestion status and arrival time."""
    accept_repeated_keys(records)
    return records.select("arquivo", "chegada", json_document_status("conteudo").alias("status"))


def keep_valid(parsed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows of ``parsed`` whose status is 'ok', projected to ``columns``.

    A plain filter on the status would be pushed by the optimizer below the
    projection that parses the text, so every file would be parsed once for
    the filter and again for its fields.  Emitting each row as an array of
    zero or one element and inlining it keeps a single parse per file.
    """
    ok = F.col("status") == F.lit(EVENT_STATUS_OK)
    one_row = F.array(F.struct(*[F.col(c) for c in columns]))
    return parsed.select(F.inline(F.filter(one_row, lambda _: ok)))


def valid_event_rows(records: DataFrame) -> DataFrame:
    """Parsed rows of the files that hold exactly one JSON object."""
    parsed = parse_event_records(records, keep=("arquivo",))
    return keep_valid(parsed, ("arquivo", *model.STUDENT_COLUMNS))


def read_event_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landing table of event-file records."""
    return spark.read.schema(model.EVENT_RECORD_SCHEMA).parquet(path)


def read_event_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Batch read of a folder of raw event files, one record per file.

    The binary-file source gives one row per file with its name and
    modification time; the bytes are read as UTF-8 text, and invalid UTF-8 is
    classified as invalid JSON.  Spark's file sources make no split for a
    zero-byte file, so such a file yields no row at all (it is neither
    ingested nor quarantined); a file holding only white space is seen and
    classified 'empty'.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return _file_records(raw)


LISTED_SCHEMA = "arquivo string, chegada timestamp, bytes long, caminho string"


def list_event_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Name, modification time, size and path of all files now in an inbox, those without a byte included.

    Tasks list the folder and then its subfolders side by side, so the driver
    never holds the names.  One task lists one folder: spread an inbox of
    millions of files over subfolders, with names that are unique in all of
    them.  As in Spark's own sources, names that begin with ``_`` or ``.``
    are hidden.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, path = FileSystem.from_uri(folder)
            found = [f for f in files.get_file_info(FileSelector(place or path)) if not f.base_name.startswith(("_", "."))]
            for at in range(0, len(found), LISTED_AT_ONCE):
                some = found[at : at + LISTED_AT_ONCE]
                columns = [f.base_name for f in some], [(f.mtime_ns or 0) // 1_000_000 for f in some], [f.size if f.is_file else None for f in some], [f.path for f in some]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["arquivo", "millis", "bytes", "caminho"])

    kind = "arquivo string, millis long, bytes long, caminho string"
    top = spark.createDataFrame([("",)], "pasta string").coalesce(1).mapInArrow(entries, kind)
    folders = top.where("bytes IS NULL").select("caminho").repartition(spark.sparkContext.defaultParallelism)
    listed = top.unionByName(folders.mapInArrow(entries, kind)).where(F.col("bytes").isNotNull() & F.col("arquivo").rlike(translate(glob)))
    return listed.select("arquivo", F.timestamp_millis("millis").alias("chegada"), "bytes", "caminho")


def read_listed_files(listed: DataFrame, folder: str) -> DataFrame:
    """One record per listed file of ``folder``, read by the tasks that hold its name."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            first, held, size = 0, [], 0
            for path in batch.column("caminho").to_pylist():
                with files.open_input_stream(path) as file:
                    held.append(file.read())
                size += len(held[-1])
                if size >= READ_AT_ONCE or first + len(held) == batch.num_rows:
                    names = batch.slice(first, len(held)).select(["arquivo", "chegada"])
                    yield pa.RecordBatch.from_arrays([*names.columns, pa.array(held, pa.binary())], ["arquivo", "chegada", "conteudo"])
                    first, held, size = first + len(held), [], 0

    records = listed.mapInArrow(read, "arquivo string, chegada timestamp, conteudo binary")
    return records.withColumn("conteudo", F.col("conteudo").cast("string"))


def _file_records(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("_metadata.file_name").alias("arquivo"),
        F.col("modificationTime").alias("chegada"),
        F.col("content").cast("string").alias("conteudo"),
    )


def stream_event_records(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, spread_if_thin: bool = True
) -> DataFrame:
    """Streaming read of landing files of event-file records (Parquet).

    Parsing is the CPU-heavy part of a drain.  When the landing files now in
    the inbox scan in fewer splits than half the cluster's cores (a few large
    row groups), each micro-batch is spread round-robin before parsing; an
    inbox with many splits is left as it is.
    """
    reader = spark.readStream.schema(model.EVENT_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path)
    if spread_if_thin and _scans_thin(spark, path):
        stream = stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def _scans_thin(spark: SparkSession, path: str) -> bool:
    try:
        splits = spark.read.schema(model.EVENT_RECORD_SCHEMA).parquet(path).rdd.getNumPartitions()
    except AnalysisException:
        return False
    return splits * 2 <= spark.sparkContext.defaultParallelism


def stream_event_files(
    spark: SparkSession, folder: str, glob: str = "*.json", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a folder of raw event files, one record per file.

    Producers should write each file under a temporary (hidden) name and
    rename it into the inbox once complete, so no file is read half-written.
    Files are taken in however old they are; by default Spark would ignore one
    that arrives with a date a week before the newest.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_records(reader.load(folder))
