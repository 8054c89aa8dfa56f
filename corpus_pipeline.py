"""From raw documents to packed training sequences, in stages that each leave a table behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.language import detector, train_language_models
from cartilha.llm.line_quality import keep_good_documents
from cartilha.llm.near_text import near_duplicates
from cartilha.llm.packing import pack_best_fit
from cartilha.llm.personal_data import redacted
from cartilha.llm.tables import stored
from cartilha.llm.word_tokens import vocabulary_path


def _with_text(docs: DataFrame, text: Column | str) -> DataFrame:
    """``docs`` with a new text and its length."""
    changed = docs.withColumn("text", text) if isinstance(text, Column) else docs
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labelled ones teach; ``lang`` becomes the language found.

    Null and empty texts are in no language and go.  Repeated rows all stay.
    """
    detect = detector(train_language_models(docs), docs)
    found = docs.select(F.struct("*").alias("row"), detect("text").alias("found")).where("found.accepted")
    return found.select(F.col("row").withField("lang", F.col("found.lang")).alias("row")).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines.

    Null, empty and very short texts go.  Repeated rows are judged alike.
    """
    return _with_text(keep_good_documents(docs), "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, and one of rows that repeat a doc_id and text.

    Documents without doc_id are told apart by their texts.  Texts that are
    null or have no word are like no other and stay.
    """
    held = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.xxhash64("text")).alias("id"), F.xxhash64("text").alias("hash"))
    others = near_duplicates(held.select(F.col("id").alias("doc_id"), "row.text")).where("not kept").select(F.col("doc_id").alias("id")).distinct()
    left = held.join(others, "id", "left_anti")
    repeated = held.groupBy("id", "hash").count().where("count > 1").select("id", "hash")  # few, so that no other texts are moved
    once = left.join(repeated, ["id", "hash"], "left_semi").dropDuplicates(["id", "hash"])
    return left.join(repeated, ["id", "hash"], "left_anti").unionByName(once).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null texts stay null."""
    return _with_text(docs, redacted(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all pieces in training sequences; null and empty texts are an end token only, repeated rows have places of their own."""
    return pack_best_fit(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a source folder; each stage reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
