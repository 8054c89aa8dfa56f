"""Jobs that run one operator over a whole table of a source folder and return its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import packing, token_files
from cartilha.llm.byte_tokens import BYTE_RANKS, decode_bytes, encode_bytes
from cartilha.llm.language import identify_languages
from cartilha.llm.line_quality import judge_quality
from cartilha.llm.manifest import document_proofs
from cartilha.llm.near_text import near_duplicates
from cartilha.llm.near_vectors import near_duplicate_vectors
from cartilha.llm.personal_data import BASE_KINDS, find_personal_data
from cartilha.llm.tables import stored
from cartilha.llm.text_model import score_texts
from cartilha.llm.token_alignment import BYTE_LEVEL, PIECES, align_tokens
from cartilha.llm.vector_search import nearest_vectors
from cartilha.llm.word_tokens import vocabulary_path
from cartilha.session import new_work_dir


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, by the checksum of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents' pieces in as few sequences of 4096 tokens as best fit needs."""
    return packing.pack_best_fit(_documents(spark, sf_dir), vocabulary_path())


def byte_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes they decode to."""
    ranks = vocabulary_path(name=BYTE_RANKS)
    encoded = stored(encode_bytes(_documents(spark, sf_dir), ranks), "byte-ids")
    decoded = decode_bytes(encoded, ranks)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(_documents(spark, sf_dir))
    counts = [F.size(F.filter("spans", _is(kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of its near duplicates."""
    return near_duplicates(_documents(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by models that never saw a third of them."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    found = identify_languages(docs, ~F.col("held_out"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def vector_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, component and verdict of every vector among those with its label."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of every document, by a model that never saw a tenth of them."""
    docs = _documents(spark, sf_dir)
    scored = score_texts(docs.select("doc_id", "text", (_fold(10) != 0).alias("training")))
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the token files."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, sf_dir), vocabulary_path(), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(_documents(spark, sf_dir))


def nearest_of_every_twentieth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest other vectors, by inner product, of each vector whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary cover every document."""
    return align_tokens(_documents(spark, sf_dir), vocabulary_path(name=BYTE_LEVEL), vocabulary_path(name=PIECES))


def proven_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proof of every document, held against a copy in which a third of the texts lost their capital letters."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return document_proofs(_documents(spark, sf_dir), F.when(changed, lower).otherwise(F.col("text")))
