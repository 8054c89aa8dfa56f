"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Changes arrive in batches.  A row with sign 1 adds a document's tokens, one
with sign -1 takes them back, and a revised document is both: its old text
with -1, its new text with 1.  Each batch leaves one small table of sums in a
folder named after the batch; Spark marks that folder when it is complete.
Totals are the sums over complete batches, so repeating a batch, after a
crash or by mistake, changes nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.tables import batches_of, rows, whole_text
from cartilha.llm.word_tokens import word_ids

KEYS = ["source", "lang", "tokenizer_version"]
SUMS = ["n_documents", "n_tokens"]
SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"


def signed_sums(changes: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """Signed documents and tokens per source and language; each task sums before the shuffle.

    ``changes`` has sign, source, lang and text.  Null sources and languages
    are groups of their own, a null text has no tokens, a null sign counts 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = word_ids(vocabulary), defaultdict(lambda: [0, 0])
        for sign, source, lang, text in rows(batches):
            held = sums[source, lang]
            held[0] += sign
            held[1] += sign * (len(encoder.of(text)) // 4)
        found = ((*key, version, *held) for key, held in sums.items())
        yield from batches_of([*KEYS, *SUMS], [*[pa.string()] * 3, *[pa.int64()] * 2], found)

    signed = changes.select(
        F.coalesce(F.col("sign").cast("int"), F.lit(0)), F.col("source").cast("string"), F.col("lang").cast("string"), whole_text()
    )
    return signed.mapInArrow(count, SCHEMA).groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))


def _complete(spark: SparkSession, pattern: str) -> list[str]:
    """Folders under the pattern that Spark marked as complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [f.getPath().getParent().toString() for f in found]


def commit_batch(spark: SparkSession, ledger: str, batch: str, changes: DataFrame, vocabulary: str, version: str) -> bool:
    """Add a batch of changes to the ledger folder; False if it was committed before."""
    folder = f"{ledger}/batch={batch}"
    if _complete(spark, folder):
        return False
    signed_sums(changes, vocabulary, version).write.mode("overwrite").parquet(folder)
    return True


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """source, lang, tokenizer_version, n_documents and n_tokens over all complete batches.

    Groups whose documents are all gone are left out; no batch gives no row.
    """
    folders = _complete(spark, f"{ledger}/batch=*")
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    sums = spark.read.schema(SCHEMA).parquet(*folders).groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))
    return sums.where("n_documents <> 0 or n_tokens <> 0")
