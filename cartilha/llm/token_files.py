"""Token-id files: documents' ids in ascending doc_id order, compressed with a static range coder.

One frequency table, counted over all documents, serves every block.  A block
interleaves many coder states, so that array operations code many ids at a
time, and stores its own start states (its checkpoint) and a checksum: blocks
can be decoded in any order and in parallel.  Blocks lie in Parquet rows
together with the documents they hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.llm.tables import batches_of, in_turns, rows, shuffle_width, stored, whole_text
from cartilha.llm.word_tokens import word_ids

END_ID = 2
VOCABULARY_SIZE = 49_408
SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
LANES = 1024
BLOCK_IDS = 1 << 18
SEGMENT_IDS = 1 << 20
SEGMENT = "part long, segment long, before long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks array<binary>"


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts as whole shares of 2 ** SCALE_BITS; every id, seen or not, has at least 1."""
    total = 1 << SCALE_BITS
    shares = 1 + np.floor(counts * ((total - len(counts)) / max(1, counts.sum()))).astype(np.int64)
    shares[np.argmax(shares)] += total - shares.sum()
    return shares


class RangeCoder:
    """Codes arrays of ids into blocks and back, by one frequency table."""

    def __init__(self, shares: np.ndarray) -> None:
        self._share = shares.astype(np.uint64)
        self._start = np.cumsum(self._share) - self._share
        self._id_at = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)

    def encode(self, ids: np.ndarray) -> bytes:
        states = np.full(min(LANES, len(ids)), LOWEST)
        words = []
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            own = ids[at : at + LANES]
            share, state = self._share[own], states[: len(own)]
            full = state >= share << np.uint64(63 - SCALE_BITS)
            words.append(state[full].astype("<u4"))
            state = np.where(full, state >> np.uint64(32), state)
            whole = state // share
            states[: len(own)] = (whole << np.uint64(SCALE_BITS)) + (state - whole * share) + self._start[own]
        head = np.array([len(ids), zlib.crc32(ids.astype("<u4").tobytes())], "<u4")
        return head.tobytes() + states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def decode(self, block: bytes) -> np.ndarray:
        size, checksum = np.frombuffer(block, "<u4", 2)
        lanes = min(LANES, int(size))
        states = np.frombuffer(block, "<u8", lanes, 8).copy()
        words = np.frombuffer(block, "<u4", offset=8 + 8 * lanes).astype(np.uint64)
        ids, read = np.empty(size, "<u4"), 0
        for at in range(0, int(size), LANES):
            state = states[: min(LANES, int(size) - at)]
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            own = self._id_at[slot]
            state = self._share[own] * (state >> np.uint64(SCALE_BITS)) + slot - self._start[own]
            low = np.flatnonzero(state < LOWEST)
            state[low] = state[low] << np.uint64(32) | words[read : read + len(low)]
            read += len(low)
            states[: len(own)] = state
            ids[at : at + LANES] = own
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError("a block of token ids is damaged: its checksum differs")
        return ids


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(VOCABULARY_SIZE, np.int64)
    for (ids,) in rows(batches):
        counts += np.bincount(np.frombuffer(ids, "<u2"), minlength=VOCABULARY_SIZE)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])


def write_token_files(docs: DataFrame, vocabulary: str, folder: str) -> None:
    """Encode every whole text, end each document with END_ID, and write ids in doc_id order.

    Null texts count as empty; a null doc_id comes first; rows that share a
    doc_id all stay.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        end = END_ID.to_bytes(4, "little")
        found = ((doc_id, np.frombuffer(encoder.of(text) + end, "<u4").astype("<u2").tobytes()) for doc_id, text in rows(batches))
        yield from batches_of(["doc_id", "ids"], [pa.int64(), pa.binary()], found, weigh=lambda row: len(row[1]))

    tokens = stored(docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(encode, "doc_id long, ids binary"), "token-ids")
    counts = np.zeros(VOCABULARY_SIZE, np.int64)
    for r in tokens.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r.id] = r.n  # one row an id of the vocabulary at most
    shares = scaled_frequencies(counts)
    spark.createDataFrame(enumerate(shares.tolist()), "id long, share long").coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(shares)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = RangeCoder(shared.value), TaskContext.get().partitionId()

        def found() -> Iterator[tuple]:
            before = 0
            for number, held in enumerate(in_turns(rows(batches), 2 * SEGMENT_IDS)):
                doc_ids, texts = zip(*held)
                ids = np.frombuffer(b"".join(texts), "<u2")
                blocks = [coder.encode(ids[at : at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
                yield part, number, before, len(ids), doc_ids, [len(t) // 2 for t in texts], blocks
                before += len(ids)

        kinds = [*[pa.int64()] * 4, pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
        yield from batches_of(["part", "segment", "before", "n_tokens", "doc_ids", "lengths", "blocks"], kinds, found(), size=4)

    ordered = tokens.repartitionByRange(shuffle_width(spark), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT).write.option("compression", "none").parquet(f"{folder}/segments")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    shares = np.array([r.share for r in spark.read.parquet(f"{folder}/frequencies").orderBy("id").collect()])  # as long as the vocabulary
    shared = spark.sparkContext.broadcast(shares)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(shared.value)

        def found() -> Iterator[tuple]:
            for part, start, doc_ids, lengths, blocks in rows(batches):
                ids, at = b"".join(coder.decode(b).tobytes() for b in blocks), 0
                for doc_id, length in zip(doc_ids, lengths):
                    yield part, doc_id, start + at, length, ids[4 * at : 4 * (at + length)]
                    at += length

        kinds = [*[pa.int64()] * 4, pa.binary()]
        yield from batches_of(["part", "doc_id", "start", "n_tokens", "ids"], kinds, found(), weigh=lambda row: len(row[4]))

    segments = spark.read.schema(SEGMENT).parquet(f"{folder}/segments")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row a written partition
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    found = segments.select("part", "before", "doc_ids", "lengths", "blocks").mapInArrow(decode, "part long, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids")
