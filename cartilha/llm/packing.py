"""Best-fit packing of documents into training sequences of a fixed length.

Documents and gaps are matched in bulk: pieces are ordered by length, every
length looks for its successor among the gaps (the smallest gap that holds
it), pieces that want the same gap are told apart by their rank, the gaps
shrink, and the matching repeats until every piece has a place.  Lengths are
whole numbers up to the capacity, so the matching runs over classes of equal
length and equal gap: its state is bounded by the capacity, however many
documents there are.  The ranks that decide which document takes which place
are counted where the documents lie, and one join applies all matches.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.tables import batches_of, rows, stored, whole_text
from cartilha.llm.word_tokens import word_ids

END_ID = 1
CAPACITY = 4096
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]


def cut_into_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most ``capacity`` ids of each document, the end id included.

    ``part`` and ``nth`` number pieces of the same length inside the task that
    cut them.  A null or empty text gives one piece that holds the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = word_ids(vocabulary), Counter(), TaskContext.get().partitionId()

        def found() -> Iterator[tuple]:
            for doc_id, text in rows(batches):
                ids = encoder.of(text) + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    held = ids[at : at + 4 * capacity]
                    length = len(held) // 4
                    yield doc_id, piece, at // 4, length, zlib.crc32(held), part, seen[length]
                    seen[length] += 1

        yield from batches_of(PIECE_COLUMNS, [pa.int64(), pa.int32(), *[pa.int64()] * 5], found())

    source = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return source.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long")


def match_classes(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as runs of pieces with consecutive ranks.

    Returns rows (length, first rank, first sequence, pieces a sequence, offset),
    sorted.  Each touch of a class of gaps at least halves the gap, so there are
    fewer than 40 * capacity rows for any input.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, how many)
    rooms: list[int] = []
    runs, opened = [], 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in gaps:
                bisect.insort(rooms, room)
                gaps[room] = []
            gaps[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                room, each = capacity, capacity // length
                first, many = opened, -(-left // each)
                opened += many
            else:
                room = rooms[at]
                each = room // length
                first, many = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            full = min(many, left // each)
            runs.append((length, rank, first, each, capacity - room))
            leave(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < many and left:
                leave(room - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(room, first + full, many - full)
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack_best_fit(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their sequence and offset there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Sequences are gapless from offset 0.  Only documents longer than a sequence
    are cut.  Rows that repeat or lack a doc_id are packed like any other; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(cut_into_pieces(docs, vocabulary, capacity), "pieces")
    classes = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-classes")
    counts = {r.length: r.n for r in classes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    runs = match_classes(counts, capacity)
    shared = spark.sparkContext.broadcast((runs[:, 0] << 44 | runs[:, 1], runs))  # bounded by the capacity

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, table = shared.value
        size, nth = length.to_numpy(), rank.to_numpy()
        run = table[np.searchsorted(keys, size << 44 | nth, side="right") - 1]
        nth = nth - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3], "offset": run[:, 4] + nth % run[:, 3] * size})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = classes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
