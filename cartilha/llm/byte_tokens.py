"""Byte-level BPE: encode texts into ids of a rank file and decode ids into bytes.

Each worker holds the merge table in an in-process DuckDB.  New text pieces
start as one id per byte; a recursive query joins the pairs of neighbouring
ids with the merge table and contracts each piece's leftmost pair of minimum
rank until none is left.  Decoding looks up every id and joins the parts in
id order.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.tables import batches_of, in_turns, rows, whole_text

BYTE_RANKS = "byte_bpe_50k.tiktoken"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
CACHED_WORDS = 1_000_000
TEXT_AT_ONCE = 2_000_000

# One row a piece holds its ids; `best` is its smallest rank with the position in the low 32 bits.
MERGE_PIECES = """
WITH RECURSIVE state(piece, ids) USING KEY (piece) AS (
  SELECT piece, ids FROM pieces
  UNION ALL
  SELECT piece, ids[:(best & 4294967295) - 1] || [(best >> 32)::INT] || ids[(best & 4294967295) + 2:]
  FROM state JOIN (
    SELECT piece, min(merged::BIGINT << 32 | place) AS best
    FROM (SELECT piece, unnest(ids) AS id, unnest(ids[2:]) AS next, unnest(range(1, len(ids) + 1)) AS place FROM state)
    JOIN merges ON pair = id::BIGINT << 32 | next
    GROUP BY piece) USING (piece))
SELECT ids FROM state ORDER BY piece
"""

# Bytes are written as the characters U+0000 to U+00FF, which strings can join.
DECODE_IDS = """
SELECT array_to_string(list_select(getvariable('parts'), list_transform(ids, lambda id: id::BIGINT + 1)), '') AS decoded
FROM encoded ORDER BY nth
"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(part): int(rank) for part, rank in map(bytes.split, lines)}


class ByteEncoder:
    """Encodes with one rank file and remembers the pieces that it has met."""

    def __init__(self, path: str) -> None:
        ranks = read_ranks(path)
        halves = [(ranks[w[:i]] << 32 | ranks[w[i:]], r) for w, r in ranks.items() for i in range(1, len(w)) if w[:i] in ranks and w[i:] in ranks]
        self._duck = duckdb.connect(config={"threads": 1, "memory_limit": "256MB"})
        pairs, merged = zip(*halves)
        found = pa.table({"pair": pa.array(pairs, pa.int64()), "merged": pa.array(merged, pa.int32())})
        self._duck.register("found", found)
        self._duck.execute("CREATE TABLE merges AS SELECT * FROM found")
        self._single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._known = {part: rank.to_bytes(4, "little") for part, rank in ranks.items()}
        self._pattern = regex.compile(SPLIT)
        self._run = regex.compile(rf" [{SPACE}]|[{SPACE}] ")
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}  # ids of the word with a space before it

    def _learn(self, pieces: set[str]) -> None:
        spelled = {p: p.encode() for p in pieces}
        self._pieces.update((p, self._known[b]) for p, b in spelled.items() if b in self._known)
        new = [p for p, b in spelled.items() if b not in self._known]
        if not new:
            return
        ends = np.cumsum([0, *(len(spelled[p]) for p in new)], dtype=np.int32)
        ids = self._single[np.frombuffer(b"".join(spelled[p] for p in new), np.uint8)]
        self._duck.register("pieces", pa.table({"piece": pa.array(range(len(new)), pa.int32()), "ids": pa.ListArray.from_arrays(ends, ids)}))
        merged = self._duck.execute(MERGE_PIECES).to_arrow_table().column("ids").combine_chunks()
        flat, at = merged.flatten().to_numpy().astype("<u4").tobytes(), merged.offsets.to_numpy() * 4
        at = at - at[0]
        self._pieces.update((p, flat[a:b]) for p, a, b in zip(new, at.tolist(), at[1:].tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._words) + len(self._pieces) > CACHED_WORDS:
            self._words.clear()
            self._pieces.clear()
        split = []
        for text in texts:  # a lone space always opens the piece after it, so words can be split apart there
            head, *words = [text] if self._run.search(text) else text.split(" ")
            split.append((self._pattern.findall(head), words))
        new = {w: self._pattern.findall(f" {w}") for w in set().union(*(w for _, w in split)) - self._words.keys()}
        self._learn({p for found in (*new.values(), *(h for h, _ in split)) for p in found} - self._pieces.keys())
        self._words.update((w, b"".join(map(self._pieces.__getitem__, found))) for w, found in new.items())
        return [b"".join([*map(self._pieces.__getitem__, head), *map(self._words.__getitem__, words)]) for head, words in split]


class ByteDecoder:
    """Decodes with one rank file."""

    def __init__(self, path: str) -> None:
        parts = {rank: part.decode("latin-1") for part, rank in read_ranks(path).items()}
        self._duck = duckdb.connect(config={"threads": 1, "memory_limit": "256MB"})
        self._duck.execute("SET VARIABLE parts = (SELECT ?::VARCHAR[])", [[parts.get(i, "") for i in range(max(parts) + 1)]])

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
        ids = np.frombuffer(b"".join(encoded), "<i4")
        self._duck.register("encoded", pa.table({"nth": pa.array(range(len(encoded)), pa.int32()), "ids": pa.ListArray.from_arrays(ends, ids)}))
        return [x.encode("latin-1") for x in self._duck.execute(DECODE_IDS).to_arrow_table().column(0).to_pylist()]


@functools.cache
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder per worker process and rank file."""
    return ByteEncoder(path)


@functools.cache
def byte_decoder(path: str) -> ByteDecoder:
    """One decoder per worker process and rank file."""
    return ByteDecoder(path)


def encode_bytes(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every whole text.

    A null or empty text has no ids.  The time for one unbroken piece, such as
    a word, grows with the square of its length.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((turn, byte_encoder(ranks).encode([t for _, t in turn])) for turn in in_turns(rows(batches), TEXT_AT_ONCE))
        pairs = ((doc_id, ids) for turn, encoded in found for (doc_id, _), ids in zip(turn, encoded))
        yield from batches_of(["doc_id", "ids"], [pa.int64(), pa.binary()], pairs, weigh=lambda row: len(row[1]))

    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(encode, "doc_id long, ids binary")


def decode_bytes(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id, ids and decoded (the bytes that the ids stand for); null ids decode to no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((turn, byte_decoder(ranks).decode([ids for _, ids in turn])) for turn in in_turns(rows(batches), 2 * TEXT_AT_ONCE))
        joined = ((*row, decoded) for turn, texts in found for row, decoded in zip(turn, texts))
        yield from batches_of(["doc_id", "ids", "decoded"], [pa.int64(), pa.binary(), pa.binary()], joined, weigh=lambda row: 2 * len(row[1]))

    source = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return source.mapInArrow(decode, "doc_id long, ids binary, decoded binary")
