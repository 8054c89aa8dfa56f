"""Log-probabilities of texts under a weighted backoff automaton of word pairs.

After each word the automaton is in that word's state.  The state has an arc
for every word that followed it in the training texts, and a failure arc to
the root.  The root has an arc for every training word, and a failure arc to
states that spell unseen words byte by byte.  A text is read once from left to
right, from the state that an end of text leads to, and adds up the weights of
the arcs taken.

The automaton grows with the training texts, so no worker holds it whole.
Texts are cut into chunks.  A chunk asks for the counts of its distinct words
and pairs, part by part; each part adds up what all chunks have and answers in
the order asked.  The answers are the states and arcs that the chunk's own
texts can reach.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.spelling import BASE
from cartilha.llm.tables import rows, shuffle_width, stored, whole_text

CHUNK_TOKENS = 1 << 21
PART_BYTES = 16 << 20  # of all texts, for each part of the counts
PAIR_BYTES = 6  # of a pair's hash; two of a part's million pairs are taken for one in about one part of 500
PSEUDO_COUNT = 0.1  # of the plain unigram score
DISCOUNT = 0.6  # of each training word's count, left to unseen words
PRIOR = 64.0  # the say of the root in a state, in words; and of a shorter context in a longer one
TEXT_END = b""  # no word is empty
MARK = b"\xff"  # around a spelled word; no text has this byte

TEXTS = [("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("trained", pa.int64()),
         ("codes", pa.binary()), ("part_of", pa.binary()), ("new", pa.binary()), ("new_words", pa.binary())]
ASKED = [("part", pa.int32()), ("words", pa.binary()), ("word_n", pa.binary()), ("pairs", pa.binary()), ("pair_n", pa.binary())]
CHUNKED = """chunk long, doc_ids array<long>, lengths array<long>, trained long, codes binary, part_of binary, new binary, new_words binary,
    part int, words binary, word_n binary, pairs binary, pair_n binary"""
ANSWERED = "chunk long, part int, word_n binary, pair_n binary, gram int, n long"
SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _packed(values: np.ndarray) -> bytes:
    """Numbers in fewer bytes than a shuffle's own codec leaves: first all their lowest bytes, then all the next."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _numbers(packed: bytes, kind: type) -> np.ndarray:
    found = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(found.T).view(kind).ravel()


def _pairs(codes: np.ndarray, part_of: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of successive words by part: first words, second words, parts, and the pair that ends at each word.

    The first word follows the last one, which is an end of text.
    """
    keys, pair = np.unique(np.roll(codes, 1).astype(np.int64) << 32 | codes, return_inverse=True)
    first, second = keys >> 32, keys & 0xFFFFFFFF
    part = (part_of[first] + part_of[second]) % parts  # spreads the pairs of a frequent word
    order = np.argsort(part, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return first[order], second[order], part[order], place[pair]


def _chunk(chunk: int, held: list[tuple], known: dict[bytes, int], parts: int) -> Iterator[dict]:
    """A chunk's texts as codes of its words, and for each part the words and pairs with their training counts."""
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
    order = np.argsort(hashed % np.uint64(parts), kind="stable")
    renumbered = np.empty(len(order), np.int32)
    renumbered[order] = np.arange(len(order))
    words, hashed = list(known), hashed[order]
    words = [words[i] for i in order.tolist()]
    part_of = (hashed % np.uint64(parts)).astype(np.int32)

    lengths = [len(codes) for _, _, codes in held]
    codes = renumbered[np.concatenate([codes for _, _, codes in held])]
    training = np.repeat([t for _, t, _ in held], lengths)
    n = np.bincount(codes[training], minlength=len(words)).astype(np.int32)
    new = np.flatnonzero(n == 0)
    yield {
        "chunk": chunk, "doc_ids": [doc_id for doc_id, _, _ in held], "lengths": lengths, "trained": int(training.sum()), "codes": _packed(codes),
        "part_of": _packed(part_of), "new": _packed(new.astype(np.int32)), "new_words": zstandard.compress(b" ".join(words[i] for i in new.tolist())),
    }
    first, second, pair_part, pair = _pairs(codes, part_of, parts)
    pairs, pair_n = hashed[first] * np.uint64(BASE) + hashed[second], np.bincount(pair[training], minlength=len(first)).astype(np.int32)
    for part in np.union1d(part_of, pair_part).tolist():
        own, both = (slice(*np.searchsorted(p, [part, part + 1])) for p in (part_of, pair_part))
        yield {
            "chunk": chunk, "part": part, "words": zstandard.compress(b" ".join(words[own])), "word_n": _packed(n[own]),
            "pairs": pairs[both].view(np.uint8).reshape(-1, 8)[:, 8 - PAIR_BYTES :].tobytes(), "pair_n": _packed(pair_n[both]),
        }


def _split(found: np.ndarray, like: list[np.ndarray]) -> list[bytes]:
    return [_packed(x) for x in np.split(found, np.cumsum([len(x) for x in like])[:-1])]


def _answer(asked: pa.Table) -> pa.Table:
    """Training counts over all chunks for one part of the words and pairs, and how its training words are spelled."""
    held = {name: asked.column(name).to_pylist() for name in ("words", "word_n", "pairs", "pair_n")}
    word_n, pair_n = ([_numbers(b, np.int32) for b in held[name]] for name in ("word_n", "pair_n"))
    words = pa.array([w for joined, n in zip(held["words"], word_n) for w in zstandard.decompress(joined).split(b" ")[: len(n)]], pa.binary()).dictionary_encode()
    of = words.indices.to_numpy()
    total = np.bincount(of, np.concatenate(word_n), len(words.dictionary)).astype(np.int64)
    pairs = np.zeros((sum(map(len, pair_n)), 8), np.uint8)
    pairs[:, 8 - PAIR_BYTES :] = np.frombuffer(b"".join(held["pairs"]), np.uint8).reshape(-1, PAIR_BYTES)
    _, pair = np.unique(pairs.view(np.uint64).ravel(), return_inverse=True)
    pair_total = np.bincount(pair, np.concatenate(pair_n)).astype(np.int64)
    answers = {"chunk": asked.column("chunk"), "part": asked.column("part"), "word_n": _split(total[of], word_n), "pair_n": _split(pair_total[pair], pair_n)}
    grams, _ = spelled([w for w, n in zip(words.dictionary.to_pylist(), total.tolist()) if n])
    gram, n = np.unique(grams, return_counts=True)
    kinds = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("word_n", pa.binary()), ("pair_n", pa.binary()), ("gram", pa.int32()), ("n", pa.int64())])
    spelling = {"gram": gram, "n": n}
    return pa.concat_tables([pa.table({name: x.get(name, pa.nulls(size)) for name in kinds.names}).cast(kinds) for x, size in ((answers, asked.num_rows), (spelling, len(gram)))])


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words and their end marks, each with the two bytes before it as one number, and where words start."""
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    found = np.frombuffer(b"".join(MARK + MARK + w + MARK for w in words), np.uint8).astype(np.int32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + 2 * np.repeat(np.arange(1, len(words) + 1), lengths)
    return found[at - 2] << 16 | found[at - 1] << 8 | found[at], starts


class Spelling:
    """Log-probabilities of words by their bytes, each after the two before it."""

    def __init__(self, gram: np.ndarray, n: np.ndarray) -> None:
        seen = np.unique([gram >> 16, gram >> 8 & 255, gram & 255])
        self._place = np.full(256, len(seen))  # bytes that no training word has share the last place
        self._place[seen] = np.arange(len(seen))
        counts = np.zeros([len(seen) + 1] * 3)
        counts[tuple(self._place[gram >> shift & 255] for shift in (16, 8, 0))] = n
        weight = np.full(len(seen) + 1, 1 / 256)
        for after in (counts.sum((0, 1)), counts.sum(0), counts):
            weight = (after + PRIOR * weight) / (after.sum(-1, keepdims=True) + PRIOR)
        self._weight = np.log10(weight).astype(np.float32)

    def weigh(self, words: list[bytes]) -> np.ndarray:
        grams, starts = spelled(words)
        weights = self._weight[tuple(self._place[grams >> shift & 255] for shift in (16, 8, 0))]
        return np.add.reduceat(weights.astype(float), starts) if len(starts) else np.zeros(0)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of whole texts under a model learned from those whose ``training`` is true.

    ``docs`` has doc_id, text and training.  Returns doc_id, n_tokens (words
    and one end), n_known (those that training texts have), train_tokens,
    base_score (the plain unigram log-probability with a pseudo count) and
    score (the automaton's).  Logarithms have base 10; A-Z count as a-z.  Null
    texts are empty, repeated rows are scored each; without training texts
    every word is spelled unseen.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("training"), F.lit(False)), whole_text())
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, tokens, held = TaskContext.get().partitionId() << 32, 0, []
        known: dict[bytes, int] = defaultdict(lambda: len(known))
        for doc_id, training, text in rows(batches):
            split = text.encode().lower().split()
            split.append(TEXT_END)
            held.append((doc_id, training, np.fromiter(map(known.__getitem__, split), np.int32, len(split))))
            tokens += len(split)
            if tokens >= CHUNK_TOKENS:
                yield from (pa.RecordBatch.from_pylist([row], pa.schema(TEXTS + ASKED)) for row in _chunk(chunk, held, known, parts))
                known.clear(), held.clear()
                chunk, tokens = chunk + 1, 0
        if held:
            yield from (pa.RecordBatch.from_pylist([row], pa.schema(TEXTS + ASKED)) for row in _chunk(chunk, held, known, parts))

    chunked = stored(source.mapInArrow(chunks, CHUNKED), "text-chunks")
    width = max(shuffle_width(docs.sparkSession), parts // 4)  # so that tasks stay small as texts grow
    asked = chunked.where("part is not null").select("chunk", *(name for name, _ in ASKED))
    answered = stored(asked.repartition(width, "part").groupBy("part").applyInArrow(_answer, ANSWERED), "text-counts")

    tokens = chunked.agg(F.coalesce(F.sum("trained"), F.lit(0))).first()[0]
    grams = answered.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()  # at most 2 ** 24
    gram, n = grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.int64)
    distinct = int(n[gram >> 8 == 0xFFFF].sum())  # every word has one first byte
    spelling = docs.sparkSession.sparkContext.broadcast(Spelling(gram, n))

    def read(texts: pa.Table, answers: pa.Table) -> pa.Table:
        text = texts.to_pylist()[0]
        codes, part_of, new = (_numbers(text[name], np.int32) for name in ("codes", "part_of", "new"))
        answers = answers.sort_by("part")
        n, pair_n = (np.concatenate([_numbers(b, np.int64) for b in answers.column(name).to_pylist()]) for name in ("word_n", "pair_n"))
        root = np.log10(np.maximum(n - DISCOUNT, 1e-9) / max(1, tokens))
        unseen = n[new] == 0
        words = [w for w, u in zip(zstandard.decompress(text["new_words"]).split(b" "), unseen.tolist()) if u]
        root[new[unseen]] = spelling.value.weigh(words) + (np.log10(DISCOUNT * distinct / tokens) if tokens else 0)

        first, second, _, pair = _pairs(codes, part_of, parts)
        failure = PRIOR / (n[first] + PRIOR)
        arc = np.where(pair_n > 0, np.log10(pair_n / (n[first] + PRIOR) + failure * 10 ** root[second]), np.log10(failure) + root[second])
        base = np.log10(n + PSEUDO_COUNT) - np.log10(tokens + PSEUDO_COUNT * (distinct + 1))
        starts = np.cumsum([0, *text["lengths"][:-1]])
        known, plain, score = (np.add.reduceat(x, starts) for x in ((n > 0).astype(np.int64)[codes], base[codes], arc[pair]))
        return pa.table({"doc_id": pa.array(text["doc_ids"], pa.int64()), "n_tokens": pa.array(text["lengths"], pa.int64()), "n_known": known, "base_score": plain, "score": score})

    texts = chunked.where("codes is not null").select(*(name for name, _ in TEXTS)).repartition(width, "chunk")
    answers = answered.where("chunk is not null").select(F.col("chunk").alias("of_chunk"), "part", "word_n", "pair_n").repartition(width, "of_chunk")
    scored = texts.groupBy("chunk").cogroup(answers.groupBy("of_chunk")).applyInArrow(read, SCORED)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
