"""Token ids, packing, token files and totals against the tokenizer libraries and plain counting."""

from __future__ import annotations

import base64
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartilha.llm.byte_tokens import BYTE_RANKS, byte_decoder, byte_encoder, decode_bytes, encode_bytes
from cartilha.llm.packing import match_classes, pack_best_fit
from cartilha.llm.token_files import RangeCoder, read_token_files, scaled_frequencies, write_token_files
from cartilha.llm.token_totals import commit_batch, token_totals
from cartilha.llm.word_tokens import WordIds, vocabulary_path, word_ids

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [(3, "Hello, World!"), (1, None), (2, ""), (None, "no id"), (3, "Hello, World!"), (9, "long word " * 3000), (7, "x" * 3000)]


def odd_documents(spark):
    return spark.createDataFrame([(i, t, "own") for i, t in ODD], "doc_id long, text string, ids string")


def random_texts(n: int) -> list[str]:
    rng, signs = random.Random(1), "ab  \n\t'sS1٣é  　!,.ßあ\x1c\x85İſΣ<|>"
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_word_ids_equal_the_library():
    path = vocabulary_path()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for text in random_texts(3000):
        assert np.frombuffer(word_ids(path).of(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_forms_of_a_word_share_its_ids():
    encoder, library, asked = WordIds(vocabulary_path()), Tokenizer.from_file(vocabulary_path()), []
    model = encoder._model
    encoder._model = SimpleNamespace(tokenize=lambda word: asked.append(word) or model.tokenize(word))
    text = "casa Casa casa$$$ CASA! casa|> casa\"). Casa_"
    assert np.frombuffer(encoder.of(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert asked == ["casa"]


def test_byte_ids_equal_the_library_and_decode():
    path = vocabulary_path(name=BYTE_RANKS)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = random_texts(2000)
    encoded = byte_encoder(path).encode(texts)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [library.encode_ordinary(t) for t in texts]
    assert byte_decoder(path).decode(encoded) == [t.encode() for t in texts]


def test_byte_round_trip_of_odd_rows(spark):
    path = vocabulary_path(name=BYTE_RANKS)
    got = [(r.doc_id, bytes(r.decoded).decode()) for r in decode_bytes(encode_bytes(odd_documents(spark), path), path).collect()]
    assert sorted(got, key=str) == sorted(((i, t or "") for i, t in ODD), key=str)


def _one_by_one(counts: dict[int, int], capacity: int) -> int:
    """Sequences that best fit opens when it places one piece after the other, longest first."""
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(5))
def test_matched_classes_never_overlap(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(30)}
    used = {}
    placed = 0
    runs = match_classes(counts, 100).tolist()
    for k, (length, rank, first, each, offset) in enumerate(runs):
        end = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else counts[length]
        for i in range(end - rank):
            used.setdefault(first + i // each, []).append((offset + i % each * length, length))
            placed += 1
    assert placed == sum(counts.values())
    for held in used.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 100
    assert len(used) == _one_by_one(counts, 100)


def test_packing_of_odd_rows(spark):
    rows = pack_best_fit(odd_documents(spark), vocabulary_path()).collect()
    assert sum(r.piece == 0 for r in rows) == len(ODD)
    assert {r.length for r in rows if r.doc_id in (1, 2)} == {1}
    assert pack_best_fit(odd_documents(spark).limit(0), vocabulary_path()).count() == 0


def test_range_coder_round_trip_and_checksum():
    rng = np.random.default_rng(0)
    ids = np.minimum(rng.geometric(0.01, 5000), 999).astype("<u2")
    coder = RangeCoder(scaled_frequencies(np.bincount(ids, minlength=1000)))
    for part in (ids, ids[:1], ids[:1025]):
        block = coder.encode(part)
        assert (coder.decode(block) == part).all()
    block = bytearray(coder.encode(ids))
    block[4] ^= 1
    with pytest.raises(ValueError):
        coder.decode(bytes(block))


def test_token_files_keep_documents_in_order(spark, scratch):
    write_token_files(odd_documents(spark), vocabulary_path(), scratch)
    rows = sorted(read_token_files(spark, scratch).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3, 7, 9]
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    own = word_ids(vocabulary_path())
    assert zlib.crc32(rows[3].ids) == zlib.crc32(own.of("Hello, World!") + b"\2\0\0\0")


def test_totals_follow_signed_changes_once(spark, scratch):
    first = spark.createDataFrame([(1, "a", "en", "one two"), (1, "a", None, None), (1, "b", "en", "one")], "sign int, source string, lang string, text string")
    revised = spark.createDataFrame([(-1, "a", "en", "one two"), (1, "a", "en", "one two two"), (-1, "b", "en", "one")], first.schema)
    assert token_totals(spark, scratch).count() == 0
    for batch, changes in (("1", first), ("2", revised), ("2", revised)):
        commit_batch(spark, scratch, batch, changes, vocabulary_path(), "v1")
    got = {(r.source, r.lang): (r.n_documents, r.n_tokens) for r in token_totals(spark, scratch).collect()}
    assert got == {("a", "en"): (1, 3), ("a", None): (1, 0)}


def test_null_text_counts_as_empty(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert encode_bytes(docs, vocabulary_path(name=BYTE_RANKS)).select(F.length("ids")).first()[0] == 0
