"""How the tokens of two vocabularies cover the same texts, and how often which two meet.

A byte-level vocabulary (A) and a piece vocabulary (B) encode each text.
Where tokens of both end at the same byte, a group ends; two tokens are linked
if they share bytes.  Most links join tokens of equal bytes.  Those are known
from a map made once from the vocabularies and are counted in one vector as
long as vocabulary A.  Only the other pairs are counted by a shuffle.

Both vocabularies encode a word with the white space before it alike wherever
it stands, so workers align each distinct word once and keep the result.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartilha.llm.tables import batches_of, in_turns, rows, stored
from cartilha.llm.word_tokens import byte_letters

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
CACHED_WORDS = 200_000
TOGETHER = 2048  # new words that are encoded in one go
CHUNK = 8 << 20  # characters of text whose words share a table
MARK = "▁"  # stands for a space in pieces

_WORDS = re.compile(r"\s*\S+|\s+")
# White space to some readers and not to others.
DOUBTFUL = "\x1c\x1d\x1e\x1f\x85\u180e\u200b\ufeff"

ALIGNED = "chunk long, doc_id long, sizes array<long>, groups_sha256 string, words binary, links binary, ends binary, pairs array<long>, counts array<long>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Vocabularies:
    """Both vocabularies and the A ids that have a B id of the same bytes."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self._a, self._b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        value = {letter: b for b, letter in byte_letters().items()}
        self.a = [bytes(value.get(c, 63) for c in self._a.id_to_token(i) or "") for i in range(self._a.get_vocab_size())]
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search(rf"[^{MARK}]{MARK}", p) for p in names):
            raise ValueError(f"{pieces}: pieces that go on after a space are not supported")
        # Pieces may join a word and a line end.  Texts with such a character are aligned as a whole.
        joining = {c for p in names if len(p) > 1 for c in p if c.isspace()}
        self.undivided = re.compile(f"[{DOUBTFUL}{''.join(sorted(joining))}]")
        self.b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(names)]
        known = {p: i for i, p in reversed(list(enumerate(self.b))) if not self._b.is_byte(i)}
        self.same = np.array([known.get(x, -1) for x in self.a])

    def encode(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, each with white space before it, as they are after another word."""
        own = self._a.encode_batch_fast([f" a{words}"], add_special_tokens=False)[0].ids
        return np.array(own[1:], np.int64), np.array(self._b.encode(f"a{words}", num_threads=1)[1:], np.int64)


class AlignedWords(dict):
    """Word -> its number; what is known of a word is found by its number.

    ``groups`` has its groups of ids as text, ``sizes`` the numbers of its A
    ids, B ids, groups and links, and ``links`` a code for each pair of linked
    ids.  A word that a vocabulary can't give back has none of them.
    """

    def __init__(self, vocabularies: Vocabularies) -> None:
        super().__init__()
        v = self._of = vocabularies
        self._lengths = [np.array([len(x) for x in side]) for side in (v.a, v.b)]
        # Ids as text with what may follow them; a line break ends a word.
        self._texts = [f"{i}{end}" for side, ends in ((v.a, ",|"), (v.b, ",;\n")) for end in ends for i in range(len(side))]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self._new: list[str] = []
        self.groups: list[str] = []
        self.sizes, self.links = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self._new.append(word)
        self[word] = number = len(self)
        return number

    def of(self, text: str) -> np.ndarray:
        """Numbers of the words of a text, with the space that both vocabularies see before it."""
        text = f" {text}"
        words = [text] if self._of.undivided.search(text) else _WORDS.findall(text)
        return np.fromiter(map(self.__getitem__, words), np.uint32, len(words))

    def learn(self) -> None:
        """Align all words that have a number only."""
        sizes, links, together = [self.sizes], [self.links], []
        for word in self._new:
            alone = word[-1].isspace() or self._of.undivided.search(word)  # what follows could change its ids
            if together and (alone or len(together) == TOGETHER):
                self._align(together, sizes, links)
                together = []
            together.append(word)
            if alone:
                self._align(together, sizes, links)
                together = []
        if together:
            self._align(together, sizes, links)
        self._new, self.sizes, self.links = [], np.concatenate(sizes), np.concatenate(links)

    def _align(self, words: list[str], sizes: list[np.ndarray], links: list[np.ndarray]) -> None:
        v, joined = self._of, "".join(words)
        a, b = v.encode(joined)
        if not b"".join([v.a[i] for i in a]) == b"".join([v.b[i] for i in b]) == joined.encode():
            if len(words) == 1:
                self.groups.append("")
                sizes.append(np.zeros((1, 4), np.int64))
            else:  # find the word that differs
                for half in (words[: len(words) // 2], words[len(words) // 2 :]):
                    self._align(half, sizes, links)
            return
        ends_a, ends_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        word_ends = np.cumsum([len(w.encode()) for w in words])
        # Between two ends of tokens lies one token of each side, so every such stretch is a link.
        cuts = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        links.append(a[at_a] * len(v.b) + b[at_b])
        group_ends = cuts[ends_a[at_a] == ends_b[at_b]]
        sizes.append(np.column_stack([np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0) for ends in (ends_a, ends_b, group_ends, cuts)]))

        of_a, of_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        last_a, last_b = group_ends[of_a] == ends_a, group_ends[of_b] == ends_b
        last_b = last_b.astype(int) + np.isin(ends_b, word_ends, assume_unique=True)
        texts = np.concatenate([a + len(v.a) * last_a, b + len(v.b) * last_b + 2 * len(v.a)])
        order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
        self.groups += "".join(map(self._texts.__getitem__, texts[order].tolist())).split("\n")[:-1]


@functools.cache
def _words(byte_level: str, pieces: str) -> AlignedWords:
    """One cache per worker process and pair of vocabularies."""
    return AlignedWords(Vocabularies(byte_level, pieces))


def _align(words: AlignedWords, same: np.ndarray, turn: list[tuple], chunk: int, vector: np.ndarray, width: int) -> Iterator[tuple]:
    """Rows of ALIGNED for some documents, then one row with the table of their words; counts equal pairs in ``vector``."""
    if len(words) > CACHED_WORDS:
        words.forget()
    found = [words.of(text) if text else np.zeros(0, np.uint32) for _, text in turn]
    words.learn()
    found = [own if (words.sizes[own, 3] > 0).all() else own[:0] for own in found]
    times = np.bincount(np.concatenate(found), minlength=len(words))
    used = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]  # frequent words get small numbers, which take less space
    place, times, sizes = np.zeros(len(words), np.uint32), times[used], words.sizes[used]
    place[used] = np.arange(len(used))
    for (doc_id, _), own in zip(turn, found):
        groups = ";".join([words.groups[i] for i in own.tolist()])
        yield chunk, doc_id, words.sizes[own].sum(0).tolist(), sha256(groups.encode()).hexdigest() if groups else "", place[own].tobytes(), None, None, None, None
    ends = np.cumsum(sizes[:, 3])
    links = words.links[np.arange(sizes[:, 3].sum()) + np.repeat(np.cumsum(words.sizes[:, 3])[used] - ends, sizes[:, 3])]
    pairs, of = np.unique(links, return_inverse=True)
    counts = np.bincount(of, np.repeat(times, sizes[:, 3]), len(pairs)).astype(np.int64)
    equal = same[pairs // width] == pairs % width
    vector[pairs[equal] // width] += counts[equal]
    counts[equal] = 0  # the vector has them
    yield chunk, None, None, None, None, of.astype(np.uint32).tobytes(), ends.tobytes(), pairs.tolist(), counts.tolist()


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Groups and links of every row of ``docs`` (doc_id, text), as rows of RESULT.

    A pair's count is the number of links in all rows that join its two ids;
    count_sum adds up the counts of a row's links, n_best counts links whose
    pair is the most frequent one of its B id, ties included.  Null and empty
    texts, and texts that a vocabulary can't give back byte by byte, have no
    tokens.  Rows that repeat a doc_id are counted one by one.
    """
    spark = docs.sparkSession
    vocabularies = Vocabularies(byte_level, pieces)
    same, width = vocabularies.same, len(vocabularies.b)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, vector = _words(byte_level, pieces), np.zeros(len(same), np.int64)

        def found() -> Iterator[tuple]:
            task = TaskContext.get().partitionId() << 32
            for i, turn in enumerate(in_turns(((doc_id, text or "") for doc_id, text in rows(batches)), CHUNK)):
                yield from _align(words, same, turn, task + i, vector, width)
            seen = np.flatnonzero(vector)
            yield None, None, None, None, None, None, None, (seen * width + same[seen]).tolist(), vector[seen].tolist()

        longs = pa.list_(pa.int64())
        kinds = [pa.int64(), pa.int64(), longs, pa.string(), pa.binary(), pa.binary(), pa.binary(), longs, longs]
        yield from batches_of([f.split()[0] for f in ALIGNED.split(", ")], kinds, found(), weigh=lambda row: len(row[4] or row[5] or b""))

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    held = stored(source.mapInArrow(align, ALIGNED), "aligned-tokens")
    counted = held.where("pairs is not null").select("chunk", F.inline(F.arrays_zip("pairs", "counts"))).withColumnsRenamed({"pairs": "pair", "counts": "n"})

    # Both vectors are as long as a vocabulary, however many texts there are.
    equal, best = np.zeros(len(same), np.int64), np.zeros(width, np.int64)
    for pair, n in counted.where("chunk is null").groupBy("pair").agg(F.sum("n")).collect():
        equal[pair // width] = n
        best[pair % width] = max(best[pair % width], n)
    other = counted.where("chunk is not null and n > 0")
    totals = stored(other.groupBy("pair").agg(F.sum("n").alias("total")), "pair-totals")
    for b, n in totals.groupBy((F.col("pair") % width).alias("b")).agg(F.max("total")).collect():
        best[b] = max(best[b], n)
    shared = spark.sparkContext.broadcast((equal, best))
    wanted = other.select(F.col("chunk").alias("of"), "pair").join(totals, "pair")

    def add_counts(aligned_rows: pa.Table, pair_totals: pa.Table) -> pa.Table:
        equal, best = shared.value
        is_table = aligned_rows.column("words").is_null()
        table, documents = aligned_rows.filter(is_table), aligned_rows.filter(pc.invert(is_table))
        links, ends = (np.frombuffer(table.column(c)[0].as_py(), kind) for c, kind in (("links", np.uint32), ("ends", np.int64)))
        own_pairs = np.array(table.column("pairs")[0].as_py(), np.int64)
        pairs, total = (pair_totals.column(c).to_numpy() for c in ("pair", "total"))
        order = np.argsort(pairs)
        count = equal[own_pairs // width]
        irregular = same[own_pairs // width] != own_pairs % width
        count[irregular] = total[order][np.searchsorted(pairs[order], own_pairs[irregular])]
        is_best = count == best[own_pairs % width]
        # Sums up to each word's last link; a word's own sum is a difference of two.
        sums = np.zeros((2, len(links) + 1), np.int64)
        np.cumsum([is_best[links], count[links]], axis=1, out=sums[:, 1:])
        own = sums[:, ends] - sums[:, np.r_[0, ends[:-1]].astype(np.int64)] if len(ends) else np.zeros((2, 0), np.int64)
        n_best, count_sum = zip(*(own[:, np.frombuffer(w, np.uint32)].sum(1).tolist() for w in documents.column("words").to_pylist()))
        sizes = zip(*documents.column("sizes").to_pylist())
        columns = [documents.column("doc_id"), *map(list, sizes), list(n_best), list(count_sum), documents.column("groups_sha256")]
        return pa.table(columns, [f.split()[0] for f in RESULT.split(", ")])

    texts = held.where("chunk is not null").select("chunk", "doc_id", "sizes", "groups_sha256", "words", "links", "ends", "pairs")
    return texts.groupBy("chunk").cogroup(wanted.groupBy("of")).applyInArrow(add_counts, RESULT)
