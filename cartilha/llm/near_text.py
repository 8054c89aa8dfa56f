"""Near-duplicate documents by Order MinHash and banded alignment.

Five successive words, without case and punctuation, are one element of a
text.  A sketch takes the few elements with the smallest hashes, where a
repeated element is told apart by its occurrence, and keeps them in text
order: texts share it when they share elements in the same order.  Texts that
share one of several sketches are candidates; their words are aligned within
the band that the required similarity leaves.  In text without spaces the
characters take the place of words.

Most links of a group with the same sketch are found with three of its texts.
What is then still in different classes is compared pair by pair, in blocks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.links import components
from cartilha.llm.spelling import BASE, mixed
from cartilha.llm.tables import batches_of, rows, stored, whole_text

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16  # a pair with one changed word in twenty shares one with probability 0.99
SAMPLED = 3
BLOCK = 256  # texts on each side of a block of comparisons; a long one counts as several
COUNTERS = 512  # per text, of its words by hash
LONGEST_WORD = 64  # bytes; what is longer is text without spaces
SENT_IDS = 1_000_000  # at most, to every executor: some 20 MB
TALLIES = 64  # per text, of its words by hash; small enough to meet every candidate
SKETCHED = "doc_id long, text_id long, words binary, tallies binary, sketches array<long>"

_POWERS = np.ones(1, np.uint64)
_LETTER = mixed(np.arange(256))
_LETTER[65:91] = _LETTER[97:123]
_LETTER[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0  # ASCII punctuation leaves no trace


def word_codes(text: str) -> np.ndarray:
    """A 16-bit code for every word of the text that has a letter or digit, and for every character of longer ones."""
    global _POWERS
    found = np.frombuffer(text.encode(), np.uint8)
    inside = ~((found == 32) | (found >= 9) & (found <= 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, np.uint16)
    lengths = edges[1::2] - edges[::2]
    value = _LETTER[found[inside]]
    first = np.cumsum(lengths) - lengths
    if lengths.max() > LONGEST_WORD:
        begins = np.repeat(lengths > LONGEST_WORD, lengths) & (found[inside] & 0xC0 != 0x80)  # the first byte of a character
        begins[first] = True
        first = np.flatnonzero(begins)
        lengths = np.diff(first, append=len(value))
    # Punctuation must not shift the letters after it, so places count letters only.
    letters = np.cumsum(value != 0)
    place = letters - np.repeat(letters[first] - (value[first] != 0), lengths)
    if place.max() >= len(_POWERS):
        factors = np.full(int(place.max()) + 1024, BASE, np.uint64)
        factors[0] = 1
        _POWERS = np.cumprod(factors)
    hashed = np.add.reduceat(value * _POWERS[place], first)
    hashed = mixed(hashed[hashed != 0])
    return (hashed >> np.uint64(48)).astype(np.uint16)


def elements(codes: np.ndarray) -> np.ndarray:
    """A 64-bit value for every five successive words; fewer words are one element."""
    if not len(codes):
        return np.zeros(0, np.uint64)
    size = min(WORDS, len(codes))
    value, found = codes.astype(np.uint64) + np.uint64(1), np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        found = found * np.uint64(BASE) + value[i : len(value) - size + 1 + i]
    return mixed(found)


def order_sketches(found: np.ndarray) -> list[int]:
    """SKETCHES hashes of the SAMPLED smallest elements in text order."""
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    if not new.all():  # label repeated elements by their occurrence
        at = np.arange(len(found))
        occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
        found = found.copy()
        found[order] = ordered + occurrence.astype(np.uint64) * np.uint64(BASE)
    sketches = []
    for i in range(1, SKETCHES + 1):
        seed = np.uint64(i * 0xD6E8FEB86659FD93 % 2**64)
        hashed = (found ^ seed) * np.uint64(0xFF51AFD7ED558CCD)
        hashed ^= hashed >> np.uint64(32)
        chosen = np.sort(np.argpartition(hashed, SAMPLED - 1)[:SAMPLED]) if len(found) > SAMPLED else np.arange(len(found))
        total = i
        for value in found[chosen].tolist():
            total = (total * BASE + value) % 2**64
        sketches.append((total ^ total >> 29) - 2**63)
    return sketches


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple]:
        for doc_id, text in rows(batches):
            codes = word_codes(text)
            held = elements(codes)
            if len(held):
                text_id = int(np.add.reduce(held * _odd(len(held)))) - 2**63
                tallies = np.minimum(np.bincount(codes % TALLIES, minlength=TALLIES), 255).astype(np.uint8)
                yield doc_id, text_id, codes.tobytes(), tallies.tobytes(), order_sketches(held)

    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    yield from batches_of(["doc_id", "text_id", "words", "tallies", "sketches"], kinds, found(), weigh=lambda row: len(row[2]))


def _odd(size: int) -> np.ndarray:
    return mixed(np.arange(size)) | np.uint64(1)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words that both texts have in the same order, as a share of all their words.

    Only alignments inside the band are tried that a share of ``least`` leaves;
    a lower share may come out too low, or as 0.
    """
    size = min(len(a), len(b))
    if not size or size < least * max(len(a), len(b)):
        return 0.0
    total = len(a) + len(b)
    differs = np.flatnonzero(a[:size] != b[:size])
    head = int(differs[0]) if len(differs) else size
    a, b, size = a[head:], b[head:], size - head
    differs = np.flatnonzero(a[::-1][:size] != b[::-1][:size])
    tail = int(differs[0]) if len(differs) else size
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    common = head + tail
    if len(a) and len(b):
        width = math.floor(total * (1 - least) / (1 + least)) + 1  # unmatched words at most
        common += _banded_common(a.tolist(), b.tolist(), width)
    return common / (total - common)


def _banded_common(a: list[int], b: list[int], width: int) -> int:
    """Length of the longest common subsequence with places at most ``width`` apart.

    Bit j of ``flat`` tells whether column i - width + j adds nothing to the
    length so far; one addition moves a whole row on.
    """
    places = defaultdict(list)
    for j, value in enumerate(a):
        places[value].append(j)
    full = (1 << 2 * width + 1) - 1
    flat, left = full, 0
    for i, value in enumerate(b):
        first = i - width
        match = 0
        for j in places.get(value, ()):
            if 0 <= j - first <= 2 * width:
                match |= 1 << j - first
        both = flat & match
        flat = (flat + both | flat - both) & full
        left += 1 - (flat & 1)
        flat = flat >> 1 | 1 << 2 * width
    return left + (2 * width + 1 - flat.bit_count())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple]:
        for a, b, own, other in rows(batches):
            if aligned_share(np.frombuffer(own, np.uint16), np.frombuffer(other, np.uint16)) >= SIMILARITY:
                yield a, b

    yield from batches_of(["a", "b"], [pa.int64(), pa.int64()], found())


def _unmatched(words: int | np.ndarray) -> float | np.ndarray:
    """Words at most that two similar texts, with so many together, don't share."""
    return words * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose tallies differ by no more words than similar texts may."""
    for batch in batches:
        own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, TALLIES).astype(np.int16) for c in (2, 3))
        near = np.abs(own - other).sum(1) <= _unmatched(batch.column(4).to_numpy())
        yield batch.select([0, 1]).filter(pa.array(near))


def _of_texts(ids: DataFrame, sketched: DataFrame, *columns: str) -> DataFrame:
    """These columns of the texts in ``ids`` alone, so that the words of all others are not shuffled."""
    few = ids.count() <= SENT_IDS
    return sketched.select("doc_id", *columns).join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def _confirmed(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Those of the pairs (doc_id, other) whose texts are similar enough, as links (a, b).

    Sizes and tallies rule out most pairs that are not, before any words are moved.
    """
    pairs = pairs.where("doc_id <> other").select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()
    light = sketched.select("doc_id", F.expr("octet_length(words) div 2").alias("size"), "tallies")
    met = pairs.join(light.toDF("a", "size_a", "own"), "a").join(light.toDF("b", "size_b", "other"), "b")
    met = met.where(F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b")).select("a", "b", "own", "other", (F.col("size_a") + F.col("size_b")).alias("size"))
    pairs = stored(met.mapInArrow(_plausible, "a long, b long"), "near-pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    words = _of_texts(ids, sketched, "words")
    held = pairs.join(words.toDF("a", "own"), "a").join(words.toDF("b", "other"), "b").select("a", "b", "own", "other")
    return stored(held.mapInArrow(_verify, "a long, b long"), "near-links")


def _first_links(met: DataFrame, sketched: DataFrame) -> DataFrame:
    """Links among the pairs (doc_id, other), of which each text has one for every sketch group.

    Each text first meets the one it was paired with most often.  Then only
    pairs are left to compare whose texts are in different classes.
    """
    met = stored(met.where("doc_id <> other").groupBy("doc_id", "other").agg(F.count("*").alias("n")), "candidates")
    links = _confirmed(met.groupBy("doc_id").agg(F.max_by("other", F.struct("n", -F.col("other"))).alias("other")), sketched)
    classes = components(links)
    sides = [classes.toDF(side, f"{side}_class") for side in ("doc_id", "other")]
    rest = met.join(sides[0], "doc_id", "left").join(sides[1], "other", "left")
    apart = ~F.coalesce(F.col("doc_id_class") == F.col("other_class"), F.lit(False))
    return links.union(_confirmed(rest.where(apart).select("doc_id", "other"), sketched))


def _compare_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    """Links between the texts of two parts of a group, or within one part.

    Texts already in one class are not compared, nor are pairs that also share
    an earlier sketch, as they meet in its group.  Counts of hashed words
    differ by no more than the texts do, so they rule out most other pairs.
    """
    sketch, low, high = (k.as_py() for k in key)
    ids, classes, part = (block.column(c).to_numpy().copy() for c in ("doc_id", "class_id", "part"))
    sketches = np.array(block.column("sketches").to_pylist())
    earlier = sketches[:, : int(np.flatnonzero((sketches == sketch).any(0))[0])]
    words = [np.frombuffer(w, np.uint16) for w in block.column("words").to_pylist()]
    sizes = np.array([len(w) for w in words])
    counts = np.stack([np.bincount(w % COUNTERS, minlength=COUNTERS) for w in words]).astype(np.int32)
    links = []
    for i in np.flatnonzero(part == low):
        near = np.flatnonzero((part == high) & (classes != classes[i]))
        near = near[near > i] if low == high else near
        near = near[np.minimum(sizes[near], sizes[i]) >= SIMILARITY * np.maximum(sizes[near], sizes[i])]
        near = near[~(earlier[near] == earlier[i]).any(1)]
        near = near[np.abs(counts[near] - counts[i]).sum(1) <= _unmatched(sizes[near] + sizes[i])]
        for j in near:
            if classes[j] != classes[i] and aligned_share(words[i], words[j]) >= SIMILARITY:
                links.append((ids[i], ids[j]))
                classes[classes == classes[j]] = classes[i]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _remaining_links(groups: DataFrame, classes: DataFrame, sketched: DataFrame) -> DataFrame:
    """Links between texts that share a sketch (``groups``: sketch, doc_id, load) but no class yet.

    The largest class of a group needs no comparisons within itself, so its
    texts only meet the parts that hold all others.
    """
    held = groups.join(classes, groups.doc_id == classes.id, "left").select("sketch", "doc_id", "load", F.coalesce("component_id", "doc_id").alias("class_id"))
    held = stored(held, "sketch-classes")
    loads = held.groupBy("sketch", "class_id").agg(F.sum("load").alias("load"))
    mixed_groups = loads.groupBy("sketch").agg(F.max(F.struct("load", "class_id")).alias("main"), F.sum("load").alias("total"), F.count("*").alias("n")).where("n > 1")
    mixed_groups = mixed_groups.select(
        "sketch", F.col("main.class_id").alias("main"),
        F.ceil(F.col("main.load") / BLOCK).alias("main_parts"), F.ceil((F.col("total") - F.col("main.load")) / BLOCK).alias("other_parts"),
    )
    is_main, salt = F.col("class_id") == F.col("main"), F.xxhash64("doc_id")
    part = F.when(is_main, F.col("other_parts") + F.pmod(salt, "main_parts")).otherwise(F.pmod(salt, "other_parts"))
    last = F.col("other_parts") - 1 + F.when(is_main, 0).otherwise(F.col("main_parts"))
    placed = stored(held.join(mixed_groups, "sketch").select("sketch", "doc_id", "class_id", part.alias("part"), last.alias("last")), "sketch-parts")
    texts = _of_texts(placed.select("doc_id").distinct(), sketched, "words", "sketches")
    placed = placed.join(texts, "doc_id").withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    blocks = placed.select("sketch", F.least("part", "met").alias("low"), F.greatest("part", "met").alias("high"), "doc_id", "class_id", "part", "words", "sketches")
    return stored(blocks.groupBy("sketch", "low", "high").applyInArrow(_compare_block, "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its near duplicates) and kept (doc_id = class_id).

    Equal texts are first reduced to one.  In every group of texts with the
    same sketch each text is compared with the smallest and largest doc_id and
    with the text that shares most sketches, which is likely the original of
    edited copies; then all texts of different classes are compared.  Classes
    are the connected components of all confirmed links.  Texts without a word,
    null ones included, are classes of their own.  Rows that repeat a doc_id
    are one document.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    sketched = stored(ids.mapInArrow(_sketch, SKETCHED), "sketches")
    # Written first, so that the join can split a text with very many copies.
    copies = stored(sketched.groupBy("text_id").agg(F.min("doc_id").alias("first_id")), "first-copies")
    members = stored(sketched.select("doc_id", "text_id").join(copies, "text_id").select("doc_id", "first_id"), "copies")
    firsts = members.where("doc_id = first_id").select("doc_id").distinct()
    loads = sketched.select("doc_id", F.expr("1 + octet_length(words) div 65536").alias("load"), "sketches")  # words stay where they are
    texts = loads.join(firsts, "doc_id", "left_semi")

    shared = texts.select("doc_id", "load", F.explode("sketches").alias("sketch"))
    ends = shared.groupBy("sketch").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).where("low < high")
    groups = stored(shared.join(ends, "sketch"), "sketch-groups")
    large = groups.where("n > 3")  # the ends of smaller groups meet every member
    weights = large.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centres = large.join(weights, "doc_id").groupBy("sketch").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("other"))
    met = groups.select("doc_id", F.explode(F.array("low", "high")).alias("other")).union(large.join(centres, "sketch").select("doc_id", "other"))
    links = _first_links(met, sketched)
    links = links.union(_remaining_links(large.select("sketch", "doc_id", "load"), components(links), sketched))
    classes = components(links)

    first = members.join(classes, members.first_id == classes.id, "left").select("doc_id", F.coalesce("component_id", "first_id").alias("class_id"))
    every = ids.select("doc_id").join(first.distinct(), "doc_id", "left")
    return every.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
