"""Language identification with one character language model per language.

Each language has an interpolated Kneser-Ney model of the character n-grams
of its words, held in hash arrays sorted for binary search.  A text gets the
language whose model needs the fewest bits a letter.  It is rejected when
that model needs more bits than it usually does for the closest other
language: then the text is in none of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.spelling import END, NGRAM_SCHEMA, UNICODE, count_ngrams, hashes, position, smooth, spelled
from cartilha.llm.tables import batches_of, in_turns, rows, stored

LONGEST = 5
RAREST = 2.0**-20  # n-grams below this share of their language are left out, so a model has at most 2 ** 20 of each size
EVIDENCE = 32  # letters from which on more letters make a prediction no surer
UNDETERMINED = "und"
CACHED_WORDS = 300_000
LEARNED_WORDS = 20_000  # at a time, so that the arrays of their characters stay small
COUNTED_WORDS = 100_000  # at a time, so that the arrays of their n-grams stay small
DETECTED = "struct<lang: string, score: double, bits: double, accepted: boolean>"
SCORED = "struct<lang: string, score: double, bits: double, needed: array<double>>"


class LanguageModels:
    """Scores words under every language at once and remembers words it has met."""

    def __init__(self, table: pd.DataFrame) -> None:
        self.labels = sorted(table["label"].unique())
        self._sizes = smooth(table, self.labels, LONGEST) if self.labels else []
        for s in self._sizes:
            s.probability, s.fallback = np.log2(s.probability), np.log2(s.fallback)
        self.limits = np.full(len(self.labels), np.inf)
        self._forget()

    def calibrate(self, usual: dict[str, list[float]]) -> None:
        """Set each language's highest accepted bits a letter from those that texts of the others usually need under it."""
        for i, lang in enumerate(self.labels):
            others = [bits[i] for other, bits in usual.items() if other != lang]
            if others:
                self.limits[i] = min(others)

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._scores = np.zeros((1024, len(self.labels) + 1))

    def _learn(self, words: list[str]) -> None:
        letters = ["".join(filter(str.isalpha, w)) for w in words]
        codes, place, starts = spelled(letters)
        ends = hashes(codes, LONGEST)
        score = np.full((len(codes), len(self.labels)), -np.log2(UNICODE))
        for size, s in enumerate(self._sizes, 1):
            use = np.flatnonzero(place >= max(1, size - 1))
            at, there = position(s.ngrams, ends[size][use])
            score[use[there]] = s.probability[at[there]]
            missed = use[~there]
            at, there = position(s.contexts, ends[size - 1][missed - 1] if size > 1 else np.zeros(len(missed), np.uint64))
            score[missed[there]] += s.fallback[at[there]]
        score[starts] = 0
        counted = np.fromiter(map(len, letters), np.int64, len(letters))
        first = len(self._known)
        while len(self._scores) < first + len(words):
            self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
        sums = np.add.reduceat(score, starts)
        sums[counted == 0] = 0
        self._scores[first : first + len(words), :-1] = sums
        self._scores[first : first + len(words), -1] = counted
        self._known.update(zip(words, range(first, first + len(words))))

    def bits(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, float]]:
        """Bits a letter under each language, and the number of letters, of each text."""
        if len(self._known) > CACHED_WORDS:
            self._forget()
        split = [(t or "").lower().split() for t in texts]
        new = list(set().union(*split) - self._known.keys())
        for first in range(0, len(new), LEARNED_WORDS):
            self._learn(new[first : first + LEARNED_WORDS])
        for words in split:
            sums = self._scores[np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))].sum(0)
            yield -sums[:-1] / max(1.0, sums[-1]), float(sums[-1])

    def detect(self, texts: list[str | None]) -> Iterator[tuple[str, float, float, bool]]:
        """Language, score from 0 to 1, bits a letter and acceptance of each text."""
        for lang, score, bits, needed in self.scored(texts):
            yield lang, score, bits, needed is not None and bool(bits <= self.limits[self.labels.index(lang)])

    def scored(self, texts: list[str | None]) -> Iterator[tuple[str, float, float, np.ndarray | None]]:
        """Language, score from 0 to 1, and bits a letter of each text, then those under each language; None without letters."""
        for bits, letters in self.bits(texts):
            if not letters or not len(bits):
                yield UNDETERMINED, 0.0, 0.0, None
                continue
            best = int(np.argmin(bits))
            score = 1 / np.exp2((bits[best] - bits) * min(letters, EVIDENCE)).sum()
            yield self.labels[best], float(score), float(bits[best]), bits


def train_language_models(labelled: DataFrame) -> LanguageModels:
    """Models, and their limits of rejection, from every row of ``labelled`` (text, lang) that has both."""
    source = _labelled(labelled)
    models = _count_models(source)
    models.calibrate(_usual_bits(models, source))
    return models


def _labelled(df: DataFrame) -> DataFrame:
    return df.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()


def _count_models(source: DataFrame) -> LanguageModels:
    """Models that have no limits of rejection yet."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, kinds = defaultdict(Counter), pa.schema([("label", pa.string()), ("size", pa.int32()), *((c, pa.int64()) for c in ("ngram", "context", "suffix", "n"))])

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in words.items():
                if own:
                    yield pa.RecordBatch.from_pandas(count_ngrams(lang, list(own), np.array(list(own.values())), LONGEST), kinds, preserve_index=False)
            words.clear()

        for turn in in_turns(rows(batches), 1 << 22):
            for lang, text in turn:
                words[lang].update(text.lower().split())
            if sum(map(len, words.values())) > COUNTED_WORDS:
                yield from counted()
        yield from counted()

    grams = source.mapInArrow(count, NGRAM_SCHEMA).groupBy("label", "size", "ngram", "context", "suffix").agg(F.sum("n").alias("n"))
    letters = F.max(F.when(F.col("size") == 1, F.col("total")))
    totals = grams.groupBy("label", "size").agg(F.sum("n").alias("total")).groupBy("label").agg(letters.alias("letters"))
    return LanguageModels(grams.join(totals, "label").where(F.col("n") >= RAREST * F.col("letters")).drop("letters").toPandas())


def _usual_bits(models: LanguageModels, source: DataFrame) -> dict[str, list[float]]:
    """Median bits a letter, under each language, of all different texts of a language."""
    if not models.labels:
        return {}
    shared = source.sparkSession.sparkContext.broadcast(models)
    bits = [f"bits{i}" for i in range(len(models.labels))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for turn in in_turns(rows(batches), 1 << 22):
                for (lang, _, key), (needed, letters) in zip(turn, shared.value.bits([text for _, text, _ in turn])):
                    if letters:
                        yield lang, key, *needed.tolist()

        yield from batches_of(["lang", "key", *bits], [pa.string(), pa.int64(), *[pa.float64()] * len(bits)], found())

    keyed = source.select("lang", "text", F.xxhash64("text").alias("key"))
    measured = keyed.mapInArrow(measure, ", ".join(["lang string", "key long", *(f"{b} double" for b in bits)]))
    return _medians(measured, bits)


def _medians(measured: DataFrame, bits: list[str]) -> dict[str, list[float]]:
    """Medians over the different texts (key) of each lang; their rank is exact to one part in 10,000."""
    texts = measured.groupBy("lang", "key").agg(*(F.max(b).alias(b) for b in bits))
    medians = texts.groupBy("lang").agg(*(F.percentile_approx(b, 0.5, 10_000).alias(b) for b in bits))
    return {lang: list(needed) for lang, *needed in medians.collect()}


def detector(models: LanguageModels, df: DataFrame):
    """A function from a text column to its DETECTED struct.

    Texts that are null or have no letters are "und" with score 0, rejected;
    so is every text when no labelled row was given.
    """
    shared = df.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(DETECTED)
    def detect(text: pd.Series) -> pd.DataFrame:
        found = [x for turn in in_turns(((0, t or "") for t in text), 1 << 22) for x in shared.value.detect([t for _, t in turn])]
        return pd.DataFrame(found, columns=["lang", "score", "bits", "accepted"])

    return detect.asNondeterministic()  # so that a filter on its result doesn't run it twice


def identify_languages(docs: DataFrame, learned: Column) -> DataFrame:
    """``docs`` without text and lang, but with ``found``, the DETECTED language of each text.

    Gives what a ``detector`` gives with models of the rows where ``learned``
    holds.  Each text is scored only once: the limits of rejection come from
    the scores of the learned ones.
    """
    models = _count_models(_labelled(docs.where(learned)))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(SCORED)
    def score(text: pd.Series) -> pd.DataFrame:
        found = [x for turn in in_turns(((0, t or "") for t in text), 1 << 22) for x in shared.value.scored([t for _, t in turn])]
        return pd.DataFrame(found, columns=["lang", "score", "bits", "needed"])

    kept = [c for c in docs.columns if c not in ("text", "lang")]
    label = F.when(learned, F.col("lang").cast("string")).alias("_label")
    key = F.xxhash64(F.col("text").cast("string")).alias("_key")
    scored = stored(docs.select(*kept, label, key, score("text").alias("_scored")), "languages")
    needed, bits = F.col("_scored.needed"), [f"bits{i}" for i in range(len(models.labels))]
    if bits:
        measured = scored.where(F.col("_label").isNotNull() & needed.isNotNull())
        columns = (F.col("_label").alias("lang"), F.col("_key").alias("key"), *(needed[i].alias(b) for i, b in enumerate(bits)))
        models.calibrate(_medians(measured.select(*columns), bits))
    limits = F.create_map(*(F.lit(x) for pair in zip(models.labels, map(float, models.limits)) for x in pair)) if bits else F.lit(None).cast("map<string, double>")
    accepted = needed.isNotNull() & F.coalesce(F.col("_scored.bits") <= limits[F.col("_scored.lang")], F.lit(False))
    found = F.struct("_scored.lang", "_scored.score", "_scored.bits", accepted.alias("accepted"))
    return scored.select(*kept, found.alias("found"))
