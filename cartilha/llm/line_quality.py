"""Quality rules: damaged texts, and lines that too many documents of one source share.

All of it is Spark SQL functions.  Lines are compared by a hash of their
normalised text.  A line above the limit is boilerplate and is removed; a
document that loses most of its words this way is rejected.  Near copies of
one text share most of their lines too.  So that one of them stays, a
document keeps the lines that it is the first to hold if it would lose too
much without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.personal_data import bound
from cartilha.llm.tables import stored, whole_text

WORD = r"[^\x20\x09-\x0D]+"
FEWEST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated three-word windows
LINE_DOCUMENTS = 20  # a line is boilerplate in more documents of its source than this, however large the source
LEAST_LEFT = 0.25  # share of words that must remain


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Each window becomes one long: its hash, with its place in as many low bits
    as places need.  Sorting brings equal windows together.
    """
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def among(held: Column) -> Column:
        w, high = held["words"], held["high"]

        def key(i: Column) -> Column:
            return F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(high).bitwiseOR(i)

        def repeated(keys: Column) -> Column:
            def twin(x: Column, i: Column) -> Column:
                return (x.bitwiseXOR(F.get(keys, i + 1)).bitwiseAND(high) == 0) | (x.bitwiseXOR(F.get(keys, i - 1)).bitwiseAND(high) == 0)

            return F.sort_array(F.transform(F.filter(keys, twin), lambda x: x.bitwiseAND(F.bitwise_not(high))))

        places = F.sequence(F.lit(0).cast("long"), F.size(w).cast("long") - 3)
        return bound(bound(F.sort_array(F.transform(places, key)), repeated), covered)

    def marked(w: Column) -> Column:
        high = F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size(w))))
        return F.when(F.size(w) > 2, bound(F.struct(w.alias("words"), high.alias("high")), among)).otherwise(F.lit(0).cast("long"))

    return bound(words, marked)


def _normalised(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def _features(text: Column) -> Column:
    """Counts over the whole text; see ``judge_quality``."""
    def count(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def split(trimmed: Column) -> Column:
        return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))

    return bound(bound(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), split), count)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bound(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long")


def common_lines(docs: DataFrame) -> DataFrame:
    """The common lines of each document (key, source, text) that has any: key and lines (line, n_words, first).

    ``first`` tells that no document with a smaller key has the line.

    Equal texts count once for a line, so that copies of a document don't make
    its lines look like boilerplate.
    """
    def described(line: Column) -> Column:
        return F.struct(_normalised(line).alias("line"), F.size(F.split(F.trim(line), r"[\x20\x09-\x0D]+")).alias("n_words"))

    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)), described)
    own = docs.select("key", F.coalesce("source", F.lit("")).alias("source"), F.explode(lines).alias("held"))
    own = stored(own.select("key", "source", "held.line", "held.n_words"), "lines")
    common = own.groupBy("source", "line").agg(F.count_distinct("key.text_hash").alias("n"), F.min("key").alias("first_key")).where(F.col("n") > LINE_DOCUMENTS).drop("n")
    held = F.struct("line", "n_words", (F.col("key") == F.col("first_key")).alias("first"))
    return own.join(common, ["source", "line"]).groupBy("key").agg(F.collect_list(held).alias("lines"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row with its text and source and a key that equal rows share; its columns lie in ``row``."""
    text = whole_text()
    return docs.select(F.struct("*").alias("row"), "doc_id", text.alias("text"), F.col("source").cast("string").alias("source"), F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.xxhash64(text).alias("text_hash")).alias("key"))


def _judged(docs: DataFrame, carried: list[str]) -> DataFrame:
    keyed = _keyed(docs)
    once = keyed.select("key", "source", "text")
    symbols = F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long")
    counted = keyed.select("key", *carried, _features(F.col("text")).alias("f"), symbols.alias("n_symbols"), _repeated_lines(F.col("text")).alias("n_dup_lines"))
    removed = common_lines(once).withColumnRenamed("key", "removed_key")
    # Without any of its common lines, or else with those that it is the first to hold.
    later = F.filter("lines", lambda x: ~x["first"])
    lost, lost_later = (F.coalesce(F.aggregate(held, F.lit(0), lambda n, x: n + x["n_words"]), F.lit(0)) for held in (F.col("lines"), later))
    n, repeats = F.col("f.n_words"), F.col("f.n_repeat_words")
    failed = (n < FEWEST_WORDS) | (100 * repeats > 100 * MOST_REPEATED * n)
    return counted.join(removed, F.col("key") == F.col("removed_key"), "left").select(
        *carried, F.when(n - lost >= LEAST_LEFT * n, F.col("lines")).otherwise(later).alias("lines"), n.alias("n_words"), F.col("f.word_chars").alias("word_chars"), "n_symbols", "n_dup_lines", repeats.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (n - lost_later >= LEAST_LEFT * n)).alias("kept"),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, source).

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in repeated
    three-word windows), base_failed (too short or mostly repetition) and kept.
    Null texts are empty and fail; null sources are one source.
    """
    return _judged(docs.select("doc_id", "text", "source"), ["doc_id"]).drop("lines")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, and without common lines in their text."""
    found = _judged(docs, ["row", "text"]).where("kept")
    left = F.filter(F.split("text", "\n"), lambda line: ~F.exists("lines", lambda x: x["line"] == _normalised(line)))
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
