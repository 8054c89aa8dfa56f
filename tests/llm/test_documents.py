"""Language, scores, near duplicates, personal data, quality and the pipeline, on small rows with odd ones among them."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cartilha.llm import near_text
from cartilha.llm.language import detector, identify_languages, train_language_models
from cartilha.llm.line_quality import judge_quality, keep_good_documents
from cartilha.llm.near_text import aligned_share, near_duplicates, word_codes
from cartilha.llm.near_vectors import near_duplicate_vectors
from cartilha.llm.personal_data import find_personal_data, redacted
from cartilha.llm.text_model import PRIOR, score_texts


def documents(spark, data_root, scale="sf0.001"):
    return spark.read.parquet(f"{data_root}/{scale}/documents.parquet")


def test_languages_of_held_out_documents(spark, data_root):
    docs = documents(spark, data_root, "sf0.01").withColumn("held_out", F.col("doc_id") % 3 == 1)
    models = train_language_models(docs.where("not held_out"))
    found = docs.where("held_out").select("lang", detector(models, docs)("text").alias("found"))
    right, n = found.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int")), F.count("*")).first()
    assert n > 300 and right > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("123 !!",), ("привет мир " * 20,)], "text string")
    assert [(r.f.lang, r.f.accepted) for r in odd.select(detector(models, docs)("text").alias("f")).collect()][:3] == [("und", False)] * 3
    assert not odd.select(detector(models, docs)("text").alias("f")).collect()[3].f.accepted
    untaught = train_language_models(docs.limit(0))
    assert odd.select(detector(untaught, docs)("text").alias("f")).first().f.lang == "und"


def test_languages_scored_once_equal_the_detector(spark, data_root):
    made_up = spark.createDataFrame([(-1, None, "pt"), (-2, "123 !!", "en"), (-3, "привет мир " * 20, None), (-4, "", None)], "doc_id long, text string, lang string")
    docs = documents(spark, data_root).select("doc_id", "text", "lang").unionByName(made_up)
    for learned in (F.col("doc_id") % 3 != 1, F.lit(False)):
        models = train_language_models(docs.where(learned))
        expected = docs.select("doc_id", detector(models, docs)("text").alias("found"))
        found = identify_languages(docs, learned)
        assert found.columns == expected.columns
        assert sorted(found.collect()) == sorted(expected.collect())


def test_rejection_limits_do_not_depend_on_row_order(spark):
    rng = random.Random(4)
    letters = {"aa": "abcdefgh", "bb": "mnopqrst"}
    rows = [(lang, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(12))) for lang, n in (("aa", 2100), ("bb", 60)) for _ in range(n)]
    limits = [train_language_models(spark.createDataFrame(r, "lang string, text string").coalesce(1)).limits for r in (rows, rows[::-1])]
    assert np.isfinite(limits[0]).all() and np.allclose(*limits)


def test_rejection_limits_come_from_all_texts(spark):
    rng = random.Random(5)
    made_up = {"aa": "abcdefgh", "bb": "mnopqrst"}
    texts = [(lang, " ".join("".join(rng.choices(letters, k=5)) for _ in range(12))) for lang, letters in made_up.items() for _ in range(301)]
    models = train_language_models(spark.createDataFrame(texts + texts[:50] * 9, "lang string, text string"))
    for i, lang in enumerate(models.labels):
        others = [bits[i] for bits, _ in models.bits([text for other, text in texts if other != lang])]
        assert models.limits[i] == np.median(others)


def test_base_scores_equal_plain_counts(spark):
    texts = {1: "The cat sat", 2: None, 3: "", 4: "the dog", 5: "new words " + "z" * 5000}
    docs = spark.createDataFrame([(i, t, i != 5) for i, t in texts.items()], "doc_id long, text string, training boolean")
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in texts.items()}
    counts = collections.Counter(w for i, ws in tokens.items() if i != 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for r in score_texts(docs).collect():
        want = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, want) and r.train_tokens == n
        assert r.n_tokens == len(tokens[r.doc_id]) and r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id])
        assert math.isfinite(r.score) and r.score < 0
    assert score_texts(docs.withColumn("training", F.lit(None).cast("boolean"))).where("n_known > 0").count() == 0
    assert score_texts(docs.limit(0)).count() == 0


def plain_score(texts, text):
    """The automaton's score by its formulas alone, word after word."""
    training = [(t or "").lower().encode().split() + [b""] for t in texts]
    words, pairs = collections.Counter(w for t in training for w in t), collections.Counter((a, b) for t in training for a, b in zip([b"", *t], t))
    tokens, grams = sum(words.values()), [collections.Counter() for _ in range(4)]
    for word in words:
        marked = b"\xff\xff" + word + b"\xff"
        for i in range(2, len(marked)):
            for size in range(4):  # the last size bytes
                grams[size][marked[i + 1 - size : i + 1]] += 1
    after = [collections.Counter() for _ in range(3)]
    for size in (1, 2, 3):
        for gram, n in grams[size].items():
            after[size - 1][gram[:-1]] += n

    def spelled(word):
        marked, total = b"\xff\xff" + word + b"\xff", 0.0
        for i in range(2, len(marked)):
            p = 1 / 256
            for size in (1, 2, 3):
                gram = marked[i + 1 - size : i + 1]
                p = (grams[size][gram] + PRIOR * p) / (after[size - 1][gram[:-1]] + PRIOR)
            total += math.log10(p)
        return total

    score, before = 0.0, b""
    for word in (text or "").lower().encode().split() + [b""]:
        root = math.log10((words[word] - 0.6) / tokens) if words[word] else math.log10(0.6 * len(words) / tokens) + spelled(word)
        failure = math.log10(PRIOR / (words[before] + PRIOR))
        n = pairs[before, word]
        score += math.log10(n / (words[before] + PRIOR) + 10 ** (failure + root)) if n else failure + root
        before = word
    return score


def test_scores_equal_the_formulas_in_any_chunks(spark, monkeypatch):
    rng = random.Random(8)
    known = ["the", "cat", "sat", "on", "a", "mat", "não", "x" * 300]
    texts = [" ".join(rng.choices(known, k=rng.randint(0, 40))) for _ in range(60)] + [None, "", " \n", "The CAT sat"]
    asked = ["the cat sat", "the zebra sat on não-words", "привет", None, "the cat sat"]  # repeated rows have a score each
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i // 2, t, False) for i, t in enumerate(asked)] + [(None, "a mat", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").withColumn("score", F.lit("another column"))
    want = sorted(plain_score(texts, t) for _, t, _ in rows)
    for size, part in ((1 << 21, 16 << 20), (50, 300)):
        monkeypatch.setattr("cartilha.llm.text_model.CHUNK_TOKENS", size)
        monkeypatch.setattr("cartilha.llm.text_model.PART_BYTES", part)
        found = score_texts(docs).collect()
        assert np.allclose(sorted(r.score for r in found), want, rtol=1e-5)
        assert collections.Counter(r.doc_id for r in found) == collections.Counter(i for i, _, _ in rows)


def test_word_order_counts_and_context_helps_on_held_out_texts(spark, data_root):
    docs = documents(spark, data_root, "sf0.01").select("doc_id", "text", (F.col("doc_id") % 10 != 0).alias("training"))
    mixed = docs.where("training").select((-F.col("doc_id")).alias("doc_id"), F.array_join(F.shuffle(F.split("text", r"\s+")), " ").alias("text"), F.lit(False))
    found = {r.doc_id: r for r in score_texts(docs.union(mixed)).collect()}
    held = [r for i, r in found.items() if i > 0 and i % 10 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    long = [i for i, r in found.items() if i < 0 and r.n_tokens > 50]
    assert long and all(found[i].score < found[-i].score for i in long)


def _common(a, b):
    above = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        above = row
    return above[-1]


def test_alignment_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(400):
        a = [rng.randrange(30) for _ in range(rng.randint(1, 50))]
        b = [x for x in a if rng.random() > 0.05] + [rng.randrange(30)]
        common = _common(a, b)
        want, got = common / (len(a) + len(b) - common), aligned_share(np.array(a), np.array(b))
        assert got == want if want >= 0.8 else got < 0.8


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(2)
    text = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    near = text[:100] + ["changed"] + text[101:]
    rows = [(5, " ".join(text)), (2, " ".join(near).upper()), (9, " ".join(text)), (1, " ".join(reversed(text))), (7, None), (8, ""), (None, "a b"), (3, "a b"), (4, "a, b.")]
    got = {r.doc_id: (r.class_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {5: (2, False), 2: (2, True), 9: (2, False), 1: (1, True), 7: (7, True), 8: (8, True), None: (None, True), 3: (3, True), 4: (3, False)}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _edited(rng, text, n):
    at = set(rng.sample(range(len(text)), n))
    return [f"e{rng.randrange(10**9)}" if i in at else w for i, w in enumerate(text)]


def _classes(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}


def test_edited_copies_join_an_original_in_their_middle(spark):
    rng = random.Random(7)
    text = [f"w{i}" for i in range(400)]
    copies = [_edited(rng, text, 7) for _ in range(300)]
    assert set(_classes(spark, copies[:150] + [text] + copies[150:]).values()) == {0}


def test_near_duplicate_classes_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [[f"w{i}" for i in range(200)]]
    while len(texts) < 300:  # copies of copies, so that classes hang together by few links
        texts.append(_edited(rng, rng.choice(texts), rng.choice([5, 10, 24, 40])))
    rng.shuffle(texts)
    held = [word_codes(" ".join(t)) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(held):
        for j in range(i):
            if group[i] != group[j] and aligned_share(a, held[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 20
    assert _classes(spark, texts) == dict(enumerate(group))


def test_copies_with_one_changed_word_in_twenty_are_found(spark):
    rng = random.Random(9)
    originals = [[f"w{rng.randrange(5000)}" for _ in range(400)] for _ in range(100)]
    found = _classes(spark, originals + [_edited(rng, t, 20) for t in originals])
    assert sum(found[i] == found[100 + i] for i in range(100)) >= 90
    assert len({found[i] for i in range(100)}) == 100


def test_copies_without_spaces_are_found(spark):
    rng = random.Random(10)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000)) for _ in range(5)]
    found = _classes(spark, [[t] for t in texts + [t[:700] + "x" + t[701:] for t in texts]])
    assert found == {i: i % 5 for i in range(10)}


def test_only_words_of_texts_left_to_compare_are_moved(spark, monkeypatch):
    asked = {}

    def spied(ids, sketched, *columns, plain=getattr(near_text, "_of_texts", None)):
        found = plain(ids, sketched, *columns)
        asked[columns] = sorted(r.doc_id for r in found.collect())
        return found

    monkeypatch.setattr(near_text, "_of_texts", spied, raising=False)
    sketched = spark.createDataFrame([(i, bytes(20), [7, i]) for i in range(50)], "doc_id long, words binary, sketches array<long>")
    groups = spark.createDataFrame([(7, 1, 1), (7, 2, 1), (8, 3, 1), (8, 4, 1)], "sketch long, doc_id long, load long")
    classes = spark.createDataFrame([(3, 3), (4, 3)], "id long, component_id long")
    links = near_text._remaining_links(groups, classes, sketched).collect()
    assert [sorted(link) for link in links] == [[1, 2]]
    assert asked == {("words", "sketches"): [1, 2]}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    held = [(i, (centres[i % 20] + 0.15 * rng.normal(size=8)).tolist(), i % 2) for i in range(400)]
    held += [(400, held[0][1], 0), (401, [0.0] * 8, 0), (402, None, 0), (403, held[0][1], None), (404, [math.nan] * 8, 0), (405, [1.0], 0), (406, [None, 1.0], 0)]
    links, group = collections.Counter(), {i: i for i, *_ in held}
    whole = [(i, np.array(v), k) for i, v, k in held if i not in (401, 402, 403, 404, 405, 406)]
    for n, (i, a, k) in enumerate(whole):
        for j, b, m in whole[:n]:
            if k == m and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {x: low if g == high else g for x, g in group.items()}
    got = near_duplicate_vectors(spark.createDataFrame(held, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links[i], group[i], group[i] == i) for i in group}
    assert sum(links.values()) > 100


def test_personal_data_of_odd_texts(spark):
    # Made-up addresses and numbers; the card number is the usual test number.
    rows = [(1, "é\U0001f600x@y.z 1.2.3.4 999.1.1.1 4111 1111 1111 1111"), (2, None), (3, ""), (4, "1" * 20000 + " " + "a" * 20000 + "@"), (5, "a@" + ".".join(["b"] * 20000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {1: [("email", 2, 7), ("ip", 8, 15), ("card_number", 26, 45)], 2: [], 3: [], 4: [], 5: [("email", 0, 40001)]}
    text = docs.where("doc_id < 3").select("doc_id", redacted(F.col("text")).alias("t")).collect()
    assert {r.doc_id: r.t for r in text} == {1: "é\U0001f600<EMAIL> <IP> 999.1.1.1 <CARD_NUMBER>", 2: None}


def test_a_heading_speaks_for_its_whole_list(spark):
    # Made-up numbers and tokens.
    ids, tokens = [f"{i}23-45-6789" for i in range(1, 9)], ["a1B2" * 6, "c3D4" * 6]
    texts = {1: "SSN: " + ", ".join(ids), 2: f"{ids[0]} is my SSN", 3: "Tokens:\n" + "\n".join(tokens), 4: f"part {ids[0]}, {ids[1]}", 5: f"SSN {ids[0]}{' far away' * 9} {ids[1]}",
             6: "SSN: " + ", ".join(ids * 2000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {1: ids, 2: ids[:1], 3: tokens, 4: [], 5: ids[:1], 6: ids * 2000}
    clean = {r.doc_id: r.t for r in docs.select("doc_id", redacted(F.col("text")).alias("t")).collect()}
    assert clean[1] == "SSN: " + ", ".join(["<NATIONAL_ID>"] * 8) and clean[4] == texts[4]
    assert clean[3] == "Tokens:\n<SECRET>\n<SECRET>"


def test_an_account_number_ends_where_its_country_says(spark):
    # Example account numbers as banks print them.
    texts = {1: "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", 2: "GB82 WEST 1234 5698 7654 32 AND MORE", 3: "DE89370400440532013000", 4: "DE89 3704 0044 0532 0130 01"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    clean = {r.doc_id: r.t for r in docs.select("doc_id", redacted(F.col("text")).alias("t")).collect()}
    assert clean == {1: "IBAN <IBAN> BIC COBADEFFXXX", 2: "<IBAN> AND MORE", 3: "<IBAN>", 4: texts[4]}


def test_quality_counts_and_common_lines(spark):
    own = [" ".join(f"d{i}w{j}" for j in range(60)) for i in range(30)]
    rows = [(i, f"shared line of the site\n{t}", "s") for i, t in enumerate(own)]
    rows += [(100, "shared line of the site\n" * 9 + own[0], "s"), (101, None, None), (102, "a b c a b c", "s"), (103, "x\nx\n\n", "t")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, source string, lines string")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(got) == len(rows) and all(got[i].kept for i in range(30))
    assert (got[102].n_repeat_words, got[103].n_dup_lines, got[101].n_words, got[101].kept) == (6, 1, 0, False)
    kept = {r.doc_id: r for r in keep_good_documents(docs).collect()}
    assert kept[3].text == own[3] and kept[3].lines == "extra"


def test_a_common_line_may_be_the_longest_of_its_documents(spark):
    notice, footer = " ".join(f"notice{j}" for j in range(20)), "a shorter footer"
    own = ["\n".join(" ".join(f"d{i}w{j}x{k}" for k in range(10)) for j in range(8)) for i in range(25)]
    rows = [(i, f"{notice}\n{t}\n{footer}", "s") for i, t in enumerate(own)]
    rows += [(100 + i, "copied line\n" + own[0].replace("d0", "c"), "s") for i in range(25)]  # equal texts count once
    kept = {r.doc_id: r.text for r in keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [kept[i] for i in range(25)] == own
    assert len(kept) == 50 and kept[100] == rows[25][1]


def test_common_lines_of_a_large_source(spark):
    own = [" ".join(f"d{i}w{j}" for j in range(60)) for i in range(3000)]
    rows = [(i, f"shared line of the site\n{t}" if i < 25 else t, "s") for i, t in enumerate(own)]
    kept = {r.doc_id: r.text for r in keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == dict(enumerate(own))


def test_one_of_many_near_copies_stays(spark):
    rng = random.Random(11)
    text = [f"w{i}" for i in range(400)]

    def lines(words):
        return "\n".join(" ".join(words[i : i + 10]) for i in range(0, 400, 10))

    rows = [(i, lines(_edited(rng, text, 4)), "en", "s", 0) for i in range(40)] + [(i, None, "en", "s", 0) for i in (50, 50)]
    rows += [(60, lines([f"v{i}" for i in range(400)]), "en", "s", 0)] * 3 + [(None, lines([f"u{i}" for i in range(400)]), "en", "s", 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    good = corpus_pipeline.keep_good_quality(spark, docs, "")
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, good, "").collect()]
    assert len(kept) == 3 and {60, None} < set(kept)


def test_pipeline_runs_on_odd_documents(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < documents(spark, data_root, "odd").count()
