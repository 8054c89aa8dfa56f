"""Token groups, links and pair counts against a plain version that encodes whole texts at once."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartilha.llm import token_alignment
from cartilha.llm.token_alignment import BYTE_LEVEL, PIECES, align_tokens
from cartilha.llm.word_tokens import byte_letters, vocabulary_path

ODD_TEXTS = [
    None, "", " ", "   ", "\n", "a", "a\n\nb\n\n\nc", " leading  and trailing  ", "tab\t two\t  spaces", "I'll say it's 12,345.67!", "é ﬁ 漢字かな 🙂🙂  x",
    "control\x1c char\x85 here​ too", "a▁b marks a space of its own", "<|endoftext|> and <s> </s> <unk> are ordinary text", "<0x41>A", "word " * 3000, "aaaaaaaaab" * 500, "\r\nwindows\r\nlines", "　 wide",
]


def aligned_texts(texts: dict) -> dict:
    """The expected columns of each text, by comparing byte ranges of whole texts."""
    own, other = Tokenizer.from_file(vocabulary_path(name=BYTE_LEVEL)), SentencePieceProcessor(model_file=vocabulary_path(name=PIECES))
    own.encode_special_tokens = True
    value = {letter: b for b, letter in byte_letters().items()}

    def ranges(pieces: list[bytes]) -> list[tuple[int, int]]:
        ends = [0]
        for p in pieces:
            ends.append(ends[-1] + len(p))
        return list(zip(ends, ends[1:]))

    counts, found = Counter(), {}
    for key, text in texts.items():
        a, b = (own.encode(f" {text}", add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        bytes_a = [bytes(value[c] for c in own.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        at_a, at_b = ranges(bytes_a), ranges(bytes_b)
        groups, links, i, j = [], [], 0, 0
        for cut in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            last_i, last_j = (next(n for n, (_, e) in enumerate(at) if e == cut) + 1 for at in (at_a[i:], at_b[j:]))
            sides = list(zip(a[i:], at_a[i:]))[:last_i], list(zip(b[j:], at_b[j:]))[:last_j]
            groups.append("|".join(",".join(str(token) for token, _ in side) for side in sides))
            links += [(x, y) for x, (s, e) in sides[0] for y, (t, f) in sides[1] if max(s, t) < min(e, f)]
            i, j = i + last_i, j + last_j
        counts.update(links)
        found[key] = a, b, groups, links
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return {
        key: (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for key, (a, b, groups, links) in found.items()
    }


def test_alignment_equals_the_comparison_of_byte_ranges(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 2000)  # several tables of words a task
    rng = random.Random(5)
    words = ["the", "Überraschung", "naïve", "reading", "palavra", "данные", "x1y2", "--", "...", "school's", "ação", "\n", "  "]
    texts = dict(enumerate([*ODD_TEXTS, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80)), "the reading", "the reading"]))
    docs = spark.createDataFrame([(i, t, -1) for i, t in texts.items()], "doc_id long, text string, chunk int").repartition(3)
    found = align_tokens(docs, vocabulary_path(name=BYTE_LEVEL), vocabulary_path(name=PIECES))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == aligned_texts(texts)
    assert align_tokens(docs.limit(0), vocabulary_path(name=BYTE_LEVEL), vocabulary_path(name=PIECES)).count() == 0
