"""Token ids of whole texts under a word-level BPE vocabulary, encoded word by word.

The vocabulary splits every text at white space first, so a text's ids are
the ids of its words in a row.  Each worker keeps the ids of words it has met
and asks the ``tokenizers`` library for new words only.
"""

from __future__ import annotations

import functools
import os
import string
from array import array

from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000
LONGEST_CACHED = 64
CLOSING = string.punctuation.replace("'", "")  # an apostrophe may begin a token such as 's


def vocabulary_path(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """A vocabulary file's path; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """Byte values as byte-level vocabularies write them: printable Latin-1 as itself, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(rest)) for b in range(256)}


def _is_plain(word: str) -> bool:
    """Only letters of the Latin blocks: they are composed already and each has one letter as lower case."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0250" and "\u0130" not in word)


class WordIds(dict):
    """Word -> ids as unsigned 32-bit integers in a row."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._model = self._tokenizer.model
        self._letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(CLOSING)
        if not _is_plain(stem):
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif stem != word:  # punctuation after a letter is a token run of its own
            ids = self[stem] + self[word[len(stem) :]]
        elif (lower := word.lower()) != word:
            ids = self[lower]
        else:
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
            ids = array("I", [token.id for token in self._model.tokenize(spelled)]).tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as the empty text."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.cache
def word_ids(path: str) -> WordIds:
    """One cache per worker process and vocabulary."""
    return WordIds(path)
