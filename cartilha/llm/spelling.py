"""Character n-grams of words: counting them and smoothing them by interpolated Kneser-Ney.

A word is read as a start mark, its characters and an end mark.  An n-gram is
a 64-bit polynomial hash; the hash of its context (all but the last
character) and of its suffix (all but the first) come with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

START, END = "\x02", "\x03"
BASE = 0x9E3779B97F4A7C15  # an odd factor; powers of it set characters apart by place
UNICODE = 0x110000
DISCOUNT = 0.6
NGRAM_SCHEMA = "label string, size int, ngram long, context long, suffix long, n long"


def mixed(codes: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values of code points."""
    x = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)


def spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all marked words in a row, each one's place in its word, and where words start."""
    codes = np.frombuffer("".join(f"{START}{w}{END}" for w in words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    return codes, np.arange(len(codes)) - np.repeat(starts, lengths), starts


def hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each size from 0, the hash of the n-gram that ends at each character."""
    values, found, factor = mixed(codes), [np.zeros(len(codes), np.uint64)], np.uint64(1)
    for size in range(1, longest + 1):
        longer = found[-1].copy()
        longer[size - 1 :] += values[: len(values) - size + 1] * factor
        found.append(longer)
        factor = np.uint64(int(factor) * BASE % 2**64)
    return found


def count_ngrams(label: str | None, words: list[str], weights: np.ndarray, longest: int) -> pd.DataFrame:
    """Weighted n-grams of up to ``longest`` characters, as rows of NGRAM_SCHEMA."""
    codes, place, _ = spelled(words)
    weight = np.repeat(weights, [len(w) + 2 for w in words])
    ends, found = hashes(codes, longest), []
    for size in range(1, longest + 1):
        at = np.flatnonzero(place >= size - 1)
        ngram, first, same = np.unique(ends[size][at], return_index=True, return_inverse=True)
        at, n = at[first], np.bincount(same, weight[at])
        context = ends[size - 1][at - 1] if size > 1 else np.zeros(len(at), np.uint64)
        found.append(pd.DataFrame({"size": np.int32(size), "ngram": ngram, "context": context, "suffix": ends[size - 1][at], "n": n.astype(np.int64)}))
    table = pd.concat(found, ignore_index=True)
    for name in ("ngram", "context", "suffix"):
        table[name] = table[name].to_numpy().view(np.int64)
    table.insert(0, "label", label)
    return table


@dataclass
class Smoothed:
    """The n-grams of one size: sorted hashes with a probability for each label, and the weight of falling back from a context."""

    ngrams: np.ndarray
    probability: np.ndarray
    suffix: np.ndarray
    contexts: np.ndarray
    fallback: np.ndarray


def position(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash stands among sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def smooth(table: pd.DataFrame, labels: list, longest: int) -> list[Smoothed]:
    """Interpolated Kneser-Ney estimates: shorter n-grams count in how many contexts they occur."""
    number = table["label"].map({label: i for i, label in enumerate(labels)}).to_numpy() if len(labels) > 1 else np.zeros(len(table), np.int64)
    hashed = {c: table[c].to_numpy().view(np.uint64) for c in ("ngram", "context", "suffix")}
    size_of, n = table["size"].to_numpy(), table["n"].to_numpy()
    below, below_keys, found = np.full((1, len(labels)), 1 / UNICODE), np.zeros(1, np.uint64), []
    for size in range(1, longest + 1):
        own, longer = np.flatnonzero(size_of == size), np.flatnonzero(size_of == size + 1)
        keys, first, same = np.unique(hashed["ngram"][own], return_index=True, return_inverse=True)
        context, suffix = hashed["context"][own][first], hashed["suffix"][own][first]
        count = np.zeros((len(keys), len(labels)))
        count[same, number[own]] = n[own]
        if size < longest:
            variety = np.zeros_like(count)
            at, there = position(keys, hashed["suffix"][longer])
            np.add.at(variety, (at[there], number[longer][there]), 1)
            count = np.where(variety > 0, variety, count)  # what starts a word has nothing before it
        if size == 1:
            at, there = position(keys, mixed(np.array([ord(START)])))
            count[at[there]] = 0  # the start mark is given, never predicted
        contexts, of = np.unique(context, return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(labels)))
        np.add.at(total, of, count)
        np.add.at(kinds, of, count > 0)
        fallback = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        lower = below[position(below_keys, suffix)[0]]
        probability = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[of] + fallback[of] * lower
        found.append(Smoothed(keys, probability, suffix, contexts, fallback))
        below, below_keys = probability, keys
    return found
