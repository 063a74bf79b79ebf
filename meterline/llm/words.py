"""Words of whole texts as 64-bit numbers, for counting and comparing word sequences in NumPy.

A word is a run of characters other than the blank and U+0009 to U+000D, which
is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

from meterline.llm.batches import Remembered

REMEMBERED_WORDS = 400_000
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that each place in a sequence changes the sum in its own way

_numbers = Remembered(xxh64_intdigest, REMEMBERED_WORDS)


def word_numbers(text: bytes) -> np.ndarray:
    """One 64-bit number per word of a UTF-8 text, equal for equal words."""
    words = text.split()
    return np.fromiter(map(_numbers.__getitem__, words), np.uint64, len(words))


def sequences(numbers: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit number per run of ``width`` words, equal for equal runs."""
    count = len(numbers) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = numbers[:count]
    for place in range(1, width):
        mixed = mixed * _STEP + numbers[place:place + count]
    return mixed


def repeated_words(numbers: np.ndarray, width: int) -> int:
    """How many words stand in a run of ``width`` words that the text holds at least twice."""
    runs = sequences(numbers, width)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    edges = np.zeros(len(numbers) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))
