"""Hashed word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

# Bytes of text split into words at once, and word hashes remembered by a task.
SLICE_BYTES = 4_000_000
MAX_REMEMBERED = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


class WordHashes(dict):
    """64-bit hashes of words, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of_text(self, text: str) -> np.ndarray:
        """Hashes of the words of ``text``: ASCII letters in lower case, split at ASCII white space."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
        parts = [np.fromiter(map(self.__getitem__, words), np.uint64, len(words)) for words in _words(text.encode().lower())]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _words(data: bytes) -> Iterator[list[bytes]]:
    begin = 0
    while begin < len(data):
        end = data.find(b" ", begin + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[begin:end].split()
        begin = end


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text if it is shorter."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        runs = (runs ^ words[k : len(words) - width + 1 + k]) * MIX
        runs ^= runs >> SHIFT
    return np.unique(runs)
