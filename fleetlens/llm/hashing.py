"""Word and shingle hashes of whole texts."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words remembered per Python worker; about 30 MB.
REMEMBERED = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words: what lies between ASCII white space, with A-Z in lower case."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def __reduce__(self):
        return WordHashes, ()

    def words(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        return np.fromiter(map(self.__getitem__, words), "u8", len(words))

    def shingles(self, text: str, size: int = 5) -> np.ndarray:
        """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer words."""
        words = self.words(text)
        if not len(words):
            return words
        size = min(size, len(words))
        mixed = np.zeros(len(words) - size + 1, "u8")
        for i in range(size):
            mixed = (mixed ^ words[i : len(words) - size + 1 + i]) * _MIX
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)
