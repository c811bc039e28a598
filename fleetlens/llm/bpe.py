"""Byte-pair encoding with a published byte-level vocabulary file.

A text is split into pieces (words with their leading blank, numbers, signs,
white space), and each piece is merged pair by pair, lowest rank first. The
special tokens of the vocabulary are recognised inside texts.
"""

from __future__ import annotations

import heapq
import json
import os
import re

import regex

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

#: The published split pattern of byte-level vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters with the Unicode property White_Space.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: No piece crosses from a visible character to white space, so texts may be cut there.
CHUNKS = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
BLANKS = re.compile(f"[{_BLANK}]*")

#: Pieces of more bytes are merged with a queue, which pays off only there.
LONG_PIECE = 200

#: Sorts after every (rank, made token).
NEVER = (float("inf"), -1)


def default_vocabulary_path() -> str:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _letter_bytes() -> dict[str, int]:
    """Vocabulary files write each byte as one visible letter: itself if it is visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def pieces(chunk: str) -> list[str]:
    """The pieces of a chunk of text; most chunks are one word, which needs no pattern."""
    return [chunk] if (chunk[1:] if chunk[0] == " " else chunk).isalpha() else PIECES.findall(chunk)


class Remembered(dict):
    """A bounded memory: when it is full, what was not used since the last time is forgotten."""

    def __init__(self, limit: int):
        super().__init__()
        self._limit, self._older = limit // 2, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self.find(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class Vocabulary:
    """Tokens, merge ranks and special tokens of one byte-level vocabulary.

    ``tokens[i]`` is the byte string of token ``i``; ``halves[i]`` are the two
    tokens it was merged from, and ``rank[i]`` when (-1 for single bytes).
    """

    def __init__(self, tokens: dict[str, int], merges: list, specials: dict[str, int]):
        letters = _letter_bytes()
        self.ids = {bytes(letters[c] for c in token): i for token, i in tokens.items()}
        self.specials = specials
        size = max([*self.ids.values(), *specials.values()]) + 1
        self.tokens = [b""] * size
        for token, i in self.ids.items():
            self.tokens[i] = token
        for token, i in specials.items():
            self.tokens[i] = token.encode()
        self.bytes = [self.ids[bytes([b])] for b in range(256)]
        self.rank = [-1] * size
        self.halves: list[tuple[int, int] | None] = [None] * size
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = (self.ids[bytes(letters[c] for c in half)] for half in (pair.split(" ") if isinstance(pair, str) else pair))
            made = self.ids[self.tokens[left] + self.tokens[right]]
            self.merges[left, right] = rank, made
            self.rank[made], self.halves[made] = rank, (left, right)
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        with open(path or default_vocabulary_path(), encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        return cls({t: i for t, i in model["vocab"].items() if t not in specials}, model["merges"], specials)

    def parts(self, text: str) -> list[str]:
        """The text cut at special tokens: ordinary text at even positions, special tokens at odd ones."""
        return self._special.split(text) if self._special else [text]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids, special tokens included; bytes that are no valid text become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I"))).decode("utf-8", "replace")

    def merge(self, piece: bytes) -> list[int]:
        """The token ids of one piece: neighbours are merged lowest rank first, leftmost first among equals."""
        ids = [self.bytes[b] for b in piece]
        if len(ids) > LONG_PIECE:
            return self._merge_long(ids)
        merges = self.merges
        due = [merges.get(pair, NEVER) for pair in zip(ids, ids[1:])]
        while due and (first := min(due)) is not NEVER:
            i = due.index(first)
            ids[i : i + 2] = [first[1]]
            del due[i]
            if i < len(due):
                due[i] = merges.get((ids[i], ids[i + 1]), NEVER)
            if i:
                due[i - 1] = merges.get((ids[i - 1], ids[i]), NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for long pieces: a queue of due merges, in time n log n."""
        merges, end = self.merges, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(merges[pair][0], i, merges[pair][1], pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, i, made, (a, b) = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= end or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < end and (pair := (ids[left], ids[right])) in merges:
                    heapq.heappush(queue, (merges[pair][0], left, merges[pair][1], pair))
        return [i for i in ids if i >= 0]
