"""A read-only lexicon of words and their token ids in one memory-mapped file.

The words are stored as a minimal acyclic transducer: words share their
prefixes and their suffixes, and every arc says how many words sort before
those behind it. Summing these numbers along a word's path gives the word's
position in sorted order, which indexes a table of token ids.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable

import numpy as np


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The file content for ``(word, token ids)`` entries; repeated words keep their first entry."""
    table: dict[bytes, list[int]] = {}
    for word, ids in entries:
        table.setdefault(word, ids)
    words = sorted(table)

    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, ((label, target), ...)), targets before their sources

    def settle(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The number of the state with this behaviour; equal states are stored once."""
        state = (final, tuple(arcs))
        if state not in known:
            known[state] = len(states)
            states.append(state)
        return known[state]

    path: list[list] = [[False, []]]  # states on the current word's path that may still get arcs
    previous = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        while len(path) > shared + 1:
            final, arcs = path.pop()
            path[-1][1].append((previous[len(path) - 1], settle(final, arcs)))
        path.extend([False, []] for _ in word[shared:])
        if word or b"" in table:
            path[-1][0] = True
        previous = word
    root = settle(*path[0])

    below = []  # words that can be completed from each state
    starts, labels, targets, skips = [0], bytearray(), [], []
    for final, arcs in states:
        count = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skips.append(count)
            count += below[target]
        below.append(count)
        starts.append(len(labels))
    offsets = np.cumsum([0, *(len(table[w]) for w in words)])
    parts = [starts, targets, skips, [int(final) for final, _ in states], offsets, [i for w in words for i in table[w]]]
    header = [root, len(labels), *map(len, parts)]
    return b"".join(np.asarray(p, "<u4").tobytes() for p in (header, *parts)) + bytes(labels)


class Lexicon:
    """Looks words up in a memory-mapped lexicon file; processes on one machine share its pages."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._file)
        header = numbers[:32].cast("I")
        self._root, arcs = header[0], header[1]
        views, at = [], 32
        for length in header[2:]:
            views.append(numbers[at : at + 4 * length].cast("I"))
            at += 4 * length
        self._starts, self._targets, self._skips, self._final, self._offsets, self._ids = views
        self._labels = at
        assert at + arcs == len(self._file)

    def get(self, word: bytes) -> list[int] | None:
        """The token ids stored for a word, or None."""
        state, position, find, base = self._root, 0, self._file.find, self._labels
        for i in range(len(word)):
            at = find(word[i : i + 1], base + self._starts[state], base + self._starts[state + 1])
            if at < 0:
                return None
            position += self._skips[at - base]
            state = self._targets[at - base]
        if not self._final[state]:
            return None
        return self._ids[self._offsets[position] : self._offsets[position + 1]].tolist()
