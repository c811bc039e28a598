"""Exact token counts of texts and of all their prefixes, without building token sequences.

In byte-pair encoding, a sequence of tokens is the encoding of its text exactly
when every two neighbours are the encoding of theirs. The last token of a
prefix therefore fixes the encoding of the rest, and one pass over a piece
finds the last token, and so the token count, of each of its prefixes.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from itertools import accumulate, zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bpe import BLANKS, CHUNKS, Remembered, Vocabulary, pieces
from fleetlens.sources.readings import read_table

#: Chunks of text, and pieces of them, remembered per Python worker; about 200 MB.
REMEMBERED = 800_000

#: Contractions that are one piece only when they are complete.
LONG_CONTRACTIONS = frozenset(["'re", "'ve", "'ll"])


class PrefixCounter:
    """Token counts of pieces and texts under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._merges = {pair: rank for pair, (rank, _) in vocabulary.merges.items()}
        tokens = {token: i for token, i in vocabulary.ids.items() if vocabulary.merge(token) == [i]}
        #: Every ending of a token, with the token's id if the ending is a token itself, else -1.
        self._endings = {token[i:]: -1 for token in tokens for i in range(len(token))} | tokens
        self.chunks = _ChunkTotals(self)
        self._stays: dict[tuple[int, int], bool] = {}

    def stays(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart when their joined text is encoded.

        Goes back through the merges that made both tokens. They stay apart
        unless, at some moment, the two tokens that then met at the border had
        a merge due before the next one that took either of them away. Merges
        of equal rank run from left to right.
        """
        rank, halves = self.vocabulary.rank, self.vocabulary.halves
        until = float("inf")
        while True:
            met = self._merges.get((left, right))
            if met is not None and 2 * met < until:
                return False
            if rank[left] < 0 and rank[right] < 0:
                return True
            if rank[right] >= rank[left]:
                until, right = 2 * rank[right] + 1, halves[right][0]
            else:
                until, left = 2 * rank[left], halves[left][1]

    def piece_prefixes(self, piece: bytes) -> list[int]:
        """Token counts of ``piece[:0]``, ``piece[:1]``, ... up to the whole piece."""
        counts, last = [0], [-1]
        endings, known = self._endings, self._stays
        if len(known) >= REMEMBERED:
            known.clear()
        for end in range(1, len(piece) + 1):
            start = end - 1
            while True:  # exactly one token can end the encoding, so the order of trying them is free
                token = endings[piece[start:end]]
                if token >= 0:
                    if start == 0:
                        break
                    pair = last[start], token
                    apart = known.get(pair)
                    if apart is None:
                        apart = known[pair] = self.stays(*pair)
                    if apart:
                        break
                start -= 1
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def _characters(self, piece: str) -> list[int]:
        """Token counts of a piece cut after each of its characters."""
        counts = self.piece_prefixes(piece.encode())
        return counts if piece.isascii() else [counts[n] for n in accumulate((len(c.encode()) for c in piece), initial=0)]

    def _chunk_prefixes(self, chunk: str) -> list[int]:
        counts, at, before = [0] * (len(chunk) + 1), 0, 0
        for piece in pieces(chunk):
            inside = self._characters(piece)
            if piece in LONG_CONTRACTIONS:
                inside[2] = 2  # cut short, they are a sign and a letter
            counts[at : at + len(inside)] = [before + n for n in inside]
            at, before = at + len(piece), counts[at + len(piece)]
        blank = BLANKS.match(chunk).end()  # white space at the end of a text is one piece
        counts[: blank + 1] = self._characters(chunk[:blank])
        return counts

    def text_prefixes(self, text: str) -> list[int]:
        """Token counts of ``text[:0]``, ``text[:1]``, ... up to the whole text, in one pass."""
        counts, parts = [0], self.vocabulary.parts(text)
        for ordinary, special in zip_longest(parts[::2], parts[1::2], fillvalue=""):
            before = len(counts) - 1
            for chunk in CHUNKS.findall(ordinary + special[:-1]):  # cut short, a special token is ordinary text
                start = counts[-1]
                counts += [start + n for n in self._chunk_prefixes(chunk)[1:]]
            if special:
                counts.append(counts[before + len(ordinary)] + 1)
        return counts

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        return self.prefixes(text).total

    def prefixes(self, text: str) -> PrefixTable:
        return PrefixTable(self, text)


class _PieceTotals(Remembered):
    """Token counts of pieces."""

    def __init__(self, counter: PrefixCounter):
        super().__init__(REMEMBERED)
        self._counter = counter

    def find(self, piece: str) -> int:
        return self._counter.piece_prefixes(piece.encode())[-1]


class _ChunkTotals(Remembered):
    """Token counts of chunks of text."""

    def __init__(self, counter: PrefixCounter):
        super().__init__(REMEMBERED)
        self._counter, self._pieces = counter, _PieceTotals(counter)

    def find(self, chunk: str) -> int:
        return sum(map(self._pieces.__getitem__, pieces(chunk)))

    def __reduce__(self):
        return _ChunkTotals, (self._counter,)


class PrefixTable:
    """Answers token questions about every prefix of one text from stored counts."""

    def __init__(self, counter: PrefixCounter, text: str):
        self._counter, self._text = counter, text
        self._parts: dict[int, list[int]] = {}
        parts = counter.vocabulary.parts(text)
        chunks = CHUNKS.findall(parts[0])
        counts = list(map(counter.chunks.__getitem__, chunks))
        specials = set()
        for special, part in zip(parts[1::2], parts[2::2]):
            specials.add(len(chunks))
            more = CHUNKS.findall(part)
            chunks += [special, *more]
            counts += [1, *map(counter.chunks.__getitem__, more)]
        self._at, self._before = [0, *accumulate(map(len, chunks))], [0, *accumulate(counts)]
        self.total = self._before[-1]
        if specials:  # cut short, a special token is ordinary text and may belong to the chunk before it
            kept = [i for i in range(len(self._at)) if i == 0 or i not in specials]
            self._at, self._before = [self._at[i] for i in kept], [self._before[i] for i in kept]

    def _inside(self, i: int) -> list[int]:
        """Token counts of all prefixes that end in part ``i`` of the text, found once."""
        counts = self._parts.get(i)
        if counts is None:
            end = self._at[i + 1] if i + 1 < len(self._at) else len(self._text)
            before = self._before[i]
            counts = self._parts[i] = [before + n for n in self._counter.text_prefixes(self._text[self._at[i] : end])]
        return counts

    def count(self, length: int) -> int:
        """The number of tokens of the first ``length`` characters."""
        if length >= len(self._text):
            return self.total
        i = bisect.bisect_right(self._at, length) - 1
        return self._inside(i)[length - self._at[i]]

    def longest_within(self, budget: int) -> int:
        """The length in characters of the longest prefix of at most ``budget`` tokens."""
        if self.total <= budget:
            return len(self._text)
        # A longer prefix can have fewer tokens, but never fewer than those before its last chunk.
        i = bisect.bisect_right(self._before, budget) - 1
        counts = self._inside(i)
        return self._at[i] + next(n for n in range(len(counts) - 1, -1, -1) if counts[n] <= budget)


def with_token_counts(
    documents: DataFrame, budget: int, text: str = "text", vocabulary_path: str | None = None
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars`` to every row.

    ``fitting_chars`` is the length of the longest prefix of at most ``budget``
    tokens. A null text counts as empty: no tokens. All other columns and all
    repeated rows stay; existing columns of the two new names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PrefixCounter(Vocabulary.load(vocabulary_path)))

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = shared.value
        for texts in batches:
            rows = []
            for value in texts:
                table = counter.prefixes(value)
                rows.append((table.total, table.longest_within(budget)))
            yield pd.DataFrame(rows, columns=["n_tokens", "fitting_chars"])

    counts = documents.withColumn("_counts", counted(F.coalesce(F.col(text).cast("string"), F.lit(""))))
    return counts.withColumns({"n_tokens": F.col("_counts.n_tokens"), "fitting_chars": F.col("_counts.fitting_chars")}).drop("_counts")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds ``limit`` tokens, and how much of it fits."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(documents, limit).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "fitting_chars",
    )
