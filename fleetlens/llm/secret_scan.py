"""Find credentials in texts, without the look-alikes that plain patterns report.

Patterns propose candidates: keys in published formats, long runs of key
characters with a digit, passwords in URLs, and values assigned to a name that
speaks of secrets. A random forest then judges each by its length, its character
transitions, how much of it ordinary words cover, the path it was found under
and the words next to it. The ordinary words are those that the scanned texts
themselves use most.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.forest import RandomForest
from fleetlens.llm.secret_examples import WORDS, labelled_findings
from fleetlens.sources.readings import read_table

#: From this probability on a candidate counts as a secret.
SECRET = 0.5
MASK = "[secret]"

#: Assigned values of fewer characters are no candidates: nothing tells them from ordinary words.
SHORTEST = 6

#: So many of the most used words of the scanned texts count as ordinary.
ORDINARY_WORDS = 5_000

_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")
_ASSIGNS = re.compile(r"""(?:[:=]|[Bb]earer|\bis\b)\s?["']?""")
_VALUE = re.compile(r"""[^\s"'<>,;&]*""")
_SPEAKING = re.compile(r"pass(?:word|wd|phrase)|pwd|secret|token|key|auth|bearer|credential", re.IGNORECASE)
_HARMLESS = re.compile(
    r"commit|sha-?\d|md5|checksum|hash|digest|uuid|guid|\bid\b|_id\b|version|revision|etag|integrity|build|cache|trace|image|order", re.IGNORECASE
)
_MODEL_CASE = re.compile(r"example|sample|dummy|placeholder|your|change|insert|here|xxxx|\$\{|<", re.IGNORECASE)
_TEST_PATH = re.compile(r"test|example|sample|fixture|demo|doc", re.IGNORECASE)
#: Published formats: cloud, repository, chat and payment keys, signed web tokens, private keys.
_KNOWN = re.compile(
    r"\b(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{20,}|glpat-[\w-]{20,}|xox[abeprs]-[0-9A-Za-z-]{10,}|sk_(?:live|test)_[0-9A-Za-z]{16,}|AIza[\w-]{35}"
    r"|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})"
    r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=:,\\-]*?-----END [A-Z ]{0,20}PRIVATE KEY-----",
)
_URL_PASSWORD = re.compile(r"""://[^\s/:@"'<>]{0,100}:([^\s/@"'<>]{4,100})@""")
_LETTERS = re.compile(r"[a-z]{3,}")
_KINDS = str.maketrans(
    {c: kind for kind, chars in {"v": "aeiou", "c": "bcdfghjklmnpqrstvwxyz", "U": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0": "0123456789"}.items() for c in chars}
)


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of everything that looks like a credential, in order. One may hold another, as a URL does its parameters."""
    spans = [m.span() for m in _RUN.finditer(text) if any(map(str.isdigit, m[0]))]
    spans += [m.span() for m in _KNOWN.finditer(text)]
    spans += [m.span(1) for m in _URL_PASSWORD.finditer(text)]
    end = 0
    for match in _ASSIGNS.finditer(text):
        start = match.end()
        if start > end:  # else it is inside the value before, and ends with it
            end = _VALUE.match(text, start).end()
        near = max(0, match.start() - 24)
        near = max(near, text.rfind("&", near, match.start()) + 1)
        if end - start >= SHORTEST and _SPEAKING.search(text, near, match.start()):
            spans.append((start, end - 1 if text[end - 1] == "." else end))  # the sentence may end here
    return sorted(set(spans), key=lambda s: (s[0], -s[1]))


def _transitions(value: str) -> list[str]:
    kinds = value.translate(_KINDS)
    return [a + b for a, b in zip(kinds, kinds[1:])]


class SecretFilter:
    """Random forest over candidates, trained on labelled findings: text, start, end, path and label."""

    def __init__(self, findings: list[tuple[str, int, int, str, int]], words: list[str] = ()):
        counts = (Counter(), Counter())
        for text, start, end, _, label in findings:
            counts[label].update(_transitions(text[start:end]))
        totals = [sum(c.values()) for c in counts]
        pairs = counts[0] | counts[1]
        self._odds = {p: math.log((counts[1][p] + 1) / totals[1]) - math.log((counts[0][p] + 1) / totals[0]) for p in pairs}
        self._words = frozenset(WORDS)
        rows = np.array([self.features(*finding[:4]) for finding in findings])
        self._forest = RandomForest(rows, np.array([finding[4] for finding in findings]))
        self._words = self._words.union(words)

    def features(self, text: str, start: int, end: int, path: str) -> list[float]:
        value, before, after = text[start:end], text[max(0, start - 32) : start], text[end : end + 24]
        length = len(value)
        pairs = _transitions(value)
        letters = value.lower()
        nearby = self._words.union(_LETTERS.findall(text[max(0, start - 400) : start].lower()))
        covered = at = 0
        while at < length:  # longest ordinary word from each place on
            size = next((n for n in range(min(14, length - at), 2, -1) if letters[at : at + n] in nearby), 0)
            covered += size
            at += size or 1
        shares = [n / length for n in Counter(value).values()]
        return [
            length,
            sum(map(str.isdigit, value)) / length,
            sum(map(str.isupper, value)) / length,
            sum(a != b for a, b in pairs) / max(1, len(pairs)),
            sum(self._odds.get(p, 0.0) for p in pairs) / max(1, len(pairs)),
            -sum(s * math.log2(s) for s in shares),
            covered / length,
            bool(_TEST_PATH.search(path)),
            bool(_SPEAKING.search(before)),
            bool(_HARMLESS.search(before)),
            bool(_MODEL_CASE.search(value) or _MODEL_CASE.search(after)),
            before.rstrip("\"' ").endswith(("=", ":")),
            bool(_KNOWN.fullmatch(value)),
            after.startswith("@"),
            sum(value.count(sign) for sign in "-_/") / length,
        ]

    def judge(self, texts: list[str], paths: list[str]) -> list[list[tuple[int, int, float]]]:
        """For every text, the start, end and probability of its candidates that are secrets, without overlaps."""
        spans = [(i, *span) for i, text in enumerate(texts) for span in candidates(text)]
        found: list[list[tuple[int, int, float]]] = [[] for _ in texts]
        if spans:
            rows = np.array([self.features(texts[i], start, end, paths[i]) for i, start, end in spans])
            for (i, start, end), probability in zip(spans, self._forest.predict(rows)):
                if probability >= SECRET and (not found[i] or start >= found[i][-1][1]):
                    found[i].append((start, end, float(probability)))
        return found


def ordinary_words(documents: DataFrame, text: str = "text") -> list[str]:
    """The most used words of all texts, at most ``ORDINARY_WORDS``; ties go to the first in order."""
    words = F.regexp_extract_all(F.lower(F.col(text).cast("string")), F.lit(r"(?<!\S)\p{L}{5,14}(?!\S)"), F.lit(0))
    counts = documents.select(F.explode(words).alias("word")).groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").limit(ORDINARY_WORDS).collect()]


def fitted_filter(documents: DataFrame, text: str = "text") -> SecretFilter:
    """The filter trained on the labelled findings, with the words of these documents as dictionary."""
    return SecretFilter(labelled_findings(), ordinary_words(documents, text))


def secret_spans(spark: SparkSession, text: Column, path: Column, model: SecretFilter | None = None) -> Column:
    """The secrets of a text: start and end in characters, and probability. None for null and empty texts."""
    shared = spark.sparkContext.broadcast(model or SecretFilter(labelled_findings()))

    @F.pandas_udf("array<struct<start: int, end: int, probability: double>>")
    def located(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in batches:
            found = shared.value.judge(texts.to_list(), paths.to_list())
            yield pd.Series([[dict(zip(("start", "end", "probability"), s)) for s in spans] for spans in found], dtype="O")

    return located(F.coalesce(text.cast("string"), F.lit("")), F.coalesce(path.cast("string"), F.lit("")))


def scan_secrets(documents: DataFrame, text: str = "text", path: str = "source", model: SecretFilter | None = None) -> DataFrame:
    """One row per secret: ``doc_id``, ``start``, ``end`` in characters, the ``value`` and its ``probability``.

    Documents without secrets have no row; repeated documents report theirs again.
    """
    spans = secret_spans(documents.sparkSession, F.col(text), F.col(path), model or fitted_filter(documents, text))
    found = documents.select("doc_id", F.col(text).alias("text"), spans.alias("spans")).filter(F.size("spans") > 0)
    secrets = found.select("doc_id", "text", F.inline("spans"))
    return secrets.select("doc_id", "start", "end", F.expr("substring(text, start + 1, end - start)").alias("value"), "probability")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials left in the documents."""
    return scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))


def masked(documents: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mask and ``n_chars`` set to the new length."""
    spans = secret_spans(documents.sparkSession, F.col("text"), F.col("source"), fitted_filter(documents))
    rows = documents.select(F.struct("*").alias("_row"), F.col("text").alias("_text"), spans.alias("_spans"))
    done = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda left, s: F.struct(
            F.concat(left["text"], F.substring("_text", left["at"] + 1, s["start"] - left["at"]), F.lit(MASK)).alias("text"), s["end"].alias("at")
        ),
    )
    rows = rows.withColumn("_done", F.when(F.size("_spans") > 0, done))
    text = F.coalesce(F.concat("_done.text", F.expr("substring(_text, _done.at + 1)")), "_text")
    length = F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("_row.n_chars"))
    return rows.withColumn("text", text).withColumn("n_chars", length).select(
        *[c if c in ("text", "n_chars") else F.col("_row")[c].alias(c) for c in documents.columns]
    )
