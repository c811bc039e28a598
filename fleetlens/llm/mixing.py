"""Mix documents so that the domains' shares of tokens match target weights.

A document need not belong to one domain: a classifier fitted on labelled rows
gives its probability for each. Every document then gets a rate, the number of
times it is to appear, such that the expected tokens per domain meet their
targets. The rates solve a least-squares problem with a lower bound by projected gradient
steps, each of which is one aggregation over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bpe import CHUNKS, PIECES, Remembered, Vocabulary
from fleetlens.session import scratch_path
from fleetlens.sources.readings import read_table

#: Labelled documents of each domain that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 1_000

#: Longer labelled documents are not used for fitting, which bounds what the driver holds.
TRAINING_CHARS = 20_000

#: Buckets that words are hashed to.
BUCKETS = 1 << 16

#: Chunks of text remembered per Python worker; about 120 MB.
REMEMBERED = 800_000

#: Shares of tokens by language in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.2, "de": 0.15, "es": 0.15}


def _bucket(chunk: str) -> int:
    """The bucket of a chunk's word, whatever the case of A-Z; ``BUCKETS`` for a chunk without one."""
    word = chunk.strip().encode().lower()
    return xxhash.xxh3_64_intdigest(word) >> 48 if word else BUCKETS


class DomainModel:
    """Naive Bayes over hashed words, tempered so that doubtful texts stay doubtful."""

    def __init__(self, domains: list[str], texts: list[str], labels: list[str]):
        self.domains = domains
        counts = np.full((BUCKETS + 1, len(domains)), 0.1)
        for text, label in zip(texts, labels):
            np.add.at(counts[:, domains.index(label)], list(map(_bucket, CHUNKS.findall(text))), 1.0)
        self.weights = np.log(counts[:BUCKETS] / counts[:BUCKETS].sum(0))

    def posterior(self, buckets: np.ndarray) -> list[float]:
        """The probability of each domain for a text with words in these buckets; equal ones without words."""
        if not len(buckets):
            return [1 / len(self.domains)] * len(self.domains)
        score = self.weights[buckets].sum(0) / math.sqrt(len(buckets))
        share = np.exp(score - score.max())
        return (share / share.sum()).tolist()


class _Chunks(Remembered):
    """The tokens and the bucket of chunks of text, as one number, so that a text needs one lookup for each chunk."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(REMEMBERED)
        self.vocabulary = vocabulary
        merged = sorted(vocabulary.ids.values(), key=lambda i: (vocabulary.rank[i], i))
        ranks = {vocabulary.tokens[token]: rank for rank, token in enumerate(merged)}
        self._encoding = tiktoken.Encoding("chunks", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})

    def find(self, chunk: str) -> int:
        return len(self._encoding.encode_ordinary(chunk)) * 2 * BUCKETS + _bucket(chunk)

    def __reduce__(self):
        return _Chunks, (self.vocabulary,)

    def measured(self, text: str) -> tuple[int, np.ndarray]:
        """A text's tokens, and the buckets of its words."""
        parts = self.vocabulary.parts(text)
        chunks = [chunk for part in parts[::2] for chunk in CHUNKS.findall(part)]
        found = np.fromiter(map(self.__getitem__, chunks), "i8", len(chunks))
        buckets = found % (2 * BUCKETS)
        return int((found // (2 * BUCKETS)).sum()) + len(parts) // 2, buckets[buckets < BUCKETS]


def fit_domains(documents: DataFrame, domains: list[str], domain: str = "lang", text: str = "text") -> DomainModel:
    """A classifier fitted on a bounded sample of the distinct texts whose ``domain`` column names one of the domains.

    A text is drawn by its hash. How many distinct texts a domain has sets the
    share to draw, so that hardly more than the sample leaves the executors.
    """
    rows = documents.select(F.col(domain).alias("domain"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    rows = rows.filter(F.col("domain").isin(domains) & (F.length("text") <= TRAINING_CHARS))
    sizes = rows.groupBy("domain").agg(F.approx_count_distinct("hash").alias("n")).collect()
    drawn = F.lit(False)
    for size in sizes:
        highest = int(2**64 * min(1.0, TRAINING_DOCUMENTS / max(size["n"], 1))) - 2**63
        drawn |= (F.col("domain") == size["domain"]) & (F.col("hash") <= min(highest, 2**63 - 1))
    sample = rows.filter(drawn).dropDuplicates(["domain", "hash"]).toPandas().sort_values(["domain", "hash"])
    sample = sample.groupby("domain").head(TRAINING_DOCUMENTS)
    return DomainModel(domains, sample["text"].tolist(), sample["domain"].tolist())


def memberships(spark: SparkSession, model: DomainModel, text: Column, vocabulary_path: str | None = None) -> Column:
    """Tokens of a text under a vocabulary and its probabilities by domain, in the model's order."""
    shared = spark.sparkContext.broadcast((model, _Chunks(Vocabulary.load(vocabulary_path))))

    @F.pandas_udf("tokens long, share array<double>")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted, chunks = shared.value
        for texts in batches:
            found = map(chunks.measured, texts)
            yield pd.DataFrame([(tokens, fitted.posterior(buckets)) for tokens, buckets in found], columns=["tokens", "share"])

    return predicted(F.coalesce(text.cast("string"), F.lit("")))


def _rate(steps: list[np.ndarray], start: float, lowest: float, share: Column) -> Column:
    """A document's rate after the given gradient steps, kept from falling below ``lowest`` after each."""
    rate = F.lit(float(start))
    if not steps:
        return rate
    along = F.array(*[F.array(*map(F.lit, map(float, step))) for step in steps])
    return F.aggregate(
        along,
        rate,
        lambda r, step: F.greatest(
            r - F.aggregate(F.zip_with(step, share, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b), F.lit(float(lowest))
        ),
    )


def fit_rates(
    members: DataFrame, weights: dict[str, float], total: float | None = None, lowest: float = 0.0, rounds: int = 100
) -> tuple[list[np.ndarray], list[float]]:
    """The gradient steps after which the expected tokens per domain match ``weights``, and the shares they reach.

    ``members`` has tokens and share. ``total`` is the wanted number of tokens;
    by default the smallest that reaches the weights without leaving any
    domain below its present size, or more where ``lowest`` keeps a domain
    above its part of that. Weights are out of reach only for domains that no
    document belongs to; the reached shares then tell. Domains are weighted by the inverse of
    their overlap matrix, so that a few steps suffice.
    """
    k = len(weights)
    share = [F.col("share")[i] for i in range(k)]
    sums = [F.sum(F.col("tokens") * share[i] * share[j]) for i in range(k) for j in range(k)]
    overlap = np.array([x or 0.0 for x in members.agg(*sums).first()], float).reshape(k, k)
    have = overlap.sum(1)
    goal = np.array(list(weights.values()), float)
    goal = goal / goal.sum()
    if not have.sum():
        return [], [0.0] * k
    wanted = goal * (total or max(h / g for h, g in zip(have, goal) if g > 0))
    inverse = np.linalg.pinv(overlap + np.eye(k) * 1e-9 * overlap.trace())
    steps: list[np.ndarray] = []
    missed = math.inf
    while True:
        rate = _rate(steps, 1.0, lowest, F.col("share"))
        reached = np.array(members.agg(*[F.sum(rate * F.col("tokens") * s) for s in share]).first(), float)
        before, missed = missed, np.abs(reached - wanted).max() / wanted.sum()
        if missed <= 1e-3 or len(steps) == rounds:
            return steps, (reached / reached.sum()).tolist()
        if total is None and missed > 0.9 * before:
            wanted = goal * max(r / g for r, g in zip(reached, goal) if g > 0)
        steps.append(inverse @ (reached - wanted))


def mixed(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    domain: str = "lang",
    text: str = "text",
    lowest: float = 0.0,
    keep: list[str] | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Add ``domains``, ``wanted``, ``reached``, ``tokens``, ``share``, ``rate`` and ``copies`` to every row.

    ``keep`` names the columns of the documents to return, by default all.
    Each text is classified once: the result is written to the shared
    checkpoint folder, and fitting the rates reads only its numbers.

    ``wanted`` and ``reached`` are the domains' shares of all tokens, as asked
    for and after repeating every document at its rate.

    ``share`` holds the probabilities of ``domains``; ``copies`` rounds the rate
    up or down by a hash of the text and id, so that it is right on average and
    the same in every run. Null and empty texts have no tokens; they keep a
    share in every domain but weigh nothing. Existing columns of these names
    are replaced; repeated rows are treated alike.
    """
    weights = weights or LANGUAGE_WEIGHTS
    spark = documents.sparkSession
    model = fit_domains(documents, list(weights), domain, text)
    keys = [c for c in ("doc_id", text) if c in documents.columns]
    added = ("domains", "wanted", "reached", "tokens", "share", "rate", "copies")
    kept = [c for c in (documents.columns if keep is None else keep) if c not in added]
    chance = F.pmod(F.xxhash64(F.lit("copies"), *keys), F.lit(1 << 30)) / float(1 << 30)
    path = scratch_path(spark, "memberships")
    documents.select(*kept, memberships(spark, model, F.col(text), vocabulary_path).alias("_members"), chance.alias("_chance")).write.parquet(path)
    rows = spark.read.parquet(path)
    steps, reached = fit_rates(rows.select("_members.tokens", "_members.share"), weights, lowest=lowest)
    rate = _rate(steps, 1.0, lowest, F.col("_members.share"))
    wanted = [w / sum(weights.values()) for w in weights.values()]
    told = [F.array(*map(F.lit, values)).alias(name) for name, values in (("domains", weights), ("wanted", wanted), ("reached", reached))]
    rows = rows.select(*kept, *told, "_members.*", rate.alias("rate"), "_chance")
    return rows.withColumn("copies", F.floor(F.col("rate") + F.col("_chance")).cast("int")).drop("_chance")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document is to appear for the languages to reach their weights."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return mixed(documents, keep=["doc_id"]).select("doc_id", "tokens", "domains", "wanted", "reached", "share", "rate", "copies")


def repeated_to_weights(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents repeated until the languages reach their weights; every document appears at least once."""
    columns = documents.columns
    rates = mixed(documents.select(F.struct("*").alias("_row"), "doc_id", "text", "lang"), weights, lowest=1.0, keep=["_row"])
    return rates.select("_row", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).select(*[F.col("_row")[c].alias(c) for c in columns])
