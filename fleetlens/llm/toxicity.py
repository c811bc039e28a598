"""Find toxic documents and the sentences that make them so.

Only whole documents are labelled. A document is taken as toxic when at least
one of its sentences is: its probability is the noisy-or of its sentences'
probabilities, and the sentence model is trained through it. A sentence's logit
is the sum of its words' weights over a low base, and a word's weight the sum
of weights for the word and its beginnings, so inflected forms share evidence.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.readings import read_table

#: Labelled documents of each class that the model is fitted on, at most.
TRAINING_DOCUMENTS = 1_500

#: Longer labelled documents are not used for fitting, which bounds what the driver holds.
TRAINING_CHARS = 20_000

#: From this probability on a document counts as toxic.
TOXIC = 0.7

#: Logit of a sentence without telling words: about one in 160,000.
BASE = -12.0

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(3, 8)
REMEMBERED = 200_000


def word_features(word: str) -> list[str]:
    """A word in lower case and its beginnings of three to seven letters, marked as such."""
    word = word.lower()
    return [word, *(word[:n] + "*" for n in _BEGINNINGS if n <= len(word))]


class SentenceModel(dict):
    """Word weights, filled in as words are met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __reduce__(self):
        return SentenceModel, (self.weights,)

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(feature, 0.0) for feature in word_features(word))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = weight
        return weight

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and toxicity of every sentence that has a telling word."""
        found = []
        for match in _SENTENCE.finditer(text):
            weight = sum(map(self.__getitem__, _WORD.findall(match[0])))
            if weight > 0:
                found.append((match.start(), match.end(), float(1 / (1 + np.exp(-BASE - weight)))))
        return found


def fit_sentences(texts: list[str], toxic: list[int], rounds: int = 300, penalty: float = 2e-5) -> SentenceModel:
    """Fit word weights to document labels by accelerated proximal descent on the noisy-or likelihood.

    The penalty on absolute weights leaves all but the telling features at
    zero, so long harmless texts gather no score. Features met in fewer than
    three documents are ignored. Without toxic texts all scores are zero.
    """
    words: dict[str, int] = {}
    sentence_of, word_of, document_of = array("i"), array("i"), array("i")
    for document, text in enumerate(texts):
        for sentence in _SENTENCE.findall(text or ""):
            found = _WORD.findall(sentence)
            if found:
                sentence_of.extend([len(document_of)] * len(found))
                word_of.extend([words.setdefault(w, len(words)) for w in found])
                document_of.append(document)
    y = np.asarray(toxic, float)
    if not y.sum() or not words:
        return SentenceModel({})
    sentence_of, word_of, document_of = (np.frombuffer(x, "i4") for x in (sentence_of, word_of, document_of))

    # Document frequencies choose the features worth a weight.
    document, word = np.divmod(np.unique(document_of[sentence_of] * np.int64(len(words)) + word_of), len(words))
    features: dict[str, int] = {}
    links = []
    for position in range(1 + len(_BEGINNINGS)):
        feature = np.full(len(words), -1)
        for text, i in words.items():
            if position < len(own := word_features(text)):
                feature[i] = features.setdefault(own[position], len(features))
        pairs = np.unique(feature[word] * len(y) + document)
        pairs = pairs[pairs >= 0]
        seen = np.bincount(pairs // len(y), minlength=len(features))
        share = np.bincount(pairs // len(y), y[pairs % len(y)], len(features)) / np.maximum(seen, 1)
        useful = np.flatnonzero((feature >= 0) & (seen[feature] >= 3) & (share[feature] > min(0.9, 2 * y.mean())))
        links.append(np.stack([useful, feature[useful]]))
    from_word, to_feature = np.concatenate(links, axis=1)

    weight = np.zeros(len(features))
    ahead, momentum = weight.copy(), 1.0
    class_weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    step = 400.0
    for _ in range(rounds):
        by_word = np.bincount(from_word, ahead[to_feature], len(words))
        logit = BASE + np.bincount(sentence_of, by_word[word_of], len(document_of))
        p = 1 / (1 + np.exp(-np.clip(logit, -40, 40)))
        clean = np.exp(-np.bincount(document_of, np.logaddexp(0, logit), len(y)))
        pull = np.where(y == 1, -clean / np.maximum(1 - clean, 1e-12), 1.0) * class_weight
        by_word = np.bincount(word_of, (pull[document_of] * p)[sentence_of], len(words))
        gradient = np.bincount(to_feature, by_word[from_word], len(features))
        moved = np.maximum(ahead - step * gradient - step * penalty, 0.0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weight)
        weight, momentum = moved, following
    return SentenceModel({f: float(weight[i]) for f, i in features.items() if weight[i] > 1e-3})


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """Texts and labels of at most ``per_class`` documents of each class, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null are ignored.
    Null texts and texts over ``TRAINING_CHARS`` characters are left out.
    """
    known = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    short = documents.select("doc_id", "text").filter(F.length("text") <= TRAINING_CHARS)
    sample = short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic")
    return sample.toPandas().sort_values("doc_id", ignore_index=True)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> SentenceModel:
    """A sentence model fitted on a bounded sample of the labelled documents."""
    sample = labelled_sample(documents, labels)
    return fit_sentences(sample["text"].tolist(), sample["toxic"].tolist())


def toxic_sentences(spark: SparkSession, model: SentenceModel, text: Column) -> Column:
    """The sentences of a text that have telling words: start and end in characters, and probability."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<start: int, end: int, score: double>>")
    def located(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("start", "end", "score"), s)) for s in shared.value.sentences(t)])

    return located(F.coalesce(text.cast("string"), F.lit("")))


def with_toxicity(documents: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """Add the document's ``score`` from 0 to 1 and its suspicious ``sentences`` to every row.

    Null and empty texts score 0. Other columns and repeated rows stay;
    existing columns of the two new names are replaced.
    """
    clean = F.aggregate("sentences", F.lit(1.0), lambda rest, s: rest * (1 - s["score"]))
    located = documents.withColumn("sentences", toxic_sentences(documents.sparkSession, model, F.col(text)))
    return located.withColumn("score", 1 - clean)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure the model."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = with_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences"
    )


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC``, with their columns unchanged."""
    columns = documents.columns
    scores = documents.select("*", toxic_sentences(documents.sparkSession, fit_toxicity(documents, labels), F.col("text")).alias("_toxic"))
    clean = F.aggregate("_toxic", F.lit(1.0), lambda rest, s: rest * (1 - s["score"]))
    return scores.filter(1 - clean < TOXIC).select(*columns)
